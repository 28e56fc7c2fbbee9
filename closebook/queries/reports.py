"""Queries that report on archived backtest runs."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import archive, curves
from closebook.operators.archive import ARCHIVED_RUN_KEY
from closebook.plans.reports import (
    publish_latest,
    store_performance_report,
    store_run_reports,
)
from closebook.sources.inputs import load
from closebook.sources.scratch import new_scratch_path


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's total return, volatility, Sharpe ratio and turnover."""
    metrics = ("n_days", *curves.HEADLINE_METRICS)
    return curves.summarize_runs(
        _load_equity_curves(spark, data_dir), ["run_id", "strategy"], metrics
    )


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of each run's CAGR and downside risk."""
    return store_performance_report(
        *_load_archive(spark, data_dir), new_scratch_path(spark, "report")
    )


def standard_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return run and baseline metrics at the original and three other cost levels."""
    output_dir = new_scratch_path(spark, "run-reports")
    return store_run_reports(*_load_archive(spark, data_dir), output_dir).scenarios


def run_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's daily return, cumulative growth, running peak and drawdown."""
    return (
        curves.with_drawdown(_load_equity_curves(spark, data_dir), ARCHIVED_RUN_KEY)
        .selectExpr("*", "peak_equity / initial_capital AS peak")
        .select("run_id", "date", "net_ret", "cumulative_net", "peak", "drawdown")
    )


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's return and turnover by calendar month."""
    return curves.summarize_by_month(
        _load_equity_curves(spark, data_dir), ARCHIVED_RUN_KEY
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth and duration of each run's drawdown periods."""
    return curves.find_drawdown_periods(
        _load_equity_curves(spark, data_dir), ARCHIVED_RUN_KEY
    )


def rolling_run_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility and Sharpe ratio over a rolling quarter to assess each run's stability."""
    return curves.rolling_risk(_load_equity_curves(spark, data_dir), ARCHIVED_RUN_KEY)


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tearsheet data: the growth and drawdown of each run and its baseline."""
    return archive.align_with_baselines(_load_equity_curves(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's excess return and active risk relative to its baseline."""
    return archive.relative_performance(_load_equity_curves(spark, data_dir))


def walk_forward_run_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each quarter's top ten runs by past Sharpe ratio and evaluate them out of sample."""
    return archive.best_runs_by_quarter(_load_equity_curves(spark, data_dir))


def publish_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each strategy's latest finished run and return the result store's contents."""
    return publish_latest(
        *_load_archive(spark, data_dir), new_scratch_path(spark, "published")
    )


def _load_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "runs"), load(spark, data_dir, "run_equity")


def _load_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.get_valid_curves(*_load_archive(spark, data_dir))
