"""Jobs that build and store reports from the run archive."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.operators.archive import (
    SCENARIO_KEY,
    get_latest_results,
    restated_curves,
    get_valid_curves,
)
from closebook.operators.curves import summarize_runs, with_drawdown
from closebook.operators.joins import lookup
from closebook.sources.results import ResultStore
from closebook.sources.scratch import materialize
from closebook.sources.table import Table

REPORT_METRICS = (
    "cagr_pct",
    "sortino",
    "max_drawdown_pct",
    "best_day_pct",
    "worst_day_pct",
)
SCENARIO_METRICS = (
    "cagr_pct",
    "volatility_pct",
    "sharpe",
    "max_drawdown_pct",
    "avg_turnover_pct",
)
BASELINE_METRICS = ("cagr_pct", "sharpe", "max_drawdown_pct")


class RunReports(NamedTuple):
    """Daily equity and drawdown curves, plus run and baseline metrics for each cost scenario."""

    curves: DataFrame
    scenarios: DataFrame


def store_performance_report(
    runs: DataFrame, records: DataFrame, path: str
) -> DataFrame:
    """Write each run's growth and downside metrics, sorted by ``run_id`` for row group skipping."""
    report = summarize_runs(
        get_valid_curves(runs, records), ["run_id", "strategy"], REPORT_METRICS
    )
    return Table(runs.sparkSession, path).overwrite(
        report.sortWithinPartitions("run_id")
    )


def read_performance_report(spark: SparkSession, path: str, run_id: int) -> DataFrame:
    """Read the performance report row for ``run_id``."""
    return Table(spark, path, made_by="report").read().where(col("run_id") == run_id)


def store_run_reports(
    runs: DataFrame,
    records: DataFrame,
    report_dir: str,
    costs_bps: Sequence[float] = (5, 10, 20),
) -> RunReports:
    """Write each run's standard report, sorted by ``run_id`` for row group skipping."""
    restated = restated_curves(runs, records, costs_bps)
    curves = with_drawdown(restated_curves(runs, records, []), SCENARIO_KEY)
    group_cols = [*SCENARIO_KEY, "baseline_run_id"]
    metrics = materialize(summarize_runs(restated, group_cols, SCENARIO_METRICS))
    baselines = metrics.selectExpr(
        "run_id AS baseline_run_id",
        "scenario",
        *(f"{m} AS baseline_{m}" for m in BASELINE_METRICS),
    )
    comparison = lookup(metrics, baselines, ["baseline_run_id", "scenario"], ["run_id"])
    reports = RunReports(
        curves.select("run_id", "date", "equity", "cumulative_net", "drawdown"),
        comparison.select(*SCENARIO_KEY, *SCENARIO_METRICS, *baselines.columns[2:]),
    )
    return RunReports._make(
        Table(runs.sparkSession, f"{report_dir}/{name}").overwrite(
            df.sortWithinPartitions("run_id")
        )
        for name, df in reports._asdict().items()
    )


def read_run_report(spark: SparkSession, report_dir: str, run_id: int) -> RunReports:
    """Read the full standard report for ``run_id``."""
    return RunReports._make(
        Table(spark, f"{report_dir}/{name}", made_by="report")
        .read()
        .where(col("run_id") == run_id)
        for name in RunReports._fields
    )


def publish_latest(runs: DataFrame, records: DataFrame, results_path: str) -> DataFrame:
    """Publish each strategy's latest completed run, and return the result store's contents."""
    store = ResultStore(runs.sparkSession, results_path)
    store.publish(get_latest_results(runs, records))
    return store.read()
