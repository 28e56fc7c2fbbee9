"""Queries that backtest strategies on the full panel, net of transaction costs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.functions.performance import ANNUALIZATION_FACTOR
from closebook.functions.rolling import rolling_stddev
from closebook.operators.backtest import backtest_panel, buy_and_hold
from closebook.operators.curves import QUARTER_ROWS, summarize_runs
from closebook.operators.strategies import STRATEGIES, volatility_targeted
from closebook.plans import studies
from closebook.plans.backtests import run_strategies
from closebook.plans.research import ResearchConfig, ResearchRun
from closebook.queries.common import load_closes, create_feature_table
from closebook.sources.inputs import get_input_path, load
from closebook.sources.scratch import new_scratch_path

SCORECARD_METRICS = (
    "cagr_pct",
    "volatility_pct",
    "sharpe",
    "sortino",
    "max_drawdown_pct",
    "avg_turnover_pct",
)


def backtest_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding all assets in an uptrend, rebalanced daily, and store the results."""
    return _run_and_store_backtest(spark, data_dir, ["trend"], "sma_ratio_20_200")


def backtest_equal_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding all assets with enough history, rebalanced daily, and store the results."""
    return _run_and_store_backtest(
        spark, data_dir, ["equal_weight"], "sma_ratio_20_200"
    )


def research_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw deliveries and return metrics for both baselines."""
    return _create_research_run(spark, data_dir).run()


def export_research_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, export its panel, features and results, and return the manifest."""
    research_run = _create_research_run(spark, data_dir)
    research_run.run()
    return research_run.export()


def strategy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare return, risk and turnover across all built-in strategies under the same costs."""
    daily_df = _run_and_store_backtest(
        spark, data_dir, [*STRATEGIES], "sma_ratio_20_200", "volatility_20d"
    )
    return summarize_runs(daily_df, ["strategy"], SCORECARD_METRICS)


def backtest_buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the lowest-cost baseline, which buys all assets once and never rebalances."""
    return buy_and_hold(load(spark, data_dir, "daily_bars"))


def backtest_volatility_targeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the volatility-targeted baseline and add its rolling realized volatility."""
    ledger_df = backtest_panel(
        volatility_targeted(load_closes(spark, data_dir)),
        {"volatility_targeted": "target_weight"},
        dates=load(spark, data_dir, "daily_bars"),
    )
    realized_vol = (
        rolling_stddev("net_ret", QUARTER_ROWS, by=["strategy"]) * ANNUALIZATION_FACTOR
    )
    daily_df = ledger_df.withColumn("realized_volatility", realized_vol)
    return daily_df.select(
        "date", "equity", "turnover", "net_ret", "realized_volatility"
    )


def backtest_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the baselines on adjusted closes to measure the impact of splits and dividends."""
    return studies.vary_price_basis(load(spark, data_dir, "daily_bars"))


def backtest_rebalance_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily, weekly and monthly rebalancing of the trend strategy, net of costs."""
    return studies.vary_schedules(load(spark, data_dir, "daily_bars"))


def cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baselines at transaction costs of 5, 10 and 20 basis points."""
    metrics_df = studies.vary_costs(load(spark, data_dir, "daily_bars"))
    return metrics_df.withColumn("cost_bps", col("cost_bps").cast("int"))


def trend_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trend strategy across short and long moving-average window sizes."""
    return studies.vary_trend_windows(load(spark, data_dir, "daily_bars"))


def ensemble_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contribution of each trend ensemble component, net of costs."""
    return studies.ablate_ensemble(load(spark, data_dir, "daily_bars"))


def _create_research_run(spark: SparkSession, data_dir: str) -> ResearchRun:
    config = ResearchConfig(
        landing_path=get_input_path(data_dir, "vendor_bars"),
        universe_path=get_input_path(data_dir, "universe"),
        output_dir=new_scratch_path(spark, "research"),
    )
    return ResearchRun(spark, config)


def _run_and_store_backtest(
    spark: SparkSession, data_dir: str, strategies: Sequence[str], *features: str
) -> DataFrame:
    features_path = create_feature_table(spark, data_dir, *features)
    return run_strategies(
        spark, features_path, new_scratch_path(spark, "results"), strategies
    ).daily
