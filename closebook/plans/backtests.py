"""Jobs that run backtests and store their daily results."""

import datetime
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from closebook.models.optimize import optimize
from closebook.models.solvers import mean_variance
from closebook.operators.backtest import backtest_panel
from closebook.operators.curves import summarize_runs
from closebook.operators.joins import lookup, sized_lookup
from closebook.operators.ledger import DEFAULT_CAPITAL, DEFAULT_COST_BPS
from closebook.operators.portfolios import backtest_portfolios
from closebook.operators.risk import trailing_returns
from closebook.operators.strategies import Strategy, get_strategy, with_strategy_weights
from closebook.operators.weights import POSITION_KEY, SESSION_KEY, clean_weights
from closebook.plans.features import read_features
from closebook.plans.notices import store_and_log_metrics
from closebook.sources.results import ResultStore
from closebook.sources.scratch import materialize
from closebook.sources.table import Table

log = logging.getLogger(__name__)

DAILY_RESULT_COLUMNS = ("equity", "turnover", "net_ret", "cumulative_net")


@dataclass(frozen=True)
class BacktestResults:
    """Stored daily results and four summary metrics for the backtested strategies."""

    daily: DataFrame
    metrics: DataFrame


def run_strategies(
    spark: SparkSession,
    features_path: str,
    results_path: str,
    strategies: str | Sequence[str] | Mapping[str, Strategy] = "trend",
    cost_bps: float = DEFAULT_COST_BPS,
    capital: float = DEFAULT_CAPITAL,
    schedule: str = "daily",
    tag: str | None = None,
) -> BacktestResults:
    """Backtest strategies on the stored features and overwrite their daily results.

    ``strategies`` is one or more built-in strategy names, or a mapping of custom names to
    functions that add a ``target_weight`` column. Results of other strategies are unchanged.
    """
    if isinstance(strategies, str):
        strategies = [strategies]
    if not isinstance(strategies, Mapping):
        strategies = {name: get_strategy(name) for name in strategies}
    features = read_features(spark, features_path)

    weight_columns = {name: f"_weight_{index}" for index, name in enumerate(strategies)}
    panel = with_strategy_weights(
        features, {weight_columns[name]: strategies[name] for name in weight_columns}
    )
    ledger = backtest_panel(
        panel,
        weight_columns,
        dates=features,
        schedules=[schedule],
        costs_bps=[cost_bps],
        capital=capital,
        is_bucketed=True,
    )

    store = ResultStore(spark, results_path)
    report = store.table.report("metrics", ["strategy"])
    metrics = store_and_log_metrics(
        log, "Ran a backtest", summarize_runs(ledger, ["strategy"]), report
    )
    store.publish(ledger.select("strategy", "date", *DAILY_RESULT_COLUMNS), tag)
    return BacktestResults(store.read(*strategies), metrics)


def run_portfolios(
    portfolios: DataFrame, weights: DataFrame, bars: DataFrame, results_path: str
) -> DataFrame:
    """Backtest all supplied portfolio weights and overwrite the stored daily results."""
    backtest = backtest_portfolios(clean_weights(weights), bars, portfolios)
    results = backtest.ledger.select(
        *SESSION_KEY, "pre_trade_value", *DAILY_RESULT_COLUMNS
    )
    return Table(weights.sparkSession, results_path).overwrite(results)


def run_reoptimized(
    portfolios: DataFrame, weights: DataFrame, bars: DataFrame, results_path: str
) -> DataFrame:
    """Backtest each portfolio with its supplied weights and with monthly mean-variance weights.

    Weights are optimized on the portfolio's first date of each month, using that date's tickers
    and only earlier returns. Stores the daily results of both variants in separate columns, and
    each variant's total return and average turnover in the ``metrics`` report.
    """
    weights = materialize(clean_weights(weights))
    month_window = Window.partitionBy("portfolio_id", trunc("date", "month"))
    sessions = weights.select(*SESSION_KEY).distinct()
    sessions = materialize(
        sessions.withColumn("optimized_on", F.min("date").over(month_window))
    )
    optimization_dates = sessions.where("date = optimized_on")
    candidates = sized_lookup(
        weights, optimization_dates, SESSION_KEY, ["ticker"], "left_semi"
    )
    optimal_weights = optimize(
        trailing_returns(candidates, bars), mean_variance, owner=SESSION_KEY
    )
    optimal_weights = materialize(
        optimal_weights.withColumnRenamed("date", "optimized_on")
    )

    optimization_key = ["portfolio_id", "optimized_on"]
    # Optimal weights are sparse. A portfolio with no holdings still needs a row for each date.
    daily_weights = sessions.join(
        optimal_weights.where("weight > 0"), optimization_key, "left"
    ).selectExpr(
        *SESSION_KEY, "coalesce(ticker, '')", "coalesce(weight, 0)", "'optimized'"
    )
    combined_weights = weights.selectExpr(
        *POSITION_KEY, "target_weight", "'supplied' AS side"
    ).union(daily_weights)
    run_key = ["portfolio_id", "side"]
    ledger = backtest_portfolios(
        combined_weights, bars, portfolios, owner=run_key
    ).ledger

    table = Table(weights.sparkSession, results_path)
    metrics = summarize_runs(ledger, run_key, ("total_return_pct", "avg_turnover_pct"))
    table.report("metrics").overwrite(metrics)
    pivoted = ledger.groupBy(*SESSION_KEY).pivot("side", ["supplied", "optimized"])
    pivoted = pivoted.agg(
        F.max("equity").alias("equity"), F.max("turnover").alias("turnover")
    )
    asset_counts = optimal_weights.groupBy(*optimization_key).agg(
        count("*").alias("n_assets")
    )
    sessions_with_counts = sessions.join(asset_counts, optimization_key, "left").fillna(
        0, "n_assets"
    )
    return table.overwrite(sessions_with_counts.join(pivoted, list(SESSION_KEY)))


def resume_portfolios(
    portfolios: DataFrame,
    weights: DataFrame,
    bars: DataFrame,
    output_dir: str,
    through: datetime.date | None = None,
) -> DataFrame:
    """Resume each portfolio from its saved cash and shares, up to ``through`` or its last date.

    Returns all stored results; ``is_resumed`` flags rows added by a resumed run. State is saved
    last, in a single write. If the job stops before then, a retry reprocesses the same dates and
    upserts their results idempotently.
    """
    spark = weights.sparkSession
    results_table = Table(spark, f"{output_dir}/results", SESSION_KEY)
    state_table = Table(spark, f"{output_dir}/state", ["portfolio_id"])
    state = state_table.read() if state_table.exists() else None

    pending = weights.where(col("date") <= through) if through else weights
    if state is not None:
        watermarks = state.groupBy("portfolio_id").agg(F.max("date").alias("reached"))
        pending = lookup(
            pending, materialize(watermarks), ["portfolio_id"], ["date", "ticker"]
        )
        pending = pending.where("reached IS NULL OR date > reached")

    backtest = backtest_portfolios(clean_weights(pending), bars, portfolios, state)
    is_resumed = lit(state is not None).alias("is_resumed")
    results_table.upsert(
        backtest.ledger.select(*SESSION_KEY, "equity", "turnover", is_resumed)
    )
    state_table.upsert(backtest.closing_state())
    return results_table.read()
