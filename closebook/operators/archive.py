"""Comparison and selection of the backtests in the run archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    max_by,
    product,
    row_number,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)

from closebook.functions.numeric import finite_or_null, zero_if_null
from closebook.functions.performance import (
    ANNUALIZATION_FACTOR,
    TRADING_DAYS,
    max_drawdown_pct,
    sharpe,
)
from closebook.functions.rolling import history, so_far
from closebook.operators.curves import (
    MIN_DEVIATION,
    QUARTER_ROWS,
    with_drawdown,
    with_net_returns,
)
from closebook.operators.joins import (
    broadcast_date_table,
    salt_skewed_keys,
    force_shuffle_join,
)
from closebook.operators.keys import get_latest_rows
from closebook.operators.partitions import spread

ARCHIVED_RUN_KEY = ("run_id",)
SCENARIO_KEY = ("run_id", "scenario")
SLICE_RUNS = 100


def get_valid_curves(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records with finite equity and turnover for runs with positive capital.

    Adds ``net_ret``, ``cumulative_net`` and the run's ``strategy``, ``initial_capital`` and
    ``baseline_run_id``.
    """
    funded_runs = runs.where(finite_or_null("initial_capital") > 0).select(
        "run_id", "strategy", "cost_bps", "initial_capital", "baseline_run_id"
    )
    valid_records = records.where(
        isnotnull(finite_or_null("equity")) & isnotnull(finite_or_null("turnover"))
    )
    curves = valid_records.join(funded_runs, "run_id").withColumn(
        "cumulative_net", expr("equity / initial_capital")
    )
    return with_net_returns(curves, ARCHIVED_RUN_KEY)


def restated_curves(
    runs: DataFrame, records: DataFrame, costs_bps: Sequence[float]
) -> DataFrame:
    """Return valid curves of finite-cost runs, ``as_run`` and restated at each of ``costs_bps``.

    Trading costs scale each date's equity by ``1 - cost * turnover``. Restating replaces that
    factor with the ``scenario``'s and compounds the ratio. A date on which either factor is not
    positive contributes no adjustment.
    """
    scenarios = {
        "as_run": "cost_bps",
        **{f"{cost:g}bps": f"{cost}d" for cost in costs_bps},
    }

    def compute_cost_adjustment(cost: str) -> Column:
        new = f"(1e4 - {cost} * turnover)"
        old = "(1e4 - cost_bps * turnover)"
        factor = expr(f"if(least({new}, {old}) > 0, {new} / {old}, 1)")
        return product(factor).over(so_far("run_id"))

    adjustments = map_from_arrays(
        lit(list(scenarios)), array(*map(compute_cost_adjustment, scenarios.values()))
    )
    records = spread(records, ARCHIVED_RUN_KEY, records.count() * len(scenarios))
    restated = (
        get_valid_curves(runs.where(isnotnull(finite_or_null("cost_bps"))), records)
        .withColumn("growths", adjustments)
        .select("*", explode("growths").alias("scenario", "growth"))
        .withColumn("equity", expr("equity * growth"))
        .withColumn("cumulative_net", expr("equity / initial_capital"))
    )
    return with_net_returns(restated.drop("growths", "growth"), SCENARIO_KEY)


def align_with_baselines(curves: DataFrame) -> DataFrame:
    """Align each run's growth and drawdown with its baseline's over the union of their dates.

    Each curve is shuffled as a single row, whose size is bounded by the trading calendar. The join
    key is salted to avoid skew when many runs share a baseline.
    """
    point_sql = "struct(date, struct(cumulative_net AS growth, drawdown))"
    packed_curves = (
        with_drawdown(curves, ARCHIVED_RUN_KEY)
        .groupBy("run_id", "baseline_run_id")
        .agg(
            expr(f"map_from_entries(collect_list({point_sql})) AS points"),
            max_drawdown_pct().alias("worst"),
        )
    )
    baselines = packed_curves.selectExpr(
        "run_id AS baseline_run_id",
        "points AS baseline_points",
        "worst AS baseline_worst",
    )
    runs, baselines = salt_skewed_keys(
        packed_curves, baselines, ["baseline_run_id"], ARCHIVED_RUN_KEY, SLICE_RUNS
    )
    pairs_sql = (
        "map_zip_with(points, baseline_points, (date, own, base) -> struct(own, base))"
    )
    return (
        runs.join(force_shuffle_join(baselines), ["baseline_run_id", "slice"])
        .selectExpr("*", f"explode({pairs_sql}) AS (date, pair)")
        .selectExpr(
            "run_id",
            "baseline_run_id",
            "date",
            "pair.own.growth",
            "pair.own.drawdown",
            "worst AS worst_drawdown_pct",
            "pair.base.growth AS baseline_growth",
            "pair.base.drawdown AS baseline_drawdown",
            "baseline_worst AS baseline_worst_drawdown_pct",
        )
    )


def relative_performance(curves: DataFrame) -> DataFrame:
    """Compute each run's excess return, tracking error, information ratio and beta.

    Metrics are relative to the run's baseline, using returns between the dates on which both have
    positive equity.
    """
    positive_curves = curves.where("equity > 0")
    baselines = positive_curves.selectExpr(
        "run_id AS baseline_run_id", "date", "equity AS baseline_equity"
    )
    window = history("run_id")
    returns = positive_curves.join(
        force_shuffle_join(baselines), ["baseline_run_id", "date"]
    ).select(
        "run_id",
        "baseline_run_id",
        (col("equity") / lag("equity").over(window) - 1).alias("own"),
        (col("baseline_equity") / lag("baseline_equity").over(window) - 1).alias(
            "base"
        ),
    )
    moments = returns.groupBy("run_id", "baseline_run_id").agg(
        expr("count(own) AS n_returns"),
        expr("avg(own - base) AS excess"),
        expr("stddev_samp(own - base) AS spread"),
        expr("covar_samp(own, base) AS covariance"),
        expr("stddev_samp(base) AS base_spread"),
    )
    return moments.where("n_returns >= 2").selectExpr(
        "run_id",
        "baseline_run_id",
        "n_returns",
        f"100 * {TRADING_DAYS} * excess AS excess_return_pct",
        f"100 * sqrt({TRADING_DAYS}) * spread AS tracking_error_pct",
        f"if(spread > {MIN_DEVIATION}, excess_return_pct / tracking_error_pct, NULL)"
        " AS information_ratio",
        f"if(base_spread > {MIN_DEVIATION}, covariance / pow(base_spread, 2), NULL) AS beta",
    )


def best_runs_by_quarter(
    curves: DataFrame, top_n: int = 10, min_rows: int = QUARTER_ROWS
) -> DataFrame:
    """Return each quarter's top runs by prior Sharpe ratio, with their out-of-sample Sharpe ratio.

    A candidate needs at least ``min_rows`` earlier rows and must be active in the previous quarter.
    Spark limits every partition to ``top_n`` rows per quarter before the final ranking.
    """
    window = so_far("run_id")
    daily_sharpe = try_divide(
        avg("net_ret").over(window), stddev_samp("net_ret").over(window)
    )
    quarterly_stats = (
        curves.withColumns(
            {
                "sharpe_so_far": zero_if_null(daily_sharpe * ANNUALIZATION_FACTOR),
                "n_so_far": count("*").over(window),
            }
        )
        .groupBy("run_id", trunc("date", "quarter").alias("quarter"))
        .agg(
            F.max("n_so_far").alias("n_so_far"),
            max_by("sharpe_so_far", "date").alias("past_sharpe"),
            when(count("*") >= 2, sharpe()).alias("sharpe"),
        )
    )
    next_quarter = lead(struct("quarter", "sharpe")).over(
        history("run_id").orderBy("quarter")
    )
    candidates = (
        quarterly_stats.withColumn("following", next_quarter)
        .where(col("n_so_far") >= min_rows)
        .selectExpr(
            "add_months(quarter, 3) AS quarter_start",
            "run_id",
            "past_sharpe",
            "if(following.quarter = quarter_start, following.sharpe, NULL) AS test_sharpe",
        )
    )
    rank_window = Window.partitionBy("quarter_start").orderBy(
        desc("past_sharpe"), "run_id"
    )
    observed_quarters = curves.select(
        trunc("date", "quarter").alias("quarter_start")
    ).distinct()
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .join(broadcast_date_table(observed_quarters), "quarter_start")
        .select("quarter_start", "place", "run_id", "past_sharpe", "test_sharpe")
    )


def get_latest_results(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records of each strategy's latest finished run, ignoring runs without records."""
    finished_runs = runs.where("finished_at IS NOT NULL").join(
        records.select("run_id").distinct(), "run_id", "left_semi"
    )
    order_by = ("finished_at", "run_id")
    latest_runs = get_latest_rows(
        finished_runs.select("strategy", *order_by), ["strategy"], order_by
    )
    return records.join(latest_runs, "run_id").select(
        "strategy", "date", "run_id", "equity", "turnover"
    )
