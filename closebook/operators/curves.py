"""Returns, drawdowns and summary metrics for the equity curves of any backtest.

A curve has one row per ``date`` with its ``equity``; ``run_key`` lists its identifying columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    struct,
    trunc,
    when,
)

from closebook.functions import performance
from closebook.functions.performance import ANNUALIZATION_FACTOR, simple_return
from closebook.functions.rolling import history, moving_average, rolling_stddev, so_far

QUARTER_ROWS = 63
# A daily standard deviation up to this value is rounding noise, e.g. during an all-cash period.
MIN_DEVIATION = 1e-8

METRICS = {
    "n_days": lambda: count("*"),
    "first_date": lambda: F.min("date"),
    "last_date": lambda: F.max("date"),
    "final_equity": lambda: max_by("equity", "date"),
    "total_return_pct": performance.total_return_pct,
    "cagr_pct": performance.cagr_pct,
    "volatility_pct": performance.volatility_pct,
    "sharpe": performance.sharpe,
    "sortino": performance.sortino,
    "avg_turnover_pct": performance.avg_turnover_pct,
    "total_cost": lambda: F.sum("cost"),
    "max_drawdown_pct": performance.max_drawdown_pct,
    "best_day_pct": lambda: F.max("net_ret") * 100,
    "worst_day_pct": lambda: F.min("net_ret") * 100,
}
HEADLINE_METRICS = ("total_return_pct", "volatility_pct", "sharpe", "avg_turnover_pct")


def with_net_returns(curves: DataFrame, run_key: Sequence[str]) -> DataFrame:
    """Add ``net_ret``, the simple return since the previous row; 0 on a run's first row."""
    previous_equity = lag("equity").over(history(*run_key))
    return curves.withColumn("net_ret", simple_return("equity", previous_equity))


def with_drawdown(curves: DataFrame, run_key: Sequence[str]) -> DataFrame:
    """Add the running ``peak_equity`` and ``drawdown``, which is null unless the peak is positive."""
    return curves.withColumn(
        "peak_equity", F.max("equity").over(so_far(*run_key))
    ).withColumn(
        "drawdown",
        expr("if(peak_equity > 0, (equity - peak_equity) / peak_equity, NULL)"),
    )


def summarize_runs(
    curves: DataFrame, run_key: Sequence[str], metrics: Sequence[str] = HEADLINE_METRICS
) -> DataFrame:
    """Aggregate the named :data:`METRICS` to one row per run, including days spent in cash."""
    aggregates = (METRICS[name]().alias(name) for name in metrics)
    return with_drawdown(curves, run_key).groupBy(*run_key).agg(*aggregates)


def summarize_by_month(curves: DataFrame, run_key: Sequence[str]) -> DataFrame:
    """Compute monthly return and total turnover; the first month starts at ``initial_capital``."""
    month_start = trunc("date", "month").alias("month_start")
    monthly = curves.groupBy(*run_key, "initial_capital", month_start).agg(
        count("*").alias("n_days"),
        max_by("equity", "date").alias("equity"),
        F.sum("turnover").alias("turnover"),
    )
    previous_equity = lag("equity").over(history(*run_key).orderBy("month_start"))
    return monthly.withColumn(
        "base", coalesce(previous_equity, "initial_capital")
    ).selectExpr(
        *run_key,
        "month_start",
        "n_days",
        "if(base > 0, 100 * (equity / base - 1), NULL) AS return_pct",
        "turnover",
    )


def find_drawdown_periods(curves: DataFrame, run_key: Sequence[str]) -> DataFrame:
    """Return each drawdown period with its peak, trough and recovery dates, duration and depth."""
    window = history(*run_key)
    flagged = with_drawdown(curves, run_key).withColumn(
        "is_under", expr("peak_equity > 0 AND equity < peak_equity")
    )
    date_columns = {
        "peak_date": F.max(expr("if(is_under, NULL, date)")).over(so_far(*run_key)),
        "next_date": lead("date").over(window),
    }
    return (
        flagged.withColumns(date_columns)
        .where("is_under")
        .groupBy(*run_key, "peak_date")
        .agg(
            F.min(struct("equity", "date"))["date"].alias("trough_date"),
            max_by("next_date", "date").alias("recovery_date"),
            count("*").alias("n_days"),
            performance.max_drawdown_pct().alias("depth_pct"),
        )
    )


def rolling_risk(
    curves: DataFrame, run_key: Sequence[str], window_size: int = QUARTER_ROWS
) -> DataFrame:
    """Compute annualized volatility and Sharpe ratio over the last ``window_size`` net returns."""
    moments = curves.select(
        *run_key,
        "date",
        moving_average("net_ret", window_size, by=run_key).alias("mean"),
        rolling_stddev("net_ret", window_size, by=run_key).alias("spread"),
    )
    has_variance = col("spread") > MIN_DEVIATION
    return moments.where("mean IS NOT NULL").select(
        *run_key,
        "date",
        when(has_variance, col("spread") * (100 * ANNUALIZATION_FACTOR))
        .otherwise(0.0)
        .alias("volatility_pct"),
        when(has_variance, expr("mean / spread") * ANNUALIZATION_FACTOR)
        .otherwise(0.0)
        .alias("sharpe"),
    )
