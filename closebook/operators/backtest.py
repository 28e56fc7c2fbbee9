"""Backtests of strategies that assign weights across the whole panel.

Prices and weights already share a row, so the ledger's input comes from windows partitioned by
ticker, and any number of variants is settled in the same pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from closebook.functions.numeric import finite_or_null
from closebook.functions.performance import simple_return
from closebook.functions.rolling import history, so_far
from closebook.operators.joins import broadcast_date_table
from closebook.operators.keys import assert_rows
from closebook.operators.ledger import DEFAULT_CAPITAL, DEFAULT_COST_BPS, settle
from closebook.operators.panel import get_closing_prices, build_trading_calendar
from closebook.operators.partitions import spread
from closebook.schemas import BAR_KEY
from closebook.sources.scratch import materialize

RUN_KEY = ("strategy", "schedule", "cost_bps")

# Each schedule rebalances on the first trading date of its period.
SCHEDULES = {
    "daily": "date",
    "weekly": "trunc(date, 'week')",
    "monthly": "trunc(date, 'month')",
    "quarterly": "trunc(date, 'quarter')",
}


def backtest_panel(
    panel: DataFrame,
    strategies: Mapping[str, str],
    *,
    dates: DataFrame | None = None,
    schedules: Sequence[str] = ("daily",),
    costs_bps: Sequence[float] = (DEFAULT_COST_BPS,),
    capital: float = DEFAULT_CAPITAL,
    is_bucketed: bool = False,
) -> DataFrame:
    """Backtest each strategy under each schedule and cost, starting from ``capital`` in cash.

    A ticker is valued at its latest close and is sold at that price if it has no row on a
    rebalance date. Weight on a ticker without a positive price stays in cash.

    Args:
        panel: A clean panel with ``close`` and the weight columns.
        strategies: A mapping from strategy name to weight column.
        dates: A table whose ``date`` values are the sessions to run over; defaults to the
            panel's. Passing the raw bars avoids a pass over the weights, and passing only the
            later bars starts the backtest at their first date.
        is_bucketed: Whether the panel is bucketed by ticker, in which case the buckets serve as
            the partitions. Otherwise the panel is shuffled into partitions of bounded size.

    Returns:
        The ledger from :func:`~closebook.operators.ledger.settle` plus ``cumulative_net``, with a
        row per ``strategy``, ``schedule``, ``cost_bps`` and ``date``.
    """
    for column in strategies.values():
        if column not in panel.columns:
            raise ValueError(
                f"The input has no {column!r} column; apply a strategy first."
            )
    calendar = materialize(
        _build_rebalance_calendar(panel if dates is None else dates, schedules)
    )
    sessions = calendar.select(
        explode(lit(list(strategies))).alias("strategy"),
        "schedule",
        explode(lit(sorted({float(cost) for cost in costs_bps}))).alias("cost_bps"),
        "date",
        "is_rebalance",
        lit(float(capital)).alias("opening_equity"),
    )
    if not is_bucketed:
        panel = spread(panel, ["ticker"], panel.count() * len(schedules))
    ledger = settle(materialize(_legs(panel, strategies, calendar)), sessions, RUN_KEY)
    return ledger.withColumn("cumulative_net", try_divide("equity", "opening_equity"))


def buy_and_hold(
    bars: DataFrame,
    cost_bps: float = DEFAULT_COST_BPS,
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Backtest an equal-weight buy-and-hold portfolio of the tickers priced on the first date.

    Each close adds its change since the ticker's previous close to a running total, so halted or
    delisted tickers need no forward-filled rows.
    """
    first_date = bars.agg(F.min("date")).scalar()
    entry_price = when((col("date") == first_date) & expr("close > 0"), col("close"))
    preceding_window = history("ticker").rowsBetween(Window.unboundedPreceding, -1)
    price_columns = {
        "paid": F.max(entry_price).over(so_far("ticker")),
        "previous": last("close", ignorenulls=True).over(preceding_window),
    }
    daily_totals = (
        get_closing_prices(bars)
        .withColumns(price_columns)
        .groupBy("date")
        .agg(
            expr("coalesce(sum((close - previous) / paid), 0) AS moves"),
            expr("count_if(paid > 0 AND previous IS NULL) AS n_bought"),
        )
        .withColumn("moves", F.sum("moves").over(so_far()))
        .withColumn("n_held", F.max("n_bought").over(so_far()))
    )
    growth = expr(f"if(n_held > 0, 1 + moves / n_held - {cost_bps} / 1e4, 1)")
    curve = daily_totals.select(
        "date",
        (growth * capital).alias("equity"),
        expr("double(n_bought > 0) AS turnover"),
    )
    return curve.withColumns(
        {
            "net_ret": simple_return("equity", lag("equity").over(history())),
            "cumulative_net": try_divide("equity", lit(capital)),
        }
    )


def rebalance_dates(dates: DataFrame, schedule: str) -> DataFrame:
    """Return the ``date`` values in ``dates`` on which the schedule rebalances."""
    return (
        _build_rebalance_calendar(dates, [schedule])
        .where("is_rebalance")
        .select("date")
    )


def _build_rebalance_calendar(dates: DataFrame, schedules: Sequence[str]) -> DataFrame:
    """Build each schedule's calendar with a rebalance flag and the next rebalance's day number."""
    for name in schedules:
        if name not in SCHEDULES:
            raise ValueError(
                f"Unknown schedule {name!r}; choose from {', '.join(SCHEDULES)}."
            )
    periods = ", ".join(
        f"'{name}', {SCHEDULES[name]}" for name in dict.fromkeys(schedules)
    )
    days = build_trading_calendar(dates).selectExpr(
        "*", f"explode(map({periods})) AS (schedule, period)"
    )
    return days.selectExpr(
        "schedule",
        "date",
        "day_no",
        "day_no = min(day_no) OVER (PARTITION BY schedule, period) AS is_rebalance",
        "max(day_no) OVER (PARTITION BY schedule, period) + 1 AS next_rebalance",
    )


def _legs(
    panel: DataFrame, strategies: Mapping[str, str], calendar: DataFrame
) -> DataFrame:
    """Build a row per strategy, schedule, ticker and date with a nonzero held or target weight.

    Gaps in a ticker's history are forward-filled only up to the next rebalance, when the position
    is sold.
    """
    weights = {
        f"weight_{n}": finite_or_null(column)
        for n, column in enumerate(strategies.values())
    }
    fill_limits = calendar.groupBy("date", "day_no").agg(
        F.max("next_rebalance").alias("reach")
    )
    rows = (
        panel.select(*BAR_KEY, "close", *(w.alias(name) for name, w in weights.items()))
        .join(broadcast_date_table(fill_limits), "date", "left")
        .select(
            *BAR_KEY,
            *weights,
            "reach",
            last("close", ignorenulls=True).over(so_far("ticker")).alias("price"),
            col("day_no").alias("row_day"),
            lead("day_no").over(history("ticker")).alias("next_day"),
        )
    )
    filled = (
        assert_rows(
            rows, expr("(next_day = row_day) IS NOT TRUE"), "Conflicting rows", BAR_KEY
        )
        .withColumn(
            "day_no", expr("explode(sequence(row_day, least(reach, next_day - 1)))")
        )
        .drop("date")
        .join(broadcast_date_table(calendar), "day_no")
        .withColumn("can_buy", expr("is_rebalance AND day_no = row_day AND price > 0"))
        .withColumns(
            {name: expr(f"if(can_buy, coalesce({name}, 0), 0d)") for name in weights}
        )
    )
    preceding_window = history("ticker", "schedule").rowsBetween(
        Window.unboundedPreceding, -1
    )
    held_columns = {
        f"held_{name}": last(expr(f"if(is_rebalance, {name}, NULL)"), True).over(
            preceding_window
        )
        for name in ("price", *weights)
    }
    strategy_structs = (
        struct(
            lit(strategy).alias("strategy"),
            col(name).alias("weight"),
            expr(f"coalesce(held_{name}, 0)").alias("held_weight"),
        )
        for strategy, name in zip(strategies, weights, strict=True)
    )
    return (
        filled.withColumns(held_columns)
        .select(
            "schedule", "date", "price", "held_price", inline(array(*strategy_structs))
        )
        .where("weight != 0 OR held_weight != 0")
    )
