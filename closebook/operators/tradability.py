"""Audit backtest trades for stale prices and insufficient market volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from closebook.operators.joins import (
    broadcast_date_table,
    join_latest_bar,
    apply_bloom_filter,
)
from closebook.operators.panel import (
    MAX_FILL_ROWS,
    clean_bars,
    get_calendar_positions,
    build_trading_calendar,
)
from closebook.operators.partitions import spread
from closebook.schemas import BAR_KEY
from closebook.sources.scratch import materialize


def audit_trades(
    trades: DataFrame, bars: DataFrame, max_age: int = MAX_FILL_ROWS
) -> DataFrame:
    """Compute total and potentially unexecutable traded value per portfolio and ticker.

    A price is *carried* if the trade date has no close, and *stale* if the close used is more
    than ``max_age`` trading days old. For trades with a same-day close, shares exceeding the bar's
    volume are *over volume*; a null or negative volume sets no limit. Trade value is
    ``share_change`` times ``price``.
    """
    trades = materialize(
        trades.select("portfolio_id", *BAR_KEY, "price", "share_change")
    )
    # Attach a staleness cutoff date to each trade, so the bars need no calendar index.
    cutoff_date = F.min("date").over(
        Window.orderBy("n_through").rangeBetween(-max_age, 0)
    )
    cutoffs = get_calendar_positions(trades, build_trading_calendar(bars)).select(
        "date", cutoff_date.alias("fresh_from")
    )
    trades_with_cutoff = trades.join(broadcast_date_table(materialize(cutoffs)), "date")
    n_bars = bars.count()
    filtered_bars = apply_bloom_filter(bars, trades, "ticker").select(
        *BAR_KEY, "close", "volume"
    )
    # Duplicate bars are rare, so map-side aggregation would only add checksums to each row.
    quotes = (
        clean_bars(spread(filtered_bars, BAR_KEY, n_bars))
        .where("close IS NOT NULL AND date IS NOT NULL")
        .selectExpr(*BAR_KEY, "volume", "date AS quoted_on")
    )
    excess_sql = "greatest(abs(share_change) - volume, 0) * abs(price)"
    return (
        join_latest_bar(trades_with_cutoff, quotes, ["portfolio_id"], n_bars=n_bars)
        .withColumn("trade_value", expr("share_change * price"))
        .groupBy("portfolio_id", "ticker", "slice")
        .agg(
            expr("sum(abs(trade_value)) AS traded_value"),
            expr("sum(if(quoted_on < date, abs(trade_value), 0)) AS carried_value"),
            expr("sum(if(quoted_on < fresh_from, abs(trade_value), 0)) AS stale_value"),
            expr(
                f"sum(if(quoted_on = date AND volume >= 0, {excess_sql}, 0)) AS over_volume_value"
            ),
        )
        .drop("slice")
    )
