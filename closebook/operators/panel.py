"""Cleaning and reshaping the panel: a long-format table with one row per ticker and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    last,
    lead,
    posexplode,
    row_number,
    sequence,
    sort_array,
    try_divide,
    when,
)

from closebook.functions.names import get_columns
from closebook.functions.numeric import finite_or_null
from closebook.functions.rolling import history, so_far
from closebook.operators.joins import broadcast_if_small, broadcast_date_table
from closebook.operators.keys import deduplicate, deduplicate_strict
from closebook.operators.partitions import spread
from closebook.schemas import BAR_KEY, VALUE_COLUMNS

MAX_FILL_ROWS = 5


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns({name: finite_or_null(name) for name in float_columns})


def clean_bars(bars: DataFrame) -> DataFrame:
    """Replace non-finite values with null and deduplicate by ticker and date.

    Operators that take a ``panel`` expect this form; those that take ``bars`` accept raw rows.
    Conflicting rows for the same ticker and date fail the job.
    """
    return deduplicate(nullify_non_finite(bars), BAR_KEY)


def get_closing_prices(bars: DataFrame) -> DataFrame:
    """Return cleaned ``ticker, date, close`` rows. No other column is read or compared."""
    return clean_bars(bars.select(*BAR_KEY, "close"))


def get_partitioned_closes(bars: DataFrame) -> DataFrame:
    """Return :func:`get_closing_prices` in partitions of bounded size, for per-ticker windows."""
    return spread(get_closing_prices(bars), ["ticker"], bars.count())


def deduplicate_bars_strict(bars: DataFrame, *columns: str) -> DataFrame:
    """Clean the bars and select the key and ``columns``. A conflict in any column fails the job."""
    return deduplicate_strict(nullify_non_finite(bars), BAR_KEY, columns)


def fill_short_gaps(
    panel: DataFrame, max_rows: int = MAX_FILL_ROWS, along: WindowSpec | None = None
) -> DataFrame:
    """Forward-fill prices and volumes over at most ``max_rows`` consecutive nulls.

    Longer gaps are partially filled, leading nulls are kept, and no rows are added. The ``along``
    window defaults to each ticker's rows in date order.
    """
    fill_window = (along or history("ticker")).rowsBetween(-max_rows, 0)
    fill_columns = [name for name in VALUE_COLUMNS if name in panel.columns]
    return panel.withColumns(
        {c: last(c, ignorenulls=True).over(fill_window) for c in fill_columns}
    )


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return the distinct dates across all tickers, numbered from 0 as ``day_no``."""
    dates = (
        bars.select("date")
        .distinct()
        .agg(sort_array(collect_list("date")).alias("dates"))
    )
    return dates.select(posexplode("dates").alias("day_no", "date"))


def get_calendar_positions(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the trading calendar position of every date in ``dates`` or ``calendar``.

    ``n_before`` counts calendar dates before the date, and ``n_through`` those on or before it.
    """
    all_dates = calendar.join(dates.select("date").distinct(), "date", "full")
    cumulative_count = count("day_no").over(so_far()).cast("int").alias("n_through")
    return all_dates.select("*", cumulative_count).selectExpr(
        "date", "n_through - int(day_no IS NOT NULL) AS n_before", "n_through"
    )


def align_to_calendar(bars: DataFrame) -> DataFrame:
    """Return one row per ticker and calendar date, with the forward-filled close as ``price``.

    Conflicting rows fail the job.
    """
    aligned = on_every_date(
        deduplicate_bars_strict(bars, "close"), build_trading_calendar(bars)
    )
    return aligned.select(*BAR_KEY, "has_row", "price", "price_date")


def on_every_date(
    panel: DataFrame, calendar: DataFrame, partition_by: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Densify a clean panel to cover every date from :func:`build_trading_calendar`.

    Adds ``has_row``, and the latest close as ``price`` with its ``price_date``. Each row is
    exploded over the dates up to the next row with the same ``partition_by`` key, which avoids
    cross joining tickers with dates and shuffling the generated rows.
    """
    last_day = calendar.agg(F.max("day_no")).scalar()
    window = history(*partition_by)
    passthrough_columns = get_columns(panel.drop("date", "close"))
    quote = expr("if(close IS NULL, NULL, struct(close, date))")
    spans = panel.join(broadcast_date_table(calendar), "date").select(
        *passthrough_columns,
        col("day_no").alias("row_day"),
        when(row_number().over(window) > 1, col("day_no"))
        .otherwise(0)
        .alias("from_day"),
        lead("day_no").over(window).alias("next_day"),
        last(quote, ignorenulls=True).over(so_far(*partition_by)).alias("quote"),
    )
    day_range = sequence("from_day", coalesce(col("next_day") - 1, last_day))
    return (
        spans.withColumn("day_no", explode(day_range))
        .join(broadcast_date_table(calendar), "day_no")
        .select(
            *passthrough_columns,
            "date",
            expr("day_no = row_day AS has_row"),
            expr("if(day_no >= row_day, quote.close, NULL) AS price"),
            expr("if(day_no >= row_day, quote.date, NULL) AS price_date"),
        )
    )


def filter_to_date_spans(
    panel: DataFrame, spans: DataFrame, warm_up_rows: int
) -> DataFrame:
    """Filter each ticker to its inclusive ``first_date`` to ``last_date`` in the stored ``spans``.

    Non-empty spans also include up to ``warm_up_rows`` preceding rows, flagged ``is_warm_up``.
    """
    window = history("ticker")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_near_span = ~lead("is_warm_up", warm_up_rows, False).over(window)
    return (
        panel.join(broadcast_if_small(spans), "ticker")
        .where("date <= last_date")
        .select(*get_columns(panel), expr("date < first_date AS is_warm_up"))
        .withColumn(
            "_is_needed", is_near_span & ~bool_and("is_warm_up").over(unbounded_window)
        )
        .where("_is_needed")
        .select(*BAR_KEY, "is_warm_up", *get_columns(panel.drop(*BAR_KEY)))
    )


def rebase(bars: DataFrame, level: float = 100.0) -> DataFrame:
    """Scale each ticker's closes to ``level`` on the first date of the whole panel.

    Tickers that list later have no base price, so their rebased values are null.
    """
    first_date = bars.agg(F.min("date")).scalar()
    base_price = F.max(when(col("date") == first_date, col("close")))
    rebased = try_divide("close", base_price.over(Window.partitionBy("ticker"))) * level
    return get_closing_prices(bars).select(*BAR_KEY, rebased.alias("rebased"))


def select_ticker(
    df: DataFrame, ticker: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return one ticker's rows. For stored tables, the filter is pushed down to the Parquet scan."""
    return df.where(col("ticker") == ticker).select(*columns)


def get_first_rows(panel: DataFrame, n_rows: int) -> DataFrame:
    """Return the earliest ``n_rows`` rows per ticker, numbered from 1 as ``row_no``."""
    numbered = panel.withColumn("row_no", row_number().over(history("ticker")))
    return numbered.where(col("row_no") <= n_rows)


def pivot_wide(
    bars: DataFrame, tickers: Sequence[str], value_column: str = "close"
) -> DataFrame:
    """Pivot to one row per calendar date and one column per given ticker, for charts and exports.

    Conflicting rows fail the job, even for tickers that were not requested.
    """
    return (
        deduplicate_bars_strict(bars, value_column)
        .groupBy("date")
        .pivot("ticker", [*tickers])
        .agg(F.max(value_column))
    )
