"""Validate and deduplicate vendor deliveries (retries, revisions) to one bar per ticker and day."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    substring,
    when,
    xxhash64,
)

from closebook.functions.dates import parse_trading_date
from closebook.functions.names import get_columns, named
from closebook.functions.numeric import finite_or_null
from closebook.functions.rolling import history
from closebook.operators.joins import lookup
from closebook.operators.keys import get_latest_rows
from closebook.operators.panel import nullify_non_finite
from closebook.operators.pruning import KeyFilter
from closebook.schemas import BAR_COLUMNS, BAR_KEY, PRICE_COLUMNS, VALUE_COLUMNS

HISTORY_START = datetime.date(2015, 1, 1)
HISTORY_END = datetime.date(2024, 1, 1)

# Sort columns that determine the latest version when a bar is delivered more than once.
VERSION_ORDER = ("fetched_at", "bar_id")
DOWNLOAD_ORDER = ("fetched_at", "file_id", "line_no")

# Predicates that flag an invalid bar, evaluated on finite prices. A null result is not a violation.
VALIDATION_RULES = {
    "bad_date": "date IS NULL",
    "unlisted_ticker": "is_listed IS NULL",
    "missing_close": "price.close IS NULL",
    "non_positive_price": f"least({', '.join(f'price.{name}' for name in PRICE_COLUMNS)}) <= 0",
    "high_below_low": "price.high < price.low",
    "outside_range": (
        "greatest(price.open, price.close) > price.high"
        " OR least(price.open, price.close) < price.low"
    ),
    "negative_volume": "volume < 0",
}

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def with_trading_date(deliveries: DataFrame) -> DataFrame:
    """Add ``date``, parsed from ``bar_time``, or null if it cannot be parsed."""
    return deliveries.withColumn("date", parse_trading_date("bar_time"))


def filter_by_date_range(
    deliveries: DataFrame,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Return deliveries with a valid ``date`` from ``start`` (inclusive) to ``end`` (exclusive).

    A valid ``bar_time`` starts with its date and sorts in date order, so the range filter is
    applied to the raw string. This enables predicate pushdown to the Parquet reader.
    """
    if start:
        deliveries = deliveries.where(col("bar_time") >= start.isoformat())
    if end:
        deliveries = deliveries.where(col("bar_time") < end.isoformat())
    # The explode prevents Catalyst from inlining the date parsing into the filter below.
    parsed = deliveries.withColumn(
        "date", explode(array(parse_trading_date("bar_time")))
    )
    return parsed.where("date IS NOT NULL")


def filter_to_universe(
    deliveries: DataFrame, universe: DataFrame, slice_by: Sequence[str] = ("bar_id",)
) -> DataFrame:
    """Return the delivered bars or files whose ticker exactly matches one in the universe."""
    ticker_filter = KeyFilter(universe)
    return ticker_filter.confirm(ticker_filter.narrow(deliveries), slice_by)


def get_latest_versions(
    bars: DataFrame,
    universe: DataFrame | None = None,
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest full row per ticker and date, with non-finite numbers set to null.

    If ``universe`` is given, tickers outside it are filtered out before the shuffle.
    """
    if universe is None:
        return nullify_non_finite(
            get_latest_rows(bars.drop("bar_time"), BAR_KEY, order)
        )
    ticker_filter = KeyFilter(universe)
    return ticker_filter.confirm(
        get_latest_versions(ticker_filter.narrow(bars), order=order)
    )


def find_missing_tickers(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the universe tickers missing from ``bars``, with how many times each is listed."""
    by_ticker = universe.where("ticker IS NOT NULL").groupBy("ticker")
    return by_ticker.agg(count("*").alias("n_entries")).join(
        bars.select("ticker").distinct(), "ticker", "left_anti"
    )


def compute_panel_upserts(
    panel: DataFrame, versions: DataFrame, in_place: bool = False
) -> DataFrame:
    """Return the bars that the incoming ``versions`` insert into or update in the panel.

    An incoming null never overwrites a stored value. ``action`` is ``inserted`` or ``updated``,
    and ``moves_close`` is true if the bar is new or its close changed.

    With ``in_place``, return the full panel instead, partitioned by ticker. Bars that are new or
    have a changed close are flagged ``is_changed`` and have null in any extra columns; all other
    bars keep their stored values.
    """
    if in_place:
        return _merge_delivered_bars(panel, versions)
    stored = panel.select(*BAR_KEY, struct(*VALUE_COLUMNS).alias("stored"))
    merged = versions.join(stored, list(BAR_KEY), "left").selectExpr(
        *BAR_KEY,
        *(f"coalesce({c}, stored.{c}) AS {c}" for c in VALUE_COLUMNS),
        "stored",
    )
    changed = merged.where(~struct(*VALUE_COLUMNS).eqNullSafe(col("stored")))
    return changed.selectExpr(
        *BAR_COLUMNS,
        "if(stored IS NULL, 'inserted', 'updated') AS action",
        "stored IS NULL OR close IS DISTINCT FROM stored.close AS moves_close",
    )


def _merge_delivered_bars(panel: DataFrame, versions: DataFrame) -> DataFrame:
    """Upsert by sorting each delivered bar directly after its stored bar and merging the pair."""
    delivered = versions.select(*BAR_COLUMNS, lit(True).alias("_delivered"))
    combined = panel.withColumn("_delivered", lit(False)).unionByName(
        delivered, allowMissingColumns=True
    )
    window = history("ticker").orderBy("date", "_delivered")
    has_stored_bar = lag("date").over(window).eqNullSafe(col("date"))
    close_changed = isnotnull("close") & ~lag("close").over(window).eqNullSafe(
        col("close")
    )
    is_changed = col("_delivered") & (~has_stored_bar | close_changed)

    def merge_column(name: str) -> Column:
        stored = when(has_stored_bar, lag(named(name)).over(window))
        new = coalesce(named(name), stored) if name in VALUE_COLUMNS else named(name)
        return (
            when(is_changed, new).when(col("_delivered"), stored).otherwise(named(name))
        )

    values = {name: merge_column(name) for name in panel.columns if name not in BAR_KEY}
    return (
        combined.withColumns(
            {**values, "is_changed": is_changed, "_next": lead("date").over(window)}
        )
        .where("_next IS DISTINCT FROM date")
        .select(*get_columns(panel), "is_changed")
    )


def with_rule_violations(deliveries: DataFrame, universe: DataFrame) -> DataFrame:
    """Drop exact duplicates and add ``broken_rules``, the validation rules each bar violates."""
    listed_tickers = (
        universe.select("ticker").distinct().withColumn("is_listed", lit(True))
    )
    rule_exprs = ", ".join(
        f"if({rule}, '{name}', '')" for name, rule in VALIDATION_RULES.items()
    )
    return (
        lookup(deliveries.distinct(), listed_tickers, ["ticker"], slice_by=["bar_id"])
        .transform(with_trading_date)
        .withColumn(
            "price",
            struct(*(finite_or_null(name).alias(name) for name in PRICE_COLUMNS)),
        )
        .selectExpr(
            *deliveries.columns,
            f"array_remove(array({rule_exprs}), '') AS broken_rules",
        )
    )


def find_duplicate_keys(deliveries: DataFrame) -> DataFrame:
    """Return the (ticker, date) keys delivered more than once, summarizing close revisions."""
    versions = (
        filter_by_date_range(deliveries)
        .groupBy(*BAR_KEY, *VERSION_ORDER, finite_or_null("close").alias("close"))
        .agg(count("*").alias("n_copies"))
    )
    sort_key = f"if(close IS NULL, NULL, struct({', '.join(VERSION_ORDER)}))"
    key_stats = versions.groupBy(*BAR_KEY).agg(
        F.sum("n_copies").alias("n_rows"),
        count("*").alias("n_deliveries"),
        count_distinct("close").alias("n_closes"),
        expr(f"min_by(close, {sort_key}) AS first_close"),
        expr(f"max_by(close, {sort_key}) AS latest_close"),
    )
    return key_stats.where("n_rows > 1").withColumn("is_revised", expr("n_closes > 1"))


def estimate_coverage(deliveries: DataFrame) -> DataFrame:
    """Estimate distinct tickers and ticker-days per month, per year and overall (``all``).

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    monthly_sketches = (
        filter_by_date_range(deliveries)
        .groupBy(substring("bar_time", 1, 7).alias("month"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", expr("explode(array(month, left(month, 4), 'all'))")
        )
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("approx_tickers"),
            hll_sketch_estimate(hll_union_agg("bars")).alias("approx_bars"),
        )
    )
