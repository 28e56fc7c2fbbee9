"""Join strategies that keep tasks balanced when join keys are skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from closebook.functions.names import get_columns
from closebook.operators.partitions import spread
from closebook.schemas import BAR_KEY
from closebook.sources.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_ROWS = 500_000
SLICE_ROWS = 50_000

_BUSIEST_KEYS = 10_000


def broadcast_date_table(rows: DataFrame) -> DataFrame:
    """Broadcast a table that has a fixed number of narrow rows per date.

    Its size does not depend on the number of tickers, portfolios or runs: a century has no
    more than 36,525 dates.
    """
    return broadcast(rows)


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting when both sides grow with the data.

    Spark estimates size from the compressed files, and millions of bars or weights can fit in a
    few megabytes.
    """
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Broadcast a materialized table of narrow rows if it is small, else force a shuffle join.

    Triggers a count unless ``n_rows`` is provided.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else force_shuffle_join(rows)


def apply_bloom_filter(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the keys in ``wanted``, plus false positives, without shuffling ``rows``.

    Uses a blocked Bloom filter in which each key sets four bits of one 64-bit word. It has at most
    ``MAX_BROADCAST_ROWS`` words and a false positive rate of about 1% at 2.5 million keys.
    """
    key_hash = f"xxhash64({key})"
    word_index = F.expr(f"pmod({key_hash}, {max(MAX_BROADCAST_ROWS, 1)})")
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (40, 46, 52, 58)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def salt_skewed_keys(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    slice_by: Sequence[str],
    rows_per_bucket: int,
    demand: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, ``slice``, to both sides of a lookup, to be joined on along with ``key``.

    The ``rows`` of a skewed key are hashed on ``slice_by`` into salt buckets of about
    ``rows_per_bucket`` rows, and that key's rows in ``table`` are replicated to every bucket. A
    key outside the top ``_BUSIEST_KEYS`` has less than ``1 / _BUSIEST_KEYS`` of the rows and gets
    a single bucket.

    Pass a precomputed ``count`` of rows per key as ``demand`` to avoid recounting.
    """
    key = list(key)
    demand = rows.groupBy(*key).count() if demand is None else demand
    bucket_counts = demand.select(
        *key, ceil(col("count") / rows_per_bucket).alias("_slices")
    )
    skewed_keys = broadcast(
        bucket_counts.where("_slices > 1")
        .orderBy(desc("_slices"), *key)
        .limit(_BUSIEST_KEYS)
    )
    n_buckets = coalesce("_slices", lit(1))
    salt = pmod(xxhash64(*slice_by), n_buckets)
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    return (
        rows.join(skewed_keys, key, "left").select(*rows.columns, salt.alias("slice")),
        table.join(skewed_keys, key, "left").select(
            *table.columns, all_salts.alias("slice")
        ),
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    slice_by: Sequence[str],
    how: str = "left",
    demand: DataFrame | None = None,
    load: int | None = None,
) -> DataFrame:
    """Run a salted shuffle join that limits each task to roughly ``SLICE_ROWS`` rows per key.

    For wide output rows, pass ``load`` to size the partitions. It is the total data volume,
    expressed as an equivalent number of narrow rows.
    """
    rows, table = salt_skewed_keys(rows, table, key, slice_by, SLICE_ROWS, demand)
    if load is not None:
        rows, table = (spread(side, [*key, "slice"], load) for side in (rows, table))
    return rows.join(force_shuffle_join(table), [*key, "slice"], how).drop("slice")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    slice_by: Sequence[str],
    how: str = "left",
    demand: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Join to a materialized table of ``n_rows`` narrow rows: broadcast if small, else salted."""
    if (table.count() if n_rows is None else n_rows) <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), list(key), how)
    return salted_join(rows, table, key, slice_by, how, demand)


def sized_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    slice_by: Sequence[str],
    how: str = "left",
    demand: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Run a :func:`lookup` for narrow ``rows``, sizing salted partitions by total row count."""
    n_rows = table.count() if n_rows is None else n_rows
    if n_rows <= MAX_BROADCAST_ROWS:
        return lookup(rows, table, key, slice_by, how, n_rows=n_rows)
    demand = materialize(rows.groupBy(*key).count()) if demand is None else demand
    total_rows = n_rows + (demand.agg(F.sum("count")).first()[0] or 0)
    return salted_join(rows, table, key, slice_by, how, demand, total_rows)


def with_group_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    slice_by: Sequence[str],
    join_fn: Callable[..., DataFrame] = lookup,
    **aggs: Column,
) -> DataFrame:
    """Add aggregates over ``group_cols`` to each row, handling skewed groups.

    Adaptive query execution does not split a skewed join against an aggregate, so this uses
    :func:`lookup`. For narrow rows, ``join_fn`` can be :func:`sized_lookup`.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggs.items())
    per_group, metrics = materialize_with_metrics(
        rows.groupBy(*group_cols).agg(count("*").alias("count"), *agg_exprs),
        n_rows=count("*"),
    )
    joined = join_fn(
        rows, per_group.drop("count"), group_cols, slice_by, demand=per_group, **metrics
    )
    return joined.select(*rows.columns, *aggs)


def filter_by_changed_keys(
    stored: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of a large stored table whose ``key`` appears in ``changes``.

    A range filter on the first key column enables file skipping. Small change sets are broadcast
    to avoid shuffling the stored table.
    """
    keys = materialize(changes.select(*key).distinct())
    min_key, max_key = keys.agg(F.min(key[0]), F.max(key[0])).first()
    pruned = stored.where(col(key[0]).between(min_key, max_key))
    return pruned.join(broadcast_if_small(keys), list(key), "left_semi").select(
        *stored.columns
    )


def with_date_aggregates(rows: DataFrame, **aggs: Column) -> DataFrame:
    """Add per-date aggregates to each row.

    A window partitioned by date would put an entire cross-section in one task. Broadcasting the
    aggregates avoids shuffling the rows.
    """
    per_date = rows.groupBy("date").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return rows.join(broadcast_date_table(per_date), "date", "left").select(
        *get_columns(rows), *aggs
    )


def join_latest_bar(
    rows: DataFrame,
    bars: DataFrame,
    slice_by: Sequence[str],
    expand_fn: Callable[[DataFrame], DataFrame] | None = None,
    n_bars: int | None = None,
) -> DataFrame:
    """As-of join each row to its ticker's latest bar on or before the row's date.

    The result is partitioned by ``ticker`` and the ``slice`` column from :func:`salt_skewed_keys`.
    ``expand_fn`` can add rows within those partitions before matching, so the added rows are not
    shuffled. Its input also includes the bars, as rows that are null except for ticker and date.

    The bars are counted to size the partitions unless an upper bound ``n_bars`` is provided.
    """
    return _asof_join(
        rows, bars, slice_by, [asc("date"), isnull("_bar")], expand_fn, n_bars
    )


def join_next_bar(
    rows: DataFrame, bars: DataFrame, slice_by: Sequence[str]
) -> DataFrame:
    """Like :func:`join_latest_bar`, but match the ticker's first bar after each row's date."""
    return _asof_join(rows, bars, slice_by, [desc("date"), isnotnull("_bar")])


def _asof_join(
    rows: DataFrame,
    bars: DataFrame,
    slice_by: Sequence[str],
    order: Sequence[Column],
    expand_fn: Callable[[DataFrame], DataFrame] | None = None,
    n_bars: int | None = None,
) -> DataFrame:
    """Union rows with their ticker's bars, sort by ``order`` and forward-fill the bar values."""
    bar_struct = struct(*(name for name in bars.columns if name not in BAR_KEY)).alias(
        "_bar"
    )
    key_counts, metrics = materialize_with_metrics(
        rows.groupBy("ticker").count(), n_rows=F.sum("count")
    )
    n_rows = (metrics["n_rows"] or 0) + (bars.count() if n_bars is None else n_bars)
    bars = bars.select(*BAR_KEY, bar_struct)
    rows, bars = salt_skewed_keys(
        rows, bars, ["ticker"], slice_by, SLICE_ROWS, key_counts
    )
    combined = spread(
        rows.unionByName(bars, allowMissingColumns=True), ["ticker", "slice"], n_rows
    )
    window = Window.partitionBy("ticker", "slice").orderBy(*order)
    match = last("_bar", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        (expand_fn(combined) if expand_fn else combined)
        .withColumn("_match", match)
        .where("_bar IS NULL")
        .select(*rows.columns, "_match.*")
    )
