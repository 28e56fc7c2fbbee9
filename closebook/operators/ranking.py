"""Ranks and row numbers for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from closebook.sources.scratch import materialize

MAX_SORT_ROWS = 250_000


def with_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    *value_columns: str,
    max_sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Rank rows within their group by each of the non-null ``value_columns``.

    Adds a ``<column>_rank`` struct per column, which is identical for tied rows:

    - ``below``: the number of rows with a lower value
    - ``through``: the number of rows with a lower or equal value
    - ``sum_through``: the sum of those rows' values
    - ``size`` and ``sum``: the number of rows in the group and the sum of their values

    Group sizes are checked first. If none exceeds ``max_sort_rows``, each group is sorted in one
    task; otherwise groups are range-partitioned by value.
    """
    df = materialize(df)
    groups_fit_in_task = (
        df.groupBy(*group_by).count().where(col("count") > max_sort_rows).isEmpty()
    )
    ranked = df
    for column in value_columns:
        if groups_fit_in_task:
            ranked = _rank_by_window(ranked, group_by, column)
        else:
            ranked = ranked.join(
                _rank_by_range(df, group_by, column), [*group_by, column], "left"
            )
    return ranked


def number_rows(df: DataFrame, *order_by: str) -> DataFrame:
    """Assign a global 1-based ``row_no`` in sort order, without a single-partition window.

    Each range partition is numbered independently and offset by the row count of the preceding
    partitions. Salting by input partition lets rows with equal sort keys span several partitions.
    """
    partitioned = materialize(
        df.withColumn("_salt", spark_partition_id())
        .orderBy(*order_by, "_salt")
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_id"),
        )
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("n"), F.min("_id").alias("first_id"))
        .selectExpr(
            "_range", "sum(n) OVER (ORDER BY _range) - n - first_id + 1 AS _shift"
        )
    )
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    numbered = partitioned.join(broadcast(offsets), "_range")
    return numbered.select(expr("_id + _shift AS row_no"), *df.columns)


def _rank_by_window(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    cumulative_window = Window.partitionBy(*group_by).orderBy(column)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = struct(
        (F.rank().over(cumulative_window) - 1).cast("bigint").alias("below"),
        count("*").over(cumulative_window).alias("through"),
        F.sum(column).over(cumulative_window).alias("sum_through"),
        count("*").over(group_window).alias("size"),
        F.sum(column).over(group_window).alias("sum"),
    )
    return df.withColumn(f"{column}_rank", rank)


def _rank_by_range(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Rank each distinct value. Ties are aggregated first to avoid skewed range partitions."""
    value_counts = materialize(
        df.groupBy(*group_by, column)
        .agg(count("*").alias("_n"), F.sum(column).alias("_sum"))
        .repartitionByRange(*group_by, column)
        .withColumn("_range", spark_partition_id())
    )
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        value_counts.groupBy(*group_by, "_range")
        .agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
        .select(
            *group_by,
            "_range",
            coalesce(F.sum("_n").over(preceding_window), lit(0)).alias("_n_before"),
            coalesce(F.sum("_sum").over(preceding_window), lit(0)).alias("_sum_before"),
            F.sum("_n").over(group_window).alias("_size"),
            F.sum("_sum").over(group_window).alias("_total"),
        )
    )
    partition_window = Window.partitionBy(*group_by, "_range").orderBy(column)
    cumulative_count = col("_n_before") + F.sum("_n").over(partition_window)
    rank = struct(
        (cumulative_count - col("_n")).alias("below"),
        cumulative_count.alias("through"),
        (col("_sum_before") + F.sum("_sum").over(partition_window)).alias(
            "sum_through"
        ),
        col("_size").alias("size"),
        col("_total").alias("sum"),
    )
    with_offsets = value_counts.join(offsets, [*group_by, "_range"])
    return with_offsets.select(*group_by, column, rank.alias(f"{column}_rank"))
