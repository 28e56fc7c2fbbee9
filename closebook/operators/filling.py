"""Forward-fill short gaps in data that can have multiple rows per ticker and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    count,
    desc,
    explode,
    row_number,
    spark_partition_id,
)

from closebook.operators.joins import lookup
from closebook.operators.panel import MAX_FILL_ROWS, fill_short_gaps
from closebook.operators.ranking import MAX_SORT_ROWS
from closebook.sources.scratch import materialize, materialize_with_metrics


def forward_fill_versions(
    bars: DataFrame, order: Sequence[str], max_sort_rows: int = MAX_SORT_ROWS
) -> DataFrame:
    """Apply :func:`closebook.operators.panel.fill_short_gaps`, sorting by the ``order`` columns.

    When all bar versions are retained, a ticker's row count is not bounded by the number of dates.
    Tickers with more than ``max_sort_rows`` rows are range-partitioned, with the same result.
    """
    bars = materialize(bars)
    skewed_keys, metrics = materialize_with_metrics(
        bars.groupBy("ticker").count().where(col("count") > max_sort_rows),
        n_rows=count("*"),
    )
    window = Window.partitionBy("ticker").orderBy(*order)
    if not metrics["n_rows"]:
        return fill_short_gaps(bars, along=window)
    unskewed, skewed = (
        lookup(bars, skewed_keys, ["ticker"], order, how, **metrics)
        for how in ("anti", "semi")
    )
    return fill_short_gaps(unskewed, along=window).unionByName(
        _fill_by_range_partition(skewed, order)
    )


def _fill_by_range_partition(bars: DataFrame, order: Sequence[str]) -> DataFrame:
    """Forward-fill within range partitions, copying the preceding rows into each as overlap."""
    sort_key = ["ticker", *order]
    partitioned = materialize(
        bars.repartitionByRange(*sort_key).withColumn("_range", spark_partition_id())
    )
    rank_from_end = row_number().over(
        Window.partitionBy("_range").orderBy(*map(desc, sort_key))
    )
    tail_rows = partitioned.withColumn("_age", rank_from_end).where(
        col("_age") <= MAX_FILL_ROWS
    )
    # There are only a few tail rows per shuffle partition, so a single task can sort them.
    target_partitions = collect_set("_range").over(
        Window.orderBy(*sort_key).rowsBetween(1, MAX_FILL_ROWS)
    )
    overlap = (
        tail_rows.withColumn("_reached", target_partitions)
        .withColumn("_range", explode(array_remove("_reached", col("_range"))))
        .drop("_reached")
    )
    window = Window.partitionBy("_range", "ticker").orderBy(*order)
    filled = fill_short_gaps(
        partitioned.unionByName(overlap, allowMissingColumns=True), along=window
    )
    return filled.where("_age IS NULL").drop("_range", "_age")
