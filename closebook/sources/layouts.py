"""Partitioning, clustering and bucketing layouts that reduce downstream I/O and shuffles.

A layout is a function that writes a DataFrame as Parquet to a new directory; :func:`scan` reads any
layout. Data skipping is left to Spark: partition pruning, bucket pruning and Parquet statistics.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    desc,
    row_number,
    trunc,
)
from pyspark.sql.types import StructType

from closebook.sources.files import Location

Layout = Callable[[DataFrame, str], None]

# Partition columns. They are null when scanning a layout that does not use them.
MONTH_COLUMN = "stored_month"
RECENT_COLUMN = "stored_recent"

# Ten years of data for this many tickers is about five million rows, a good size for one task.
TICKERS_PER_BUCKET = 2_000

_BUCKETS_FILE = "_BUCKETS"
# A lookup reads whole pages and their row group's dictionaries, so all three are kept small.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.row.count.limit": 65_536,
    "parquet.page.row.count.limit": 1_024,
    "parquet.dictionary.page.size": 16_384,
}


def partition_by(*columns: str) -> Layout:
    """Return a layout partitioned by ``columns``. With no columns, it writes the data as is."""
    return lambda df, path: df.write.partitionBy(*columns).parquet(path)


def cluster_by(*sort_columns: str) -> Layout:
    """Return a globally sorted layout for lookups by the first column. Hot keys can span files."""
    return lambda df, path: _sorted_writer(
        df.repartitionByRange(*sort_columns), *sort_columns
    ).parquet(path)


def partition_by_month(date_column: str, *sort_columns: str) -> Layout:
    """Return a layout partitioned by ``MONTH_COLUMN``: ``date_column`` truncated to the month."""

    def write(df: DataFrame, path: str) -> None:
        df = df.withColumn(MONTH_COLUMN, trunc(date_column, "month")).hint(
            "rebalance", MONTH_COLUMN
        )
        _sorted_writer(df, MONTH_COLUMN, *sort_columns).partitionBy(
            MONTH_COLUMN
        ).parquet(path)

    return write


def month_partition_filter(df: DataFrame, date_column: str) -> Column:
    """Return a filter that selects the :func:`partition_by_month` partitions covering ``df``."""
    return col(MONTH_COLUMN).isin(
        df.agg(collect_set(trunc(date_column, "month"))).first()[0]
    )


def partition_by_recency(n_rows: int) -> Layout:
    """Return a layout partitioned by ``RECENT_COLUMN``, true for each ticker's latest ``n_rows``.

    There is no date cutoff. If a row is among a ticker's latest ``n_rows`` across several writes,
    every copy of it is in a recent partition.
    """

    def write(df: DataFrame, path: str) -> None:
        recency_rank = row_number().over(
            Window.partitionBy("ticker").orderBy(desc("date"))
        )
        df = df.withColumn(RECENT_COLUMN, recency_rank <= n_rows)
        _sorted_writer(df, RECENT_COLUMN, "ticker", "date").partitionBy(
            RECENT_COLUMN
        ).parquet(path)

    return write


@dataclass(frozen=True)
class Buckets:
    """A bucketed layout with ``count`` sorted files.

    Aggregations, windows and joins on ``key`` do not shuffle the table. With a single key column,
    filters on that column read only the matching buckets.
    """

    count: int
    key: Sequence[str] = ("ticker",)
    order: Sequence[str] = ("date",)

    @classmethod
    def for_tickers(cls, df: DataFrame) -> "Buckets":
        """Size the layout by ticker count, with at least one bucket per core given enough tickers."""
        spark = df.sparkSession
        n_tickers = df.agg(approx_count_distinct("ticker")).first()[0]
        min_buckets = min(n_tickers, spark.sparkContext.defaultParallelism)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            min(
                max(math.ceil(n_tickers / TICKERS_PER_BUCKET), min_buckets, 1),
                max_buckets,
            )
        )

    @classmethod
    def found_in(cls, spark: SparkSession, path: str) -> "Buckets | None":
        """Return the bucket spec stored at ``path``, or None if the data is not bucketed."""
        location = Location(spark, path)
        if not location.exists(_BUCKETS_FILE):
            return None
        return cls(**json.loads(location.read_text(_BUCKETS_FILE)))

    def partition(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket so that subsequent windows and the write share one shuffle."""
        return df.repartition(self.count, *self.key)

    def __call__(self, df: DataFrame, path: str) -> None:
        spark = df.sparkSession
        location = Location(df.sparkSession, path)
        writer = (
            self.partition(df).write.options(**_DATA_SKIPPING_OPTIONS).format("parquet")
        )
        with _temp_table_name(spark) as table_name:
            bucketed_writer = writer.bucketBy(self.count, *self.key).sortBy(
                *self.key, *self.order
            )
            bucketed_writer.saveAsTable(table_name, path=location.address())
        location.create_text(_BUCKETS_FILE, json.dumps(asdict(self)))


def scan(
    spark: SparkSession, path: str, schema: StructType, where: Column | None = None
) -> DataFrame:
    """Read data in any layout. ``where`` may also use ``MONTH_COLUMN`` and ``RECENT_COLUMN``."""
    schema = (
        StructType([*schema])
        .add(MONTH_COLUMN, "date")
        .add(RECENT_COLUMN, "boolean")
        .toNullable()
    )
    if buckets := Buckets.found_in(spark, path):
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet LOCATION :path "
                f"CLUSTERED BY ({', '.join(buckets.key)}) INTO {buckets.count} BUCKETS",
                {"path": Location(spark, path).address()},
            )
            df = spark.table(table_name)
    else:
        df = spark.read.schema(schema).parquet(path)
    return (df if where is None else df.where(where)).drop(MONTH_COLUMN, RECENT_COLUMN)


def _sorted_writer(df: DataFrame, *sort_columns: str) -> DataFrameWriter:
    return df.sortWithinPartitions(*sort_columns).write.options(
        **_DATA_SKIPPING_OPTIONS
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark only supports bucketing via its catalog.

    Dropping the table on exit does not affect its files or any DataFrame created from it. Later
    sessions therefore need only the path, not a metastore.
    """
    table_name = f"closebook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
