"""Storage for daily backtest results, with one result set per strategy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_replace, sha2, substring

from closebook.sources.layouts import partition_by
from closebook.sources.table import Table

_PARTITION_COLUMN = "result_set"


class ResultStore:
    """Daily results keyed by ``strategy``, with one partition per strategy."""

    def __init__(self, spark: SparkSession, path: str):
        key_columns = ["strategy", _PARTITION_COLUMN]
        self.table = Table(
            spark,
            path,
            key_columns,
            partition_by(_PARTITION_COLUMN),
            made_by="backtest",
        )

    def publish(self, results_df: DataFrame, tag: str | None = None) -> None:
        """Replace all rows for the strategies in ``results_df``, leaving the others unchanged."""
        df = results_df.withColumn(_PARTITION_COLUMN, _partition_name(col("strategy")))
        self.table.upsert(df.repartition(_PARTITION_COLUMN), tag)

    def read(self, *strategies: str) -> DataFrame:
        """Read only the partitions of the given strategies, or all results if none are given."""
        df = self.table.read()
        if strategies:
            df = df.where(
                col(_PARTITION_COLUMN).isin(
                    [_partition_name(lit(s)) for s in strategies]
                )
            )
        return df.drop(_PARTITION_COLUMN)


def _partition_name(strategy: Column) -> Column:
    """Build a readable, path-safe partition name with a hash suffix to avoid collisions."""
    sanitized_name = regexp_replace(substring(strategy, 1, 40), "[^A-Za-z0-9]", "_")
    return concat_ws("-", sanitized_name, substring(sha2(strategy, 256), 1, 24))
