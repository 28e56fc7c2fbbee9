"""Streaming jobs that process vendor deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    hour,
    isnull,
    struct,
)

from closebook.functions.numeric import finite_or_null
from closebook.operators import deliveries
from closebook.operators.joins import filter_by_changed_keys
from closebook.schemas import BAR_KEY
from closebook.sources.layouts import partition_by_month, month_partition_filter
from closebook.sources.scratch import materialize
from closebook.streaming.job import StreamingJob

_HOUR_KEY = ("fetch_date", "fetch_hour")


class LatestBars(StreamingJob):
    """Upsert the latest version of each bar in the universe; undated rows go to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, universe: DataFrame):
        super().__init__(
            spark,
            folder,
            ["date", "ticker"],
            partition_by_month("date", "date", "ticker"),
        )
        self.universe = universe
        self.quarantine = self.table("quarantine", ["bar_id"])

    def apply(self, batch: DataFrame) -> None:
        undated = deliveries.with_trading_date(batch).where("date IS NULL").drop("date")
        self.quarantine.upsert(
            deliveries.filter_to_universe(undated.distinct(), self.universe)
        )

        latest_bars = deliveries.get_latest_versions(
            deliveries.filter_by_date_range(batch), self.universe
        )
        if self.output.exists():
            latest_bars = self._newer_than_stored(materialize(latest_bars))
        self.output.upsert(latest_bars)

    def _newer_than_stored(self, updates: DataFrame) -> DataFrame:
        version = struct(*deliveries.VERSION_ORDER)
        affected_partitions = self.output.read(month_partition_filter(updates, "date"))
        stored = filter_by_changed_keys(affected_partitions, updates, self.output.key)
        return (
            updates.join(
                stored.select(*BAR_KEY, version.alias("stored")), list(BAR_KEY), "left"
            )
            .where(isnull("stored") | (version > col("stored")))
            .drop("stored")
        )


class FeedHealth(StreamingJob):
    """Maintain hourly counts of delivered, undated, missing-close and backfilled bars.

    Retries can arrive at any time, so per-bar metadata is stored in ``seen`` and the hours
    affected by a batch are recomputed from that table.
    """

    def __init__(self, spark: SparkSession, folder: str, backfill_days: int = 7):
        super().__init__(spark, folder, _HOUR_KEY)
        self.backfill_days = backfill_days
        key = ["fetch_date", "bar_id"]
        self.seen = self.table("seen", key, partition_by_month("fetch_date", *key))

    def apply(self, batch: DataFrame) -> None:
        bar_metadata = deliveries.with_trading_date(batch).select(
            "bar_id",
            "ticker",
            "date",
            expr("date(fetched_at) AS fetch_date"),
            hour("fetched_at").alias("fetch_hour"),
            isnull(finite_or_null("close")).alias("lacks_close"),
        )
        upserted = self.seen.upsert(bar_metadata.distinct())
        age_days = datediff("fetch_date", "date")
        counts = (
            filter_by_changed_keys(
                self.seen.read(month_partition_filter(upserted, "fetch_date")),
                upserted,
                _HOUR_KEY,
            )
            .groupBy(*_HOUR_KEY)
            .agg(
                count("*").alias("n_bars"),
                count_distinct("ticker").alias("n_tickers"),
                count_if(isnull("date")).alias("n_undated"),
                count_if("lacks_close").alias("n_missing_close"),
                count_if(age_days > self.backfill_days).alias("n_backfilled"),
            )
        )
        self.output.upsert(counts)
