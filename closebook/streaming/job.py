"""Base class for streaming jobs with checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closebook.sources.layouts import Layout, partition_by
from closebook.sources.table import Table

_DEFAULT_LAYOUT = partition_by()


class StreamingJob(ABC):
    """Maintain the ``output`` table, storing all job state under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        layout: Layout = _DEFAULT_LAYOUT,
    ):
        self.spark = spark
        self.folder = folder
        self.output = self.table("output", key, layout)

    def table(
        self, name: str, key: Sequence[str], layout: Layout = _DEFAULT_LAYOUT
    ) -> Table:
        """Return a table in this job's folder, using ``layout`` to limit per-batch scans."""
        return Table(self.spark, f"{self.folder}/{name}", key, layout)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before it reaches :meth:`apply`. Defaults to a no-op."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Merge one micro-batch into the stored tables.

        Must be idempotent: Spark replays an uncommitted batch on restart, so rerunning after a
        complete or partial attempt must produce the same tables.
        """

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        With a trigger interval such as ``"5 minutes"``, the query keeps running. Without one, it
        stops after processing all available data.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch, _: self.apply(batch))
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(stream).awaitTermination()
        if not self.output.exists():
            self.apply(self.spark.createDataFrame([], self.prepare(stream).schema))
        return self.output.read()
