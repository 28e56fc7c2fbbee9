"""Read panels written by any tool, and look up their bucketing for reuse in derived tables."""

from pyspark.sql import DataFrame, SparkSession

from closebook.sources.layouts import Buckets
from closebook.sources.table import Table, read_stored
from closebook.sources.vendor_frames import normalize_bars


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read bars from a stored panel or from a pandas-written file with vendor column names."""
    return normalize_bars(read_stored(spark, path, made_by="ingestion"))


def get_panel_buckets(spark: SparkSession, path: str) -> Buckets:
    """Return the panel's bucket spec, or derive one from its ticker count if it is not bucketed."""
    table = Table(spark, path)
    versions = table.versions()
    stored_buckets = versions and Buckets.found_in(spark, table.folder(versions[0]))
    return stored_buckets or Buckets.for_tickers(read_panel(spark, path))
