"""Queries that ingest and validate vendor deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from closebook.operators import deliveries, quality
from closebook.operators.panel import clean_bars
from closebook.plans.folders import load_downloads, stack_frames
from closebook.plans.ingestion import (
    ingest,
    ingest_download_panel,
    ingest_downloads,
    validate_deliveries,
)
from closebook.plans.panel import merge_deliveries
from closebook.plans.versions import PanelVersions
from closebook.queries.panel import CORE_TICKERS
from closebook.schemas import BAR_COLUMNS, BAR_KEY
from closebook.sources.inputs import get_input_path, load
from closebook.sources.scratch import new_scratch_path
from closebook.sources.table import Table
from closebook.sources.vendor_csv import write_downloads
from closebook.sources.vendor_frames import write_frames


def scan_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw versions of the universe's in-range bars, with their local dates."""
    universe = load(spark, data_dir, "universe")
    raw_bars = deliveries.filter_to_universe(
        _load_deliveries_in_range(spark, data_dir), universe
    )
    return raw_bars.select("bar_id", *BAR_COLUMNS)


def ingest_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job for the configured universe and return the cleaned daily panel."""
    landing_path = get_input_path(data_dir, "vendor_bars")
    universe = load(spark, data_dir, "universe")
    return ingest(spark, landing_path, universe, new_scratch_path(spark, "panel")).panel


def ingest_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw CSV downloads into a common bar schema, with source file and line number."""
    files = load(spark, data_dir, "vendor_files")
    return ingest_downloads(spark, files, new_scratch_path(spark, "downloads")).bars


def ingest_downloads_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned daily panel from overlapping CSV downloads, with each bar's source file."""
    files = load(spark, data_dir, "vendor_files")
    universe = load(spark, data_dir, "universe")
    return ingest_download_panel(
        spark, files, universe, new_scratch_path(spark, "downloads")
    ).panel


def load_requested_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core tickers' bars from a download folder, with a status for each file read."""
    folder = new_scratch_path(spark, "download-folder")
    write_downloads(load(spark, data_dir, "vendor_files"), folder)
    return load_downloads(
        spark, folder, CORE_TICKERS, new_scratch_path(spark, "loaded")
    ).rows


def stack_ticker_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union a folder of per-ticker frames into a forward-filled panel of all bar versions."""
    folder = new_scratch_path(spark, "frame-folder")
    write_frames(load(spark, data_dir, "vendor_bars"), folder)
    return stack_frames(spark, folder, new_scratch_path(spark, "panel")).panel


def publish_panel_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly panel snapshots and report the added and revised rows per ticker."""
    versions = PanelVersions(spark, new_scratch_path(spark, "versions"))
    versions.publish(
        load(spark, data_dir, "vendor_bars"), load(spark, data_dir, "universe")
    )
    return versions.snapshots()


def upsert_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into a copy of the panel, avoiding a full reload of the history."""
    target_table = Table(spark, new_scratch_path(spark, "panel"))
    existing_df = target_table.overwrite(
        clean_bars(load(spark, data_dir, "daily_bars"))
    )
    changed_df = merge_deliveries(
        load(spark, data_dir, "vendor_bars"), target_table.path
    )
    unchanged_df = existing_df.join(changed_df, list(BAR_KEY), "left_anti")
    return unchanged_df.withColumn("action", lit("unchanged")).unionByName(changed_df)


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configured tickers with no deliveries in the date range, which are often typos."""
    universe = load(spark, data_dir, "universe")
    return deliveries.find_missing_tickers(
        universe, _load_deliveries_in_range(spark, data_dir)
    )


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, forward-filled and missing values per ticker and column."""
    raw_bars = _load_deliveries_in_range(spark, data_dir)
    universe = load(spark, data_dir, "universe")
    return quality.count_fills(deliveries.get_latest_versions(raw_bars, universe))


def validate_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quarantined bar and failed validation rule."""
    bars = load(spark, data_dir, "vendor_bars")
    universe = load(spark, data_dir, "universe")
    failures = validate_deliveries(
        bars, universe, new_scratch_path(spark, "validation")
    ).quarantined
    return failures.select(
        "bar_id", explode("broken_rules").alias("rule_name"), "ticker"
    )


def conflicting_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bar keys and flag those where the vendor revised the close."""
    return deliveries.find_duplicate_keys(load(spark, data_dir, "vendor_bars"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct tickers and ticker-days, avoiding an exact count's shuffle."""
    return deliveries.estimate_coverage(load(spark, data_dir, "vendor_bars"))


def _load_deliveries_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_bars = load(spark, data_dir, "vendor_bars")
    return deliveries.filter_by_date_range(
        raw_bars, deliveries.HISTORY_START, deliveries.HISTORY_END
    )
