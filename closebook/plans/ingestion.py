"""Jobs that ingest vendor deliveries into tables."""

import datetime
import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, isnull

from closebook.errors import NoDataError
from closebook.operators import deliveries, quality
from closebook.operators.joins import force_shuffle_join
from closebook.operators.panel import fill_short_gaps
from closebook.plans.notices import store_and_log_metrics, warn_if_any_rows
from closebook.schemas import BAR_COLUMNS, BAR_KEY, ORIGIN_COLUMN, VALUE_COLUMNS
from closebook.sources import vendor_csv
from closebook.sources.inputs import read_with_schema
from closebook.sources.layouts import Buckets, partition_by
from closebook.sources.scratch import materialize
from closebook.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionResult:
    """The stored panel and its ingestion reports.

    ``tickers`` has one row per configured ticker, with its date range and missing-value counts if
    it has bars. ``summary`` is one row for the whole panel.
    """

    panel: DataFrame
    tickers: DataFrame
    summary: DataFrame

    @property
    def assets(self) -> DataFrame:
        """The tickers in the panel."""
        return self.tickers.where("NOT is_skipped").drop("is_skipped")

    @property
    def skipped_tickers(self) -> DataFrame:
        """The tickers without data, with the number of times each appears in the universe."""
        return self.tickers.where("is_skipped").select("ticker", "n_entries")

    @property
    def missing_values(self) -> DataFrame:
        """The number of missing values in each column."""
        return self.summary.select(
            explode("n_missing").alias("column_name", "n_missing")
        )


@dataclass(frozen=True)
class ParsedDownloads:
    """Stored CSV parsing output: bars, rejected lines and files that produced no bars."""

    bars: DataFrame
    rejected_lines: DataFrame
    empty_files: DataFrame


@dataclass(frozen=True)
class ValidationResult:
    """Delivered bars, split into disjoint accepted and quarantined tables."""

    accepted: DataFrame
    quarantined: DataFrame


def ingest(
    spark: SparkSession,
    landing_path: str,
    universe: DataFrame | Sequence[str],
    panel_path: str,
    start: datetime.date = deliveries.HISTORY_START,
    end: datetime.date = deliveries.HISTORY_END,
    tag: str | None = None,
) -> IngestionResult:
    """Overwrite the panel with the universe's landing-zone bars in ``[start, end)``.

    Other dates and tickers are filtered out on read. Bars are deduplicated to their latest
    delivery, and short gaps are forward-filled. Tickers without data are reported and skipped. If
    no ticker has data, the stored panel is unchanged. The panel is bucketed by ticker to avoid
    downstream shuffles.
    """
    universe = as_universe(spark, universe)
    raw_bars = deliveries.filter_by_date_range(
        read_with_schema(spark, landing_path, "vendor_bars"), start, end
    )
    bars = deliveries.get_latest_versions(raw_bars, universe).select(*BAR_COLUMNS)
    return _store_panel(bars, universe, panel_path, tag)


def ingest_download_panel(
    spark: SparkSession,
    downloads: DataFrame | str,
    universe: DataFrame | Sequence[str],
    output_dir: str,
    start: datetime.date = deliveries.HISTORY_START,
    end: datetime.date = deliveries.HISTORY_END,
    tag: str | None = None,
) -> IngestionResult:
    """Ingest possibly overlapping CSV downloads into ``output_dir/panel``, like :func:`ingest`.

    Only files for tickers in the universe are opened. Deduplication keeps each bar's last line in
    the latest file, which ``file_id`` identifies. The tables from :func:`ingest_downloads` are
    written to ``output_dir/downloads``.
    """
    universe = as_universe(spark, universe)
    files = get_requested_downloads(spark, downloads, universe)
    parsed = ingest_downloads(spark, files, f"{output_dir}/downloads").bars
    raw_bars = parsed.where((col("date") >= start) & (col("date") < end)).join(
        files.select("file_id", "fetched_at"), "file_id"
    )
    latest_bars = deliveries.get_latest_versions(
        raw_bars, universe, deliveries.DOWNLOAD_ORDER
    )
    bars = latest_bars.select(*BAR_KEY, ORIGIN_COLUMN, *VALUE_COLUMNS)
    return _store_panel(bars, universe, f"{output_dir}/panel", tag)


def ingest_downloads(
    spark: SparkSession, downloads: DataFrame | str, output_dir: str
) -> ParsedDownloads:
    """Parse CSV downloads into one bar table, storing rejected lines and empty files separately.

    ``downloads`` is a directory of ``<ticker>.csv`` files, or a DataFrame with ``file_id``,
    ``ticker``, ``fetched_at`` and ``body`` columns.
    """
    files = get_requested_downloads(spark, downloads)
    # Text compresses so well that a scan may yield too few partitions to parallelize parsing.
    cores = spark.sparkContext.defaultParallelism
    repartitioned = (
        files.repartition(cores, "file_id")
        if files.rdd.getNumPartitions() < cores
        else files
    )
    lines = materialize(vendor_csv.split_lines(repartitioned))
    bars = Table(spark, f"{output_dir}/bars").overwrite(
        vendor_csv.select_parsed_bars(lines)
    )
    rejected_lines = Table(spark, f"{output_dir}/rejected_lines").overwrite(
        vendor_csv.rejected_lines(lines)
    )
    empty_files = Table(spark, f"{output_dir}/empty_files").overwrite(
        files.drop("body").join(
            bars.select("file_id").distinct(), "file_id", "left_anti"
        )
    )
    warn_if_any_rows(log, "Downloads without any bar", empty_files, "ticker")
    return ParsedDownloads(bars, rejected_lines, empty_files)


def validate_deliveries(
    bars: DataFrame, universe: DataFrame, output_dir: str
) -> ValidationResult:
    """Validate delivered bars, quarantining invalid rows with their ``broken_rules``.

    The accepted and quarantined tables are ``verdict=`` partitions of a single write, so an
    interrupted job cannot leave a bar in both or in neither.
    """
    validated = deliveries.with_rule_violations(bars, universe).withColumn(
        "verdict", expr("if(size(broken_rules) = 0, 'accepted', 'quarantined')")
    )
    stored = Table(
        bars.sparkSession, output_dir, layout=partition_by("verdict")
    ).overwrite(validated)
    return ValidationResult(
        accepted=stored.where("verdict = 'accepted'").drop("verdict", "broken_rules"),
        quarantined=stored.where("verdict = 'quarantined'").drop("verdict"),
    )


def as_universe(spark: SparkSession, universe: DataFrame | Sequence[str]) -> DataFrame:
    """Convert a ticker list to a DataFrame with a ``ticker`` column; return a DataFrame as is."""
    if isinstance(universe, DataFrame):
        return universe
    return spark.createDataFrame(pa.table({"ticker": pa.array(universe, pa.string())}))


def get_requested_downloads(
    spark: SparkSession, downloads: DataFrame | str, universe: DataFrame | None = None
) -> DataFrame:
    """Return downloads from a DataFrame or directory, filtered to ``universe`` if given.

    A directory is listed only once.
    """
    is_directory = isinstance(downloads, str)
    files = vendor_csv.list_downloads(spark, downloads) if is_directory else downloads
    if universe is not None:
        files = deliveries.filter_to_universe(files, universe, ["file_id"])
    return vendor_csv.with_bodies(materialize(files)) if is_directory else files


def _store_panel(
    bars: DataFrame, universe: DataFrame, path: str, tag: str | None
) -> IngestionResult:
    """Forward-fill and write the panel, committing it only after its reports are written."""
    buckets = Buckets.for_tickers(universe)
    table = Table(bars.sparkSession, path, layout=buckets)
    tickers_table = table.report("tickers")
    summary_table = table.report("summary")

    def validate_and_report(panel: DataFrame) -> None:
        if panel.isEmpty():
            raise NoDataError("No configured ticker has bars in the date range.")
        universe_by_ticker = universe.where("ticker IS NOT NULL").groupBy("ticker")
        ticker_stats = tickers_table.overwrite(
            universe_by_ticker.agg(count("*").alias("n_entries"))
            .join(
                force_shuffle_join(quality.profile_by_key(panel, "ticker")),
                "ticker",
                "left",
            )
            .withColumn("is_skipped", isnull("n_rows"))
        )
        missing_sql = ", ".join(
            f"'{name}', sum(n_missing['{name}'])" for name in panel.columns
        )
        totals = ticker_stats.selectExpr(
            "count(n_rows) AS n_assets",
            "count_if(is_skipped) AS n_skipped",
            "min(first_date) AS first_date",
            "max(last_date) AS last_date",
            "sum(n_rows) AS n_rows",
            f"map({missing_sql}) AS n_missing",
        )
        store_and_log_metrics(log, "Stored the panel", totals, summary_table)
        message = f"Tickers skipped for lack of data, all named in {tickers_table.path}"
        warn_if_any_rows(log, message, ticker_stats.where("is_skipped"), "ticker")

    panel = table.overwrite(
        fill_short_gaps(buckets.partition(bars)), tag, check=validate_and_report
    )
    return IngestionResult(panel, tickers_table.read(), summary_table.read())
