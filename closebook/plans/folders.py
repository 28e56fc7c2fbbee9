"""Jobs that load a folder of per-ticker files and report the outcome for each file read."""

import datetime
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from closebook.errors import NoDataError
from closebook.functions.names import get_columns
from closebook.operators import deliveries
from closebook.operators.filling import forward_fill_versions
from closebook.operators.panel import nullify_non_finite
from closebook.plans.ingestion import as_universe, get_requested_downloads
from closebook.plans.notices import warn_if_any_rows
from closebook.schemas import VALUE_COLUMNS
from closebook.sources import vendor_csv, vendor_frames
from closebook.sources.scratch import materialize, materialize_with_metrics
from closebook.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StackedFrames:
    """The stored panel and a report of each frame's ``path``, ``ticker`` and ``n_rows``."""

    panel: DataFrame
    frames: DataFrame

    @property
    def skipped_frames(self) -> DataFrame:
        """The frames that produced no rows."""
        return self.frames.where("n_rows = 0")


@dataclass(frozen=True)
class LoadedDownloads:
    """The rows stored from the requested files, and the requested tickers with no loaded bars."""

    rows: DataFrame
    missing_tickers: DataFrame


def stack_frames(
    spark: SparkSession,
    folder: str,
    panel_path: str,
    tickers: DataFrame | Sequence[str] | None = None,
) -> StackedFrames:
    """Overwrite the panel with a folder's per-ticker Parquet frames, optionally only ``tickers``.

    Exact duplicates are dropped, but all distinct versions of a bar are kept. Short gaps are
    forward-filled in date and ``bar_id`` order. Frames with no dated rows are reported and skipped.
    If all frames are skipped, the job fails and the stored panel is unchanged.
    """
    files = vendor_frames.list_frames(spark, folder)
    if tickers is not None:
        files = deliveries.filter_to_universe(
            files, as_universe(spark, tickers), ["path"]
        )
    files = materialize(files)
    raw_bars, metrics = materialize_with_metrics(
        vendor_frames.read_frames(files), n_rows=count("*")
    )
    if not metrics["n_rows"]:
        raise NoDataError(f"No frame in {folder} has a dated row.")

    table = Table(spark, panel_path)
    row_counts = raw_bars.groupBy(vendor_frames.FRAME_ID).agg(
        count("*").alias("n_rows")
    )
    frames = files.join(row_counts, vendor_frames.FRAME_ID, "left").fillna(0, "n_rows")
    frames = table.report("frames").overwrite(frames.select("path", "ticker", "n_rows"))
    warn_if_any_rows(
        log, "Frames skipped for lack of rows", frames.where("n_rows = 0"), "ticker"
    )

    bars = nullify_non_finite(raw_bars.drop(vendor_frames.FRAME_ID)).distinct()
    # The value columns break ties between versions that have no bar_id.
    filled = forward_fill_versions(bars, ["date", "bar_id", *VALUE_COLUMNS])
    return StackedFrames(table.overwrite(filled.select(*get_columns(bars))), frames)


def load_downloads(
    spark: SparkSession,
    folder: str,
    tickers: DataFrame | Sequence[str],
    output_path: str,
    start: datetime.date = deliveries.HISTORY_START,
    end: datetime.date = deliveries.HISTORY_END,
) -> LoadedDownloads:
    """Load and store the bars in ``[start, end)`` from the CSV downloads for ``tickers``.

    Only the requested tickers' files are read. Each bar has ``status`` set to ``loaded``;
    duplicates are kept and gaps are not filled. A file with no bars in range gets a placeholder
    row with ``line_no`` 0 and status ``out_of_range`` if it has other bars, or ``no_bars`` if not.
    Tickers with no loaded bars are reported, and the job fails if no bars are loaded at all.
    """
    universe = as_universe(spark, tickers)
    files = get_requested_downloads(spark, folder, universe)
    in_range = (col("date") >= start) & (col("date") < end)
    bars, metrics = materialize_with_metrics(
        vendor_csv.select_parsed_bars(vendor_csv.split_lines(files)),
        n_loaded=count_if(in_range),
    )
    if not metrics["n_loaded"]:
        raise NoDataError("No requested ticker has bars in the date range.")

    placeholder_rows = (
        files.select("file_id", "ticker")
        .join(
            bars.groupBy("file_id").agg(bool_or(in_range).alias("is_used")),
            "file_id",
            "left",
        )
        .where("is_used IS NOT TRUE")
        .selectExpr(
            *("file_id", "0 AS line_no", "ticker"),
            "if(is_used IS NULL, 'no_bars', 'out_of_range') AS status",
        )
    )
    loaded_bars = bars.where(in_range).withColumn("status", lit("loaded"))
    table = Table(spark, output_path)
    missing_tickers = table.report("missing").overwrite(
        deliveries.find_missing_tickers(universe, loaded_bars)
    )
    warn_if_any_rows(
        log, "Requested tickers without a bar in the range", missing_tickers, "ticker"
    )
    stored_rows = table.overwrite(
        placeholder_rows.unionByName(loaded_bars, allowMissingColumns=True)
    )
    return LoadedDownloads(stored_rows, missing_tickers)
