"""Jobs that maintain the stored panel and its derived tables."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators import deliveries, quality
from closebook.operators.features import LOOKBACK_ROWS
from closebook.operators.panel import (
    clean_bars,
    deduplicate_bars_strict,
    filter_to_date_spans,
)
from closebook.operators.pruning import KeyFilter
from closebook.operators.ranking import number_rows
from closebook.plans.notices import warn_if_any_rows
from closebook.schemas import BAR_COLUMNS, BAR_KEY
from closebook.sources.layouts import Buckets
from closebook.sources.panels import get_panel_buckets
from closebook.sources.scratch import materialize
from closebook.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StudyPanel:
    """The bars requested for a study, and the requests that matched no bars."""

    bars: DataFrame
    unanswered: DataFrame


def store_by_ticker(bars: DataFrame, panel_path: str) -> DataFrame:
    """Overwrite the panel with clean bars bucketed by ticker, matching the ingestion layout.

    This avoids a shuffle when computing features and lets :func:`read_study` prune by ticker.
    """
    table = Table(bars.sparkSession, panel_path, layout=Buckets.for_tickers(bars))
    return table.overwrite(deduplicate_bars_strict(bars, *bars.columns))


def read_study(
    requests: DataFrame, panel_path: str, lookback: int = LOOKBACK_ROWS
) -> StudyPanel:
    """Read the bars for each requested ``ticker`` from ``first_date`` to ``last_date`` inclusive.

    The ``lookback`` rows before each date span are included so that features match those computed
    on the full panel. Multiple requests for a ticker are merged into one span. Tickers with no
    bars in their span return no rows and are reported.
    """
    if lookback < 0:
        raise ValueError(f"The warm-up cannot be {lookback} rows.")
    date_bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    spans = materialize(requests.groupBy("ticker").agg(*date_bounds))
    panel = KeyFilter(spans).read(
        Table(requests.sparkSession, panel_path, made_by="ingestion")
    )
    bars = filter_to_date_spans(panel, spans, lookback)
    unmatched = materialize(
        spans.join(bars.select("ticker").distinct(), "ticker", "left_anti")
    )
    warn_if_any_rows(
        log, "Requested tickers without a bar in their span", unmatched, "ticker"
    )
    return StudyPanel(bars, unmatched)


def merge_deliveries(
    vendor_bars: DataFrame,
    panel_path: str,
    start: datetime.date = deliveries.HISTORY_START,
) -> DataFrame:
    """Upsert new and corrected bars into the stored panel, writing only changed rows.

    Returns those bars with their ``action``, ``inserted`` or ``updated``. The merge is idempotent:
    rerunning it with the same deliveries produces no changes.
    """
    spark = vendor_bars.sparkSession
    table = Table(
        spark,
        panel_path,
        BAR_KEY,
        get_panel_buckets(spark, panel_path),
        made_by="ingestion",
    )
    latest_bars = deliveries.get_latest_versions(
        deliveries.filter_by_date_range(vendor_bars, start)
    )
    changes = materialize(deliveries.compute_panel_upserts(table.read(), latest_bars))
    table.upsert(changes.select(*BAR_COLUMNS))
    return changes.select(*BAR_COLUMNS, "action")


def store_coverage(bars: DataFrame, path: str) -> DataFrame:
    """Write the panel's metadata snapshot; warn of histories too short to compute every feature."""
    snapshot = Table(bars.sparkSession, path).overwrite(quality.coverage(bars))
    warn_if_any_rows(log, "Short histories", snapshot.where("is_short"), "ticker")
    return snapshot


def store_research_panel(
    bars: DataFrame,
    output_dir: str,
    min_closes: int = quality.MIN_CLOSES,
    min_coverage: float = quality.MIN_COVERAGE,
) -> DataFrame:
    """Write eligible tickers' bars to ``panel``, and other tickers with reasons to ``dropped``."""
    spark = bars.sparkSession
    ineligible = quality.find_ineligible_tickers(bars, min_closes, min_coverage)
    dropped = Table(spark, f"{output_dir}/dropped").overwrite(ineligible)
    warn_if_any_rows(
        log, f"Dropped tickers, with reasons in {output_dir}/dropped", dropped, "ticker"
    )
    eligible_bars = clean_bars(bars).join(dropped, "ticker", "left_anti")
    return Table(spark, f"{output_dir}/panel").overwrite(eligible_bars)


def store_sorted(bars: DataFrame, path: str) -> DataFrame:
    """Write all rows without cleaning, globally sorted by ticker and date, with a ``row_no``."""
    return Table(bars.sparkSession, path).overwrite(number_rows(bars, *BAR_KEY))
