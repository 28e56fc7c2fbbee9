"""Jobs that build, refresh and read the stored feature table."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, row_number

from closebook.functions.names import get_columns
from closebook.operators import deliveries
from closebook.operators.custom import CustomFeatures, with_custom_columns
from closebook.operators.features import (
    LOOKBACK_ROWS,
    recompute_changed_features,
    with_features,
)
from closebook.operators.joins import broadcast_if_small
from closebook.operators.panel import clean_bars, select_ticker, deduplicate_bars_strict
from closebook.operators.pruning import KeyFilter
from closebook.plans.notices import store_and_log_metrics
from closebook.schemas import BAR_KEY, FEATURE_COLUMNS
from closebook.sources.layouts import RECENT_COLUMN, partition_by_recency
from closebook.sources.panels import get_panel_buckets, read_panel
from closebook.sources.scratch import materialize, materialize_with_metrics
from closebook.sources.table import Table, read_stored

log = logging.getLogger(__name__)

# Changes within this many of a ticker's latest rows are applied without reading its full history.
_REVISABLE_ROWS = 60
_RECENT_ROWS = LOOKBACK_ROWS + _REVISABLE_ROWS

REFRESHABLE_LAYOUT = partition_by_recency(_RECENT_ROWS)


def store_features(
    spark: SparkSession,
    panel_path: str,
    features_path: str,
    columns: Sequence[str] = (),
    tag: str | None = None,
    refreshable: bool = False,
    custom: CustomFeatures | None = None,
) -> DataFrame:
    """Overwrite the feature table with the stored panel and its features, and report its size.

    The panel may also be a Parquet file written by pandas with the vendor's column names. If
    ``columns`` is given, only those are computed and stored, along with the key and the close.
    Duplicate rows that conflict in any column fail the job. ``custom`` functions compute extra
    features from a ticker's history, which are lagged by one row like all other features.

    The table preserves the panel's bucketing, so standard features on a bucketed panel need no
    shuffle. A ``refreshable`` table is partitioned by recency instead, so daily refreshes read
    only each ticker's latest rows.
    """
    custom = custom or {}
    if name_collisions := [name for name in custom if name.lower() in FEATURE_COLUMNS]:
        raise ValueError(f"{name_collisions} are the names of standard features.")
    bars = read_panel(spark, panel_path)
    buckets = get_panel_buckets(spark, panel_path)
    output_columns = {
        *BAR_KEY,
        "close",
        *(columns or (*bars.columns, *FEATURE_COLUMNS)),
    }
    panel = deduplicate_bars_strict(
        bars, *(name for name in bars.columns if name in output_columns)
    )
    panel = buckets.partition(with_custom_columns(panel, custom))
    table = Table(
        spark, features_path, BAR_KEY, REFRESHABLE_LAYOUT if refreshable else buckets
    )

    def report_size(written_df: DataFrame) -> None:
        metrics = written_df.selectExpr(
            "count(*) AS n_rows", f"{len(written_df.columns)} AS n_columns"
        )
        store_and_log_metrics(log, "Stored features", metrics, table.report("size"))

    return table.overwrite(
        with_features(panel).drop(*set(FEATURE_COLUMNS) - output_columns),
        tag,
        report_size,
    )


def read_features(spark: SparkSession, features_path: str) -> DataFrame:
    """Read the stored features as a panel, cleaning them if an external tool wrote them."""
    features = read_stored(spark, features_path, made_by="features")
    return features if Table(spark, features_path).exists() else clean_bars(features)


def read_ticker_features(
    spark: SparkSession, features_path: str, ticker: str
) -> DataFrame:
    """Read one ticker's closes and features, scanning only a few pages of one Parquet file."""
    features = read_features(spark, features_path)
    return select_ticker(features, ticker, ("date", "close", *FEATURE_COLUMNS))


def refresh_stored_features(
    incoming_bars: DataFrame,
    features_path: str,
    start: datetime.date = deliveries.HISTORY_START,
) -> DataFrame:
    """Incrementally update the stored features with new dates and revised closes.

    Upserts and returns only the rows from each ticker's earliest change onward. Rerunning with
    the same input is a no-op.
    """
    table = Table(
        incoming_bars.sparkSession,
        features_path,
        BAR_KEY,
        REFRESHABLE_LAYOUT,
        made_by="features",
    )
    bars_in_range = deliveries.filter_by_date_range(incoming_bars, start)
    versions = materialize(deliveries.get_latest_versions(bars_in_range))
    merged = deliveries.compute_panel_upserts(
        read_refresh_context(table, versions), versions, in_place=True
    )
    return table.upsert(recompute_changed_features(merged))


def read_refresh_context(table: Table, incoming_bars: DataFrame) -> DataFrame:
    """Read the stored rows that ``incoming_bars`` may replace or affect, plus their lookback rows.

    The latest rows suffice even for newly listed, thinly traded or long-halted tickers. Full
    history is read only for tickers with an incoming bar more than ``_REVISABLE_ROWS`` rows back.
    """
    earliest_dates, metrics = materialize_with_metrics(
        incoming_bars.groupBy("ticker").agg(F.min("date").alias("_earliest")),
        n_rows=count("*"),
    )
    recent_rows = KeyFilter(earliest_dates).read(
        table, expr(f"{RECENT_COLUMN} IS NOT FALSE")
    )
    ticker_window = Window.partitionBy("ticker")
    n_affected = count_if(expr("date >= _earliest")).over(ticker_window)
    helper_columns = {
        "_age": row_number().over(ticker_window.orderBy(desc("date"))),
        "_needs_older": (count("*").over(ticker_window) >= _RECENT_ROWS)
        & (n_affected > _REVISABLE_ROWS),
    }
    flagged = recent_rows.join(
        broadcast_if_small(earliest_dates, **metrics), "ticker"
    ).withColumns(helper_columns)
    # An older row in the recent partition may have been superseded by a version outside it.
    flagged = materialize(flagged.where(col("_age") <= _RECENT_ROWS))
    full_history = KeyFilter(flagged.where("_needs_older")).read(table)
    return full_history.union(
        flagged.where("NOT _needs_older").select(*get_columns(full_history))
    )
