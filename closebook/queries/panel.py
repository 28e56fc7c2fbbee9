"""Queries that profile, validate and reshape the stored panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closebook.operators import panel, quality
from closebook.operators.features import build_feature_panel
from closebook.operators.strategies import trend_following
from closebook.plans.matrices import store_matrices
from closebook.plans.panel import (
    read_study,
    store_by_ticker,
    store_coverage,
    store_research_panel,
    store_sorted,
)
from closebook.queries.common import load_closes
from closebook.sources.inputs import load
from closebook.sources.scratch import new_scratch_path

CORE_TICKERS = ("ZZMARKET", "ZZTECH", "ZZBOND", "ZZMETAL")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the panel's tickers, date range and row counts."""
    return quality.summarize_panel(load(spark, data_dir, "daily_bars"))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the panel."""
    return quality.count_missing(load(spark, data_dir, "daily_bars"))


def ffill_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill up to five consecutive missing values in each gap of the panel."""
    return panel.fill_short_gaps(panel.clean_bars(load(spark, data_dir, "daily_bars")))


def align_calendar_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's last known close on every trading date, for valuing holdings."""
    return panel.align_to_calendar(load(spark, data_dir, "daily_bars"))


def rebase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase prices to 100 on the panel's first date so that assets are comparable."""
    return panel.rebase(load(spark, data_dir, "daily_bars"))


def pivot_close_matrix(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] = CORE_TICKERS
) -> DataFrame:
    """Pivot the closes of the given tickers into one column per ticker, named in lowercase."""
    matrix = panel.pivot_wide(load(spark, data_dir, "daily_bars"), tickers)
    return matrix.toDF("date", *(ticker.lower() for ticker in tickers))


def universe_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return price and trend-weight matrices for all tickers, in 32-column blocks."""
    trends = build_feature_panel(
        load(spark, data_dir, "daily_bars"), "sma_ratio_20_200"
    )
    return store_matrices(
        trend_following(trends), new_scratch_path(spark, "matrices")
    ).blocks


def extract_study_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ticker's bars for its target-weight date range, plus feature warm-up rows."""
    path = new_scratch_path(spark, "panel")
    store_by_ticker(load(spark, data_dir, "daily_bars"), path)
    date_bounds = dict.fromkeys(["first_date", "last_date"], col("date"))
    return read_study(
        load(spark, data_dir, "target_weights").withColumns(date_bounds), path
    ).bars


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the panel sorted by ticker and date, with row numbers."""
    return store_sorted(
        load(spark, data_dir, "daily_bars"), new_scratch_path(spark, "sorted")
    )


def coverage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a snapshot of each ticker's date range and coverage."""
    return store_coverage(
        load(spark, data_dir, "daily_bars"), new_scratch_path(spark, "coverage")
    )


def drop_short_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the panel of tickers with enough history and coverage for research."""
    return store_research_panel(
        load(spark, data_dir, "daily_bars"), new_scratch_path(spark, "fit")
    )


def long_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history that exceed the forward-fill limit."""
    return quality.find_long_gaps(load(spark, data_dir, "daily_bars"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged closes, which suggest forward-filled values or stale quotes."""
    return quality.find_stale_runs(load_closes(spark, data_dir))


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find return outliers that suggest bad ticks or unadjusted splits."""
    return quality.find_outliers(load_closes(spark, data_dir))


def price_adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find splits and large dividends, which distort features and backtests on raw closes."""
    prices = load(spark, data_dir, "daily_bars").select(
        "ticker", "date", "close", "adj_close"
    )
    return quality.find_adjustment_events(panel.clean_bars(prices))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of daily returns by month, to set price-move limits."""
    return quality.compute_return_quantiles(load_closes(spark, data_dir))
