"""Queries that derive features and labels from the stored panel."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions import recursive
from closebook.operators import features, scores
from closebook.operators.drift import quarterly_drift
from closebook.operators.panel import clean_bars, get_first_rows
from closebook.plans.features import (
    read_ticker_features,
    refresh_stored_features,
    store_features,
)
from closebook.queries.common import load_closes, create_feature_table
from closebook.schemas import BAR_KEY, FEATURE_COLUMNS
from closebook.sources.inputs import get_input_path, load
from closebook.sources.scratch import new_scratch_path

BENCHMARK = "ZZMARKET"
AUDIT_CUTOFF = datetime.date(2023, 1, 1)
SIGNALS = ("analyst_tone", "crowd_buzz", "quality_grade", "short_pressure")
MACRO_SERIES = (
    "price_index",
    "jobless_rate",
    "output_growth",
    "credit_spread",
    "freight_index",
)
RECURSIVE_INDICATORS = {
    "ema_20": recursive.exponential_average,
    "ewm_volatility": recursive.exponential_volatility,
    "trailing_stop": recursive.trailing_stop,
}


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature table, with five features known before each bar's close."""
    panel_path = get_input_path(data_dir, "daily_bars")
    return store_features(spark, panel_path, new_scratch_path(spark, "features"))


def custom_ticker_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a table of three recursive indicators defined as plain Python functions."""
    paths = get_input_path(data_dir, "daily_bars"), new_scratch_path(spark, "features")
    return store_features(spark, *paths, columns=["close"], custom=RECURSIVE_INDICATORS)


def explore_ticker_features(
    spark: SparkSession, data_dir: str, ticker: str = BENCHMARK
) -> DataFrame:
    """Return one ticker's price, return, volatility and trend series for inspection."""
    return read_ticker_features(
        spark, create_feature_table(spark, data_dir, *FEATURE_COLUMNS), ticker
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh features for new and corrected bars, and return the rows written."""
    deliveries_df = load(spark, data_dir, "vendor_bars")
    path = create_feature_table(spark, data_dir, refreshable=True)
    return refresh_stored_features(deliveries_df, path).select(
        *BAR_KEY, "close", *FEATURE_COLUMNS
    )


def preview_first_rows(
    spark: SparkSession, data_dir: str, count: int = 25
) -> DataFrame:
    """Return the first ``count`` rows per ticker to show the feature warm-up period."""
    preview_df = get_first_rows(load_closes(spark, data_dir), count)
    preview_df = preview_df.withColumns(features.standard_features())
    return preview_df.select(
        "ticker", "row_no", "date", "close", "return_1d", "volatility_20d"
    )


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log returns over 1, 5 and 20 rows, without the lag required for trading."""
    return features.with_log_returns(load_closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unlagged 20-row rolling standard deviation of daily returns."""
    return features.with_volatility(load_closes(spark, data_dir))


def sma_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unlagged ratio of the 20-row to the 200-row simple moving average."""
    return features.with_trend_ratio(load_closes(spark, data_dir))


def indicator_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unlagged indicators over four lookback windows for feature engineering."""
    return features.compute_indicators(load_closes(spark, data_dir))


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's rolling mean volume and the z-score of the previous day's volume."""
    volumes_df = clean_bars(
        load(spark, data_dir, "daily_bars").select(*BAR_KEY, "volume")
    )
    return features.with_volume_features(volumes_df).drop("volume")


def cross_sectional_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and standardize 20-row returns across all assets on each date.

    Returns are rounded to ten decimal places so that floating-point noise does not break ties.
    """
    returns = features.with_features(load_closes(spark, data_dir)).where(
        "return_20d IS NOT NULL"
    )
    returns = returns.select(*BAR_KEY, F.round("return_20d", 10).alias("return_20d"))
    return features.standardize_by_date(returns, "return_20d")


def lag_extra_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add external signal scores as features, lagged by one row like all other features."""
    scores_df = load(spark, data_dir, "signal_scores")
    return scores.with_delayed_scores(load_closes(spark, data_dir), scores_df, SIGNALS)


def macro_asof_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the macro readings released before each bar's date, ignoring later revisions."""
    keys = load(spark, data_dir, "daily_bars").select(*BAR_KEY).distinct()
    return scores.with_macro_series(
        keys, load(spark, data_dir, "macro_releases"), MACRO_SERIES
    )


def forward_return_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns from each close and the date each label becomes available."""
    return features.compute_forward_labels(load_closes(spark, data_dir))


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per ticker, whether perturbing later prices changes earlier features."""
    return features.audit_leakage(load_closes(spark, data_dir), AUDIT_CUTOFF)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each quarter's feature drift against all earlier quarters (the training data)."""
    return quarterly_drift(
        features.with_features(load_closes(spark, data_dir)), FEATURE_COLUMNS
    )
