"""Queries that derive target weights from features and external scores, and evaluate the scores."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators import scores, strategies
from closebook.operators.features import build_feature_panel
from closebook.queries.common import load_closes
from closebook.schemas import BAR_KEY
from closebook.sources.inputs import load
from closebook.sources.scratch import materialize


def baseline_target_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily equal-weight and trend-following weights, with their selection flags."""
    trends = build_feature_panel(
        load(spark, data_dir, "daily_bars"), "sma_ratio_20_200"
    )
    return strategies.with_baseline_weights(trends).drop("close", "sma_ratio_20_200")


def momentum_12_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12-month momentum excluding the last month; equal-weight assets where positive."""
    return strategies.momentum(load_closes(spark, data_dir)).drop("close")


def trend_ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average three trend signals and size the positions by inverse volatility."""
    weighted = strategies.trend_ensemble(load_closes(spark, data_dir))
    return weighted.select(*BAR_KEY, "score", "target_weight")


def inverse_volatility_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight assets by inverse volatility so that each contributes roughly equal risk."""
    volatilities = build_feature_panel(
        load(spark, data_dir, "daily_bars"), "volatility_20d"
    )
    weighted = strategies.inverse_volatility(volatilities)
    return weighted.selectExpr(
        *BAR_KEY, "volatility_20d AS volatility", "target_weight"
    )


def volatility_targeted_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale equal weights to target 10 percent annualized volatility."""
    return strategies.volatility_targeted(load_closes(spark, data_dir)).drop("close")


def scores_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each signal's latest scores to long-only and market-neutral weights."""
    latest_scores = materialize(
        scores.get_latest_scores(load(spark, data_dir, "signal_scores"))
    )
    weighted = scores.with_neutral_weights(scores.with_long_weights(latest_scores))
    return weighted.select(
        *scores.CROSS_SECTION_KEY, "ticker", "long_weight", "neutral_weight"
    )


def score_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores that would cause look-ahead bias if used by date instead of publication time."""
    signal_scores = load(spark, data_dir, "signal_scores")
    return scores.audit_score_timing(signal_scores, load(spark, data_dir, "daily_bars"))


def signal_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of scores with forward returns for each signal and date."""
    return scores.compute_rank_correlations(_load_score_outcomes(spark, data_dir))


def signal_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's mean forward return by score quintile."""
    return scores.compute_quintile_returns(_load_score_outcomes(spark, data_dir))


def _load_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    signal_scores = load(spark, data_dir, "signal_scores")
    return scores.compute_score_outcomes(signal_scores, load_closes(spark, data_dir))
