"""Queries that constrain, smooth, summarize and optimize researcher-supplied target weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from closebook.models import solvers
from closebook.models.optimize import optimize
from closebook.operators import risk, weights
from closebook.operators.turnover import cap_turnover
from closebook.queries.common import load_weights
from closebook.sources.inputs import load


def align_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify each portfolio's weights over its dates and tickers, and join execution prices."""
    target_weights = load_weights(spark, data_dir)
    quotes = weights.get_quotes(target_weights, load(spark, data_dir, "daily_bars"))
    return weights.with_prices(weights.densify_weights(target_weights), quotes).select(
        *weights.POSITION_KEY,
        "target_weight",
        "price",
        expr("(price > 0) IS TRUE AS is_tradable")
    )


def constrain_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a minimum position size, a per-asset cap and a leverage cap to the weights."""
    return _rename_target_weight(weights.constrain(load_weights(spark, data_dir)))


def redistribute_capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap long weights and redistribute the excess across the remaining long positions."""
    return _rename_target_weight(weights.redistribute(load_weights(spark, data_dir)))


def smooth_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the weights with a moving average over five dates to reduce turnover."""
    return _rename_target_weight(weights.smooth(load_weights(spark, data_dir)))


def turnover_capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights held when turnover is capped at 10 percent per rebalance."""
    return _rename_target_weight(cap_turnover(load_weights(spark, data_dir)))


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's target long exposure, short exposure and concentration by date."""
    return weights.compute_exposures(load_weights(spark, data_dir))


def asset_class_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's exposure by asset class over its full history."""
    return weights.compute_class_exposures(
        load_weights(spark, data_dir), load(spark, data_dir, "universe")
    )


def holdings_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return covariances of each portfolio's latest holdings, for risk management."""
    return risk.compute_covariances(_load_recent_returns(spark, data_dir))


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's one-day historical value at risk (VaR) and the realized loss."""
    return risk.value_at_risk(
        load_weights(spark, data_dir), load(spark, data_dir, "daily_bars")
    )


def value_at_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each portfolio's VaR breaches are independent and occur at the expected rate."""
    return risk.compute_var_calibration(portfolio_value_at_risk(spark, data_dir))


def mean_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each portfolio's capped long-only weights that maximize mean-variance utility."""
    optimal_weights = optimize(
        _load_recent_returns(spark, data_dir), solvers.mean_variance
    )
    return optimal_weights.withColumnRenamed("objective", "utility")


def minimum_cvar_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each portfolio's fully invested long-only weights that minimize CVaR."""
    optimal_weights = optimize(
        _load_recent_returns(spark, data_dir), solvers.minimum_cvar
    )
    return optimal_weights.withColumnRenamed("objective", "cvar")


def _rename_target_weight(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("target_weight", "weight")


def _load_recent_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    target_weights = load(spark, data_dir, "target_weights")
    return risk.get_recent_returns(target_weights, load(spark, data_dir, "daily_bars"))
