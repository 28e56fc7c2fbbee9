"""Walk-forward forecasts of five-row returns, retrained quarterly on past data only."""

from pyspark.sql import DataFrame, SparkSession

from closebook.models.quantiles import LEVELS, predict_quantiles
from closebook.models.ridge import fit_ridge, predict_ridge
from closebook.models.trees import fit_trees, predict_trees
from closebook.models.walk_forward import describe_folds, prepare_samples
from closebook.operators.features import with_features
from closebook.operators.panel import get_partitioned_closes
from closebook.plans import forecasting
from closebook.plans.managed import run_managed_forecast
from closebook.queries.common import load_closes
from closebook.schemas import BAR_KEY
from closebook.sources.inputs import load
from closebook.sources.scratch import new_scratch_path


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quarterly fold's size and the number of labels purged for test-set overlap."""
    return describe_folds(load_closes(spark, data_dir))


def walk_forward_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample forecasts from ridge regression."""
    samples = _load_samples(spark, data_dir)
    forecasts = predict_ridge(samples, fit_ridge(samples)).where("n_train IS NOT NULL")
    return forecasts.selectExpr(
        *BAR_KEY, "quarter AS test_start", "n_train", "label", "prediction"
    )


def walk_forward_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample forecasts from gradient-boosted trees."""
    samples = _load_samples(spark, data_dir)
    forecasts = predict_trees(samples, fit_trees(samples)).where("n_train IS NOT NULL")
    return forecasts.select(*BAR_KEY, "n_train", "label", "prediction")


def walk_forward_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample 80% prediction intervals and median forecasts."""
    forecasts = predict_quantiles(_load_samples(spark, data_dir))
    return forecasts.select(*BAR_KEY, "n_train", "label", *LEVELS)


def train_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model's performance with rolling and expanding training windows."""
    return forecasting.compare_train_windows(_load_samples(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature contributions to the linear model's out-of-sample performance."""
    return forecasting.ablate_features(_load_samples(spark, data_dir))


def forecast_strategy_vs_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast strategy against the baselines, net of costs."""
    return forecasting.backtest_against_baselines(_load_samples(spark, data_dir))


def select_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily backtest results, selecting each quarter's model by its past performance."""
    return forecasting.backtest_best_model(_load_samples(spark, data_dir))


def risk_managed_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the risk-managed linear forecast strategy against a baseline.

    The strategy rebalances weekly, subject to position and turnover limits.
    """
    return run_managed_forecast(
        _load_samples(spark, data_dir), new_scratch_path(spark, "managed")
    )


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_samples(
        with_features(get_partitioned_closes(load(spark, data_dir, "daily_bars")))
    )
