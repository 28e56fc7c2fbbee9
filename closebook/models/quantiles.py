"""Walk-forward quantile forecasts using filtered historical simulation.

The forecast location is the ridge prediction from all five features. The scale is a power of the
volatility, fitted to the fold's absolute training residuals. Each quantile is the location plus
the scale times that quantile of the standardized residuals. Residual quantiles come from a
fine-grained histogram, whose counts merge exactly across partitions.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr

from closebook.models.ridge import fit_ridge, predict_ridge
from closebook.operators.strategies import MIN_VOLATILITY
from closebook.sources.scratch import materialize

LEVELS = {"q10": 0.1, "q50": 0.5, "q90": 0.9}

_LOG_RISK = f"ln(greatest(volatility_20d, {MIN_VOLATILITY}))"
_SCALE = f"exp(typical_miss + power * ({_LOG_RISK} - typical_risk))"
_GRID_STEPS = 500


def predict_quantiles(
    samples: DataFrame, levels: Mapping[str, float] = LEVELS
) -> DataFrame:
    """Add ``n_train`` and a forecast column per level, dropping quarters that have no model."""
    ridge_models = fit_ridge(samples)
    folds = explode(ridge_models.agg(collect_set("quarter")).scalar())
    training = samples.where("label IS NOT NULL").withColumn("quarter", folds)
    training = training.where("end_quarter < quarter")
    models = materialize(
        ridge_models.join(_fit_scales(predict_ridge(training, ridge_models)), "quarter")
    )

    residual_bin = expr(
        f"rint(asinh((label - prediction) / {_SCALE}) * {_GRID_STEPS}) AS point"
    )
    histogram = (
        predict_ridge(training, models)
        .groupBy("quarter", "n_train", residual_bin)
        .count()
        .withColumn(
            "n_through", expr("sum(count) OVER (PARTITION BY quarter ORDER BY point)")
        )
    )
    quantiles = (
        expr(
            f"sinh(min(point) FILTER (WHERE n_through >= {level} * n_train) / {_GRID_STEPS})"
        ).alias(name)
        for name, level in levels.items()
    )
    models = models.join(histogram.groupBy("quarter").agg(*quantiles), "quarter")
    return (
        predict_ridge(samples, models)
        .where("n_train IS NOT NULL")
        .withColumns(
            {name: col("prediction") + col(name) * expr(_SCALE) for name in levels}
        )
        .select(*samples.columns, "n_train", *levels)
    )


def _fit_scales(predictions: DataFrame) -> DataFrame:
    """Regress log absolute residuals on log volatility for each quarter."""
    is_valid = f"volatility_20d > {MIN_VOLATILITY} AND label != prediction"
    log_abs_residual = f"if({is_valid}, ln(abs(label - prediction)), NULL)"
    return predictions.groupBy("quarter").agg(
        expr(
            f"coalesce(regr_avgy({log_abs_residual}, {_LOG_RISK}), 0) AS typical_miss"
        ),
        expr(
            f"coalesce(regr_avgx({log_abs_residual}, {_LOG_RISK}), 0) AS typical_risk"
        ),
        # Clamp to [0, 1] so that intervals neither narrow with volatility nor grow faster than it.
        expr(
            f"least(greatest(regr_slope({log_abs_residual}, {_LOG_RISK}), 0), 1) AS power"
        ),
    )
