"""Walk-forward ridge regression.

Sums of products are sufficient statistics for a linear model. A single aggregation computes
them by month, so each fold, training window, penalty and feature subset only requires solving
a system of at most five equations.
"""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from closebook.models.walk_forward import MIN_TRAINING_SAMPLES
from closebook.operators.joins import broadcast_date_table
from closebook.schemas import FEATURE_COLUMNS

# Subtract 1 from the SMA ratio to avoid losing precision in its sums of squares.
_INPUTS = [
    f"({name} - 1)" if name == "sma_ratio_20_200" else name for name in FEATURE_COLUMNS
]
_TERMS = ["1d", *_INPUTS, "label"]
_MODEL_SCHEMA = pa.schema(
    {
        "variant": pa.string(),
        "quarter": pa.date32(),
        "n_train": pa.int64(),
        "mean_label": pa.float64(),
        "intercept": pa.float64(),
        "slopes": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class RidgeConfig:
    """Settings for minimizing MSE plus ``penalty`` times the squared standardized coefficients.

    ``train_months`` limits training to that many months before the quarter.
    """

    features: Sequence[str] = FEATURE_COLUMNS
    penalty: float = 0.1
    train_months: int | None = None


def fit_ridge(
    samples: DataFrame, variants: Mapping[str, RidgeConfig] | None = None
) -> DataFrame:
    """Fit a model for each ``variant`` and ``quarter`` that has enough earlier samples."""
    sum_exprs = (f"sum({a} * {b})" for a, b in combinations_with_replacement(_TERMS, 2))
    # Safe to collect: a few rows per month, regardless of the number of samples.
    monthly_stats = (
        samples.where("quarter IS NOT NULL")
        .groupBy("quarter", trunc("date", "month").alias("month"), "end_quarter")
        .agg(expr(f"array({', '.join(sum_exprs)}) AS sums"))
        .collect()
    )
    labelled_stats = sorted(row for row in monthly_stats if row.end_quarter)

    models = []
    for name, config in (variants or {"ridge": RidgeConfig()}).items():
        for quarter in sorted({row.quarter for row in monthly_stats}):
            train_start = _months_before(quarter, config.train_months)
            train_sums = [
                m.sums
                for m in labelled_stats
                if m.end_quarter < quarter and m.month >= train_start
            ]
            if sum(row[0] for row in train_sums) >= MIN_TRAINING_SAMPLES:
                fitted = _solve(np.sum(train_sums, axis=0), config)
                models.append({"variant": name, "quarter": quarter, **fitted})
    return samples.sparkSession.createDataFrame(
        pa.Table.from_pylist(models, _MODEL_SCHEMA)
    )


def predict_ridge(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Add each variant's ``prediction`` from the model for the row's quarter, or null if none."""
    terms = (f"slopes[{index}] * {feature}" for index, feature in enumerate(_INPUTS))
    return (
        samples.join(broadcast_date_table(models), "quarter", "left")
        .withColumn("prediction", expr(f"intercept + {' + '.join(terms)}"))
        .drop("intercept", "slopes")
    )


def _months_before(day: datetime.date, months: int | None) -> datetime.date:
    if months is None:
        return datetime.date.min
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return datetime.date(year, month + 1, 1)


def _solve(sums: np.ndarray, config: RidgeConfig) -> dict:
    """Fit one model from the upper triangle of the Gram matrix (sums of products) of ``_TERMS``."""
    moments = np.zeros((len(_TERMS), len(_TERMS)))
    moments[np.triu_indices_from(moments)] = sums / sums[0]
    moments += np.triu(moments, 1).T
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)

    variances = covariance.diagonal()[:-1]
    is_constant = variances <= 1e-12 * means[:-1] ** 2 + 1e-24
    active_indices = np.flatnonzero(
        np.isin(FEATURE_COLUMNS, config.features) & ~is_constant
    )
    # Penalizing standardized coefficients adds a multiple of each variance to the diagonal.
    regularized_cov = covariance[
        np.ix_(active_indices, active_indices)
    ] + config.penalty * np.diag(variances[active_indices])
    slopes = np.zeros(len(FEATURE_COLUMNS))
    slopes[active_indices] = np.linalg.solve(
        regularized_cov, covariance[active_indices, -1]
    )
    return {
        "n_train": int(sums[0]),
        "mean_label": means[-1],
        "intercept": means[-1] - slopes @ means[:-1],
        "slopes": slopes,
    }
