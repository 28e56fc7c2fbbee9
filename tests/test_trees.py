"""Boosted trees trained in shared passes over the data match individually fitted MLlib models."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array, col

from closebook.models import trees
from closebook.models.trees import BoostedTreesConfig, fit_trees, predict_trees
from closebook.schemas import FEATURE_COLUMNS
from tests.support.compare import assert_same_rows
from tests.support.effort import measure_action


def make_noisy_samples(spark, n_rows, n_quarters):
    def make_noise_sql(salt):
        return f"(pmod(xxhash64(id, '{salt}'), 100000) / 1e5 - 0.5)"

    return spark.range(n_rows).selectExpr(
        "string(id) AS ticker",
        f"add_months(DATE '2022-01-01', int(id % {n_quarters}) * 3) AS date",
        *(f"{make_noise_sql(name)} AS {name}" for name in FEATURE_COLUMNS),
        f"return_1d * return_5d + volatility_20d / 4 + {make_noise_sql('label')} AS label",
        "date AS quarter",
        "date AS end_quarter",
    )


def test_job_count_does_not_grow_with_folds_and_variants(spark):
    one_variant = {"trees": BoostedTreesConfig(n_trees=2)}
    two_variants = {**one_variant, "stumps": BoostedTreesConfig(n_trees=2, depth=1)}
    small_metrics = measure_action(
        spark, lambda: fit_trees(make_noisy_samples(spark, 1200, 2), one_variant)
    )
    large_metrics = measure_action(
        spark, lambda: fit_trees(make_noisy_samples(spark, 1200, 4), two_variants)
    )
    assert large_metrics.jobs == small_metrics.jobs


@pytest.mark.parametrize("depth", [1, 3])
def test_predictions_match_mllib_for_every_fold(spark, monkeypatch, settings, depth):
    monkeypatch.setattr(trees, "_BLOCK_ROWS", 300)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    samples = make_noisy_samples(spark, 3000, 3)
    models = fit_trees(
        samples, {"trees": BoostedTreesConfig(n_trees=3, depth=depth, extreme_share=0)}
    )
    feature_vector = array_to_vector(array(*FEATURE_COLUMNS))
    estimator = GBTRegressor(
        maxIter=3,
        maxDepth=depth,
        stepSize=0.5,
        minWeightFractionPerNode=0.1,
        maxBins=128,
        predictionCol="expected",
    )
    assert models.count() == 2
    for (quarter,) in models.select("quarter").collect():
        train_df = samples.where(col("end_quarter") < quarter).withColumn(
            "features", feature_vector
        )
        predictions_df = predict_trees(samples.where(col("quarter") == quarter), models)
        comparison = estimator.fit(train_df).transform(
            predictions_df.withColumn("features", feature_vector)
        )
        comparison = comparison.select("prediction", "expected").toArrow()
        np.testing.assert_allclose(
            comparison["prediction"], comparison["expected"], rtol=0, atol=1e-12
        )


def test_large_fold_predictions_are_independent_of_partitioning(spark):
    samples = make_noisy_samples(spark, 40_000, 2)
    variants = {"trees": BoostedTreesConfig(1, extreme_share=0)}
    models = (fit_trees(df, variants) for df in (samples, samples.repartition(3)))
    test_df = samples.where("length(ticker) < 4")
    assert_same_rows(*(predict_trees(test_df, model) for model in models))
