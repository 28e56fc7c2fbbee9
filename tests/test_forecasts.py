"""Tests for walk-forward forecasts against row-level reference models and held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from closebook.models.quantiles import predict_quantiles
from closebook.models.ridge import fit_ridge, predict_ridge
from closebook.models.trees import fit_trees, predict_trees
from closebook.models.walk_forward import prepare_samples
from closebook.operators.features import with_features
from closebook.plans import forecasting
from closebook.plans.managed import Mandate, run_managed_forecast
from closebook.queries import forecasts
from closebook.queries.common import load_closes
from closebook.schemas import FEATURE_COLUMNS
from closebook.sources.table import Table
from tests.support.by_hand import (
    reference_equal_weight_backtest,
    reference_backtest,
    build_labelled_panel,
    reference_ridge_forecasts,
    sharpe,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import closes, day


def to_sorted_pandas(df, *sort_columns):
    return (
        df.orderBy(*(sort_columns or ("ticker", "date")))
        .toArrow()
        .to_pandas(date_as_object=False)
    )


def filter_scored(panel):
    return panel.dropna(subset=["prediction", "label"])


def mean_squared_error(pdf, prediction_column="prediction"):
    return ((pdf[prediction_column] - pdf.label) ** 2).mean()


def test_ridge_from_sufficient_statistics_matches_reference(spark, data_dir):
    expected = reference_ridge_forecasts(build_labelled_panel(data_dir)).dropna(
        subset="prediction"
    )
    actual = to_sorted_pandas(forecasts.walk_forward_ridge(spark, data_dir))
    np.testing.assert_array_equal(
        actual[["ticker", "date", "test_start", "n_train"]],
        expected[["ticker", "date", "quarter", "n_train"]],
    )
    np.testing.assert_allclose(actual.label, expected.label, atol=1e-14)
    np.testing.assert_allclose(
        actual.prediction, expected.prediction, rtol=1e-9, atol=1e-13
    )


@pytest.mark.parametrize("other", [0.3, 100.1])
@pytest.mark.parametrize(
    ("fit", "predict"), [(fit_ridge, predict_ridge), (fit_trees, predict_trees)]
)
def test_models_predict_zero_return_for_constant_prices(spark, fit, predict, other):
    samples = prepare_samples(
        with_features(closes(spark, A=[100.1] * 400, B=[other] * 400))
    )
    predictions = predict(samples, fit(samples)).dropna(subset="prediction")
    assert {row.prediction for row in predictions.collect()} == {0}


def test_training_window_sensitivity_matches_reference(spark, data_dir):
    panel = build_labelled_panel(data_dir)
    expected = [
        (
            fold.n_train.iloc[0],
            len(fold),
            mean_squared_error(fold),
            mean_squared_error(fold, "mean_label"),
        )
        for months in (12, 3, 6, None)
        for _, fold in filter_scored(
            reference_ridge_forecasts(panel, months=months)
        ).groupby("quarter")
    ]
    errors = forecasts.train_window_sensitivity(spark, data_dir)
    actual = to_sorted_pandas(errors, "train_window", "test_start")
    np.testing.assert_allclose(
        actual[["n_train", "n_test", "mse", "baseline_mse"]], expected
    )


def test_feature_ablation_refits_without_dropped_feature(spark, data_dir):
    panel = build_labelled_panel(data_dir)
    actual = forecasts.feature_ablation(spark, data_dir).collect()
    assert sorted(row.dropped for row in actual) == sorted(["none", *FEATURE_COLUMNS])
    for dropped, *metrics in actual:
        scored = filter_scored(
            reference_ridge_forecasts(
                panel, [name for name in FEATURE_COLUMNS if name != dropped]
            )
        )
        correlation = scored.prediction.corr(scored.label)
        assert metrics == pytest.approx(
            [len(scored), mean_squared_error(scored), correlation]
        )


def test_forecast_and_baselines_are_backtested_over_same_dates(spark, data_dir):
    panel = reference_ridge_forecasts(build_labelled_panel(data_dir))
    start = panel.date[panel.prediction.notna()].min()
    sma_ratio = panel.sma_ratio_20_200
    signals = {
        "equal_weight": sma_ratio.notna(),
        "forecast": panel.prediction > 0,
        "trend": sma_ratio > 1 + 1e-12,
    }
    actual = sorted(forecasts.forecast_strategy_vs_baselines(spark, data_dir).collect())
    for row, (name, signal) in zip(actual, signals.items(), strict=True):
        expected = reference_equal_weight_backtest(panel, signal, start)
        drawdown = (expected.equity / expected.equity.cummax() - 1).min()
        total_return = expected.equity.iloc[-1] / 1e5 - 1
        assert row[:3] == (name, start.date(), len(expected))
        assert row[3:] == pytest.approx(
            (
                100 * total_return,
                sharpe(expected.net_ret),
                100 * expected.turnover.mean(),
                100 * drawdown,
            )
        )


def test_insufficient_history_produces_no_forecasts(spark, tmp_path):
    samples = prepare_samples(with_features(closes(spark, A=range(1, 260))))
    assert forecasting.backtest_against_baselines(samples).isEmpty()
    assert run_managed_forecast(samples, str(tmp_path)).isEmpty()
    assert fit_trees(samples).isEmpty() and predict_quantiles(samples).isEmpty()
    assert {row[1:] for row in forecasting.ablate_features(samples).collect()} == {
        (0, None, None)
    }


def test_boosted_trees_find_signal_out_of_sample(spark, large_dir):
    expected = reference_ridge_forecasts(build_labelled_panel(large_dir)).dropna(
        subset="prediction"
    )
    actual = to_sorted_pandas(forecasts.walk_forward_boosted_trees(spark, large_dir))
    np.testing.assert_array_equal(actual.n_train, expected.n_train)
    assert np.isfinite(actual.prediction).all()
    actual = filter_scored(actual.assign(mean_label=expected.mean_label.to_numpy()))
    for min_train, max_mse_ratio in ((5_000, 1.25), (50_000, 1.02)):
        scored = actual[actual.n_train >= min_train]
        assert mean_squared_error(scored) <= max_mse_ratio * mean_squared_error(
            scored, "mean_label"
        )
        assert scored.prediction.corr(scored.label) > 0.04


def test_tree_predictions_scale_with_features_and_labels(spark, awkward_dir):
    original_df = load_closes(spark, awkward_dir).where("close > 0")
    original_df = prepare_samples(with_features(original_df))
    scaled_df = original_df.withColumns(
        {name: col(name) / 16 for name in (*FEATURE_COLUMNS, "label")}
    )
    original_result, scaled_result = (
        filter_scored(to_sorted_pandas(predict_trees(s, fit_trees(s))))
        for s in (original_df, scaled_df)
    )
    assert original_result.prediction.nunique() > 50
    np.testing.assert_allclose(
        scaled_result.prediction * 16, original_result.prediction, rtol=1e-9
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_quantiles_are_calibrated_out_of_sample(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    expected = reference_ridge_forecasts(build_labelled_panel(data_dir)).dropna(
        subset="prediction"
    )
    actual = to_sorted_pandas(forecasts.walk_forward_quantiles(spark, data_dir))
    np.testing.assert_array_equal(actual.n_train, expected.n_train)
    assert ((actual.q10 <= actual.q50) & (actual.q50 <= actual.q90)).all()
    scored = (
        actual.assign(risk=expected.volatility_20d.to_numpy())
        .dropna()
        .query("n_train >= 5000")
    )
    coverage = [(scored.label <= scored[name]).mean() for name in ("q10", "q50", "q90")]
    assert coverage == pytest.approx([0.1, 0.5, 0.9], abs=0.05)
    assert (scored.q90 - scored.q10).corr(scored.risk) > 0.5
    assert np.corrcoef(actual.q50, expected.prediction)[0, 1] > 0.9


@pytest.mark.parametrize(
    "forecast",
    [
        lambda samples: predict_ridge(samples, fit_ridge(samples)),
        lambda samples: predict_trees(samples, fit_trees(samples)),
        predict_quantiles,
    ],
    ids=["ridge", "trees", "quantiles"],
)
def test_forecasts_do_not_use_same_day_or_future_prices(spark, awkward_dir, forecast):
    panel = load_closes(spark, awkward_dir)
    cutoff = day(340)
    noise = when(
        col("date") >= cutoff, pmod(F.hash("ticker", "date"), 7) + 2
    ).otherwise(1)
    original, perturbed = (
        forecast(prepare_samples(with_features(prices))).where(col("date") <= cutoff)
        for prices in (panel, panel.withColumn("close", col("close") * noise))
    )
    assert not original.where("n_train > 0").isEmpty()
    assert_same_rows(perturbed.drop("close", "label"), original.drop("close", "label"))


def test_quarterly_model_selection_uses_best_historical_sharpe(spark, data_dir):
    samples = prepare_samples(with_features(load_closes(spark, data_dir)))
    actual = to_sorted_pandas(forecasts.select_forecast_model(spark, data_dir), "date")

    panel = build_labelled_panel(data_dir)
    trees = fit_trees(samples, forecasting.TREE_CANDIDATES)
    predictions = {
        "ridge": reference_ridge_forecasts(panel).prediction,
        "ridge_strong": reference_ridge_forecasts(panel, penalty=3.0).prediction,
        "ridge_recent": reference_ridge_forecasts(panel, months=6).prediction,
    }
    for name in forecasting.TREE_CANDIDATES:
        variant_trees = trees.where(col("variant") == name)
        predictions[name] = to_sorted_pandas(
            predict_trees(samples, variant_trees)
        ).prediction
    first_quarter, *quarters = sorted(
        panel.quarter[predictions["ridge"].notna()].unique()
    )
    model_returns = {
        name: reference_equal_weight_backtest(panel, p > 0, first_quarter).net_ret
        for name, p in predictions.items()
    }
    best_models = {
        quarter: max(
            (sharpe(r[r.index < quarter]), name) for name, r in model_returns.items()
        )
        for quarter in quarters
    }
    signal = sum(
        (panel.quarter == q) & (predictions[name] > 0)
        for q, (_, name) in best_models.items()
    )
    expected = reference_equal_weight_backtest(panel, signal, quarters[0])

    assert list(actual.model) == [
        best_models[quarter][1] for quarter in actual.test_start
    ]
    np.testing.assert_allclose(
        actual.past_sharpe, [best_models[q][0] for q in actual.test_start]
    )
    np.testing.assert_allclose(
        actual[actual.columns[-3:]], expected[actual.columns[-3:]], atol=1e-12
    )


def test_managed_forecast_applies_all_mandate_constraints(spark, data_dir, tmp_path):
    samples = prepare_samples(with_features(load_closes(spark, data_dir)))
    mandate = Mandate(max_weight=0.2, max_turnover=0.3, cost_bps=8, capital=500)
    actual = to_sorted_pandas(
        run_managed_forecast(samples, str(tmp_path), mandate), "date"
    )

    panel = reference_ridge_forecasts(build_labelled_panel(data_dir))
    is_selected = (panel.prediction > 0) & (panel.volatility_20d > 1e-6)
    wide = panel.assign(
        claim=(panel.prediction / panel.volatility_20d).where(is_selected),
        eligible=panel.sma_ratio_20_200.notna().astype(float),
    ).pivot(
        index="date",
        columns="ticker",
        values=["close", "prediction", "claim", "eligible"],
    )
    weekly = wide[~wide.index.to_period("W").duplicated()]
    weekly = weekly[weekly.prediction.notna().any(axis=1).cummax()]
    raw_weights = weekly.claim, weekly.eligible
    target_weights, equal_weights = (
        w.div(w.sum(axis=1), axis=0).fillna(0) for w in raw_weights
    )
    constrained_weights = target_weights.copy()
    current = 0
    for date, target in target_weights.clip(upper=0.2).iterrows():
        constrained_weights.loc[date] = current = current + (
            target - current
        ) * 0.3 / max((target - current).abs().sum(), 0.3)
    managed, baseline = (
        reference_backtest(wide.close, w, 8, 500, every_day=True)
        for w in (constrained_weights, equal_weights)
    )

    np.testing.assert_array_equal(actual.date, managed.index)
    managed = managed.assign(
        drawdown=managed.equity / managed.equity.cummax() - 1,
        baseline_equity=baseline.equity,
    )
    np.testing.assert_allclose(
        actual.iloc[:, 1:], managed[actual.columns[1:]], atol=1e-9
    )
    metrics = (
        Table(spark, str(tmp_path))
        .report("metrics")
        .read()
        .orderBy("strategy")
        .collect()
    )
    expected = [sharpe(baseline.net_ret), sharpe(managed.net_ret)]
    assert [row.sharpe for row in metrics] == pytest.approx(expected)
