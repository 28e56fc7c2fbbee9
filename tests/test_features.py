"""Tests for rolling features and look-ahead bias prevention."""

import math

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from closebook.errors import MissingInputError
from closebook.functions import rolling
from closebook.operators import features
from closebook.plans.backtests import run_strategies
from closebook.plans.features import (
    read_features,
    refresh_stored_features,
    store_features,
)
from closebook.plans.panel import merge_deliveries
from closebook.schemas import FEATURE_COLUMNS
from closebook.sources.table import Table
from tests.support.compare import assert_same_rows, collect_column
from tests.support.effort import measure_action
from tests.support.tables import make_bar, closes, day, make_vendor_bar, make_df


def test_features_lag_prices_by_one_row(spark):
    features_df = features.with_features(
        closes(spark, AAA=[10, 20, 20, 40], BBB=[100, 50, 50, 25])
    )
    log_two = math.log(2)
    assert collect_column(features_df, "return_1d", "ticker", "date") == pytest.approx(
        [None, None, log_two, 0, None, None, -log_two, 0]
    )
    assert collect_column(features_df, "close", "ticker", "date") == [
        10,
        20,
        20,
        40,
        100,
        50,
        50,
        25,
    ]


def test_features_are_null_during_warm_up(spark):
    features_pdf = features.with_features(closes(spark, A=range(1, 206))).toPandas()
    assert [features_pdf[name].isna().sum() + 1 for name in FEATURE_COLUMNS] == [
        3,
        7,
        22,
        22,
        201,
    ]


def test_extra_columns_are_lagged(spark):
    panel = closes(spark, A=[1, 2, 3]).selectExpr("*", "int(close) AS score")
    assert collect_column(features.with_features(panel), "score") == [None, 1, 2]


def test_chained_operators_with_lag_match_standard_features(spark):
    panel = closes(spark, A=np.random.default_rng(0).uniform(9, 11, 210))
    actual = (
        panel.transform(features.with_volatility)
        .transform(features.with_log_returns, [5, 20])
        .transform(features.with_trend_ratio)
        .transform(features.delay_features)
    )
    expected = features.with_features(panel)
    assert_same_rows(actual.select(*expected.columns), expected)


@pytest.mark.parametrize(
    ("rows", "delay"), [(2, 0), (20, 1), (21, 0), (63, 2), (200, 1)]
)
def test_rolling_statistics_recover_after_nulls_and_outliers(spark, rows, delay):
    values = 1e6 + np.random.default_rng(rows).normal(size=520)
    values[[5, 30, 290]] = 1e30, np.nan, -1.0
    result = closes(spark, A=[None if np.isnan(v) else v for v in values]).select(
        "date",
        rolling.moving_average("close", rows, delay).alias("mean"),
        rolling.rolling_stddev("close", rows, delay).alias("spread"),
        rolling.all_positive("close", rows, delay).alias("positive"),
    )
    actual = result.orderBy("date").toPandas()
    windows = sliding_window_view(
        np.append([np.nan] * (rows + delay - 1), values), rows
    )[:520]
    np.testing.assert_allclose(actual["mean"], windows.mean(axis=1), rtol=1e-13)
    np.testing.assert_allclose(actual["spread"], windows.std(axis=1, ddof=1), rtol=1e-7)
    np.testing.assert_array_equal(actual["positive"], (windows > 0).all(axis=1))


def test_leakage_audit_detects_feature_using_same_day_close(spark):
    def build_unlagged_features(close):
        return {"return_1d": rolling.log_return(close)}

    with pytest.raises(Exception, match="Features look ahead: ticker A"):
        features.audit_leakage(
            closes(spark, A=[1, 2, 3, 4]), day(2), build_unlagged_features
        ).count()


def test_feature_job_reports_missing_upstream_stage(spark, tmp_path):
    with pytest.raises(MissingInputError, match="ingestion"):
        store_features(spark, str(tmp_path / "panel"), str(tmp_path / "features"))


def test_feature_job_reads_panel_written_by_pandas(spark, tmp_path):
    dates = pd.date_range(day(0), periods=3)
    panel_pdf = pd.DataFrame(
        {"Date": dates, "Close": [1.0, 2.0, 3.0], "Adj Close": 1.0, "Ticker": "A"}
    )
    panel_pdf.to_parquet(tmp_path / "panel.parquet", index=False)
    features_df = store_features(
        spark, str(tmp_path / "panel.parquet"), str(tmp_path / "features")
    )
    last = (
        features_df.select("date", "ticker", "close", "adj_close", "return_1d")
        .orderBy("date")
        .tail(1)
    )
    assert last == [(day(2), "A", 3.0, 1.0, pytest.approx(math.log(2)))]


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    panel_path, refreshed_path, rebuilt_path = (
        str(tmp_path / name) for name in ("panel", "refreshed", "rebuilt")
    )
    bars = [
        make_bar(ticker, n, 50.0 + n % 7)
        for ticker in "AB"
        for n in range(230)
        if n != 100
    ]
    Table(spark, panel_path).overwrite(make_df(spark, "daily_bars", bars))
    store_features(spark, panel_path, refreshed_path)
    rows = [
        make_vendor_bar(1, "A", 100, 9.0),
        make_vendor_bar(2, "A", 150, 8.0),
        make_vendor_bar(3, "C", 0, 7.0),
    ]
    updates_df = make_df(
        spark, "vendor_bars", [*rows, make_vendor_bar(4, "B", 0, 50.0)]
    )

    assert refresh_stored_features(updates_df, refreshed_path).count() == 130 + 1
    assert refresh_stored_features(updates_df, refreshed_path).count() == 0
    merge_deliveries(updates_df, panel_path)
    assert_same_rows(
        read_features(spark, refreshed_path),
        store_features(spark, panel_path, rebuilt_path),
    )


def test_refresh_scans_existing_history_once(spark, tmp_path):
    panel_path = str(tmp_path / "panel")
    features_path = str(tmp_path / "features")
    make_df(
        spark, "daily_bars", [make_bar("A", n, 50.0) for n in range(1_000)]
    ).write.parquet(panel_path)
    store_features(spark, panel_path, features_path, refreshable=True)
    updates_df = make_df(spark, "vendor_bars", [make_vendor_bar(1, "A", 3, 9.0)])
    assert (
        measure_action(
            spark, lambda: refresh_stored_features(updates_df, features_path)
        ).rows_read
        < 1_500
    )


def test_refresh_applies_only_new_bars_and_changed_closes(spark, tmp_path):
    panel_path = str(tmp_path / "panel")
    features_path = str(tmp_path / "features")
    bars = make_df(spark, "daily_bars", [make_bar("A", n, 5.0) for n in range(5)])
    bars.selectExpr("*", "7L AS file_id").write.parquet(panel_path)
    store_features(spark, panel_path, features_path, refreshable=True)
    rows = [
        make_vendor_bar(1, "A", 1, 6.0),
        make_vendor_bar(2, "A", 2, None),
        make_vendor_bar(3, "A", 3, 5.0),
    ] * 2
    rows += [
        make_vendor_bar(4, "A", 5, None),
        make_vendor_bar(5, "A", None, 1.0),
        make_vendor_bar(6, None, 6, 2.0),
    ]
    updates_df = make_df(spark, "vendor_bars", rows)
    updates_df = updates_df.withColumn("open", updates_df.open + 1).replace(
        100, None, "volume"
    )
    refreshed_df = refresh_stored_features(updates_df, features_path).orderBy("date")
    assert refreshed_df.select(
        "ticker", "date", "open", "close", "volume", "file_id"
    ).collect() == [
        ("A", day(1), 7, 6, 100, None),
        *[("A", day(n), 5, 5, 100, 7) for n in (2, 3, 4)],
        ("A", day(5), None, None, None, None),
        (None, day(6), 3, 2, None, None),
    ]


def test_recompute_rejects_lagged_extra_columns(spark):
    panel = closes(spark, A=[1, 2])
    with pytest.raises(ValueError, match="score"):
        features.recompute_changed_features(
            features.with_features(panel.selectExpr("*", "1 AS score")), panel
        )


def test_extra_column_names_allow_special_characters(spark, tmp_path):
    panel_path, features_path, results_path = (
        str(tmp_path / name) for name in ("panel", "features", "results")
    )
    bars = closes(spark, A=[1, 2, 3]).selectExpr(
        "*", "close AS `p.e`", "string(close) AS `a``b c`"
    )
    bars.union(bars).write.parquet(panel_path)
    feature_rows = (
        store_features(spark, panel_path, features_path).orderBy("date").collect()
    )
    assert [(row["p.e"], row["a`b c"]) for row in feature_rows] == [
        (None, None),
        (1, "1.0"),
        (2, "2.0"),
    ]
    assert run_strategies(spark, features_path, results_path).daily.count() == 3
