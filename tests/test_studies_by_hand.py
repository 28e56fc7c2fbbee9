"""Check backtests and reports against a day-by-day reference backtest and hand-computed rows."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from closebook.queries import backtests, features, reports
from tests.support.by_hand import reference_backtest, sharpe
from tests.support.tables import timestamp_at, make_bar, day, write
from tests.test_worked_examples import assert_rows

_LOG_RETURNS = np.random.default_rng(1).normal(0.0005, [0.01, 0.02, 0.03], (260, 3))
ADJUSTED_PRICES = pd.DataFrame(
    50 * np.exp(_LOG_RETURNS.cumsum(axis=0)), map(day, range(260)), list("ABC")
)
# Ticker A has a 2-for-1 split on day 230.
RAW_PRICES = ADJUSTED_PRICES.assign(
    A=ADJUSTED_PRICES.A * np.where(np.arange(260) < 230, 2, 1)
)


@pytest.fixture(scope="module")
def prices_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("prices")
    bars = [
        (t, d, *[RAW_PRICES[t][d]] * 4, ADJUSTED_PRICES[t][d], 1)
        for t in RAW_PRICES
        for d in RAW_PRICES.index
    ]
    write(data_dir / "daily_bars.parquet", "daily_bars", bars)
    return str(data_dir)


def trend(prices, short_window=20, long_window=200):
    return (
        prices.rolling(short_window).mean() / prices.rolling(long_window).mean()
    ).shift()


def get_baseline_signals(prices):
    return {"trend": trend(prices) > 1, "equal_weight": trend(prices).notna()}


def assert_backtest_metrics(row, prices, raw_weights, base_weights=None, cost_bps=5):
    weights = raw_weights.div(
        (raw_weights if base_weights is None else base_weights).sum(axis=1), axis=0
    )
    reference = reference_backtest(prices, weights, cost_bps)
    actual = (
        row.total_return_pct,
        row.sharpe,
        row.avg_turnover_pct,
        row.max_drawdown_pct,
    )
    assert actual == pytest.approx(
        (
            reference.equity.iloc[-1] / 1e3 - 100,
            sharpe(reference.net_ret),
            100 * reference.turnover.mean(),
            100 * (reference.equity / reference.equity.cummax() - 1).min(),
        )
    )


def test_cost_sensitivity_matches_reference_for_each_cost(spark, prices_dir):
    rows = backtests.cost_sensitivity(spark, prices_dir).collect()
    assert sorted(row.cost_bps for row in rows) == [5, 5, 10, 10, 20, 20]
    for row in rows:
        assert_backtest_metrics(
            row,
            RAW_PRICES,
            get_baseline_signals(RAW_PRICES)[row.strategy],
            cost_bps=row.cost_bps,
        )


def test_adjusted_closes_remove_spurious_split_loss(spark, prices_dir):
    rows = {
        row[:2]: row
        for row in backtests.backtest_adjusted_prices(spark, prices_dir).collect()
    }
    assert len(rows) == 4 and rows["equal_weight", "adjusted"].return_gap_pct > 10
    for (strategy, price_basis), row in rows.items():
        prices = RAW_PRICES if price_basis == "raw" else ADJUSTED_PRICES
        assert_backtest_metrics(row, prices, get_baseline_signals(prices)[strategy])


def test_trend_sensitivity_matches_reference_for_each_window_pair(spark, prices_dir):
    rows = backtests.trend_window_sensitivity(spark, prices_dir).collect()
    assert len(rows) == 6
    for row in rows:
        assert_backtest_metrics(
            row, RAW_PRICES, trend(RAW_PRICES, row.short_window, row.long_window) > 1
        )


def test_ensemble_ablation_drops_one_component_per_variant(spark, prices_dir):
    fast, medium, slow = (
        1.0 * (trend(RAW_PRICES, *w) > 1) for w in [(10, 50), (20, 100), (20, 200)]
    )
    inverse_vol = (1 / np.log(RAW_PRICES).diff().rolling(20).std().shift()).where(
        trend(RAW_PRICES).notna()
    )
    variants = {
        "full": ((fast + medium + slow) / 3, inverse_vol),
        "no_fast": ((medium + slow) / 2, inverse_vol),
        "no_medium": ((fast + slow) / 2, inverse_vol),
        "no_slow": ((fast + medium) / 2, inverse_vol),
        "no_overlay": ((fast + medium + slow) / 3, inverse_vol.notna()),
    }
    for row in backtests.ensemble_ablation(spark, prices_dir).collect():
        score, sizing = variants.pop(row.variant)
        assert_backtest_metrics(row, RAW_PRICES, score * sizing, sizing)
    assert not variants


def write_run_archive(data_dir, *curves):
    """Write one run per equity curve from day 0, with initial capital 100 and run 0 as the baseline."""
    runs = [
        (run_id, "s", 5.0, 100.0, 0 if run_id else None, None, None)
        for run_id in range(len(curves))
    ]
    write(data_dir / "runs.parquet", "runs", runs)
    rows = [
        (run_id, day(n), equity, 0.5)
        for run_id, curve in enumerate(curves)
        for n, equity in enumerate(curve)
    ]
    write(data_dir / "run_equity.parquet", "run_equity", rows)
    return str(data_dir)


def test_monthly_returns_and_rolling_risk_with_single_gain(spark, tmp_path):
    data_dir = write_run_archive(tmp_path, [80.0] + [88.0] * 64)
    months = [datetime.date(2022, month, 1) for month in (1, 2, 3, 4)]
    assert_rows(
        reports.monthly_returns(spark, data_dir),
        [
            (0, m, n, return_pct, n / 2)
            for m, n, return_pct in zip(months, [21, 20, 23, 1], [-12, 0, 0, 0])
        ],
    )
    # A 63-day window with a single 10% return has a standard deviation of 0.1 / sqrt(63).
    expected_risk = [(0, day(62), 20, 2), (0, day(63), 20, 2), (0, day(64), 0, 0)]
    assert_rows(reports.rolling_run_risk(spark, data_dir), expected_risk)


def test_beta_is_two_when_returns_are_double_the_baseline(spark, tmp_path):
    data_dir = write_run_archive(tmp_path, [100, 110, None, 143], [100, 120, 1, 192, 5])
    excess_return = 100 * 252 * 0.2
    tracking_error = 100 * math.sqrt(252 * 0.02)
    expected = [
        (1, 0, 2, excess_return, tracking_error, excess_return / tracking_error, 2)
    ]
    assert_rows(reports.baseline_comparison(spark, data_dir), expected)


def test_external_features_are_available_the_day_after_publication(spark, tmp_path):
    write(
        tmp_path / "daily_bars.parquet",
        "daily_bars",
        [make_bar("A", n, 1.0) for n in (0, 1, 2, 4)],
    )
    releases = [(-40, 0, 1.0), (-20, 1, 2.0), (-40, 2, 9.0), (-20, 4, 8.0)]
    release_rows = [
        ("price_index", day(period), timestamp_at(day(n)), x)
        for period, n, x in releases
    ]
    write(tmp_path / "macro_releases.parquet", "macro_releases", release_rows)
    asof_df = features.macro_asof_features(spark, str(tmp_path)).select(
        "date", "price_index"
    )
    assert_rows(asof_df, [(day(0), None), (day(1), 1), (day(2), 2), (day(4), 2)])

    versions = [
        (0, 1, 3.0),
        (0, 23, 1.0),
        (0, 24, 9.0),
        (1, 24, 9.0),
        (2, 47, 2.0),
        (3, 0, 9.0),
    ]
    scores = [
        ("crowd_buzz", "A", day(n), x, timestamp_at(day(n), hours))
        for n, hours, x in versions
    ]
    write(tmp_path / "signal_scores.parquet", "signal_scores", scores)
    lagged_df = features.lag_extra_features(spark, str(tmp_path)).select(
        "date", "crowd_buzz"
    )
    assert_rows(lagged_df, [(day(0), None), (day(1), 1), (day(2), None), (day(4), 2)])
