"""Tests for the distributed ledger against worked examples and a sequential reference backtest."""

import numpy as np
import pandas as pd
import pytest

from closebook.errors import ConvergenceError
from closebook.operators import ledger
from closebook.operators.backtest import backtest_panel, buy_and_hold
from closebook.operators.curves import summarize_runs
from tests.support.by_hand import reference_backtest
from tests.support.compare import collect_column
from tests.support.tables import closes, day, make_df


def make_weighted_panel(spark, **histories):
    """Build a panel from each ticker's daily (close, weight) pairs. None omits that day's row."""
    rows = [
        (ticker, day(n), *pair)
        for ticker, history in histories.items()
        for n, pair in enumerate(history)
        if pair
    ]
    return make_df(
        spark, "ticker string, date date, close double, target_weight double", rows
    )


def run_panel_backtest(panel, cost_bps, capital):
    return backtest_panel(
        panel, {"s": "target_weight"}, costs_bps=[cost_bps], capital=capital
    )


@pytest.fixture
def crowded(spark):
    """Build 400 highly correlated positions so the first netting pass mixes buys and sells."""
    rng = np.random.default_rng(1)
    log_returns = rng.normal(0, 0.05, (25, 1)) + rng.normal(0, 0.002, (25, 400))
    prices = pd.DataFrame(50 * np.exp(log_returns.cumsum(axis=0)))
    weights = pd.DataFrame(np.tile(rng.normal(1.5, 2, 400) / 400, (25, 1)))
    histories = {f"T{n}": list(zip(prices[n], weights[n], strict=True)) for n in prices}
    return make_weighted_panel(spark, **histories), prices, weights


def test_iterative_netting_converges_for_correlated_positions(crowded):
    panel, prices, weights = crowded
    actual = run_panel_backtest(panel, 100, 1e5).orderBy("date").toPandas()
    expected = reference_backtest(prices, weights, 100, 1e5)
    np.testing.assert_allclose(actual.equity, expected.equity, rtol=1e-12)
    np.testing.assert_allclose(actual.turnover, expected.turnover, rtol=0, atol=1e-12)


def test_ledger_raises_when_netting_does_not_converge(crowded, monkeypatch):
    monkeypatch.setattr(ledger, "_MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        run_panel_backtest(crowded[0], 100, 1e5)


def test_cash_is_constant_between_rebalances(spark):
    panel = make_weighted_panel(spark, A=[(10 + n, 0.5) for n in range(7)])
    ledger_df = backtest_panel(
        panel, {"s": "target_weight"}, schedules=["weekly"], costs_bps=[0]
    )
    assert collect_column(ledger_df, "cash") == pytest.approx(
        [50_000] * 5 + [62_500] * 2
    )


def test_all_cash_run_has_zero_volatility_and_sharpe_ratio(spark):
    ledger_df = run_panel_backtest(
        make_weighted_panel(spark, A=[(10, None), (11, float("nan"))]), 5, 1000
    )
    assert summarize_runs(ledger_df, ["strategy"]).collect() == [("s", 0, 0, 0, 0)]
    assert collect_column(buy_and_hold(closes(spark, A=[None, 5.0])), "equity") == [
        1e5,
        1e5,
    ]


def test_backtest_rejects_invalid_input(spark):
    panel = make_weighted_panel(spark, A=[(10, 1)])
    with pytest.raises(ValueError, match="target_weight"):
        run_panel_backtest(panel.drop("target_weight"), 5, 1000)
    with pytest.raises(ValueError, match="Unknown schedule"):
        backtest_panel(panel, {"s": "target_weight"}, schedules=["hourly"])
    with pytest.raises(Exception, match="Conflicting rows"):
        run_panel_backtest(
            panel.union(make_weighted_panel(spark, A=[(11, 1)])), 5, 1000
        )
