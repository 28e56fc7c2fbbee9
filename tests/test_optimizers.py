"""Test the optimizers against optimality bounds that hold for every feasible portfolio."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.models.optimize import optimize
from closebook.models.solvers import mean_variance, minimum_cvar
from closebook.queries.weights import mean_variance_weights, minimum_cvar_weights
from closebook.queries.weights_sql import RECENT_RETURNS
from tests.support.compare import run_sql


def check_mean_variance(returns, weights, utility):
    """Assert that the weights are feasible and maximize mean-variance utility.

    Utility is concave, so its linearization at the best feasible vertex bounds the optimality gap.
    """
    assert weights.min() >= 0 and weights.max() <= 0.25 and weights.sum() <= 1 + 1e-9
    daily_returns = weights @ returns
    assert utility == pytest.approx(
        daily_returns.mean() - 5 * daily_returns.var(ddof=1) - 1e-4 * weights @ weights
    )
    gradient = (
        returns.mean(axis=1)
        - 10 * np.atleast_2d(np.cov(returns)) @ weights
        - 2e-4 * weights
    )
    assert 0.25 * np.sort(gradient.clip(min=0))[-4:].sum() - gradient @ weights < 1e-9


def check_minimum_cvar(returns, weights, cvar):
    """Assert that the weights are feasible and minimize CVaR, using the dual bound.

    The mean loss of the worst three days is at least any weighted average of daily losses
    in which no day's weight exceeds 1/3.
    """
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert cvar == pytest.approx(-np.sort(weights @ returns)[:3].mean())
    duals = minimum_cvar(returns).day_prices
    assert (
        duals.min() > -1e-8
        and duals.max() < 1 / 3 + 1e-8
        and duals.sum() == pytest.approx(1)
    )
    assert cvar < -(returns @ duals).max() + 1e-7


@st.composite
def return_tables(draw):
    rng = np.random.default_rng(draw(st.integers(0, 10**6)))
    n_assets = draw(st.integers(1, 90))
    returns = rng.normal(0.002, 0.02, (n_assets, 60)) * rng.random((n_assets, 1))
    if draw(st.booleans()):
        returns[rng.integers(n_assets, size=n_assets)] = returns[0]
    if draw(st.booleans()):
        returns[-1] = 0
    returns[0, 7] += draw(st.sampled_from([0, 9, 999]))
    return returns.round(draw(st.sampled_from([2, 12])))


@given(return_tables())
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
def test_solvers_find_optimum_with_duplicate_assets_ties_and_outliers(returns):
    check_mean_variance(returns, *mean_variance(returns)[:2])
    check_minimum_cvar(returns, *minimum_cvar(returns)[:2])


@pytest.mark.parametrize(
    ("query", "check"),
    [
        (mean_variance_weights, check_mean_variance),
        (minimum_cvar_weights, check_minimum_cvar),
    ],
)
def test_weights_are_optimal_for_every_portfolio(spark, data_dir, query, check):
    returns_pdf = run_sql(data_dir, RECENT_RETURNS).to_pandas()
    result = (
        query(spark, data_dir)
        .toPandas()
        .set_index(["portfolio_id", "ticker"])
        .sort_index()
    )
    assert len(result) * 60 == len(returns_pdf) > 0
    for portfolio_id, portfolio_pdf in returns_pdf.groupby("portfolio_id"):
        returns = portfolio_pdf.pivot(index="ticker", columns="date", values="value")
        weights, objectives = result.loc[portfolio_id].loc[returns.index].to_numpy().T
        assert len(set(objectives)) == 1
        check(returns.to_numpy(), weights, objectives[0])


@pytest.mark.parametrize(
    ("solver", "check"),
    [(mean_variance, check_mean_variance), (minimum_cvar, check_minimum_cvar)],
)
def test_optimize_adds_assets_outside_initial_shortlist(spark, solver, check):
    returns = np.random.default_rng(0).normal(0, 0.05, (120, 60))
    tickers = [f"T{n:03d}" for n in range(120)]
    assets = pa.table(
        {"portfolio_id": [1] * 120, "ticker": tickers, "returns": list(returns)}
    )
    optimal_df = optimize(spark.createDataFrame(assets), solver, shortlist=10)
    result = optimal_df.orderBy("ticker").toPandas()
    assert set(np.flatnonzero(result.weight)) - set(
        returns.mean(axis=1).argsort()[-10:]
    )
    check(returns, result.weight.to_numpy(), result.objective[0])
