"""Exact solvers for one small portfolio. ``returns`` has a row per asset and a column per day."""

from typing import NamedTuple

import numpy as np

from closebook.errors import ConvergenceError

_STEPS_PER_VARIABLE = 50


class Optimum(NamedTuple):
    """Optimal weights and objective value, with the dual values for pricing excluded assets.

    Adding an excluded asset improves the objective if and only if the dot product of its returns
    and ``day_prices`` exceeds ``hurdle``.
    """

    weights: np.ndarray
    objective: float
    day_prices: np.ndarray
    hurdle: float


def mean_variance(
    returns: np.ndarray,
    risk_aversion: float = 5.0,
    ridge: float = 1e-4,
    cap: float = 0.25,
) -> Optimum:
    """Maximize ``mean - risk_aversion * variance - ridge * sum(weight**2)``.

    Weights lie between 0 and ``cap`` and sum to 1 together with cash, the last variable. Uses an
    active-set method: optimize over the free weights, stop at the first blocking constraint, and
    release the bound that most violates the optimality conditions.
    """
    n_assets, n_days = returns.shape
    returns_with_cash = np.vstack([returns, np.zeros(n_days)])
    means = returns_with_cash.mean(axis=1)
    centered = returns_with_cash - means[:, None]
    risk_scale = 2 * risk_aversion / (n_days - 1)
    penalty = np.append(np.full(n_assets, 2 * ridge), 0.0)
    upper = np.append(np.full(n_assets, cap), np.inf)
    weights = np.append(np.zeros(n_assets), 1.0)
    is_free = weights > 0

    def compute_dual_prices() -> np.ndarray:
        return 1 / n_days - risk_scale * (weights @ centered)

    def compute_gradient() -> np.ndarray:
        return returns_with_cash @ compute_dual_prices() - penalty * weights

    for _ in range(_STEPS_PER_VARIABLE * len(weights)):
        free = np.flatnonzero(is_free)
        kkt = np.ones((len(free) + 1, len(free) + 1))
        kkt[:-1, :-1] = risk_scale * centered[free] @ centered[free].T + np.diag(
            penalty[free]
        )
        kkt[-1, -1] = 0
        *step, budget_dual = np.linalg.solve(
            kkt, np.append(compute_gradient()[free], 0)
        )
        step = np.array(step)

        proposed = weights[free] + step
        clipped = np.clip(proposed, 0, upper[free])
        blocking = np.flatnonzero(proposed != clipped)
        if len(blocking) and len(free) > 1:
            step_sizes = (clipped - weights[free])[blocking] / step[blocking]
            first = blocking[step_sizes.argmin()]
            weights[free] = np.clip(
                weights[free] + step_sizes.min() * step, 0, upper[free]
            )
            weights[free[first]], is_free[free[first]] = clipped[first], False
            continue

        weights[free] = clipped
        violations = np.where(
            is_free,
            0,
            (compute_gradient() - budget_dual) * np.where(weights > 0, -1, 1),
        )
        if violations.max() <= 1e-12:
            daily_returns = weights @ returns_with_cash
            asset_weights = weights[:-1]
            utility = (
                daily_returns.mean()
                - risk_aversion * daily_returns.var(ddof=1)
                - ridge * asset_weights @ asset_weights
            )
            return Optimum(asset_weights, utility, compute_dual_prices(), budget_dual)
        is_free[violations.argmax()] = True
    raise ConvergenceError("The mean-variance weights did not converge.")


def minimum_cvar(returns: np.ndarray, tail: float = 0.05) -> Optimum:
    """Minimize the mean loss on the worst ``tail`` fraction of days, long-only and fully invested.

    Solves the linear program of Rockafellar and Uryasev (2000) with the simplex method. The
    variables are the weights, each day's loss in excess of the VaR threshold, each day's slack,
    and the threshold.
    """
    n_assets, n_days = returns.shape
    n_tail_days = max(1, int(tail * n_days + 0.5))
    identity = np.eye(n_days)
    ones = np.ones((n_days, 1))
    # Perturb the right-hand sides to break ties that could make the simplex method cycle.
    perturbations = 1e-11 * np.sqrt(np.arange(2.0, n_days + 2))[:, None]
    tableau = np.block(
        [
            [-returns.T, -identity, identity, -ones, perturbations],
            [np.ones(n_assets), np.zeros(2 * n_days + 1), 1],
            [
                np.zeros(n_assets),
                np.full(n_days, 1 / n_tail_days),
                np.zeros(n_days),
                1,
                0,
            ],
        ]
    )
    slack_columns = n_assets + n_days + np.arange(n_days)
    basis = np.append(slack_columns, 0)

    def pivot(row: int, column: int) -> None:
        scaled = tableau[row] / tableau[row, column]
        tableau[:] -= np.outer(tableau[:, column], scaled)
        tableau[row], basis[row] = scaled, column

    # Start from the asset with the best worst day. The threshold is unbounded, so it stays basic.
    pivot(n_days, returns.min(axis=1).argmax())
    threshold_row = tableau[:n_days, -1].argmin()
    pivot(threshold_row, n_assets + 2 * n_days)

    for _ in range(_STEPS_PER_VARIABLE * tableau.shape[1]):
        entering = tableau[-1, :-1].argmin()
        if tableau[-1, entering] > -1e-10:
            solution = np.zeros(tableau.shape[1])
            solution[basis] = tableau[:-1, -1].clip(min=0)
            weights = solution[:n_assets] / solution[:n_assets].sum()
            cvar = -np.sort(weights @ returns)[:n_tail_days].mean()
            dual_prices = tableau[-1, slack_columns]
            return Optimum(weights, cvar, dual_prices, (returns @ dual_prices).max())
        rows = np.flatnonzero(tableau[:-1, entering] > 1e-9)
        rows = rows[rows != threshold_row]
        pivot(rows[(tableau[rows, -1] / tableau[rows, entering]).argmin()], entering)
    raise ConvergenceError("The minimum-CVaR weights did not converge.")
