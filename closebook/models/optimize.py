"""Compute optimal weights for portfolios of any size using column generation.

Optimal portfolios are sparse, so no task needs to load all assets. Each portfolio is solved over a
shortlist, and Spark then evaluates its remaining assets against that solution. Assets that would
improve it are added to the shortlist for the next pass. When none remain, the weights are optimal
over all assets. Most portfolios fit within their shortlist and converge in one pass.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, expr, row_number

from closebook.errors import ConvergenceError
from closebook.models.solvers import Optimum
from closebook.operators.joins import lookup, salted_join
from closebook.operators.risk import dot_product
from closebook.sources.scratch import materialize

Solver = Callable[[np.ndarray], Optimum]

SHORTLIST_ASSETS = 500

_MAX_PASSES = 100
_MIN_ADVANTAGE = 1e-10


def optimize(
    assets: DataFrame,
    solver: Solver,
    shortlist: int = SHORTLIST_ASSETS,
    owner: Sequence[str] = ("portfolio_id",),
) -> DataFrame:
    """Return each asset's optimal ``weight`` along with its portfolio's ``objective`` value.

    ``assets`` must contain the portfolio key columns listed in ``owner``, ``ticker`` and an array
    of daily ``returns``.
    """
    assets, owner, asset_keys = materialize(assets), list(owner), [*owner, "ticker"]
    schema = assets.selectExpr(
        *owner,
        "array(ticker) AS tickers",
        "array(0d) AS weights",
        "0d AS objective",
        "array(0d) AS day_prices",
        "0d AS hurdle",
    ).schema.toNullable()
    returns_sum = expr("aggregate(returns, 0d, (s, r) -> s + r)")
    candidates = _select_top_assets(
        assets.withColumn("advantage", returns_sum), owner, shortlist
    )

    converged = []
    for _ in range(_MAX_PASSES):
        groups = candidates.groupBy(*owner)
        solutions = materialize(
            groups.applyInArrow(lambda group: _solve(solver, group, owner), schema)
        )
        shortlisted = solutions.select(*owner, explode("tickers").alias("ticker"))
        improving_assets = materialize(
            salted_join(
                assets,
                solutions.select(*owner, "day_prices", "hurdle"),
                owner,
                ["ticker"],
            )
            .withColumn(
                "advantage", dot_product("returns", "day_prices") - col("hurdle")
            )
            .where(col("advantage") > _MIN_ADVANTAGE)
            .join(shortlisted, asset_keys, "left_anti")
            .transform(_select_top_assets, owner, shortlist)
        )
        converged.append(solutions.join(improving_assets, owner, "left_anti"))
        if improving_assets.isEmpty():
            return _join_optimal_weights(
                assets, reduce(DataFrame.union, converged), owner
            )
        unconverged = shortlisted.join(improving_assets, owner, "left_semi")
        candidates = assets.join(unconverged, asset_keys, "left_semi").unionByName(
            improving_assets
        )
    raise ConvergenceError(
        f"Some portfolios still improved after {_MAX_PASSES} passes."
    )


def _select_top_assets(assets: DataFrame, owner: list[str], count: int) -> DataFrame:
    """Select each portfolio's top assets by ``advantage``; Spark also limits before the shuffle."""
    rank_window = Window.partitionBy(*owner).orderBy(desc("advantage"), "ticker")
    ranked = assets.withColumn("place", row_number().over(rank_window))
    return ranked.where(col("place") <= count).select(*owner, "ticker", "returns")


def _solve(solver: Solver, assets: pa.Table, owner: list[str]) -> pa.Table:
    assets = assets.sort_by("ticker")
    returns = (
        assets["returns"].combine_chunks().flatten().to_numpy().reshape(len(assets), -1)
    )
    solution = {name: [value] for name, value in solver(returns)._asdict().items()}
    key = {name: assets[name][:1] for name in owner}
    return pa.table({**key, "tickers": [assets["ticker"].to_pylist()], **solution})


def _join_optimal_weights(
    assets: DataFrame, solutions: DataFrame, owner: list[str]
) -> DataFrame:
    weights = solutions.selectExpr(
        *owner, "inline(arrays_zip(tickers, weights)) AS (ticker, weight)"
    )
    return (
        lookup(
            assets.drop("returns"),
            solutions.select(*owner, "objective"),
            owner,
            ["ticker"],
        )
        .join(weights.where("weight > 0"), [*owner, "ticker"], "left")
        .selectExpr(*owner, "ticker", "coalesce(weight, 0) AS weight", "objective")
    )
