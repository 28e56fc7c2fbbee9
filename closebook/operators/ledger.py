"""Portfolio accounting with weight drift and trading costs, for any number of runs and tickers.

At a rebalance the portfolio is worth V, each position is set to ``weight * V``, and the trades and
their costs are paid from cash. V depends on all earlier costs, so dates must be processed in
order, but positions contribute only through sums. With U the value at the previous rebalance::

    drifted = held_weight * price / held_price
    V       = equity after that rebalance + U * sum(drifted - held_weight)
    traded  = sum(abs(weight * V - drifted * U))

The first sum is a plain aggregate. In the second, a position switches between buying and selling
when V / U crosses its *breakpoint*, ``drifted / weight``. Positions whose breakpoints lie on the
same side of V / U can be summed before taking the absolute value.

Spark therefore buckets each date's positions by breakpoint and nets them into at most
``_NUM_LOTS + 2`` lots, with narrow buckets only near the expected V / U. The sequential step then
needs only a few values per date, regardless of the number of tickers, and is vectorized across
runs. It also checks that no lot mixes buys and sells; runs that fail the check are netted again
with the buckets centered on the new estimates.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lag, row_number
from pyspark.sql.types import DoubleType, StructField, StructType

from closebook.errors import ConvergenceError
from closebook.functions.numeric import zero_if_null
from closebook.functions.performance import simple_return
from closebook.functions.rolling import history
from closebook.operators.joins import sized_lookup
from closebook.operators.partitions import spread
from closebook.sources.scratch import materialize_with_metrics

DEFAULT_COST_BPS = 5.0
DEFAULT_CAPITAL = 100_000.0

_NUM_LOTS = 64
_MAX_PASSES = 50
# Maximum understatement of a date's traded value due to netting, as a fraction of portfolio value.
_TOLERANCE = 1e-13
_MIN_RADIUS = 1e-14
# Date and lot rows to buffer per vectorized chunk. The Python worker holds several copies of them.
_CHUNK_ROWS = 50_000

_DRIFTED_WEIGHT_SQL = "if(held_weight = 0, 0, held_weight * (price / held_price))"
_DAY_COLUMNS = [
    "is_first",
    "opening_equity",
    "is_rebalance",
    "cost_bps",
    "gain",
    "closed_out",
]
_LOT_COLUMNS = ["target", "current", "first_turn", "last_turn"]
_AMOUNT_COLUMNS = (
    "pre_trade_value",
    "traded_value",
    "held_value",
    "previous_equity",
    "netting_error",
)


def settle(legs: DataFrame, sessions: DataFrame, run: Sequence[str]) -> DataFrame:
    """Compute the daily ledger for every run.

    Args:
        legs: A materialized table with one row per ticker held at the start or end of a date:
            ``date``, ``price``, the target ``weight``, and the ``held_weight`` and
            ``held_price`` of the previous rebalance. It may omit some ``run`` columns; runs that
            differ only in those, such as cost variants, share their legs.
        sessions: One row per run and ``date``, with ``is_rebalance``, ``cost_bps`` and the run's
            ``opening_equity``. On the first date, ``held_weight`` is a fraction of that equity,
            or of 1 if it is 0.
        run: The columns that identify a run.

    Returns:
        The sessions with ``pre_trade_value``, ``traded_value``, ``cost``, ``equity``, ``cash``,
        ``turnover``, ``gross_ret``, ``net_ret`` and ``held_value``, the portfolio value that
        ``held_weight`` is relative to.
    """
    day_key = [*(name for name in run if name in legs.columns), "date"]
    legs = legs.selectExpr(
        *day_key, "price", "weight", "held_weight", f"{_DRIFTED_WEIGHT_SQL} AS drifted"
    )
    days, row_counts = materialize_with_metrics(
        _compute_daily_totals(legs, sessions, run, day_key),
        n=count("*"),
        with_lots=expr(f"sum(1 + least(n_positions, {_NUM_LOTS + 2}))"),
    )
    position_counts = days.groupBy(*day_key).agg(
        expr("bigint(max(n_positions)) AS count")
    )
    days = days.drop("n_positions")
    schema = StructType(
        [*days.schema, *(StructField(name, DoubleType()) for name in _AMOUNT_COLUMNS)]
    )

    converged_ledgers = []
    for _ in range(_MAX_PASSES):
        lots = _net_into_lots(
            legs, days, row_counts["n"], position_counts, run, day_key
        )
        ledger, metrics = materialize_with_metrics(
            spread(
                days.unionByName(lots, allowMissingColumns=True),
                run,
                row_counts["with_lots"] or 0,
            )
            .sortWithinPartitions(*run, "date", asc_nulls_last("first_turn"))
            .mapInArrow(_compound_equity, schema),
            error=F.max("netting_error"),
        )
        if (metrics["error"] or 0) <= _TOLERANCE:
            return _build_ledger_output(
                reduce(DataFrame.unionByName, converged_ledgers, ledger),
                sessions.columns,
            )
        unconverged_runs = ledger.where(col("netting_error") > _TOLERANCE).select(*run)
        converged_ledgers.append(ledger.join(unconverged_runs, list(run), "left_anti"))
        refined_estimates = {
            "expected_growth": expr("try_divide(pre_trade_value, held_value)"),
            "radius": expr(f"greatest(radius / {_NUM_LOTS}, {_MIN_RADIUS})"),
        }
        days = (
            ledger.join(unconverged_runs, list(run), "left_semi")
            .withColumns(refined_estimates)
            .select(*days.columns)
        )
    raise ConvergenceError(f"The ledger did not settle in {_MAX_PASSES} passes.")


def _compute_daily_totals(
    legs: DataFrame, sessions: DataFrame, run: Sequence[str], day_key: list[str]
) -> DataFrame:
    """Compute the daily sums that do not depend on V, and the expected range of V / U."""
    sum_terms = {
        "gain": "drifted - held_weight",
        "invested": "weight",
        "carried": "drifted",
        "closed_out": "if(weight = 0, abs(drifted), 0)",
        "exposure": "abs(drifted)",
        "rough_turnover": "abs(weight - drifted)",
        "n_positions": "int(weight != 0)",
    }
    totals = legs.groupBy(*day_key).agg(
        *(expr(f"sum({term}) AS {name}") for name, term in sum_terms.items())
    )
    # The turnover estimate assumes V / U = 1. Its error, times the cost rate, affects the next V.
    estimated_cost = expr("cost_bps / 1e4 * rough_turnover")
    error_bound = expr(
        "abs(cost_bps) / 1e4 * exposure * (abs(gain) + abs(cost_bps) / 1e4 * exposure)"
    )
    rebalance_window = history(*run).orderBy("is_rebalance", "date")
    estimate_columns = {
        "is_first": row_number().over(history(*run)) == 1,
        "expected_growth": expr("1 + gain")
        - lag(estimated_cost, 1, 0.0).over(rebalance_window),
        "radius": lag(error_bound, 1, 0.0).over(rebalance_window) * 2 + _MIN_RADIUS,
    }
    # Attach totals to sessions with a window, which shares one shuffle with the windows above.
    day_window = Window.partitionBy(*day_key)
    combined = sessions.unionByName(totals, allowMissingColumns=True)
    days = (
        spread(combined, day_key[:-1], 2 * sessions.count())
        .withColumns(
            {name: zero_if_null(F.max(name).over(day_window)) for name in sum_terms}
        )
        .where("is_rebalance IS NOT NULL")
    )
    return days.withColumns(estimate_columns).drop("exposure", "rough_turnover")


def _net_into_lots(
    legs: DataFrame,
    days: DataFrame,
    n_days: int,
    demand: DataFrame,
    run: Sequence[str],
    day_key: list[str],
) -> DataFrame:
    """Aggregate positions with similar breakpoints into lots, flipping the signs of shorts.

    Each lot has its summed ``target`` and ``current`` weights and its min and max breakpoints.
    ``demand`` holds the ``count`` of positions per ``day_key``.
    """
    margin = "radius * greatest(abs(expected_growth), 1)"
    bucket_bounds = days.selectExpr(
        *run,
        "date",
        f"expected_growth - {margin} AS low",
        f"expected_growth + {margin} AS high",
    )
    salt_columns = ["price", "weight", "drifted"]
    return (
        sized_lookup(
            legs.where("weight != 0"),
            bucket_bounds,
            day_key,
            salt_columns,
            "inner",
            demand,
            n_days,
        )
        .withColumn(
            "lot", expr(f"width_bucket(drifted / weight, low, high, {_NUM_LOTS})")
        )
        .groupBy(*run, "date", "lot")
        .agg(
            expr("sum(abs(weight)) AS target"),
            expr("sum(drifted * signum(weight)) AS current"),
            expr("min(drifted / weight) AS first_turn"),
            expr("max(drifted / weight) AS last_turn"),
        )
        .drop("lot")
    )


def _compound_equity(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compound each run's equity in date order. Lot rows must directly precede their date row."""
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if sum(map(len, buffered_batches)) < _CHUNK_ROWS:
            continue
        table = pa.Table.from_batches(buffered_batches)
        day_indices = np.flatnonzero(table["target"].is_null())
        # Keep the last run buffered because it may continue in the next batch.
        if n_complete_days := np.flatnonzero(table["is_first"].drop_null()).max(
            initial=0
        ):
            end = day_indices[n_complete_days - 1] + 1
            yield from _compound_runs_vectorized(table[:end]).to_batches()
            buffered_batches = table[end:].to_batches()
    if buffered_batches:
        yield from _compound_runs_vectorized(
            pa.Table.from_batches(buffered_batches)
        ).to_batches()


def _compound_runs_vectorized(table: pa.Table) -> pa.Table:
    """Compute daily ``_AMOUNT_COLUMNS`` for complete runs. Step n handles every run's n-th date."""
    is_day = table["target"].is_null().to_numpy()
    days = table.filter(is_day).drop_columns(_LOT_COLUMNS)
    is_first, opening_equity, is_rebalance, cost_bps, gain, closed_out = map(
        np.array, days.select(_DAY_COLUMNS)
    )
    target, current, *breakpoints = map(
        np.array, table.select(_LOT_COLUMNS).filter(~is_day)
    )
    lot_day = np.cumsum(is_day)[~is_day]
    run = np.cumsum(is_first) - 1
    step = np.arange(len(run)) - np.flatnonzero(is_first)[run]

    def group_by_step(steps: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(steps, kind="stable")
        return np.split(
            order, steps[order].searchsorted(np.arange(step.max()), side="right")
        )

    # Per-run state: post-trade equity and pre-trade value at the last rebalance.
    base_equity = opening_equity[is_first]
    base_value = np.where(base_equity == 0, 1.0, base_equity)
    value, traded_value, held_value, equity, netting_error = np.zeros((5, len(run)))
    for day, lot in zip(group_by_step(step), group_by_step(step[lot_day]), strict=True):
        held_value[day] = base_value[run[day]]
        equity[day] = value[day] = base_equity[run[day]] + held_value[day] * gain[day]
        day = day[is_rebalance[day]]
        parent_day = lot_day[lot]
        traded_value[day] = np.abs(held_value[day]) * closed_out[day]
        np.add.at(
            traded_value,
            parent_day,
            np.abs(
                target[lot] * value[parent_day] - current[lot] * held_value[parent_day]
            ),
        )
        equity[day] -= traded_value[day] * cost_bps[day] / 1e4
        base_equity[run[day]], base_value[run[day]] = equity[day], value[day]

    # Upper bound on the error from netting buys against sells in a lot, as a fraction of value.
    first_delta, last_delta = (
        value[lot_day] - point * held_value[lot_day] for point in breakpoints
    )
    is_mixed = (first_delta < 0) != (last_delta < 0)
    error_bound = (
        2
        * target[is_mixed]
        * np.minimum(np.abs(first_delta), np.abs(last_delta))[is_mixed]
    )
    np.add.at(
        netting_error,
        lot_day[is_mixed],
        error_bound / np.abs([value, held_value]).max(axis=0)[lot_day[is_mixed]],
    )
    amounts = (
        value,
        traded_value,
        held_value,
        np.where(is_first, 0.0, np.roll(equity, 1)),
        netting_error,
    )
    return pa.table([*days.columns, *amounts], [*days.column_names, *_AMOUNT_COLUMNS])


def _build_ledger_output(
    ledger: DataFrame, session_columns: Sequence[str]
) -> DataFrame:
    amounts = ledger.selectExpr(
        "*",
        "traded_value * cost_bps / 1e4 AS cost",
        "pre_trade_value - cost AS equity",
        "equity - if(is_rebalance, invested * pre_trade_value, carried * held_value) AS cash",
        "if(pre_trade_value > 0, traded_value / pre_trade_value, 0) AS turnover",
    )
    return amounts.select(
        *session_columns,
        *(
            "held_value",
            "pre_trade_value",
            "traded_value",
            "cost",
            "equity",
            "cash",
            "turnover",
        ),
        simple_return("pre_trade_value", "previous_equity").alias("gross_ret"),
        simple_return("equity", "previous_equity").alias("net_ret"),
    )
