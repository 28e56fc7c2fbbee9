"""Equity curve metrics. Aggregates read ``date`` and the columns named in their docstrings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    max_by,
    stddev_samp,
    try_divide,
    when,
)

from closebook.functions.numeric import zero_if_null, has_multiple_values

TRADING_DAYS = 252
ANNUALIZATION_FACTOR = math.sqrt(TRADING_DAYS)


def simple_return(value: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous`` to ``value``; 0 if ``previous`` is null or 0."""
    return zero_if_null(try_divide(value, previous) - 1)


def total_return_pct() -> Column:
    """Aggregate: return the percent gain from starting capital to the last ``cumulative_net``."""
    return expr("100 * (max_by(cumulative_net, date) - 1)")


def volatility_pct() -> Column:
    """Aggregate: return the annualized volatility of ``net_ret`` in percent, or 0 if constant."""
    return zero_if_null(
        when(
            has_multiple_values("net_ret"),
            stddev_samp("net_ret") * (100 * ANNUALIZATION_FACTOR),
        )
    )


def sharpe() -> Column:
    """Aggregate: return the annualized Sharpe ratio of ``net_ret``, or 0 if returns are constant.

    No risk-free rate is subtracted.
    """
    ratio = try_divide(avg("net_ret"), stddev_samp("net_ret"))
    return zero_if_null(
        when(has_multiple_values("net_ret"), ratio * ANNUALIZATION_FACTOR)
    )


def sortino() -> Column:
    """Aggregate: return the annualized Sortino ratio of ``net_ret``, or null if never negative."""
    return (
        expr("try_divide(avg(net_ret), sqrt(avg(pow(least(net_ret, 0), 2))))")
        * ANNUALIZATION_FACTOR
    )


def cagr_pct() -> Column:
    """Aggregate: return the CAGR of ``cumulative_net`` in percent, or null if it ends <= 0."""
    growth = max_by("cumulative_net", "date")
    return when(growth > 0, (F.pow(growth, TRADING_DAYS / count("*")) - 1) * 100)


def avg_turnover_pct() -> Column:
    """Aggregate: return the mean daily ``turnover`` in percent."""
    return expr("100 * avg(turnover)")


def max_drawdown_pct() -> Column:
    """Aggregate: return the maximum ``drawdown`` as a zero or negative percentage."""
    return expr("100 * min(drawdown)")
