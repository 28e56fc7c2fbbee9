"""Recursive indicators over a ticker's history, where each value depends on the previous one.

Intended for use with :mod:`closebook.operators.custom`. Each indicator updates only on positive
closes and is forward-filled on all other rows.
"""

from itertools import accumulate

import numpy as np
import pandas as pd

# Relative tolerance that prevents floating-point error from triggering a stop.
_STOP_MARGIN = 1e-9


def exponential_average(history: pd.DataFrame, span: int = 20) -> pd.Series:
    """Return the EMA of closes with ``alpha = 2 / (span + 1)``, seeded with the first close."""
    return _forward_fill(
        _positive_closes(history).ewm(span=span, adjust=False).mean(), history
    )


def exponential_volatility(history: pd.DataFrame, decay: float = 0.94) -> pd.Series:
    """Return the square root of the EWMA of squared log returns, with decay factor ``decay``."""
    sq_returns = np.log(_positive_closes(history)).diff().dropna() ** 2
    return _forward_fill(
        np.sqrt(sq_returns.ewm(alpha=1 - decay, adjust=False).mean()), history
    )


def trailing_stop(history: pd.DataFrame, share: float = 0.9) -> pd.Series:
    """Return ``share`` times the running maximum close, resetting on a close below the stop."""

    def update_stop(stop: float, close: float) -> float:
        return (
            share * close
            if close < (1 - _STOP_MARGIN) * stop
            else max(stop, share * close)
        )

    closes = _positive_closes(history)
    _, *stops = accumulate(closes.tolist(), update_stop, initial=0.0)
    return _forward_fill(pd.Series(stops, closes.index, float), history)


def _positive_closes(history: pd.DataFrame) -> pd.Series:
    return history["close"][history["close"] > 0]


def _forward_fill(values: pd.Series, history: pd.DataFrame) -> pd.Series:
    return values.reindex(history.index).ffill()
