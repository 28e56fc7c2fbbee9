"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebook.queries import (
    backtests,
    features,
    forecasts,
    ingestion,
    panel,
    portfolios,
    reports,
    signals,
    streams,
    weights,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    ingestion,
    panel,
    features,
    signals,
    weights,
    backtests,
    portfolios,
    reports,
    forecasts,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each query module by name, in pipeline order."""
    return {
        name: member
        for module in _TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
