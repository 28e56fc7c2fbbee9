"""Repartitioning helpers that keep task size bounded as tables grow."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

TASK_ROWS = 500_000


def spread(df: DataFrame, key: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``key`` for a stage that processes up to ``n_rows`` narrow rows in total.

    Adaptive query execution (AQE) sizes tasks by compressed bytes. Prices and weights compress so
    well that a task gets millions of rows, all buffered by each of its sorts. AQE respects an
    explicit partition count, which limits tasks to about ``TASK_ROWS`` unless one key has more.
    """
    if n_rows <= TASK_ROWS:
        return df.repartition(*key)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        parallelism * math.ceil(n_rows / TASK_ROWS / parallelism), *key
    )


def repartition_for_aggregation(
    df: DataFrame, key: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition up to ``n_rows`` rows before aggregating by a high-cardinality ``key``.

    Map-side aggregation saves little for such keys, but holds every key of a file split in memory.
    Large tables are therefore shuffled first; tables that fit in one task are returned unchanged.
    Triggers a count if ``n_rows`` is not provided.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return df if n_rows <= TASK_ROWS else spread(df, key, n_rows)
