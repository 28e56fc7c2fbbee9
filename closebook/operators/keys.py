"""Deduplicate rows by key.

These functions use aggregations rather than windows, so partial aggregation removes duplicates
before the shuffle and a skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    format_string,
    isnull,
    raise_error,
    struct,
    when,
    xxhash64,
)

from closebook.functions.names import get_columns, named

_CONFLICT_MESSAGE = "Conflicting rows"


def assert_rows(
    df: DataFrame, condition: Column, message: str, key: Sequence[str]
) -> DataFrame:
    """Pass ``df`` through, failing the job with the key of any row that violates ``condition``.

    The check runs lazily in the job that reads the rows and needs no extra pass.
    """
    return df.where(
        when(condition, True).otherwise(_raise_error_with_key(message, key))
    )


def deduplicate(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, dropping exact duplicates.

    Conflicting duplicates fail the job when a value column is read. Because the check is embedded
    in those columns, Catalyst can prune it for steps that only need distinct dates or tickers.
    """
    value_cols = [name for name in df.columns if name not in key]
    if not value_cols:
        return df.distinct()
    conflict_check = when(
        col("_disagree"), _raise_error_with_key(_CONFLICT_MESSAGE, key)
    )
    checked_cols = {name: conflict_check.otherwise(named(name)) for name in value_cols}
    return (
        _merge_duplicates(df, key, value_cols)
        .withColumns(checked_cols)
        .select(*get_columns(df))
    )


def deduplicate_strict(
    df: DataFrame, key: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with ``keep_cols``, failing if duplicates conflict in any column.

    Unlike :func:`deduplicate`, this reads and checks all columns regardless of what downstream
    steps select, even for a count. The remaining columns are shuffled as a single hash.
    """
    merged = _merge_duplicates(df, key, [name for name in keep_cols if name not in key])
    validated = assert_rows(merged, ~col("_disagree"), _CONFLICT_MESSAGE, key)
    return validated.select(
        *(named(name) for name in df.columns if name in (*key, *keep_cols))
    )


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest full row for each key, as determined by the ``order`` columns."""
    value_cols = [name for name in df.columns if name not in (*key, *order)]
    latest = df.groupBy(*key).agg(F.max(struct(*order, *value_cols)).alias("_latest"))
    return latest.select(*key, "_latest.*").select(*df.columns)


def _merge_duplicates(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    non_key_cols = [named(name) for name in df.columns if name not in key]
    row_hash = xxhash64(*non_key_cols, *map(isnull, non_key_cols))
    return df.groupBy(*key).agg(
        *(first(named(name)).alias(name) for name in value_cols),
        (F.min(row_hash) != F.max(row_hash)).alias("_disagree"),
    )


def _raise_error_with_key(message: str, key: Sequence[str]) -> Column:
    template = f"{message}: {', '.join(f'{name} %s' for name in key)}"
    return raise_error(
        format_string(template, *(col(name).cast("string") for name in key))
    )
