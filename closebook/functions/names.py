"""Helpers for referencing columns whose names come from the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def get_columns(df: DataFrame) -> list[Column]:
    """Return all columns of a DataFrame in schema order."""
    return list(map(named, df.columns))
