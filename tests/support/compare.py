"""Helpers for comparing tables, ignoring row order and floating-point rounding error."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.schemas import SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with each input table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns, types and rows. Null and NaN are distinct."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_nested(left.type):
            assert left.to_pylist() == right.to_pylist(), name
            continue
        assert left.type == right.type, name
        if not pa.types.is_floating(left.type):
            assert left.equals(right), name
            continue
        assert left.is_null().equals(right.is_null()), name
        left = left.drop_null().to_numpy()
        right = right.drop_null().to_numpy()
        max_abs = np.abs(right[np.isfinite(right)]).max(initial=1)
        np.testing.assert_allclose(
            left, right, tolerance, 1e-3 * tolerance * max_abs, err_msg=name
        )


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` (date by default)."""
    return [row[column] for row in df.orderBy(*(order_by or ["date"])).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
