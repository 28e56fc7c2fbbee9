"""Tests for price and weight matrices stored in column blocks."""

import math

import pytest
from pyspark.sql.functions import col

from closebook.errors import MissingInputError
from closebook.operators.panel import align_to_calendar
from closebook.plans.matrices import read_matrices, store_matrices
from tests.support.compare import assert_same_rows
from tests.support.tables import day, make_df, generate_bars

WEIGHTED_PANEL_SCHEMA = "ticker string, date date, close double, target_weight double"


def test_forward_fills_prices_but_not_weights(spark, tmp_path):
    rows = [
        ("a", 1, 3.0, 1.0),
        ("B", 0, 2.0, 0.5),
        ("A", 0, -1.0, 0.5),
        ("A", 1, math.nan, None),
    ]
    panel = make_df(
        spark,
        WEIGHTED_PANEL_SCHEMA,
        [(ticker, day(n), *values) for ticker, n, *values in rows * 2],
    )
    store_matrices(panel, str(tmp_path), width=2)
    with pytest.raises(Exception, match="Conflicting rows"):
        conflicting_df = make_df(
            spark,
            WEIGHTED_PANEL_SCHEMA,
            [("0", day(0), 1.0, 0.1), ("0", day(0), 1.0, 0.2)],
        )
        store_matrices(conflicting_df, str(tmp_path))

    matrices = read_matrices(spark, str(tmp_path))
    assert sorted(matrices.columns.collect()) == [
        ("A", 0, 0, 0),
        ("B", 1, 0, 1),
        ("a", 2, 1, 0),
    ]
    assert sorted(matrices.blocks.collect()) == [
        (day(0), 0, "A", "B", [-1, 2], [0.5, 0.5]),
        (day(0), 1, "a", "a", [None], [0]),
        (day(1), 0, "A", "B", [-1, 2], [0, 0]),
        (day(1), 1, "a", "a", [3], [1]),
    ]


def test_matrices_round_trip_when_tickers_exceed_pivot_limit(spark, tmp_path):
    bars = generate_bars(spark, 12_000, range(4)).where(
        "pmod(hash(ticker, date), 5) > 0"
    )
    panel = bars.withColumn("target_weight", col("close") / 1e6)
    matrices = store_matrices(panel, str(tmp_path), width=500)
    expected = (
        align_to_calendar(bars)
        .join(panel, ["ticker", "date"], "left")
        .selectExpr(
            "ticker", "date", "price", "coalesce(target_weight, 0) AS target_weight"
        )
    )
    assert matrices.blocks.count() == 4 * 24
    assert_same_rows(matrices.as_panel(), expected)


def test_store_matrices_requires_weight_column_but_allows_empty_input(spark, tmp_path):
    empty_df = make_df(spark, WEIGHTED_PANEL_SCHEMA, [])
    with pytest.raises(ValueError, match="target_weight"):
        store_matrices(empty_df.drop("target_weight"), str(tmp_path))
    with pytest.raises(MissingInputError):
        read_matrices(spark, str(tmp_path))
    assert store_matrices(empty_df, str(tmp_path)).as_panel().isEmpty()
