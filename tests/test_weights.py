"""Tests for position limits and turnover control on target weights."""

import numpy as np
import pytest

from closebook.operators import weights
from closebook.sources.inputs import load
from tests.support.compare import collect_column
from tests.support.tables import day, make_df, write


def make_portfolio(spark, *daily_weights):
    """Build target weights for a single portfolio from one list of weights per day."""
    rows = [
        (1, day(n), f"T{i:02d}", w)
        for n, targets in enumerate(daily_weights)
        for i, w in enumerate(targets)
    ]
    return make_df(spark, "target_weights", rows)


def collect_weights(df):
    return collect_column(df, "target_weight", "date", "ticker")


def test_clean_weights_rejects_missing_column_and_conflicting_rows(spark):
    with pytest.raises(ValueError, match="target_weight"):
        weights.clean_weights(make_portfolio(spark, [1]).drop("target_weight"))
    with pytest.raises(Exception, match="Conflicting rows: portfolio_id 1"):
        weights.clean_weights(
            make_portfolio(spark, [1]).union(make_portfolio(spark, [2]))
        ).collect()


def test_file_without_weight_column_is_not_read_as_all_cash(spark, tmp_path):
    schema = "portfolio_id bigint, date date, ticker string, weight double"
    write(tmp_path / "target_weights.parquet", schema, [(1, day(0), "A", 1.0)])
    with pytest.raises(ValueError, match="no 'target_weight' column"):
        load(spark, str(tmp_path), "target_weights")


def test_limits_apply_in_order(spark):
    constrained_df = weights.constrain(
        make_portfolio(spark, [0.009, 0.9, -0.9, 0.25, 0.25, 0.25])
    )
    assert collect_weights(constrained_df) == pytest.approx(
        [0, 0.2, -0.2, 0.2, 0.2, 0.2]
    )


def test_redistribution_matches_iterative_capping(spark):
    rng = np.random.default_rng(0)
    daily_weights = [
        rng.dirichlet([0.4] * n) * scale for n in range(1, 15) for scale in (0.3, 1, 2)
    ]
    expected = []
    for targets in daily_weights:
        while (excess := (targets - 0.25).clip(min=0).sum()) > 0:
            is_below_cap = targets < 0.25
            targets = np.where(
                is_below_cap,
                targets * (1 + excess / (targets[is_below_cap].sum() or 1)),
                0.25,
            )
        expected.extend(targets)
    assert collect_weights(
        weights.redistribute(make_portfolio(spark, *daily_weights))
    ) == pytest.approx(expected)


def test_smoothing_decays_weight_of_dropped_ticker(spark):
    smoothed_df = weights.smooth(
        make_portfolio(spark, [0, 0.6], [0], [0], [0]), dates=3
    )
    assert collect_weights(smoothed_df.where("ticker = 'T01'")) == pytest.approx(
        [0.6, 0.3, 0.2]
    )
