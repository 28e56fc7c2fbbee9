"""Test that portfolio backtest steps keep the rows per task bounded as their inputs grow."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from closebook.operators import joins, ledger, partitions, risk
from closebook.operators.scores import compute_tradable_signal_weights
from closebook.operators.weights import clean_weights, constrain, get_quotes
from closebook.plans import backtests
from tests.support.compare import assert_same_rows, get_physical_plan

TASK_ROWS = 100


@pytest.fixture(scope="module")
def bars(spark):
    return spark.range(600).selectExpr(
        "concat('T', id div 10) AS ticker",
        "DATE '2022-01-03' + int(id % 10) * 31 AS date",
        "double(20 + id % 7) AS close",
    )


@pytest.fixture(scope="module")
def weights(spark):
    return spark.range(900).selectExpr(
        "id div 30 AS portfolio_id",
        "DATE '2022-01-03' + int(id div 3 % 10) * 31 AS date",
        "concat('T', (id div 3 + id % 3) % 60) AS ticker",
        "(1 + id % 4) / 10 AS target_weight",
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a function that lowers the row thresholds so the test tables count as large."""

    def lower_thresholds():
        monkeypatch.setattr(partitions, "TASK_ROWS", TASK_ROWS)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)

    return lower_thresholds


@pytest.fixture
def assert_bounded(as_if_large):
    """Return a function asserting that a step produces the same rows in bounded partitions."""

    def check(step):
        expected = step().toArrow()
        as_if_large()
        assert_same_rows(collect_from_small_tasks(step()), expected)

    return check


def collect_from_small_tasks(df):
    table = df.withColumn("task", spark_partition_id()).toArrow()
    partition_sizes = table["task"].value_counts().field("counts").to_pylist()
    assert max(partition_sizes) <= 2 * TASK_ROWS < sum(partition_sizes)
    return table.drop_columns("task")


def capture_step_input(module, step_name, job):
    """Run a job until it calls the named step, and return that step's input DataFrame."""
    with mock.patch.object(
        module, step_name, side_effect=InterruptedError
    ) as mock_step:
        with pytest.raises(InterruptedError):
            job()
    return mock_step.call_args.args[0]


def test_bar_deduplication_has_bounded_partitions(assert_bounded, weights, bars):
    assert_bounded(lambda: get_quotes(weights, bars.union(bars)))


def test_score_version_merge_has_bounded_partitions(assert_bounded, bars, monkeypatch):
    # Keep the production ratio of ten slices per task.
    monkeypatch.setattr(joins, "SLICE_ROWS", TASK_ROWS // 10)
    scores = bars.selectExpr(
        "'tone' AS signal_name",
        "ticker",
        "date",
        "close AS score",
        "date AS published_at",
    )
    assert_bounded(lambda: compute_tradable_signal_weights(scores, bars))


def test_weight_deduplication_has_bounded_partitions(assert_bounded, weights):
    assert_bounded(lambda: clean_weights(weights.union(weights)))
    conflicting_df = weights.limit(1).withColumn("target_weight", lit(9.0))
    with pytest.raises(Exception, match="Conflicting rows"):
        clean_weights(weights.union(conflicting_df)).collect()


def test_value_at_risk_deduplicates_bars_without_extra_shuffle(
    as_if_large, weights, bars
):
    expected = risk.compute_var_calibration(
        risk.value_at_risk(weights, bars, days=4)
    ).toArrow()
    as_if_large()
    calibration_df = risk.compute_var_calibration(
        risk.value_at_risk(weights, bars.union(bars), days=4)
    )
    assert not re.search(
        r"hashpartitioning\(ticker#\d+, date#", get_physical_plan(calibration_df)
    )
    assert_same_rows(calibration_df, expected)


def test_optimizer_asset_selection_has_bounded_partitions(
    assert_bounded, weights, bars, tmp_path
):
    def run_backtest():
        backtests.run_reoptimized(None, weights, bars, str(tmp_path))

    assert_bounded(
        lambda: capture_step_input(backtests, "trailing_returns", run_backtest)
    )


def test_leverage_cap_has_bounded_partitions(assert_bounded, weights):
    assert_bounded(lambda: constrain(weights, max_gross=0.5))
