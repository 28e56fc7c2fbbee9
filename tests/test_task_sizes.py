"""Steps that load a whole partition into memory scale by task count rather than task size."""

from importlib import import_module

import pytest
from pyspark.sql.functions import spark_partition_id

from closebook.operators import partitions
from closebook.queries.catalog import all_queries

TASK_ROWS = 400


class MeasurementComplete(Exception):
    """Raised to abort a query once the step under test has been measured."""


@pytest.fixture
def assert_spread(spark, awkward_dir, monkeypatch):
    """Return a function that runs a query up to a given step and checks its partition count and skew."""
    monkeypatch.setattr(partitions, "TASK_ROWS", TASK_ROWS)

    def check_partitions(query_name, module, step_name):
        module = import_module(f"closebook.{module}")
        partition_sizes = []
        step = getattr(module, step_name)

        def measure_step(*args, **kwargs):
            table = (
                step(*args, **kwargs).withColumn("task", spark_partition_id()).toArrow()
            )
            partition_sizes.extend(
                table["task"].value_counts().field("counts").to_pylist()
            )
            raise MeasurementComplete("The step was measured.")

        monkeypatch.setattr(module, step_name, measure_step)
        with pytest.raises(Exception, match="The step was measured"):
            all_queries()[query_name](spark, awkward_dir)
        assert len(partition_sizes) >= 3 and max(partition_sizes) < 0.6 * sum(
            partition_sizes
        )

    return check_partitions


def test_training_samples_are_spread_across_partitions(assert_spread):
    assert_spread("walk_forward_boosted_trees", "queries.forecasts", "prepare_samples")


def test_restated_curves_are_spread_across_partitions(assert_spread):
    assert_spread("standard_run_report", "plans.reports", "restated_curves")


def test_streaming_settlement_is_spread_across_partitions(assert_spread):
    assert_spread("stream_portfolio_books", "operators.portfolios", "settle")


def test_rebalance_legs_are_spread_across_partitions(assert_spread):
    assert_spread("backtest_rebalance_schedules", "operators.backtest", "_legs")


def test_value_at_risk_is_spread_across_partitions(assert_spread):
    assert_spread("portfolio_value_at_risk", "operators.risk", "_with_series")


def test_value_at_risk_calibration_is_spread_across_partitions(assert_spread):
    assert_spread("value_at_risk_calibration", "operators.risk", "_with_series")
