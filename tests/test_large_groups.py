"""Tests that skew handling returns the same rows as the direct implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from closebook.operators import archive, joins, ledger, pruning, risk, scores, weights
from closebook.operators.ranking import with_ranks
from closebook.queries import ingestion_sql, reports_sql, signals_sql, weights_sql
from closebook.queries.common import load_weights
from closebook.queries.ingestion import scan_universe, validate_vendor_bars
from closebook.queries.reports import compare_strategies
from closebook.queries.signals import signal_quintile_returns
from closebook.queries.weights import asset_class_exposure, portfolio_value_at_risk
from closebook.sources.inputs import load
from closebook.sources.table import Table
from tests.support.compare import assert_same_rows, get_physical_plan, run_sql
from tests.support.tables import make_df


@pytest.fixture(autouse=True)
def separate_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("max_sort_rows", [10, 10_000])
def test_ranks_handle_ties_in_split_and_unsplit_groups(spark, max_sort_rows):
    rng = np.random.default_rng(0)
    groups = {
        "hot": np.append(rng.normal(size=300).round(1), [0.5] * 200),
        "lone": np.ones(1),
    }
    df = make_df(
        spark, "name string, x double", [(n, x) for n, xs in groups.items() for x in xs]
    )
    ranked = with_ranks(df, ["name"], "x", max_sort_rows=max_sort_rows).collect()
    assert len(ranked) == 501
    for name, x, rank in ranked:
        xs = groups[name]
        expected = (
            (xs < x).sum(),
            (xs <= x).sum(),
            xs[xs <= x].sum(),
            len(xs),
            xs.sum(),
        )
        assert rank == pytest.approx(expected)


SALTED_QUERIES = {
    signal_quintile_returns: signals_sql.QUINTILE_RETURNS,
    scan_universe: ingestion_sql.LANDED_BARS,
    validate_vendor_bars: ingestion_sql.RULE_VIOLATIONS,
    asset_class_exposure: weights_sql.CLASS_EXPOSURES,
    portfolio_value_at_risk: weights_sql.TAIL_LOSSES,
    compare_strategies: reports_sql.TEARSHEET,
}


@pytest.mark.parametrize("query", SALTED_QUERIES)
def test_salting_hot_keys_preserves_query_results(
    spark, awkward_dir, monkeypatch, settings, query
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SLICE_ROWS", 15)
    monkeypatch.setattr(joins, "_BUSIEST_KEYS", 10)
    monkeypatch.setattr(pruning, "MAX_PUSHED_KEYS", 0)
    monkeypatch.setattr(archive, "SLICE_RUNS", 2)
    monkeypatch.setattr(ledger, "_CHUNK_ROWS", 20)
    # Small Arrow batches also force the ledger to carry state across batch boundaries.
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    assert_same_rows(
        query(spark, awkward_dir), run_sql(awkward_dir, SALTED_QUERIES[query])
    )


def as_scores(df):
    return df.withColumnsRenamed(
        {"portfolio_id": "signal_name", "target_weight": "score"}
    )


@pytest.mark.parametrize(
    "step",
    [
        weights.constrain,
        weights.redistribute,
        lambda df: scores.with_neutral_weights(as_scores(df)),
    ],
    ids=["constrain", "redistribute", "neutral"],
)
def test_skewed_group_is_balanced_across_partitions(spark, monkeypatch, settings, step):
    skewed_df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS portfolio_id",
        "DATE '2022-01-03' AS date",
        "string(id) AS ticker",
        "id % 7 / 20 AS target_weight",
    )
    expected = step(skewed_df).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SLICE_ROWS", 200)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    actual = step(skewed_df).withColumn("task", spark_partition_id()).toArrow()
    partition_sizes = np.bincount(actual["task"])
    assert len(partition_sizes) == 16 and partition_sizes.max() < 2 * np.median(
        partition_sizes
    )
    assert_same_rows(actual.drop_columns("task"), expected)


def test_table_read_splits_hot_key_across_tasks(spark, settings, tmp_path):
    table = Table(spark, str(tmp_path), ["portfolio_id"])
    skewed_df = spark.range(0, 40_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS portfolio_id", "xxhash64(id) AS value"
    )
    for load_no, updates_df in enumerate(
        [skewed_df.where("portfolio_id < 5"), skewed_df, skewed_df.limit(0)]
    ):
        table.upsert(updates_df.withColumn("load_no", lit(load_no)))
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    actual = table.read().withColumn("task", spark_partition_id()).toArrow()
    partition_sizes = np.unique_counts(actual["task"].to_numpy()).counts
    assert partition_sizes.max() < 3 * np.median(partition_sizes)
    assert_same_rows(
        actual.drop_columns("task"), skewed_df.withColumn("load_no", lit(1))
    )


def test_sharded_weight_grid_matches_reference(spark, awkward_dir):
    grid = weights.densify_weights(load_weights(spark, awkward_dir), max_cells=20)
    assert_same_rows(
        grid, run_sql(awkward_dir, weights_sql.PRICED_GRID).select(grid.columns)
    )


def test_tiled_covariance_matrix_matches_reference(spark, awkward_dir):
    bars = load(spark, awkward_dir, "daily_bars")
    asset_returns = risk.get_recent_returns(load_weights(spark, awkward_dir), bars)
    covariances = risk.compute_covariances(asset_returns, max_tile_assets=2)
    assert_same_rows(covariances, run_sql(awkward_dir, weights_sql.COVARIANCES))


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(9, False), (10, True)])
def test_broadcast_respects_row_threshold(spark, monkeypatch, max_rows, is_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    right_df = joins.broadcast_if_small(spark.range(10))
    assert (
        "Broadcast" in get_physical_plan(spark.range(99).join(right_df, "id"))
    ) == is_broadcast
