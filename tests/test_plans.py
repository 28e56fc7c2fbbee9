"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from closebook.operators.features import with_features
from closebook.operators.strategies import trend_following
from closebook.plans.features import read_ticker_features
from closebook.queries import features, ingestion, panel, reports, signals, weights
from closebook.queries.common import load_closes, create_feature_table
from tests.support.compare import get_physical_plan


def get_shuffle_keys(df):
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_features_deduplicate_before_single_shuffle_and_sort_by_ticker(
    spark, sample_dir
):
    features_df = with_features(load_closes(spark, sample_dir))
    assert get_shuffle_keys(features_df) == ["ticker", "ticker, date"]
    assert get_physical_plan(features_df).count("Sort [") == 1
    assert "partial_first" in get_physical_plan(features_df)
    assert (
        "ReadSchema: struct<ticker:string,date:date,close:double>"
        in get_physical_plan(features_df)
    )


def test_weights_prune_unused_features_and_avoid_date_partitioned_window(
    spark, sample_dir
):
    weights_df = trend_following(with_features(load_closes(spark, sample_dir)))
    plan = get_physical_plan(weights_df.select("ticker", "date", "target_weight"))
    assert "stddev" not in plan
    assert "windowspecdefinition(date" not in plan


def test_ticker_filter_is_pushed_down(spark, sample_dir):
    features_df = read_ticker_features(
        spark, create_feature_table(spark, sample_dir), "ZZTECH"
    )
    assert "EqualTo(ticker,ZZTECH)" in get_physical_plan(features_df)


def test_pivot_scans_once_and_shuffles_only_close_values(spark, sample_dir):
    plan = get_physical_plan(panel.pivot_close_matrix(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert re.findall(r"partial_first\((\w+)#", plan) == ["close"]


def test_top_runs_are_limited_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(reports.walk_forward_run_selection(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.conflicting_bar_keys,
        panel.align_calendar_prices,
        panel.rebase_prices,
        panel.long_gap_report,
        features.macro_asof_features,
        features.lag_extra_features,
        signals.score_timing_audit,
        weights.align_weights,
        weights.smooth_weights,
        reports.compare_strategies,
    ],
)
def test_grids_and_as_of_joins_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow",
        get_physical_plan(query(spark, sample_dir)),
    )
