"""Test that ingestion reads and shuffles only the requested dates and tickers."""

import pyarrow.parquet as pq
import pytest

from closebook.operators import deliveries, joins, pruning
from closebook.operators.pruning import KeyFilter
from closebook.plans.ingestion import ingest
from closebook.queries.ingestion import scan_universe
from closebook.sources.inputs import read_with_schema
from tests.support.compare import assert_same_rows, collect_column, get_physical_plan
from tests.support.effort import measure_action
from tests.support.tables import day, make_vendor_bar, make_df, to_arrow


def write_vendor_bars(path, n_tickers, n_days=20):
    """Write vendor bars to a Parquet file with one row group per ticker, and return its path."""
    rows = [
        make_vendor_bar(n, f"T{n // n_days}", n % n_days, 1.0)
        for n in range(n_tickers * n_days)
    ]
    pq.write_table(to_arrow("vendor_bars", rows), path, row_group_size=n_days)
    return str(path)


def test_date_range_and_small_universe_filters_are_pushed_down(
    spark, sample_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    pushed_filters = get_physical_plan(scan_universe(spark, sample_dir)).partition(
        "PushedFilters"
    )[2]
    assert (
        "GreaterThanOrEqual(bar_time,2015-01-01), LessThan(bar_time,2024-01-01)"
        in pushed_filters
    )
    assert "In(ticker" in pushed_filters


def test_row_groups_of_other_tickers_and_dates_are_skipped(spark, tmp_path):
    bars = read_with_schema(
        spark, write_vendor_bars(tmp_path / "bars.parquet", 50), "vendor_bars"
    )
    universe = make_df(spark, "ticker string", [(f"T{t}",) for t in range(0, 48, 4)])
    assert (
        measure_action(
            spark, deliveries.filter_to_universe(bars, universe).collect
        ).rows_read
        == 12 * 20
    )
    assert (
        measure_action(
            spark, deliveries.filter_by_date_range(bars, day(20)).collect
        ).rows_read
        == 0
    )


@pytest.mark.parametrize("max_pushed_keys", [0, 1000], ids=["bloom_filter", "pushed"])
def test_tickers_outside_universe_are_not_shuffled(
    spark, tmp_path, monkeypatch, settings, max_pushed_keys
):
    monkeypatch.setattr(pruning, "MAX_PUSHED_KEYS", max_pushed_keys)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 9)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    universe = [f"T{t}" for t in range(10)]
    panels = []
    metrics = []
    for n_tickers in (110, 210):
        paths = write_vendor_bars(tmp_path / f"{n_tickers}.parquet", n_tickers), str(
            tmp_path / f"{n_tickers}"
        )

        def run_ingestion():
            panels.append(ingest(spark, paths[0], universe, paths[1]).panel)

        metrics.append(measure_action(spark, run_ingestion))
    assert metrics[1].rows_shuffled <= metrics[0].rows_shuffled < 110 * 20 / 2
    assert_same_rows(*panels)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1_000)
    filtered_df = joins.apply_bloom_filter(
        spark.range(55_000), spark.range(5_000), "id"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5_000 and false_positives < 0.012 * 50_000


@pytest.mark.parametrize("max_pushed_keys", [0, 1000])
def test_key_filter_matches_special_characters_exactly(
    spark, monkeypatch, max_pushed_keys
):
    monkeypatch.setattr(pruning, "MAX_PUSHED_KEYS", max_pushed_keys)
    tickers = sorted(["", " A", "O'X", "a\\", "${b}", "📈"])
    df = make_df(
        spark, "ticker string", [(ticker,) for ticker in [*tickers, "A", None]]
    )
    key_filter = KeyFilter(
        make_df(spark, "ticker string", [(ticker,) for ticker in [*tickers, "", None]])
    )
    assert (
        collect_column(key_filter.confirm(key_filter.narrow(df)), "ticker", "ticker")
        == tickers
    )
    assert KeyFilter(df.limit(0)).narrow(df).isEmpty()
