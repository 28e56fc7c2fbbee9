"""Tests for cleaning, reshaping and profiling the price panel."""

import math

import pyarrow.parquet as pq
import pytest

from closebook.operators.panel import align_to_calendar, clean_bars, pivot_wide, rebase
from closebook.operators.quality import find_adjustment_events
from closebook.plans.panel import store_coverage, store_research_panel, store_sorted
from closebook.queries.backtests import backtest_equal_weight, backtest_trend
from closebook.queries.common_sql import BARS, DELIVERIES, log_return_sql
from closebook.queries.ingestion import approx_feed_coverage
from closebook.queries.panel import (
    align_calendar_prices,
    approx_return_quantiles,
    pivot_close_matrix,
)
from closebook.sources.inputs import load
from closebook.sources.table import read_stored
from tests.support.compare import collect_column, run_sql
from tests.support.tables import make_bar, closes, day, make_df, write


def test_clean_bars_deduplicates_and_nulls_non_finite_values(spark):
    panel = closes(spark, A=[1.0, math.nan, math.inf]).union(
        closes(spark, A=[1.0, None])
    )
    assert collect_column(clean_bars(panel), "close") == [1.0, None, None]


@pytest.mark.parametrize(
    "step", [clean_bars, align_to_calendar, lambda bars: pivot_wide(bars, ["A"])]
)
@pytest.mark.parametrize("other", [2.0, None])
def test_conflicting_rows_raise_error_with_key(spark, step, other):
    with pytest.raises(Exception, match="Conflicting rows: ticker A, date 2022-01-03"):
        step(closes(spark, A=[1.0]).union(closes(spark, A=[other]))).collect()


def test_same_value_in_different_columns_is_a_conflict(spark):
    rows = [("A", day(0), 1.0, None), ("A", day(0), None, 1.0)]
    bars = make_df(spark, "ticker string, date date, open double, close double", rows)
    with pytest.raises(Exception, match="Conflicting rows"):
        clean_bars(bars).collect()


@pytest.mark.parametrize(
    "query",
    [align_calendar_prices, pivot_close_matrix, backtest_trend, backtest_equal_weight],
)
def test_count_raises_on_conflict_in_any_column_or_ticker(spark, tmp_path, query):
    rows = [
        make_bar("ZZTECH", 0, 1.0),
        make_bar("OTHER", 0, 1.0),
        (*make_bar("OTHER", 0, 1.0)[:-1], 7),
    ]
    write(tmp_path / "daily_bars.parquet", "daily_bars", rows)
    with pytest.raises(Exception, match="Conflicting rows: ticker OTHER"):
        query(spark, str(tmp_path)).count()


def test_rebase_returns_null_for_ticker_listed_after_base_date(spark):
    late_listing_df = closes(spark, B=[None, 5.0]).dropna()
    rebased_df = rebase(closes(spark, A=[4.0, 5.0]).union(late_listing_df))
    assert collect_column(rebased_df, "rebased", "ticker", "date") == [
        100.0,
        125.0,
        None,
    ]


def test_pivot_creates_columns_for_dotted_and_missing_tickers(spark):
    matrix = pivot_wide(
        closes(spark, **{"A.QE": [1.0], "B": [2.0, 3.0]}), ["A.QE", "NONE"]
    )
    assert matrix.columns == ["date", "A.QE", "NONE"]
    assert sorted(matrix.collect()) == [(day(0), 1.0, None), (day(1), None, None)]


def test_sorted_panel_is_globally_ordered_across_files(
    spark, awkward_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store_sorted(load(spark, awkward_dir, "daily_bars").repartition(16), str(tmp_path))
    rows_by_file = [
        pq.read_table(path).to_pylist() for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    rows = [
        (row["ticker"], row["date"], row["row_no"])
        for file_rows in rows_by_file
        for row in file_rows
    ]
    assert rows == sorted(rows)
    assert [row_no for *_, row_no in rows] == list(range(1, len(rows) + 1))
    # The input is skewed: nearly a third of the rows are duplicates of one bar.
    assert max(map(len, rows_by_file)) < 0.3 * len(rows)


def test_short_history_and_low_coverage_tickers_are_reported(spark, tmp_path, caplog):
    bars = closes(
        spark, FIT=[1.0] * 9 + [None], SHORT=[1.0] * 4, THIN=[1.0] * 8 + [None] * 2
    )
    research_df = store_research_panel(bars, str(tmp_path), min_closes=5)
    assert collect_column(research_df, "ticker") == ["FIT"] * 10
    dropped_df = read_stored(spark, str(tmp_path / "dropped"))
    assert collect_column(dropped_df, "reason", "ticker") == [
        "short_history",
        "low_coverage",
    ]

    store_coverage(bars, str(tmp_path / "coverage"))
    assert "Short histories: 3" in caplog.text


def test_stock_split_is_detected_across_null_prices(spark):
    prices = [(100.0, 50.0), (102.0, 51.0), (None, None), (51.0, 51.0), (25.0, 25.0)]
    rows = [("A", day(n), *pair) for n, pair in enumerate(prices)]
    panel = make_df(
        spark, "ticker string, date date, close double, adj_close double", rows
    )
    assert find_adjustment_events(panel).collect() == [
        ("A", day(3), day(1), -0.5, 0, 2)
    ]


def test_approx_return_quantiles_are_within_rank_error_bound(spark, data_dir):
    statement = f"""
        SELECT date_trunc('month', date)::DATE, list(r ORDER BY r)
        FROM (SELECT date, {log_return_sql(0, 1)} AS r FROM {BARS}) WHERE r IS NOT NULL GROUP BY ALL"""
    exact = dict(zip(*run_sql(data_dir, statement).to_pydict().values(), strict=True))
    estimates = approx_return_quantiles(spark, data_dir).collect()
    assert {row[0]: row[1] for row in estimates} == {
        month: len(returns) for month, returns in exact.items()
    }
    for month, n, *quantiles in estimates:
        for probability, estimate in zip(
            (0.01, 0.05, 0.5, 0.95, 0.99), quantiles, strict=True
        ):
            min_rank = max(math.floor((probability - 0.001) * n), 1)
            max_rank = min(math.ceil((probability + 0.001) * n + 1), n)
            assert (
                exact[month][min_rank - 1] - 1e-15
                <= estimate
                <= exact[month][max_rank - 1] + 1e-15
            )


def test_approx_feed_coverage_is_within_five_percent(spark, data_dir):
    statement = f"""
        SELECT period, [count(*), count(DISTINCT ticker), count(DISTINCT (ticker, date))]
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
              FROM {DELIVERIES} WHERE date IS NOT NULL) GROUP BY period"""
    exact = dict(zip(*run_sql(data_dir, statement).to_pydict().values(), strict=True))
    estimates = approx_feed_coverage(spark, data_dir).collect()
    assert {row.period: row.n_rows for row in estimates} == {
        p: n for p, (n, *_) in exact.items()
    }
    for period, _, *counts in estimates:
        assert counts == pytest.approx(exact[period][1:], rel=0.05, abs=2)
