"""Tests for equity curve reports, using examples small enough to verify by hand."""

import pytest

from closebook.operators.curves import find_drawdown_periods
from closebook.plans.reports import read_performance_report, store_performance_report
from tests.support.compare import get_physical_plan
from tests.support.tables import day, make_df


def records(spark, *curves):
    rows = [
        (run_id, day(n), equity, 0.0)
        for run_id, curve in enumerate(curves)
        for n, equity in enumerate(curve)
    ]
    return make_df(spark, "run_equity", rows)


def test_drawdown_ends_when_equity_equals_previous_peak(spark):
    drawdowns = find_drawdown_periods(
        records(spark, [100, 80, 80, 100, 50]), ["run_id"]
    )
    assert sorted(drawdowns.collect()) == [
        (0, day(0), day(1), day(3), 2, -20),
        (0, day(3), day(4), None, 1, -50),
    ]


def test_stored_performance_report_is_filtered_by_run_id(spark, tmp_path):
    runs = make_df(
        spark,
        "runs",
        [(run_id, "trend", 5.0, 100.0, None, None, None) for run_id in (0, 1)],
    )
    store_performance_report(
        runs, records(spark, [100, 101], [100, 50, 0]), str(tmp_path)
    )
    total_loss_report = read_performance_report(spark, str(tmp_path), 1)

    assert "EqualTo(run_id,1)" in get_physical_plan(total_loss_report)
    (row,) = total_loss_report.collect()
    assert (row.cagr_pct, row.max_drawdown_pct, row.worst_day_pct) == (None, -100, -100)
    assert row.sortino == pytest.approx(252**0.5 * -0.5 / (1.25 / 3) ** 0.5)
