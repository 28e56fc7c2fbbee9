"""Check operators against hand-computed expected rows."""

import math

import pytest

from closebook.operators import archive, quality, risk, scores, strategies, weights
from closebook.operators.panel import align_to_calendar, get_first_rows, select_ticker
from closebook.plans.reports import read_run_report, store_run_reports
from tests.support.tables import timestamp_at, make_bar, closes, day, make_df


def assert_rows(actual, expected):
    rows = actual.orderBy(*actual.columns).collect()
    assert len(rows) == len(expected)
    for row, expected_row in zip(rows, expected):
        assert list(row) == [
            pytest.approx(v) if isinstance(v, int | float) else v for v in expected_row
        ]


def test_prices_are_forward_filled_and_never_backfilled(spark):
    bars = [make_bar("A", 0, 1.0), make_bar("A", 2, None), make_bar("B", 1, 5.0)]
    assert_rows(
        align_to_calendar(make_df(spark, "daily_bars", bars)),
        [
            ("A", day(0), True, 1, day(0)),
            ("A", day(1), False, 1, day(0)),
            ("A", day(2), True, 1, day(0)),
            ("B", day(0), False, None, None),
            ("B", day(1), True, 5, day(1)),
            ("B", day(2), False, 5, day(1)),
        ],
    )


def test_weights_are_densified_and_joined_to_asof_prices(spark):
    weights_df = make_df(
        spark, "target_weights", [(1, day(0), "A", 0.5), (1, day(3), "B", -0.2)]
    )
    quotes = weights.get_quotes(
        weights_df, closes(spark, A=[10, 11], B=[None, 7], C=[1])
    )
    assert_rows(
        weights.with_prices(weights.densify_weights(weights_df), quotes).drop("slice"),
        [
            (1, day(0), "A", 0.5, 10),
            (1, day(0), "B", 0, None),
            (1, day(3), "A", 0, 11),
            (1, day(3), "B", -0.2, 7),
        ],
    )
    assert {row.ticker for row in quotes.collect()} == {"A", "B"}


def test_selects_single_ticker_and_first_rows_per_ticker(spark):
    panel = closes(spark, A=[3, 2, 1], a=[9])
    assert_rows(select_ticker(panel, "a", ["date", "close"]), [(day(0), 9)])
    expected = [("A", day(0), 3, 1), ("A", day(1), 2, 2), ("a", day(0), 9, 1)]
    assert_rows(get_first_rows(panel, 2), expected)


@pytest.fixture
def two_runs(spark):
    runs = [
        (1, "own", 10.0, 100.0, 2, None, None),
        (2, "base", 0.0, 200.0, None, None, None),
    ]
    equity_rows = [
        (1, day(0), 120.0, 1.0),
        (1, day(1), 90.0, 0.0),
        (2, day(1), 200.0, 0.0),
    ]
    equity_rows.append((2, day(2), 180.0, 0.0))
    return make_df(spark, "runs", runs), make_df(spark, "run_equity", equity_rows)


def test_aligns_run_and_baseline_with_different_dates(two_runs):
    assert_rows(
        archive.align_with_baselines(archive.get_valid_curves(*two_runs)),
        [
            (1, 2, day(0), 1.2, 0, -25, None, None, -10),
            (1, 2, day(1), 0.9, -0.25, -25, 1, 0, -10),
            (1, 2, day(2), None, None, -25, 0.9, -0.1, -10),
        ],
    )


def test_report_restates_costs_and_is_read_by_run_id(spark, two_runs, tmp_path):
    store_run_reports(*two_runs, str(tmp_path), costs_bps=[20])
    curves, scenarios = read_run_report(spark, str(tmp_path), 1)
    assert_rows(curves, [(1, day(0), 120, 1.2, 0), (1, day(1), 90, 0.9, -0.25)])
    growth_expr = "pow(1 + cagr_pct / 100, 2 / 252) AS growth"
    assert_rows(
        scenarios.selectExpr(
            "scenario", growth_expr, "avg_turnover_pct", "baseline_max_drawdown_pct"
        ),
        [("20bps", 0.9 * 9_980 / 9_990, 50, -10), ("as_run", 0.9, 50, -10)],
    )


def test_value_at_risk_excludes_current_day(spark):
    # The returns are -10, +100, -50, -20, -75 and -60 percent.
    bars = closes(spark, A=[100, 90, 180, 90, 72, 18, 7.2])
    weight_rows = [
        (1, day(n), ticker, 0.5) for n in (3, 5, 6) for ticker in ("A", "UNKNOWN")
    ]
    assert_rows(
        risk.value_at_risk(
            make_df(spark, "target_weights", weight_rows), bars, days=4, tail=2
        ),
        [(1, day(5), 0.1, 0.175, 0.3, True), (1, day(6), 0.25, 0.3125, None, None)],
    )


def test_score_weights_rank_correlations_and_quintile_returns(spark):
    score_versions = [
        ("A", 9.0, 1),
        ("A", 3.0, 2),
        ("B", 1.0, 2),
        ("C", -1.0, 2),
        ("C", None, 3),
    ]
    rows = [
        ("s", ticker, day(0), score, timestamp_at(day(0), hour))
        for ticker, score, hour in score_versions
    ]
    scores_df = make_df(spark, "signal_scores", rows)
    weighted_df = scores.with_neutral_weights(
        scores.with_long_weights(scores.get_latest_scores(scores_df))
    )
    assert_rows(
        weighted_df.select("ticker", "long_weight", "neutral_weight"),
        [("A", 0.75, 0.5), ("B", 0.25, 0), ("C", 0, -0.5)],
    )

    panel = closes(spark, A=[9, 1, 2], B=[9, 1, 4], C=[9, 1, 1])
    outcomes = scores.compute_score_outcomes(scores_df, panel, horizon=1)
    assert_rows(scores.compute_rank_correlations(outcomes), [("s", day(0), 3, 0.5)])
    assert_rows(
        scores.compute_quintile_returns(outcomes),
        [("s", 1, 1, 1, 0), ("s", 2, 1, 1, math.log(4)), ("s", 4, 1, 1, math.log(2))],
    )


def test_late_score_is_counted_in_audit_but_not_traded(spark):
    publish_hours = {"EARLY": -1, "FINE": 20, "LATE": 24}
    rows = [
        ("s", ticker, day(1), 2.0, timestamp_at(day(1), hour))
        for ticker, hour in publish_hours.items()
    ]
    scores_df = make_df(spark, "signal_scores", rows)
    bars = closes(spark, **dict.fromkeys(publish_hours, [1] * 3))
    assert_rows(
        scores.audit_score_timing(scores_df, bars).drop("month_start"),
        [("s", 3, 1, 0, 1, 1)],
    )
    assert_rows(
        scores.compute_tradable_signal_weights(scores_df, bars),
        [
            ("s", day(2), "EARLY", 0.5),
            ("s", day(2), "FINE", 0.5),
            ("s", day(2), "LATE", 0),
        ],
    )


def test_momentum_skips_the_latest_rows(spark):
    panel = closes(spark, A=[1, 2, 0.1, 5], B=[2, 1, 50, 5], C=[1, 3, 3, 3])
    positions_df = strategies.momentum(panel, lookback=2, skip=1).where(
        "target_weight > 0"
    )
    assert_rows(
        positions_df.select("ticker", "date", "momentum", "target_weight"),
        [("A", day(3), math.log(2), 0.5), ("C", day(3), math.log(3), 0.5)],
    )


def test_ensemble_keeps_inverse_volatility_weight_of_uptrending_assets(spark):
    def make_oscillating_prices(drift, amplitude):
        return [math.exp(drift * n + amplitude * (n % 2)) for n in range(201)]

    panel = closes(
        spark,
        UP=make_oscillating_prices(0.01, 0.01),
        DOWN=make_oscillating_prices(-0.01, 0.03),
    )
    last_day_df = strategies.trend_ensemble(panel).where("score IS NOT NULL")
    assert_rows(
        last_day_df.select("ticker", "score", "target_weight"),
        [("DOWN", 0, 0), ("UP", 1, 0.75)],
    )


def test_exposure_is_target_volatility_divided_by_basket_volatility(spark):
    # The basket's last two returns are +5 and -5 percent.
    panel = closes(spark, A=[100] * 199 + [110, 99, 1], B=[5] * 202)
    positions_df = strategies.volatility_targeted(panel, window=2).where(
        "target_weight > 0"
    )
    weight = 0.1 / (0.05 * math.sqrt(2 * 252)) / 2
    expected = [("A", day(201), weight), ("B", day(201), weight)]
    assert_rows(positions_df.select("ticker", "date", "target_weight"), expected)


def test_detects_gaps_stale_prices_and_outliers(spark):
    panel = closes(spark, A=[1, 1, 1, 2, 2], B=[1, None, 7, None, 1])
    panel = panel.where("close IS DISTINCT FROM 7")
    assert_rows(
        quality.find_long_gaps(panel, max_days=2), [("B", day(1), day(3), 3, 1)]
    )
    assert_rows(
        quality.find_stale_runs(panel, min_rows=3), [("A", day(0), day(2), 3, 1)]
    )
    assert_rows(
        quality.find_outliers(closes(spark, A=[1, 2, 1, 256, 0]), window=2),
        [
            ("A", day(3), "jump", 256, math.log(256), 8 / math.sqrt(2)),
            ("A", day(4), "non_positive", 0, None, None),
        ],
    )
