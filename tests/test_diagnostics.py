"""Test feature drift and value-at-risk (VaR) calibration against hand-computed values."""

import datetime
import math

import pytest

from closebook.operators.drift import quarterly_drift
from closebook.operators.risk import compute_var_calibration
from closebook.queries import features_sql
from closebook.queries.features import feature_drift_report
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import day, make_df

QUARTERS = [datetime.date(2022, month, 1) for month in (1, 4, 10)]


def make_samples(spark, *values_by_quarter):
    rows = [
        (start, x) for start, values in zip(QUARTERS, values_by_quarter) for x in values
    ]
    return make_df(spark, "date date, x double", rows)


def test_drift_compares_each_quarter_with_all_prior_quarters(spark):
    samples = make_samples(spark, [1, 1, None], [1 + 1e-12, 3], [0, 1, 3, 3, 3])
    assert sorted(quarterly_drift(samples, ["x"]).collect()) == [
        ("x", QUARTERS[1], 2, 2, 0.5, None),
        (
            "x",
            QUARTERS[2],
            4,
            5,
            pytest.approx(3 / 4 - 2 / 5),
            pytest.approx(0.5 / 0.75**0.5),
        ),
    ]
    assert quarterly_drift(make_samples(spark, [1, 2]), ["x"]).collect() == []


def test_drift_distances_are_exact_across_range_partitions(
    spark, awkward_dir, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    expected = run_sql(awkward_dir, features_sql.QUARTERLY_DRIFT)
    assert_same_rows(feature_drift_report(spark, awkward_dir), expected)


def test_var_clustering_flags_consecutive_but_not_alternating_breaches(spark):
    outcomes = {1: "0" * 30 + "111" + "0" * 27, 2: "01" * 10, 3: "0" * 100, 4: "1"}
    rows = [
        (key, day(3 * n), int(x))
        for key in outcomes
        for n, x in enumerate(outcomes[key])
    ]
    rows += [(1, day(91), None), (5, day(0), None)]
    outcomes_df = make_df(spark, "portfolio_id bigint, date date, outcome bigint", rows)
    results = sorted(
        compute_var_calibration(
            outcomes_df.selectExpr("*", "outcome = 1 AS is_breach")
        ).collect()
    )

    markov_loglik = (
        55 * math.log(55 / 56)
        + math.log(1 / 56)
        + math.log(1 / 3)
        + 2 * math.log(2 / 3)
    )
    pooled_loglik = 56 * math.log(56 / 59) + 3 * math.log(3 / 59)
    assert results[0] == pytest.approx(
        (1, 60, 3, 3, 2, 0, 2 * (markov_loglik - pooled_loglik), False, True)
    )
    assert results[1].clustering_stat > 20 and results[1][-2:] == (True, False)
    assert results[2] == pytest.approx(
        (3, 100, 0, 5, 0, -200 * math.log(0.95), 0, True, False)
    )
    assert results[3:] == [
        (4, 1, 1, 0.05, 0, pytest.approx(-2 * math.log(0.05)), None, True, False)
    ]
