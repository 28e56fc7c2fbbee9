"""Tests for auditing trades against the close and volume on each trade date."""

import pytest

from closebook.operators.tradability import audit_trades
from tests.support.tables import make_bar, day, make_df

TRADES_SCHEMA = (
    "portfolio_id bigint, date date, ticker string, price double, share_change double"
)


def audit(spark, trades, bars):
    trades_df = make_df(spark, TRADES_SCHEMA, trades).selectExpr(
        "*", "share_change * price AS trade_value"
    )
    return audit_trades(trades_df, make_df(spark, "daily_bars", bars))


def iter_shuffled_columns(plan):
    if plan.nodeName() == "Exchange":
        yield from plan.schema().fieldNames()
    for n in range(plan.children().size()):
        yield from iter_shuffled_columns(plan.children().apply(n))


def test_derived_columns_and_checksums_are_not_shuffled(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    result = audit(spark, [(1, day(0), "A", 2.0, 1.0)], [make_bar("A", 0, 2.0)])
    shuffled_columns = set(
        iter_shuffled_columns(result._jdf.queryExecution().executedPlan())
    )
    assert "share_change" in shuffled_columns and not shuffled_columns & {
        "trade_value",
        "min",
        "max",
    }


def test_prices_go_stale_on_sixth_date_despite_nulls_and_duplicates(spark):
    bars = [
        make_bar("A", 0, 2.0),
        make_bar(None, 0, 2.0),
        ("A", None, *[2.0] * 5, 1),
    ] * 2
    bars += [make_bar("A", n, None) for n in (1, 2, 3, 4, 5, 7)]
    trades = [(n, day(n), "A", 2.0, -150.0) for n in (-1, 0, 5, 6, 7)]
    trades += [(8, None, "A", 2.0, 1.0), (9, day(0), "B", None, 1.0)]
    assert sorted(audit(spark, trades, bars).collect()) == [
        (-1, "A", 300, 0, 0, 0),
        (0, "A", 300, 0, 0, 100),
        (5, "A", 300, 300, 0, 0),
        (6, "A", 300, 300, 0, 0),
        (7, "A", 300, 300, 300, 0),
        (9, "B", None, 0, 0, 0),
    ]


def test_conflicting_bars_fail_the_audit(spark):
    with pytest.raises(Exception, match="Conflicting rows"):
        audit(
            spark,
            [(1, day(0), "A", 2.0, 1.0)],
            [make_bar("A", 0, 2.0), make_bar("A", 0, 3.0)],
        ).collect()
