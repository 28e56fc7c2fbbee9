"""Monthly panel versions are immutable once published."""

import datetime

import pytest

from closebook.errors import MissingInputError
from closebook.plans.features import store_features
from closebook.plans.versions import PanelVersions
from tests.support.compare import assert_same_rows, collect_column
from tests.support.effort import measure_action
from tests.support.tables import timestamp_at, day, make_vendor_bar, make_df

JANUARY, FEBRUARY, MARCH, APRIL = (
    datetime.date(2023, month, 1) for month in (1, 2, 3, 4)
)


def make_bar_fetched_in(month, *bar_args):
    return (*make_vendor_bar(*bar_args)[:-1], timestamp_at(month, 24 * 27))


def test_later_deliveries_do_not_modify_published_versions(spark, tmp_path):
    rows = [
        make_bar_fetched_in(JANUARY, 1, "UNLISTED", 0, 1.0),
        make_bar_fetched_in(APRIL, 4, "A", 0, 5.0),
    ]
    rows += [
        make_bar_fetched_in(FEBRUARY, 2, "A", 0, 2.0),
        make_bar_fetched_in(FEBRUARY, 3, "A", 1, None),
    ]
    versions = PanelVersions(spark, str(tmp_path / "versions"))
    vendor_df = make_df(spark, "vendor_bars", rows)
    assert versions.publish(vendor_df, ["A"], through=MARCH) == [JANUARY, FEBRUARY]
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}

    # Late-arriving bar: fetched in February but delivered after that month was published.
    vendor_df = make_df(
        spark, "vendor_bars", [*rows, make_bar_fetched_in(FEBRUARY, 5, "A", 2, 7.0)]
    )
    assert versions.publish(vendor_df, ["A"]) == [APRIL]
    assert versions.publish(vendor_df, ["A"]) == []
    assert all(path.read_bytes() == content for path, content in original_files.items())

    closes = {
        month: collect_column(versions.read(month), "close")
        for month in versions.months()
    }
    assert closes == {JANUARY: [], FEBRUARY: [2, 2], APRIL: [5, 5, 7]}
    assert sorted(versions.snapshots().collect()) == [
        (FEBRUARY, "A", 2, 0, day(1), 2, 0, day(0)),
        (APRIL, "A", 3, 0, day(2), 1, 2, day(0)),
    ]
    features = store_features(
        spark, versions.path(FEBRUARY), str(tmp_path / "features")
    )
    assert collect_column(features, "close") == [2, 2]
    with pytest.raises(MissingInputError):
        versions.read(MARCH)


def test_batch_publish_matches_incremental_publish(spark, tmp_path):
    rows = [
        make_bar_fetched_in(JANUARY, 1, "A", 0, 1.0),
        make_bar_fetched_in(JANUARY, 2, "A", 2, None),
    ]
    rows += [
        make_bar_fetched_in(FEBRUARY, 3, "A", 1, 3.0),
        make_bar_fetched_in(FEBRUARY, 4, "A", 0, 1.0),
    ] * 2
    rows += [
        make_bar_fetched_in(MARCH, 5, "A", 1, float("nan")),
        make_bar_fetched_in(MARCH, 6, "B", 0, None),
    ]
    rows += [
        make_bar_fetched_in(MARCH, 7, None, 0, 1.0),
        make_bar_fetched_in(MARCH, 8, "A", None, 1.0),
    ]
    vendor_df = make_df(spark, "vendor_bars", rows)
    batch, incremental = (
        PanelVersions(spark, str(tmp_path / name)) for name in ("all", "each")
    )
    for month in batch.publish(vendor_df, ["A", "B"]):
        incremental.publish(vendor_df, ["A", "B"], through=month)
        assert_same_rows(batch.read(month), incremental.read(month))
    expected = [
        (JANUARY, "A", 2, 0, day(2), 2, 0, day(0)),
        (FEBRUARY, "A", 3, 0, day(2), 1, 1, day(1)),
        (MARCH, "A", 3, 0, day(2), 0, 2, day(1)),
        (MARCH, "B", 1, 1, day(0), 1, 0, day(0)),
    ]
    assert sorted(batch.snapshots().collect()) == expected
    assert sorted(incremental.snapshots().collect()) == expected


def test_publish_does_not_reread_versions_to_diff_them(spark, tmp_path):
    rows = [make_bar_fetched_in(JANUARY, n, "A", n, 1.0) for n in range(200)]
    rows += [
        make_bar_fetched_in(month, 200 + month.month, "A", 0, 2.0)
        for month in (FEBRUARY, MARCH)
    ]
    vendor_df = make_df(spark, "vendor_bars", rows)
    versions = PanelVersions(spark, str(tmp_path))
    assert (
        measure_action(spark, lambda: versions.publish(vendor_df, ["A"])).rows_read
        < 6 * 200
    )


def test_empty_input_publishes_no_versions(spark, tmp_path):
    versions = PanelVersions(spark, str(tmp_path / "versions"))
    assert versions.publish(make_df(spark, "vendor_bars", []), ["A"]) == []
    assert versions.snapshots().isEmpty()
