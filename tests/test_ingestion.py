"""Tests for ingesting, validating and merging vendor data."""

import datetime
import logging

import pandas as pd
import pytest

from closebook.errors import MissingInputError, NoDataError
from closebook.operators.panel import fill_short_gaps
from closebook.plans.ingestion import ingest, ingest_downloads, validate_deliveries
from closebook.plans.panel import merge_deliveries
from closebook.sources.inputs import load
from closebook.sources.table import Table
from closebook.sources.vendor_frames import normalize_bars, union_bars
from tests.support.compare import assert_same_rows, collect_column
from tests.support.tables import (
    timestamp_at,
    make_bar,
    closes,
    day,
    make_vendor_bar,
    make_df,
    write,
)


def test_ingestion_combines_tickers_with_missing_columns(spark, tmp_path, caplog):
    schema = "bar_id bigint, ticker string, bar_time string, close double, fetched_at timestamp_ntz"
    rows = [
        (n, ("AAA", "BBB")[n % 2], str(day(n // 2)), 100.0 + n, timestamp_at(day(9)))
        for n in range(8)
    ]
    landing_path = write(tmp_path / "landing.parquet", schema, rows)
    tickers = ["AAA", "BBB", "CCC"]
    panel_path = str(tmp_path / "panel")
    with caplog.at_level(logging.INFO, "closebook"):
        result = ingest(
            spark, landing_path, tickers, panel_path, start=day(0), end=day(3)
        )

    assert result.summary.first()[:5] == (2, 1, day(0), day(2), 6)
    assert collect_column(result.assets, "ticker", "ticker") == ["AAA", "BBB"]
    assert dict(result.missing_values.collect())["adj_close"] == 6
    assert result.skipped_tickers.collect() == [("CCC", 1)]
    assert "'CCC'" in caplog.text and "'n_rows': 6" in caplog.text


def test_ingestion_is_idempotent_and_preserves_panel_on_failure(spark, tmp_path):
    landing_path = write(
        tmp_path / "landing.parquet", "vendor_bars", [make_vendor_bar(1, "AAA", 0, 1.0)]
    )
    table = Table(spark, str(tmp_path / "panel"))
    initial_panel = ingest(spark, landing_path, ["AAA"], table.path).panel
    ingest(spark, landing_path, ["AAA"], table.path)
    with pytest.raises(NoDataError):
        ingest(spark, landing_path, ["aaa"], table.path)
    assert_same_rows(table.read(), initial_panel)


def test_long_gap_is_forward_filled_up_to_limit(spark):
    filled = fill_short_gaps(closes(spark, A=[None, 1.0, *[None] * 7, 9.0], B=[None]))
    assert collect_column(filled, "close", "ticker", "date") == [
        None,
        *[1.0] * 6,
        None,
        None,
        9.0,
        None,
    ]


def test_ingest_downloads_separates_bars_rejected_lines_and_empty_files(
    spark, tmp_path
):
    # All files, including the malformed ones, are synthetic test data.
    bodies = {
        "A+B C.csv": "Date,Close\n2023-01-03,1.5\n2023-02-30,2\n2023-01-05\n",
        "later/^D.QE.csv": "index,Volume,Close\r\n2023-01-04,7.0,3\r\n",
        "EMPTY.csv": "",
        "ERROR.csv": "<html>Not found</html>",
    }
    for name, body in bodies.items():
        path = tmp_path / "downloads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
    result = ingest_downloads(spark, str(tmp_path / "downloads"), str(tmp_path / "out"))

    bars = result.bars.select("ticker", "line_no", "close", "volume").collect()
    assert sorted(bars) == [("A+B C", 2, 1.5, None), ("^D.QE", 2, 3.0, 7)]
    rejected = result.rejected_lines.select("line_no", "reason", "line").collect()
    assert sorted(rejected) == [
        (3, "no_date", "2023-02-30,2"),
        (4, "field_count", "2023-01-05"),
    ]
    assert collect_column(result.empty_files, "ticker", "ticker") == ["EMPTY", "ERROR"]


def test_normalize_bars_preserves_local_date_of_pandas_frames(spark, tmp_path):
    tokyo_index = pd.DatetimeIndex(["2024-01-02"], name="Date", tz="Asia/Tokyo")
    frames = {
        "nanos": pd.DataFrame(
            {("Close", "X"): [1.0], ("Volume", "X"): [5.0]}, tokyo_index
        ),
        "micros": pd.DataFrame({"Close": [2]}, tokyo_index.as_unit("us")),
        "naive": pd.DataFrame(
            {"Adj Close": [3.0]}, tokyo_index.tz_localize(None).as_unit("us")
        ),
        "text": pd.DataFrame({"index": ["2024-01-02 23:30:00-05:00"], "Close": [4.0]}),
    }
    for name, pdf in frames.items():
        pdf.to_parquet(tmp_path / name)
    panel = union_bars(
        normalize_bars(spark.read.parquet(str(tmp_path / name)), name, "Asia/Tokyo")
        for name in frames
    )
    assert set(collect_column(panel, "date")) == {datetime.date(2024, 1, 2)}
    assert sorted(panel.select("ticker", "close", "adj_close", "volume").collect()) == [
        ("micros", 2.0, None, None),
        ("naive", None, 3.0, None),
        ("nanos", 1.0, None, 5),
        ("text", 4.0, None, None),
    ]


def test_every_bar_is_either_accepted_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    bars = load(spark, awkward_dir, "vendor_bars")
    result = validate_deliveries(
        bars, load(spark, awkward_dir, "universe"), str(tmp_path)
    )
    assert not result.accepted.isEmpty() and not result.quarantined.isEmpty()
    combined_df = result.accepted.union(result.quarantined.drop("broken_rules"))
    assert_same_rows(combined_df, bars.distinct())


def test_merge_upserts_only_changes_and_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["ticker", "date"])
    rows = [
        make_vendor_bar(1, "A", 0, None),
        make_vendor_bar(2, "A", 1, 5.0),
        make_vendor_bar(3, "A", 2, None),
    ]
    updates_df = make_df(spark, "vendor_bars", rows)
    with pytest.raises(MissingInputError, match="ingestion"):
        merge_deliveries(updates_df, table.path)

    table.overwrite(
        make_df(spark, "daily_bars", [make_bar("A", 0, 1.0), make_bar("A", 1, 2.0)])
    )
    assert collect_column(merge_deliveries(updates_df, table.path), "action") == [
        "updated",
        "inserted",
    ]
    assert merge_deliveries(updates_df, table.path).isEmpty()
    assert collect_column(table.read(), "close") == [1.0, 5.0, None]
