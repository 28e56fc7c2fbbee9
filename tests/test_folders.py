"""Tests for folders of per-ticker files. All files, including malformed ones, are synthetic."""

import datetime
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closebook.errors import MissingInputError, NoDataError
from closebook.operators.filling import forward_fill_versions
from closebook.plans.folders import load_downloads, stack_frames
from closebook.sources import ticker_files, vendor_frames
from closebook.sources.scratch import materialize
from closebook.sources.table import read_stored
from closebook.sources.vendor_csv import list_downloads, with_bodies, write_downloads
from closebook.sources.vendor_frames import list_frames, read_frames, write_frames
from tests.support.compare import assert_same_rows, collect_column, get_physical_plan
from tests.support.tables import timestamp_at, day, make_vendor_bar, make_df, write

EDGE_CASE_TICKERS = ["", "..", " a/b ", "A/B", "_X=%41+", "^é:📈"]


def test_stack_frames_normalizes_mixed_schemas(spark, tmp_path):
    tokyo_index = pd.DatetimeIndex(
        ["2024-01-02", "2024-01-03"], name="Date", tz="Asia/Tokyo"
    )
    frames = {
        "LEVELS": pd.DataFrame(
            {("Close", "L"): [1.5, None], ("Volume", "L"): [5, None]}, tokyo_index
        ),
        "WHOLE": pd.DataFrame(
            {"date": tokyo_index.date, "Close": [2, 3], "Dividends": [0, 1]}
        ),
        "UNNAMED": pd.DataFrame(
            {"Adj Close": [3.0, math.inf]}, tokyo_index.tz_localize(None).values
        ),
        "a%2Fb": pd.DataFrame(
            {"index": ["2024-01-02 23:30:00-05:00", "NaT"], "Close": 4.0}
        ),
        "NONE": pd.DataFrame({"Date": [], "Close": []}),
        "UNDATED": pd.DataFrame({"Close": [1.0]}),
    }
    (folder := tmp_path / "frames").mkdir()
    for name, pdf in frames.items():
        pdf.to_parquet(folder / f"{name}.parquet")
    (folder / "EMPTY.parquet").touch()
    result = stack_frames(spark, str(folder), str(tmp_path / "panel"))

    first_date = datetime.date(2024, 1, 2)
    second_date = datetime.date(2024, 1, 3)
    df = result.panel.select(
        "ticker", "date", "close", "adj_close", "volume", "dividends"
    )
    assert sorted(df.collect()) == [
        ("LEVELS", first_date, 1.5, None, 5, None),
        ("LEVELS", second_date, 1.5, None, 5, None),
        ("UNNAMED", first_date, None, 3.0, None, None),
        ("UNNAMED", second_date, None, 3.0, None, None),
        ("WHOLE", first_date, 2.0, None, None, 0.0),
        ("WHOLE", second_date, 3.0, None, None, 1.0),
        ("a/b", first_date, 4.0, None, None, None),
    ]
    assert collect_column(result.skipped_frames, "ticker", "ticker") == [
        "EMPTY",
        "NONE",
        "UNDATED",
    ]
    with pytest.raises(NoDataError):
        stack_frames(spark, str(folder), str(tmp_path / "panel"), ["NONE", "ABSENT"])
    assert_same_rows(read_stored(spark, str(tmp_path / "panel")), result.panel)


def test_read_frames_uses_single_scan_for_many_files(spark, tmp_path):
    for n in range(1_000):
        table = pa.table({"Date": [day(n)], f"('Close', 'T{n}')": [float(n)]})
        pq.write_table(table, tmp_path / f"T{n}.parquet")
    df = read_frames(materialize(list_frames(spark, str(tmp_path))))
    assert get_physical_plan(df).count(
        "Scan"
    ) == 1 and "Union" not in get_physical_plan(df)
    rows = df.select("close", "ticker", "date").collect()
    assert sorted(rows) == [(n, f"T{n}", day(n)) for n in range(1_000)]


def test_write_frames_omits_ticker_and_all_null_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vendor_frames, "MAX_FILE_ROWS", 10)
    rows = [make_vendor_bar(n, "BUSY", n, 1.0 if n == 0 else None) for n in range(30)]
    rows.append(make_vendor_bar(99, "A", 0, None))
    write_frames(make_df(spark, "vendor_bars", rows * 2), str(tmp_path))
    (parquet_file,) = map(pq.ParquetFile, tmp_path.glob("ticker=A/*"))
    assert parquet_file.read().to_pylist() == [
        {"bar_id": 99, "Date": str(day(0)), "Volume": 100}
    ]
    parts = [pq.ParquetFile(path).read() for path in tmp_path.glob("ticker=BUSY/*")]
    assert len(parts) == 3 and pa.concat_tables(parts).shape == (30, 8)


def test_range_partitioned_forward_fill_of_skewed_tickers_matches_pandas(
    spark, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"}
    )
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"bar_id": range(130), "ticker": ["A"] * 70 + ["B"] * 50 + ["C"] * 10}
    )
    pdf["close"] = np.where(rng.random(130) < 0.2, pdf["bar_id"], np.nan)
    filled = forward_fill_versions(
        spark.createDataFrame(pa.table(pdf)), ["bar_id"], max_sort_rows=20
    )
    expected = pdf.assign(close=pdf.groupby("ticker")["close"].ffill(limit=5))
    assert_same_rows(filled.select(*pdf.columns), pa.table(expected))


def test_downloads_round_trip_through_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ticker_files, "_BATCH_BYTES", 1)
    rows = [
        (n - 1, t, timestamp_at(day(n), n / 7), "é\r\n" * n)
        for n, t in enumerate(EDGE_CASE_TICKERS * 3)
    ]
    folder = str(tmp_path / "a b%20")
    files = spark.read.parquet(write(tmp_path / "files.parquet", "vendor_files", rows))
    write_downloads(files, folder)
    write_downloads(files, folder)
    assert_same_rows(with_bodies(list_downloads(spark, folder)).drop("path"), files)
    with pytest.raises(Exception, match="exists with other content"):
        write_downloads(files.withColumn("body", files.ticker), folder)


@pytest.fixture
def downloads(tmp_path, monkeypatch):
    """Create a downloads folder where accessing ticker OTHER raises PermissionError."""
    bodies = {
        "A.csv": f"Date,Close\n{day(0)},1\n{day(5)},2\n{day(5)},2\n",
        "old/A.csv": f"Date,Close\n{day(0)},3\n",
        "ticker=A/failed.csv": "",
        "ticker=B/error.csv": "<html>Not found</html>",
        "_temporary/A.csv": f"Date,Close\n{day(5)},4\n",
        **dict.fromkeys(
            ["OTHER.csv", "old/OTHER.csv", "ticker=OTHER/1.csv"], "Date\n2022-01-10"
        ),
    }
    for name, body in bodies.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)

    class RestrictedStorage(ticker_files.Storage):
        def locate(self, uri):
            if "OTHER" in uri:
                raise PermissionError(uri)
            return super().locate(uri)

    monkeypatch.setattr(ticker_files, "Storage", RestrictedStorage)
    return str(tmp_path / "in")


def test_ticker_filter_prunes_other_files(spark, downloads):
    files = with_bodies(list_downloads(spark, downloads))
    assert [row.body for row in files.where("ticker = 'B'").collect()] == [
        "<html>Not found</html>"
    ]
    with pytest.raises(Exception, match="PermissionError"):
        files.collect()


def test_load_downloads_reports_status_of_every_requested_file(
    spark, downloads, tmp_path
):
    output_path = str(tmp_path / "out")
    result = load_downloads(
        spark, downloads, ["A", "A", "B", "C"], output_path, day(5), day(6)
    )
    assert sorted(
        result.rows.select("ticker", "line_no", "status", "close").collect()
    ) == [
        ("A", 0, "no_bars", None),
        ("A", 0, "out_of_range", None),
        ("A", 3, "loaded", 2.0),
        ("A", 4, "loaded", 2.0),
        ("B", 0, "no_bars", None),
    ]
    assert collect_column(result.missing_tickers, "ticker", "ticker") == ["B", "C"]
    with pytest.raises(NoDataError):
        load_downloads(spark, downloads, ["A"], output_path, day(1), day(5))
    with pytest.raises(MissingInputError):
        load_downloads(spark, str(tmp_path / "absent"), ["A"], output_path)
