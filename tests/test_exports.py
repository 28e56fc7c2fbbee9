"""Tests for the pipeline from CSV downloads to plain Parquet exports."""

import dataclasses
import os

import pandas as pd
import pytest

from closebook.plans.research import ResearchConfig, ResearchRun
from closebook.sources.exports import export
from closebook.sources.files import Location
from closebook.sources.table import read_stored
from tests.support.compare import collect_column
from tests.support.tables import day


def write_download(path, days, close, changed):
    """Write a synthetic CSV with a constant close and an mtime of `changed` (epoch seconds)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("Date,Close\n" + "".join(f"{day(n)},{close}\n" for n in days))
    os.utime(path, (changed, changed))


def test_overlapping_downloads_are_backtested_and_exported(spark, tmp_path):
    write_download(tmp_path / "in" / "old" / "A.csv", range(205), 10, changed=1_000)
    write_download(
        tmp_path / "in" / "new" / "A.csv", range(202, 210), 20, changed=2_000
    )
    write_download(tmp_path / "in" / "B.csv", range(3), 5, changed=1_000)
    (tmp_path / "in" / "EMPTY.csv").touch()
    config = ResearchConfig(
        str(tmp_path / "in"),
        str(tmp_path),
        ["A", "B", "EMPTY"],
        cost_bps=0,
        landing_format="csv",
    )
    research = ResearchRun(spark, config)
    assert collect_column(research.run(), "final_equity", "strategy") == [
        200_000,
        100_000,
    ]
    features = research.features.read().where("ticker = 'A'")
    assert collect_column(features, "close") == [10] * 202 + [20] * 8
    assert features.select("close", "file_id").distinct().count() == 2
    assert (
        read_stored(spark, f"{tmp_path}/downloads/empty_files").first().ticker
        == "EMPTY"
    )
    assert research.export().count() == 7

    research = ResearchRun(spark, dataclasses.replace(config, tickers=["B", "NONE"]))
    research.run()
    manifest = research.export().select("dataset", "member", "n_rows", "n_missing")
    assert sorted(manifest.collect()) == [
        ("features", "B", 3, 29),
        ("panel", "B", 3, 15),
        ("results", "equal_weight", 3, 0),
        ("results", "trend", 3, 0),
        ("skipped", "NONE", 0, 0),
    ]
    for name, n_rows in {
        "panel": 3,
        "features": 3,
        "results": 6,
        "manifest": 5,
    }.items():
        path = str(tmp_path / "export" / name)
        assert len(pd.read_parquet(path)) == spark.read.parquet(path).count() == n_rows
    assert pd.read_parquet(research.panel.path).empty


def test_export_does_not_overwrite_unrelated_data(spark, tmp_path):
    (tmp_path / "rows").mkdir()
    (tmp_path / "rows" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export(spark.range(3), str(tmp_path), "rows")
    assert (tmp_path / "rows" / "notes.txt").read_text() == "mine"


def test_signature_detects_same_size_rewrite_of_nested_file(spark, tmp_path):
    path = tmp_path / "deep" / "er" / "A.csv"
    landing = Location(spark, str(tmp_path))
    write_download(path, range(3), 1, changed=1_000)
    original_signature = landing.signature()
    assert landing.signature() == original_signature
    write_download(path, range(3), 2, changed=1_001)
    assert landing.signature() != original_signature
