"""The panel stays bucketed by ticker across pipeline stages."""

import pytest

from closebook.errors import MissingInputError
from closebook.operators import pruning
from closebook.operators.features import with_features
from closebook.operators.panel import clean_bars
from closebook.plans.features import read_ticker_features, store_features
from closebook.plans.ingestion import ingest
from closebook.plans.panel import read_study, store_by_ticker
from closebook.queries import features_sql
from closebook.sources.inputs import get_input_path, load
from closebook.sources.layouts import Buckets
from closebook.sources.panels import get_panel_buckets
from closebook.sources.table import Table, read_stored
from tests.support.compare import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    run_sql,
)
from tests.support.effort import measure_action
from tests.support.tables import make_bar, day, make_df, generate_bars

REQUESTS_SCHEMA = "ticker string, first_date date, last_date date"


@pytest.fixture(scope="module")
def panel_path(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store") / "it's a 100% panel")
    store_by_ticker(load(spark, awkward_dir, "daily_bars"), path)
    return path


def test_feature_job_preserves_buckets_without_shuffling_bars(
    spark, awkward_dir, panel_path, tmp_path
):
    path = str(tmp_path)
    metrics = measure_action(spark, lambda: store_features(spark, panel_path, path))
    buckets = get_panel_buckets(spark, panel_path)
    # Only the per-task row counts needed for the report are shuffled.
    assert metrics.rows_shuffled <= buckets.count
    assert get_panel_buckets(spark, path) == buckets
    assert (
        measure_action(
            spark, read_ticker_features(spark, path, "ONCE").collect
        ).rows_read
        <= 1024
    )
    assert_same_rows(
        read_stored(spark, path), run_sql(awkward_dir, features_sql.FEATURE_TABLE)
    )


def test_new_session_uses_bucketing_of_ingested_panel(spark, awkward_dir, tmp_path):
    ingest(
        spark,
        get_input_path(awkward_dir, "vendor_bars"),
        ["ZZTECH", "THIN"],
        str(tmp_path),
    )
    new_session = spark.newSession()
    assert "Exchange" not in get_physical_plan(
        with_features(clean_bars(read_stored(new_session, str(tmp_path))))
    )
    assert new_session.catalog.listTables() == []


def test_bucket_count_scales_with_ticker_count(spark):
    assert 85 <= Buckets.for_tickers(spark.range(200_000).toDF("ticker")).count <= 115


def test_single_ticker_read_cost_is_similar_in_10x_larger_bucket(
    spark, tmp_path, settings
):
    # Disable vectored I/O because Spark's input metrics omit bytes read in the background.
    settings({"parquet.hadoop.vectored.io.enabled": "false"})
    metrics = []
    for n_tickers in (80, 800):
        path = str(tmp_path / str(n_tickers))
        Table(spark, path, layout=Buckets(1)).overwrite(
            generate_bars(spark, n_tickers, range(512))
        )
        study = read_study(
            make_df(spark, REQUESTS_SCHEMA, [("T7", day(300), day(400))]), path
        )
        metrics.append(measure_action(spark, study.bars.collect))
    small_metrics, large_metrics = metrics
    assert 512 <= large_metrics.rows_read <= 1024
    assert 0 < large_metrics.bytes_read <= 1.5 * small_metrics.bytes_read


@pytest.mark.parametrize("max_pushed_keys", [0, 1000])
def test_date_range_features_with_warm_up_match_full_panel(
    spark, panel_path, monkeypatch, max_pushed_keys
):
    monkeypatch.setattr(pruning, "MAX_PUSHED_KEYS", max_pushed_keys)
    tickers = ["HALTED", "HOLES", "LATE", "THIN", "GONE", "UNKNOWN"]
    requests = make_df(
        spark, REQUESTS_SCHEMA, [(ticker, day(420), day(460)) for ticker in tickers]
    )
    study = read_study(requests, panel_path)
    expected_df = with_features(read_stored(spark, panel_path))
    expected_df = expected_df.where(
        expected_df.ticker.isin(tickers) & expected_df.date.between(day(420), day(460))
    )
    actual_df = with_features(study.bars.drop("is_warm_up"))
    assert_same_rows(actual_df.where(actual_df.date >= day(420)), expected_df)
    assert study.bars.where("is_warm_up").count() == 4 * 200
    assert collect_column(study.unanswered, "ticker", "ticker") == ["GONE", "UNKNOWN"]


@pytest.mark.parametrize("warm_up, first", [(0, 3), (2, 1), (9, 0)])
def test_warm_up_is_measured_in_rows(spark, panel_path, warm_up, first):
    requests = make_df(
        spark, REQUESTS_SCHEMA, [("BLANK", day(3), day(3)), ("BLANK", day(5), day(5))]
    )
    bars = read_study(requests, panel_path, warm_up).bars.select("date", "is_warm_up")
    assert sorted(bars.collect()) == [(day(n), n < 3) for n in range(first, 6)]


def test_conflicting_bars_are_not_stored(spark, tmp_path):
    bars = make_df(spark, "daily_bars", [make_bar("A", 0, 1.0), make_bar("A", 0, 2.0)])
    with pytest.raises(Exception, match="Conflicting rows"):
        store_by_ticker(bars, str(tmp_path))
    with pytest.raises(MissingInputError, match="ingestion"):
        read_study(make_df(spark, REQUESTS_SCHEMA, []), str(tmp_path))
