"""Test that streaming jobs match batch results regardless of row order, batching and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from closebook.operators.features import with_features
from closebook.operators.panel import get_closing_prices
from closebook.queries import portfolios_sql, streams_sql
from closebook.sources.inputs import get_input_path, load, read_stream_with_schema
from closebook.sources.layouts import partition_by_month, month_partition_filter
from closebook.sources.table import Table
from closebook.streaming.bars import FeedHealth, LatestBars
from closebook.streaming.books import LiveBooks, union_weights_and_bars
from closebook.streaming.runs import RunMonitor
from closebook.streaming.signals import LiveFeatures, NextSessionWeights
from tests.support.compare import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    run_sql,
)
from tests.support.effort import measure_action, get_job_group_metrics
from tests.support.tables import (
    make_bar,
    day,
    make_vendor_bar,
    make_df,
    generate_bars,
    write,
)

JOBS = [
    (LatestBars, "vendor_bars", ["universe"], streams_sql.LATEST_BARS),
    (FeedHealth, "vendor_bars", [], streams_sql.HOURLY_FEED_COUNTS),
    (LiveFeatures, "daily_bars", [], streams_sql.STANDARD_FEATURES),
    (
        NextSessionWeights,
        "vendor_bars",
        ["daily_bars"],
        streams_sql.NEXT_SESSION_WEIGHTS,
    ),
    (RunMonitor, "run_equity", [], streams_sql.RUN_STATUS),
]


@pytest.mark.parametrize(
    ("job_type", "source", "lookups", "statement"),
    JOBS,
    ids=[job[0].__name__ for job in JOBS],
)
def test_stream_matches_batch_result_with_out_of_order_data_and_restarts(
    spark, awkward_dir, tmp_path, monkeypatch, job_type, source, lookups, statement
):
    source_table = pq.read_table(get_input_path(awkward_dir, source))
    batch_indices = iter(
        np.split(
            np.arange(len(source_table)),
            [len(source_table) // 2, len(source_table) - 5],
        )
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_next_batch(name):
        pq.write_table(
            source_table.take(next(batch_indices)), landing_dir / f"{name}.parquet"
        )

    def run_job():
        lookup_dfs = (load(spark, awkward_dir, name) for name in lookups)
        job = job_type(spark, str(tmp_path / "job"), *lookup_dfs)
        return job.catch_up(
            read_stream_with_schema(spark, str(landing_dir), source, files_per_batch=1)
        )

    def run_with_output_failure(after_writing, original_write=Table._write):
        def failing_write(table, *args):
            if not table.path.endswith("output"):
                return original_write(table, *args)
            if after_writing:
                original_write(table, *args)
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", failing_write)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run_job()

    write_next_batch("first")
    run_job()
    write_next_batch("second")
    run_with_output_failure(after_writing=False)
    run_with_output_failure(after_writing=True)
    write_next_batch("third")
    expected = run_sql(awkward_dir, statement)
    assert_same_rows(run_job().select(*expected.column_names), expected)


def land_and_run_monitor(spark, base_dir, batch_name, records):
    """Write records to the landing directory, run a new monitor and return (job, query)."""
    write(base_dir / "landing" / f"{batch_name}.parquet", "run_equity", records)
    job = RunMonitor(spark, str(base_dir / "job"))
    query = job.start(
        read_stream_with_schema(spark, str(base_dir / "landing"), "run_equity")
    )
    query.awaitTermination()
    return job, query


def test_in_order_records_update_run_status_incrementally(spark, awkward_dir, tmp_path):
    records = load(spark, awkward_dir, "run_equity").collect()
    for batch_dates in np.array_split(sorted({row.date for row in records}), 4):
        batch_records = [
            row for row in records if batch_dates[0] <= row.date <= batch_dates[-1]
        ]
        job, _ = land_and_run_monitor(spark, tmp_path, batch_dates[0], batch_records)
    expected = run_sql(awkward_dir, streams_sql.RUN_STATUS)
    assert_same_rows(job.output.read().drop("peak_equity"), expected)


def test_late_record_after_restart_updates_only_affected_run(spark, tmp_path):
    history = [
        (run_id, day(n), 100.0, 0.0) for run_id in range(50) for n in range(1, 200)
    ]
    land_and_run_monitor(spark, tmp_path, "history", history)
    new_records = [(7, day(0), 125.0, 0.0), (8, day(200), 95.0, 0.0)]
    job, query = land_and_run_monitor(spark, tmp_path, "news", new_records)

    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (50, 2)
    assert get_job_group_metrics(spark, query.runId).rows_read == len(new_records)
    status = job.output.read().select(
        "run_id", "n_days", "max_drawdown", "first_breach_date"
    )
    assert sorted(status.collect())[6:9] == [
        (6, 199, 0.0, None),
        (7, 200, -0.2, day(1)),
        (8, 200, -0.05, None),
    ]


def test_incremental_features_load_lookback_for_sparse_and_halted_tickers(
    spark, tmp_path
):
    days_by_ticker = {
        "DAILY": range(700),
        "THIN": range(0, 700, 3),
        "HALTED": [*range(210), 699],
    }
    rows = [
        make_bar(ticker, n, 50.0 + n % 11)
        for ticker, days in days_by_ticker.items()
        for n in days
    ]
    write(tmp_path / "daily_bars.parquet", "daily_bars", rows)
    job = LiveFeatures(spark, str(tmp_path / "job"))
    for is_new in (False, True):
        job.apply(
            make_df(
                spark, "daily_bars", [r for r in rows if (r[1] > day(690)) == is_new]
            )
        )
    expected = run_sql(str(tmp_path), streams_sql.STANDARD_FEATURES)
    assert_same_rows(job.output.read().drop("close"), expected)


DAILY_ROW_FACTORIES = {
    "daily_bars": lambda key, n: make_bar(f"T{key}", n, 1.0 + n),
    "vendor_bars": lambda key, n: make_vendor_bar(
        10 * n + key, f"T{key}", n, 1.0, hour=24 * n
    ),
}


@pytest.mark.parametrize(
    ("job_type", "source", "lookups"), [job[:3] for job in JOBS[:3]]
)
def test_daily_batch_io_does_not_grow_with_history(
    spark, tmp_path, job_type, source, lookups
):
    def make_batch(days):
        return make_df(
            spark,
            source,
            [DAILY_ROW_FACTORIES[source](key, n) for key in range(5) for n in days],
        )

    universe = make_df(spark, "ticker string", [(f"T{key}",) for key in range(5)])
    metrics = []
    for start_day in (300, 0):
        job = job_type(
            spark, str(tmp_path / str(start_day)), *[universe] * len(lookups)
        )
        job.apply(make_batch(range(start_day, 600)))
        metrics.append(measure_action(spark, lambda: job.apply(make_batch([600]))))
    baseline_metrics, doubled_metrics = metrics
    assert doubled_metrics.rows_read <= 1.05 * baseline_metrics.rows_read
    assert 0 < doubled_metrics.rows_shuffled <= 1.05 * baseline_metrics.rows_shuffled


def test_new_tickers_and_late_bar_do_not_scan_unrelated_history(spark, tmp_path):
    edge_case_bars = [make_bar("LATE", n, 9.0 + n % 5) for n in range(600) if n != 100]
    edge_case_bars += [make_bar("HALTED", n, 9.0 + n % 3) for n in range(210)] + [
        make_bar("YOUNG", 599, 1.0)
    ]
    new_bars = [
        make_bar("LATE", 100, 3.0),
        *(make_bar(ticker, 600, 2.0) for ticker in ("HALTED", "YOUNG", "NEW")),
    ]
    batch = generate_bars(spark, 40, range(600, 601)).union(
        make_df(spark, "daily_bars", new_bars)
    )
    metrics = []
    for start_day in (300, 0):
        job = LiveFeatures(spark, str(tmp_path / str(start_day)))
        history = generate_bars(spark, 40, range(start_day, 600)).union(
            make_df(spark, "daily_bars", edge_case_bars)
        )
        job.apply(history)
        metrics.append(measure_action(spark, lambda: job.apply(batch)))
    baseline_metrics, doubled_metrics = metrics
    # The late ticker's older rows may span one additional Parquet page.
    assert doubled_metrics.rows_read <= baseline_metrics.rows_read + 1024
    assert_same_rows(
        job.output.read(), with_features(get_closing_prices(history.union(batch)))
    )


def test_incremental_features_ignore_superseded_rows(spark, tmp_path):
    job = LiveFeatures(spark, str(tmp_path))
    latest_bars = {}
    for days, close in [
        (range(300), 5.0),
        (range(10, 500), 7.0),
        ([445], 8.0),
        ([430], 9.0),
    ]:
        bars = {n: make_bar("A", n, close + n % 3) for n in days}
        job.apply(make_df(spark, "daily_bars", bars.values()))
        latest_bars |= bars
    expected = with_features(
        get_closing_prices(make_df(spark, "daily_bars", latest_bars.values()))
    )
    assert_same_rows(job.output.read(), expected)


def test_read_by_month_uses_partition_pruning(spark, tmp_path):
    table = Table(spark, str(tmp_path), ["ticker", "date"], partition_by_month("date"))
    table.upsert(
        make_df(spark, "daily_bars", [make_bar("A", n, 1.0) for n in range(30)])
    )
    upserted_df = table.upsert(make_df(spark, "daily_bars", [make_bar("A", 29, 2.0)]))
    february_df = table.read(month_partition_filter(upserted_df, "date"))
    assert collect_column(february_df, "close") == [1.0] * 8 + [2.0]
    assert "PartitionFilters: []" not in get_physical_plan(february_df)


def test_books_handle_new_and_late_rows_and_recover_from_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table_names = ("portfolios", "target_weights", "daily_bars")
    portfolios, *sources = (load(spark, awkward_dir, name) for name in table_names)
    events = union_weights_and_bars(*sources)
    job = LiveBooks(spark, str(tmp_path), portfolios)
    is_late = "hash(date) % 4 = 0 AND coalesce(portfolio_id % 3 = 0, ticker = 'THIN')"
    job.apply(events.where(f"NOT ({is_late})").where(events.date <= day(300)))
    job.apply(events.where(is_late).where(events.date <= day(300)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(job, "_revalue", None)
        job.apply(events.where(events.date.between(day(300), day(350))))
    job.apply(events.where(events.date.between(day(300), day(350))))
    job.apply(events.where(events.date > day(350)))
    assert_same_rows(
        job.output.read(), run_sql(awkward_dir, portfolios_sql.CLOSING_BOOKS)
    )


def make_single_portfolio_job(spark, job_dir):
    """Return a LiveBooks job and a function that applies a batch to it.

    The job has one portfolio with initial capital of 100 and no transaction costs.
    """
    job = LiveBooks(
        spark, str(job_dir), make_df(spark, "portfolios", [(1, None, 0.0, 100.0)])
    )

    def apply_batch(weights, bars):
        weights = [(1, day(n), ticker, weight) for n, ticker, weight in weights]
        source_dfs = make_df(spark, "target_weights", weights), make_df(
            spark, "daily_bars", bars
        )
        job.apply(union_weights_and_bars(*source_dfs))

    return job, apply_batch


def test_books_daily_batch_io_does_not_grow_with_history(spark, tmp_path):
    def make_batch(days):
        return [(n, "A", 1.0) for n in days], [make_bar("A", n, 1.0 + n) for n in days]

    metrics = []
    for start_day in (300, 0):
        _, apply_batch = make_single_portfolio_job(spark, tmp_path / str(start_day))
        apply_batch(*make_batch(range(start_day, 600)))
        metrics.append(measure_action(spark, lambda: apply_batch(*make_batch([600]))))
    baseline_metrics, doubled_metrics = metrics
    assert doubled_metrics.rows_read <= 1.05 * baseline_metrics.rows_read
    assert 0 < doubled_metrics.rows_shuffled <= 1.05 * baseline_metrics.rows_shuffled


def test_late_weight_reads_do_not_grow_with_portfolio_and_ticker_count(spark, tmp_path):
    late_weight_df = make_df(spark, "target_weights", [(3, day(0), "T3", 0.5)])
    metrics, books = [], []
    # Lookups read whole Parquet pages, so even tables with one row per key must exceed a page.
    for n_tickers in (2_048, 4_096):
        bars = generate_bars(spark, n_tickers, range(40))
        weights = bars.where(bars.date > day(0)).selectExpr(
            "bigint(substr(ticker, 2)) AS portfolio_id",
            "date",
            "ticker",
            "0.9d AS target_weight",
        )
        portfolios = make_df(
            spark, "portfolios", [(n, None, 5.0, 100.0) for n in range(n_tickers)]
        )
        job = LiveBooks(spark, str(tmp_path / str(n_tickers)), portfolios)
        job.apply(union_weights_and_bars(weights, bars))
        metrics.append(
            measure_action(
                spark,
                lambda: job.apply(
                    union_weights_and_bars(late_weight_df, bars.limit(0))
                ),
            )
        )
        books.append(job.output.read().where("portfolio_id = 3"))
    baseline_metrics, doubled_metrics = metrics
    assert doubled_metrics.rows_read <= 1.2 * baseline_metrics.rows_read
    assert_same_rows(*books)


def test_books_use_last_close_for_halted_tickers_and_apply_corrections(spark, tmp_path):
    job, apply_batch = make_single_portfolio_job(spark, tmp_path)
    history = [
        make_bar("SOLD", 0, 10.0),
        make_bar("SOLD", 1, 20.0),
        make_bar("HALTED", 2, 5.0),
        make_bar("GONE", 3, 4.0),
    ]
    apply_batch(
        [(0, "SOLD", 1.0)],
        [*history, make_bar("HALTED", 201, 9.0), make_bar("SOLD", 201, 1.0)],
    )
    apply_batch(
        [(200, "HALTED", 0.5), (200, "GONE", 0.25)], [make_bar("HALTED", 201, 6.0)]
    )
    books = job.output.read().select("ticker", "shares", "price", "cash", "equity")
    assert sorted(books.collect()) == [
        ("GONE", 12.5, 4, 50, 220),
        ("HALTED", 20, 6, 50, 220),
    ]


def test_stale_version_is_ignored_and_undated_rows_are_quarantined_once(
    spark, tmp_path
):
    job = LatestBars(spark, str(tmp_path), make_df(spark, "ticker string", [("A",)]))
    undated_bar = make_vendor_bar(3, "A", "soon", 3.0)
    job.apply(
        make_df(
            spark, "vendor_bars", [make_vendor_bar(1, "A", 0, 1.0, hour=9), undated_bar]
        )
    )
    job.apply(
        make_df(
            spark, "vendor_bars", [make_vendor_bar(2, "A", 0, 2.0, hour=8), undated_bar]
        )
    )
    assert collect_column(job.output.read(), "close") == [1.0]
    assert job.quarantine.read().select("bar_id", "bar_time").collect() == [(3, "soon")]


def test_running_query_updates_output_after_each_new_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = RunMonitor(spark, str(tmp_path / "job"))
    query = job.start(
        read_stream_with_schema(spark, str(landing_dir), "run_equity"),
        every="100 milliseconds",
    )
    breach_dates = []
    try:
        # The second record arrives late and sets a higher peak dated before the first record.
        for day_offset, equity in ((1, 80.0), (0, 100.0)):
            path = tmp_path / f"{day_offset}.parquet"
            write(path, "run_equity", [(1, day(day_offset), equity, 0.0)])
            (landing_dir / path.name).hardlink_to(path)
            # The first call may return based on a directory listing from before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            breach_dates.append(job.output.read().first().first_breach_date)
    finally:
        query.stop()
    assert breach_dates == [None, day(1)]


def test_stream_without_input_files_produces_empty_output(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    stream = read_stream_with_schema(spark, str(tmp_path / "landing"), "run_equity")
    assert RunMonitor(spark, str(tmp_path / "job")).catch_up(stream).isEmpty()
