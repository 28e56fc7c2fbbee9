"""Queries that replay a table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from closebook.schemas import BAR_KEY, VALUE_COLUMNS
from closebook.sources.inputs import load, load_stream
from closebook.sources.scratch import new_scratch_path
from closebook.streaming.bars import FeedHealth, LatestBars
from closebook.streaming.books import LiveBooks, union_weights_and_bars
from closebook.streaming.runs import RunMonitor
from closebook.streaming.signals import LiveFeatures, NextSessionWeights


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar, handling out-of-order retries and corrections."""
    job = LatestBars(
        spark, new_scratch_path(spark, "latest-bars"), load(spark, data_dir, "universe")
    )
    bars = job.catch_up(load_stream(spark, data_dir, "vendor_bars"))
    return bars.select(*BAR_KEY, "bar_id", *VALUE_COLUMNS)


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard features from streamed bars, matching the batch output."""
    job = LiveFeatures(spark, new_scratch_path(spark, "live-features"))
    return job.catch_up(load_stream(spark, data_dir, "daily_bars")).drop("close")


def stream_next_session_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-session trend weights from the panel and subsequent vendor deliveries."""
    panel = load(spark, data_dir, "daily_bars")
    job = NextSessionWeights(spark, new_scratch_path(spark, "next-session"), panel)
    return job.catch_up(load_stream(spark, data_dir, "vendor_bars"))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and data quality issues per hour to monitor the vendor feed."""
    job = FeedHealth(spark, new_scratch_path(spark, "feed-health"))
    return job.catch_up(load_stream(spark, data_dir, "vendor_bars"))


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's drawdown and the date on which it first exceeded 10 percent."""
    job = RunMonitor(spark, new_scratch_path(spark, "run-monitor"))
    return job.catch_up(load_stream(spark, data_dir, "run_equity")).drop("peak_equity")


def stream_portfolio_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's shares, cash and equity after streaming all weights and closes."""
    job = LiveBooks(
        spark,
        new_scratch_path(spark, "live-books"),
        load(spark, data_dir, "portfolios"),
    )
    streams = (
        load_stream(spark, data_dir, name) for name in ("target_weights", "daily_bars")
    )
    return job.catch_up(union_weights_and_bars(*streams))
