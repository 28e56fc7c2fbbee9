"""Helpers for reporting job metrics and logging warnings."""

import logging

from pyspark.sql import DataFrame

from closebook.sources.table import Table

_MAX_LOGGED_LABELS = 50


def store_and_log_metrics(
    log: logging.Logger, event: str, metrics: DataFrame, table: Table
) -> DataFrame:
    """Write a small metrics DataFrame regardless of log level, and log it if INFO is enabled."""
    stored = table.upsert(metrics) if table.key else table.overwrite(metrics)
    if log.isEnabledFor(logging.INFO):
        for row in stored.collect():
            log.info("%s: %s", event, row.asDict())
    return stored


def warn_if_any_rows(
    log: logging.Logger, message: str, df: DataFrame, label_col: str
) -> None:
    """Log a warning with the row count and first labels of a materialized ``df``, if non-empty."""
    labels = [
        label
        for (label,) in df.select(label_col)
        .orderBy(label_col)
        .take(_MAX_LOGGED_LABELS + 1)
    ]
    if len(labels) > _MAX_LOGGED_LABELS:
        log.warning("%s: %d, beginning with %r", message, df.count(), labels[:-1])
    elif labels:
        log.warning("%s: %d, namely %r", message, len(labels), labels)
