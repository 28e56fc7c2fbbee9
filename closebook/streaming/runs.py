"""Streaming monitor for in-progress backtest runs."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, isnotnull, unix_date
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from closebook.functions.numeric import finite_or_null
from closebook.streaming.job import StreamingJob

# On the Python side, dates are represented as days since the Unix epoch.
_RECORD_DTYPE = np.dtype([("day", "<i4"), ("equity", "<f8")])
_STATUS_SCHEMA = (
    "run_id bigint, n_days bigint, last_date int, last_equity double, last_drawdown double, "
    "max_drawdown double, first_breach_date int, peak_equity double"
)


class RunMonitor(StreamingJob):
    """Track each run's latest and maximum drawdown, and its first breach of ``loss_limit``.

    A late record can raise an earlier peak, so each run's full equity curve is kept in Spark's
    state store, at 12 bytes per date. A batch looks up its runs' curves by key without reading any
    table. Spark checkpoints this state with the stream's offsets, so a replayed batch starts from
    the same curves. A record for an existing date overwrites the previous one.
    """

    def __init__(self, spark: SparkSession, folder: str, loss_limit: float = -0.1):
        super().__init__(spark, folder, ["run_id"])
        self.loss_limit = loss_limit

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.where(isnotnull(finite_or_null("equity")))
            .select("run_id", unix_date("date").alias("day"), "equity")
            .groupBy("run_id")
            .applyInPandasWithState(
                partial(_update_run_state, self.loss_limit),
                outputStructType=_STATUS_SCHEMA,
                stateStructType="curve binary",
                outputMode="update",
                timeoutConf=GroupStateTimeout.NoTimeout,
            )
            .withColumns(
                {c: date_from_unix_date(c) for c in ("last_date", "first_breach_date")}
            )
        )

    def apply(self, batch: DataFrame) -> None:
        self.output.upsert(batch)


def _update_run_state(
    loss_limit: float,
    key: tuple[int],
    arrivals: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge a batch's records into one run's equity curve and yield its updated status."""
    curve = np.frombuffer(state.get[0] if state.exists else b"", _RECORD_DTYPE)
    for pdf in arrivals:
        new_records = np.rec.fromarrays(
            [pdf["day"], pdf["equity"]], dtype=_RECORD_DTYPE
        )
        newest_first = np.concatenate([new_records, curve])
        curve = newest_first[np.unique(newest_first["day"], return_index=True)[1]]
    state.update((curve.tobytes(),))

    days, equity = curve["day"], curve["equity"]
    peak = np.maximum.accumulate(equity)
    drawdown = (equity - peak) / np.where(peak > 0, peak, np.nan)
    status = {
        "run_id": key[0],
        "n_days": len(curve),
        "last_date": days[-1],
        "last_equity": equity[-1],
        "last_drawdown": drawdown[-1],
        "max_drawdown": np.fmin.reduce(drawdown),
        "first_breach_date": next(iter(days[drawdown < loss_limit]), None),
        "peak_equity": peak[-1],
    }
    yield pd.DataFrame([status]).astype({"first_breach_date": "Int32"})
