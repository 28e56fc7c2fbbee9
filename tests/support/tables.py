"""Helpers for building small test tables from explicit rows."""

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from closebook.schemas import PRICE_COLUMNS, SCHEMAS

FIRST_DAY = datetime.date(2022, 1, 3)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> datetime.date:
    """Return the date ``number`` weekdays after ``FIRST_DAY``, which is a Monday."""
    weeks, days = divmod(int(number), 5)
    return FIRST_DAY + datetime.timedelta(weeks=weeks, days=days)


def timestamp_at(date: datetime.date, hours: float = 0) -> datetime.datetime:
    """Return the timestamp ``hours`` hours after midnight on ``date``."""
    return datetime.datetime.combine(date, datetime.time()) + datetime.timedelta(
        hours=float(hours)
    )


def to_arrow(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table. ``schema`` is an input table name or a DDL string."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows."""
    return spark.createDataFrame(to_arrow(schema, rows))


def write(path: Path, schema: str, rows: Iterable[Sequence]) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(schema, rows), path)
    return str(path)


def closes(
    spark: SparkSession, **prices_by_ticker: Sequence[float | None]
) -> DataFrame:
    """Create a panel with each ticker's closing prices on consecutive weekdays."""
    rows = [
        (t, day(n), close)
        for t, prices in prices_by_ticker.items()
        for n, close in enumerate(prices)
    ]
    return make_df(spark, "ticker string, date date, close double", rows)


def make_bar(ticker: str, number: int, close: float | None) -> tuple:
    """Create a ``daily_bars`` row with every price column set to ``close``."""
    return (ticker, day(number), *[close] * 5, 100)


def make_vendor_bar(
    bar_id: int,
    ticker: str,
    day_or_timestamp: int | str | None,
    close: float | None,
    hour: int = 0,
) -> tuple:
    """Create a ``vendor_bars`` row for a day number or raw timestamp, fetched at ``hour``."""
    bar_time = (
        str(day(day_or_timestamp))
        if isinstance(day_or_timestamp, int)
        else day_or_timestamp
    )
    return (bar_id, ticker, bar_time, *[close] * 5, 100, timestamp_at(day(500), hour))


def generate_bars(spark: SparkSession, n_tickers: int, days: range) -> DataFrame:
    """Generate ``daily_bars`` with pseudorandom prices for tickers T0, T1 and so on."""
    price_expr = "50 + pmod(xxhash64(ticker, date), 1000000) / 1e5"
    return (
        spark.range(n_tickers * len(days))
        .selectExpr(
            f"'T' || id DIV {len(days)} AS ticker", f"{days[0]} + id % {len(days)} AS n"
        )
        .selectExpr("ticker", f"DATE '{FIRST_DAY}' + int(n DIV 5 * 7 + n % 5) AS date")
        .selectExpr(
            "*",
            *(f"{price_expr} AS {name}" for name in PRICE_COLUMNS),
            "100L AS volume",
        )
    )
