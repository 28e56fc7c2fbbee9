"""Read and write vendor-format frames saved by pandas, and normalize them to the panel schema.

Spark's built-in schema merging cannot read a folder of these files. It fails when closes are
integers in one file and floats in another, and it treats each ticker's MultiIndex column names as
new columns. This module instead casts each file to a merged schema as a task decodes it.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    ceil,
    col,
    convert_timezone,
    count,
    expr,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from closebook.errors import NoDataError
from closebook.functions.dates import parse_trading_date
from closebook.operators.joins import with_group_aggregates
from closebook.schemas import PRICE_COLUMNS, VALUE_COLUMNS, VENDOR_FIELDS
from closebook.sources.scratch import materialize
from closebook.sources.ticker_files import (
    Storage,
    list_ticker_files,
    write_ticker_files,
)

FRAME_ID = "_frame_id"
MAX_FILE_ROWS = 1_000_000

_PANEL_COLUMN_MAP = {
    "Date": "date",
    "index": "date",
    "Ticker": "ticker",
    **{field: column for column, field in VENDOR_FIELDS.items()},
}
_MULTIINDEX_NAME_PATTERN = re.compile(r"\('([^']*)', .*\)")
# Candidate date column names, in priority order. The last is an unnamed pandas index.
_DATE_COLUMN_NAMES = ("date", "index", "__index_level_0__")
_FRAME_COLUMN_TYPES = {
    FRAME_ID: pa.int64(),
    "bar_id": pa.int64(),
    "ticker": pa.string(),
    "date": pa.string(),
    **dict.fromkeys(PRICE_COLUMNS, pa.float64()),
    "volume": pa.int64(),
}


def normalize_bars(
    df: DataFrame, ticker: str | None = None, timezone: str = "UTC"
) -> DataFrame:
    """Rename and cast vendor columns to the panel schema, adding ``ticker`` if given.

    MultiIndex names such as ``('Close', 'ABC')`` are flattened to their first level. Dates are
    local to the market; ``timezone`` is the market time zone used to convert timestamps.
    Extra columns pass through.
    """
    bars = df.toDF(*map(_to_panel_column_name, df.columns))
    types = dict(bars.dtypes)
    if "date" not in types:
        raise ValueError(f"No date column among {df.columns}.")
    columns = {
        name: col(name).cast("double") for name in PRICE_COLUMNS if name in types
    }
    columns["date"] = _to_local_date(types["date"], timezone)
    if "volume" in types:
        columns["volume"] = col("volume").try_cast("bigint")
    if ticker is not None:
        columns["ticker"] = lit(ticker)
    return bars.withColumns(columns)


def union_bars(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a few DataFrames by name, keeping duplicates and filling missing columns with null.

    The query plan grows with each input, so use :func:`read_frames` to read a whole folder.
    """
    dfs = list(dfs)
    if not dfs:
        raise NoDataError("There are no frames to stack.")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def list_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``FRAME_ID``, ``path`` and ``ticker`` of each Parquet file in a folder."""
    files = list_ticker_files(spark, folder, ".parquet")
    return files.select(xxhash64("path").alias(FRAME_ID), "path", "ticker")


def read_frames(files: DataFrame) -> DataFrame:
    """Read and union the listed files by name in one plan node, dropping rows without a date.

    Column names are matched case-insensitively on their first level. Missing columns are null.
    Extra columns are read as doubles, or as strings if they are non-numeric in any file. Dates are
    local to each file's time zone. Invalid Parquet files, such as empty ones, are skipped.
    """
    files = files.select(FRAME_ID, "path", "ticker")
    column_info = files.mapInArrow(
        _find_extra_columns, "name string, is_number boolean"
    )
    extra_columns = column_info.groupBy("name").agg(bool_and("is_number")).collect()
    types = {
        name: pa.float64() if is_number else pa.string()
        for name, is_number in extra_columns
    }
    schema = pa.schema([*_FRAME_COLUMN_TYPES.items(), *sorted(types.items())])

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info, parquet_file in _open_parquet_files(batches):
            for batch in parquet_file.iter_batches(use_threads=False):
                arrays = {
                    name: batch[index]
                    for name, index in _get_column_indices(batch.schema).items()
                }
                arrays |= {
                    name: pa.repeat(file_info[name], len(batch))
                    for name in (FRAME_ID, "ticker")
                }
                nulls = pa.nulls(len(batch))
                columns = [
                    _cast_array(arrays.get(field.name, nulls), field.type)
                    for field in schema
                ]
                yield pa.record_batch(columns, schema=schema)

    bars = files.mapInArrow(read_partition, from_arrow_schema(schema))
    return bars.withColumn("date", parse_trading_date("date")).where("date IS NOT NULL")


def write_frames(raw_bars: DataFrame, folder: str) -> None:
    """Export delivered bars as one Parquet dataset per ticker for single-node tools.

    Each dataset contains ``bar_id``, the unchanged ``bar_time`` as ``Date``, and the vendor fields
    that have a non-null value for that ticker. Exact duplicates are dropped. Very large tickers
    are split into files of about ``MAX_FILE_ROWS`` rows.
    """
    bars = materialize(
        raw_bars.select("ticker", "bar_id", "bar_time", *VALUE_COLUMNS).distinct()
    )
    populated_columns = array_compact(
        array([when(count(c) > 0, lit(c)) for c in VALUE_COLUMNS])
    )
    n_files = ceil(count("*") / MAX_FILE_ROWS)
    files = (
        with_group_aggregates(
            bars, ["ticker"], ["bar_id"], filled=populated_columns, n_files=n_files
        )
        .withColumn(
            "name", expr("printf('part-%05d.parquet', pmod(xxhash64(bar_id), n_files))")
        )
        .groupBy("ticker", "name")
        .applyInArrow(_serialize_frame, "ticker string, name string, content binary")
    )
    write_ticker_files(files, folder)


def _serialize_frame(bars: pa.Table) -> pa.Table:
    populated_columns = bars["filled"][0].as_py()
    sink = pa.BufferOutputStream()
    table = (
        bars.select(["bar_id", "bar_time", *populated_columns])
        .sort_by("bar_id")
        .combine_chunks()
    )
    names = ["bar_id", "Date", *map(VENDOR_FIELDS.get, populated_columns)]
    pq.write_table(table.rename_columns(names), sink)
    file_info = bars.select(["ticker", "name"]).slice(0, 1)
    return file_info.append_column("content", pa.array([sink.getvalue().to_pybytes()]))


def _open_parquet_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pq.ParquetFile]]:
    storage = Storage()
    for batch in batches:
        for file_info in batch.to_pylist():
            with storage.open(file_info["path"]) as file:
                try:
                    parquet_file = pq.ParquetFile(file)
                except pa.ArrowInvalid:
                    continue
                yield file_info, parquet_file


def _find_extra_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numeric_checks = (
        pa.types.is_integer,
        pa.types.is_floating,
        pa.types.is_boolean,
        pa.types.is_null,
    )
    extra_columns = {
        (name, any(is_type(schema.types[index]) for is_type in numeric_checks))
        for schema in (
            parquet_file.schema_arrow
            for _, parquet_file in _open_parquet_files(batches)
        )
        for name, index in _get_column_indices(schema).items()
        if name not in _FRAME_COLUMN_TYPES
    }
    if extra_columns:
        yield pa.record_batch(
            list(map(pa.array, zip(*extra_columns))), ["name", "is_number"]
        )


def _get_column_indices(schema: pa.Schema) -> dict[str, int]:
    """Map the panel name of each non-nested column to its index in ``schema``."""
    indices = {}
    for index, field in enumerate(schema):
        if not pa.types.is_nested(field.type):
            indices.setdefault(
                _get_first_level(field.name).lower().replace(" ", "_"), index
            )
    date_indices = [indices.pop(name) for name in _DATE_COLUMN_NAMES if name in indices]
    return indices | {"date": index for index in date_indices[:1]}


def _cast_array(values: pa.Array, data_type: pa.DataType) -> pa.Array:
    """Cast an array, converting NaN and out-of-range floats to null when casting to integer.

    pandas stores integer columns with missing values as doubles containing NaN.
    """
    if pa.types.is_floating(values.type) and pa.types.is_integer(data_type):
        values = pc.if_else(pc.less(pc.abs(values), 2.0**63), values, None)
    return values.cast(data_type, safe=False)


def _get_first_level(name: str) -> str:
    match = _MULTIINDEX_NAME_PATTERN.fullmatch(name)
    return match.group(1) if match else name


def _to_panel_column_name(name: str) -> str:
    return _PANEL_COLUMN_MAP.get(_get_first_level(name), _get_first_level(name))


def _to_local_date(data_type: str, timezone: str) -> Column:
    if data_type == "string":
        return parse_trading_date("date")
    if data_type not in ("timestamp", "bigint"):
        return col("date").cast("date")
    # Nanosecond timestamps are loaded as integers.
    micros = "unix_micros(date)" if data_type == "timestamp" else "date div 1000"
    utc = expr(f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')")
    return convert_timezone(lit("UTC"), lit(timezone), utc).cast("date")
