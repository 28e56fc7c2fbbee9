"""Read and write per-ticker CSV downloads whose headers vary between files.

Spark's CSV reader applies one header to an entire directory. This module resolves field positions
from each file's own header and parses the lines with built-in string functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    get,
    lit,
    posexplode,
    regexp_extract,
    split,
    translate,
    when,
    xxhash64,
)

from closebook.functions.dates import parse_trading_date
from closebook.schemas import PRICE_COLUMNS, VENDOR_FIELDS
from closebook.sources.ticker_files import (
    read_file_content,
    list_ticker_files,
    write_ticker_files,
)

_DECIMAL_PATTERN = r"\A(-?[0-9]+(\.[0-9]+)?)\z"
_INTEGER_PATTERN = r"\A(-?[0-9]+)(\.0+)?\z"
# Captures the fetch timestamp and file ID, e.g. 2023-11-02T20_15_00.5_id17.csv.
_TIMESTAMPED_FILENAME_PATTERN = r"\A([0-9-]{10}T[0-9_.]+)_id(-?[0-9]+)\.csv\z"


def list_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """List CSV files in ``folder`` as ``file_id, path, ticker, fetched_at`` without opening them.

    Files from :func:`write_downloads` encode their fetch time and ID in the file name. Other files
    fall back to their modification time and a hash of their path.
    """
    timestamp_str, file_id_str = (
        regexp_extract("name", _TIMESTAMPED_FILENAME_PATTERN, group) for group in (1, 2)
    )
    fetched_at = translate(timestamp_str, "_", ":").try_cast("timestamp_ntz")
    return list_ticker_files(spark, folder, ".csv").select(
        coalesce(file_id_str.try_cast("bigint"), xxhash64("path")).alias("file_id"),
        "path",
        "ticker",
        coalesce(fetched_at, "changed_at").alias("fetched_at"),
    )


def with_bodies(files_df: DataFrame) -> DataFrame:
    """Add each file's text as ``body``. Files dropped by a downstream filter are not opened."""
    return files_df.withColumn("body", read_file_content("path").cast("string"))


def write_downloads(files_df: DataFrame, folder: str) -> None:
    """Write each download to a text file in ``folder``. A null body produces an empty file."""
    timestamp_str = translate(col("fetched_at").cast("string"), " :", "T_")
    file_name = format_string("%s_id%d.csv", timestamp_str, "file_id")
    content = coalesce("body", lit("")).cast("binary")
    write_ticker_files(
        files_df.select("ticker", file_name.alias("name"), content.alias("content")),
        folder,
    )


def split_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its parsed bar or a rejection reason."""
    fields = col("fields")
    with_header_df = files_df.selectExpr(
        "file_id", "ticker", r"split(body, '\r?\n') AS lines"
    ).withColumn("header", expr("split(lines[0], ',')"))
    field_positions_df = with_header_df.selectExpr(
        "file_id",
        "ticker",
        "lines",
        "size(header) AS n_fields",
        *(
            f"int(array_position(header, '{field}')) - 1 AS {c}_at"
            for c, field in VENDOR_FIELDS.items()
        ),
    )
    lines_df = (
        field_positions_df.select("*", posexplode("lines").alias("index", "line"))
        .where("index > 0 AND line != ''")
        .withColumns({"fields": split("line", ","), "date": parse_trading_date("line")})
    )
    rejection_reason = expr(
        "CASE WHEN size(fields) != n_fields THEN 'field_count' WHEN date IS NULL THEN 'no_date' END"
    )
    return lines_df.select(
        "file_id",
        expr("index + 1 AS line_no"),
        "ticker",
        "date",
        *(
            _parse_number(get(fields, f"{c}_at"), _DECIMAL_PATTERN, "double").alias(c)
            for c in PRICE_COLUMNS
        ),
        _parse_number(get(fields, "volume_at"), _INTEGER_PATTERN, "bigint").alias(
            "volume"
        ),
        rejection_reason.alias("reason"),
        when(rejection_reason.isNotNull(), col("line")).alias("line"),
    )


def select_parsed_bars(lines_df: DataFrame) -> DataFrame:
    """Return the successfully parsed bars from :func:`split_lines`, including duplicates."""
    return lines_df.where("reason IS NULL").drop("reason", "line")


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines from :func:`split_lines` that could not be parsed as bars."""
    rejected_df = lines_df.where("reason IS NOT NULL")
    return rejected_df.select("file_id", "line_no", "ticker", "reason", "line")


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    return regexp_extract(text, pattern, 1).try_cast(data_type)
