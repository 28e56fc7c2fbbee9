"""Batch and streaming readers for the input tables, all with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from closebook.schemas import SCHEMAS
from closebook.sources.files import Location


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet with the schema of ``table_name``. Missing columns are read as null.

    Null weights are treated as 0, so weight files missing the weight column are rejected.
    """
    if (
        table_name == "target_weights"
        and "target_weight" not in spark.read.parquet(path).columns
    ):
        raise ValueError(f"The weights at {path} have no 'target_weight' column.")
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_with_schema(spark, get_input_path(data_dir, table_name), table_name)


def read_stream_with_schema(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Stream a landing directory or a single file with the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return read_stream_with_schema(
        spark, get_input_path(data_dir, table_name), table_name
    )
