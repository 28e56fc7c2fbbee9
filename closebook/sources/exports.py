"""Plain Parquet exports for notebooks and other tools that read datasets directly by path."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from closebook.sources.files import Location

_MARKER = "_EXPORTED"


def export(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``folder/name`` with ``df`` and return a DataFrame that reads the export.

    Data is written to a staging directory and then renamed, so readers never see partial output or
    a mix of old and new rows. The previous export is preserved as ``_<name>-<id>-replaced``.
    If the target exists but is not an export, it is left untouched and the export fails.
    """
    spark = df.sparkSession
    location = Location(df.sparkSession, folder)
    if location.exists(name) and not location.exists(f"{name}/{_MARKER}"):
        raise FileExistsError(f"{folder}/{name} exists and is no earlier export.")
    staging_name = f"_{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{folder}/{staging_name}")
    location.create_text(f"{staging_name}/{_MARKER}", "")
    if location.exists(name):
        location.rename(name, f"{staging_name}-replaced")
    location.rename(staging_name, name)
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")
