"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from closebook.sources.layouts import Layout, scan


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    If none is configured, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="closebook-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    metric_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def materialize_with_layout(layout: Layout, df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet for readers that need column pruning or a layout."""
    path = new_scratch_path(df.sparkSession, "table")
    layout(df, path)
    return scan(df.sparkSession, path, df.schema)
