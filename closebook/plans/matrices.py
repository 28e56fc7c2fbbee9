"""Read and write the price and weight matrices for a full universe."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.matrices import (
    BLOCK_WIDTH,
    from_blocks,
    assign_column_indices,
    to_blocks,
)
from closebook.sources.table import Table


@dataclass(frozen=True)
class Matrices:
    """Stored ``blocks`` of both matrices, with ``columns`` mapping tickers to column indices."""

    blocks: DataFrame
    columns: DataFrame

    def as_panel(self) -> DataFrame:
        """Return one row per ticker and date, with its ``price`` and ``target_weight``."""
        return from_blocks(self.blocks, self.columns)


def store_matrices(panel: DataFrame, path: str, width: int = BLOCK_WIDTH) -> Matrices:
    """Overwrite the stored matrices from a panel of close prices and target weights."""
    if "target_weight" not in panel.columns:
        raise ValueError(
            "The panel has no 'target_weight' column; apply a strategy first."
        )
    table = Table(panel.sparkSession, path)
    tag = f"columns-{uuid.uuid4().hex}"
    # The tag links blocks to their column mapping, so a failure between writes cannot mismatch them.
    columns = table.report(tag).overwrite(assign_column_indices(panel, width))
    return Matrices(table.overwrite(to_blocks(panel, columns), tag), columns)


def read_matrices(spark: SparkSession, path: str) -> Matrices:
    """Read the matrices last committed to ``path`` by :func:`store_matrices`."""
    table = Table(spark, path, made_by="matrices")
    return Matrices(table.read(), table.report(table.tag()).read())
