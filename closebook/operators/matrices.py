"""Date-by-ticker price and weight matrices for any number of tickers.

A pivot collects every ticker to the driver and creates a column for each. Instead, a lookup table
maps tickers to column indices, and the matrix is split into column blocks: one row per date and
block, with one array element per column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, posexplode

from closebook.operators.joins import broadcast_if_small
from closebook.operators.panel import (
    on_every_date,
    build_trading_calendar,
    deduplicate_bars_strict,
)
from closebook.operators.ranking import number_rows

BLOCK_WIDTH = 32


def assign_column_indices(panel: DataFrame, width: int = BLOCK_WIDTH) -> DataFrame:
    """Assign tickers a 0-based ``column_no``, ``block_no`` and ``place`` in code point order."""
    if width < 1:
        raise ValueError(f"A block needs at least one column, not {width}.")
    return number_rows(panel.select("ticker").distinct(), "ticker").selectExpr(
        "ticker",
        "row_no - 1 AS column_no",
        f"int(column_no DIV {width}) AS block_no",
        f"int(column_no % {width}) AS place",
    )


def to_blocks(panel: DataFrame, column_indices: DataFrame) -> DataFrame:
    """Build ``prices`` and ``weights`` arrays per date and block of the stored ``column_indices``.

    Prices are forward-filled without limit and are null before the first close. Missing weights
    default to 0 and are never forward-filled. Conflicting rows fail the job. Rows are repartitioned
    by block before gaps are filled, which avoids shuffling the filled cells.
    """
    indexed_bars = (
        deduplicate_bars_strict(panel, "close", "target_weight")
        .join(broadcast_if_small(column_indices.drop("column_no")), "ticker")
        .repartition("block_no")
    )
    cell_sql = (
        "struct(place, price, if(has_row, coalesce(target_weight, 0d), 0d) AS weight)"
    )
    return (
        on_every_date(
            indexed_bars, build_trading_calendar(panel), ["block_no", "ticker"]
        )
        .groupBy("date", "block_no")
        .agg(
            F.min("ticker").alias("first_ticker"),
            F.max("ticker").alias("last_ticker"),
            expr(f"sort_array(collect_list({cell_sql})) AS cells"),
        )
        .withColumns({"prices": col("cells.price"), "weights": col("cells.weight")})
        .drop("cells")
    )


def from_blocks(blocks: DataFrame, column_indices: DataFrame) -> DataFrame:
    """Explode the output of :func:`to_blocks` into one row per ticker and date."""
    cells = blocks.select(
        "date",
        "block_no",
        posexplode(arrays_zip("prices", "weights")).alias("place", "cell"),
    )
    return cells.join(
        broadcast_if_small(column_indices), ["block_no", "place"]
    ).selectExpr(
        "ticker", "date", "cell.prices AS price", "cell.weights AS target_weight"
    )
