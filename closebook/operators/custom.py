"""User-defined features, written as Python functions of one ticker's history.

A window cannot express a value that depends on its own previous value, such as a trailing stop.
These functions run in a UDTF that is partitioned by ticker and ordered by date. A task buffers one
history at a time, and the trading calendar bounds the size of a clean history.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udtf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from closebook.operators.panel import nullify_non_finite

HistoryFunction = Callable[[pd.DataFrame], ArrayLike]
# The return type defaults to double unless the function is paired with another type.
CustomFeatures = Mapping[str, HistoryFunction | tuple[HistoryFunction, DataType]]


def with_custom_columns(panel: DataFrame, functions: CustomFeatures) -> DataFrame:
    """Add an unlagged column per named function to a clean panel.

    Each function gets its own copy of a ticker's rows in date order, with all columns of the panel
    and NaN for missing numbers. It returns one value per row. A pandas Series is aligned to the
    rows by its index and may omit some of them. Non-finite values become null.
    """
    existing_columns = {name.lower() for name in panel.columns}
    if conflicts := [name for name in functions if name.lower() in existing_columns]:
        raise ValueError(f"The panel already has the columns {conflicts}.")
    if not functions:
        return panel
    specs = {
        n: f if isinstance(f, tuple) else (f, DoubleType())
        for n, f in functions.items()
    }
    new_fields = (
        StructField(name, data_type) for name, (_, data_type) in specs.items()
    )

    @arrow_udtf(returnType=StructType([*panel.schema, *new_fields]).toNullable())
    class CustomColumns:
        def __init__(self) -> None:
            self.batches = []

        def eval(self, rows: pa.RecordBatch) -> None:
            self.batches.append(rows)

        def terminate(self) -> Iterator[pa.Table]:
            if self.batches:
                table = pa.Table.from_batches(self.batches).combine_chunks()
                history = table.to_pandas(date_as_object=False)
                for name, (function, data_type) in specs.items():
                    values = _apply_history_function(name, function, history)
                    column = pa.array(
                        values, to_arrow_type(data_type), from_pandas=True
                    )
                    table = table.append_column(name, column)
                yield table

    return nullify_non_finite(
        CustomColumns(panel.asTable().partitionBy("ticker").orderBy("date"))
    )


def with_lookahead_check(function: HistoryFunction) -> HistoryFunction:
    """Wrap a numeric function so that the job fails if look-ahead bias is detected.

    A one-row lag cannot fix a function that reads future rows, such as a centred mean. The wrapper
    also runs the function on the first half of every history and checks that the values match.
    """

    def wrapper(history: pd.DataFrame) -> pd.Series:
        half = (len(history) + 1) // 2
        values, prefix_values = (
            _apply_history_function("audit", function, rows)
            for rows in (history, history[:half])
        )
        if not np.allclose(
            values[:half], prefix_values, rtol=1e-9, atol=1e-12, equal_nan=True
        ):
            raise ValueError(
                "The function looks ahead: later rows change its earlier values."
            )
        return values

    return wrapper


def _apply_history_function(
    name: str, function: HistoryFunction, history: pd.DataFrame
) -> pd.Series:
    try:
        return pd.Series(function(history.copy()), history.index)
    except Exception as error:
        raise ValueError(
            f"{name} failed on ticker {history['ticker'][0]!r}: {error}"
        ) from error
