"""Filtering a large table to a set of keys before it is shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from closebook.functions.names import get_columns
from closebook.operators.joins import broadcast_if_small, lookup, apply_bloom_filter
from closebook.sources.table import Table

MAX_PUSHED_KEYS = 1_000


class KeyFilter:
    """Filter tables by the non-null values of a string or integer key column.

    Up to ``MAX_PUSHED_KEYS`` keys are pushed down as a predicate, so the Parquet reader can skip
    buckets, row groups and pages. Larger key sets are never fully collected: a Bloom filter drops
    most non-matching rows at scan time, and a semi join removes the false positives.
    """

    def __init__(self, wanted: DataFrame, key: str = "ticker"):
        self._key = key
        self._values = wanted.select(key).where(isnotnull(key)).distinct()
        collected_keys = [value for (value,) in self._values.take(MAX_PUSHED_KEYS + 1)]
        self._is_pushed = len(collected_keys) <= MAX_PUSHED_KEYS
        self._condition = (
            _build_in_predicate(key, collected_keys) if self._is_pushed else lit(True)
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter to the keys without a shuffle. The result may include false positives."""
        if self._is_pushed:
            return df.where(self._condition)
        return apply_bloom_filter(df, self._values, self._key)

    def confirm(self, candidates: DataFrame, slice_by: Sequence[str] = ()) -> DataFrame:
        """Remove the false positives left by :meth:`narrow`.

        ``slice_by`` salts skewed keys. It is not needed when the calendar bounds the rows per key.
        """
        if self._is_pushed:
            return candidates
        if slice_by:
            matched = lookup(
                candidates, self._values, [self._key], slice_by, "left_semi"
            )
        else:
            matched = candidates.join(
                broadcast_if_small(self._values), self._key, "left_semi"
            )
        return matched.select(*get_columns(candidates))

    def read(
        self, table: Table, where: Column | None = None, slice_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read exactly the rows matching the keys from the partitions selected by ``where``."""
        df = table.read(self._condition if where is None else self._condition & where)
        return df if self._is_pushed else self.confirm(self.narrow(df), slice_by)


def _build_in_predicate(key: str, values: Sequence[str | int]) -> Column:
    """Build the equivalent of ``isin`` in one JVM call, hex-encoding strings to avoid escaping."""
    literals = (
        f"string(X'{v.encode().hex()}')" if isinstance(v, str) else f"{v:d}"
        for v in values
    )
    return expr(f"{key} IN ({', '.join(literals)})") if values else lit(False)
