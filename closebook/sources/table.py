"""Versioned Parquet tables with atomic commits.

Each write creates a new numbered directory, which is committed once its marker file exists::

    panel/_versions/00000001-snapshot/    all rows
    panel/_versions/00000002-changes/     rows that replace those with the same key

An upsert therefore writes only the changed rows, a job can read the table it is overwriting,
and nothing is ever deleted. The commit marker lists the earlier versions it depends on; all
others are no longer read and can be expired by storage retention policies. Concurrent writers
are not supported. Other Parquet readers skip ``_versions``, so they never mix old and new
rows; use :mod:`closebook.sources.exports` to publish data for them.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from closebook.errors import MissingInputError
from closebook.functions.names import get_columns
from closebook.sources.files import Location
from closebook.sources.layouts import Layout, partition_by, scan

Check = Callable[[DataFrame], None]

_VERSIONS = "_versions"
_VERSION_PATTERN = "[0-9]*-{snapshot,changes}"
_MARKER = "_FINISHED"
_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table at ``path``.

    ``key`` lists the non-null columns that :meth:`upsert` matches on, and ``made_by`` names the
    stage to run if the table is missing. Changes are compacted every ``max_changes`` upserts
    to keep reads cheap. Only writers need to specify ``layout``.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    layout: Layout = partition_by()
    made_by: str | None = None
    max_changes: int = 24

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def versions(self) -> list[str]:
        """Return the active versions: the latest snapshot, followed by subsequent changes."""
        for version in self._location.names_descending(_VERSION_PATTERN):
            if self._location.exists(f"{version}/{_MARKER}"):
                return [*self._marker(version)["builds_on"], version]
        return []

    def tag(self) -> str | None:
        """Return the latest commit's tag, which lets a restarted job detect a completed write."""
        versions = self.versions()
        return self._marker(versions[-1])["tag"] if versions else None

    def folder(self, version: str) -> str:
        """Return the directory path of one of the :meth:`versions`."""
        return f"{self.path}/{_VERSIONS}/{version}"

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame.

        ``where`` is a predicate on key or partition columns, pushed down to each version's scan.
        """
        versions = self.versions()
        if not versions:
            raise MissingInputError(self.path, self.made_by)
        key_columns = self._marker(versions[-1])["key"]
        return _get_latest_per_key(
            [self._read_version(version, where) for version in versions], key_columns
        )

    def report(self, name: str, key_columns: Sequence[str] = ()) -> "Table":
        """Return a small report table stored alongside this table's versions."""
        return Table(
            self.spark,
            f"{self.path}/_reports/{name}",
            key_columns,
            made_by=self.made_by,
        )

    def overwrite(
        self, df: DataFrame, tag: str | None = None, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows.

        ``check`` validates the written rows before the commit and can raise an error to abort it.
        """
        return self._write(df, [], tag, check)

    def upsert(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Upsert ``df``, replacing all rows with matching keys, and return the written rows."""
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to merge by.")
        versions = self.versions()
        if versions and set(df.columns) != set(self._schema(versions[0]).names):
            raise ValueError(
                f"Columns {df.columns} do not match the table at {self.path}."
            )
        written_df = self._write(df, versions, tag)
        if len(versions) >= self.max_changes:
            self._compact(tag)
        return written_df

    @cached_property
    def _location(self) -> Location:
        return Location(self.spark, f"{self.path}/{_VERSIONS}")

    def _compact(self, tag: str | None) -> None:
        """Compact changes into one version, or a new snapshot if they exceed the size threshold."""
        snapshot, *changes = self.versions()
        if sum(
            map(self._location.size, changes)
        ) > _COMPACTION_THRESHOLD * self._location.size(snapshot):
            self._write(self.read(), [], tag)
        else:
            merged_df = _get_latest_per_key(
                list(map(self._read_version, changes)), self.key
            )
            self._write(merged_df, [snapshot], tag)

    def _write(
        self,
        df: DataFrame,
        base_versions: list[str],
        tag: str | None,
        check: Check | None = None,
    ) -> DataFrame:
        latest_version = next(self._location.names_descending(_VERSION_PATTERN), "0-")
        version = f"{int(latest_version.partition('-')[0]) + 1:08d}-{'changes' if base_versions else 'snapshot'}"
        self.layout(df, self.folder(version))
        written_df = scan(self.spark, self.folder(version), df.schema)
        if check:
            check(written_df)
        marker = {
            "builds_on": base_versions,
            "key": list(self.key),
            "schema": df.schema.jsonValue(),
            "tag": tag,
        }
        self._location.create_text(f"{version}/{_MARKER}", json.dumps(marker))
        return written_df

    def _marker(self, version: str) -> dict:
        return json.loads(self._location.read_text(f"{version}/{_MARKER}"))

    def _schema(self, version: str) -> StructType:
        return StructType.fromJson(self._marker(version)["schema"])

    def _read_version(self, version: str, where: Column | None = None) -> DataFrame:
        return scan(self.spark, self.folder(version), self._schema(version), where)


def read_stored(
    spark: SparkSession, path: str, made_by: str | None = None
) -> DataFrame:
    """Read a :class:`Table`, or a plain Parquet file or directory written by another tool.

    Raises ``MissingInputError`` naming the ``made_by`` stage if there is no committed data.
    """
    location = Location(spark, path)
    if location.is_file():
        return spark.read.parquet(path)
    if location.exists(_VERSIONS):
        return Table(spark, path, made_by=made_by).read()
    if location.exists("_temporary") or not any(location.names_descending("[^_.]*")):
        raise MissingInputError(path, made_by)
    return spark.read.parquet(path)


def _get_latest_per_key(
    version_dfs: list[DataFrame], key_columns: Sequence[str]
) -> DataFrame:
    """Return each key's rows from the latest version that contains the key.

    Changed keys are grouped as a struct so the join cannot reuse the aggregation's partitioning.
    Otherwise, adaptive query execution would not split skewed keys.
    """
    if len(version_dfs) == 1:
        return version_dfs[0]
    numbered_dfs = [
        df.withColumn("_version", lit(i)) for i, df in enumerate(version_dfs)
    ]
    changed_keys_df = (
        reduce(DataFrame.unionByName, numbered_dfs[1:])
        .groupBy(struct(*key_columns).alias("_key"))
        .agg(F.max("_version").alias("_newest"))
    )
    return (
        reduce(DataFrame.unionByName, numbered_dfs[:-1])
        .join(
            changed_keys_df,
            [col(name) == col("_key")[name] for name in key_columns],
            "left",
        )
        .where("_newest IS NULL OR _newest = _version")
        .select(*get_columns(version_dfs[0]))
        .unionByName(version_dfs[-1])
    )
