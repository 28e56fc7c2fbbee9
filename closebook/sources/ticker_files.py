"""List, read and write per-ticker files, where the ticker appears only in the path::

    <folder>/.../<ticker>.csv
    <folder>/ticker=<ticker>/.../<any name>.csv

Tickers are percent-encoded, so any ticker maps to a valid path. Spark's built-in file sources list
directories on the driver and skip empty files. This module lists them on executors into a regular
DataFrame, and a file is opened only when an expression on its row is evaluated. Catalyst pushes
filters on ``ticker`` below that expression and below the listing of each ticker's partition.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, udtf

from closebook.errors import MissingInputError
from closebook.sources.files import Location
from closebook.sources.scratch import materialize

_BATCH_BYTES = 8 << 20
_LISTING_SCHEMA = (
    "path string, ticker string, name string, is_folder boolean, changed_micros bigint"
)
_TICKER_PARTITION_PREFIX = "ticker="
# PyArrow uses a single scheme for all of Hadoop's S3 variants.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class Storage:
    """Per-task file access by URI, with one cached connection per file system."""

    def __init__(self) -> None:
        self._roots = {}

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        """Resolve a URI to its file system and the path within it."""
        scheme, host, path, *_ = urlsplit(uri)
        root_uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host}/"
        if root_uri not in self._roots:
            self._roots[root_uri] = FileSystem.from_uri(root_uri)
        fs, base_path = self._roots[root_uri]
        return fs, base_path.rstrip("/") + unquote(path)

    def open(self, uri: str) -> pa.NativeFile:
        """Open the file at ``uri`` for reading."""
        fs, path = self.locate(uri)
        return fs.open_input_file(path)


def list_ticker_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the ``path``, ``ticker``, ``name`` and ``changed_at`` of files ending in ``suffix``.

    Directories starting with ``_`` or ``.`` hold uncommitted output and are skipped.
    """
    location = Location(spark, folder)
    if not location.exists():
        raise MissingInputError(folder)
    listing_udtf = udtf(_Listing, returnType=_LISTING_SCHEMA).asDeterministic()
    top_level_df = materialize(
        listing_udtf(lit(location.uri()), lit(suffix), lit(False))
    )
    n_tasks = spark.sparkContext.defaultParallelism

    def list_recursively(folders_df: DataFrame) -> DataFrame:
        roots_df = folders_df.selectExpr("path AS root", "ticker AS owner").repartition(
            n_tasks, "root"
        )
        return roots_df.lateralJoin(
            listing_udtf(col("root").outer(), lit(suffix), lit(True))
        )

    partitioned_df = list_recursively(
        top_level_df.where("is_folder AND ticker IS NOT NULL")
    ).withColumn("ticker", col("owner"))
    unpartitioned_df = list_recursively(
        top_level_df.where("is_folder AND ticker IS NULL")
    )
    changed_at = "timestampadd(MICROSECOND, changed_micros, TIMESTAMP_NTZ '1970-01-01')"
    return (
        top_level_df.union(
            partitioned_df.union(unpartitioned_df).select(*top_level_df.columns)
        )
        .where("NOT is_folder")
        .selectExpr("path", "ticker", "name", f"{changed_at} AS changed_at")
        .repartition(n_tasks, "path")
    )


def read_file_content(path: str) -> Column:
    """Return each file's binary content, given a path column from :func:`list_ticker_files`."""

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        storage = Storage()
        for paths in batches:
            contents, buffered_bytes = [], 0
            for uri in paths.to_pylist():
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
                with storage.open(uri) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
            yield pa.array(contents, pa.binary())

    return read_files(path)


def write_ticker_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's binary ``content`` to a file called ``name`` in its ``ticker`` partition.

    Each file is written atomically. Existing files with identical content are skipped, so task
    retries are idempotent; an existing file with different content fails the job.
    """
    root_uri = Location(files_df.sparkSession, folder).uri()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = Storage().locate(root_uri)
        for batch in batches:
            for ticker, name, content in zip(*batch.to_pydict().values()):
                _add_file(
                    fs,
                    f"{base_path}/{_TICKER_PARTITION_PREFIX}{_escape_ticker(ticker)}",
                    name,
                    content,
                )
            yield batch.select(["name"])

    files_df.select("ticker", "name", "content").mapInArrow(
        write, "name string"
    ).count()


class _Listing:
    """UDTF that lists subdirectories and files ending in ``suffix``, optionally recursively."""

    def __init__(self) -> None:
        self.storage = Storage()

    def eval(self, uri: str, suffix: str, recursive: bool) -> Iterator[tuple]:
        fs, base_path = self.storage.locate(uri.rstrip("/"))
        for entry in fs.get_file_info(FileSelector(base_path, recursive=recursive)):
            *parents, name = parts = entry.path[len(base_path) :].lstrip("/").split("/")
            is_folder = entry.type == FileType.Directory
            folders = parts if is_folder else parents
            if any(part[0] in "_." for part in folders) or not (
                is_folder or name.endswith(suffix)
            ):
                continue
            ticker_candidates = [
                part.partition("=")[2]
                for part in folders
                if part.startswith(_TICKER_PARTITION_PREFIX)
            ]
            ticker_candidates += [] if is_folder else [name.removesuffix(suffix)]
            path = f"{uri.rstrip('/')}/{quote('/'.join(parts), safe='/=')}"
            ticker = unquote(ticker_candidates[0]) if ticker_candidates else None
            yield path, ticker, name, is_folder, (entry.mtime_ns or 0) // 1000


def _escape_ticker(ticker: str) -> str:
    """Percent-encode a ticker, including lowercase letters for case-insensitive file systems."""
    return re.sub(
        r"[^A-Z0-9_-]", lambda match: "%" + match[0].encode().hex("%").upper(), ticker
    )


def _add_file(fs: FileSystem, folder: str, name: str, content: bytes) -> None:
    path = f"{folder}/{name}"
    if fs.get_file_info(path).type != FileType.NotFound:
        with fs.open_input_file(path) as file:
            if file.read() != content:
                raise FileExistsError(f"{path} exists with other content.")
        return
    fs.create_dir(folder)
    staging_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(staging_path) as file:
        file.write(content)
    fs.move(staging_path, path)
