"""Store token ids as length-delimited binary records, with an index for random access.

A dataset is a directory with ``shards/*.records`` and a Parquet table ``index``. All numbers are
little-endian, and the record layout is::

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    payload: int64 doc_id, uint8 bytes per id (2 or 4), the ids
    uint32  masked CRC-32 of the payload

Masking rotates a checksum and adds a constant, so that it stays reliable for data that itself
contains checksums.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from closebook.llm.batches import lengths_to_bounds, slice_text_batches
from closebook.llm.documents import select_id_and_text, get_shuffle_partitions
from closebook.llm.tokenizing import ID_TYPE, get_worker_encoder, broadcast_tokenizer
from closebook.sources.files import Location
from closebook.sources.scratch import materialize

_PAYLOAD_HEADER_FORMAT = "<qB"
_MASK_DELTA = 0xA282EAD8
_READ_BYTES = 4 << 20

_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard string, offset bigint, length bigint"


class CorruptRecordError(OSError):
    """Raised when a record is truncated, fails a checksum or does not match its index entry."""


def write_token_records(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write the records in ascending ``doc_id`` order.

    The index stores each record's ``shard``, byte ``offset`` and ``length``, ``n_tokens``, and
    ``start``, the total number of tokens in all preceding records.

    Each task attempt writes its own file. The index is written last and references only successful
    attempts, so a lost executor leaves at most an orphaned file. ``path`` must not already contain
    a dataset, and must be on storage that PyArrow can open from the executors.

    Rows with a null id are dropped; every other row produces one record, including duplicates. The
    record for a null or empty text contains only ``end_id``, and long texts are not split. Other
    columns are ignored, and empty input produces a dataset with no records.
    """
    spark = docs.sparkSession
    location = Location(spark, path)
    if location.exists("index"):
        raise FileExistsError(f"{path} already holds token records.")
    shard_dir_uri = shards_uri(location.uri())
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    # Include the input partition id so that heavily duplicated rows can span several shards.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    shard_index = materialize(
        select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("range"))
        .mapInArrow(
            lambda batches: _write_shard(batches, shard_dir_uri, tokenizer, end_id),
            _INDEX_SCHEMA,
        )
    )
    # One row per shuffle partition, regardless of corpus size.
    shard_token_offsets = (
        shard_index.groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
        .selectExpr("shard", "sum(n) OVER (ORDER BY shard) - n AS shift")
    )
    index = shard_index.join(broadcast(shard_token_offsets), "shard").withColumn(
        "start", expr("start + shift")
    )
    index.select(*shard_index.columns).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of the dataset at ``path``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records as ``doc_id``, ``start`` and packed ``token_ids``, verifying checksums.

    Rows are returned in write order, or in a random order determined by ``shuffle_seed``. Only the
    index is shuffled. A task that reads a corrupt record raises :class:`CorruptRecordError`.
    """
    index = read_index(spark, path)
    shard_dir_uri = shards_uri(Location(spark, path).uri())
    sort_key = (
        col("start") if shuffle_seed is None else xxhash64(lit(shuffle_seed), "start")
    )
    return (
        index.repartitionByRange(get_shuffle_partitions(index), sort_key)
        .sortWithinPartitions(sort_key)
        .mapInArrow(
            lambda batches: _read_entries(batches, shard_dir_uri),
            "doc_id bigint, start bigint, token_ids binary",
        )
    )


def shards_uri(uri: str) -> str:
    """Return the shard directory URI, rewriting Hadoop's S3 schemes to ``s3`` for PyArrow."""
    return f"{re.sub(r'^s3[an]:', 's3:', uri)}/shards"


def frame_record(doc_id: int, ids: np.ndarray) -> bytes:
    """Serialize one record. The little-endian unsigned dtype of ``ids`` sets the id width."""
    payload = struct.pack(_PAYLOAD_HEADER_FORMAT, doc_id, ids.itemsize) + ids.tobytes()
    return _length_field(payload) + payload + _masked_checksum(payload)


def parse_record(record: bytes) -> tuple[int, np.ndarray]:
    """Validate one record and return its ``doc_id`` and token ids."""
    length = record[:12]
    payload = record[12:-4]
    checksum = record[-4:]
    if length != _length_field(payload):
        raise CorruptRecordError(
            "The record's length is damaged, or the record is cut off."
        )
    if checksum != _masked_checksum(payload):
        raise CorruptRecordError("The record's payload fails its checksum.")
    doc_id, bytes_per_id = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    return doc_id, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )


def _length_field(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + _masked_checksum(length)


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return struct.pack(
        "<I", ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    shard_dir_uri: str,
    tokenizer: Broadcast,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches)
    if (first_batch := next(slices, None)) is None:
        return
    encoder = get_worker_encoder(tokenizer)
    storage_dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    shard_name = f"{first_batch['range'][0].as_py():010d}-{uuid.uuid4().hex}.records"
    fs, shard_dir = FileSystem.from_uri(shard_dir_uri)
    fs.create_dir(shard_dir)
    n_bytes = n_tokens = 0
    with fs.open_output_stream(f"{shard_dir}/{shard_name}") as file:
        for batch in chain([first_batch], slices):
            ids, bounds = encoder.encode(batch["text"], end_id)
            sequences = np.split(ids.astype(storage_dtype), bounds[1:-1])
            records = list(map(frame_record, batch["doc_id"].to_pylist(), sequences))
            file.write(b"".join(records))
            offsets = lengths_to_bounds([len(record) for record in records])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": n_tokens + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "shard": pa.repeat(shard_name, len(batch)),
                    "offset": n_bytes + offsets[:-1],
                    "length": np.diff(offsets),
                }
            )
            n_bytes += offsets[-1]
            n_tokens += bounds[-1]


def _read_entries(
    batches: Iterable[pa.RecordBatch], shard_dir_uri: str
) -> Iterator[pa.RecordBatch]:
    fs, shard_dir = FileSystem.from_uri(shard_dir_uri)
    for batch in batches:
        chunk_ids = lengths_to_bounds(batch["length"].to_numpy())[:-1] // _READ_BYTES
        for _, start, count in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)
        ):
            entries = batch.slice(start, count)
            ids = pa.array(
                _fetch_token_ids(entries.to_pylist(), fs, shard_dir), pa.binary()
            )
            yield entries.select(["doc_id", "start"]).append_column("token_ids", ids)


def _fetch_token_ids(
    entries: list[dict], fs: FileSystem, shard_dir: str
) -> list[bytes]:
    """Fetch the packed ids for ``entries``, opening each shard once and reading in offset order."""
    ids_by_start = {}
    sorted_entries = sorted(entries, key=lambda entry: entry["start"])
    for shard, shard_entries in groupby(
        sorted_entries, key=lambda entry: entry["shard"]
    ):
        with fs.open_input_file(f"{shard_dir}/{shard}") as file:
            for group in _group_adjacent_entries(shard_entries):
                n_bytes = sum(entry["length"] for entry in group)
                reader = pa.BufferReader(file.read_at(n_bytes, group[0]["offset"]))
                for entry in group:
                    doc_id, ids = parse_record(reader.read(entry["length"]))
                    if (doc_id, len(ids)) != (entry["doc_id"], entry["n_tokens"]):
                        raise CorruptRecordError(
                            f"{shard} does not match the index at {entry}."
                        )
                    ids_by_start[entry["start"]] = ids.astype(ID_TYPE).tobytes()
    return [ids_by_start[entry["start"]] for entry in entries]


def _group_adjacent_entries(entries: Iterable[dict]) -> list[list[dict]]:
    """Group entries with contiguous byte ranges so that each group needs one read request."""
    groups, prev_end = [], None
    for entry in entries:
        if entry["offset"] != prev_end:
            groups.append([])
        groups[-1].append(entry)
        prev_end = entry["offset"] + entry["length"]
    return groups
