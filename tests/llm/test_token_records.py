"""Tests for writing and reading token records."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from closebook.llm import queries
from closebook.llm.token_records import (
    CorruptRecordError,
    frame_record,
    parse_record,
    read_index,
    read_token_records,
    shards_uri,
    write_token_records,
)
from closebook.llm.tokenizing import ID_TYPE
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

ROWS = [
    (50 - 3 * n, text)
    for n, text in enumerate(EDGE_CASE_TEXTS + [generate_text(n, n) for n in range(40)])
]
ROWS += [(2**40, generate_text(1, 100_000)), (99, "twice"), (99, "twice")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_path):
    path = tmp_path_factory.mktemp("records") / "with space"
    write_token_records(
        documents(spark, [*ROWS, (None, "no id")]), str(path), tokenizer_path, 0
    )
    return path


def unpack_records(records):
    return [
        (doc_id, start, np.frombuffer(ids, ID_TYPE).tolist())
        for doc_id, start, ids in records.collect()
    ]


def test_round_trip_returns_sorted_records_with_start_offsets(spark, folder, encode):
    expected, start = [], 0
    for doc_id, text in sorted(ROWS):
        expected.append((doc_id, start, encode(text) + [0]))
        start += len(expected[-1][2])
    assert unpack_records(read_token_records(spark, str(folder))) == expected


def test_shuffled_read_is_deterministic_permutation(spark, folder):
    unshuffled, shuffled, same_seed, other_seed = (
        unpack_records(read_token_records(spark, str(folder), seed))
        for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed and unshuffled != shuffled != other_seed
    assert sorted(shuffled) == unshuffled


def test_scanning_shards_by_length_prefix_matches_index(spark, folder):
    scanned = []
    for shard in sorted((folder / "shards").iterdir()):
        data, offset = shard.read_bytes(), 0
        while offset < len(data):
            length = 16 + struct.unpack_from("<Q", data, offset)[0]
            scanned.append(
                (parse_record(data[offset : offset + length])[0], shard.name, offset)
            )
            offset += length
    index = (
        read_index(spark, str(folder))
        .orderBy("start")
        .select("doc_id", "shard", "offset")
    )
    assert scanned == index.collect()


@pytest.mark.parametrize(
    "scheme, opened_as", [("s3a", "s3"), ("s3n", "s3"), ("hdfs", "hdfs")]
)
def test_shards_uri_uses_arrow_compatible_scheme(scheme, opened_as):
    assert (
        shards_uri(f"{scheme}://store/s3a:ids") == f"{opened_as}://store/s3a:ids/shards"
    )


def test_record_matches_documented_byte_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    payload = struct.pack("<qB2I", -5, 4, 70_000, 0)
    length = struct.pack("<Q", 17)
    record = frame_record(-5, np.array([70_000, 0], "<u4"))
    assert record == length + masked_crc(length) + payload + masked_crc(payload)


def test_parse_record_detects_bit_flips_and_truncation():
    record = frame_record(3, np.array([1, 2, 3], "<u2"))
    for offset in range(len(record)):
        # Simulate corruption at this byte offset.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(CorruptRecordError):
                parse_record(corrupted)


def test_read_ignores_orphaned_shards_and_fails_on_corrupt_shards(
    spark, tmp_path, tokenizer_path
):
    docs = documents(spark, [(1, "some text")])
    write_token_records(docs, str(tmp_path), tokenizer_path, 70_000)
    (shard,) = (tmp_path / "shards").iterdir()
    # Simulate a partial shard left behind by a lost executor.
    shard.with_name("0000000000-lost.records").write_bytes(shard.read_bytes()[:9])
    assert unpack_records(read_token_records(spark, str(tmp_path)))[0][2][-1] == 70_000
    with pytest.raises(FileExistsError):
        write_token_records(docs, str(tmp_path), tokenizer_path, 0)
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset(spark, tmp_path, tokenizer_path):
    write_token_records(documents(spark, []), str(tmp_path), tokenizer_path, 0)
    assert read_token_records(spark, str(tmp_path)).collect() == []


def test_query_returns_offset_token_count_and_checksum_per_document(
    spark, sample_dir, encode
):
    expected, start = {}, 0
    for row in queries.read_table(spark, sample_dir).orderBy("doc_id").collect():
        ids = np.array(encode(row.text) + [0], "<u4")
        expected[row.doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    result = queries.token_records(spark, sample_dir)
    assert collect_by_id(result, "start", "n_tokens", "ids_crc32") == expected
