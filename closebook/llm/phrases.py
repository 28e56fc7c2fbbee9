"""Count frequent phrases exactly, without materializing the rare ones as strings.

Nearly all phrases in a corpus occur once. Texts are therefore stored in blocks, and each block first
emits only Rabin-Karp fingerprints: five bytes per distinct phrase, including its count, tagged with
the block id. Globally frequent fingerprints are sent back to their blocks as candidates. Each block
then finds their occurrences, groups them by their actual words, and builds strings for those only.
A hash collision can make a rare phrase a candidate, but never changes a count.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from closebook.llm.batches import (
    Words,
    to_binary_array,
    lengths_to_bounds,
    byte_lookup_table,
    find_words,
    flat_bytes,
    coalesce_batches,
    hash_values,
    parent_indices,
    splitmix64,
    slice_text_batches,
)
from closebook.llm.documents import get_shuffle_partitions, sanitize_text
from closebook.sources.scratch import materialize_with_metrics

UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 3 << 20
# Bytes of input text per fingerprint aggregation bucket.
BUCKET_BYTES = 8 << 20

_PHRASE_DELIMITERS = byte_lookup_table(b".,;:!?\n\v\f\r")
_IS_WORD_BYTE = ~_PHRASE_DELIMITERS & ~byte_lookup_table(b" \t")
# The base is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
# A fingerprint is its bucket id plus these bits, so only these bits are shuffled per phrase.
_LOW_BITS = 0xFFFFFFFF


class TextBlock(NamedTuple):
    """A block of texts split into words."""

    words: Words
    languages: pa.StringArray  # distinct languages
    language: np.ndarray  # per word: index into ``languages``
    piece: (
        np.ndarray
    )  # per word: segment id, shared by words between the same two delimiters


def count_phrases(
    docs: DataFrame, min_count: int = 30, max_words: int = 4
) -> DataFrame:
    """Count phrases of 1 to ``max_words`` words that occur at least ``min_count`` times in a ``lang``.

    Words are split on spaces and tabs, and A-Z is lowercased. Phrases never span a line break or
    any of ``.,;:!?``. Returns ``lang``, the space-joined ``phrase``, ``n_words`` and the count
    ``n``, which includes overlapping occurrences. The row with an empty phrase holds the language's
    total word count, even if it is below ``min_count``.

    A null text is treated as empty and a null language as ``UNKNOWN_LANGUAGE``. Texts are not
    truncated or deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    if min(min_count, max_words) < 1:
        raise ValueError("The count and the number of words must be positive.")
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    blocks, metrics = materialize_with_metrics(
        docs.select(language.alias("lang"), sanitize_text())
        .mapInArrow(_pack_blocks, "content binary, n_bytes bigint")
        .withColumn("block", monotonically_increasing_id()),
        n_bytes=F.sum("n_bytes"),
    )
    n_buckets = max(
        get_shuffle_partitions(docs),
        math.ceil((metrics["n_bytes"] or 0) / BUCKET_BYTES),
    )
    # Counts can be capped at min_count without affecting the threshold check.
    count_dtype = np.min_scalar_type(min_count)

    def count_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, block_id in zip(batch["content"], batch["block"]):
                ngrams = _compute_fingerprints(
                    _read_block(content), max_words, n_buckets
                )
                fingerprints, counts = np.unique_counts(
                    np.concatenate([hashes for _, hashes in ngrams])
                )
                buckets, bucket_starts = np.unique(
                    fingerprints >> 32, return_index=True
                )
                bounds = np.append(bucket_starts, len(fingerprints))
                capped_counts = np.minimum(counts, min_count).astype(count_dtype)
                yield pa.record_batch(
                    {
                        "bucket": buckets,
                        "block": pa.repeat(block_id, len(buckets)),
                        "prints": to_binary_array(
                            fingerprints.astype(np.uint32), bounds
                        ).cast(pa.binary()),
                        "tallies": to_binary_array(capped_counts, bounds).cast(
                            pa.binary()
                        ),
                    }
                )

    def filter_frequent(bucket: pa.Table) -> pa.Table:
        fingerprints, bounds = _unpack(bucket["prints"], np.uint32)
        group_ids = np.unique_inverse(fingerprints).inverse_indices
        is_frequent = (
            np.bincount(group_ids, _unpack(bucket["tallies"], count_dtype)[0])[
                group_ids
            ]
            >= min_count
        )
        bounds = lengths_to_bounds(is_frequent)[bounds]
        frequent_fingerprints = to_binary_array(fingerprints[is_frequent], bounds).cast(
            pa.binary()
        )
        keys = bucket.select(["bucket", "block"])
        return keys.append_column("prints", frequent_fingerprints).filter(
            np.diff(bounds) > 0
        )

    def count_candidates(block_rows: pa.Table, candidates: pa.Table) -> pa.Table:
        block = _read_block(block_rows["content"][0])
        fingerprints, bounds = _unpack(candidates["prints"], np.uint32)
        candidate_hashes = pa.array(
            candidates["bucket"].to_numpy()[parent_indices(bounds)] << 32 | fingerprints
        )
        phrase_counts = [_count_exact_phrases(block, np.arange(len(block.piece)), 0)]
        for n_words, (starts, hashes) in enumerate(
            _compute_fingerprints(block, max_words, n_buckets), 1
        ):
            is_candidate = pc.is_in(hashes, candidate_hashes).to_numpy(
                zero_copy_only=False
            )
            phrase_counts.append(
                _count_exact_phrases(block, starts[is_candidate], n_words)
            )
        return pa.concat_tables(phrase_counts)

    candidate_schema = "bucket bigint, block bigint, prints binary"
    fingerprint_counts = blocks.mapInArrow(
        count_fingerprints, f"{candidate_schema}, tallies binary"
    )
    candidates = fingerprint_counts.groupBy("bucket").applyInArrow(
        filter_frequent, candidate_schema
    )
    return (
        blocks.groupBy("block")
        .cogroup(candidates.groupBy("block"))
        .applyInArrow(
            count_candidates, "lang string, phrase string, n_words int, n bigint"
        )
        .groupBy("lang", "phrase", "n_words")
        .agg(F.sum("n").alias("n"))
        .where((col("n") >= min_count) | (col("n_words") == 0))
    )


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each block into one value, since it is stored and later cogrouped with its candidates."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for table in coalesce_batches(slice_text_batches(batches), BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table)
        yield pa.record_batch(
            {"content": [sink.getvalue().to_pybytes()], "n_bytes": [table.nbytes]}
        )


def _read_block(content: pa.BinaryScalar) -> TextBlock:
    table = pa.ipc.open_stream(content.as_py()).read_all()
    data, bounds = flat_bytes(pc.ascii_lower(table["text"]).combine_chunks())
    words = find_words(data, bounds, _IS_WORD_BYTE[data])
    languages = table["lang"].combine_chunks().dictionary_encode()
    doc_idx = parent_indices(words.bounds)
    segment_ids = doc_idx + np.flatnonzero(_PHRASE_DELIMITERS[data]).searchsorted(
        words.starts
    )
    return TextBlock(
        words, languages.dictionary, languages.indices.to_numpy()[doc_idx], segment_ids
    )


def _compute_fingerprints(
    block: TextBlock, max_words: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each phrase length, yield the start index and fingerprint of every occurrence.

    Uses a polynomial rolling hash: prefix sums of each word's hash times the base raised to its
    position. The difference of two prefix sums, divided by the power at the start position,
    depends only on the words.
    """
    n = len(block.piece)
    powers, inverses = (
        np.full(n, b, np.uint64).cumprod()
        for b in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.zeros(n + 1, np.uint64)
    np.cumsum(
        hash_values(block.words.vocabulary)[block.words.codes] * powers,
        out=prefix_sums[1:],
    )
    seeds = hash_values(block.languages.cast(pa.binary()))[block.language]
    for length in range(1, max_words + 1):
        end_segments = block.piece[length - 1 :]
        starts = np.flatnonzero(block.piece[: len(end_segments)] == end_segments)
        rolling_hashes = (
            prefix_sums[starts + length] - prefix_sums[starts]
        ) * inverses[starts]
        mixed = splitmix64(rolling_hashes + seeds[starts]).view(np.int64)
        yield starts, (mixed >> 32) % n_buckets << 32 | mixed & _LOW_BITS


def _count_exact_phrases(
    block: TextBlock, starts: np.ndarray, n_words: int
) -> pa.Table:
    """Count the occurrences at ``starts``, grouped by language and words rather than by fingerprint."""
    words = {f"word_{n}": block.words.codes[starts + n] for n in range(n_words)}
    occurrences = pa.table({"lang": block.language[starts], **words})
    counts = occurrences.group_by(
        occurrences.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    vocabulary = block.words.vocabulary.cast(pa.string())
    parts = [vocabulary.take(counts[name]) for name in words] or [
        pa.repeat("", len(counts))
    ]
    return pa.table(
        {
            "lang": block.languages.take(counts["lang"]),
            "phrase": pc.binary_join_element_wise(*parts, " "),
            "n_words": np.full(len(counts), n_words, np.int32),
            "n": counts["count_all"],
        }
    )


def _unpack(values: pa.ChunkedArray, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flat_bytes(values.combine_chunks())
    return data.view(dtype), bounds // np.dtype(dtype).itemsize
