"""Helpers for processing the text in an Arrow batch as flat NumPy arrays.

Variable-length lists are stored as one flat array plus an offsets array, ``bounds``: list ``i`` is
``flat[bounds[i] : bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts."""

    vocabulary: pa.LargeBinaryArray  # distinct words
    codes: np.ndarray  # vocabulary index of each word occurrence
    starts: np.ndarray  # starting byte offset of each word occurrence
    bounds: np.ndarray  # offsets delimiting the words of each text


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``SLICE_BYTES`` of ``text`` to bound memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = lengths_to_bounds(sizes)[:-1] // SLICE_BYTES
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)
    # A worker process outlives its task, and would otherwise keep its peak memory while idle.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_bytes``, except for the last."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null string or binary values, and their bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow array with the bytes of each list as one binary value."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def find_words(data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray) -> Words:
    """Extract words from each text as maximal runs of bytes where ``word_mask`` is true."""
    is_start = word_mask.copy()
    is_start[1:] &= ~word_mask[:-1]
    text_starts = bounds[bounds < len(data)]
    is_start[text_starts] = word_mask[text_starts]
    word_bytes = data[word_mask]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[word_mask]), len(word_bytes))
    )
    return _dictionary_encode_words(words, np.flatnonzero(is_start), bounds)


def split_words(data: np.ndarray, bounds: np.ndarray, split_after: np.ndarray) -> Words:
    """Split texts after each byte where ``split_after`` is true, without dropping any bytes."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return _dictionary_encode_words(
        to_binary_array(data, word_bounds), word_bounds[:-1], bounds
    )


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value, deterministic across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_list(values)), np.uint64, len(values)
    )


def to_list(values: pa.Array) -> list:
    """Convert string or binary values to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijection that distributes 64-bit integers uniformly."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _dictionary_encode_words(
    words: pa.Array, starts: np.ndarray, bounds: np.ndarray
) -> Words:
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        starts.searchsorted(bounds),
    )
