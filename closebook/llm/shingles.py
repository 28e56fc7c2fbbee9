"""Convert texts to sets of word shingles and hash-partition those sets into segments."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    find_words,
    flat_bytes,
    hash_values,
    parent_indices,
    concat_ranges,
    splitmix64,
)

_MAX_SET_SIZE = 1 << 31
_MIN_BAND_RATIO = Fraction(5, 4)


def hashed_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with the per-text bounds."""
    vocabulary, columns, bounds = _shingles(texts, width)
    word_hashes = np.append(hash_values(vocabulary), np.uint64(0))
    hashes = np.zeros(bounds[-1], np.uint64)
    for codes in columns:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[codes]
    return _deduplicate_lists(splitmix64(hashes), bounds)


def exact_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hashed_shingle_sets`, but return collision-free codes instead of hashes."""
    _, columns, bounds = _shingles(texts, width)
    shingles = to_binary_array(
        np.column_stack(columns).ravel(), np.arange(bounds[-1] + 1) * width
    )
    return _deduplicate_lists(
        shingles.dictionary_encode().indices.to_numpy().copy(), bounds
    )


class SizeBands:
    """Ranges of set sizes, each with its own partitioning of shingles into segments.

    Similar sets differ in few shingles, so they match on most segments. Each pair is searched for
    in the band of its smaller set. Bands are wide enough that the larger set is in the same band
    or the next one up, in which case it is replicated into the lower band as a "guest".
    """

    def __init__(self, threshold: Fraction):
        self._threshold = threshold
        edges = [1]
        while edges[-1] < _MAX_SET_SIZE:
            edges.append(int(edges[-1] * max(1 / threshold, _MIN_BAND_RATIO)) + 1)
        self._edges = np.array(edges)
        # Allocate more segments than the largest set needs, so every set can skip frequent ones.
        self.n_segments = self.probes_needed(self._edges[1:] - 1) * 9 // 8 + 1

    def probes_needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return 1 + the maximum symmetric difference with a similar set at least as large."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator + 1

    def probes_needed_as_guest(self, sizes: np.ndarray) -> np.ndarray:
        """Return the probe count for matches in the band below, or 0 if none are possible."""
        numerator, denominator = self._threshold.as_integer_ratio()
        lower_max = self._edges[self.own(sizes)] - 1
        n_probes = (sizes + lower_max) * (denominator - numerator) // (
            denominator + numerator
        ) + 1
        return n_probes * (self.of_smallest_partner(sizes) < self.own(sizes))

    def own(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band index of each positive set size."""
        return self._edges.searchsorted(sizes, side="right") - 1

    def of_smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """For each set size, return the band of the smallest set that could meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return self.own(-(-sizes * numerator // denominator))


class Segments:
    """Per-segment subsets of hashed shingle sets, in their own band and as lower-band guests.

    ``owner``, ``number``, ``guest`` and ``signature`` have one element per subset, including empty
    subsets. Equal subsets in the same segment and band have equal signatures.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, bands: SizeBands):
        non_empty = np.flatnonzero(np.diff(bounds))
        sizes = np.diff(bounds)[non_empty]
        own_band = bands.own(sizes)
        lower_band = bands.of_smallest_partner(sizes)
        set_ids, band, sizes = (
            np.concatenate([primary, replica[lower_band < own_band]])
            for primary, replica in (
                (non_empty, non_empty),
                (own_band, lower_band),
                (sizes, sizes),
            )
        )
        counts = bands.n_segments[band]
        self.owner = np.repeat(set_ids, counts)
        self.number = concat_ranges(np.zeros_like(counts), counts)
        self.guest = np.repeat(np.arange(len(set_ids)) >= len(non_empty), counts)

        self._shingles = hashes[concat_ranges(bounds[set_ids], sizes)]
        bucket = (self._shingles >> np.uint64(36)).astype(np.int64) * np.repeat(
            counts, sizes
        ) >> 28
        self._subset = np.repeat(lengths_to_bounds(counts)[:-1], sizes) + bucket
        # Signatures are additive, so a shingle can be removed by subtracting its hash.
        self.signature = splitmix64(np.repeat(band, counts) << 48 | self.number)
        np.add.at(self.signature, self._subset, self._shingles)

    def deletions(self, n_segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the subset and leave-one-out signature per shingle in the first ``n_segments``."""
        mask = self.number[self._subset] < n_segments
        subset = self._subset[mask]
        return subset, self.signature[subset] - self._shingles[mask]


def _shingles(
    texts: pa.Array, width: int
) -> tuple[pa.Array, list[np.ndarray], np.ndarray]:
    """Return the vocabulary, the shingles' word codes in ``width`` columns, and per-text bounds.

    A text shorter than ``width`` words yields one shingle, padded with code ``len(vocabulary)``.
    """
    data, text_bounds = flat_bytes(pc.ascii_lower(texts))
    words = find_words(
        data, text_bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.bounds[:-1], counts)
    bounds = lengths_to_bounds(counts)
    columns = [
        words.codes.take(starts + offset, mode="clip") for offset in range(width)
    ]
    for offset, codes in enumerate(columns):
        codes[bounds[:-1][(n_words > 0) & (n_words <= offset)]] = len(words.vocabulary)
    return words.vocabulary, columns, bounds


def _deduplicate_lists(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    list_ids = parent_indices(bounds)
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (list_ids[1:] != list_ids[:-1])
    return values[is_first], lengths_to_bounds(is_first)[bounds]
