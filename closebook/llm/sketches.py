"""Similarity search over a block of vectors, using int8-quantized sketches with bounded error."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from closebook.llm.batches import to_binary_array, lengths_to_bounds, flat_bytes
from closebook.llm.components import find_local_roots

PAIRS_SCHEMA = "vec_id bigint, other bigint, is_sure boolean"
KEY_BITS = 63

# Upper bound on the float32 rounding error in the cosine similarity of two sketches.
_ROUNDING_TOLERANCE = 1e-4


def quantize_vectors(vectors: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Return the first ``lengths`` components of each row, scaled to the int8 range and rounded."""
    scaled = np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
        np.int8
    )
    mask = np.arange(vectors.shape[1]) < lengths[:, None]
    return to_binary_array(scaled[mask], lengths_to_bounds(lengths)).cast(pa.binary())


def random_projection_hash(
    vectors: np.ndarray, bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Hash each row by packing the signs of ``bits`` random projections into one integer."""
    planes = rng.normal(size=(vectors.shape[1], bits)).astype(vectors.dtype)
    return (vectors @ planes > 0) @ (1 << np.arange(bits))


def collision_probability(cosine: float, bits: float) -> float:
    """Return the probability that two vectors with this cosine match on all ``bits`` hash bits."""
    return (1 - math.acos(cosine) / math.pi) ** bits


def passes_needed(n_vectors: int, threshold: float, window: int, recall: float) -> int:
    """Return the number of hashing passes needed to reach ``recall``.

    A pair is compared if it shares a hash prefix long enough to narrow the table to one window.
    """
    if n_vectors <= window:
        return 1
    collision_prob = collision_probability(threshold, math.log2(n_vectors / window))
    return math.ceil(math.log(1 - recall) / math.log1p(-collision_prob))


def search_sketches(
    rows: pa.Table,
    threshold: float,
    window: int,
    recall: float,
    rng: np.random.Generator,
) -> pa.Table:
    """Find similar pairs among equal-length sketches, each with probability ``recall``.

    Each pass sorts the rows by a new random projection hash and compares neighbouring rows. Rows
    with the same ``component_id`` are already connected. The result follows ``PAIRS_SCHEMA``.
    Pairs guaranteed to meet the threshold are reduced to one edge per component. Uncertain pairs
    are returned by ``vec_id``, unless guaranteed matches already connect them.
    """
    data, _ = flat_bytes(rows["sketch"].combine_chunks())
    sketches = data.view(np.int8).reshape(len(rows), -1).astype(np.float32)
    norms = np.linalg.norm(sketches, axis=1)
    sketches /= norms[:, None]
    # Rounding changes each component by at most 0.5, which bounds each sketch's angular error.
    angle_error = 2 * math.asin(min(math.sqrt(sketches.shape[1]) / 2 / norms.min(), 1))
    lower_cutoff = (
        math.cos(min(math.acos(threshold) + angle_error, math.pi)) - _ROUNDING_TOLERANCE
    )
    upper_cutoff = (
        math.cos(max(math.acos(threshold) - angle_error, 0)) + _ROUNDING_TOLERANCE
    )

    nodes, node_indices = np.unique(
        rows["component_id"].to_numpy(), return_inverse=True
    )
    roots, uncertain_pairs = np.arange(len(nodes)), np.zeros((2, 0), np.int64)

    def get_roots(row_indices: np.ndarray) -> np.ndarray:
        return roots[node_indices[row_indices]]

    # Projection signs carry no information if even orthogonal sketches could be a match.
    prefix_bits = (
        math.ceil(math.log2(max(len(rows) / window, 1))) if lower_cutoff > 0 else 0
    )
    for _ in range(passes_needed(window << prefix_bits, lower_cutoff, window, recall)):
        pair_batches = [uncertain_pairs]
        keys = random_projection_hash(sketches, KEY_BITS, rng)
        for left, right in _iter_candidate_windows(
            keys, prefix_bits, window, get_roots
        ):
            cosines = sketches[left] @ sketches[right].T
            hits = np.flatnonzero(cosines >= lower_cutoff)
            pairs = np.stack([left[hits // len(right)], right[hits % len(right)]])
            if (unlinked := np.not_equal(*get_roots(pairs))).any():
                pairs = pairs[:, unlinked]
                is_sure = cosines.ravel()[hits[unlinked]] >= upper_cutoff
                roots = find_local_roots(len(nodes), *get_roots(pairs[:, is_sure]))[
                    roots
                ]
                pair_batches.append(pairs[:, np.not_equal(*get_roots(pairs))])
        pairs = np.sort(np.concatenate(pair_batches, axis=1), axis=0)
        uncertain_pairs = np.unique(pairs[:, np.not_equal(*get_roots(pairs))], axis=1)

    uncertain_id_pairs = np.sort(rows["vec_id"].to_numpy()[uncertain_pairs], axis=0)
    edges = np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
    left_ids, right_ids = np.concatenate([edges, uncertain_id_pairs], axis=1)
    is_sure = np.arange(len(left_ids)) < edges.shape[1]
    return pa.table({"vec_id": left_ids, "other": right_ids, "is_sure": is_sure})


def _iter_candidate_windows(
    keys: np.ndarray,
    prefix_bits: int,
    window: int,
    get_roots: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield windows of row indices in key order, each with the candidate rows to compare against.

    Each window is first compared with itself and the next. If more rows share its leading
    ``prefix_bits`` bits, it is then compared with those too, skipping rows that ``get_roots``
    shows have since been connected to it.
    """
    order = np.argsort(keys, kind="stable")
    for start in range(0, len(keys), window):
        yield order[start : start + window], order[start : start + 2 * window]

    prefixes = keys[order] >> (KEY_BITS - prefix_bits)
    for end in range(window, len(keys) - window, window):
        if prefixes[end - 1] == prefixes[end + window]:
            left = order[max(end - window, prefixes.searchsorted(prefixes[end])) : end]
            right = order[
                end + window : prefixes.searchsorted(prefixes[end], side="right")
            ]
            # If most rows in the window belong to one component, its root is the median.
            majority_root = np.sort(get_roots(left))[len(left) // 2]
            in_majority = get_roots(left) == majority_root
            yield left[in_majority], right[get_roots(right) != majority_root]
            yield left[~in_majority], right
