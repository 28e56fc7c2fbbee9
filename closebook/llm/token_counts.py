"""Count the tokens in a unigram segmentation without materializing them.

The best (Viterbi) segmentation of a pre-token builds on the best segmentations of its prefixes.
The distinct pre-tokens of a batch are therefore arranged in a trie, and each node's forward score
is computed once for all pre-tokens that share that prefix.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when
from sentencepiece import SentencePieceProcessor

from closebook.llm.batches import (
    split_words,
    flat_bytes,
    parent_indices,
    slice_text_batches,
)
from closebook.llm.documents import select_id_and_text

SPACE_MARKER = "▁"
# Log-probability penalty (natural log) for a byte fallback token, relative to the rarest piece.
FALLBACK_PENALTY = 10.0

# Beyond this depth, a trie level needs this many pre-tokens to justify the vectorization overhead.
_SHALLOW_LEVELS = 128
_MIN_PER_LEVEL = 48


def read_piece_scores(path: str) -> dict[str, float]:
    """Read the pieces of a SentencePiece model and their log probabilities.

    A unigram model stores log probabilities directly. A BPE model stores integer ranks, which are
    converted using Zipf's law. Token counts then reflect the most likely segmentation into its
    pieces, which only approximates the result of applying the BPE merges.
    """
    model = SentencePieceProcessor(model_file=path)
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    total = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(scores, 1)}


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Compute ``n_tokens`` and ``log_prob`` for the most likely segmentation of each text.

    ``piece_scores`` maps pieces to log probabilities. As in SentencePiece, ``SPACE_MARKER``
    represents a space, a space is prepended to each text, and out-of-vocabulary characters fall
    back to one token per byte. Ties are broken in favour of the longer final piece.

    Returns one row per input row with its ``doc_id``, including duplicates and null ids. Null or
    empty text has no tokens, and runtime is linear in text length even without separators. Other
    columns are ignored; empty input returns no rows. No shuffle is required.
    """
    trie = PieceTrie(piece_scores)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            data, bounds = flat_bytes(batch["text"])
            words = split_words(data, bounds, trie.separates(data))
            counts, scores = trie.segment(words.vocabulary)
            row_indices = parent_indices(words.bounds)
            n_tokens = np.bincount(row_indices, counts[words.codes], len(batch)).astype(
                np.int64
            )
            log_prob = np.bincount(row_indices, scores[words.codes], len(batch)).astype(
                np.float64
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "log_prob": log_prob}
            )

    prefixed_text = concat(lit(" "), replace("text", lit(SPACE_MARKER), lit(" ")))
    return (
        select_id_and_text(docs)
        .withColumn("text", when(col("text") != "", prefixed_text).otherwise(""))
        .mapInArrow(count_partition, "doc_id bigint, n_tokens bigint, log_prob double")
    )


class PieceTrie:
    """A byte-level trie of vocabulary pieces, stored in flat arrays. State 0 is the root."""

    def __init__(self, piece_scores: Mapping[str, float]):
        fallback = min(piece_scores.values(), default=0.0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback for byte in range(256)}
        pieces |= {
            p.replace(SPACE_MARKER, " ").encode(): s
            for p, s in piece_scores.items()
            if p
        }
        # States are numbered breadth-first, so the n-th edge in sorted order leads to state n + 1.
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        states = {
            p: n for n, p in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._edges = np.array(
            [states[p[:-1]] << 8 | p[-1] for p in states if p] + [1 << 62]
        )
        self._scores = np.array([pieces.get(prefix, -np.inf) for prefix in states])
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[[p[-2] << 8 | p[-1] for p in states if len(p) > 1]] = False

    def separates(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token boundaries: adjacent byte pairs that occur in no piece."""
        return self._never_joined[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def segment(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of the best segmentation of each distinct pre-token.

        Unusually long pre-tokens gain nothing from prefix sharing and are processed individually.
        """
        lengths = pc.binary_length(pre_tokens).to_numpy()
        is_batched = lengths <= np.sort(lengths)[:-_MIN_PER_LEVEL].max(
            initial=_SHALLOW_LEVELS
        )
        results = np.zeros((2, len(pre_tokens)))
        results[:, is_batched] = self._segment_together(pre_tokens.filter(is_batched))
        for index in np.flatnonzero(~is_batched):
            results[:, index] = self._segment_alone(
                pre_tokens[index].as_buffer().to_pybytes()
            )
        return results[0], results[1]

    @cached_property
    def _steps(self) -> dict[int, tuple[int, float]]:
        """Transition table mapping each edge to its next state (shifted left 8 bits) and score."""
        edges = self._edges.tolist()
        scores = self._scores[1:].tolist()
        return {
            edge: (n << 8, score)
            for n, (edge, score) in enumerate(zip(edges, scores), 1)
        }

    def _segment_alone(self, pre_token: bytes) -> tuple[int, float]:
        get_transition = self._steps.get
        paths = []
        count = 0
        score = 0.0
        for byte in pre_token:
            active_paths = [*paths, (0, count + 1, score)]
            paths = []
            score = -math.inf
            for state, token_count, start_score in active_paths:
                if transition := get_transition(state | byte):
                    paths.append((transition[0], token_count, start_score))
                    if start_score + transition[1] > score:
                        count = token_count
                        score = start_score + transition[1]
        return count, score

    def _segment_together(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Segment a batch of pre-tokens, computing one forward score per shared prefix.

        The pre-token trie is built one level at a time. Each path is a partially matched piece. It
        tracks its ``state`` in the vocabulary trie, its ``node`` in the current level, and the
        score and token count of the node where it started.
        """
        data, bounds = flat_bytes(pre_tokens)
        final_counts, final_scores = np.zeros((2, len(pre_tokens)))
        words = np.arange(len(pre_tokens))
        position = bounds[:-1]
        word_node = np.zeros(len(words), np.int64)
        node, state, count = np.zeros((3, 1), np.int64)
        score = np.zeros(1)
        while len(words):
            level, word_node = np.unique(
                word_node << 8 | data[position], return_inverse=True
            )
            # Extend each path to every child of its node that has a matching vocabulary edge.
            n_children = np.bincount(level >> 8, minlength=node.max() + 1)
            fan_out = n_children[node]
            path = np.repeat(np.arange(len(node)), fan_out)
            node = (np.cumsum(n_children)[node] - np.cumsum(fan_out))[path] + np.arange(
                len(path)
            )
            edge = state[path] << 8 | level[node] & 0xFF
            state = self._edges.searchsorted(edge)
            has_edge = self._edges[state] == edge
            path = path[has_edge]
            node = node[has_edge]
            state = state[has_edge] + 1
            score, count = score[path], count[path]

            # Older paths come first, so the first top-scoring path has the longest final piece.
            candidate_score = score + self._scores[state]
            best_score = np.full(len(level), -np.inf)
            np.maximum.at(best_score, node, candidate_score)
            top_paths = np.flatnonzero(candidate_score == best_score[node])
            best_path = np.full(len(level), len(node))
            np.minimum.at(best_path, node[top_paths], top_paths)
            best_count = count[best_path] + 1

            position = position + 1
            ended = position == bounds[words + 1]
            final_counts[words[ended]] = best_count[word_node[ended]]
            final_scores[words[ended]] = best_score[word_node[ended]]
            words = words[~ended]
            position = position[~ended]
            word_node = word_node[~ended]
            node = np.concatenate([node, np.arange(len(level))])
            state = np.concatenate([state, np.zeros(len(level), np.int64)])
            score = np.concatenate([score, best_score])
            count = np.concatenate([count, best_count])
        return final_counts, final_scores
