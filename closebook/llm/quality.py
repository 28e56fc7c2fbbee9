"""Score document quality with a k-nearest-neighbours classifier in a latent semantic space.

A document's features are its words, word shapes, word shape bigrams, and the distances between
repeated words. They are hashed into a fixed number of columns and weighted by TF-IDF. A truncated
singular value decomposition (SVD) of the labelled documents defines the latent space.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from closebook.llm.batches import (
    to_binary_array,
    find_words,
    flat_bytes,
    hash_values,
    parent_indices,
    splitmix64,
    slice_text_batches,
)
from closebook.llm.documents import sample_labelled_documents, sanitize_text

N_TERMS = 1024
ACCEPT_THRESHOLD = 0.5

_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """Labelled examples as unit vectors, and the projection from term weights to their latent space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    n_components: int = 64,
    n_neighbours: int = 9,
) -> QualityModel:
    """Fit the model on the documents that have a ``label`` of 1 (good) or 0 in ``labels``.

    At most ``max_examples`` are used, which bounds the model size and the data collected to the
    driver. Texts are deduplicated, and texts with no words are dropped.
    """

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            terms = _term_weights(batch["text"]).astype(np.float32)
            packed = to_binary_array(
                terms.ravel(), np.arange(len(batch) + 1) * N_TERMS
            ).cast(pa.binary())
            examples = batch.select(["doc_id", "label"]).append_column("terms", packed)
            yield examples.filter(terms.any(axis=1))

    sample = sample_labelled_documents(docs, labels, max_examples)
    sample = sample.mapInArrow(
        featurize, "doc_id bigint, label double, terms binary"
    ).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("terms", "ascending")])
    terms = (
        flat_bytes(sample["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, N_TERMS)
    )

    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    blocks = np.array_split(terms, 1 + len(terms) // 1000)
    gram = sum((tfidf := _l2_normalize(block * idf)).T @ tfidf for block in blocks)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = (
        idf[:, None] * eigenvectors[:, eigenvalues > _TIE_TOLERANCE][:, -n_components:]
    )
    examples = np.concatenate([_l2_normalize(block @ projection) for block in blocks])
    return QualityModel(projection, examples, sample["label"].to_numpy(), n_neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if score >= 0.5).

    The score is the mean label of the nearest examples, weighted by cosine similarity. Every
    document is compared with every example, and all ties for the k-th neighbour are included.

    A null text, or one with no words, scores 0. Other texts score 0.5 if no example is similar or
    the model has no examples. Duplicate rows and rows with a null id are scored as usual. Texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", _score_column(model).alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that :func:`score_quality` accepts, with all columns and without a shuffle."""
    return docs.where(_score_column(model) >= ACCEPT_THRESHOLD)


def _score_column(model: QualityModel) -> Column:
    """Build the expression that scores ``text``. Spark broadcasts the model along with the UDF."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        scores = [_knn_scores(_term_weights(batch["text"]), model) for batch in batches]
        return pa.array(np.concatenate([[], *scores]))

    return score_texts(sanitize_text())


def _knn_scores(terms: np.ndarray, model: QualityModel) -> np.ndarray:
    scores = np.where(terms.any(axis=1), ACCEPT_THRESHOLD, 0.0)
    kth = -min(model.n_neighbours, len(model.examples))
    latent = _l2_normalize(terms @ model.projection)
    for start in range(0, len(latent) if kth else 0, _BLOCK_ROWS):
        similarity = latent[start : start + _BLOCK_ROWS] @ model.examples.T
        cutoff = np.maximum(np.partition(similarity, kth)[:, kth] - _TIE_TOLERANCE, 0)
        row, neighbour = np.divmod(
            np.flatnonzero(similarity > cutoff[:, None]), len(model.labels)
        )
        weight = similarity[row, neighbour]
        total_weight = np.bincount(row, weight, len(similarity))
        positive_weight = np.bincount(
            row, weight * model.labels[neighbour], len(similarity)
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + _BLOCK_ROWS],
            where=total_weight > 0,
        )
    return scores


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the hashed term counts, one row per text."""
    data, bounds = flat_bytes(texts)
    words = find_words(data, bounds, data > 0x20)
    doc_idx = parent_indices(words.bounds)
    shapes = _hash_word_shapes(words.vocabulary)[words.codes]
    bigram_starts = np.flatnonzero(doc_idx[1:] == doc_idx[:-1])

    # Sort by word, then position, so that each word is adjacent to its previous occurrence.
    sorted_keys = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(doc_idx)))
    code = sorted_keys >> 32
    position = sorted_keys & 0xFFFFFFFF
    repeats = np.flatnonzero(
        (code[1:] == code[:-1]) & (np.diff(doc_idx[position]) == 0)
    )
    log_distance = np.frexp(np.diff(position)[repeats])[1]

    counts = np.zeros(len(texts) * N_TERMS)
    for row, hashes in (
        (doc_idx, hash_values(words.vocabulary)[words.codes]),
        (doc_idx, shapes),
        (
            doc_idx[bigram_starts],
            shapes[bigram_starts] * np.uint64(31) + shapes[bigram_starts + 1],
        ),
        (doc_idx[position[repeats]], splitmix64(np.arange(64))[log_distance]),
    ):
        column = (hashes >> np.uint64(32)).astype(np.int64) % N_TERMS
        counts += np.bincount(row * N_TERMS + column, minlength=len(counts))
    return np.sqrt(counts).reshape(-1, N_TERMS)


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last byte. Each symbol is its own class."""
    char_class = np.arange(256)
    char_class[0x80:] = ord("a")
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        char_class[list(chars.encode())] = ord(chars[0])
    data, bounds = flat_bytes(vocabulary)
    first, last = bounds[:-1], bounds[1:] - 1
    start, middle, end = (
        char_class[data[position]] for position in (first, (first + last) // 2, last)
    )
    return splitmix64(start << 16 | middle << 8 | end)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
