"""Score toxicity using a learned lexicon, fuzzy matching and the context of each match.

A match is *quoted* if it is inside quotation marks or follows a reporting word, *addressed* if
a second-person word is nearby, and *plain* otherwise. Logistic regression combines the total
evidence in the three categories into a score.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, pmod, xxhash64

from closebook.llm.batches import (
    Words,
    byte_lookup_table,
    find_words,
    flat_bytes,
    parent_indices,
    slice_text_batches,
    to_list,
)
from closebook.llm.documents import select_id_and_text, sample_labelled_documents
from closebook.llm.fuzzy import MAX_EDITS, find_nearest_terms
from closebook.sources.scratch import materialize

# Cue words for reported speech and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = """
    said says called calls wrote writes quoted quotes word words term slur insult
    sagte nannte schrieb wort begriff dit traité écrit mot terme dijo llamó escribió palabra
""".split()
ADDRESSING_WORDS = """
    you your yours yourself dich dir dein deine euch tu toi vous tú eres usted ustedes
""".split()
CONTEXT_WORDS = 8
CUE_WORDS = 4

# Initial coefficients, used as is when there are no labels. In order: the intercept, the logs of
# the plain, addressed and quoted evidence, and the log of the length in hundreds of words.
PRIOR_COEFFICIENTS = (-3.0, 4.0, 7.0, 0.5, 0.0)
# Evidence weights before training for matches at edit distance 0, 1 and 2.
PRIOR_EVIDENCE = (1.0, 0.8, 0.5)

_MIN_PRECISION = 0.7
_MIN_SHARE_OF_STRONGEST = 0.25
_MIN_VOTES = 0.25


class ToxicityModel(NamedTuple):
    """Fitted lexicon and coefficients used by :func:`score_toxicity`."""

    terms: list[str]
    evidence: np.ndarray  # indexed by term and edit distance
    ordinary_words: frozenset[
        str
    ]  # allowlist of fuzzy matches seen in non-toxic documents
    coefficients: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = (),
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``label`` of 1 (toxic) or 0 in ``labels``.

    Uses at most ``max_examples`` documents, deduplicated by text. The lexicon contains the single
    words in ``seed_terms`` plus all terms learned from the examples. The coefficients are fitted
    on a one-third holdout set with a lexicon learned from the rest, because a lexicon overfits
    the documents it was learned from.
    """
    seeds = sorted({term.lower() for term in seed_terms})
    sample = sample_labelled_documents(docs, labels, max_examples)
    sample = sample.withColumn("aside", pmod(xxhash64("text"), lit(3)) == 0)
    schema = "doc_id bigint, label double, aside boolean, word string"
    word_counts = materialize(
        sample.mapInArrow(_distinct_words, schema)
        .groupBy("word", "aside")
        .agg(F.sum("label").alias("toxic"), count("*").alias("n"))
    )
    toxic_words = sample.where("label > 0").mapInArrow(_distinct_words, schema)

    is_train = ~col("aside")
    train_lexicon = _learn_lexicon(
        word_counts.where(is_train), toxic_words.where(is_train), seeds
    )

    def featurize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features = pa.array(
                _extract_features(batch["text"], train_lexicon).tolist()
            )
            yield batch.select(["label"]).append_column("features", features)

    holdout = sample.where("aside").mapInArrow(
        featurize_batches, "label double, features array<double>"
    )
    model = _learn_lexicon(word_counts, toxic_words, seeds)
    return model._replace(coefficients=_fit_logistic(sorted(holdout.collect())))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    ``abusive_evidence`` and ``quoted_evidence`` are the weighted match counts behind the score. A
    text with no matches, such as a null or empty one, always scores below 0.5. Duplicate rows and
    rows with a null id are scored normally. No shuffle is needed. A word equally close to two terms
    matches the earlier one. Texts are not truncated and words may be any length. Other columns
    are ignored, and empty input returns no rows.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features = _extract_features(batch["text"], model)
            plain, addressed, quoted = np.expm1(features[:, 1:4]).T
            logits = features @ model.coefficients
            scores = _sigmoid(
                np.where(plain + addressed + quoted > 0, logits, np.minimum(logits, -1))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": scores,
                    "predicted": (scores >= 0.5).astype(np.int32),
                    "abusive_evidence": plain + addressed,
                    "quoted_evidence": quoted,
                }
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches,
        "doc_id bigint, score double, predicted int, "
        "abusive_evidence double, quoted_evidence double",
    )


def _learn_lexicon(
    word_counts: DataFrame, toxic_words: DataFrame, seeds: list[str]
) -> ToxicityModel:
    """Select terms by weighted voting over toxic documents, then weight their spelling variants.

    Each document splits one vote equally among its candidates: words that occur mostly in toxic
    documents. A second pass drops those with far fewer votes than the document's top candidate.
    This removes the many spurious candidates from long or near-duplicate documents.
    """
    vocabulary = word_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    candidates = vocabulary.where(
        col("toxic") >= greatest(col("n") * _MIN_PRECISION, lit(2))
    )
    doc_candidates = toxic_words.join(candidates, "word").selectExpr(
        "*", "toxic / (n + 1) AS precision"
    )
    doc_candidates = materialize(doc_candidates)
    doc_window = Window.partitionBy("doc_id")

    def aggregate_votes(doc_words: DataFrame) -> DataFrame:
        doc_votes = doc_words.withColumn(
            "votes", col("label") / count("*").over(doc_window)
        )
        return doc_votes.groupBy("word", "precision").agg(
            F.round(F.sum("votes"), 9).alias("votes")
        )

    scored_candidates = doc_candidates.join(
        aggregate_votes(doc_candidates), ["word", "precision"]
    )
    scored_candidates = scored_candidates.withColumn(
        "share", col("votes") / F.max("votes").over(doc_window)
    )
    selected_terms = (
        aggregate_votes(
            scored_candidates.where(col("share") >= _MIN_SHARE_OF_STRONGEST)
        )
        .where((col("votes") >= _MIN_VOTES) & ~col("word").isin(seeds))
        .orderBy(desc("votes"), "word")
        .collect()
    )
    terms = seeds + [row.word for row in selected_terms]
    term_weights = [1.0] * len(seeds) + [
        row.precision * min(row.votes, 1.0) for row in selected_terms
    ]

    def find_variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_indices, edits = find_nearest_terms(to_list(batch["word"]), terms)
            matched = pa.record_batch(
                [*batch, term_indices, edits], [*batch.column_names, "term", "edits"]
            )
            yield matched.filter((term_indices >= 0) & (edits > 0))

    schema = "word string, toxic double, n bigint, term bigint, edits bigint"
    variants = materialize(vocabulary.mapInArrow(find_variants, schema))
    benign_variants = variants.where(col("toxic") < col("n") * _MIN_PRECISION)
    benign_variants = benign_variants.select("word").collect()

    # Use the variants seen exactly once to estimate the toxicity of unseen variants.
    evidence = np.tile(PRIOR_EVIDENCE[: MAX_EDITS + 1], (len(terms), 1))
    singleton_counts = (
        variants.where("n = 1").groupBy("term", "edits").agg(F.sum("toxic"), count("*"))
    )
    for term_index, edits, n_toxic, n in singleton_counts.collect():
        evidence[term_index, edits] *= ((n_toxic + 1) / (n + 1)) ** 2
    allowlist = frozenset(row.word for row in benign_variants)
    evidence *= np.array(term_weights)[:, None]
    return ToxicityModel(terms, evidence, allowlist, np.array(PRIOR_COEFFICIENTS))


def _fit_logistic(examples: list[tuple[float, list[float]]]) -> np.ndarray:
    """Return the MAP coefficients under a unit normal prior centred on ``PRIOR_COEFFICIENTS``."""
    prior = np.array(PRIOR_COEFFICIENTS)
    labels = np.array([label for label, _ in examples])
    features = np.array([row for _, row in examples]).reshape(-1, len(prior))
    # Use an upper bound on the Hessian of the loss so that updates cannot overshoot.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    coefficients = prior.copy()
    for _ in range(2_000):
        errors = _sigmoid(features @ coefficients) - labels
        coefficients -= inv_hessian_bound @ (errors @ features + coefficients - prior)
    return coefficients


def _extract_features(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return one feature row per text, with columns in the order of ``PRIOR_COEFFICIENTS``."""
    words, quotes = _find_words_and_quotes(texts)
    vocabulary = to_list(words.vocabulary.cast(pa.large_string()))
    term_indices, edits = find_nearest_terms(vocabulary, model.terms)
    weights = np.zeros(len(vocabulary))
    matched_codes = [
        i
        for i in np.flatnonzero(term_indices >= 0)
        if vocabulary[i] not in model.ordinary_words
    ]
    weights[matched_codes] = model.evidence[
        term_indices[matched_codes], edits[matched_codes]
    ]

    match_positions = np.flatnonzero((weights > 0)[words.codes])
    text_indices = words.bounds.searchsorted(match_positions, side="right") - 1

    def any_in_window(positions: np.ndarray, before: int, after: int) -> np.ndarray:
        start = np.maximum(match_positions - before, words.bounds[text_indices])
        end = np.minimum(match_positions + after + 1, words.bounds[text_indices + 1])
        return positions.searchsorted(start) < positions.searchsorted(end)

    def find_cue_positions(cues: list[str]) -> np.ndarray:
        is_cue = pc.is_in(words.vocabulary, pa.array(cues, pa.large_binary()))
        return np.flatnonzero(is_cue.to_numpy(zero_copy_only=False)[words.codes])

    quote_starts, quote_ends = quotes
    last_quote_start = np.append(-1, quote_starts)[
        quote_starts.searchsorted(match_positions, side="right")
    ]
    is_quote_open = quote_ends.searchsorted(
        last_quote_start
    ) == quote_ends.searchsorted(match_positions)
    in_quotes = (
        is_quote_open
        & any_in_window(quote_starts, CONTEXT_WORDS, 0)
        & any_in_window(quote_ends, 0, CONTEXT_WORDS)
    )
    is_addressed = (
        any_in_window(find_cue_positions(ADDRESSING_WORDS), CUE_WORDS, CUE_WORDS)
        & ~in_quotes
    )
    is_quoted = (
        in_quotes
        | any_in_window(find_cue_positions(REPORTING_WORDS), CUE_WORDS, 0)
        & ~is_addressed
    )
    evidence_sums = [
        np.bincount(
            text_indices, weights[words.codes[match_positions]] * mask, len(texts)
        )
        for mask in (~is_quoted & ~is_addressed, is_addressed, is_quoted)
    ]
    log_length = np.log((np.diff(words.bounds) + 100) / 100)
    return np.column_stack([np.ones(len(texts)), *np.log1p(evidence_sums), log_length])


def _find_words_and_quotes(
    texts: pa.Array,
) -> tuple[Words, tuple[np.ndarray, np.ndarray]]:
    """Return the lowercased words and the indices of the words that start and end quotations."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"« ?| ?»|[“”„]", '"')
    normalized = pc.replace_substring_regex(normalized, r"[^\x00-\x7F\pL\pM\pN]", " ")
    data, bounds = flat_bytes(pc.utf8_replace_slice(normalized, 0, 0, " "))
    alphanumerics = (string.ascii_lowercase + string.digits).encode()
    in_word = byte_lookup_table([*alphanumerics, *range(0x80, 0x100)])[data]
    # Treat one of these symbols between two letters as an obfuscated letter.
    in_word[1:-1] |= byte_lookup_table(b"*@$!")[data[1:-1]] & in_word[:-2] & in_word[2:]
    words = find_words(data, bounds, in_word)

    quote_offsets = np.flatnonzero(data == ord('"'))
    is_opening = (
        in_word.take(quote_offsets + 1, mode="clip") & ~in_word[quote_offsets - 1]
    )
    is_closing = ~is_opening & (data[quote_offsets - 1] > 0x20)
    next_word_indices = words.starts.searchsorted(quote_offsets)
    is_closing &= (
        next_word_indices
        > words.bounds[bounds.searchsorted(quote_offsets, side="right") - 1]
    )
    return words, (next_word_indices[is_opening], next_word_indices[is_closing] - 1)


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words, _ = _find_words_and_quotes(batch["text"])
        doc_word_pairs = pc.unique(
            parent_indices(words.bounds) << 32 | words.codes
        ).to_numpy()
        word_strings = words.vocabulary.take(doc_word_pairs & 0xFFFFFFFF).cast(
            pa.string()
        )
        doc_rows = batch.select(["doc_id", "label", "aside"]).take(doc_word_pairs >> 32)
        yield doc_rows.append_column("word", word_strings)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
