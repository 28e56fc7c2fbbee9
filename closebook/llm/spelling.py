"""Group spelling variants by mapping rare words to frequent words at edit distance 1.

Neighbouring words are the pairs accepted by composing the vocabulary's finite-state acceptor with
a single-edit transducer and with itself. No task holds the entire acceptor. Two words whose edit
falls in a given position range share the prefix and suffix around it, so that context serves as an
initial state and only the characters in the range need to be read. Initial states are partitioned
across tasks. A state with too many words or too long a range is split into narrower ranges.
"""

import math
import string
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from closebook.llm.acceptors import Acceptor
from closebook.llm.batches import (
    Words,
    byte_lookup_table,
    find_words,
    flat_bytes,
    slice_text_batches,
)
from closebook.llm.documents import get_shuffle_partitions, sanitize_text
from closebook.operators.joins import lookup, salted_join, force_shuffle_join
from closebook.sources.scratch import materialize, materialize_with_metrics

MAX_STATE_WORDS = 50_000
MAX_RANGE_LENGTH = 64

_ASCII_LETTER = byte_lookup_table(string.ascii_letters.encode())
# UTF-8 lead byte of the two-byte characters U+00C0 to U+00FF.
_LATIN_LEAD_BYTE = 0xC3


def extract_letter_runs(texts: pa.Array) -> Words:
    """Extract maximal runs of A-Z, a-z and U+00C0-U+00FF from non-null texts, lowercasing A-Z."""
    data, bounds = flat_bytes(pc.ascii_lower(texts))
    is_letter = _ASCII_LETTER[data] | (data == _LATIN_LEAD_BYTE)
    is_letter[1:] |= data[:-1] == _LATIN_LEAD_BYTE
    return find_words(data, bounds, is_letter)


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Count the words from :func:`extract_letter_runs` that meet ``min_length`` and ``min_count``.

    Returns ``word`` and ``n``. Texts are read in full, null text has no words, and duplicate rows
    are counted each time. Other columns are ignored; empty input returns no rows.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            runs = extract_letter_runs(batch["text"])
            words = runs.vocabulary.cast(pa.string())
            counts = pa.record_batch({"word": words, "n": np.bincount(runs.codes)})
            yield counts.filter(pc.greater_equal(pc.utf8_length(words), min_length))

    counts_df = docs.select(sanitize_text()).mapInArrow(
        count_partition, "word string, n bigint"
    )
    return (
        counts_df.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= min_count)
    )


def group_spellings(counts: DataFrame, min_ratio: float = 2) -> DataFrame:
    """Map each ``word`` (in any script) with count ``n`` to its canonical spelling.

    ``n_near`` counts the words that differ by one inserted, deleted or substituted code point. The
    most frequent of these, with ties broken by code point order, becomes the word's ``form`` if
    its count ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null. ``root``
    is the result of following ``form`` transitively.

    Counts of duplicate words are summed, and null, empty and zero-count words are dropped. Words
    may have any length. Other columns are ignored; empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError("A form must be more frequent than its variant.")
    totals = (
        counts.where("word != ''")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
    )
    words, metrics = materialize_with_metrics(totals, n_words=count("*"))
    neighbour_stats = (
        find_single_edit_pairs(words, metrics["n_words"])
        .selectExpr(
            "stack(2, word, -other_n, other, other, -n, word) AS (word, rarity, other)"
        )
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min(struct("rarity", "other")).alias("best"))
    )
    has_form = -col("best.rarity") >= min_ratio * col("n")
    forms = materialize(
        words.join(force_shuffle_join(neighbour_stats), "word", "left").select(
            "word",
            when(has_form, col("best.other")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(has_form, -col("best.rarity")).alias("form_n"),
        )
    )
    return forms.join(force_shuffle_join(_roots(forms)), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_single_edit_pairs(words: DataFrame, n_words: int) -> DataFrame:
    """Find the unique pairs at edit distance 1 among ``n_words`` materialized, distinct words.

    Returns ``word`` and ``n`` for one side of each pair, ``other`` and ``other_n`` for the other.
    """
    # Key each word by its length and its length - 1, so it also pairs with words one shorter.
    by_size = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    )
    pending = by_size.selectExpr("*", "0 AS low", "size AS high")
    completed = []
    while True:
        entries = _split_ranges(pending)
        oversized_states, metrics = materialize_with_metrics(
            entries.groupBy("state")
            .agg(count("*").alias("count"), F.max("width").alias("width"))
            .where(
                f"count > {MAX_STATE_WORDS} AND width > 1 OR width > {MAX_RANGE_LENGTH}"
            )
            .drop("width"),
            n_rows=count("*"),
        )
        if not metrics["n_rows"]:
            break
        completed.append(
            lookup(entries, oversized_states, ["state"], ["word"], "anti", **metrics)
        )
        # A state with only one word cannot produce a pair.
        shared_states = oversized_states.where("count > 1")
        pending = materialize(
            lookup(entries, shared_states, ["state"], ["word"], "semi", **metrics)
        )

    n_tasks = max(
        get_shuffle_partitions(words), math.ceil(4 * n_words / MAX_STATE_WORDS)
    )
    return (
        reduce(DataFrame.unionByName, completed, entries)
        .selectExpr(
            *(f"pmod(state, {n_tasks}) AS task", "context", "word", "n", "width"),
            "substr(word, low + 1, width + length(word) - size) AS letters",
            "high = size AS is_last",
        )
        .groupBy("task")
        .applyInArrow(
            _build_word_pairs, "word string, n bigint, other string, other_n bigint"
        )
    )


def _split_ranges(entries: DataFrame) -> DataFrame:
    """Split each position range ``[low, high)`` and compute the ``state`` key of each subrange."""
    n_parts = f"if(high - low > {2 * MAX_RANGE_LENGTH}, 8, 2)"
    low, high = (
        f"low + int(bigint(high - low) * (part + {n}) DIV {n_parts})" for n in (0, 1)
    )
    context = (
        "concat_ws(' ', size, low, high, left(word, low), right(word, size - high))"
    )
    return (
        entries.selectExpr("*", f"explode(sequence(0, {n_parts} - 1)) AS part")
        .selectExpr("word", "n", "size", f"{low} AS low", f"{high} AS high")
        .where("low < high")
        .selectExpr("*", "high - low AS width", f"{context} AS context")
        .withColumn("state", xxhash64("context"))
    )


def _build_word_pairs(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by([("context", "ascending"), ("letters", "ascending")])
    contexts, letters = (
        entries[name].combine_chunks() for name in ("context", "letters")
    )
    acceptor = Acceptor(contexts.dictionary_encode().indices.to_numpy(), letters)
    longer, shorter, edit_pos = acceptor.one_edit_pairs()
    # Two longer words are paired under their own size; an edit past the range belongs to the next.
    width, is_last = (
        entries[name].to_numpy()[shorter] for name in ("width", "is_last")
    )
    mask = (pc.utf8_length(letters).to_numpy()[shorter] == width) & (
        (edit_pos < width) | is_last
    )
    cols = [
        entries[name].take(rows[mask])
        for rows in (longer, shorter)
        for name in ("word", "n")
    ]
    return pa.table(cols, ["word", "n", "other", "other_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """Resolve each word with a form to its root by pointer jumping, doubling the hops per pass."""
    links = forms.where("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS is_open"
    )
    while True:
        next_hops = links.selectExpr("word AS root", "root AS further")
        updated = salted_join(
            links.where("is_open"), next_hops, ["root"], ["word"]
        ).selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS is_open"
        )
        links, metrics = materialize_with_metrics(
            updated.union(links.where("NOT is_open")), n_open=count_if("is_open")
        )
        if not metrics["n_open"]:
            return links.drop("is_open")
