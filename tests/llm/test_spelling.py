"""Tests for spelling variants against a brute-force all-pairs reference, using synthetic misspellings."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from closebook.llm import spelling
from closebook.llm.acceptors import Acceptor
from closebook.llm.spelling import count_words, group_spellings
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support.tables import make_df

RESULT_COLUMNS = ("form", "root", "n", "n_near", "form_n")


def find_edit_position(left, right):
    """Return the first index where two distinct words differ if their edit distance is 1, else None."""
    shorter, longer = sorted((left, right), key=len)
    position = next(
        (n for n, pair in enumerate(zip(left, right)) if len(set(pair)) > 1),
        len(shorter),
    )
    suffix = shorter[position + (len(left) == len(right)) :]
    return position if longer[position + 1 :] == suffix else None


def reference_groups(counts):
    neighbours = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if find_edit_position(left, right) is not None:
            neighbours[left].append(right)
            neighbours[right].append(left)
    most_frequent = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    forms = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return {
        word: (
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.integers(0, 1), st.text("\0a😀", max_size=5)),
        min_size=1,
        max_size=60,
    )
)
def test_acceptor_emits_each_one_edit_pair_once_per_group(entries):
    groups, words = zip(*sorted(entries))
    longer, shorter, positions = Acceptor(
        np.array(groups), pa.array(words)
    ).one_edit_pairs()
    expected = [
        (i, j, position)
        for i, j in combinations(range(len(words)), 2)
        if groups[i] == groups[j]
        and (position := find_edit_position(words[i], words[j])) is not None
    ]
    actual = zip(np.minimum(longer, shorter), np.maximum(longer, shorter), positions)
    assert sorted(actual) == expected
    assert all(len(words[i]) >= len(words[j]) for i, j in zip(longer, shorter))


@settings(deadline=None, database=None)
@given(st.sets(st.text("ab", max_size=6), min_size=1))
def test_acceptor_has_one_state_per_distinct_suffix_set(words):
    prefixes = {word[:n] for word in words for n in range(len(word) + 1)}
    suffix_sets = {
        frozenset(w[len(p) :] for w in words if w.startswith(p)) for p in prefixes
    }
    assert (
        Acceptor(np.zeros(len(words)), pa.array(sorted(words))).n_states
        == len(suffix_sets) + 1
    )


def test_splitting_oversized_states_and_long_words_preserves_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "MAX_STATE_WORDS", 20)
    rng = random.Random(0)
    words = {"".join(rng.choices("ab中", k=rng.randint(1, 6))) for _ in range(300)}
    words |= {f"same{word}" for word in words} | {"z" * 100_000}
    long_word = "".join(rng.choices("ab", k=400))
    words |= {
        long_word,
        long_word[1:],
        long_word[:-1],
        long_word[:50] + "c" + long_word[50:],
        long_word[:199] + "c" + long_word[200:],
    }
    counts = {word: 2 ** rng.randint(1, 9) for word in sorted(words)}
    rows = [(word, n // 2) for word, n in counts.items()] * 2 + [
        (None, 1),
        ("", 1),
        ("b?", None),
    ]
    df = make_df(spark, "word string, n bigint", rows).withColumn("root", lit(0))
    assert collect_by_id(group_spellings(df), *RESULT_COLUMNS) == reference_groups(
        counts
    )


def test_words_are_runs_of_latin_letters(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLE,école-Straße4straße ąstraße",
        "x " * 200_000 + "naïve",
    ]
    counts = count_words(
        documents(spark, [(None, text) for text in texts * 2]), min_count=2
    )
    assert collect_by_id(counts, "n") == {
        "École": 2,
        "école": 2,
        "straße": 6,
        "naïve": 4,
    }


def test_empty_input_returns_no_words(spark):
    assert group_spellings(count_words(documents(spark, []))).collect() == []
