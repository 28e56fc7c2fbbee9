"""Tests for fuzzy matching and context-aware toxicity scoring. All abusive text is synthetic."""

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import queries, toxicity
from closebook.llm.fuzzy import allowed_edits, find_nearest_terms
from closebook.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support.tables import make_df

LABELS_SCHEMA = "doc_id bigint, label bigint"
INSULTS = ["nitwit", "blockhead", "dummkopf", "crétin"]


@cache
def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        f"{generate_text(n, 20)} {INSULTS[n % 4]} {generate_text(-n, 20)} {INSULTS[n % 3]}"
        for n in range(40)
    ]
    toxic += [
        apply_random_edits(f"nitwit {generate_text(900, 400)} blockhead", n, 1)
        for n in range(8)
    ]
    clean = [
        f"{generate_text(100 + n, 40)} {'blockade' * (n % 9 == 0)}" for n in range(200)
    ]
    texts = [*toxic, *clean, None]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))] + [
        (0, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        documents(spark, enumerate(texts)), make_df(spark, LABELS_SCHEMA, labels)
    )


def predict_scores(spark, model, texts):
    scores = collect_by_id(
        score_toxicity(documents(spark, enumerate(texts)), model), "predicted"
    )
    return [scores[n] for n in range(len(texts))]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abé中", min_size=1, max_size=14)),
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=12),
)
def test_find_nearest_terms_matches_reference_edit_distance(words, terms):
    for word, term_index, distance in zip(words, *find_nearest_terms(words, terms)):
        candidates = [
            (edit_distance(word, term), n)
            for n, term in enumerate(terms)
            if edit_distance(word, term) <= allowed_edits(term)
        ]
        assert (
            (distance, term_index) == min(candidates)
            if candidates
            else term_index == -1
        )


@pytest.mark.parametrize("length", [27, 28, 29, 30, 31, 32, 33, 56, 57, 58, 100])
def test_find_nearest_terms_supports_any_term_length(length):
    rng = random.Random(length)
    term = "".join(rng.choices("abé", k=length))
    words = [term[:-3], term[:-2], term[2:], term + "ab", term + "aba"]
    for _ in range(12):
        word = term
        for _ in range(rng.randint(0, 4)):
            position = rng.randrange(len(word))
            word = (
                word[:position]
                + rng.choice(["", "a", "中"])
                + word[position + rng.randint(0, 1) :]
            )
        words.append(word)
    _, distances = find_nearest_terms(words, [term])
    assert distances.tolist() == [min(edit_distance(word, term), 3) for word in words]


def test_long_terms_are_learned_and_matched_when_misspelled(spark):
    insults = [generate_text(n, n).replace(" ", "")[:n] for n in (29, 100, 3_000)]
    texts = [f"{prefix} {insult}" for insult in insults for prefix in "!?#"]
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(len(texts))])
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels)
    assert sorted(model.terms) == sorted(insults)
    misspelled = [
        f"you {insult[1:-2]}{suffix}"
        for insult in insults
        for suffix in (insult[-1], "")
    ]
    assert predict_scores(spark, model, misspelled) == [1, 0] * 3


def reference_evidence(tokens):
    """Return the (abusive, quoted) match counts for tokens that may include quotation marks."""
    words = [token.strip('"') for token in tokens]
    counts = [0, 0]
    quote_starts = [n for n, token in enumerate(tokens) if token.startswith('"')]
    quote_ends = [n for n, token in enumerate(tokens) if token.endswith('"')]
    for position in (n for n, word in enumerate(words) if word == "nitwit"):
        start = max((n for n in quote_starts if n <= position), default=-99)
        end = min((n for n in quote_ends if n >= start), default=999)
        is_quoted = position - 8 <= start and position <= end <= position + 8
        before = words[max(position - 4, 0) : position]
        after = words[position : position + 5]
        counts[is_quoted or "said" in before and "you" not in before + after] += 1
    return tuple(counts)


def test_context_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    prior = np.array(toxicity.PRIOR_COEFFICIENTS)
    words = ["nitwit", "you", "said", *["so"] * 7]
    templates = ['"%s', '%s"', '"%s"', *["%s"] * 20]
    texts = [
        [rng.choice(templates) % rng.choice(words) for _ in range(n % 40)]
        for n in range(400)
    ]
    model = toxicity.ToxicityModel(["nitwit"], np.ones((1, 3)), frozenset(), prior)
    scores = score_toxicity(documents(spark, enumerate(map(" ".join, texts))), model)
    actual = collect_by_id(scores, "abusive_evidence", "quoted_evidence")
    assert actual == {
        n: pytest.approx(reference_evidence(tokens)) for n, tokens in enumerate(texts)
    }


def test_near_duplicate_toxic_texts_add_no_terms(model):
    assert sorted(model.terms) == sorted(INSULTS)


def test_large_lexicon_retains_all_terms(spark):
    letters = np.random.default_rng(0).choice(list("bcdfghjklmnpqrstvwxz"), (1_200, 10))
    insults = ["".join(row) for row in letters]
    texts = [f"{prefix} {insult}" for insult in insults for prefix in ("!", "?")]
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(len(texts))])
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels)
    assert sum(
        predict_scores(spark, model, [f"you {insult}" for insult in insults])
    ) == len(insults)
    assert sorted(model.terms) == sorted(insults)


def test_flags_misspellings_but_not_similar_benign_words(spark, model):
    texts = [
        "such a n1twit and a BLOKHEAD",
        "nit*it, cretin!",
        "blockade, blockade, blockade",
    ]
    assert predict_scores(spark, model, texts) == [1, 1, 0]


def test_distinguishes_quotation_from_abuse(spark, model):
    abusive_texts = [
        "You nitwit.",
        "What a nitwit, what a blockhead.",
        '"Fine" nitwit blockhead "fine"',
    ]
    quoted_texts = [
        'The post read "you nitwit, you blockhead!" and was removed.',
        "Im Brief stand „Dummkopf, Dummkopf“ und « crétin ».",
        "The words nitwit and blockhead are rude.",
    ]
    split_quote_texts = ['an open "quote said', 'nitwit blockhead" here']
    assert predict_scores(
        spark, model, abusive_texts + quoted_texts + split_quote_texts
    ) == [1] * 3 + [0] * 4 + [1]


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = generate_text(5, 200_000)
    texts = [*EDGE_CASE_TEXTS, "x" * 100_000, long_text, long_text + " you nitwit" * 5]
    assert predict_scores(spark, model, texts) == [0] * (len(texts) - 1) + [1]
    duplicates = documents(spark, [(1, "you nitwit")] * 2 + [(None, "you nitwit")])
    assert [row.predicted for row in score_toxicity(duplicates, model).collect()] == [
        1,
        1,
        1,
    ]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("seeds, expected", [([], [0, 0]), (["Nitwit"], [1, 0])])
def test_model_without_labels_uses_only_seed_terms(spark, seeds, expected):
    model = fit_toxicity_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, []), seeds
    )
    assert predict_scores(spark, model, ["you nittwit", None]) == expected


def test_predicts_held_out_labels(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).where("held_out")
    rows = scores.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
