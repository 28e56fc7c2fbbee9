"""Test phrase counts and collocation scores against reference counts and hand-computed values."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from closebook.llm import collocations, phrases, queries, queries_sql
from closebook.llm.collocations import mine_collocations
from closebook.llm.phrases import count_phrases
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, run_sql
from tests.support.compare import assert_same_rows


def make_multilingual_documents(spark, rows):
    """Build a documents DataFrame from ``(lang, text)`` pairs."""
    docs = documents(spark, [(1, text, lang) for lang, text in rows])
    return docs.withColumns({"lang": col("source"), "phrase": lit(0), "n": lit("n")})


def reference_counts(rows):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowercased = (text or "").encode().lower().decode()
        for segment in re.split(r"[.,;:!?\n-\r]", lowercased):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for n in range(min(4, len(words) - start) + 1):
                    counts[lang, " ".join(words[start : start + n]), n] += 1
    return counts


@pytest.mark.parametrize("low_bits", [0xFFFFFFFF, 0x3], ids=["as_shipped", "colliding"])
def test_counts_across_blocks_match_reference(spark, monkeypatch, settings, low_bits):
    monkeypatch.setattr(phrases, "_LOW_BITS", low_bits)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(0)
    fragments = ["a ", "A\t", "b ", "É ", "é ", "c", "\x1c", ". ", "\x0b", "?"]
    texts = [
        *EDGE_CASE_TEXTS,
        "ho " * 50_000,
        *("".join(rng.choices(fragments, k=90)) for _ in range(60)),
    ]
    rows = [(rng.choice(["en", "", "und", None]), text) for text in texts + texts[-9:]]
    actual = count_phrases(
        make_multilingual_documents(spark, rows), min_count=4
    ).collect()
    expected = [
        (*key, n) for key, n in reference_counts(rows).items() if n >= 4 or not key[2]
    ]
    assert sorted(actual) == sorted(expected)


def test_uses_minimum_split_score_and_drops_subsumed_phrases(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(collocations, "_HEATS_PER_FINAL", 2)
    english = "New York City. " * 4 + "new york, " + "new! " * 5 + "city; " * 6
    rows = [
        ("en", english),
        (None, "c d. " * 3 + "a b. " * 3 + "e f. " * 4 + "g h. " * 2),
    ]
    actual = mine_collocations(
        make_multilingual_documents(spark, rows), min_count=3, top=2
    ).collect()
    assert sorted(actual) == [
        ("en", 1, "new york city", 4, 5, 10, 25, 2_000_000 * 4 // 15),
        ("und", 1, "e f", 4, 4, 4, 24, 1_000_000),
        ("und", 2, "a b", 3, 3, 3, 24, 1_000_000),
    ]


def test_empty_input_returns_no_collocations(spark):
    assert mine_collocations(make_multilingual_documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.TOP_COLLOCATIONS_SQL)
    assert len(expected) > 100
    assert_same_rows(queries.phrase_collocations(spark, sample_dir), expected)
