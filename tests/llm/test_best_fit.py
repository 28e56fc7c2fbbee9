"""Test best-fit packing against a reference implementation and the tokenizers library."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from closebook.llm import best_fit, queries
from closebook.llm.best_fit import pack_best_fit
from closebook.llm.tokenizing import ID_TYPE, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def word_tokenizer(vocabularies):
    return get_vocabulary_path(queries.WORD_TOKENIZER, vocabularies)


def reference_best_fit(sizes, capacity):
    loads, assignments = [], {}
    for item in sorted(range(len(sizes)), key=lambda n: -sizes[n]):
        candidate_bins = [
            n for n, load in enumerate(loads) if load + sizes[item] <= capacity
        ]
        best_bin = max(candidate_bins, key=loads.__getitem__, default=len(loads))
        loads += [0] * (best_bin == len(loads))
        assignments[item] = best_bin, loads[best_bin]
        loads[best_bin] += sizes[item]
    return [assignments[item] for item in sorted(assignments)], loads


def get_sequence_loads(chunks):
    """Return sorted per-sequence token counts, asserting that chunks are contiguous."""
    loads = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == loads[chunk.sequence_id]
        loads[chunk.sequence_id] += chunk.length
    return sorted(loads.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_best_fit_matches_reference(sizes):
    bins, offsets, loads = best_fit.best_fit(np.array(sizes), 20)
    assert (list(zip(bins, offsets)), loads.tolist()) == reference_best_fit(sizes, 20)


def test_splits_only_long_texts_and_preserves_all_tokens(
    spark, word_tokenizer, as_if_huge, monkeypatch, settings
):
    monkeypatch.setattr(best_fit, "POOL_BYTES", 1)
    monkeypatch.setattr(best_fit, "MAX_GROUP_BINS", 9)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = [*EDGE_CASE_TEXTS, "a " * 127, "a " * 128, generate_text(0, 40_000)]
    texts += [generate_text(n, n) for n in range(50)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "No id.")]
    chunks = pack_best_fit(
        documents(spark, rows), word_tokenizer, 1, capacity=128
    ).collect()

    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], ID_TYPE
        )
        token_chunks = [ids[start : start + 128] for start in range(0, len(ids), 128)]
        expected += [
            (doc_id, n, 128 * n, len(tokens), tokens.tobytes())
            for n, tokens in enumerate(token_chunks)
        ]
    assert sorted((chunk[:5] for chunk in chunks), key=repr) == sorted(
        expected, key=repr
    )
    assert max(get_sequence_loads(chunks)) == 128


def test_merges_underfull_bins_at_every_tree_level(spark, word_tokenizer):
    one_per_partition = spark.range(0, 9, 1, 9).selectExpr(
        "id AS doc_id", "'a' AS text"
    )
    chunks = pack_best_fit(
        one_per_partition, word_tokenizer, 1, capacity=18, fan_in=3
    ).collect()
    assert get_sequence_loads(chunks) == [18]


def test_empty_input_returns_no_sequences(spark, word_tokenizer):
    assert pack_best_fit(documents(spark, []), word_tokenizer, 1).collect() == []


def test_sequence_count_is_near_optimal_on_sample_data(spark, sample_dir, vocabularies):
    loads = get_sequence_loads(queries.best_fit_sequences(spark, sample_dir).collect())
    assert max(loads) == 4096 and len(loads) <= 1.005 * sum(loads) / 4096 + 1
