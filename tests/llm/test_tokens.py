"""Test token IDs and counts against the tokenizer libraries and a reference Viterbi search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from closebook.llm import queries, tokenizing
from closebook.llm.token_counts import (
    FALLBACK_PENALTY,
    PieceTrie,
    count_tokens,
    read_piece_scores,
)
from closebook.llm.tokenizing import create_encoder, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

FRAGMENTS = [*"  \n\n\t\r.,!'<1aé中😀\0\x1c\x85\xa0 　", "the", "'s", "<|endoftext|>"]
FRAGMENTS += [*"AÀàíß×İΣ\u0301?", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, vocabularies):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(request.param, vocabularies))
    return create_encoder(tokenizer.to_str()), tokenizer


@pytest.fixture(scope="module")
def piece_scores(vocabularies):
    return read_piece_scores(
        get_vocabulary_path(queries.PIECE_VOCABULARY, vocabularies)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5_000)
    encoder, tokenizer = encoders
    for text in (generate_text(seed % 4, 100) for seed in range(12)):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-4, -1).map(float)
    ),
    st.lists(st.text("abcd", min_size=1, max_size=12), min_size=1, unique=True),
)
def test_prefix_sharing_preserves_optimal_segmentation_per_word(scores, words):
    pieces = (
        dict.fromkeys("abcd", min(scores.values(), default=0) - FALLBACK_PENALTY)
        | scores
    )
    expected = []
    for word in words:
        best = [(0, 0.0)]
        for end in range(1, len(word) + 1):
            candidates = [
                (count + 1, score + pieces.get(word[start:end], -math.inf))
                for start, (count, score) in enumerate(best)
            ]
            best.append(max(candidates, key=lambda candidate: candidate[1]))
        expected.append(best[-1])
    trie = PieceTrie(scores)
    assert list(zip(*trie.segment(pa.array(words)))) == expected
    assert [trie._segment_alone(word.encode()) for word in words] == expected


def test_token_counts_match_unigram_tokenizer(spark, piece_scores):
    fallback = [("<unk>", 0.0), *((f"<0x{byte:02X}>", -30.0) for byte in range(256))]
    unigram = Tokenizer(models.Unigram([*fallback, *piece_scores.items()], 0, True))
    texts = [
        *EDGE_CASE_TEXTS,
        "The  quick▁brown fox.\n",
        "a" * 3_000,
        generate_text(1, 50_000),
        "𓀀",
    ]
    texts += [
        "-" * 1_000_000,
        "".join(np.random.default_rng(0).choice([*"acgt"], 1_000_000)),
    ]
    expected = {
        n: len(unigram.encode(f" {text}".replace(" ", "▁")).ids) if text else 0
        for n, text in enumerate(texts)
    }
    counts = count_tokens(documents(spark, enumerate(texts)), piece_scores)
    assert collect_by_id(counts, "n_tokens") == expected


def test_count_tokens_preserves_rows_and_breaks_ties_by_longer_last_piece(spark):
    scores = {"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0}
    counts = count_tokens(
        documents(spark, [(1, "ab"), (1, "ab"), (None, "ab")]), scores
    )
    assert [tuple(row) for row in counts.collect()] == [
        (1, 2, -3),
        (1, 2, -3),
        (None, 2, -3),
    ]
    assert count_tokens(documents(spark, [(1, None)]), scores).collect() == [(1, 0, 0)]
    assert count_tokens(documents(spark, []), scores).collect() == []


def test_token_counts_from_bpe_vocabulary_approximate_bpe_encoding(
    spark, sample_dir, vocabularies
):
    texts = [row.text for row in queries.read_table(spark, sample_dir).collect()]
    model = SentencePieceProcessor(
        model_file=get_vocabulary_path(queries.PIECE_VOCABULARY)
    )
    total = sum(
        collect_by_id(queries.token_counts(spark, sample_dir), "n_tokens").values()
    )
    assert total == pytest.approx(sum(map(len, model.encode(texts))), rel=0.03)
