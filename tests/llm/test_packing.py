"""Tests for sequence packing under token, segment and loss-token limits."""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import queries
from closebook.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from closebook.llm.tokenizing import ID_TYPE
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import get_physical_plan
from tests.support.tables import make_df


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def get_token_ids(pieces):
    return np.frombuffer(
        b"".join(piece.token_ids for piece in pieces), ID_TYPE
    ).tolist()


def assert_contiguous(pieces, offset_column):
    ends = [piece[offset_column] + piece.length for piece in pieces]
    assert [piece[offset_column] for piece in pieces] == [0, *ends[:-1]]


def assert_within_limits(limits, pieces):
    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        assert_contiguous(sequence, "offset")
        assert (
            np.sum([(p.length, 1, p.loss_tokens) for p in sequence], axis=0) <= limits
        ).all()


def place_by_dot_product(demands, capacity):
    """Pack items without splitting them and return the item indices in each bin."""
    pieces = (
        Piece(i, 0, n, loss, n, None, None) for i, (n, _, loss) in enumerate(demands)
    )
    bins = defaultdict(list)
    for piece, sequence, _ in place_pieces(pieces, SequenceLimits(*capacity)):
        bins[sequence].append(piece.doc_id)
    return list(bins.values())


def reference_dot_product_packing(demands, capacity):
    """Run a naive dot-product bin packer and return the demand vectors in each bin."""
    weights = [
        Fraction(sum(column), size) for column, size in zip(zip(*demands), capacity)
    ]
    pending, bins, residual = sorted(demands), [], (0, 0, 0)

    def score(demand):
        return sum(
            w * d * r / size**2
            for w, d, r, size in zip(weights, demand, residual, capacity)
        )

    while pending:
        if candidates := [
            demand for demand in pending if all(np.less_equal(demand, residual))
        ]:
            pending.remove(best := max(candidates, key=score))
            bins[-1].append(best)
            residual = [available - used for available, used in zip(residual, best)]
        else:
            bins.append([])
            residual = capacity
    return bins


@pytest.mark.parametrize("seed", range(5))
def test_bins_match_reference_dot_product_packing(seed):
    rng = np.random.default_rng(seed)
    demands = [
        (size, 1, int(rng.integers(size))) for size in rng.integers(1, 600, 80).tolist()
    ]
    bins = place_by_dot_product(demands, (1009, 5, 601))
    expected = reference_dot_product_packing(demands, (1009, 5, 601))
    assert [[demands[item] for item in items] for items in bins] == expected


@pytest.mark.parametrize("n_tokens", [10, 700, 1_100])
def test_equal_length_texts_need_little_padding(spark, tokenizer_path, n_tokens):
    ids = spark.range(0, 250_000 // n_tokens, 1, 16)
    docs = ids.selectExpr("id AS doc_id", f"repeat(' a', {n_tokens}) AS text")
    pieces = pack_documents(docs, tokenizer_path, 1, queries.SEQUENCE_LIMITS)
    assert (
        pieces.selectExpr("sum(length) / count(DISTINCT sequence_id)").first()[0]
        > 0.98 * 2048
    )


@pytest.mark.parametrize("long, short", [("text", "question"), ("question", "text")])
def test_leading_empty_texts_do_not_reduce_partition_count(
    spark, tokenizer_path, long, short
):
    docs = spark.range(0, 400, 1, 4).selectExpr(
        "id AS doc_id",
        f"if(id < 300, NULL, repeat(' a', 1000)) AS `{long}`",
        f"'' AS `{short}`",
    )
    pieces = pack_documents(
        docs, tokenizer_path, 1, SequenceLimits(64, 64, 64), prompt_column="question"
    )
    assert pieces.selectExpr("spark_partition_id()").distinct().count() == 4


@pytest.mark.parametrize("keep_whole", [True, False])
def test_every_token_appears_in_exactly_one_piece(
    spark, tokenizer_path, encode, keep_whole
):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(n, 3 * n) for n in range(60)]
        + [generate_text(99, 40_000)]
    )
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=256)
    docs = documents(spark, enumerate(texts))
    packed = pack_documents(
        docs, tokenizer_path, 1, limits, pool_size=50, keep_whole=keep_whole
    )
    assert "Exchange" not in get_physical_plan(packed)
    pieces = packed.collect()
    assert_within_limits(limits, pieces)
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        doc_pieces, expected = by_document[doc_id], encode(text) + [1]
        assert_contiguous(doc_pieces, "start")
        assert get_token_ids(doc_pieces) == expected and {
            p.doc_tokens for p in doc_pieces
        } == {len(expected)}
        assert (
            1 <= len(doc_pieces) / -(-len(expected) // 256) <= (1 if keep_whole else 2)
        )


def test_excludes_prompts_from_loss_and_respects_limits(spark, tokenizer_path, encode):
    # Synthetic question-answer pairs.
    rows = [
        (n, generate_text(n, n * 7 % 50) or None, generate_text(-n, n * 3 % 25))
        for n in range(80)
    ]
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    examples = make_df(spark, "doc_id bigint, question string, text string", rows)
    packed = pack_documents(
        examples, tokenizer_path, 1, limits, prompt_column="question"
    )
    pieces = packed.collect()
    assert_within_limits(limits, pieces)
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, question, answer in rows:
        group = by_document[doc_id]
        assert get_token_ids(group) == encode(question) + encode(answer) + [1]
        loss_token_ids = [
            n for p in group for n in get_token_ids([p])[p.length - p.loss_tokens :]
        ]
        assert loss_token_ids == encode(answer) + [1]

    sequences = group_pieces(pieces, "sequence_id", "offset")
    for row in assemble_sequences(packed, 64, pad_id=9).collect():
        group = sequences.pop(row.sequence_id)
        assert get_token_ids([row]) == (get_token_ids(group) + [9] * 64)[:64]
        assert row.segments == [
            (p.offset, p.length, p.loss_tokens, p.doc_id) for p in group
        ]
    assert not sequences


def test_complementary_items_share_a_bin():
    demands = np.array([(5, 1, 5), (5, 1, 5), (5, 1, 1), (5, 1, 1)])
    assert list(place_by_dot_product(demands, np.array([10, 4, 6]))) == [[0, 2], [1, 3]]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), st.just(1), st.integers(0, 9)), min_size=1)
)
def test_bin_closes_only_when_no_pending_item_fits(items):
    demands = np.array(items)
    capacity = np.array([20, 4, 9])
    pending = set(range(len(items)))
    for bin_items in place_by_dot_product(demands, capacity):
        assert bin_items and pending >= set(bin_items)
        pending -= set(bin_items)
        residual = capacity - demands[bin_items].sum(axis=0)
        assert (residual >= 0).all() and not any(
            (demands[n] <= residual).all() for n in pending
        )
    assert not pending


def test_packs_duplicate_rows_and_handles_empty_input(spark, tokenizer_path):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "a")])
    assert [
        row.length for row in pack_documents(docs, tokenizer_path, 1).collect()
    ] == [2, 2, 2]
    assert pack_documents(documents(spark, []), tokenizer_path, 1).collect() == []


def test_sample_padding_is_under_one_percent(spark, sample_dir, vocabularies):
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert sum(p.length for p in pieces) > 0.99 * 2048 * len(
        {p.sequence_id for p in pieces}
    )
