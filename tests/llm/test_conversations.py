"""Tests for conversation packing. The hand-written turns are synthetic."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from closebook.llm import queries
from closebook.llm.conversations import conversations_to_examples
from closebook.llm.packing import SequenceLimits, assemble_sequences, pack_examples
from closebook.llm.tokenizing import ID_TYPE
from tests.support.tables import make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_loss_mask_covers_only_assistant_tokens(spark, tokenizer_path, encode):
    rows = [
        (1, 1, "assistant", "Four."),
        (1, 0, "user", "Two and two?"),
        (1, None, None, "Hi"),
    ]
    rows += [
        (1, 2, "user", "Thanks"),
        (1, 2, "assistant", None),
        rows[0],
        (None, 0, "user", "?"),
    ]
    examples = conversations_to_examples(
        make_df(spark, TURNS_SCHEMA, rows).withColumn("parts", lit(0))
    )
    pieces = pack_examples(examples, tokenizer_path, 1, SequenceLimits())
    (sequence,) = assemble_sequences(pieces, 40, pad_id=9).collect()

    prompt_ids = encode("\n: Hi\nuser: Two and two?\nassistant:")
    spans = [
        prompt_ids,
        encode(" Four.") + [1],
        encode("\nassistant:"),
        encode(" ") + [1],
    ]
    spans.append(encode("\nuser: Thanks") + [9] * 40)
    assert np.frombuffer(sequence.token_ids, ID_TYPE).tolist() == sum(spans, [])[:40]
    assert (
        list(sequence.loss_mask)
        == [n % 2 for n, span in enumerate(spans) for _ in span][:40]
    )


def test_long_conversation_is_split_into_examples_of_consecutive_turns(spark):
    rows = [(1, n, "user", str(n)) for n in range(12)] + [(2, 0, "user", "99")]
    examples = conversations_to_examples(
        make_df(spark, TURNS_SCHEMA, rows), max_turns=5
    ).collect()
    actual = sorted(
        (row.doc_id, [int(part.text) for part in row.parts[1::2]]) for row in examples
    )
    assert actual == [
        (1, [0, 1, 2, 3, 4]),
        (1, [5, 6, 7, 8, 9]),
        (1, [10, 11]),
        (2, [99]),
    ]
    assert conversations_to_examples(make_df(spark, TURNS_SCHEMA, [])).collect() == []


def test_each_limit_caps_conversations_per_sequence(spark, tokenizer_path):
    for prompt_len, response_len, per_sequence in [(1, 1, 8), (600, 1, 3), (1, 400, 4)]:
        turns = [
            (0, "user", "a" + " a" * prompt_len),
            (1, "assistant", "a" + " a" * response_len),
        ]
        examples = conversations_to_examples(
            make_df(spark, TURNS_SCHEMA, [(n, *t) for n in range(24) for t in turns])
        )
        limits = SequenceLimits(tokens=2200, segments=8, loss_tokens=1792)
        pieces = pack_examples(
            examples.coalesce(1), tokenizer_path, 1, limits
        ).collect()
        assert set(Counter(piece.sequence_id for piece in pieces).values()) == {
            per_sequence
        }


def test_sample_respects_limits_and_splits_only_oversized_conversations(
    spark, sample_dir, vocabularies
):
    pieces = queries.packed_conversations(spark, sample_dir).toPandas()
    sequence_totals = (
        pieces.assign(n=1).groupby("sequence_id")[["length", "n", "loss_tokens"]].sum()
    )
    assert (sequence_totals.max() <= queries.CONVERSATION_LIMITS).all()
    conv_totals = (
        pieces.assign(n=1).groupby("conv_id")[["length", "n", "loss_tokens"]].sum()
    )
    assert (
        conv_totals.n[(conv_totals <= queries.CONVERSATION_LIMITS).all(axis=1)] == 1
    ).all()
    turns = queries.read_table(spark, sample_dir, "conversations")
    assert len(conv_totals) == turns.select("conv_id").distinct().count()
