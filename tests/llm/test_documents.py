"""Tests for joining per-ID flags and filter results back to documents."""

import pytest

from closebook.llm.documents import (
    filter_documents_by_id,
    drop_rejected_documents,
    join_document_flags,
)
from closebook.operators import joins
from tests.llm.corpus import collect_by_id, documents
from tests.support.effort import measure_action
from tests.support.tables import make_df

IDS = [*range(-130, 130), -(2**63), 2**63 - 1, 2**40 + 63]
MARKS = {doc_id: doc_id * 37 % 301 for doc_id in IDS if doc_id % 5}


@pytest.mark.parametrize("max_broadcast_rows", [-1, 100])
def test_joins_correct_flag_to_each_id(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    docs = documents(spark, [(doc_id, "text") for doc_id in [*IDS, None]])
    flags = make_df(spark, "doc_id bigint, mark bigint", [*MARKS.items(), (None, 1)])
    flagged = join_document_flags(docs, flags, largest=300).select("row.doc_id", "mark")
    assert collect_by_id(flagged, "mark") == {
        doc_id: MARKS.get(doc_id, 0) for doc_id in [*IDS, None]
    }


def test_filter_ignores_duplicate_ids_and_preserves_columns(spark):
    docs = documents(spark, [(63, "a"), (64, "b"), (-1, None), (None, "c")])
    filtered = filter_documents_by_id(
        docs, make_df(spark, "doc_id bigint", [(63,), (63,), (-1,), (9,)])
    )
    assert filtered.columns == docs.columns
    assert collect_by_id(filtered, "text") == {63: "a", -1: None}
    assert (
        filter_documents_by_id(docs, make_df(spark, "doc_id bigint", [])).collect()
        == []
    )


@pytest.mark.parametrize("n_documents, rows_shuffled", [(640, 0), (641, 641 + 11)])
def test_avoids_shuffle_when_bitmasks_fit_broadcast_limit(
    spark, monkeypatch, n_documents, rows_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    docs = documents(spark, [(n, "text") for n in range(n_documents)])
    filtered = drop_rejected_documents(
        docs, docs.selectExpr("doc_id", "doc_id % 2 = 1 AS kept")
    )
    assert measure_action(spark, filtered.collect).rows_shuffled == rows_shuffled
    assert sorted(collect_by_id(filtered, "text")) == list(range(1, n_documents, 2))
