"""End-to-end tests for the pipeline from raw documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support.tables import write

LABELS_SCHEMA = "doc_id bigint, quality bigint, toxic bigint"
CLEAN_DOCS = [
    (n, generate_text(n, 200), [None, "a", "a", "a", "b"][n % 5]) for n in range(60)
]
LOW_QUALITY_DOCS = [
    (100 + n, " | ".join(generate_text(100 + n, 80).split()), "a") for n in range(30)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[1][1].capitalize(), "a"),
    (201, apply_random_edits(CLEAN_DOCS[2][1], 0, 2), "b"),
    CLEAN_DOCS[3],
]
EDGE_CASE_DOCS = [
    (300, None, "a"),
    (301, "", None),
    (302, generate_text(302, 50_000), "b"),
    (None, generate_text(9, 90), "a"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, encode):
    labels = [
        (row[0], int(row in CLEAN_DOCS), 0) for row in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    write(tmp_path / "labels.parquet", LABELS_SCHEMA, labels)
    df = documents(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCS
    )
    columns, id_counts = df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        stage(spark, df, str(tmp_path)).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(row.doc_id for row in df.select("doc_id").collect())

    assert id_counts["quality"] == Counter([*range(60), 200, 201, 3, 302, None])
    assert id_counts["quality"] - id_counts["exact_copies"] == Counter([1, 3, None])
    assert id_counts["exact_copies"] - id_counts["near_copies"] == Counter([201])
    assert set(id_counts["mix"]) <= set(id_counts["near_copies"]) and set(
        id_counts["mix"].values()
    ) == {1, 2}
    texts = {
        doc_id: text for doc_id, text, _ in CLEAN_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCS
    }
    token_counts = dict(df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        n: copies * (len(encode(texts[n])) + 1)
        for n, copies in id_counts["mix"].items()
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect() == []
    )
    sequences = spark.read.parquet(str(tmp_path / "out" / "sequences"))
    assert sequences.columns == ["sequence_id", "token_ids", "loss_mask", "segments"]
