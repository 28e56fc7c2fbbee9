"""Tests for exact deduplication."""

import hashlib
import random

from pyspark.sql.functions import length

from closebook.llm import queries, queries_sql
from closebook.llm.exact_dedup import drop_exact_duplicates, exact_copies
from tests.llm.corpus import collect_by_id, documents, generate_text, run_sql
from tests.support.compare import assert_same_rows

RESULT_COLUMNS = ("keep_id", "group_size", "kept")
LONG_TEXT = generate_text(1, 200_000)
ROWS = [
    *((1, "Café Noir"), (2, "cAFé nOIR"), (3, "CAFÉ NOIR"), (4, "café  noir")),
    *(
        (5, None),
        (6, ""),
        (7, " "),
        (8, LONG_TEXT),
        (9, LONG_TEXT.upper()),
        (10, LONG_TEXT + "."),
    ),
]
EXPECTED_GROUPS = {n: (n, 1, True) for n in (3, 4, 7, 10)} | {
    n: (keep_id, 2, n == keep_id)
    for keep_id in (2, 6, 9)
    for n in (keep_id - 1, keep_id)
}


def test_ignores_only_ascii_case(spark):
    result = exact_copies(documents(spark, ROWS))
    assert collect_by_id(result, *RESULT_COLUMNS) == EXPECTED_GROUPS
    digests = collect_by_id(result, "digest")
    assert digests[3] == hashlib.sha256("cafÉ noir".encode()).hexdigest()
    assert digests[5] == hashlib.sha256().hexdigest()


def test_hash_collisions_do_not_merge_different_texts(spark):
    result = exact_copies(
        documents(spark, ROWS), digest=lambda content: length(content) % 9
    )
    assert collect_by_id(result, *RESULT_COLUMNS) == EXPECTED_GROUPS


def test_keeps_one_document_per_group_across_partitions_and_salts(spark, as_if_huge):
    docs = documents(spark, [(n, "same" if n % 2 else f"own {n}") for n in range(200)])
    result = collect_by_id(
        exact_copies(docs.repartition(9), n_salts=4), *RESULT_COLUMNS
    )
    assert result == {
        n: (199, 100, n == 199) if n % 2 else (n, 1, True) for n in range(200)
    }


def test_drops_duplicates_and_preserves_columns(spark):
    docs = documents(
        spark, [(1, "a"), (2, "A"), (2, "A"), (3, "b"), (3, "c"), (None, "d")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_by_id(deduplicated, "text") == {2: "A", 3: "c"}


def test_empty_input_returns_no_groups(spark):
    assert exact_copies(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.EXACT_DUPLICATES_SQL)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_groups_match_brute_force(spark):
    rng = random.Random(0)
    texts = [None] + [
        "".join(rng.choices("aAéÉ ", k=rng.randint(0, 4))) for _ in range(600)
    ]
    normalized = [(text or "").encode().lower() for text in texts]
    matching_ids = [
        [n for n, other in enumerate(normalized) if other == content]
        for content in normalized
    ]
    expected = {
        n: (max(ids), len(ids), n == max(ids)) for n, ids in enumerate(matching_ids)
    }
    assert (
        collect_by_id(exact_copies(documents(spark, enumerate(texts))), *RESULT_COLUMNS)
        == expected
    )
