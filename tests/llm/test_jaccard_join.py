"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm import jaccard_join, jaccard_tiles, queries, queries_sql
from closebook.llm.components import connected_components
from closebook.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from closebook.llm.shingles import SizeBands, Segments, hashed_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_components,
    documents,
    apply_random_edits,
    generate_text,
    run_sql,
)
from tests.support.compare import assert_same_rows
from tests.support.effort import measure_action
from tests.support.tables import make_df

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def reference_clusters(texts, width, threshold):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap
        >= Fraction(str(threshold)) * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    components = reference_components(shingles, links)
    degree = Counter(n for link in links for n in link)
    return {n: (len(shingles[n]), components[n], degree[n]) for n in shingles}


def make_mixed_corpus(width):
    """Build a corpus with pairs above and below any threshold, a dense cluster, duplicates and a shared passage."""
    texts = EDGE_CASE_TEXTS * 2 + [
        "ONE",
        "one two",
        "two one",
        "É",
        "é",
        "la " * 500,
        "la " * 9,
    ]
    for seed in range(90):
        n_words = random.Random(seed).choice([12, 25, 40, 70, 150, 400])
        base = generate_text(seed, n_words)
        texts += [
            base,
            apply_random_edits(base, seed, 1 + seed % 5 * n_words // (20 * width)),
        ]
    cluster_base = generate_text(500, 120)
    passage = generate_text(501, 60)
    texts += [
        apply_random_edits(cluster_base, seed, seed % 5) for seed in range(90)
    ] + [cluster_base.upper()] * 30
    texts += [f"{passage} {generate_text(600 + n, 1 + n)}" for n in range(40)]
    # Pair each size with a text one shingle longer so that every size-band boundary is crossed.
    texts += [
        generate_text(800 + n, n + extra) for n in range(4, 70) for extra in (0, 1)
    ]
    texts += [
        generate_text(700, 30_000),
        apply_random_edits(generate_text(700, 30_000), 1, 100),
    ]
    return dict(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (1, 0.55)])
def test_clusters_match_brute_force(spark, width, threshold):
    texts = make_mixed_corpus(width)
    result = cluster_by_jaccard(documents(spark, texts.items()), width, threshold)
    assert collect_by_id(result, *RESULT_COLUMNS) == reference_clusters(
        texts, width, threshold
    )


def test_results_unchanged_by_small_buckets_small_tiles_and_salted_joins(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BUCKET_TEXT_BYTES", 2_000)
    monkeypatch.setattr(jaccard_tiles, "TILE_SHINGLES", 4_000)
    texts = make_mixed_corpus(5)
    result = cluster_by_jaccard(documents(spark, texts.items()).repartition(5))
    assert collect_by_id(result, *RESULT_COLUMNS) == reference_clusters(texts, 5, 0.8)


def test_shuffled_rows_scale_linearly_with_tight_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "TILE_SHINGLES", 2_000)

    def run_join(n_copies):
        docs = documents(
            spark, [(n, f"{generate_text(1, 30)} visitor{n}") for n in range(n_copies)]
        )
        clusters = cluster_by_jaccard(docs).select("component_id", "n_links")
        assert set(clusters.collect()) == {(0, n_copies - 1)}

    small, large = (measure_action(spark, lambda: run_join(n)) for n in (300, 3_000))
    assert large.rows_shuffled < 10.5 * small.rows_shuffled


def test_drops_larger_id_of_pair_exactly_at_threshold(spark):
    rows = [(7, "a b c d e"), (3, "a b c d"), (1, "a b c"), (8, None), (9, None)]
    rows += [(None, "a b c d"), (3, "a b c d"), (1, "A")]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs, width=1, threshold=0.8)
    assert deduplicated.columns == docs.columns
    assert collect_by_id(deduplicated, "text") == {
        3: "a b c d",
        1: "a b c",
        8: None,
        9: None,
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.JACCARD_CLUSTERS_SQL)
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)


def test_deletion_neighbourhood_contains_set_with_one_shingle_removed():
    words = [f"w{n}" for n in range(40)]
    hashes, bounds = hashed_shingle_sets(
        pa.array([" ".join(words), " ".join(words[1:])]), 1
    )
    segments = Segments(hashes, bounds, SizeBands(Fraction(4, 5)))
    superset_signatures = set(segments.signature[segments.owner == 0])
    (changed_signature,) = (
        set(segments.signature[(segments.owner == 1) & ~segments.guest])
        - superset_signatures
    )
    segment_indices, deletion_signatures = segments.deletions(32)
    assert (
        changed_signature in deletion_signatures[segments.owner[segment_indices] == 0]
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(4, 5), Fraction(1)])
def test_similar_sets_are_at_most_one_size_band_apart(threshold):
    bands = SizeBands(threshold)
    sizes = np.arange(1, 100_000)
    assert set(bands.own(sizes) - bands.of_smallest_partner(sizes)) <= {0, 1}
    assert (bands.n_segments[bands.own(sizes)] > bands.probes_needed(sizes)).all()


def test_connected_components_follow_long_chains_and_ignore_self_loops(spark):
    chain = random.Random(3).sample(range(1_000), 60)
    links = [*zip(chain, chain[1:]), (2_000, 2_001), (2_001, 2_000), (3_000, 3_000)]
    result = collect_by_id(
        connected_components(make_df(spark, "a bigint, b bigint", links)),
        "component_id",
    )
    assert result == dict.fromkeys(set(chain) - {min(chain)}, min(chain)) | {
        2_001: 2_000
    }
