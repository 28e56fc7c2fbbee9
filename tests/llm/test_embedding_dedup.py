"""Tests for embedding near-duplicate detection against a brute-force all-pairs reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from closebook.llm import embedding_dedup, queries
from closebook.llm.embedding_dedup import link_embeddings
from closebook.llm.sketches import passes_needed, search_sketches, quantize_vectors
from tests.llm.corpus import collect_by_id, reference_components

RESULT_COLUMNS = ("n_links", "component_id", "kept")


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    return df.withColumns(
        {name: lit(1) for name in ("copies", "kept", "core", "key_low")}
    )


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random vector of norm 3 with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return 3 * (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    )


def reference_links(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return {n: (adjacency[n].sum(), root, root == n) for n, root in components.items()}


def test_finds_all_links_in_clusters_larger_than_window(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 40)
    monkeypatch.setattr(embedding_dedup, "SKETCH_TILE_ROWS", 40)
    rng = np.random.default_rng(0)
    tight_centre, loose_centre, duplicate, *singletons = rng.normal(size=(100, 16))
    vectors = (
        [make_vector_at_cosine(tight_centre, 0.997, rng) for _ in range(100)]
        + [duplicate] * 50
        + [loose_centre] * 3
    )
    vectors += [
        make_vector_at_cosine(loose_centre, rng.uniform(0.96, 0.999), rng)
        for _ in range(120)
    ]
    vectors = np.array(vectors + singletons)
    result = link_embeddings(embeddings(spark, enumerate(vectors.tolist())), window=64)
    assert collect_by_id(result, *RESULT_COLUMNS) == reference_links(vectors)


def test_links_isolated_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(3_000, 64))
    above = [
        make_vector_at_cosine(vector, 0.9501, rng) for vector in base_vectors[:500]
    ]
    below = [
        make_vector_at_cosine(vector, 0.9499, rng) for vector in base_vectors[500:1_000]
    ]
    vectors = np.concatenate([base_vectors, above, below])
    link_counts = collect_by_id(
        link_embeddings(embeddings(spark, enumerate(vectors.tolist()))), "n_links"
    )
    expected = reference_links(vectors)
    assert all(link_counts[n] <= expected[n][0] for n in expected)
    assert sum(link_counts.values()) >= 0.99 * 1_000


def test_finds_pairs_in_dense_region_much_larger_than_window(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 100)
    monkeypatch.setattr(embedding_dedup, "SKETCH_TILE_ROWS", 100)
    rng = np.random.default_rng(2)
    centre, *singletons = rng.normal(size=(100, 64))
    dense_region = [
        make_vector_at_cosine(centre, math.sqrt(0.88), rng) for _ in range(600)
    ]
    above = [
        make_vector_at_cosine(vector, 0.9501, rng) for vector in dense_region[:100]
    ]
    below = [
        make_vector_at_cosine(vector, 0.9499, rng) for vector in dense_region[100:150]
    ]
    tight_cluster = [
        make_vector_at_cosine(dense_region[0], 0.9999, rng) for _ in range(150)
    ]
    vectors = np.array(singletons + dense_region + above + below + tight_cluster)
    result = link_embeddings(embeddings(spark, enumerate(vectors.tolist())), window=8)
    assert collect_by_id(result, *RESULT_COLUMNS) == reference_links(vectors)


def test_cluster_detected_early_keeps_links_to_boundary_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 100)
    monkeypatch.setattr(embedding_dedup, "SKETCH_TILE_BYTES", 100 * 64)
    rng = np.random.default_rng(3)
    centre, *singletons = rng.normal(size=(200, 64))
    tight_cluster = [make_vector_at_cosine(centre, 0.995, rng) for _ in range(600)]
    boundary = [
        make_vector_at_cosine(vector, 0.9501, rng) for vector in tight_cluster[:20]
    ]
    vectors = np.array(singletons + boundary + tight_cluster)
    result = link_embeddings(embeddings(spark, enumerate(vectors.tolist())), window=8)
    assert collect_by_id(result, *RESULT_COLUMNS) == reference_links(vectors)


def run_sketch_search(vectors, recall, window=16):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    sketches = quantize_vectors(
        normalized, np.full(len(normalized), normalized.shape[1])
    )
    block = pa.table({"vec_id": ids, "component_id": ids, "sketch": sketches})
    return search_sketches(
        block, 0.95, window, recall, np.random.default_rng(0)
    ).to_pydict()


@pytest.mark.parametrize("recall", [0.8, 0.99])
@pytest.mark.parametrize("mutual", [0.0, 0.7])
def test_sketch_search_meets_target_recall(mutual, recall):
    rng = np.random.default_rng(4)
    mean = rng.normal(size=64)
    base_vectors = [
        make_vector_at_cosine(mean, math.sqrt(mutual), rng) for _ in range(1_000)
    ]
    result = run_sketch_search(
        np.array(
            base_vectors
            + [make_vector_at_cosine(vector, 0.9501, rng) for vector in base_vectors]
        ),
        recall,
    )
    pairs = list(zip(result["vec_id"], result["other"]))
    assert set(pairs) <= {(n, n + 1_000) for n in range(1_000)}
    assert len(pairs) == len(set(pairs)) >= recall * 1_000


def test_sketch_search_emits_one_pair_per_tight_cluster_member():
    rng = np.random.default_rng(5)
    centre = rng.normal(size=64)
    result = run_sketch_search(
        np.array([make_vector_at_cosine(centre, 0.999, rng) for _ in range(2_000)]),
        0.99,
    )
    assert result["vec_id"] == list(range(1, 2_000))
    assert set(result["other"]) == {0} and all(result["is_sure"])


def test_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    rows += [(20, [1.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid)]
    expected = {n: (0, n, True) for n in [*range(len(invalid)), 23]}
    expected |= {20: (2, 20, True), 21: (2, 20, False), 22: (2, 20, False)}
    assert (
        collect_by_id(link_embeddings(embeddings(spark, rows)), *RESULT_COLUMNS)
        == expected
    )


def test_links_pair_exactly_at_threshold(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [3.0, -4.000001])]
    result = link_embeddings(embeddings(spark, rows), threshold=0.6)
    assert collect_by_id(result, *RESULT_COLUMNS) == {
        1: (1, 1, True),
        2: (1, 1, False),
        3: (0, 3, True),
    }


def test_sample_links_match_brute_force(spark, sample_dir):
    df = queries.read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    ids, vectors = zip(*sorted(df.collect()))
    links = reference_links(np.array(vectors))
    expected = {
        ids[n]: (count, ids[root], kept) for n, (count, root, kept) in links.items()
    }
    assert (
        collect_by_id(queries.similar_embeddings(spark, sample_dir), *RESULT_COLUMNS)
        == expected
    )


def test_empty_input_returns_no_links(spark):
    assert link_embeddings(embeddings(spark, [])).collect() == []


def test_pass_count_grows_with_table_size():
    assert [passes_needed(n, 0.95, 128, 0.999) for n in (0, 128, 10**4, 10**9)] == [
        1,
        1,
        10,
        76,
    ]
