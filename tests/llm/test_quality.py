"""Tests for the k-nearest-neighbour quality classifier."""

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm import quality, queries
from closebook.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.support.compare import get_physical_plan
from tests.support.tables import make_df

LABELS_SCHEMA = "doc_id bigint, label bigint"


def generate_low_quality_text(seed):
    words = generate_text(seed, 60).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:3] * 30)][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 20 + n) if n % 2 else generate_low_quality_text(n))
        for n in range(120)
    ]
    rows += [(120, None), (121, generate_text(1, 21)), (122, "unlabelled"), rows[0]]
    labels = [(n, n % 2) for n in range(122)] + [
        (122, None),
        (None, 1),
        (999, 1),
        (0, 0),
    ]
    return fit_quality_model(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_training_excludes_duplicate_empty_and_unlabelled_texts(model):
    assert len(model.examples) == 120


def test_scores_match_brute_force_knn(spark, model):
    texts = [
        f"{generate_text(n, 3 + n % 70)} {generate_low_quality_text(n)[: 2 * n]}"
        for n in range(300)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        latent = quality._term_weights(pa.array([text]))[0] @ model.projection
        cosines = model.examples @ latent / np.linalg.norm(latent)
        nearest = np.argsort(cosines)[-9:]
        expected[doc_id] = np.average(model.labels[nearest], weights=cosines[nearest])
    assert any(0.1 < score < 0.9 for score in expected.values())
    scores = collect_by_id(
        score_quality(documents(spark, enumerate(texts)), model), "score"
    )
    assert scores == pytest.approx(expected)


def test_all_tied_neighbours_contribute_to_score(spark, model):
    tied_model = model._replace(
        examples=model.examples[[1, 1]], labels=np.array([0, 1]), n_neighbours=1
    )
    scores = score_quality(documents(spark, [(1, generate_text(1, 21))]), tied_model)
    assert collect_by_id(scores, "score") == {1: pytest.approx(0.5)}


def test_filter_scores_full_text_and_leaves_accepted_rows_unchanged(spark, model):
    clean_text = generate_text(7, 100_000)
    noisy_text = generate_text(8, 500) + " | x" * 100_000
    rows = [
        (1, clean_text),
        (2, noisy_text),
        (3, None),
        (4, " "),
        (1, clean_text),
        (None, generate_text(9, 50)),
    ]
    docs = documents(spark, rows)
    filtered = drop_low_quality(docs, model)
    assert filtered.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered
    )
    assert [row.doc_id for row in filtered.collect()] == [1, 1, None]
    assert score_quality(documents(spark, []), model).collect() == []


def test_untrained_model_accepts_any_text_with_words(spark):
    untrained = fit_quality_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    scores = score_quality(documents(spark, [(1, "word"), (2, "")]), untrained)
    assert collect_by_id(scores, "score", "predicted") == {1: (0.5, 1), 2: (0, 0)}


def test_predicts_held_out_labels(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).where("held_out")
    rows = scores.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.95
        )
    training_rows = queries.read_training_labels(spark, sample_dir, "quality").collect()
    assert not {row.doc_id for row in rows} & {row.doc_id for row in training_rows}
