"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import count, expr

from closebook.llm.secret_scan import (
    candidate_features,
    find_candidates,
    fit_secret_forest,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support.compare import get_physical_plan


def planted(doc_id):
    """Build a document row containing a secret candidate.

    Even IDs contain a secret. The following odd ID is a negative example whose
    candidate differs only in value, context or path.
    """
    rng = random.Random(doc_id)
    hex_value = "".join(rng.choices("0123456789abcdef", k=40))
    alnum_value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 30))
    )
    placeholder = "_".join(
        rng.sample(["your", "access", "token", "here", "example"], 4)
    )
    finding, path = [
        (f'secret = "{alnum_value}"', "app.py"),
        (f'secret = "{placeholder}"', "app.py"),
        (f"token {hex_value}", None),
        (f"commit {hex_value}", None),
        (alnum_value, "deploy/prod.env"),
        (alnum_value, "tests/fixtures/data"),
    ][doc_id % 6]
    return (
        doc_id,
        f"{generate_text(doc_id, 12)} {finding} {generate_text(-doc_id, 12)}",
        path,
    )


@pytest.fixture(scope="module")
def findings(spark):
    candidates = find_candidates(documents(spark, map(planted, range(600))))
    return candidates.withColumn(
        "is_secret", expr("if(doc_id > 5, doc_id % 2 = 0, NULL)")
    )


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("forest") / "model")


@pytest.fixture(scope="module")
def forest(findings, model_path):
    return fit_secret_forest(findings, max_examples=500, model_path=model_path)


def test_candidates_include_position_and_context(spark):
    values = [
        "hunter2!",
        "Zm9vYmFyMTIzNDU2Nzg5MA==",
        "s3cr3tpw",
        "AB12CD34EF56GH78",
        "in-json",
    ]
    text = 'é😀 pwd={} or {} at db://me:{}@host, {} {{"key": "{}"}} Extraordinarilylongword.'
    text = text.format(*values)
    candidates = (
        find_candidates(documents(spark, [(1, text)])).orderBy("start").collect()
    )
    assert [(row.start, row.value) for row in candidates] == [
        (text.index(v), v) for v in values
    ]
    assert (candidates[0].path, candidates[0].before, candidates[0].after) == (
        "",
        "é😀 pwd=",
        " or ",
    )


def test_detects_unquoted_and_whitespace_padded_values_after_keyword(spark):
    templates = ["password: {}", "X-Auth-Token:{}", "password    = {}", "PWD\t=\t'{}'"]
    templates += [
        '"apiKey" :  "{}"',
        "SECRET_BASE: {}",
        f"passwd{' ' * 500}={' ' * 500}{{}}",
    ]
    templates += ["auth: db://me:{}@host", "https://token:{}@host"]
    templates += [
        "login --password {}",
        "--api-key  '{}'",
        "'pwd' => '{}'",
        "token := {}",
    ]
    texts = [
        f"é😀 {template.format('hunter2!x')}\npwd:  s3cr3tpw" for template in templates
    ]
    negatives = [
        "Note: something",
        "width    = 1234567",
        "password:\nfollows",
        "key" * 100_000,
    ]
    negatives += ["the password remains", "--password --verbose"]
    candidates = find_candidates(
        documents(spark, enumerate(texts + negatives))
    ).collect()
    assert sorted((row.doc_id, row.start, row.value) for row in candidates) == [
        (n, text.index(value), value)
        for n, text in enumerate(texts)
        for value in ("hunter2!x", "s3cr3tpw")
    ]
    assert {"é😀 password: ", "é😀 passwd = "} <= {row.before for row in candidates}


def test_context_includes_key_name_long_enough_to_be_a_candidate(spark):
    candidates = find_candidates(
        documents(spark, [(1, "My cloud_secret_access_key = s3cr3tpw")])
    )
    assert (
        candidates.where("value = 's3cr3tpw'").first().before
        == "cloud_secret_access_key = "
    )


def test_classifies_held_out_findings_without_python_udfs(spark, forest):
    scan = scan_secrets(documents(spark, map(planted, range(600, 900))), forest)
    assert not any(
        operator in get_physical_plan(scan)
        for operator in ("EvalPython", "MapInArrow", "InPandas")
    )
    predictions = collect_by_id(scan, "is_secret")
    assert sum(predictions[n] == (n % 2 == 0) for n in range(600, 900)) >= 297


def test_sql_forest_matches_mllib_probabilities(spark, forest, model_path):
    paths = [None, "deploy/tests/app.env", "docs"]
    docs = documents(
        spark, [(*planted(n)[:2], paths[n // 6 % 3]) for n in range(900, 990)]
    )
    features = candidate_features()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(find_candidates(docs).withColumns(features))
    predictions = RandomForestClassificationModel.load(model_path).transform(assembled)
    expected = {
        doc_id: probs[1]
        for doc_id, probs in collect_by_id(predictions, "probability").items()
    }
    assert len(set(expected.values())) > 3
    assert collect_by_id(scan_secrets(docs, forest), "score") == pytest.approx(
        expected, abs=1e-12
    )


def test_handles_100k_candidates_in_one_document(spark):
    text = "".join(f"é checksum = {n:016x}\n" for n in range(100_000))
    candidates = find_candidates(documents(spark, [(1, text)]))
    offset_mismatches = expr("count_if(start != 30 * bigint(conv(value, 16, 10)) + 13)")
    assert candidates.agg(count("*"), offset_mismatches).first() == (100_000, 0)


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(spark, forest):
    value = "0f3a" + hashlib.sha1(b"made up").hexdigest()[4:]
    long_text = f"{generate_text(1, 200_000)} {'a' * 200_000} token {value}"
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (50, long_text),
            (50, long_text),
            (None, long_text),
        ],
    )
    expected = (
        len(long_text) - 40,
        40,
        hashlib.sha256(value.encode()).hexdigest(),
        True,
    )
    result = collect_by_id(
        scan_secrets(docs, forest), "start", "length", "value_sha256", "is_secret"
    )
    assert result == {50: expected, None: expected}
    assert scan_secrets(documents(spark, []), forest).collect() == []


@pytest.mark.parametrize(
    "known, expected", [("false", 1), ("is_secret", 1), ("NOT is_secret", 0)]
)
def test_handles_single_class_or_empty_training_set(spark, findings, known, expected):
    forest = fit_secret_forest(findings.where(known), n_trees=2)
    assert collect_by_id(
        scan_secrets(documents(spark, [planted(1)]), forest), "score"
    ) == {1: expected}
