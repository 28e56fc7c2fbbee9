"""Tests for source mixing by systematic sampling."""

from collections import Counter
from fractions import Fraction
from itertools import cycle, groupby

import pytest

from closebook.llm.mixing import mix_sources, plan_mix
from closebook.llm.queries import assign_source_weights, read_table, source_mix
from tests.llm.corpus import collect_by_id, documents
from tests.support.tables import make_df

# 4,000 words in "a", 1,000 in "b" and 500 with a null source.
ROWS = [(n, "w " * (1 + n % 19), "a") for n in range(380)] + [(380, "w " * 200, "a")]
ROWS += [(400 + n, "w\tw\nw  w w", "b") for n in range(200)]
ROWS += [(600, "w " * 500, None), (601, None, None), (602, "", "void")]


def weights(spark, *rows):
    return make_df(spark, "source string, weight double", rows)


def test_redistributes_excess_budget_from_capped_sources(spark):
    source_weights = weights(spark, ("a", 3.0), ("b", 1.0), (None, 2.0), ("void", 5.0))
    plan = plan_mix(documents(spark, ROWS), source_weights, scale=1.5).collect()
    assert {row.source: (row.source_size, row.target) for row in plan} == {
        "a": (4_000, pytest.approx(5_437.5)),
        "b": (1_000, pytest.approx(1_812.5)),
        None: (500, 1_000),
        "void": (0, 0),
    }
    for source in ("a", "b", None):
        rows = [row for row in plan if row.source == source]
        rate = rows[0].target / rows[0].source_size
        assert all(abs(row.copies - rate) < 1 for row in rows)
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - rows[0].target) < max(row.size for row in rows)


def test_mix_matches_plan_regardless_of_partitioning(spark, as_if_huge):
    docs = documents(spark, ROWS)
    source_weights = weights(spark, ("a", 2.0), ("b", 1.0))
    planned = collect_by_id(plan_mix(docs, source_weights, seed=4), "copies")
    mixed = mix_sources(docs.repartition(7), source_weights, seed=4)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == +Counter(planned)
    assert set(planned.values()) == {0, 1, 2} and planned[600] == 0
    assert collect_by_id(plan_mix(docs, source_weights, seed=5), "copies") != planned


def test_counts_duplicate_rows_once_and_long_texts_in_full(spark):
    rows = [(1, "x " * 300_000, "a")] * 2 + [(None, "y", "a")]
    plan = plan_mix(
        documents(spark, rows), weights(spark, ("a", 1.0), ("a", None)), scale=9
    )
    assert collect_by_id(plan, "size", "source_size", "target", "copies") == {
        1: (3e5, 3e5, 6e5, 2)
    }


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￮", "😀", None]
    docs = documents(spark, [(n, "x", source) for n, source in enumerate(sources * 2)])
    assert collect_by_id(assign_source_weights(docs), "weight") == dict(
        zip(sources, [3, 1, 2] * 3)
    )


def test_sample_mix_matches_reference_systematic_sampling(spark, sample_dir):
    hash_exprs = (
        "xxhash64(0, doc_id) AS draw",
        "pmod(xxhash64(0, '0' || source), 65536) AS offset",
    )
    rows = read_table(spark, sample_dir).selectExpr("*", *hash_exprs).collect()
    sizes = {row.doc_id: len(row.text.encode().split()) for row in rows}
    rows.sort(key=lambda row: (row.source, sizes[row.doc_id], row.draw))
    rows_by_source = {
        source: list(group) for source, group in groupby(rows, lambda row: row.source)
    }
    totals = {
        source: sum(sizes[row.doc_id] for row in group)
        for source, group in rows_by_source.items()
    }

    uncapped_weights, rates = dict(zip(rows_by_source, cycle([3, 1, 2]))), {}
    budget = Fraction(3, 2) * sum(sizes.values())
    while uncapped_weights:
        rates |= {
            s: budget * uncapped_weights[s] / sum(uncapped_weights.values()) / totals[s]
            for s in uncapped_weights
        }
        if not (capped := [source for source in uncapped_weights if rates[source] > 2]):
            break
        for source in capped:
            rates[source], budget = 2, budget - 2 * totals[source]
            del uncapped_weights[source]

    expected = {}
    for source, group in rows_by_source.items():
        position = Fraction(group[0].offset, 65536)
        for row in group:
            copies = int(position + rates[source]) - int(position)
            position += rates[source]
            target = pytest.approx(float(rates[source] * totals[source]))
            expected[row.doc_id] = target, copies * sizes[row.doc_id]
    assert collect_by_id(source_mix(spark, sample_dir), "target", "taken") == expected


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_source_weights(docs)).collect() == []
