"""Helpers for testing with small synthetic corpora."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "score size copies digest content kept row rank part label value path start task origin n "
    "component_id slice count weight target source_key prompt a.b odd`name"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Über naïve 中文 😀 x", "a\x0bb\x1cc\r\n"]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ze an el in or".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        new_words = generate_text(rng.getrandbits(30), rng.randint(0, 1)).split()
        words[index : index + rng.randint(0, 1)] = new_words
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None)[:3] for row in rows])
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.collect()
    by_id = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(by_id) == len(rows)
    return (
        {key: values[0] for key, values in by_id.items()}
        if len(columns) == 1
        else by_id
    )


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the documents table in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return conn.sql(query).to_arrow_table()
