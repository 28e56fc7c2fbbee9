"""Tests for table storage, recovery from failed writes and scratch directory configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from closebook.errors import MissingInputError
from closebook.sources.results import ResultStore
from closebook.sources.scratch import new_scratch_path, get_shared_folder
from closebook.sources.table import Table, read_stored
from tests.support.compare import get_physical_plan
from tests.support.tables import make_df, write

KEY_VALUE_SCHEMA = "name string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), ["name"], made_by="loading", max_changes=3
    )


def content(df):
    return sorted(map(tuple, df.collect()))


def test_overwrite_can_read_from_target_table(spark, table):
    table.overwrite(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]))
    table.overwrite(table.read().where("name = 'b'"))
    assert content(table.read()) == [("b", 2)]


def test_upsert_replaces_all_rows_for_key_and_compacts_at_threshold(spark, table):
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 3)]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 4), ("c", 5)]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("c", 6), ("c", 7)]))
    expected = [("a", 4), ("b", 3), ("c", 6), ("c", 7)]
    assert (len(table.versions()), content(table.read())) == (3, expected)

    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, []))
    assert (len(table.versions()), content(table.read())) == (1, expected)


def test_small_changes_are_compacted_without_rewriting_large_snapshot(spark, table):
    table.overwrite(spark.range(20_000).selectExpr("string(id) AS name", "id AS value"))
    for value in (-1, -2, -3):
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [("0", value), (str(value), value)])
        )

    assert table.versions() == ["00000001-snapshot", "00000005-changes"]
    df = read_stored(spark, table.path)
    assert content(df.where("value <= 0")) == [
        ("-1", -1),
        ("-2", -2),
        ("-3", -3),
        ("0", -3),
    ]
    assert df.count() == 20_003


def test_upsert_rejects_schema_mismatch(spark, table):
    table.overwrite(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    with pytest.raises(ValueError, match="do not match"):
        table.upsert(make_df(spark, "name string", [("a",)]))


def test_failed_write_leaves_table_unchanged(spark, table):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)])
    table.overwrite(df, tag="first")
    failing_expr = expr("if(value = 2, raise_error('stopped'), 9)")
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(df.withColumn("value", failing_expr))
    assert (table.tag(), content(table.read())) == ("first", [("a", 1), ("b", 2)])

    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 5)]))
    assert content(table.read()) == [("a", 5), ("b", 2)]


def test_reading_uncommitted_output_raises_missing_input_error(spark, table, tmp_path):
    write(
        Path(table.path, "_versions", "00000001-snapshot", "part-0.parquet"),
        KEY_VALUE_SCHEMA,
        [("a", 1)],
    )
    write(tmp_path / "plain" / "part-0.parquet", KEY_VALUE_SCHEMA, [("a", 1)])
    assert content(read_stored(spark, str(tmp_path / "plain"))) == [("a", 1)]

    (tmp_path / "plain" / "_temporary").mkdir()
    for name in ("table", "plain", "absent"):
        with pytest.raises(MissingInputError, match="Run the loading stage first"):
            read_stored(spark, str(tmp_path / name), made_by="loading")


def test_publish_overwrites_only_the_published_strategy(spark, tmp_path):
    schema = "strategy string, value bigint"
    store = ResultStore(spark, str(tmp_path))
    store.publish(make_df(spark, schema, [("a/b", 1), ("a/b", 2), ("a b", 3), ("", 4)]))
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    store.publish(make_df(spark, schema, [("a/b", 9)]))

    assert content(store.read()) == [("", 4), ("a b", 3), ("a/b", 9)]
    assert content(store.read("a b")) == [("a b", 3)]
    assert "PartitionFilters: [isnotnull(result_set" in get_physical_plan(
        store.read("a b")
    )
    assert len({path.parent for path in mtimes}) == 3
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (new_scratch_path(session, "panel") for _ in range(2))
    assert first.startswith("hdfs:///shared/panel-") and first != second


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))
