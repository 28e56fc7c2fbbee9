"""Helpers for selecting, deduplicating, filtering and sampling documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from closebook.functions.names import get_columns
from closebook.operators.joins import broadcast_if_small, lookup
from closebook.sources.scratch import materialize

_ID_BLOCK = "shiftright(bigint(doc_id), 6) AS block"
_ID_OFFSET = "int(bigint(doc_id) & 63) AS place"


def sanitize_text(name: str = "text") -> Column:
    """Return the named column as text, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, to avoid column name conflicts."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text())


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, so that results can reference rows by it.

    Rows with a null key are dropped. For duplicate keys, the row with the greatest ``content_col``
    is kept. Only the keys and the rows with duplicate keys are shuffled.
    """
    keyed_df = df.where(col(key).isNotNull())
    duplicate_keys = (
        keyed_df.groupBy(key).agg(count("*").alias("n")).where("n > 1").select(key)
    )
    if duplicate_keys.count() == 0:
        return keyed_df
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys))
    row = struct("*")
    deduped_df = (
        keyed_df.join(duplicate_keys, key, "left_semi")
        .select(key, row.alias("row"), struct(content_col, to_json(row)).alias("rank"))
        .groupBy(key)
        .agg(max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return (
        keyed_df.join(duplicate_keys, key, "left_anti")
        .union(deduped_df)
        .select(*get_columns(df))
    )


def join_document_flags(
    docs: DataFrame, flags: DataFrame, largest: int = 1
) -> DataFrame:
    """Return each document as a ``row`` struct, with its flag (0 to ``largest``) as ``mark``.

    ``flags`` must have at most one value per ``doc_id``; missing ids default to 0. The flags of 64
    consecutive ids are packed into one bitmask per flag bit. With sequential ids, a corpus can
    therefore be 64 times as large before the flags are too big to broadcast and the texts must be
    shuffled.
    """
    bits = range(max(largest, 1).bit_length())
    pack_exprs = (
        f"bit_or(shiftleft(bigint(getbit(mark, {n})), place)) AS mask_{n}" for n in bits
    )
    unpack_expr = " | ".join(
        f"shiftleft(int(getbit(mask_{n}, place)), {n})" for n in bits
    )
    masks = materialize(
        flags.selectExpr(_ID_BLOCK, _ID_OFFSET, "mark")
        .groupBy("block")
        .agg(*map(expr, pack_exprs))
    )
    return (
        docs.selectExpr(_ID_BLOCK, _ID_OFFSET, "struct(*) AS row")
        .join(broadcast_if_small(masks), "block", "left")
        .selectExpr("row", f"coalesce({unpack_expr}, 0) AS mark")
    )


def filter_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` appears in ``ids``."""
    flagged_df = join_document_flags(docs, ids.selectExpr("doc_id", "1 AS mark"))
    return flagged_df.where("mark = 1").select("row.*")


def drop_rejected_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the documents for which ``kept`` is false in ``decisions``."""
    flagged_df = join_document_flags(
        docs, decisions.where("NOT kept").selectExpr("doc_id", "1 AS mark")
    )
    return flagged_df.where("mark = 0").select("row.*")


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by taking the lowest hashes of ``hash_cols``.

    Rows with hashes far above the expected cutoff are filtered first, to keep the final task small.
    """
    df = materialize(df)
    row_hash = xxhash64(*hash_cols)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Materialize up to ``max_rows`` distinct labelled texts as ``doc_id``, ``text``, ``label``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1; null labels are ignored. Documents are
    sampled by a hash of their id, and the greatest text is used for duplicate ids. Duplicate texts
    are merged into one row with the mean of their labels.
    """
    matched_labels = (
        labels.where(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    return materialize(
        select_id_and_text(docs)
        .join(broadcast(bounded_sample(matched_labels, max_rows, "doc_id")), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), avg("label").alias("label"))
    )


def split_groups_by_weight(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    weight: Column,
    max_weight: int,
) -> DataFrame:
    """Split each group into ``n_parts`` parts, each weighing roughly ``max_weight`` at most.

    ``df`` should be materialized. A row's ``part`` is a hash of ``group_cols`` and ``member_col``
    modulo ``n_parts``.
    """
    part_counts = df.groupBy(*group_cols).agg(
        ceil(F.sum(weight) / max_weight).alias("n_parts")
    )
    return (
        lookup(
            df, materialize(part_counts.where("n_parts > 1")), group_cols, [member_col]
        )
        .fillna({"n_parts": 1})
        .withColumn("part", pmod(xxhash64(*group_cols, member_col), col("n_parts")))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
