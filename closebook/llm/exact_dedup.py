"""Exact deduplication that avoids data skew however many duplicates a text has."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    translate,
    when,
)

from closebook.llm.documents import (
    filter_documents_by_id,
    drop_rejected_documents,
    deduplicate_by_key,
)
from closebook.operators.joins import lookup, salted_join
from closebook.sources.scratch import materialize

N_SALTS = 64


def fold_ascii_case(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # lower() is much faster, but also changes non-ASCII letters, so use it only on ASCII text.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as a lowercase hex string."""
    return sha2(content, 256)


def exact_copies(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = fold_ascii_case,
    digest: Callable[[Column], Column] = sha256,
    n_salts: int = N_SALTS,
) -> DataFrame:
    """Group documents with identical normalized text, marking the largest ``doc_id`` as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every document.
    A unique digest implies a unique text. All other texts are compared in full, so the groups are
    correct even if ``digest`` has hash collisions.

    Null and empty texts form one group. Rows with a null id are dropped, and for duplicate ids the
    row with the greatest text is kept.
    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    keyed_df = deduplicate_by_key(docs.select("doc_id", "text"))
    return _build_duplicate_report(keyed_df, normalize, digest, n_salts)


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = fold_ascii_case
) -> DataFrame:
    """Return the documents that :func:`exact_copies` keeps, with all their columns."""
    keyed_df = deduplicate_by_key(docs)
    return drop_rejected_documents(
        keyed_df, _build_duplicate_report(keyed_df, normalize, sha256, N_SALTS)
    )


def _build_duplicate_report(
    docs: DataFrame, normalize: Callable, digest: Callable, n_salts: int
) -> DataFrame:
    content = normalize(coalesce("text", lit(""))).alias("content")

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        return df.select("doc_id", content).withColumn("digest", digest(col("content")))

    def fetch_contents(target_digests: DataFrame) -> DataFrame:
        ids = lookup(digests, target_digests, ["digest"], ["doc_id"], "left_semi")
        return normalize_and_hash(
            filter_documents_by_id(docs.select("doc_id", "text"), ids)
        )

    digests = materialize(normalize_and_hash(docs).drop("content"))
    groups = materialize(
        _aggregate_by_content(fetch_contents(_find_duplicate_digests(digests)), n_salts)
    )
    assigned_df = digests
    by_digest = groups.drop("content")
    collisions = _find_duplicate_digests(groups)
    if collisions.count() == 0:
        assigned_df = lookup(assigned_df, by_digest, ["digest"], ["doc_id"])
    else:
        by_content = salted_join(
            fetch_contents(collisions), groups, ["digest", "content"], ["doc_id"]
        )
        assigned_df = lookup(
            assigned_df, collisions, ["digest"], ["doc_id"], "left_anti"
        )
        assigned_df = lookup(assigned_df, by_digest, ["digest"], ["doc_id"])
        assigned_df = assigned_df.unionByName(by_content.drop("content"))
    keep_id = coalesce("keep_id", "doc_id")
    return assigned_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "digest",
    )


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return materialize(df.groupBy("digest").count().where("count > 1").select("digest"))


def _aggregate_by_content(contents: DataFrame, n_salts: int) -> DataFrame:
    """Return one row per distinct content, using a three-stage salted aggregation.

    Every stage includes the content in its key. Each task first combines its own duplicates in the
    map-side partial aggregation. Partitions are assigned one of ``n_salts`` salts and aggregated
    per salt, so the final stage sees at most one row per salt for each content.
    """
    salt = pmod(spark_partition_id(), lit(n_salts))
    return (
        contents.withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
