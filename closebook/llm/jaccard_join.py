"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). A set that may differ from a match in ``d`` shingles makes ``d + 1`` probes. The
first probe of a segment finds the sets that are identical in that segment, and the second finds
those that differ in it by one shingle. Every match is found by at least one probe, so each set can
allocate its probes where they produce the fewest candidates.

1. A set with enough unique segments has no match. This prefilter eliminates most documents.
2. Identical sets are deduplicated, then indexed by subsets and one-deletion neighbourhoods.
3. Each set allocates its probes based on the lengths of the index's posting lists.
4. Candidate pairs from each posting list are verified by :mod:`closebook.llm.jaccard_tiles`.

Candidates are compared word for word. All other steps represent each shingle by a 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, expr, octet_length

from closebook.llm.batches import to_binary_array, flat_bytes, slice_text_batches
from closebook.llm.components import connected_components
from closebook.llm.documents import (
    filter_documents_by_id,
    select_id_and_text,
    drop_rejected_documents,
    deduplicate_by_key,
    get_shuffle_partitions,
)
from closebook.llm.jaccard_tiles import verify_candidate_pairs
from closebook.llm.shingles import SizeBands, Segments, hashed_shingle_sets
from closebook.operators.joins import broadcast_if_small, lookup, salted_join
from closebook.sources.scratch import materialize

# The number of segments per band whose one-deletion neighbourhood is indexed. This covers every
# segment of short texts, where shared lines dominate. It bounds the index size and cannot change
# the result.
DEEP_SEGMENTS = 32
# Bytes of input text per signature bucket, since one task holds a whole bucket in memory.
BUCKET_TEXT_BYTES = 16 << 20
_ROW_BYTES = 64

_SET_KEY = ["set_high", "set_low"]
_TALLY_COLUMNS = ["doc_id", "size", "spare", "spare_as_guest", *_SET_KEY]


def cluster_by_jaccard(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``width`` words has a single shingle of all its words. The threshold is converted to a fraction
    and compared using integer arithmetic, so a pair exactly at the threshold is linked.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``n_links`` (the number of other documents linked directly).

    A null text, or one without words, has no shingles and no links. Rows with a null id are
    dropped, and for duplicate ids the row with the greatest text is kept.
    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _build_clusters(
        deduplicate_by_key(docs.select("doc_id", "text")), width, threshold
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each :func:`cluster_by_jaccard` cluster, with all columns."""
    keyed_df = deduplicate_by_key(docs)
    clusters = _build_clusters(keyed_df, width, threshold)
    return drop_rejected_documents(
        keyed_df, clusters.withColumn("kept", expr("doc_id = component_id"))
    )


def _build_clusters(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_id_and_text(docs)
    bands = SizeBands(min_similarity)

    sets = materialize(_prefilter_sets(texts, width, bands))
    candidates = materialize(
        sets.where("spare < 0 OR spare_as_guest < 0")
        .groupBy(*_SET_KEY)
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    copy_counts = broadcast_if_small(candidates.drop(*_SET_KEY))
    texts = materialize(
        filter_documents_by_id(texts, candidates).join(copy_counts, "doc_id")
    )

    postings = materialize(
        _allocate_probes(_find_matching_entries(texts, width, bands))
    )
    matches = verify_candidate_pairs(postings, texts, width, min_similarity)
    components = connected_components(matches.select("doc_id", "root"))
    set_clusters = materialize(
        candidates.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        .join(
            matches.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
            "doc_id",
            "left",
        )
        .selectExpr(
            *_SET_KEY,
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    return lookup(sets, set_clusters, _SET_KEY, ["doc_id"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _prefilter_sets(texts: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Compute each set's ``size``, 128-bit key and ``spare`` (unique segments minus probes needed).

    A set with a match has a negative ``spare`` in its own size band or, if the match is smaller, a
    negative ``spare_as_guest``. There is a signature for every few words of the corpus, so
    signatures are packed by bucket for the shuffle.
    """
    n_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_buckets = max(4 * get_shuffle_partitions(texts), n_bytes // BUCKET_TEXT_BYTES + 1)
    stats_schema = ", ".join(f"{name} bigint" for name in _TALLY_COLUMNS)
    return (
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, width, bands, n_buckets),
            f"{stats_schema}, bucket bigint, claimed binary, claimants binary, present binary",
        )
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _decrement_shared_segments(bucket), stats_schema)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in _TALLY_COLUMNS[1:]))
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], width: int, bands: SizeBands, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row of statistics per set and a row of packed signatures per bucket.

    Signatures that are unique within a batch slice go in ``claimed``, with the lowest bit set for
    guest segments (those outside the set's own size band). Repeated signatures count as shared
    immediately and are emitted once in ``present``, so even very common ones cause little skew.
    """
    for batch in slice_text_batches(batches):
        ids = batch["doc_id"].to_numpy()
        hashes, offsets = hashed_shingle_sets(batch["text"], width)
        segments = Segments(hashes, offsets, bands)
        sizes = np.diff(offsets)
        signatures = segments.signature << 1
        is_guest = segments.guest
        distinct, inverse, counts = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        is_unique = counts[inverse] == 1
        n_unique = np.bincount(
            (2 * segments.owner + is_guest)[is_unique], minlength=2 * len(ids)
        )
        n_probes = np.array(
            [bands.probes_needed(sizes), bands.probes_needed_as_guest(sizes)]
        )
        spare = n_unique.reshape(-1, 2).T - n_probes * (sizes > 0)
        keys = b"".join(
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets)
        )
        stats = [ids, sizes, *spare, *np.frombuffer(keys, np.int64).reshape(-1, 2).T]

        unique_signatures = (signatures | is_guest)[is_unique]
        shared_signatures = np.delete(distinct, inverse[is_unique])
        packed = _pack_by_bucket(
            unique_signatures,
            ids[segments.owner[is_unique]],
            shared_signatures,
            n_buckets,
        )
        stats_table = pa.table(
            [*stats, ids % 1_000_003 % n_buckets], [*_TALLY_COLUMNS, "bucket"]
        )
        yield from pa.concat_tables(
            [stats_table, packed], promote_options="default"
        ).to_batches()


def _pack_by_bucket(
    claims: np.ndarray, claimants: np.ndarray, present: np.ndarray, n_buckets: int
) -> pa.Table:
    """Pack signatures into one row per non-empty bucket, so that unused buckets cost nothing.

    ``claims`` holds the locally unique signatures, ``claimants`` their document ids, and
    ``present`` the signatures already known to be shared.
    """
    unique_bucket_ids, shared_bucket_ids = (
        ((signatures >> 1) % n_buckets).astype(np.min_scalar_type(n_buckets))
        for signatures in (claims, present)
    )
    used_buckets = np.union1d(unique_bucket_ids, shared_bucket_ids)

    def pack(values: np.ndarray, bucket: np.ndarray) -> pa.Array:
        order = np.argsort(bucket, kind="stable")
        offsets = np.append(bucket[order].searchsorted(used_buckets), len(bucket))
        return to_binary_array(values[order], offsets).cast(pa.binary())

    return pa.table(
        {
            "bucket": used_buckets.astype(np.int64),
            "claimed": pack(claims, unique_bucket_ids),
            "claimants": pack(claimants, unique_bucket_ids),
            "present": pack(present, shared_bucket_ids),
        }
    )


def _decrement_shared_segments(bucket: pa.Table) -> pa.Table:
    """Return the bucket's set statistics, plus decrements to their spare segment counts.

    One decrement is emitted for each locally unique signature that turns out to be shared.
    """
    unique_signatures, doc_ids, shared_signatures = (
        flat_bytes(bucket[name].drop_null().combine_chunks())[0].view(np.int64)
        for name in ("claimed", "claimants", "present")
    )
    signatures = unique_signatures & ~1
    all_signatures = np.sort(np.concatenate([signatures, shared_signatures]))
    duplicates = pa.array(all_signatures[1:][all_signatures[1:] == all_signatures[:-1]])
    is_shared = pc.is_in(signatures, duplicates).to_numpy(zero_copy_only=False)
    guest_bit = unique_signatures[is_shared] & 1
    decrements = pa.table(
        {
            "doc_id": doc_ids[is_shared],
            "spare": guest_bit - 1,
            "spare_as_guest": -guest_bit,
        }
    )
    return pa.concat_tables(
        [bucket.select(_TALLY_COLUMNS).drop_null(), decrements],
        promote_options="default",
    )


def _find_matching_entries(texts: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Return the index entries that match another, each with its signature's two posting lists.

    One list holds the sets that match the subset exactly, the other those that match it after one
    deletion. A list is identified by a hash of its members, so the many lists shared by two
    near-duplicates collapse into one.
    """

    def build_index_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes, offsets = hashed_shingle_sets(batch["text"], width)
            segments = Segments(hashes, offsets, bands)
            sizes = np.diff(offsets)
            n_segments = bands.n_segments[bands.own(sizes)]
            spare = (
                n_segments
                + np.minimum(n_segments, DEEP_SEGMENTS)
                - bands.probes_needed(sizes)
            )
            deletion_indices, signatures = segments.deletions(DEEP_SEGMENTS)
            subset_indices = np.concatenate(
                [np.arange(len(segments.owner)), deletion_indices]
            )
            doc_indices = segments.owner[subset_indices]
            yield pa.record_batch(
                {
                    "signature": np.concatenate([segments.signature, signatures]).view(
                        np.int64
                    ),
                    "whole": np.arange(len(subset_indices)) < len(segments.owner),
                    "guest": segments.guest[subset_indices],
                    "segment": segments.number[subset_indices],
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "size": sizes[doc_indices],
                    "spare": spare[doc_indices],
                }
            )

    entries = texts.mapInArrow(
        build_index_entries,
        "signature bigint, whole boolean, guest boolean, segment bigint, "
        "doc_id bigint, size bigint, spare bigint",
    )
    posting_lists = materialize(
        entries.groupBy("signature")
        .agg(
            expr("count_if(whole) AS n_whole"),
            expr("count_if(NOT whole) AS n_shortened"),
            expr("bit_xor(if(whole, xxhash64(doc_id), 0)) AS whole_list"),
            expr("bit_xor(if(whole, 0, xxhash64(doc_id))) AS shortened_list"),
        )
        .where("n_whole > 0 AND n_whole + n_shortened > 1")
    )
    key_counts = posting_lists.selectExpr("signature", "n_whole + n_shortened AS count")
    return salted_join(
        entries, posting_lists, ["signature"], ["doc_id"], "inner", key_counts
    )


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """For each set and posting list, flag whether the set ``probes`` it and is ``listed`` in it.

    A probe's cost is the total length of the lists it reads; a segment's second probe also includes
    the cost of its first. Each set skips its ``spare`` most expensive probes.
    """
    candidate_probes = entries.selectExpr(
        "*",
        "if(whole, whole_list, shortened_list) AS own_list",
        f"""explode(CASE WHEN guest THEN array(0)
                         WHEN NOT whole THEN array(2)
                         WHEN segment < {DEEP_SEGMENTS} THEN array(1, 2)
                         ELSE array(1) END) AS probe""",
    ).selectExpr(
        *("doc_id", "size", "spare", "segment", "probe", "own_list"),
        "if(whole AND probe = 2, shortened_list, whole_list) AS read_list",
        """CASE WHEN probe = 0 THEN 0
                WHEN probe = 1 THEN n_whole - 1
                ELSE if(whole, n_shortened, n_whole) END AS n_read""",
    )
    cost = F.sum("n_read").over(
        Window.partitionBy("doc_id", "segment").orderBy("probe")
    )
    cost_desc_window = Window.partitionBy("doc_id").orderBy(
        desc("cost"), "segment", desc("probe")
    )
    is_selected = (dense_rank().over(cost_desc_window) > col("spare")) & (
        col("n_read") > 0
    )
    return (
        candidate_probes.repartition("doc_id")
        .withColumn("cost", cost)
        .withColumn("made", is_selected)
        .selectExpr(
            "*", "stack(2, own_list, false, read_list, true) AS (list, reading)"
        )
        .where("made OR NOT reading")
        .groupBy("doc_id", "size", "list")
        .agg(expr("bool_or(reading) AS probes"), expr("bool_or(NOT reading) AS listed"))
    )
