"""Verify Jaccard join candidates in tiles of bounded size.

Each indexed set is assigned to one block (flagged ``resident``), together with the sets it shares
posting lists with. Each probe set is sent once to every block that holds any of its candidates
(flagged ``visitor``), regardless of how many. Candidate pairs are therefore never materialized, and
a tile returns at most one edge per set.

Jaccard distance is a metric. In a family of near duplicates that is too large for one tile, any two
sets within half the maximum distance of its centre match by the triangle inequality, so these
*core* sets are never compared with each other.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr

from closebook.llm.batches import lengths_to_bounds, parent_indices
from closebook.llm.components import find_local_roots
from closebook.llm.documents import split_groups_by_weight
from closebook.llm.shingles import exact_shingle_sets, hashed_shingle_sets
from closebook.operators.joins import lookup, force_shuffle_join, with_group_aggregates
from closebook.sources.scratch import materialize

# Shingle budget for each side of a tile. The extra per-set weight bounds the number of tiny sets.
TILE_SHINGLES = 400_000
_SET_WEIGHT = 256
_MATRIX_CELLS = 1 << 22

_TILE_KEY = ["block", "section", "part"]


def verify_candidate_pairs(
    postings: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compare each set with every set of equal or greater size in the posting lists it probes.

    For each ``doc_id``, ``size`` and ``list``, ``postings`` flags whether the set ``probes`` the
    list and whether it is indexed in it (``listed``). ``texts`` holds each set's ``text`` and number
    of ``copies``. In the result, a ``doc_id`` is connected to each of its ``root`` values, and its
    ``n_links`` sum to the number of matching documents that have a different shingle set.
    """
    indexed_sets = _split_into_parts(materialize(_group_candidates(postings)), "family")
    core_sets = materialize(
        _find_core_sets(indexed_sets.where("n_parts > 1"), texts, width, threshold)
    )
    core_flags = core_sets.selectExpr("doc_id", "true AS core")
    indexed_sets = (
        indexed_sets.drop("part", "n_parts")
        .join(core_flags, "doc_id", "left")
        .fillna(False)
    )
    verified_links = (
        _assign_tiles(postings, materialize(indexed_sets))
        .join(force_shuffle_join(texts), "doc_id")
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_tile(tile, width, threshold),
            "doc_id bigint, root bigint, n_links bigint",
        )
    )
    core_links = with_group_aggregates(
        core_sets, ["family"], ["doc_id"], root=F.min("doc_id"), n=F.sum("copies")
    )
    return materialize(
        verified_links.union(core_links.selectExpr("doc_id", "root", "n - copies"))
    )


def _group_candidates(postings: DataFrame) -> DataFrame:
    """Return the sets a probe can reach, with those ``lists`` and their minimum doc id as ``family``."""
    probed_lists = materialize(
        postings.groupBy("list")
        .agg(
            expr("min(doc_id) AS leader"),
            expr("min(if(probes, size, NULL)) AS smallest"),
        )
        .where("smallest IS NOT NULL")
    )
    return (
        lookup(postings.where("listed"), probed_lists, ["list"], ["doc_id"], "inner")
        .where("size >= smallest")
        .groupBy("doc_id", "size")
        .agg(F.min("leader").alias("family"), collect_list("list").alias("lists"))
    )


def _split_into_parts(sets: DataFrame, *group_cols: str) -> DataFrame:
    return split_groups_by_weight(
        sets, group_cols, "doc_id", col("size") + _SET_WEIGHT, TILE_SHINGLES
    )


def _find_core_sets(
    large_families: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the sets near their family's centre: the shingles found in most sets of its first part."""
    numerator, denominator = threshold.as_integer_ratio()

    def compute_centre(part: pa.Table) -> pa.Table:
        hashes, _ = hashed_shingle_sets(part["text"].combine_chunks(), width)
        shingles, doc_freq = np.unique(hashes, return_counts=True)
        centre = pa.array([shingles[2 * doc_freq > len(part)].tobytes()])
        return part.select(["family", "n_parts"])[:1].append_column("centre", centre)

    def filter_near_centre(part: pa.Table, centres: pa.Table) -> pa.Table:
        centre = np.frombuffer(b"".join(centres["centre"].to_pylist()), np.uint64)
        hashes, bounds = hashed_shingle_sets(part["text"].combine_chunks(), width)
        overlap = np.diff(
            lengths_to_bounds(np.array(pc.is_in(hashes, pa.array(centre))))[bounds]
        )
        union = np.diff(bounds) + len(centre) - overlap
        is_close = 2 * denominator * overlap >= (numerator + denominator) * union
        return part.select(["doc_id", "family", "copies"]).filter(is_close)

    members = materialize(
        large_families.drop("lists").join(force_shuffle_join(texts), "doc_id")
    )
    centres = materialize(
        members.where("part = 0")
        .groupBy("family")
        .applyInArrow(compute_centre, "family bigint, n_parts bigint, centre binary")
    ).withColumn("part", expr("explode(sequence(0, n_parts - 1))"))
    cogrouped = members.groupBy("family", "part").cogroup(
        centres.groupBy("family", "part")
    )
    return cogrouped.applyInArrow(
        filter_near_centre, "doc_id bigint, family bigint, copies bigint"
    )


def _assign_tiles(postings: DataFrame, indexed_sets: DataFrame) -> DataFrame:
    """Assign sets to tiles. A tile pairs one ``section`` of a block with one ``part`` of its probes.

    A family's core is one block with multiple sections. Every other block has a single section.
    """
    indexed_sets = _split_into_parts(indexed_sets, "family", "core").selectExpr(
        *("doc_id", "size", "lists", "core"),
        "xxhash64(family, if(core, -1, part)) AS block",
        "if(core, part, 0) AS section",
        "if(core, n_parts, 1) AS n_sections",
    )
    list_blocks = materialize(
        indexed_sets.withColumn("list", explode("lists"))
        .groupBy("list", "block", "n_sections")
        .agg(F.max("size").alias("largest"))
    )
    probes = materialize(
        lookup(postings.where("probes"), list_blocks, ["list"], ["doc_id"], "inner")
        .where("size <= largest")
        .select("doc_id", "size", "block", "n_sections")
        .distinct()
        .join(indexed_sets.where("core"), ["doc_id", "block"], "left_anti")
    )
    probes = _split_into_parts(probes, "block")
    probe_parts = materialize(probes.select("block", "part").distinct())
    replicated_sets = lookup(indexed_sets, probe_parts, ["block"], ["doc_id"], "inner")
    return (
        probes.withColumn("section", expr("explode(sequence(0, n_sections - 1))"))
        .selectExpr("doc_id", *_TILE_KEY, "true AS visiting")
        .union(replicated_sets.selectExpr("doc_id", *_TILE_KEY, "false"))
        .repartition("doc_id")
        .groupBy("doc_id", *_TILE_KEY)
        .agg(
            expr("bool_or(visiting) AS visitor"),
            expr("bool_or(NOT visiting) AS resident"),
        )
    )


def _verify_tile(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return the tile's matched sets with their local root and link count, weighted by ``copies``.

    A pair is counted only where its smaller set is the probe, which holds in exactly one tile.
    """
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    probe_rows = np.flatnonzero(tile["visitor"])
    indexed_rows = np.flatnonzero(tile["resident"])
    shingles, bounds = exact_shingle_sets(tile["text"].combine_chunks(), width)
    overlap = _intersection_sizes(shingles, bounds, probe_rows, indexed_rows)

    sizes = np.diff(bounds)
    rank = sizes * len(ids) + np.arange(len(ids))
    numerator, denominator = threshold.as_integer_ratio()
    is_match = overlap * (numerator + denominator) >= numerator * np.add.outer(
        sizes[probe_rows], sizes[indexed_rows]
    )
    left, right = np.nonzero(
        is_match & np.less.outer(rank[probe_rows], rank[indexed_rows])
    )
    left = probe_rows[left]
    right = indexed_rows[right]

    n_links = np.zeros(len(ids), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = ids[find_local_roots(len(ids), left, right)]
    return pa.table({"doc_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _intersection_sizes(
    shingles: np.ndarray, bounds: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets, by multiplying membership matrices."""
    n_sets = len(bounds) - 1
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    set_idx = parent_indices(bounds)[shared_mask]
    shingle_idx = np.cumsum(is_shared)[shingles[shared_mask]] - 1
    n_shared = int(is_shared.sum())
    chunk_size = _MATRIX_CELLS // n_sets
    overlap = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, n_shared, chunk_size):
        membership = np.zeros((n_sets, min(chunk_size, n_shared - start)), np.float32)
        in_chunk = (shingle_idx >= start) & (shingle_idx < start + chunk_size)
        membership[set_idx[in_chunk], shingle_idx[in_chunk] - start] = 1
        overlap += (membership[rows] @ membership[columns].T).astype(np.int64)
    return overlap
