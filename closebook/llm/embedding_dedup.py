"""Near-duplicate detection for embeddings using sorted random projections.

Implements the search from Charikar, "Similarity Estimation Techniques from Rounding Algorithms"
(2002). Each pass sorts all vectors by the sign bits of random projections, which places similar
vectors close together, and compares each with a window of its successors. The links from all passes
are merged into connected components.

A shuffle costs far more than an in-memory sort, so the key has two parts. Its leading bits assign
the vectors to buckets, once per pass. A task then sorts its bucket several times, each time by a
new set of additional bits (:mod:`closebook.llm.sketches`). A bucket too large for one task is split
into tiles, such that every pair of its vectors shares a tile.

A window cannot cover a group larger than itself. When more vectors than that share a sort key
prefix, those not yet connected are therefore compared exhaustively. The links within each component
are then counted exactly.

The passes shuffle only ids and sketches quantized to one byte per dimension. The quantization error
is bounded, so sketches decide nearly every pair, and full vectors are fetched only for borderline
pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from closebook.llm.components import connected_components
from closebook.llm.documents import deduplicate_by_key, split_groups_by_weight
from closebook.llm.sketches import (
    KEY_BITS,
    PAIRS_SCHEMA,
    collision_probability,
    passes_needed,
    random_projection_hash,
    search_sketches,
    quantize_vectors,
)
from closebook.operators.joins import (
    lookup,
    apply_bloom_filter,
    salted_join,
    force_shuffle_join,
)
from closebook.sources.scratch import materialize

TILE_ROWS = 1024
# Approximate rows per side of a sketch tile, reduced if they would exceed the byte limit.
SKETCH_TILE_ROWS = 32 * TILE_ROWS
SKETCH_TILE_BYTES = 8 << 20
# Every pass shuffles a copy of the sketches, so only this many run at a time.
PASSES_PER_BATCH = 5

# Spread even a small table over several tasks.
_MIN_BITS = 3
# Minimum average rows per bucket. Rare hash prefixes share buckets to reach it.
_BUCKET_ROWS = 256
# The first pilot pass links within each part of a dense cluster; the second links the parts.
_PILOT_PASSES = 2
_BUCKET_KEY = ["pass", "length", "bucket"]
_VECTOR_KEY = ["key_high", "key_low"]


@dataclass(frozen=True)
class _SearchConfig:
    """Settings for a search that buckets vectors by a hash prefix of ``bits`` sign bits."""

    threshold: float
    window: int
    recall: float
    seed: int
    n_buckets: int
    tile_rows: float
    bits: int

    @property
    def n_passes(self) -> int:
        """The number of passes needed to limit bucketing misses to half the allowed miss rate."""
        return passes_needed(1 << self.bits, self.threshold, 1, (1 + self.recall) / 2)

    @property
    def tile_recall(self) -> float:
        """The recall required within each tile for all passes combined to reach ``recall``."""
        pass_recall = 1 - (1 - self.recall) ** (1 / self.n_passes)
        return pass_recall / collision_probability(self.threshold, self.bits)

    def copies_moved(self, angle_histogram: np.ndarray) -> float:
        """Estimate how many times a sketch is shuffled: once per tile it joins in each pass."""
        expected_collisions = (
            angle_histogram @ np.linspace(1, 0, len(angle_histogram)) ** self.bits
        )
        return self.n_passes * (1 + expected_collisions / self.tile_rows)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    window: int = 128,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a cosine similarity of at least ``threshold``.

    Similarity is evaluated in double precision, and no pair below the threshold is linked. Passes
    are added as the table grows, so that an isolated pair exactly at the threshold is found with a
    probability of at least ``recall``, however the other vectors are distributed. Densely packed
    vectors, such as those around a common mean, are separated using more bits and more passes, as
    long as that costs less than additional tiles. The result is deterministic for a given ``seed``,
    regardless of partitioning.

    Returns one row per vector with ``vec_id``, ``n_links`` (the number of other vectors linked
    directly), ``component_id`` (the smallest id in its connected component) and ``kept``.

    A vector that is null, empty or zero, or contains a null, NaN or infinity, is never linked, and
    neither are vectors of different dimensions. Rows with a null id are dropped, and for duplicate
    ids the row with the greatest vector is kept. Other columns are ignored, and empty input returns
    no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "Threshold and recall must lie between 0 and 1, and the window above 0."
        )
    df = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists("embedding", lambda x: x != 0)
    keys = {
        name: when(is_valid, xxhash64(lit(name), "embedding")).otherwise(col("vec_id"))
        for name in _VECTOR_KEY
    }
    df = df.withColumns({"vec_id": col("vec_id").cast("bigint"), **keys})
    vectors = materialize(
        df.where(is_valid)
        .groupBy(*_VECTOR_KEY)
        .agg(
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    stats = vectors.selectExpr(
        "count(*)", f"avg({_tile_rows('size(embedding)')})"
    ).first()
    n_vectors, tile_rows = stats[0], stats[1] or 1
    # Use enough prefix bits to split uniformly distributed vectors into buckets that fit one task.
    bits = math.ceil(math.log2(max(n_vectors / tile_rows, 1 << _MIN_BITS)))
    n_buckets = n_vectors // _BUCKET_ROWS + 1
    config = _SearchConfig(threshold, window, recall, seed, n_buckets, tile_rows, bits)
    components = _find_components(vectors, n_vectors, config)
    membership = (
        components.selectExpr(
            "explode(array(node, component_id)) AS vec_id", "component_id"
        )
        .union(vectors.where("copies > 1").select("vec_id", "vec_id"))
        .groupBy("vec_id")
        .agg(F.min("component_id").alias("component_id"))
    )
    link_counts = _count_links(
        materialize(vectors.join(force_shuffle_join(membership), "vec_id")), threshold
    )
    return lookup(
        df.drop("embedding"), materialize(link_counts), _VECTOR_KEY, ["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) = vec_id AS kept",
    )


def _find_components(
    vectors: DataFrame, n_vectors: int, config: _SearchConfig
) -> DataFrame:
    """Return each non-root ``node`` with the smallest id in its component as ``component_id``.

    No number of bits separates the members of a dense cluster. When such clusters are large, short
    pilot passes connect them first, so that the main search can skip the tiles within them.
    """
    assigned_df = vectors.selectExpr("vec_id", "vec_id AS component_id", "embedding")
    links = []
    angle_histogram = _estimate_angle_histogram(assigned_df, n_vectors)
    if (
        angle_histogram[: round(math.degrees(math.acos(config.threshold))) + 1].sum()
        > TILE_ROWS
    ):
        pilot_pairs = _search_tiles(
            assigned_df, config, range(_PILOT_PASSES), across_parts=False
        )
        links.append(
            connected_components(_verify_pairs(pilot_pairs, vectors, config.threshold))
        )
        assigned_df = materialize(
            vectors.join(
                force_shuffle_join(links[0]), col("vec_id") == col("node"), "left"
            ).selectExpr(
                "vec_id", "coalesce(component_id, vec_id) AS component_id", "embedding"
            )
        )
        angle_histogram = _estimate_angle_histogram(assigned_df, n_vectors)

    candidate_configs = (
        replace(config, bits=bits) for bits in range(config.bits, KEY_BITS + 1)
    )
    config = min(
        candidate_configs, key=lambda candidate: candidate.copies_moved(angle_histogram)
    )
    passes = range(_PILOT_PASSES, _PILOT_PASSES + config.n_passes)
    links.append(
        _verify_pairs(
            _search_tiles(assigned_df, config, passes), vectors, config.threshold
        )
    )
    return connected_components(reduce(DataFrame.union, links))


def _estimate_angle_histogram(vectors: DataFrame, n_vectors: int) -> np.ndarray:
    """Estimate how many vectors in other components lie at each angle from an average vector.

    The histogram has one bin per degree from 0 to 180. Vectors are hashed into random groups, and
    each is compared with the next one in its group.
    """

    def count_angles(group: pa.Table) -> pa.Table:
        group = group.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
        unit_vectors, _ = _l2_normalize_rows(group["embedding"].combine_chunks())
        cosines = (unit_vectors[1:] * unit_vectors[:-1]).sum(axis=1).clip(-1, 1)
        cross_component = np.diff(group["component_id"].to_numpy()) != 0
        degrees, counts = np.unique_counts(
            np.degrees(np.arccos(cosines[cross_component])).round()
        )
        return pa.table({"degrees": degrees, "n": counts})

    angles = (
        vectors.withColumn("draw", xxhash64("vec_id"))
        .groupBy(pmod("draw", lit(n_vectors // TILE_ROWS + 1)))
        .applyInArrow(count_angles, "degrees double, n bigint")
        .groupBy("degrees")
        .sum("n")
    )
    counts = dict(angles.collect())
    return np.array([counts.get(degrees, 0) for degrees in range(181)])


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Filter materialized pairs to those already confirmed or whose vectors meet the threshold."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, _), (right, _) = (
                _l2_normalize_rows(batch[f"{id_col}_vector"]) for id_col in id_cols
            )
            yield batch.select(id_cols).filter((left * right).sum(axis=1) >= threshold)

    id_cols = ["vec_id", "other"]
    confirmed, borderline = (
        pairs.where(condition).select(id_cols)
        for condition in ("is_sure", "NOT is_sure")
    )
    if borderline.isEmpty():
        return confirmed
    required_ids = borderline.select(explode(array(id_cols)).alias("vec_id"))
    candidate_vectors = apply_bloom_filter(vectors, required_ids, "vec_id")
    borderline = borderline.distinct()
    for id_col in id_cols:
        vector_lookup = candidate_vectors.selectExpr(
            f"vec_id AS {id_col}", f"embedding AS {id_col}_vector"
        )
        borderline = borderline.join(force_shuffle_join(vector_lookup), id_col)
    return confirmed.union(borderline.mapInArrow(verify, confirmed.schema))


def _tile_rows(length: str) -> str:
    """Return a SQL expression for how many sketches of dimension ``length`` fill a tile side."""
    return f"least({SKETCH_TILE_ROWS}, ceil({SKETCH_TILE_BYTES} / {length}))"


def _assign_buckets(
    vectors: DataFrame, config: _SearchConfig, passes: range, *extra_cols: str
) -> DataFrame:
    """Return each vector's ``length`` and ``bucket`` for every ``pass``.

    ``extra_cols`` lists additional output columns: id columns or the quantized ``sketch``.
    """

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors, lengths = _l2_normalize_rows(batch["embedding"])
            batch = batch.append_column(
                "sketch", quantize_vectors(unit_vectors, lengths)
            )
            for pass_id in passes:
                rng = np.random.default_rng([config.seed, pass_id])
                yield pa.record_batch(
                    {
                        "pass": np.full(len(batch), pass_id),
                        "length": lengths,
                        "bucket": random_projection_hash(
                            unit_vectors, config.bits, rng
                        ),
                        **{name: batch[name] for name in extra_cols},
                    }
                )

    extra_fields = (
        f"{name} {'binary' if name == 'sketch' else 'bigint'}" for name in extra_cols
    )
    schema = ", ".join(["pass bigint, length int, bucket bigint", *extra_fields])
    n = config.n_buckets
    bounded_bucket = expr(
        f"if(bucket < {n}, bucket, pmod(xxhash64(pass, bucket), {n}))"
    )
    return vectors.mapInArrow(project, schema).withColumn("bucket", bounded_bucket)


def _search_tiles(
    vectors: DataFrame, config: _SearchConfig, passes: range, across_parts: bool = True
) -> DataFrame:
    """Run the given passes and return materialized pairs (``PAIRS_SCHEMA``) linking components.

    A large bucket is split into parts. Each pair of parts forms a tile, or each part alone if
    ``across_parts`` is false. The bucket's largest component needs no comparison with itself, so it
    is assigned the last parts, which are paired only with the first ``n_open``. This keeps the cost
    of a dense cluster linear.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        rng = np.random.default_rng([config.seed, tile["pass"][0].as_py(), 1])
        search_params = config.threshold, config.window, config.tile_recall
        return search_sketches(tile.sort_by("vec_id"), *search_params, rng)

    id_cols = ["vec_id", "component_id"]
    tile_rows = _tile_rows("length")
    oversized_buckets = materialize(
        _assign_buckets(vectors, config, passes, *id_cols)
        .groupBy(*_BUCKET_KEY, nullif("component_id", "vec_id").alias("joined"))
        .agg(count("*").alias("n"))
        .groupBy(*_BUCKET_KEY)
        # Isolating a component replicates all other rows to one more tile, so it must be large.
        .agg(
            expr("sum(n) AS total"),
            expr(
                f"max(if(joined IS NOT NULL AND n > {TILE_ROWS}, (n, joined), NULL)) AS top"
            ),
        )
        .where(f"total > {tile_rows}")
        .selectExpr(
            *_BUCKET_KEY,
            "top.joined AS largest",
            f"ceil((total - coalesce(top.n, 0)) / {tile_rows}) AS n_open",
            f"ceil(top.n / {tile_rows}) AS n_settled",
        )
    )
    n_oversized = oversized_buckets.count()
    hash_expr = "xxhash64(pass, vec_id)"
    part_expr = f"if(component_id = largest, n_open + pmod({hash_expr}, n_settled), pmod({hash_expr}, n_open))"
    other_parts_expr = "sequence(0, n_open + if(part < n_open, n_settled, 0) - 1)"

    def find_pairs(pass_batch: range) -> DataFrame:
        sketches = _assign_buckets(vectors, config, pass_batch, *id_cols, "sketch")
        return materialize(
            lookup(
                sketches, oversized_buckets, _BUCKET_KEY, ["vec_id"], n_rows=n_oversized
            )
            .fillna({"n_open": 1, "n_settled": 0})
            .where("n_open > 0")
            .withColumn("part", expr(part_expr))
            .withColumn(
                "other",
                expr(f"explode({other_parts_expr})" if across_parts else "part"),
            )
            .withColumns(
                {"low": least("part", "other"), "high": greatest("part", "other")}
            )
            .select(*_BUCKET_KEY, "low", "high", *id_cols, "sketch")
            .groupBy(*_BUCKET_KEY, "low", "high")
            .applyInArrow(search_tile, PAIRS_SCHEMA)
        )

    pass_batches = (
        passes[n : n + PASSES_PER_BATCH]
        for n in range(0, len(passes), PASSES_PER_BATCH)
    )
    return reduce(DataFrame.union, map(find_pairs, pass_batches))


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count each member's links within its component, including exact duplicates.

    A component's core is the vectors within half the threshold angle of its centroid. Any two core
    vectors are linked, so a dense cluster of any size needs no pairwise comparison. Non-core
    vectors are compared with the whole component in tiles.
    """
    component_key = ["component_id"]
    normalized_df = members.withColumn(
        "unit", _l2_normalize(col("embedding").cast("array<double>"))
    )
    centroids = (
        normalized_df.select(*component_key, "copies", posexplode("unit"))
        .groupBy(*component_key, "pos")
        .agg(expr("sum(col * copies) AS total"))
        .groupBy(*component_key)
        .agg(expr("array_sort(collect_list(struct(pos, total))).total AS sums"))
        .select(*component_key, _l2_normalize(col("sums")).alias("centre"))
    )
    centroid_similarity = _total(zip_with("unit", "centre", lambda x, y: x * y))
    is_core = centroid_similarity >= math.cos(math.acos(threshold) / 2) + 1e-9
    members = materialize(
        salted_join(normalized_df, centroids, component_key, ["vec_id"])
        .withColumn("core", coalesce(is_core, lit(False)))
        .drop("unit", "centre")
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        unit_vectors, lengths = _l2_normalize_rows(tile["embedding"].combine_chunks())
        ids, copies, in_core, is_query = map(
            np.array, tile.select(["vec_id", "copies", "core", "asks"])
        )
        linked = _similarity_mask(
            unit_vectors, lengths, is_query, ~is_query, threshold
        ) & (ids[is_query, None] != ids[~is_query])
        counts = np.zeros(len(ids), np.int64)
        counts[is_query] = linked @ copies[~is_query]
        counts[~is_query] = copies[is_query] @ linked * in_core[~is_query]
        return pa.table({"vec_id": ids, "found": counts}).filter(counts > 0)

    def assign_parts(df: DataFrame, part_col: str) -> DataFrame:
        parts = split_groups_by_weight(df, component_key, "vec_id", lit(1), TILE_ROWS)
        return parts.drop("n_parts", *_VECTOR_KEY).withColumnRenamed("part", part_col)

    def replicate_to_parts(
        df: DataFrame, other_df: DataFrame, part_col: str
    ) -> DataFrame:
        parts = materialize(other_df.select(*component_key, part_col).distinct())
        return lookup(df, parts, component_key, ["vec_id"], "inner")

    non_core = assign_parts(members.where("NOT core"), "fringe_part")
    all_members = assign_parts(members, "whole_part")
    link_counts = (
        replicate_to_parts(non_core, all_members, "whole_part")
        .withColumn("asks", lit(True))
        .unionByName(
            replicate_to_parts(all_members, non_core, "fringe_part").withColumn(
                "asks", lit(False)
            )
        )
        .groupBy(*component_key, "fringe_part", "whole_part")
        .applyInArrow(count_tile_links, "vec_id bigint, found bigint")
        .groupBy("vec_id")
        .agg(F.sum("found").alias("found"))
    )
    core_sizes = (
        members.where("core")
        .groupBy(*component_key)
        .agg(F.sum("copies").alias("n_core"))
    )
    return (
        lookup(
            members.drop("embedding"),
            materialize(core_sizes),
            component_key,
            ["vec_id"],
        )
        .join(link_counts, "vec_id", "left")
        .selectExpr(
            *_VECTOR_KEY,
            *component_key,
            "if(core, n_core, copies) - 1 + coalesce(found, 0) AS n_links",
        )
    )


def _l2_normalize(vector: Column) -> Column:
    """L2-normalize a vector, first scaling by its largest magnitude to avoid over- or underflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return zip_with(values, array_repeat(divisor, size(vector)), try_divide)

    scaled = divide(vector, greatest(array_max(vector), -array_min(vector)))
    return divide(scaled, sqrt(_total(transform(scaled, lambda x: x * x))))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _l2_normalize_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of unit vectors and their dimensions. Vectors must be valid."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), lengths


def _similarity_mask(
    unit_vectors: np.ndarray, lengths: np.ndarray, left, right, threshold: float
) -> np.ndarray:
    """Return a mask of the left-right row pairs that meet the threshold and match in dimension."""
    return (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        lengths[left, None] == lengths[right]
    )
