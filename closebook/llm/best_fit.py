"""Pack documents into as few sequences as possible, splitting only those that exceed the capacity.

This is a hierarchical version of the best-fit packing in Ding et al., "Fewer Truncations Improve
Language Modeling" (2024). Each task packs its own documents and finalizes the bins that are nearly
full. Underfull bins are treated as items and repacked at each level of a merge tree. The merge
shuffles only bin ids and loads, not token ids.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    shiftleft,
    shiftright,
    spark_partition_id,
)

from closebook.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    coalesce_batches,
    parent_indices,
    slice_text_batches,
)
from closebook.llm.documents import select_id_and_text, split_groups_by_weight
from closebook.llm.tokenizing import get_worker_encoder, broadcast_tokenizer
from closebook.operators.joins import broadcast_if_small
from closebook.sources.layouts import partition_by
from closebook.sources.scratch import (
    materialize,
    materialize_with_layout,
    materialize_with_metrics,
)

# Approximate number of bytes of token ids that a task buffers and packs at a time.
POOL_BYTES = 32 << 20
MAX_GROUP_BINS = 100_000

_PIECES_PER_BATCH = 256
_TASK_SHIFT = 32
_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)


def pack_best_fit(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    fill_threshold: float = 0.998,
    fan_in: int = 16,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack into sequences of up to ``capacity`` tokens.

    Longer texts of any length are split into pieces of ``capacity`` tokens plus a remainder. A bin
    is finalized once its fill ratio reaches ``fill_threshold``. Underfull bins are merged across
    ``fan_in`` tasks, then across ``fan_in`` such groups, and so on. Groups with more than
    ``MAX_GROUP_BINS`` bins are split.

    Returns one row per piece: ``doc_id``, the ``piece`` index, the ``start`` and ``length`` of its
    packed ``token_ids`` in the document, its ``sequence_id`` and its ``offset`` in that sequence.
    Sequence ids are unique but not consecutive.

    Every row is packed, including duplicates and rows with a null id. Null or empty text produces
    only ``end_id``. Pieces of equal length are placed in row order, and ties between bins go to the
    one created first. Other columns are ignored, and empty input produces no rows.
    """
    if capacity < 1 or fan_in < 2 or not 0 <= fill_threshold <= 1:
        raise ValueError(
            "Give a positive capacity, a fan-in above 1 and a share from 0 to 1."
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    full_load = capacity * fill_threshold

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bins = 0
        for pool in coalesce_batches(
            _tokenize_and_split(batches, tokenizer, end_id, capacity), POOL_BYTES
        ):
            bins, offsets, loads = best_fit(pool["length"].to_numpy(), capacity)
            bin_cols = {
                "bin": n_bins + bins,
                "offset": offsets,
                "is_full": loads[bins] >= full_load,
            }
            table = pa.table(
                [*pool.columns, *bin_cols.values()], [*pool.column_names, *bin_cols]
            )
            yield from table.to_batches(_PIECES_PER_BATCH)
            n_bins += len(loads)

    partition_prefix = shiftleft(spark_partition_id().cast("bigint"), _TASK_SHIFT)
    pieces_df = materialize_with_layout(
        partition_by(),
        select_id_and_text(docs)
        .mapInArrow(
            pack_partition,
            f"{_PIECE_SCHEMA}, bin bigint, offset bigint, is_full boolean",
        )
        .withColumn("bin", partition_prefix + col("bin")),
    )
    underfull_df = pieces_df.where("NOT is_full")
    bin_loads_df = underfull_df.groupBy("bin").agg(F.sum("length").alias("load"))
    assignments_df = _tree_merge_bins(bin_loads_df, capacity, full_load, fan_in)
    piece_cols = [column.split()[0] for column in _PIECE_SCHEMA.split(",")]
    return (
        underfull_df.join(broadcast_if_small(assignments_df), "bin")
        .selectExpr(*piece_cols, "sequence_id", "offset + shift AS offset")
        .union(pieces_df.where("is_full").select(*piece_cols, "bin", "offset"))
    )


def best_fit(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run best-fit decreasing and return each item's bin and offset, and each bin's load.

    Items are processed largest first, and each is assigned to the fullest bin that can fit it.
    """
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    open_bins, n_bins = [], 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if (index := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets, np.bincount(bins, sizes).astype(np.int64)


def _tree_merge_bins(
    bins_df: DataFrame, capacity: int, full_load: float, fan_in: int
) -> DataFrame:
    """Map each underfull ``bin`` to its final ``sequence_id`` and its offset there (``shift``)."""

    def merge_bins(items: pa.Table) -> pa.Table:
        items = items.sort_by("sequence_id")
        ids = items["sequence_id"].to_numpy()
        bins, offsets, loads = best_fit(items["load"].to_numpy(), capacity)
        # A merged bin inherits its first item's id, so it stays in that item's branch of the tree.
        merged_ids = np.empty(len(loads), np.int64)
        merged_ids[bins[offsets == 0]] = ids[offsets == 0]
        bin_cols = {
            "host": merged_ids[bins],
            "step": offsets,
            "fills": loads[bins] >= full_load,
        }
        return pa.table({"sequence_id": ids, **bin_cols})

    partition_id = shiftright("sequence_id", _TASK_SHIFT)
    assignments_df, metrics = materialize_with_metrics(
        bins_df.selectExpr(
            "bin", "load", "bin AS sequence_id", "0L AS shift", "false AS is_full"
        ),
        n_tasks=coalesce(F.max(partition_id) + 1, lit(0)),
    )
    tasks_per_node = 1
    while True:
        tasks_per_node *= fan_in
        items_df = (
            assignments_df.where("NOT is_full")
            .groupBy("sequence_id")
            .agg(F.sum("load").alias("load"))
        )
        items_df = items_df.withColumn("node", floor(partition_id / tasks_per_node))
        merges_df = (
            split_groups_by_weight(
                items_df, ["node"], "sequence_id", lit(1), MAX_GROUP_BINS
            )
            .groupBy("node", "part")
            .applyInArrow(
                merge_bins,
                "sequence_id bigint, host bigint, step bigint, fills boolean",
            )
        )
        assignments_df = materialize(
            assignments_df.join(merges_df, "sequence_id", "left").selectExpr(
                *("bin", "load", "coalesce(host, sequence_id) AS sequence_id"),
                *(
                    "shift + coalesce(step, 0) AS shift",
                    "coalesce(fills, true) AS is_full",
                ),
            )
        )
        if tasks_per_node >= metrics["n_tasks"]:
            return assignments_df.select("bin", "sequence_id", "shift")


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        token_ids, bounds = get_worker_encoder(tokenizer).encode(batch["text"], end_id)
        doc_piece_bounds = lengths_to_bounds(-(-np.diff(bounds) // capacity))
        doc_index = parent_indices(doc_piece_bounds)
        piece_index = np.arange(len(doc_index)) - doc_piece_bounds[doc_index]
        piece_token_bounds = np.append(
            bounds[doc_index] + piece_index * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_index * capacity,
                "length": np.diff(piece_token_bounds),
                "token_ids": to_binary_array(token_ids, piece_token_bounds).cast(
                    pa.binary()
                ),
            }
        )
