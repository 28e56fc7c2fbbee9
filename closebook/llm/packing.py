"""Pack examples into training sequences under multiple capacity limits.

Implements vector bin packing with the dot-product heuristic of Panigrahy, Talwar, Uyeda and Wieder,
"Heuristics for Vector Bin Packing" (2011).
"""

from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    rpad,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from closebook.llm.batches import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    slice_text_batches,
)
from closebook.llm.documents import sanitize_text
from closebook.llm.tokenizing import ID_TYPE, get_worker_encoder, broadcast_tokenizer

POOL_SIZE = 4096
# Gaps up to this fraction of a sequence are padded rather than filled by splitting a text.
TOLERATED_PADDING = 1 / 256

_PIECES_PER_BATCH = 256
_POSITION_COLUMNS = ("sequence_id", "offset")
_PACKED_COLUMNS = ("token_ids", "loss_mask")
# Task input bytes per token of sequence length. At ~4 bytes per token, a task fills over 100 sequences.
_TASK_BYTES_PER_TOKEN = 512


class SequenceLimits(NamedTuple):
    """Capacity limits of a single sequence."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """An example of ``doc_tokens`` tokens, or a slice of it beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    token_ids: np.ndarray
    loss_mask: np.ndarray

    @property
    def demand(self) -> SequenceLimits:
        """The sequence capacity this piece requires."""
        return SequenceLimits(self.length, 1, self.loss_tokens)

    def cut(self, limits: SequenceLimits) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that fits ``limits`` (must be positive) and the remainder."""
        loss_counts = np.cumsum(self.loss_mask[: limits.tokens])
        n = int(loss_counts.searchsorted(limits.loss_tokens, side="right"))
        n_loss = int(loss_counts[n - 1])
        ids = self.token_ids
        mask = self.loss_mask
        head = Piece(
            self.doc_id, self.start, n, n_loss, self.doc_tokens, ids[:n], mask[:n]
        )
        tail_fields = (
            self.start + n,
            self.length - n,
            self.loss_tokens - n_loss,
            self.doc_tokens,
        )
        return head, Piece(self.doc_id, *tail_fields, ids[n:], mask[n:])


class PackingPool:
    """A pool of items to pack. Each row of ``demands`` must fit within ``capacity``."""

    def __init__(self, demands: np.ndarray, capacity: np.ndarray):
        weighted = demands * demands.mean(axis=0) / capacity.astype(float) ** 3
        # Sort by the first dimension so that only a prefix of the items needs checking for fit.
        self._items = np.argsort(demands[:, 0], kind="stable")
        self._needs, self._worth = demands[self._items].T.copy(), weighted[self._items]
        self._free = np.ones(len(demands), bool)
        self.size = len(demands)

    def take(self, remaining: np.ndarray) -> int | None:
        """Pop the best item that fits ``remaining`` and return its index, or None if nothing fits.

        The best item has the largest dot product of demand and remaining capacity. Dimensions are
        normalized by capacity and weighted by mean demand, so the scarcest one dominates.
        """
        n = self._needs[0].searchsorted(remaining[0], side="right")
        fits = self._free[:n] & (self._needs[1:, :n] <= remaining[1:, None]).all(axis=0)
        if not fits.any():
            return None
        best = np.where(fits, self._worth[:n] @ remaining.astype(float), -1.0).argmax()
        item, self._free[best] = int(self._items[best]), False
        self.size -= 1
        if 2 * self.size <= len(is_pending := self._free):
            self._items, self._worth = self._items[is_pending], self._worth[is_pending]
            self._needs, self._free = (
                self._needs[:, is_pending].copy(),
                is_pending[is_pending],
            )
        return item


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    pool_size: int = POOL_SIZE,
    keep_whole: bool = False,
) -> DataFrame:
    """Apply :func:`pack_examples` to each row's ``text``, with loss on all of its tokens.

    If ``prompt_column`` is set, the prompt is prepended and masked from the loss, and
    ``keep_whole`` is implied. A null or empty text yields only ``end_id``. Other columns are ignored.
    """
    parts = [struct(sanitize_text(), lit(True).alias("bears_loss"))]
    if prompt_column:
        prompt = sanitize_text(prompt_column).alias("text")
        parts.insert(0, struct(prompt, lit(False).alias("bears_loss")))
    examples = docs.select("doc_id", array(parts).alias("parts"))
    # Each task leaves its last sequence partly filled, so coalesce small inputs into few partitions.
    byte_sums = (F.sum(octet_length(name)) for name in ("text", prompt_column) if name)
    n_bytes = sum(total or 0 for total in docs.agg(count("*"), *byte_sums).first())
    n_partitions = np.clip(
        n_bytes // (limits.tokens * _TASK_BYTES_PER_TOKEN), 1, 2**31 - 1
    )
    options = limits, keep_whole or bool(prompt_column), pool_size
    return pack_examples(
        examples.coalesce(int(n_partitions)), tokenizer_path, end_id, *options
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits,
    keep_whole: bool = True,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Tokenize each row and pack it into sequences that satisfy all ``limits``.

    A row has a ``doc_id`` and an array of ``parts``, each with a non-null ``text`` and
    ``bears_loss``. ``end_id`` is appended to each part with ``bears_loss`` set. An example that
    does not fit an empty sequence, however long, is split into maximal pieces. Unless
    ``keep_whole`` is set, a pending piece is also split to fill a sequence in which none fits.

    Returns one row per :class:`Piece`, with its ``sequence_id``, its ``offset`` in that sequence,
    and a ``loss_mask`` of one byte per token. There is no shuffle: each task packs its own rows in
    pools of ``pool_size`` pieces, in an order that is deterministic across retries. Sequence ids
    are unique but not consecutive.

    Every row is packed, including duplicates and rows with a null id. Empty input returns no rows.
    Ties go to the piece that entered the pool first.
    """
    if min(*limits, pool_size) < 1:
        raise ValueError("The limits and the pool size must be positive.")
    tokenizer = broadcast_tokenizer(examples.sparkSession, tokenizer_path)
    names = Piece._fields + _POSITION_COLUMNS

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenize_and_split(batches, tokenizer, end_id, limits)
        placements = place_pieces(pieces, limits, keep_whole, pool_size)
        while rows := [
            (*piece, *position)
            for piece, *position in islice(placements, _PIECES_PER_BATCH)
        ]:
            columns = dict(zip(names, zip(*rows)))
            packed = {
                n: pa.array([part.tobytes() for part in columns[n]])
                for n in _PACKED_COLUMNS
            }
            yield pa.record_batch(
                {
                    n: packed[n] if n in packed else pa.array(columns[n], pa.int64())
                    for n in names
                }
            )

    flattened = examples.selectExpr(
        "bigint(doc_id) AS doc_id",
        "array_join(parts.text, '') AS text",
        "transform(parts.text, part -> octet_length(part)) AS part_bytes",
        "parts.bears_loss AS bears_loss",
    )
    partition_offset = shiftleft(spark_partition_id().cast("bigint"), 32)
    return (
        flattened.sortWithinPartitions(xxhash64("doc_id"), *flattened.columns)
        .mapInArrow(
            pack_partition,
            ", ".join(
                f"{n} {'binary' if n in _PACKED_COLUMNS else 'bigint'}" for n in names
            ),
        )
        .withColumn("sequence_id", partition_offset + col("sequence_id"))
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Assemble the output of :func:`pack_examples` into one training-ready row per sequence.

    Returns the packed ``token_ids`` and ``loss_mask`` padded to ``length``, and the ``segments``
    needed to build the attention mask.
    """

    def concat_and_pad(name: str, padding: bytes) -> Column:
        concatenated = aggregate(
            f"parts.{name}", lit(b""), lambda acc, part: concat(acc, part)
        )
        return rpad(concatenated, length * len(padding), lit(padding)).alias(name)

    segment_cols = ["offset", "length", "loss_tokens", "doc_id"]
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct(*segment_cols, *_PACKED_COLUMNS))).alias(
                "parts"
            )
        )
        .select(
            "sequence_id",
            concat_and_pad("token_ids", np.array([pad_id], ID_TYPE).tobytes()),
            concat_and_pad("loss_mask", bytes(1)),
            transform("parts", lambda part: part.dropFields(*_PACKED_COLUMNS)).alias(
                "segments"
            ),
        )
    )


def place_pieces(
    pieces: Iterator[Piece],
    limits: SequenceLimits,
    keep_whole: bool = True,
    pool_size: int = POOL_SIZE,
) -> Iterator[tuple[Piece, int, int]]:
    """Yield each piece with its sequence id and offset. The open sequence carries over between pools."""
    capacity = np.array(limits)
    sequence_id, remaining = 0, capacity
    while pending := list(islice(pieces, pool_size)):
        pool = PackingPool(np.array([piece.demand for piece in pending]), capacity)
        while pool.size:
            if (item := pool.take(remaining)) is not None:
                piece = pending[item]
            else:
                piece = pending[pool.take(capacity)]
                if (
                    not keep_whole
                    and remaining.all()
                    and remaining[0] > TOLERATED_PADDING * limits.tokens
                ):
                    head, piece = piece.cut(SequenceLimits(*remaining))
                    yield head, sequence_id, limits.tokens - remaining[0]
                sequence_id, remaining = sequence_id + 1, capacity
            yield piece, sequence_id, limits.tokens - remaining[0]
            remaining = remaining - piece.demand
        pending.clear()


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    limits: SequenceLimits,
) -> Iterator[Piece]:
    for batch in slice_text_batches(batches):
        sizes, has_loss = (
            np.array(batch[n].flatten()) for n in ("part_bytes", "bears_loss")
        )
        parts = to_binary_array(flat_bytes(batch["text"])[0], lengths_to_bounds(sizes))
        ids, bounds = get_worker_encoder(tokenizer).encode(parts)
        ids = np.insert(ids, bounds[1:][has_loss], end_id)
        bounds = bounds + lengths_to_bounds(has_loss)
        mask = np.repeat(has_loss, np.diff(bounds))
        doc_bounds = bounds[
            lengths_to_bounds(pc.list_value_length(batch["part_bytes"]).to_numpy())
        ].tolist()
        for doc_id, start, end in zip(
            batch["doc_id"].to_pylist(), doc_bounds, doc_bounds[1:]
        ):
            n, span = end - start, slice(start, end)
            remainder = Piece(
                doc_id, 0, n, np.count_nonzero(mask[span]), n, ids[span], mask[span]
            )
            while (
                remainder.length > limits.tokens
                or remainder.loss_tokens > limits.loss_tokens
            ):
                head, remainder = remainder.cut(limits)
                yield head
            if remainder.length:
                yield remainder
