"""Mix sources to target weights using systematic sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    inline,
    isnan,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from closebook.llm.documents import deduplicate_by_key, join_document_flags
from closebook.operators.joins import lookup
from closebook.operators.ranking import number_rows
from closebook.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` maps each ``source`` to a ``weight``. A budget of ``scale`` times the corpus word
    count is allocated to the sources by weight. Each target is capped at ``max_epochs`` times its
    source's word count, and the excess is redistributed among the other sources.

    A document's expected number of copies is ``target / source_size``. These expectations are
    accumulated per source from a random offset, and a document is sampled once for each integer
    the running sum crosses at its row. Documents are sorted by size, so the sampled word count
    differs from the target by less than the size of the source's longest document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``.
    The result is deterministic for a given ``seed``, regardless of row order or partitioning. Null
    is treated as its own source. A source with no words or no positive weight gets no copies.
    Rows with a null id are dropped, and the rest are deduplicated by id. Ties in size are broken
    by a hash of the seed and the id. A null text has zero words. Texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    unique_docs = deduplicate_by_key(docs.select("doc_id", "text", "source"))
    return _build_mix_plan(unique_docs, weights, scale, max_epochs, seed)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each document, with all its columns, as many times as :func:`plan_mix` specifies."""
    unique_docs = deduplicate_by_key(docs)
    plan = _build_mix_plan(unique_docs, weights, scale, max_epochs, seed)
    copies = materialize(
        plan.where("copies > 0").selectExpr("doc_id", "copies AS mark")
    )
    max_copies = copies.agg(F.max("mark")).first()[0] or 0
    return join_document_flags(unique_docs, copies, max_copies).select(
        inline(array_repeat("row", "mark"))
    )


def source_key() -> Column:
    """Return ``source`` as a non-null join key that sorts by code point, with nulls last."""
    return coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key")


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int
) -> DataFrame:
    if scale < 0 or max_epochs <= 0:
        raise ValueError(
            "The scale must not be negative, and max_epochs must be positive."
        )
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            source_key(),
            coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
            .cast("bigint")
            .alias("size"),
            xxhash64(lit(seed), "doc_id").alias("draw"),
        )
    )
    ranked_docs = number_rows(doc_sizes, "source_key", "size", "draw", "doc_id")
    valid_weights = weights.where((col("weight") > 0) & ~isnan("weight"))
    valid_weights = valid_weights.groupBy(source_key()).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        ranked_docs.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.min("row_no").alias("first_no"))
        .join(valid_weights, "source_key", "left")
    )
    targets = _with_targets(sources, scale, max_epochs)

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    # The integer part yields the same number of copies at any offset. Accumulating only the
    # fractional part keeps the sums precise enough for billions of rows.
    base_copies = floor(expected_copies)
    offset = pmod(xxhash64(lit(seed), "source_key"), lit(1 << 16)) / (1 << 16)
    position = col("row_no") - col("first_no")
    before, after = (
        floor(offset + n * (expected_copies - base_copies))
        for n in (position, position + 1)
    )
    copies = base_copies + least(after - before, lit(1))
    return lookup(ranked_docs, targets, ["source_key"], ["doc_id"]).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def _with_targets(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until no new source is capped."""
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        remaining_budget = F.sum("source_size") * float(scale) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return sources.withColumn("target", least(weight * rate, cap))
        rate = next_rate
