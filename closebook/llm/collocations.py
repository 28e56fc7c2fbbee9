"""Rank collocations by their minimum Dice coefficient across all split points."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from closebook.llm.documents import get_shuffle_partitions
from closebook.llm.phrases import count_phrases
from closebook.operators.joins import salted_join, force_shuffle_join
from closebook.sources.scratch import materialize

# The score of a phrase whose parts always occur together.
MAX_SCORE = 1_000_000

_HEATS_PER_FINAL = 256
_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    covered_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` collocations per ``lang``, with a 1-based ``rank``.

    Candidates are phrases from :func:`count_phrases` with at least two words; ``a`` is their count.
    Each split point gives two parts with counts ``l`` and ``r``, and scores ``2 * a / (l + r)``
    times ``MAX_SCORE``, floored using exact arithmetic. The lowest-scoring split is used, with ties
    going to the first. A candidate is dropped if a longer one accounts for at least
    ``covered_percent`` percent of its occurrences. ``n`` is the language's total word count.

    Score ties are broken by descending count, then by phrase in byte order. Nulls, long texts,
    duplicate rows, other columns and empty input are handled as in :func:`count_phrases`.
    """
    counts_df = materialize(count_phrases(docs, min_count, max_words))
    left = "slice(words, 1, cut)"
    right = "slice(words, cut + 1, n_words)"
    parts_df = (
        counts_df.where("n_words > 1")
        .selectExpr(*_PHRASE_KEY, "n AS a", "n_words", "split(phrase, ' ') AS words")
        .withColumn("cut", expr("explode(sequence(1, n_words - 1))"))
        .selectExpr(
            *_PHRASE_KEY,
            "a",
            "cut",
            f"posexplode(array({left}, {right})) AS (side, part)",
        )
        .withColumn("part", array_join("part", " "))
    )
    # A part occurs at least as often as its phrase, so the join always finds its count.
    part_counts_df = counts_df.selectExpr("lang", "phrase AS part", "n")
    score_expr = f"CAST(a AS DECIMAL(20, 0)) * {2 * MAX_SCORE} DIV (l + r)"
    scored_df = (
        salted_join(parts_df, part_counts_df, ["lang", "part"], ["phrase"])
        .repartition(*_PHRASE_KEY)
        .groupBy(*_PHRASE_KEY, "a", "cut")
        .agg(expr("sum(if(side = 0, n, 0)) AS l"), expr("sum(if(side = 1, n, 0)) AS r"))
        .groupBy(*_PHRASE_KEY, "a")
        .agg(expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest"))
        .select(*_PHRASE_KEY, "a", "weakest.*")
    )
    # Checking prefixes and suffixes is enough: a phrase with the candidate in its middle is no more
    # frequent than a one-word extension of that candidate.
    coverage_df = parts_df.groupBy("lang", col("part").alias("phrase")).agg(
        F.max("a").alias("cover")
    )
    filtered_df = scored_df.join(
        force_shuffle_join(coverage_df), _PHRASE_KEY, "left"
    ).where(f"cover IS NULL OR 100 * cover < {covered_percent} * a")
    totals_df = counts_df.where("n_words = 0").select("lang", "n")
    return (
        _top_k_per_language(filtered_df, top)
        .join(totals_df, "lang")
        .selectExpr(
            "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
        )
    )


def _top_k_per_language(scored_df: DataFrame, top: int) -> DataFrame:
    """Select the top k in stages over hash buckets, so no task sorts all of a large language."""
    n_buckets = get_shuffle_partitions(scored_df)
    while True:
        window = Window.partitionBy("lang", pmod(xxhash64("phrase"), lit(n_buckets)))
        rank = row_number().over(window.orderBy(desc("score"), desc("a"), "phrase"))
        scored_df = scored_df.withColumn("rank", rank).where(col("rank") <= top)
        if n_buckets == 1:
            return scored_df
        n_buckets = math.ceil(n_buckets / _HEATS_PER_FINAL)
