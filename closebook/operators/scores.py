"""Point-in-time operators for external signal scores and macroeconomic releases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    max_by,
    struct,
    trunc,
    when,
)

from closebook.functions import rolling
from closebook.functions.numeric import correlation, finite_or_null, has_multiple_values
from closebook.operators.joins import (
    broadcast_date_table,
    join_next_bar,
    force_shuffle_join,
    sized_lookup,
    with_group_aggregates,
)
from closebook.operators.keys import get_latest_rows
from closebook.operators.partitions import repartition_for_aggregation
from closebook.operators.ranking import with_ranks
from closebook.schemas import BAR_KEY
from closebook.sources.scratch import materialize

CROSS_SECTION_KEY = ("signal_name", "date")

_SCORE_KEY = (*CROSS_SECTION_KEY, "ticker")
_VERSION_ORDER = ("published_at", "score")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop rows with a null or non-finite score."""
    return scores.where(isnotnull(finite_or_null("score")))


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest finite version of each score, breaking ties by highest score."""
    return get_latest_rows(filter_valid_scores(scores), _SCORE_KEY, _VERSION_ORDER)


def with_delayed_scores(
    panel: DataFrame, scores: DataFrame, signals: Sequence[str]
) -> DataFrame:
    """Add a column per signal with the previous row's score, if published before the row's date."""
    score_versions = (
        _get_end_of_day_versions(scores.where(col("signal_name").isin(*signals)))
        .groupBy("ticker", col("date").alias("_previous"))
        .agg(
            expr("collect_list(struct(published_on, score, signal_name)) AS _versions")
        )
    )

    def get_as_of_score(signal: str) -> Column:
        available_versions = F.filter(
            "_versions",
            lambda v: (v.signal_name == signal) & (v.published_on < col("date")),
        )
        return array_max(available_versions)["score"].alias(signal)

    return (
        panel.withColumn("_previous", lag("date").over(rolling.history("ticker")))
        .join(force_shuffle_join(score_versions), ["ticker", "_previous"], "left")
        .select(*panel.columns, *map(get_as_of_score, signals))
    )


def audit_score_timing(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Count early, on-time, late (untradable) and unmatched scores per signal and month."""
    sessions = bars.select(*BAR_KEY).distinct().withColumn("next_session", col("date"))
    timing_sql = """
        CASE WHEN date(published_at) < date THEN 'early'
             WHEN next_session IS NULL THEN 'unmatched'
             WHEN date(published_at) >= next_session THEN 'late'
             ELSE 'on_time' END"""
    categories = ("early", "unmatched", "late", "on_time")
    return (
        join_next_bar(
            filter_valid_scores(scores).distinct(), sessions, slice_by=scores.columns
        )
        .withColumn("timing", expr(timing_sql))
        .groupBy("signal_name", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_scores"),
            *(expr(f"count_if(timing = '{name}') AS n_{name}") for name in categories),
        )
    )


def compute_score_outcomes(
    scores: DataFrame, panel: DataFrame, horizon: int = 5
) -> DataFrame:
    """Pair each score published in time with the forward log return from the next session."""
    forward_returns = panel.select(
        *BAR_KEY,
        col("date").alias("entry_date"),
        rolling.log_return("close", horizon, delay=-horizon).alias("outcome"),
    )
    tradable = join_next_bar(
        _get_end_of_day_versions(scores), forward_returns, CROSS_SECTION_KEY
    ).where("outcome IS NOT NULL AND published_on < entry_date")
    latest_values = (
        max_by(name, "published_on").alias(name) for name in ("score", "outcome")
    )
    return tradable.groupBy(*_SCORE_KEY, "slice").agg(*latest_values).drop("slice")


def compute_rank_correlations(outcomes: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of scores and outcomes per signal and date."""
    pairs = outcomes.select(
        *CROSS_SECTION_KEY, "score", F.round("outcome", 10).alias("outcome")
    )
    # below + through equals twice the average rank of the tied rows, minus one.
    ranks = with_ranks(pairs, CROSS_SECTION_KEY, "score", "outcome").selectExpr(
        *CROSS_SECTION_KEY,
        "score_rank.below + score_rank.through AS by_score",
        "outcome_rank.below + outcome_rank.through AS by_outcome",
    )
    return ranks.groupBy(*CROSS_SECTION_KEY).agg(
        count("*").alias("n_assets"),
        correlation("by_score", "by_outcome").alias("rank_correlation"),
    )


def compute_quintile_returns(outcomes: DataFrame) -> DataFrame:
    """Compute the mean return per signal and score quintile, weighting dates equally."""
    return (
        with_ranks(outcomes.drop("ticker"), CROSS_SECTION_KEY, "score")
        .withColumn(
            "quintile", expr("int(1 + (5 * score_rank.below) div score_rank.size)")
        )
        .groupBy(*CROSS_SECTION_KEY, "quintile")
        .agg(count("*").alias("n_scores"), avg("outcome").alias("outcome"))
        .groupBy("signal_name", "quintile")
        .agg(
            F.sum("n_scores").alias("n_scores"),
            count("*").alias("n_dates"),
            avg("outcome").alias("mean_return"),
        )
    )


def with_long_weights(scores: DataFrame) -> DataFrame:
    """Add ``long_weight``: positive scores normalized to sum to 1 per signal and date."""
    total = expr("sum(greatest(score, 0))")
    return with_group_aggregates(
        scores, CROSS_SECTION_KEY, ["ticker"], sized_lookup, _total=total
    ).selectExpr(*scores.columns, "if(score > 0, score / _total, 0) AS long_weight")


def with_neutral_weights(scores: DataFrame) -> DataFrame:
    """Add ``neutral_weight``: demeaned scores normalized so their absolute values sum to 1."""
    mean = when(has_multiple_values("score"), avg("score"))
    scores_with_mean = with_group_aggregates(
        scores, CROSS_SECTION_KEY, ["ticker"], _mean=mean
    )
    total = expr("sum(abs(score - _mean))")
    return with_group_aggregates(
        scores_with_mean, CROSS_SECTION_KEY, ["ticker"], _total=total
    ).selectExpr(
        *scores.columns,
        "coalesce(try_divide(score - _mean, _total), 0) AS neutral_weight",
    )


def compute_tradable_signal_weights(scores: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute long-only weights per signal, traded on the session after each score date.

    A ticker whose score is missing or not published before the trade date gets weight 0.
    """
    timeline = (
        scores.selectExpr("date", "date(NULL) AS session")
        .union(bars.selectExpr("date - 1", "date"))
        .groupBy("date")
        .agg(F.max("session").alias("session"))
    )
    forward_window = rolling.so_far().orderBy(desc("date"))
    next_sessions = timeline.select(
        "date", F.min("session").over(forward_window).alias("trade_date")
    )

    is_available = isnotnull(finite_or_null("score")) & expr(
        "date(published_at) < trade_date"
    )
    as_of_scores = materialize(
        repartition_for_aggregation(scores, _SCORE_KEY)
        .join(
            broadcast_date_table(next_sessions.where("trade_date IS NOT NULL")), "date"
        )
        .groupBy(*_SCORE_KEY, "trade_date")
        .agg(F.max(when(is_available, struct(*_VERSION_ORDER)))["score"].alias("score"))
    )
    weighted = with_long_weights(as_of_scores)
    session_key = ["signal_name", "trade_date"]
    return (
        with_group_aggregates(
            weighted, session_key, ["ticker"], sized_lookup, newest=F.max("date")
        )
        .where("date = newest")
        .selectExpr(
            "signal_name",
            "trade_date AS date",
            "ticker",
            "long_weight AS target_weight",
        )
    )


def with_macro_series(
    df: DataFrame, releases: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Add a column per series with the latest period's reading released before the row's date.

    The as-of lookup runs once per date, not once per bar.
    """
    release = struct("period_start", "released_at", "reading")
    release_events = releases.where(isnotnull(finite_or_null("reading"))).select(
        expr("date(released_at) + 1 AS date"),
        *(when(col("series_name") == name, release).alias(name) for name in series),
    )
    as_of_readings = (
        release_events.unionByName(
            df.select("date").distinct(), allowMissingColumns=True
        )
        .groupBy("date")
        .agg(*(F.max(name).alias(name) for name in series))
        .select(
            "date",
            *(F.max(s).over(rolling.so_far())["reading"].alias(s) for s in series),
        )
    )
    return df.join(broadcast_date_table(as_of_readings), "date", "left").select(
        *df.columns, *series
    )


def _get_end_of_day_versions(scores: DataFrame) -> DataFrame:
    """Return the latest finite version of each score per publication date, ``published_on``."""
    dated_scores = filter_valid_scores(scores).withColumn(
        "published_on", col("published_at").cast("date")
    )
    return get_latest_rows(
        dated_scores, (*_SCORE_KEY, "published_on"), _VERSION_ORDER
    ).drop("published_at")
