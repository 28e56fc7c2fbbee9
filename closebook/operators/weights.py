"""Constraints, smoothing and exposure reports for portfolio weight tables.

A weight table has the columns ``portfolio_id, date, ticker, target_weight``. The operators take
and return that schema after :func:`clean_weights`, so they can be chained and then backtested.
A ticker without a row on one of its portfolio's dates has weight 0.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    isnull,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    when,
)

from closebook.functions.numeric import clip, finite_or_null, zero_if_null
from closebook.functions.rolling import history
from closebook.operators.joins import (
    join_latest_bar,
    lookup,
    apply_bloom_filter,
    force_shuffle_join,
    sized_lookup,
    with_group_aggregates,
)
from closebook.operators.keys import deduplicate
from closebook.operators.panel import get_closing_prices
from closebook.operators.partitions import repartition_for_aggregation
from closebook.operators.ranking import with_ranks
from closebook.schemas import BAR_KEY
from closebook.sources.scratch import materialize

SESSION_KEY = ("portfolio_id", "date")
POSITION_KEY = (*SESSION_KEY, "ticker")

MAX_SHARD_CELLS = 250_000


def clean_weights(weights: DataFrame) -> DataFrame:
    """Fill missing weights with 0 and deduplicate by position key. Conflicts fail the job."""
    if "target_weight" not in weights.columns:
        raise ValueError(
            "The input has no 'target_weight' column; apply a strategy first."
        )
    weight = zero_if_null(finite_or_null("target_weight")).alias("target_weight")
    return deduplicate(
        repartition_for_aggregation(
            weights.select(*POSITION_KEY, weight), POSITION_KEY
        ),
        POSITION_KEY,
    )


def get_quotes(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Return non-null closes, as ``price``, for the tickers in ``df``."""
    filtered_bars = apply_bloom_filter(bars, df, "ticker")
    closes = get_closing_prices(
        repartition_for_aggregation(filtered_bars, BAR_KEY, bars.count())
    )
    return closes.where("close IS NOT NULL").selectExpr(*BAR_KEY, "close AS price")


def with_prices(df: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``price`` and ``slice`` by as-of joining the latest quote, with no staleness limit."""
    return join_latest_bar(df, quotes, ["portfolio_id"])


def count_shards(weights: DataFrame, max_cells: int = MAX_SHARD_CELLS) -> DataFrame:
    """Compute each portfolio's shard count, targeting ``max_cells`` date-ticker pairs per shard."""
    date_counts, ticker_counts = (
        weights.groupBy("portfolio_id").agg(count_distinct(name).alias(f"n_{name}s"))
        for name in ("date", "ticker")
    )
    n_shards = ceil(expr("n_dates * n_tickers") / max_cells).alias("n_shards")
    return date_counts.join(ticker_counts, "portfolio_id").select(
        "portfolio_id", n_shards
    )


def with_ticker_shard(df: DataFrame) -> DataFrame:
    """Add ``shard`` by hashing the ticker modulo ``n_shards``."""
    return df.withColumn("shard", expr("pmod(xxhash64(ticker), n_shards)"))


def replicate_across_shards(df: DataFrame, shard_column: str = "shard") -> DataFrame:
    """Explode each row into ``n_shards`` rows, one per shard."""
    return df.withColumn(shard_column, expr("explode(sequence(0, n_shards - 1))"))


def densify_weights(weights: DataFrame, max_cells: int = MAX_SHARD_CELLS) -> DataFrame:
    """Expand each portfolio to the full grid of its dates and tickers, filling gaps with 0.

    Large grids are sharded by ticker.
    """
    shard_counts = materialize(count_shards(weights, max_cells))
    tickers, dates = (
        weights.select("portfolio_id", name)
        .distinct()
        .join(shard_counts, "portfolio_id", "left")
        for name in ("ticker", "date")
    )
    # An explicit partition count stops AQE from coalescing these small inputs to a large join.
    n_partitions = 2 * weights.sparkSession.sparkContext.defaultParallelism
    shard_key = ["portfolio_id", "shard"]
    return (
        with_ticker_shard(tickers)
        .repartition(n_partitions, *shard_key)
        .join(force_shuffle_join(replicate_across_shards(dates)), shard_key)
        .select(*POSITION_KEY)
        .join(force_shuffle_join(weights), list(POSITION_KEY), "left")
        .fillna(0, "target_weight")
    )


def constrain(
    weights: DataFrame,
    min_weight: float = 0.01,
    max_weight: float = 0.25,
    max_gross: float = 1.0,
) -> DataFrame:
    """Zero out small positions, clip large ones, then scale down to the leverage cap.

    The removed weight stays in cash.
    """
    weight = col("target_weight")
    clipped = weights.withColumn(
        "target_weight",
        when(F.abs(weight) < min_weight, 0.0).otherwise(
            clip(weight, -max_weight, max_weight)
        ),
    )
    gross_ratio = F.sum(F.abs(weight)) / max_gross
    weights_with_ratio = with_group_aggregates(
        materialize(clipped), SESSION_KEY, ["ticker"], sized_lookup, excess=gross_ratio
    )
    return weights_with_ratio.selectExpr(
        *POSITION_KEY, "target_weight / greatest(excess, 1) AS target_weight"
    )


def redistribute(weights: DataFrame, cap: float = 0.25) -> DataFrame:
    """Cap long positions and scale up the remaining longs to preserve their total where possible.

    Each candidate cutoff implies a scale factor for the uncapped weights. Capping too few or too
    many positions underestimates it, so the correct factor is the maximum over all cutoffs and
    no iteration is needed.
    """
    weights = materialize(weights)
    weight = col("target_weight")
    rank = col("target_weight_rank")
    longs = with_ranks(
        weights.where(weight > 0).drop("ticker"), SESSION_KEY, "target_weight"
    )
    factor = (rank["sum"] - cap * (rank["size"] - rank["through"])) / rank[
        "sum_through"
    ]
    factors = longs.groupBy(*SESSION_KEY).agg(
        when(F.max(weight) > cap, F.max(factor)).alias("factor"),
        (count("*") * cap <= F.sum(weight)).alias("all_capped"),
    )
    capped_weight = (
        when((weight <= 0) | isnull("factor"), weight)
        .when(col("all_capped"), cap)
        .otherwise(least(weight * col("factor"), lit(cap)))
    )
    weights_with_factors = lookup(
        weights, materialize(factors), SESSION_KEY, ["ticker"]
    )
    return weights_with_factors.select(
        *POSITION_KEY, capped_weight.alias("target_weight")
    )


def smooth(weights: DataFrame, dates: int = 5) -> DataFrame:
    """Compute a moving average of each weight over its portfolio's last ``dates`` dates.

    A removed ticker gets rows only until its weight leaves the averaging window.
    """
    portfolio_window = history("portfolio_id")
    sessions = (
        weights.select(*SESSION_KEY)
        .distinct()
        .withColumn("step", row_number().over(portfolio_window))
        .withColumn(
            "coming",
            collect_list("date").over(portfolio_window.rowsBetween(0, dates - 1)),
        )
    )
    position_window = Window.partitionBy("portfolio_id", "ticker").orderBy("step")
    fill_length = least(lead("step").over(position_window) - col("step"), lit(dates))
    filled = (
        weights.join(sessions, list(SESSION_KEY), "left")
        .withColumn("coming", F.slice("coming", 1, fill_length))
        .select("portfolio_id", "ticker", "step", "target_weight", posexplode("coming"))
        .selectExpr(
            "portfolio_id",
            "ticker",
            "col AS date",
            "step + pos AS step",
            "if(pos = 0, target_weight, 0) AS target_weight",
        )
    )
    rolling_sum = F.sum("target_weight").over(
        position_window.rangeBetween(1 - dates, 0)
    )
    return filled.select(
        *POSITION_KEY, (rolling_sum / least("step", lit(dates))).alias("target_weight")
    )


def compute_exposures(weights: DataFrame) -> DataFrame:
    """Compute long, short, gross and net exposure and the largest weight per portfolio and date."""
    return weights.groupBy(*SESSION_KEY).agg(
        expr("count_if(target_weight > 0) AS n_long"),
        expr("count_if(target_weight < 0) AS n_short"),
        expr("sum(greatest(target_weight, 0)) AS long_exposure"),
        expr("sum(greatest(-target_weight, 0)) AS short_exposure"),
        expr("sum(abs(target_weight)) AS gross_exposure"),
        expr("sum(target_weight) AS net_exposure"),
        expr("max(abs(target_weight)) AS largest_weight"),
    )


def compute_class_exposures(weights: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute mean and peak exposure to each asset class over all of a portfolio's dates."""
    asset_classes = universe.groupBy("ticker").agg(
        F.min("asset_class").alias("asset_class")
    )
    daily_exposures = (
        lookup(weights, asset_classes, ["ticker"], slice_by=SESSION_KEY)
        .fillna("unknown", "asset_class")
        .groupBy(*SESSION_KEY, "asset_class")
        .agg(
            expr("sum(target_weight) AS net"), expr("sum(abs(target_weight)) AS gross")
        )
    )
    date_counts = weights.groupBy("portfolio_id").agg(
        count_distinct("date").alias("n_dates")
    )
    return (
        daily_exposures.groupBy("portfolio_id", "asset_class")
        .agg(
            F.sum("net").alias("net"),
            F.sum("gross").alias("gross"),
            F.max("gross").alias("peak"),
        )
        .join(date_counts, "portfolio_id")
        .selectExpr(
            "portfolio_id",
            "asset_class",
            "net / n_dates AS avg_net",
            "gross / n_dates AS avg_gross",
            "peak AS max_gross",
        )
    )
