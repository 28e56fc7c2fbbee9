"""Trailing returns of portfolio assets and the risk metrics derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    col,
    count,
    expr,
    least,
    size,
    sqrt,
    when,
)

from closebook.functions.numeric import clip
from closebook.functions.rolling import history
from closebook.operators.joins import (
    broadcast_date_table,
    lookup,
    apply_bloom_filter,
    salted_join,
    force_shuffle_join,
    with_group_aggregates,
)
from closebook.operators.panel import (
    get_closing_prices,
    get_calendar_positions,
    build_trading_calendar,
)
from closebook.operators.partitions import spread
from closebook.operators.strategies import MIN_VOLATILITY
from closebook.operators.weights import (
    POSITION_KEY,
    SESSION_KEY,
    replicate_across_shards,
    with_ticker_shard,
)
from closebook.sources.scratch import materialize, materialize_with_metrics

# Rounding tolerance: a loss must exceed the value at risk by more than this to count as a breach.
BREACH_MARGIN = 1e-9
MAX_TILE_ASSETS = 256
# Chi-squared critical value for one degree of freedom at the 5% significance level.
CRITICAL_VALUE = 3.841

# Number of returns that use about as much memory as one narrow row.
_RETURNS_PER_ROW = 15


def dot_product(left: str, right: str) -> Column:
    """Return the dot product of two array columns."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0d, (s, p) -> s + p)"
    )


def get_recent_returns(
    weights: DataFrame, bars: DataFrame, days: int = 60, min_returns: int = 40
) -> DataFrame:
    """Return each portfolio's latest assets with ``returns`` for the prior ``days`` trading days.

    Includes the tickers on the portfolio's last date that have at least ``min_returns`` simple
    returns in that lookback window. Missing returns are filled with 0.
    """
    last_dates = materialize(
        weights.groupBy("portfolio_id").agg(F.max("date").alias("date"))
    )
    holdings = lookup(weights, last_dates, SESSION_KEY, ["ticker"], "left_semi")
    return trailing_returns(holdings, bars, days, min_returns).drop("date")


def trailing_returns(
    positions: DataFrame, bars: DataFrame, days: int = 60, min_returns: int = 40
) -> DataFrame:
    """Compute returns as in :func:`get_recent_returns`, but for every date in ``positions``."""
    positions = materialize(positions.select(*POSITION_KEY).distinct())
    return (
        _with_series(positions, bars, days)
        .withColumn(
            "known", expr(f"slice(series, greatest(n_before - {days}, 0) + 1, {days})")
        )
        .where(size(array_compact("known")) >= min_returns)
        .selectExpr(*POSITION_KEY, "transform(known, r -> coalesce(r, 0)) AS returns")
    )


def value_at_risk(
    weights: DataFrame, bars: DataFrame, days: int = 60, tail: int = 3
) -> DataFrame:
    """Compute each date's one-day VaR by historical simulation, and the realized next-day loss.

    The date's cleaned weights are applied to the prior ``days`` trading days. ``value_at_risk``
    is the smallest of the ``tail`` largest losses, and ``cvar`` is their mean. Missing returns
    count as 0. Positions are partially aggregated into portfolio losses before the shuffle.
    """

    def build_loss_sql(day_index: str) -> str:
        return f"0 - sum(target_weight * coalesce(get(series, {day_index}), 0))"

    historical_losses = ", ".join(
        build_loss_sql(f"n_before - {lag}") for lag in range(1, days + 1)
    )
    return (
        _with_series(materialize(weights), bars, days)
        .groupBy(*SESSION_KEY, "has_next_day")
        .agg(
            expr(
                f"slice(sort_array(array({historical_losses}), false), 1, {tail}) AS worst"
            ),
            expr(f"if(has_next_day, {build_loss_sql('n_through')}, NULL) AS next_loss"),
        )
        .selectExpr(
            *SESSION_KEY,
            "array_min(worst) AS value_at_risk",
            f"aggregate(worst, 0d, (total, loss) -> total + loss) / {tail} AS cvar",
            "next_loss",
            f"next_loss - value_at_risk > {BREACH_MARGIN} AS is_breach",
        )
    )


def compute_var_calibration(tail_losses: DataFrame, rate: float = 0.05) -> DataFrame:
    """Test whether each portfolio's :func:`value_at_risk` breaches occur independently at ``rate``.

    ``coverage_stat`` is Kupiec's likelihood ratio, which detects too many or too few breaches.
    ``clustering_stat`` is Christoffersen's, which detects dependence between consecutive outcomes;
    it is null for a single date. Only an excess of consecutive breaches is flagged as clustered.
    """

    def log_likelihood(x: str, y: str) -> str:
        terms = (f"if({n} = 0, 0, ({n}) * ln(({n}) / ({x} + {y})))" for n in (x, y))
        return f"({' + '.join(terms)})"

    transition_counts = (
        f"count_if(before = {a} AND now = {b}) AS n{a}{b}"
        for a in (0, 1)
        for b in (0, 1)
    )
    null_log_likelihood = (
        f"n_breaches * ln({rate}d) + (n_days - n_breaches) * ln(1 - {rate}d)"
    )
    clustering_log_ratio = f"{log_likelihood('n00', 'n01')} + {log_likelihood('n10', 'n11')} - {log_likelihood('n00 + n10', 'n01 + n11')}"
    return (
        tail_losses.where("is_breach IS NOT NULL")
        .withColumn("now", col("is_breach").cast("int"))
        .withColumn("before", F.lag("now").over(history("portfolio_id")))
        .groupBy("portfolio_id")
        .agg(
            count("*").alias("n_days"),
            F.sum("now").alias("n_breaches"),
            *map(expr, transition_counts),
        )
        .selectExpr(
            *("portfolio_id", "n_days", "n_breaches"),
            f"{rate}d * n_days AS expected_breaches",
            "n11 AS n_repeats",
            f"2 * ({log_likelihood('n_breaches', 'n_days - n_breaches')} - ({null_log_likelihood})) AS coverage_stat",
            f"if(n_days > 1, 2 * ({clustering_log_ratio}), NULL) AS clustering_stat",
            f"coverage_stat > {CRITICAL_VALUE} AS is_miscalibrated",
            f"n00 * n11 > n01 * n10 AND clustering_stat > {CRITICAL_VALUE} AS is_clustered",
        )
    )


def compute_covariances(
    assets: DataFrame, max_tile_assets: int = MAX_TILE_ASSETS
) -> DataFrame:
    """Compute the upper triangle of each portfolio's sample covariance and correlation matrices.

    Large matrices are split into tiles, each with its own join key, so that no key produces more
    than about ``max_tile_assets`` squared entries.
    """
    demeaned = materialize(
        assets.withColumn(
            "mean", expr("aggregate(returns, 0d, (s, r) -> s + r) / size(returns)")
        )
        .selectExpr(
            "portfolio_id",
            "ticker",
            "mean",
            "transform(returns, r -> r - mean) AS moves",
        )
        .withColumn("spread", sqrt(dot_product("moves", "moves") / (size("moves") - 1)))
    )
    n_shards = ceil(count("*") / max_tile_assets)
    with_shard_counts = with_group_aggregates(
        demeaned, ["portfolio_id"], ["ticker"], n_shards=n_shards
    )
    replicated = replicate_across_shards(with_ticker_shard(with_shard_counts), "other")
    left, right = (
        replicated.selectExpr(
            "portfolio_id",
            f"shard AS tile_{suffix}",
            f"other AS tile_{other_suffix}",
            *(f"{name} AS {name}_{suffix}" for name in ("ticker", "moves", "spread")),
        )
        for suffix, other_suffix in ("ab", "ba")
    )
    entries = (
        left.join(force_shuffle_join(right), ["portfolio_id", "tile_a", "tile_b"])
        .where("ticker_a <= ticker_b")
        .withColumn(
            "covariance", dot_product("moves_a", "moves_b") / (size("moves_a") - 1)
        )
    )
    both_have_variance = least("spread_a", "spread_b") > MIN_VOLATILITY
    correlation = when(
        both_have_variance, clip(expr("covariance / (spread_a * spread_b)"), -1.0, 1.0)
    )
    return entries.select(
        "portfolio_id",
        "ticker_a",
        "ticker_b",
        "covariance",
        correlation.alias("correlation"),
    )


def _with_series(positions: DataFrame, bars: DataFrame, days: int) -> DataFrame:
    """Join each ticker's return ``series`` to positions with at least ``days`` prior trading days.

    A series has one element per trading day, null where the return is missing. It is built once
    per ticker in ``positions``, and each position's lookback window is sliced from it.
    """
    date_offsets, calendar_metrics = materialize_with_metrics(
        get_calendar_positions(positions, build_trading_calendar(bars)),
        length=F.max("n_through"),
    )
    date_offsets = broadcast_date_table(date_offsets)
    n_days = calendar_metrics["length"] or 0
    missing_days = f"array_except(sequence(0, {n_days - 1}), known.day)"
    null_padding = (
        f"transform({missing_days}, n -> struct(n AS day, double(NULL) AS value))"
    )
    series = (
        get_closing_prices(
            spread(
                apply_bloom_filter(bars, positions, "ticker"), ["ticker"], bars.count()
            )
        )
        .withColumn("previous", F.lag("close").over(history("ticker")))
        .where("close > 0 AND previous > 0")
        .join(date_offsets, "date")
        .groupBy("ticker")
        .agg(
            expr(
                "collect_list(struct(n_before AS day, close / previous - 1 AS value)) known"
            )
        )
        .selectExpr("ticker", f"sort_array(known || {null_padding}).value AS series")
    )
    eligible_positions = positions.join(date_offsets, "date").where(
        col("n_before") >= days
    )
    eligible_positions = eligible_positions.withColumn(
        "has_next_day", col("n_through") < n_days
    )
    equivalent_rows = positions.count() * max(days // _RETURNS_PER_ROW, 1)
    return salted_join(
        eligible_positions, series, ["ticker"], SESSION_KEY, load=equivalent_rows
    )
