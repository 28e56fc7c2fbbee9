"""Strategies: functions that add a ``target_weight`` column to a feature panel.

A weight is the fraction of portfolio value to hold from the row's close. It depends only on
earlier rows and needs no additional lag.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    try_divide,
    when,
)

from closebook.functions import rolling
from closebook.functions.names import get_columns
from closebook.functions.numeric import zero_if_null
from closebook.functions.performance import ANNUALIZATION_FACTOR
from closebook.operators.joins import broadcast_date_table, with_date_aggregates
from closebook.sources.scratch import materialize

Strategy = Callable[[DataFrame], DataFrame]

# Short and long moving-average lengths of the ensemble's components.
ENSEMBLE_COMPONENTS = {"fast": (10, 50), "medium": (20, 100), "slow": (20, 200)}

# Allow for floating-point error, which can make two averages of a constant price look like a trend.
BULLISH_THRESHOLD = 1 + 1e-12
MIN_VOLATILITY = 1e-6
WARM_UP_ROWS = 200


def allocate_weights(
    panel: DataFrame, claims: Mapping[str, str], bases: Mapping[str, str] | None = None
) -> DataFrame:
    """Add weight columns by dividing each raw weight by its total for the date.

    ``claims`` maps output columns to raw-weight SQL expressions, where true counts as 1 and null
    as 0. A column listed in ``bases`` is divided by the per-date sum of that expression instead,
    and the remainder stays in cash. All weights share one aggregation.
    """
    denominators = {**claims, **(bases or {})}
    totals = {
        f"_{name}_total": expr(f"sum(double({denominators[name]}))") for name in claims
    }
    weights = {
        name: expr(f"coalesce(try_divide(double({raw_weight}), _{name}_total), 0)")
        for name, raw_weight in claims.items()
    }
    return with_date_aggregates(panel, **totals).withColumns(weights).drop(*totals)


def is_bullish(ratio: Column) -> Column:
    """Return whether a moving-average ratio indicates an uptrend, or false if it is null."""
    return coalesce(ratio > BULLISH_THRESHOLD, lit(False))


def with_baseline_flags(features: DataFrame) -> DataFrame:
    """Add ``is_eligible`` (the trend feature is non-null) and ``is_bullish``."""
    ratio = col("sma_ratio_20_200")
    flags = {"is_eligible": isnotnull(ratio), "is_bullish": is_bullish(ratio)}
    return features.withColumns(flags)


def equal_weight(features: DataFrame) -> DataFrame:
    """Assign equal weights to all assets with enough history."""
    return allocate_weights(
        with_baseline_flags(features),
        {"target_weight": _RAW_WEIGHT_EXPRS[equal_weight]},
    )


def trend_following(features: DataFrame) -> DataFrame:
    """Assign equal weights to assets in an uptrend, or hold cash if there are none."""
    return allocate_weights(
        with_baseline_flags(features),
        {"target_weight": _RAW_WEIGHT_EXPRS[trend_following]},
    )


def with_baseline_weights(features: DataFrame) -> DataFrame:
    """Add the ``equal_weight`` and ``trend_weight`` baselines with their flags and counts."""
    features_with_counts = with_date_aggregates(
        with_baseline_flags(features),
        n_eligible=count_if("is_eligible"),
        n_bullish=count_if("is_bullish"),
    )
    return features_with_counts.selectExpr(
        "*",
        "if(is_eligible, 1 / n_eligible, 0) AS equal_weight",
        "if(is_bullish, 1 / n_bullish, 0) AS trend_weight",
    )


def momentum(panel: DataFrame, lookback: int = 252, skip: int = 21) -> DataFrame:
    """Equally weight assets with a positive return over the past year, excluding the last month."""
    scored = panel.withColumn(
        "momentum", rolling.log_return("close", lookback - skip, skip + 1)
    )
    return allocate_weights(scored, {"target_weight": "momentum > 0"})


def inverse_volatility(features: DataFrame) -> DataFrame:
    """Weight assets by inverse volatility, excluding those with near-zero volatility."""
    return allocate_weights(
        features, {"target_weight": _RAW_WEIGHT_EXPRS[inverse_volatility]}
    )


def with_ensemble_votes(panel: DataFrame) -> DataFrame:
    """Add binary ``vote_<component>`` columns and ``inverse_volatility``; null on ineligible rows.

    The result is materialized because weight allocation reads it twice.
    """
    inputs = {
        "_warmed_up": rolling.all_positive("close", WARM_UP_ROWS, delay=1),
        "_volatility": rolling.volatility("close", 20, delay=1),
    }
    votes = {
        f"vote_{name}": is_bullish(
            rolling.moving_average_ratio("close", short, long, delay=1)
        )
        for name, (short, long) in ENSEMBLE_COMPONENTS.items()
    }
    is_eligible = f"_warmed_up AND _volatility > {MIN_VOLATILITY}"
    panel_with_votes = panel.withColumns({**inputs, **votes}).select(
        *get_columns(panel),
        *(expr(f"if({is_eligible}, double({name}), NULL) AS {name}") for name in votes),
        expr(f"if({is_eligible}, 1 / _volatility, NULL) AS inverse_volatility"),
    )
    return materialize(panel_with_votes)


def mean_vote_sql(components: Sequence[str] = tuple(ENSEMBLE_COMPONENTS)) -> str:
    """Return the SQL expression for the mean vote of the given ensemble components."""
    return f"({' + '.join(f'vote_{name}' for name in components)}) / {len(components)}"


def trend_ensemble(panel: DataFrame) -> DataFrame:
    """Scale inverse-volatility weights by the fraction of trend signals that are bullish."""
    return allocate_weights(
        with_ensemble_votes(panel).withColumn("score", expr(mean_vote_sql())),
        claims={"target_weight": "score * inverse_volatility"},
        bases={"target_weight": "inverse_volatility"},
    )


def volatility_targeted(
    panel: DataFrame, target: float = 0.10, max_leverage: float = 2.0, window: int = 20
) -> DataFrame:
    """Scale the equal-weight basket to a ``target`` annual volatility, up to ``max_leverage``."""
    ticker_window = rolling.history("ticker")
    previous_return = (
        try_divide(
            lag("close", 1).over(ticker_window), lag("close", 2).over(ticker_window)
        )
        - 1
    )
    is_eligible = rolling.all_positive("close", WARM_UP_ROWS, delay=1)
    asset_returns = panel.withColumn("_return", when(is_eligible, previous_return))

    realized_volatility = (
        rolling.rolling_stddev("_basket", window, by=()) * ANNUALIZATION_FACTOR
    )
    volatility = col("basket_volatility")
    exposure = when(
        volatility > MIN_VOLATILITY, least(target / volatility, lit(max_leverage))
    )
    basket = (
        asset_returns.groupBy("date")
        .agg(avg("_return").alias("_basket"), count("_return").alias("_size"))
        .where("_size > 0")
        .withColumn("basket_volatility", realized_volatility)
        .withColumn("exposure", exposure)
    )
    return asset_returns.join(broadcast_date_table(basket), "date", "left").select(
        *get_columns(panel),
        "basket_volatility",
        zero_if_null("exposure").alias("exposure"),
        expr("coalesce(if(_return IS NULL, 0, exposure / _size), 0) AS target_weight"),
    )


STRATEGIES: Mapping[str, Strategy] = {
    "trend": trend_following,
    "equal_weight": equal_weight,
    "momentum": momentum,
    "inverse_volatility": inverse_volatility,
    "trend_ensemble": trend_ensemble,
    "volatility_targeted": volatility_targeted,
}
# Strategies defined entirely by a raw-weight SQL expression over stored features.
_RAW_WEIGHT_EXPRS: Mapping[Strategy, str] = {
    trend_following: "is_bullish",
    equal_weight: "is_eligible",
    inverse_volatility: f"if(volatility_20d > {MIN_VOLATILITY}, 1 / volatility_20d, NULL)",
}


def get_strategy(name: str) -> Strategy:
    """Look up a built-in strategy."""
    if name not in STRATEGIES:
        raise ValueError(
            f"Unknown strategy {name!r}; choose from {', '.join(STRATEGIES)}."
        )
    return STRATEGIES[name]


def with_strategy_weights(
    features: DataFrame, strategies: Mapping[str, Strategy]
) -> DataFrame:
    """Add one weight column per strategy, named by its key in ``strategies``.

    Strategies defined by a raw-weight expression share one aggregation.
    """
    raw_weights = {
        column: _RAW_WEIGHT_EXPRS[s]
        for column, s in strategies.items()
        if s in _RAW_WEIGHT_EXPRS
    }
    if len(raw_weights) > 1:
        batched_weights = allocate_weights(with_baseline_flags(features), raw_weights)
        features = batched_weights.select(*get_columns(features), *raw_weights)
        strategies = {
            column: s for column, s in strategies.items() if column not in raw_weights
        }
    for column, strategy in strategies.items():
        weighted = strategy(features)
        if "target_weight" not in weighted.columns:
            raise ValueError(
                f"The strategy {strategy!r} added no 'target_weight' column."
            )
        features = weighted.select(
            *get_columns(features), col("target_weight").alias(column)
        )
    return features
