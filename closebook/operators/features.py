"""Compute features and labels on a clean panel.

To avoid look-ahead bias, a row's features use only the ticker's earlier rows and are traded at
that row's close. All windows here share one shuffle and one sort by ticker and date.
"""

import datetime
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    stddev_samp,
    struct,
    when,
)

from closebook.functions import rolling
from closebook.functions.names import named
from closebook.functions.numeric import has_multiple_values
from closebook.operators.joins import broadcast_date_table
from closebook.operators.keys import assert_rows
from closebook.operators.panel import get_partitioned_closes
from closebook.operators.ranking import with_ranks
from closebook.schemas import BAR_COLUMNS, BAR_KEY, FEATURE_COLUMNS, ORIGIN_COLUMN
from closebook.sources.scratch import materialize

FeatureSet = Callable[[str], dict[str, Column]]

# Number of preceding rows needed to compute a row's standard features.
LOOKBACK_ROWS = 200

_REACTION_THRESHOLD = 1e-6


def with_log_returns(
    panel: DataFrame, periods: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Add unlagged ``return_<n>d`` columns."""
    return panel.withColumns(
        {f"return_{n}d": rolling.log_return("close", n) for n in periods}
    )


def with_volatility(panel: DataFrame, window: int = 20) -> DataFrame:
    """Add the unlagged ``volatility_<window>d`` of ``return_1d``, which is added if missing."""
    if "return_1d" not in panel.columns:
        panel = with_log_returns(panel, [1])
    return panel.withColumn(
        f"volatility_{window}d", rolling.rolling_stddev("return_1d", window)
    )


def with_trend_ratio(panel: DataFrame, short: int = 20, long: int = 200) -> DataFrame:
    """Add the unlagged ``sma_ratio_<short>_<long>``."""
    ratio = rolling.moving_average_ratio("close", short, long)
    return panel.withColumn(f"sma_ratio_{short}_{long}", ratio)


def delay_features(panel: DataFrame) -> DataFrame:
    """Lag every non-bar column by one row within each ticker.

    ``file_id`` is treated as a bar column because it identifies the bar's source download.
    """
    window = rolling.history("ticker")
    extra_cols = [
        name for name in panel.columns if name not in (*BAR_COLUMNS, ORIGIN_COLUMN)
    ]
    return panel.withColumns(
        {name: lag(named(name)).over(window) for name in extra_cols}
    )


def standard_features(close: str = "close") -> dict[str, Column]:
    """Return the five standard feature expressions for a price column, lagged by one row."""
    return {
        "return_1d": rolling.log_return(close, 1, delay=1),
        "return_5d": rolling.log_return(close, 5, delay=1),
        "return_20d": rolling.log_return(close, 20, delay=1),
        "volatility_20d": rolling.volatility(close, 20, delay=1),
        "sma_ratio_20_200": rolling.moving_average_ratio(close, 20, 200, delay=1),
    }


def with_features(panel: DataFrame) -> DataFrame:
    """Add the standard features and lag any extra input columns to match."""
    return delay_features(panel).withColumns(standard_features())


def build_feature_panel(bars: DataFrame, *names: str) -> DataFrame:
    """Materialize the closes of raw bars with the named standard features for reuse.

    Strategies read their input twice: once for per-date aggregates and once for the rows.
    """
    features = standard_features()
    return materialize(
        get_partitioned_closes(bars).withColumns(
            {name: features[name] for name in names}
        )
    )


def recompute_changed_features(
    features: DataFrame, changed_bars: DataFrame | None = None
) -> DataFrame:
    """Incrementally recompute the feature rows affected by new or corrected bars.

    Returns each changed ticker's rows from its earliest change onward, with the same values as a
    full rebuild. The stored ``features`` only need to include those rows and the preceding
    ``LOOKBACK_ROWS``. If ``changed_bars`` is omitted, ``features`` must already contain the
    changes, flagged by ``is_changed``.
    """
    output_cols = (
        features.drop("is_changed").columns
        if changed_bars is None
        else features.columns
    )
    unlagged_cols = (
        (*BAR_COLUMNS, ORIGIN_COLUMN) if changed_bars is None else changed_bars.columns
    )
    extra_cols = set(output_cols) - {*unlagged_cols, *FEATURE_COLUMNS}
    if extra_cols:
        raise ValueError(
            f"The delayed columns {sorted(extra_cols)} need a full feature build."
        )
    merged = (
        features
        if changed_bars is None
        else _union_changed_bars(features, changed_bars)
    )
    is_stale = F.max("is_changed").over(rolling.so_far("ticker"))
    recomputed = merged.withColumns({**standard_features(), "is_stale": is_stale})
    return recomputed.where("is_stale").select(*output_cols)


def _union_changed_bars(features: DataFrame, changed_bars: DataFrame) -> DataFrame:
    stored = features.select(*changed_bars.columns)
    # A changed bar sorts directly after the stored bar that it replaces.
    version_window = rolling.history("ticker").orderBy("date", "is_changed")
    return (
        stored.withColumn("is_changed", lit(False))
        .unionByName(changed_bars.withColumn("is_changed", lit(True)))
        .withColumn("next_date", lead("date").over(version_window))
        .where("next_date IS DISTINCT FROM date")
    )


def compute_indicators(
    panel: DataFrame, lookbacks: Sequence[int] = (5, 20, 60, 200)
) -> DataFrame:
    """Compute unlagged return, volatility and moving average, one row per bar and lookback."""
    indicators = {
        "log_return": rolling.log_return,
        "volatility": rolling.volatility,
        "moving_average": rolling.moving_average,
    }
    wide = panel.withColumns(
        {
            f"{name}_{n}": indicators[name]("close", n)
            for name in indicators
            for n in lookbacks
        }
    )
    lookback_structs = (
        struct(
            lit(n).alias("lookback"),
            *(col(f"{name}_{n}").alias(name) for name in indicators),
        )
        for n in lookbacks
    )
    return wide.select(*BAR_KEY, inline(array(*lookback_structs)))


def with_volume_features(panel: DataFrame, window: int = 20) -> DataFrame:
    """Add the lagged rolling mean of volume and the previous volume's z-score against it."""
    mean_col = f"volume_mean_{window}d"
    columns = {
        mean_col: rolling.moving_average("volume", window, delay=1),
        "_spread": rolling.rolling_stddev("volume", window, delay=1),
        "_latest": lag("volume").over(rolling.history("ticker")),
    }
    return (
        panel.withColumns(columns)
        .withColumn(
            f"volume_z_{window}d", expr(f"try_divide(_latest - {mean_col}, _spread)")
        )
        .drop("_spread", "_latest")
    )


def standardize_by_date(df: DataFrame, column: str) -> DataFrame:
    """Add per-date ``n_assets``, ``rank_share`` and ``z_score`` for a non-null column."""
    ranked = with_ranks(df, ["date"], column)
    moments = ranked.groupBy("date").agg(
        avg(column).alias("_mean"),
        when(has_multiple_values(column), stddev_samp(column)).alias("_spread"),
    )
    return ranked.join(broadcast_date_table(moments), "date").selectExpr(
        *df.columns,
        f"{column}_rank.size AS n_assets",
        f"{column}_rank.below / greatest({column}_rank.size - 1, 1) AS rank_share",
        f"try_divide({column} - _mean, _spread) AS z_score",
    )


def forward_label(horizon: int) -> Column:
    """Return a struct with the forward log return over ``horizon`` rows and its end date."""
    return struct(
        lit(horizon).alias("horizon"),
        lead("date", horizon).over(rolling.history("ticker")).alias("label_end"),
        rolling.log_return("close", horizon, delay=-horizon).alias("forward_return"),
    )


def compute_forward_labels(
    panel: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Return one row per bar and horizon with its :func:`forward_label`."""
    labels = array(*map(forward_label, horizons))
    return panel.withColumn("labels", labels).select(*BAR_KEY, inline("labels"))


def audit_leakage(
    panel: DataFrame, cutoff: datetime.date, feature_set: FeatureSet = standard_features
) -> DataFrame:
    """Double all closes from ``cutoff`` onward and report, per ticker, where features change.

    A feature that changes on or before the first altered row has look-ahead bias and fails the
    job. Original and altered features are computed in a single pass over each ticker's history.
    """
    comparison = panel.withColumn("is_altered", col("date") >= cutoff).withColumn(
        "altered_close", expr("if(is_altered, 2 * close, close)")
    )
    original = feature_set("close")
    altered = feature_set("altered_close")
    comparison = comparison.withColumns(
        {**original, **{f"altered_{n}": v for n, v in altered.items()}}
    )
    change_flags = (
        coalesce(
            expr(f"abs({name} - altered_{name}) > {_REACTION_THRESHOLD}"),
            expr(f"isnull({name}) != isnull(altered_{name})"),
        )
        for name in original
    )
    change_allowed = lag("is_altered", 1, False).over(rolling.history("ticker"))
    report = (
        comparison.withColumns(
            {"reacts": reduce(or_, change_flags), "may_react": change_allowed}
        )
        .groupBy("ticker")
        .agg(
            expr("min(date) FILTER (WHERE is_altered) AS first_altered_date"),
            expr("min(date) FILTER (WHERE reacts) AS first_reaction_date"),
            expr("count_if(reacts) AS n_reacting"),
            expr("count_if(reacts AND NOT may_react) AS n_leaks"),
        )
    )
    return assert_rows(report, expr("n_leaks = 0"), "Features look ahead", ["ticker"])
