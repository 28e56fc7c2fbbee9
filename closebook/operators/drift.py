"""Measure feature drift between each quarter and all prior history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    collect_set,
    inline,
    lit,
    spark_partition_id,
    trunc,
    unix_date,
)

from closebook.operators.joins import broadcast_date_table
from closebook.sources.scratch import materialize, materialize_with_metrics

# Standard deviations at or below this threshold are treated as rounding noise.
_MIN_SPREAD = 1e-9
_PERIOD_KEY = ["feature", "quarter_start"]


def quarterly_drift(
    features: DataFrame, columns: Sequence[str], decimals: int = 10
) -> DataFrame:
    """Return drift metrics for each feature and quarter with both current and prior samples.

    A sample is a row with a value in all ``columns``, rounded to ``decimals`` so that equal values
    tie. ``distance`` is the exact Kolmogorov-Smirnov statistic between the quarter and its prior
    history, and ``mean_shift`` is the change in mean, in historical standard deviations. All
    tickers are pooled.
    """
    rounded_cols = (F.round(name, decimals).alias(name) for name in columns)
    samples, metrics = materialize_with_metrics(
        features.dropna(subset=list(columns)).select(
            trunc("date", "quarter").alias("quarter_start"), *rounded_cols
        ),
        quarters=collect_set(unix_date("quarter_start")),
    )
    values = samples.unpivot("quarter_start", list(columns), "feature", "value")
    shifts = materialize(_mean_shifts(values))
    if len(quarters := sorted(metrics["quarters"])) < 2:
        drift = shifts.withColumn("distance", lit(None).cast("double"))
    else:
        drift = shifts.join(
            broadcast_date_table(_ks_distances(values, quarters)), _PERIOD_KEY
        )
    return drift.select(*_PERIOD_KEY, "n_past", "n_current", "distance", "mean_shift")


def _mean_shifts(values: DataFrame) -> DataFrame:
    """Compute each quarter's standardized mean shift from the pooled moments of prior quarters."""

    def build_weighted_sum(term: str) -> str:
        return f"aggregate(past, 0d, (total, q) -> total + q.n * ({term}))"

    window = Window.partitionBy("feature").orderBy("quarter_start")
    prior_moments = collect_list("own").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        values.groupBy(*_PERIOD_KEY)
        .agg(
            F.expr(
                "struct(count(*) AS n, avg(value) AS mean, var_pop(value) AS variance) AS own"
            )
        )
        .withColumn("past", prior_moments)
        .where("size(past) > 0")
        .selectExpr(
            *_PERIOD_KEY, "own", "past", f"bigint({build_weighted_sum('1')}) AS n_past"
        )
        .withColumn("centre", F.expr(f"{build_weighted_sum('q.mean')} / n_past"))
        .withColumn(
            "squares",
            F.expr(build_weighted_sum("q.variance + pow(q.mean - centre, 2)")),
        )
        .selectExpr(
            *_PERIOD_KEY,
            "n_past",
            "own.n AS n_current",
            "sqrt(squares / n_past) AS spread",
            f"if(spread > {_MIN_SPREAD}, (own.mean - centre) / spread, NULL) AS mean_shift",
        )
    )


def _ks_distances(values: DataFrame, quarters: Sequence[int]) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each quarter and its prior history.

    Each feature is sorted once, with a cumulative count for every quarter. Ties are aggregated
    first, then values are range-partitioned and each partition's counts are offset by those of the
    preceding partitions. No task processes an entire feature or all samples of a frequent value.
    """
    value_counts = materialize(
        values.groupBy("feature", "value", unix_date("quarter_start").alias("quarter"))
        .count()
        .repartitionByRange("feature", "value")
        .withColumn("part", spark_partition_id())
    )
    count_exprs = {
        q: f"sum(if(quarter <= {quarter}, count, 0))"
        for q, quarter in enumerate(quarters)
    }
    offset_window = "OVER (PARTITION BY feature ORDER BY part)"
    # Safe to broadcast: at most one row per feature and shuffle partition, for any sample count.
    offsets = broadcast(
        value_counts.groupBy("feature", "part")
        .agg(*(F.expr(f"{expr} AS n_{q}") for q, expr in count_exprs.items()))
        .selectExpr(
            "feature",
            "part",
            *(
                f"sum(n_{q}) OVER (PARTITION BY feature) AS all_{q}"
                for q in count_exprs
            ),
            *(f"sum(n_{q}) {offset_window} - n_{q} AS start_{q}" for q in count_exprs),
        )
    )
    value_window = "OVER (PARTITION BY feature, part ORDER BY value)"
    cumulative_counts = value_counts.join(offsets, ["feature", "part"]).withColumns(
        {
            f"n_{q}": F.expr(f"start_{q} + {expr} {value_window}")
            for q, expr in count_exprs.items()
        }
    )
    distance_exprs = (
        f"struct(date_from_unix_date({quarters[q]}) AS quarter_start, max(abs("
        f"(n_{q} - n_{q - 1}) / (all_{q} - all_{q - 1}) - n_{q - 1} / all_{q - 1})) AS distance)"
        for q in range(1, len(quarters))
    )
    return (
        cumulative_counts.groupBy("feature")
        .agg(F.expr(f"array({', '.join(distance_exprs)}) AS gaps"))
        .select("feature", inline("gaps"))
    )
