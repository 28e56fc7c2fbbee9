"""Quarterly walk-forward folds, purged so that no training label overlaps the test period.

A sample may train a quarter's model only if its label ended before that quarter. Each sample
therefore records the quarter in which its label ends, which folds use to filter and aggregate.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    trunc,
)

from closebook.operators.features import forward_label
from closebook.schemas import BAR_KEY, FEATURE_COLUMNS
from closebook.sources.scratch import materialize

HORIZON = 5
MIN_TRAINING_SAMPLES = 100
# Training window of each scheme in months; None uses the full history.
FOLD_SCHEMES = {"expanding": None, "rolling": 12}


def prepare_samples(features: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add ``label``, ``quarter`` and ``end_quarter`` to the feature panel and materialize it.

    A row is a sample if it has all five features. Other rows are kept because backtests need their
    prices, but have null in the three new columns. ``end_quarter`` is null without a label.
    """
    is_sample = " AND ".join(f"{name} IS NOT NULL" for name in FEATURE_COLUMNS)
    samples = features.withColumn("ahead", forward_label(horizon)).selectExpr(
        *BAR_KEY,
        "close",
        *FEATURE_COLUMNS,
        f"if({is_sample}, trunc(date, 'quarter'), NULL) AS quarter",
        f"if({is_sample}, ahead.forward_return, NULL) AS label",
        "if(label IS NULL, NULL, trunc(ahead.label_end, 'quarter')) AS end_quarter",
    )
    return materialize(samples)


def training_sizes(samples: DataFrame) -> dict[datetime.date, int]:
    """Return the training sample count of each quarter that has enough samples to fit a model."""
    groups = samples.where("quarter IS NOT NULL").groupBy("quarter", "end_quarter")
    # Small enough to collect: a few rows per quarter, regardless of the sample count.
    counts = groups.count().collect()
    sizes = {
        quarter: sum(
            n for _, end_quarter, n in counts if end_quarter and end_quarter < quarter
        )
        for quarter in sorted({row.quarter for row in counts})
    }
    return {quarter: n for quarter, n in sizes.items() if n >= MIN_TRAINING_SAMPLES}


def describe_folds(
    panel: DataFrame,
    schemes: Mapping[str, int | None] = FOLD_SCHEMES,
    horizon: int = HORIZON,
) -> DataFrame:
    """Count the training, purged and test rows of each scheme's folds over all labelled rows."""
    groups = materialize(
        panel.select("date", forward_label(horizon).alias("ahead"))
        .where("ahead.forward_return IS NOT NULL")
        .groupBy(
            trunc("date", "quarter").alias("quarter"),
            trunc("date", "month").alias("month"),
            trunc("ahead.label_end", "quarter").alias("end_quarter"),
        )
        .agg(
            count("*").alias("n"),
            F.min("date").alias("first_date"),
            F.max("ahead.label_end").alias("last_end"),
        )
    )
    quarters = groups.agg(collect_set("quarter")).scalar()
    scheme_structs = (
        struct(lit(name).alias("scheme"), lit(months).cast("int").alias("months"))
        for name, months in schemes.items()
    )
    role_sql = """
        CASE WHEN quarter = test_start THEN 'test'
             WHEN month < add_months(test_start, -months) THEN 'too_old'
             WHEN end_quarter >= test_start THEN 'purged'
             ELSE 'train' END"""
    return (
        groups.select(
            "*", explode(quarters).alias("test_start"), inline(array(*scheme_structs))
        )
        .where("quarter <= test_start")
        .withColumn("role", expr(role_sql))
        .groupBy("scheme", "test_start")
        .agg(
            *(
                expr(f"sum(if(role = '{r}', n, 0)) AS n_{r}")
                for r in ("train", "purged", "test")
            ),
            expr("min(first_date) FILTER (WHERE role = 'train') AS first_train_date"),
            expr("max(last_end) FILTER (WHERE role = 'train') AS last_label_end"),
        )
    )
