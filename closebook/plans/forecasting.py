"""Out-of-sample evaluation of walk-forward forecasts using error metrics and backtests.

``samples`` is the result of :func:`closebook.models.walk_forward.prepare_samples`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    trunc,
    when,
)

from closebook.functions.numeric import correlation
from closebook.functions.performance import sharpe
from closebook.models.ridge import RidgeConfig, fit_ridge, predict_ridge
from closebook.models.trees import BoostedTreesConfig, fit_trees, predict_trees
from closebook.operators.backtest import backtest_panel
from closebook.operators.curves import summarize_runs
from closebook.operators.joins import broadcast_date_table
from closebook.operators.keys import get_latest_rows
from closebook.operators.strategies import allocate_weights, with_baseline_flags
from closebook.plans.studies import STUDY_METRICS
from closebook.schemas import FEATURE_COLUMNS
from closebook.sources.layouts import partition_by
from closebook.sources.scratch import materialize, materialize_with_layout

TRAIN_WINDOWS = {"expanding": None, "3m": 3, "6m": 6, "12m": 12}
LINEAR_CANDIDATES = {
    "ridge": RidgeConfig(),
    "ridge_strong": RidgeConfig(penalty=3.0),
    "ridge_recent": RidgeConfig(train_months=6),
}
TREE_CANDIDATES = {"stumps": BoostedTreesConfig(depth=1), "trees": BoostedTreesConfig()}

_SQUARED_ERROR = "pow(prediction - label, 2)"


def compare_train_windows(
    samples: DataFrame, windows: Mapping[str, int | None] = TRAIN_WINDOWS
) -> DataFrame:
    """Compute ridge and mean-baseline MSE for each test quarter and training window."""
    models = fit_ridge(
        samples, {name: RidgeConfig(train_months=n) for name, n in windows.items()}
    )
    return (
        _predict_out_of_sample(samples, models)
        .groupBy(
            expr("variant AS train_window"), expr("quarter AS test_start"), "n_train"
        )
        .agg(
            count("*").alias("n_test"),
            expr(f"avg({_SQUARED_ERROR}) AS mse"),
            expr("avg(pow(mean_label - label, 2)) AS baseline_mse"),
        )
    )


def ablate_features(samples: DataFrame) -> DataFrame:
    """Compute ridge MSE and correlation with all features and with each feature left out."""
    variants = {
        dropped: RidgeConfig(
            features=[name for name in FEATURE_COLUMNS if name != dropped]
        )
        for dropped in ("none", *FEATURE_COLUMNS)
    }
    scores = (
        _predict_out_of_sample(samples, fit_ridge(samples, variants))
        .groupBy(expr("variant AS dropped"))
        .agg(
            count("*").alias("n_test"),
            expr(f"avg({_SQUARED_ERROR}) AS mse"),
            correlation("prediction", "label").alias("correlation"),
        )
    )
    variant_names = samples.sparkSession.tvf.explode(lit(list(variants))).toDF(
        "dropped"
    )
    return variant_names.join(scores, "dropped", "left").fillna(0, "n_test")


def backtest_against_baselines(samples: DataFrame) -> DataFrame:
    """Backtest a long-only ridge forecast strategy and both baselines over the same dates."""
    scored = with_baseline_flags(predict_ridge(samples, fit_ridge(samples)))
    signals = {
        "forecast": "prediction > 0",
        "trend": "is_bullish",
        "equal_weight": "is_eligible",
    }
    ledger = backtest_panel(
        allocate_weights(scored, signals),
        {name: name for name in signals},
        dates=_dates_from_first_non_null(scored, "prediction"),
    )
    return summarize_runs(
        ledger, ["strategy"], ("first_date", "n_days", *STUDY_METRICS)
    )


def backtest_best_model(
    samples: DataFrame,
    linear: Mapping[str, RidgeConfig] = LINEAR_CANDIDATES,
    trees: Mapping[str, BoostedTreesConfig] = TREE_CANDIDATES,
) -> DataFrame:
    """Backtest a strategy that selects the model with the best prior Sharpe ratio each quarter.

    Every candidate is first paper-traded, walk-forward and net of costs. Selection uses all
    paper-trading dates before the quarter, so trading starts in the second forecast quarter.
    Switching models incurs transaction costs. Returns one row per trading date.
    """
    scored = samples
    model_families = (
        (linear, fit_ridge, predict_ridge),
        (trees, fit_trees, predict_trees),
    )
    for variants, fit, predict in model_families:
        models = fit(samples, variants) if variants else None
        for name in variants:
            predicted = predict(scored, models.where(col("variant") == name))
            scored = predicted.select(*scored.columns, col("prediction").alias(name))
    weight_cols = {name: f"{name}_weight" for name in (*linear, *trees)}
    # Compute each forecast once. Materialize its sign as Parquet, since most reads need few columns.
    signals = ((col(name) > 0).alias(name) for name in weight_cols)
    scored = materialize_with_layout(
        partition_by(), scored.select("ticker", "date", "close", *signals)
    )
    panel = allocate_weights(
        scored, {column: name for name, column in weight_cols.items()}
    )
    forecasts = scored.select("date", coalesce(*weight_cols).alias("forecast"))

    paper_ledger = backtest_panel(
        panel, weight_cols, dates=_dates_from_first_non_null(forecasts, "forecast")
    )
    best_models = broadcast_date_table(
        materialize(_select_best_by_prior_sharpe(paper_ledger))
    )
    test_start = trunc("date", "quarter").alias("test_start")
    weight = coalesce(
        *(when(col("model") == name, col(c)) for name, c in weight_cols.items())
    )
    best_panel = (
        panel.select("*", test_start)
        .join(best_models, "test_start", "left")
        .withColumn("weight", weight)
    )
    ledger = backtest_panel(
        best_panel,
        {"best": "weight"},
        dates=_dates_from_first_non_null(best_panel, "model"),
    )
    return (
        ledger.select("*", test_start)
        .join(best_models, "test_start")
        .select(
            "date",
            "test_start",
            "model",
            "past_sharpe",
            "equity",
            "turnover",
            "net_ret",
        )
    )


def _predict_out_of_sample(samples: DataFrame, models: DataFrame) -> DataFrame:
    return predict_ridge(samples.where("label IS NOT NULL"), models).where(
        "variant IS NOT NULL"
    )


def _dates_from_first_non_null(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct dates in ``df``, starting at the first with a non-null ``column``."""
    dates = df.groupBy("date").agg(count(column).alias("n"))
    return dates.withColumn("n", expr("sum(n) OVER (ORDER BY date)")).where("n > 0")


def _select_best_by_prior_sharpe(ledger: DataFrame) -> DataFrame:
    """For each quarter, select the strategy with the highest Sharpe ratio over all prior dates."""
    quarters = ledger.agg(collect_set(trunc("date", "quarter"))).scalar()
    prior_scores = (
        ledger.withColumn("test_start", explode(quarters))
        .where("date < test_start")
        .groupBy("test_start", col("strategy").alias("model"))
        .agg(sharpe().alias("past_sharpe"))
    )
    return get_latest_rows(prior_scores, ["test_start"], ["past_sharpe", "model"])
