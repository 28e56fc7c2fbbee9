"""Data loading and setup helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.panel import get_closing_prices
from closebook.operators.weights import clean_weights
from closebook.plans.features import store_features
from closebook.sources.inputs import get_input_path, load
from closebook.sources.scratch import new_scratch_path


def load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned closing prices from the stored panel."""
    return get_closing_prices(load(spark, data_dir, "daily_bars"))


def load_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned target weights for all portfolios."""
    return clean_weights(load(spark, data_dir, "target_weights"))


def create_feature_table(
    spark: SparkSession, data_dir: str, *columns: str, refreshable: bool = False
) -> str:
    """Run the feature job for ``columns`` (default: all) and return the output table path."""
    path = new_scratch_path(spark, "features")
    panel_path = get_input_path(data_dir, "daily_bars")
    store_features(spark, panel_path, path, columns, refreshable=refreshable)
    return path
