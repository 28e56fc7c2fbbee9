"""Streaming jobs that incrementally update features and strategy weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    datediff,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from closebook.functions.numeric import finite_or_null
from closebook.operators import deliveries
from closebook.operators.features import recompute_changed_features, with_features
from closebook.operators.joins import filter_by_changed_keys
from closebook.operators.keys import get_latest_rows
from closebook.operators.panel import get_closing_prices
from closebook.operators.strategies import is_bullish
from closebook.plans.features import REFRESHABLE_LAYOUT, read_refresh_context
from closebook.schemas import BAR_KEY
from closebook.sources.scratch import materialize
from closebook.streaming.job import StreamingJob


class LiveFeatures(StreamingJob):
    """Maintain the standard features for a bar stream, recomputing rows that follow a late bar."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, BAR_KEY, REFRESHABLE_LAYOUT)

    def apply(self, batch: DataFrame) -> None:
        bars = get_closing_prices(batch)
        if self.output.exists():
            bars = materialize(bars)
            self.output.upsert(
                recompute_changed_features(
                    read_refresh_context(self.output, bars), bars
                )
            )
        else:
            self.output.overwrite(with_features(bars))


class NextSessionWeights(StreamingJob):
    """Maintain the trend strategy's next-session weights from a panel and later deliveries.

    Deliveries insert or update closes but never delete them, so the only state needed is each
    ticker's latest ``long`` closes. A ticker gets zero weight if its last close is more than
    ``max_age_days`` older than the latest close across all tickers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        panel: DataFrame,
        short: int = 20,
        long: int = 200,
        max_age_days: int = 31,
    ):
        super().__init__(spark, folder, ["ticker"])
        self.panel = panel
        self.short = short
        self.long = long
        self.max_age_days = max_age_days
        self.trends = self.table("trends", ["ticker"])

    def apply(self, batch: DataFrame) -> None:
        new_closes = deliveries.filter_by_date_range(
            batch, deliveries.HISTORY_START
        ).select(*BAR_KEY, "close", *deliveries.VERSION_ORDER)
        if self.trends.exists():
            affected_trends = filter_by_changed_keys(
                self.trends.read(), batch, ["ticker"]
            )
            stored_closes = affected_trends.select("ticker", inline("recent"))
        else:
            stored_closes = self.panel.select(*BAR_KEY, "close")
        # Panel closes have a null version, so any delivery takes precedence.
        closes = new_closes.unionByName(stored_closes, allowMissingColumns=True)
        closes = closes.where(isnotnull(finite_or_null("close")))
        self.trends.upsert(
            self._trends(get_latest_rows(closes, BAR_KEY, deliveries.VERSION_ORDER))
        )
        self.output.overwrite(self._weights(self.trends.read().drop("recent")))

    def _trends(self, closes: DataFrame) -> DataFrame:
        close_struct = struct("date", "close", *deliveries.VERSION_ORDER)
        recent_closes = F.slice(
            sort_array(collect_list(close_struct), asc=False), 1, self.long
        )
        short_sma, long_sma = (
            f"aggregate(slice(recent.close, 1, {n}), 0d, (total, close) -> total + close) / {n}"
            for n in (self.short, self.long)
        )
        sma_ratio = (
            f"if(size(recent) = {self.long}, try_divide({short_sma}, {long_sma}), NULL)"
        )
        return (
            closes.groupBy("ticker")
            .agg(F.max("date").alias("last_date"), recent_closes.alias("recent"))
            .withColumn("sma_ratio", expr(sma_ratio))
        )

    def _weights(self, trends: DataFrame) -> DataFrame:
        age_days = datediff(trends.agg(F.max("last_date")).scalar(), "last_date")
        is_held = is_bullish(col("sma_ratio")) & (age_days <= self.max_age_days)
        flagged = trends.withColumn("is_held", is_held)
        n_held = flagged.agg(count_if("is_held")).scalar()
        weight = when(col("is_held"), try_divide(lit(1.0), n_held)).otherwise(0.0)
        return flagged.withColumn("target_weight", weight).drop("is_held")
