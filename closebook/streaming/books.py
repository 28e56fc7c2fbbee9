"""Incrementally update portfolio books from streams of weights and closing prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, isnull, lit, trunc

from closebook.operators.joins import lookup, with_group_aggregates
from closebook.operators.keys import get_latest_rows
from closebook.operators.panel import get_closing_prices
from closebook.operators.portfolios import backtest_portfolios
from closebook.operators.pruning import KeyFilter
from closebook.operators.weights import POSITION_KEY, SESSION_KEY, clean_weights
from closebook.schemas import BAR_KEY
from closebook.sources.layouts import MONTH_COLUMN, partition_by_month, cluster_by
from closebook.sources.scratch import materialize, materialize_with_metrics
from closebook.streaming.job import StreamingJob

_PORTFOLIO_KEY = ["portfolio_id"]


def union_weights_and_bars(weights: DataFrame, bars: DataFrame) -> DataFrame:
    """Union both streams as input for :class:`LiveBooks`. Bars have a null ``portfolio_id``."""
    return weights.unionByName(bars.select(*BAR_KEY, "close"), allowMissingColumns=True)


class LiveBooks(StreamingJob):
    """Maintain each portfolio's current shares and cash, marked to market at the latest closes.

    Weights for later dates are applied incrementally to ``holdings``, and later closes only
    trigger a revaluation. A weight or close on or before the last trade date triggers a full
    recompute of that portfolio. Tables are clustered by their lookup key, so a batch reads only
    the affected portfolios and the closes of their tickers.
    """

    def __init__(self, spark: SparkSession, folder: str, portfolios: DataFrame):
        super().__init__(spark, folder, _PORTFOLIO_KEY)
        self.portfolios = portfolios
        self.weights = self.table("weights", POSITION_KEY, cluster_by(*POSITION_KEY))
        self.mentions = self.table(
            "mentions",
            ["ticker", *_PORTFOLIO_KEY],
            cluster_by("ticker", *_PORTFOLIO_KEY),
        )
        self.closes = self.table(
            "closes", BAR_KEY, partition_by_month("date", *BAR_KEY)
        )
        self.prices = self.table("prices", ["ticker"], cluster_by("ticker"))
        self.holdings = self.table(
            "holdings", _PORTFOLIO_KEY, cluster_by(*_PORTFOLIO_KEY, "ticker")
        )

    def apply(self, batch: DataFrame) -> None:
        is_bar = isnull("portfolio_id")
        weights = self.weights.upsert(clean_weights(batch.where(~is_bar)))
        self.mentions.upsert(weights.select(*self.mentions.key).distinct())
        closes = self.closes.upsert(
            get_closing_prices(batch.where(is_bar)).where("close IS NOT NULL")
        )
        ticker_filter, quotes = KeyFilter(closes), closes
        if self.prices.exists():
            stored_prices = ticker_filter.read(self.prices).join(
                closes, list(BAR_KEY), "left_anti"
            )
            quotes = closes.unionByName(stored_prices)
        self.prices.upsert(get_latest_rows(quotes, ["ticker"], ["date"]))

        if self.holdings.exists():
            price_changes = closes.groupBy("ticker").agg(F.min("date").alias("date"))
            ticker_portfolios = ticker_filter.read(
                self.mentions, slice_by=_PORTFOLIO_KEY
            )
            repriced = lookup(
                ticker_portfolios, price_changes, ["ticker"], _PORTFOLIO_KEY, "inner"
            )
            changes = weights.select(*SESSION_KEY).union(repriced.select(*SESSION_KEY))
            changes = materialize(
                changes.groupBy(*_PORTFOLIO_KEY).agg(F.min("date").alias("earliest"))
            )
            holdings = self._update_holdings(weights, changes)
        else:
            holdings = self.holdings.upsert(
                self._trade(weights, self.closes.read(), None)
            )
        self.output.upsert(self._revalue(holdings))

    def _update_holdings(self, weights: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply trades for the portfolios in ``changes`` and return their updated holdings."""
        portfolio_filter = KeyFilter(changes, *_PORTFOLIO_KEY)
        holdings = materialize(
            portfolio_filter.read(self.holdings, slice_by=["ticker"])
        )
        invalidated = (
            holdings.select(*SESSION_KEY)
            .distinct()
            .join(changes, _PORTFOLIO_KEY)
            .where("earliest <= date")
        )
        invalidated, metrics = materialize_with_metrics(
            invalidated.select(*_PORTFOLIO_KEY), n_rows=count("*")
        )
        if metrics["n_rows"]:
            weights, holdings = (
                materialize(
                    lookup(
                        df,
                        invalidated,
                        _PORTFOLIO_KEY,
                        ["ticker"],
                        "left_anti",
                        **metrics,
                    )
                )
                for df in (weights, holdings)
            )
            replay_weights = materialize(
                KeyFilter(invalidated, *_PORTFOLIO_KEY).read(
                    self.weights, slice_by=BAR_KEY
                )
            )
            replay_closes = KeyFilter(replay_weights).read(self.closes)
            closes = self._closes_for(weights, holdings).unionByName(replay_closes)
            weights = weights.unionByName(replay_weights)
        else:
            closes = self._closes_for(weights, holdings)
        self.holdings.upsert(self._trade(weights, closes, holdings))
        return materialize(portfolio_filter.read(self.holdings, slice_by=["ticker"]))

    def _trade(
        self, weights: DataFrame, closes: DataFrame, holdings: DataFrame | None
    ) -> DataFrame:
        """Return the position and trade price of each ticker in a portfolio's latest weights."""
        books = backtest_portfolios(weights, closes, self.portfolios, holdings)
        balances = books.ledger.select(*SESSION_KEY, "cash", "pre_trade_value")
        latest_balances = get_latest_rows(balances, _PORTFOLIO_KEY, ["date"])
        return (
            lookup(
                books.legs,
                materialize(latest_balances),
                SESSION_KEY,
                ["ticker"],
                "inner",
            )
            .join(weights, list(POSITION_KEY), "left_semi")
            .selectExpr(
                *POSITION_KEY,
                "cash",
                "coalesce(price, 0) AS price",
                "if(weight = 0, 0, weight * pre_trade_value / price) AS shares",
            )
        )

    def _closes_for(self, weights: DataFrame, holdings: DataFrame) -> DataFrame:
        """Read the closes needed to price weighted and held tickers from the first weight onward.

        The scan starts one month before that weight. Tickers with no close since then use their
        stored price. Older partitions are scanned only for tickers that resume or list later.
        """
        first_date = lit(weights.agg(F.min("date")).first()[0]).cast("date")
        start_month = add_months(trunc(first_date, "month"), -1)
        ticker_filter = KeyFilter(
            weights.select("ticker").union(holdings.select("ticker"))
        )
        recent_closes = materialize(
            ticker_filter.read(self.closes, col(MONTH_COLUMN) >= start_month)
        )
        first_close_dates = recent_closes.groupBy("ticker").agg(
            F.min("date").alias("date")
        )
        unpriced_filter = KeyFilter(first_close_dates.where(col("date") > first_date))
        older_closes = unpriced_filter.read(
            self.closes, col(MONTH_COLUMN) < start_month
        )
        halted_closes = ticker_filter.read(self.prices).where(col("date") < start_month)
        return recent_closes.unionByName(older_closes).unionByName(halted_closes)

    def _revalue(self, holdings: DataFrame) -> DataFrame:
        prices = (
            KeyFilter(holdings).read(self.prices).selectExpr("ticker", "close AS price")
        )
        priced = lookup(
            holdings.drop("price"), prices, ["ticker"], _PORTFOLIO_KEY
        ).fillna(0, "price")
        equity = expr("max(cash) + sum(shares * price)")
        return with_group_aggregates(
            materialize(priced), _PORTFOLIO_KEY, ["ticker"], equity=equity
        ).selectExpr(
            *_PORTFOLIO_KEY,
            "ticker",
            "date AS last_trade_date",
            "shares",
            "price",
            "cash",
            "equity",
        )
