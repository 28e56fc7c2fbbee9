"""Backtest of the risk-constrained forecast strategy against the equal-weight baseline."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from closebook.models.ridge import fit_ridge, predict_ridge
from closebook.operators.backtest import backtest_panel, rebalance_dates
from closebook.operators.curves import summarize_runs, with_drawdown
from closebook.operators.joins import broadcast_date_table
from closebook.operators.ledger import DEFAULT_CAPITAL, DEFAULT_COST_BPS
from closebook.operators.strategies import (
    MIN_VOLATILITY,
    allocate_weights,
    with_baseline_flags,
)
from closebook.operators.turnover import cap_turnover
from closebook.plans.notices import store_and_log_metrics
from closebook.schemas import BAR_KEY
from closebook.sources.scratch import materialize
from closebook.sources.table import Table

log = logging.getLogger(__name__)

_RAW_WEIGHT_EXPRS = {
    "wanted": f"if(prediction > 0 AND volatility_20d > {MIN_VOLATILITY},"
    " prediction / volatility_20d, NULL)",
    "baseline": "is_eligible",
}


@dataclass(frozen=True)
class Mandate:
    """The strategy's rebalance schedule, risk limits, transaction costs and initial capital."""

    schedule: str = "weekly"
    max_weight: float = 0.25
    max_turnover: float = 0.1
    cost_bps: float = DEFAULT_COST_BPS
    capital: float = DEFAULT_CAPITAL


def run_managed_forecast(
    samples: DataFrame, path: str, mandate: Mandate = Mandate()
) -> DataFrame:
    """Backtest the walk-forward ridge forecast, and write its daily results and both runs' metrics.

    Assets with a positive forecast are weighted by forecast divided by volatility. Weight above
    ``max_weight`` stays in cash, and positions move toward these targets subject to
    ``max_turnover``. The strategy and baseline both start at the first rebalance with a forecast.
    ``samples`` is the result of :func:`closebook.models.walk_forward.prepare_samples`.
    """
    scored = with_baseline_flags(predict_ridge(samples, fit_ridge(samples)))
    scored = scored.join(
        broadcast_date_table(rebalance_dates(samples, mandate.schedule)), "date"
    )
    allocations = materialize(
        allocate_weights(scored, _RAW_WEIGHT_EXPRS).select(
            *BAR_KEY, "prediction", *_RAW_WEIGHT_EXPRS
        )
    )
    start = allocations.where("prediction IS NOT NULL").agg(F.min("date")).first()[0]
    in_backtest = col("date") >= start

    target = least("wanted", lit(mandate.max_weight)).alias("target_weight")
    targets = allocations.where(in_backtest).select(
        lit(0).alias("portfolio_id"), *BAR_KEY, target
    )
    # Positions carry over gaps in a ticker's rows and are traded at the latest close.
    weights = cap_turnover(targets, mandate.max_turnover).join(
        allocations, list(BAR_KEY), "left"
    )
    ledger = backtest_panel(
        samples.select(*BAR_KEY, "close").join(weights, list(BAR_KEY), "full"),
        {"forecast": "target_weight", "equal_weight": "baseline"},
        dates=samples.where(in_backtest),
        schedules=[mandate.schedule],
        costs_bps=[mandate.cost_bps],
        capital=mandate.capital,
    )

    baseline = ledger.where("strategy = 'equal_weight'").selectExpr(
        "date", "equity AS baseline"
    )
    daily_results = (
        with_drawdown(ledger.where("strategy = 'forecast'"), ["strategy"])
        .join(broadcast_date_table(baseline), "date")
        .selectExpr(
            *("date", "equity", "turnover", "drawdown"),
            "if(equity > 0, 1 - cash / equity, NULL) AS exposure",
            "baseline AS baseline_equity",
        )
    )
    table = Table(samples.sparkSession, path)
    metrics = summarize_runs(ledger, ["strategy"])
    store_and_log_metrics(log, "Ran a backtest", metrics, table.report("metrics"))
    return table.overwrite(daily_results)
