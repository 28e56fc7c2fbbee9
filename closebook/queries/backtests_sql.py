"""DuckDB reference queries for :mod:`closebook.queries.backtests`."""

from closebook.queries.common_sql import (
    BARS,
    FEATURE_LIST,
    VALUE_LIST,
    equal_weight_sql,
    features_sql,
    ledger_sql,
    metrics_sql,
    rolling_agg_sql,
    trend_ratio_sql,
)
from closebook.queries.ingestion_sql import CLEAN_PANEL, TICKERS_WITHOUT_DATA
from closebook.queries.signals_sql import (
    BASELINE_WEIGHTS,
    ENSEMBLE_VOTES,
    ENSEMBLE_WEIGHTS,
    INVERSE_VOLATILITY_WEIGHTS,
    MOMENTUM_WEIGHTS,
    VOLATILITY_TARGETED_WEIGHTS,
)

_BASELINES = {
    "trend": equal_weight_sql("sma_ratio_20_200 > 1 + 1e-12"),
    "equal_weight": equal_weight_sql("sma_ratio_20_200 IS NOT NULL"),
}
_STUDY_METRICS = metrics_sql(
    "total_return_pct", "sharpe", "avg_turnover_pct", "max_drawdown_pct"
)
_DAILY_RESULT_COLUMNS = "date, equity, turnover, net_ret, cumulative_net"


def _panel_ledger_sql(
    weights: dict[str, str],
    source: str | None = None,
    bars: str = BARS,
    cost_bps: str = "5",
    trades: str = "true",
) -> str:
    """Build ledger CTEs for named weight expressions over ``source`` (default: bar features)."""
    targets = " UNION ALL ".join(
        f"SELECT '{run}' AS run, date, ticker, {weight} AS weight FROM weighed"
        for run, weight in weights.items()
    )
    sessions = f"""(
        SELECT *, {trades} AS trades, {cost_bps} AS cost_bps, 100000 AS capital
        FROM (SELECT unnest({list(weights)}) AS run, date
              FROM (SELECT DISTINCT date FROM {bars})))"""
    return ledger_sql(
        sessions, f"(WITH weighed AS {source or features_sql(bars)} {targets})", bars
    )


TREND_RESULTS, EQUAL_WEIGHT_RESULTS = (
    f"{_panel_ledger_sql({name: weight})} SELECT run AS strategy, {_DAILY_RESULT_COLUMNS} FROM ledger"
    for name, weight in _BASELINES.items()
)

RESEARCH_SUMMARY = f"""
{_panel_ledger_sql(_BASELINES, bars=f"({CLEAN_PANEL})")}
SELECT run AS strategy, {metrics_sql("n_days", "first_date", "last_date", "final_equity")},
       {metrics_sql("total_return_pct", "volatility_pct", "sharpe", "avg_turnover_pct")},
       {metrics_sql("max_drawdown_pct")}
FROM ledger GROUP BY run
"""

_ADDITIONAL_STRATEGIES = {
    "momentum": MOMENTUM_WEIGHTS,
    "inverse_volatility": INVERSE_VOLATILITY_WEIGHTS,
    "trend_ensemble": ENSEMBLE_WEIGHTS,
    "volatility_targeted": VOLATILITY_TARGETED_WEIGHTS,
}
_JOINS = (
    f"JOIN ({sql}) by_{name} USING (ticker, date)"
    for name, sql in _ADDITIONAL_STRATEGIES.items()
)
_ALL_WEIGHTS = {
    "trend": "trend_weight",
    "equal_weight": "equal_weight",
    **{name: f"by_{name}.target_weight" for name in _ADDITIONAL_STRATEGIES},
}
_WIDE_WEIGHTS = f"""(
    SELECT ticker, date, {", ".join(f"{weight} AS {name}" for name, weight in _ALL_WEIGHTS.items())}
    FROM ({BASELINE_WEIGHTS}) {" ".join(_JOINS)})"""
METRICS_BY_STRATEGY = f"""
{_panel_ledger_sql({name: name for name in _ALL_WEIGHTS}, _WIDE_WEIGHTS)}
SELECT run AS strategy, {metrics_sql("cagr_pct", "volatility_pct", "sharpe", "sortino")},
       {metrics_sql("max_drawdown_pct", "avg_turnover_pct")}
FROM ledger GROUP BY run
"""

BUY_AND_HOLD_RESULTS = f"""
{_panel_ledger_sql({"hold": equal_weight_sql("close > 0")}, trades="date = min(date) OVER ()")}
SELECT {_DAILY_RESULT_COLUMNS} FROM ledger
"""

VOLATILITY_TARGETED_RESULTS = f"""
{_panel_ledger_sql({"targeted": "target_weight"}, f"({VOLATILITY_TARGETED_WEIGHTS})")}
SELECT date, equity, turnover, net_ret,
       sqrt(252) * {rolling_agg_sql("stddev_samp", "net_ret", 63, 0, "ORDER BY date")}
           AS realized_volatility
FROM ledger
"""

_IS_PERIOD_START = """date = min(date) OVER (PARTITION BY run, date_trunc(
    CASE run WHEN 'daily' THEN 'day' WHEN 'weekly' THEN 'week' ELSE 'month' END, date))"""
_SCHEDULES = dict.fromkeys(("daily", "weekly", "monthly"), _BASELINES["trend"])
RESULTS_BY_SCHEDULE = f"""
{_panel_ledger_sql(_SCHEDULES, trades=_IS_PERIOD_START)}
SELECT run AS schedule, date, equity, turnover FROM ledger
"""

_COSTS = {
    f"{name} {bps}": weight
    for name, weight in _BASELINES.items()
    for bps in (5, 10, 20)
}
METRICS_BY_COST = f"""
{_panel_ledger_sql(_COSTS, cost_bps="split_part(run, ' ', 2)::INT")}
SELECT split_part(run, ' ', 1) AS strategy, cost_bps, {_STUDY_METRICS}, sum(cost) AS total_cost
FROM ledger GROUP BY ALL
"""

_WINDOWS = [(short, long) for short in (10, 20, 50) for long in (100, 200)]
_RATIOS = ", ".join(f"{trend_ratio_sql(s, n)} AS ratio_{s}_{n}" for s, n in _WINDOWS)
_TRENDS = {
    f"{s} {n}": equal_weight_sql(f"ratio_{s}_{n} > 1 + 1e-12") for s, n in _WINDOWS
}
METRICS_BY_WINDOW = f"""
{_panel_ledger_sql(_TRENDS, f"(SELECT *, {_RATIOS} FROM {BARS})")}
SELECT split_part(run, ' ', 1)::INT AS short_window, split_part(run, ' ', 2)::INT AS long_window,
       {_STUDY_METRICS}
FROM ledger GROUP BY ALL
"""

_INVERSE_VOLATILITY_SHARE = "calm / sum(calm) OVER (PARTITION BY date)"
_ENSEMBLES = {
    "full": f"(fast + medium + slow) / 3 * {_INVERSE_VOLATILITY_SHARE}",
    "no_fast": f"(medium + slow) / 2 * {_INVERSE_VOLATILITY_SHARE}",
    "no_medium": f"(fast + slow) / 2 * {_INVERSE_VOLATILITY_SHARE}",
    "no_slow": f"(fast + medium) / 2 * {_INVERSE_VOLATILITY_SHARE}",
    "no_overlay": "(fast + medium + slow) / 3 * sign(calm) / count(calm) OVER (PARTITION BY date)",
}
METRICS_BY_ENSEMBLE = f"""
{_panel_ledger_sql(_ENSEMBLES, ENSEMBLE_VOTES)}
SELECT run AS variant, {_STUDY_METRICS} FROM ledger GROUP BY run
"""

_EXPORTS = (
    ("panel", f"({CLEAN_PANEL})", "ticker", VALUE_LIST),
    (
        "features",
        features_sql(f"({CLEAN_PANEL})"),
        "ticker",
        f"{VALUE_LIST}, {FEATURE_LIST}",
    ),
    (
        "results",
        f"({_panel_ledger_sql(_BASELINES, bars=f'({CLEAN_PANEL})')} FROM ledger)",
        "run",
        "equity, turnover, net_ret, cumulative_net",
    ),
)
_EXPORT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, {group_key} AS member, count(*) AS n_rows,
               min(date) AS first_date, max(date) AS last_date,
               sum(len([{columns}]) - list_count([{columns}]))::BIGINT AS n_missing
        FROM {source} GROUP BY ALL""" for name, source, group_key, columns in _EXPORTS
)
EXPORT_MANIFEST = f"""
{_EXPORT_COUNTS}
UNION ALL SELECT 'skipped', ticker, 0, NULL, NULL, 0 FROM ({TICKERS_WITHOUT_DATA})
"""

_ADJUSTED_BARS = f"""(
    SELECT ticker, date,
           if(count(adj_close) OVER (PARTITION BY ticker) > 0, adj_close, close) AS close
    FROM {BARS})"""
_METRICS_BY_BASIS = " UNION ALL ".join(
    f"""({_panel_ledger_sql(_BASELINES, bars=bars)}
         SELECT run AS strategy, '{basis}' AS price_basis,
                {metrics_sql("total_return_pct", "volatility_pct", "sharpe")},
                {metrics_sql("avg_turnover_pct", "max_drawdown_pct")}
         FROM ledger GROUP BY run)"""
    for basis, bars in {"raw": BARS, "adjusted": _ADJUSTED_BARS}.items()
)
METRICS_BY_PRICE_BASIS = f"""
SELECT *, total_return_pct - max(total_return_pct) FILTER (price_basis = 'raw')
                                 OVER (PARTITION BY strategy) AS return_gap_pct
FROM ({_METRICS_BY_BASIS})
"""
