"""DuckDB reference SQL for the queries in :mod:`closebook.queries.portfolios`."""

from closebook.queries.common_sql import (
    BARS,
    CALENDAR,
    WEIGHTS,
    ledger_sql,
    metrics_sql,
)
from closebook.queries.weights_sql import (
    CONSTRAINED_WEIGHTS,
    SMOOTHED_WEIGHTS,
    TURNOVER_CAPPED_WEIGHTS,
)


def _portfolio_ledger_sql(weights: str = WEIGHTS) -> str:
    sessions = """(
        SELECT DISTINCT portfolio_id AS run, date, true AS trades,
               if(isfinite(cost_bps), cost_bps, 5) AS cost_bps,
               if(isfinite(initial_capital), initial_capital, 100000) AS capital
        FROM target_weights JOIN portfolios USING (portfolio_id))"""
    return ledger_sql(
        sessions, f"(SELECT * RENAME (portfolio_id AS run) FROM {weights})", BARS
    )


def _metrics_by_variant_sql(**variants: str) -> str:
    metrics = metrics_sql(
        "total_return_pct", "avg_turnover_pct", "total_cost", "max_drawdown_pct"
    )
    return " UNION ALL ".join(
        f"""({_portfolio_ledger_sql(f"({weights})")}
             SELECT run AS portfolio_id, '{name}' AS variant, {metrics} FROM ledger GROUP BY run)"""
        for name, weights in {"raw": f"FROM {WEIGHTS}", **variants}.items()
    )


_LEDGER = _portfolio_ledger_sql()

_HOLDINGS = f"""
{_LEDGER},
holdings AS (
    SELECT *, weight != 0 AND price > 0 AS is_held, lag(is_held) OVER earlier AS was_held,
           price - lag(price) OVER earlier AS move
    FROM (SELECT run AS portfolio_id, date, cost_bps, unnest(tickers) AS ticker,
                 unnest(prices) AS price, unnest(weights) AS weight, unnest(shares) AS shares,
                 unnest(old_shares) AS old_shares
          FROM ledger)
    WINDOW earlier AS (PARTITION BY portfolio_id, ticker ORDER BY date))"""

DAILY_RESULTS = f"""
{_LEDGER}
SELECT run AS portfolio_id, date, value AS pre_trade_value, equity, turnover, net_ret,
       cumulative_net
FROM ledger
"""

POSITIONS = f"""
{_HOLDINGS}
SELECT portfolio_id, date, ticker, price, shares, shares * price AS position_value
FROM holdings WHERE is_held
"""

TRADES = f"""
{_HOLDINGS}
SELECT portfolio_id, date, ticker, price, shares - old_shares AS share_change,
       share_change * price AS trade_value
FROM holdings WHERE is_held OR was_held
"""

GROSS_AND_NET = f"""
{_LEDGER}
SELECT run AS portfolio_id, date, traded AS traded_value, cost,
       sum(cost) OVER (PARTITION BY run ORDER BY date) AS cumulative_cost, cash, gross_ret, net_ret
FROM ledger
"""

HELD_EXPOSURES = f"""
{_HOLDINGS}
SELECT portfolio_id, date, count(*) FILTER (is_held) AS n_positions,
       sum(abs(shares * price)) / worth AS gross_exposure,
       sum(shares * price) / worth AS net_exposure, cash / worth AS cash_share
FROM holdings
JOIN (SELECT run AS portfolio_id, date, cash, if(equity > 0, equity, NULL) AS worth FROM ledger)
    USING (portfolio_id, date)
GROUP BY portfolio_id, date, cash, worth
"""

PROFITS = f"""
{_HOLDINGS}
SELECT portfolio_id, ticker, coalesce(sum(old_shares * move), 0) AS gross_profit,
       sum(abs((shares - old_shares) * price) * cost_bps / 10000) AS cost,
       gross_profit - cost AS net_profit
FROM holdings GROUP BY portfolio_id, ticker
"""

UNINTERRUPTED_RESULTS = f"""
{_LEDGER}
SELECT run AS portfolio_id, date, equity, turnover, date > DATE '2023-09-30' AS is_resumed
FROM ledger
"""

METRICS_UNDER_CONSTRAINTS = _metrics_by_variant_sql(constrained=CONSTRAINED_WEIGHTS)

METRICS_UNDER_TURNOVER_CONTROL = _metrics_by_variant_sql(
    smoothed=SMOOTHED_WEIGHTS, capped=TURNOVER_CAPPED_WEIGHTS
)

_TRADE_DATES = f"""(
    SELECT signal_name AS run, c.date, max(s.date) AS score_date
    FROM (SELECT DISTINCT signal_name, date FROM signal_scores) s
    ASOF JOIN {CALENDAR} c ON s.date < c.date GROUP BY ALL)"""
_SIGNAL_TARGETS = f"""(
    SELECT run, date, ticker,
           if(score > 0, score / sum(score) FILTER (score > 0) OVER (PARTITION BY run, date), 0)
               AS weight
    FROM (SELECT run, t.date, ticker, last(score ORDER BY published_at, score)
                     FILTER (isfinite(score) AND published_at < t.date) AS score
          FROM {_TRADE_DATES} t JOIN signal_scores s ON signal_name = run AND s.date = score_date
          GROUP BY ALL))"""
_SIGNAL_SESSIONS = f"""(
    SELECT run, date, true AS trades, 5 AS cost_bps, 100000 AS capital FROM {_TRADE_DATES})"""
SIGNAL_RESULTS = f"""
{ledger_sql(_SIGNAL_SESSIONS, _SIGNAL_TARGETS, BARS)}
SELECT run AS signal_name, date, equity, turnover, net_ret FROM ledger
"""

SUSPECT_TRADES = f"""
SELECT portfolio_id, t.ticker, sum(abs(trade_value)) AS traded_value,
       sum(if(q.date < t.date, abs(trade_value), 0)) AS carried_value,
       sum(if(sixth_after <= t.date, abs(trade_value), 0)) AS stale_value,
       sum(if(q.date = t.date AND volume BETWEEN 0 AND abs(share_change),
              (abs(share_change) - volume) * abs(price), 0)) AS over_volume_value
FROM ({TRADES}) t
ASOF JOIN (FROM {BARS} WHERE close IS NOT NULL) q ON t.ticker = q.ticker AND t.date >= q.date
JOIN (SELECT date, lead(date, 6) OVER (ORDER BY date) AS sixth_after FROM {CALENDAR}) c
    ON c.date = q.date
GROUP BY ALL
"""

CLOSING_BOOKS = f"""
{_HOLDINGS},
accounts AS (
    SELECT run AS portfolio_id, max(date) AS date, arg_max(cash, date) AS cash
    FROM ledger GROUP BY run),
latest AS (SELECT ticker, arg_max(close, date) AS close FROM {BARS} GROUP BY ticker)
SELECT portfolio_id, ticker, date AS last_trade_date, shares, coalesce(close, 0) AS price, cash,
       cash + sum(shares * coalesce(close, 0)) OVER (PARTITION BY portfolio_id) AS equity
FROM holdings JOIN accounts USING (portfolio_id, date)
SEMI JOIN target_weights USING (portfolio_id, date, ticker)
LEFT JOIN latest USING (ticker)
"""
