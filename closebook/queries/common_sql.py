"""SQL fragments shared by the DuckDB reference queries.

The queries favor readability over performance. For example, the ledger tracks cash and shares
recursively by date, so it is independent of the formulas used in the Spark implementation.
"""

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
VALUE_LIST = ", ".join(VALUE_COLUMNS)
FEATURE_LIST = "return_1d, return_5d, return_20d, volatility_20d, sma_ratio_20_200"
BY_TICKER = "PARTITION BY ticker ORDER BY date"

_FINITE_PRICES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in PRICE_COLUMNS
)


def date_prefix_sql(expr: str) -> str:
    """Build SQL that parses the leading ISO date of a string, or yields NULL if invalid."""
    return f"""if(regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND {expr}[:4] != '0000', try_cast({expr}[:10] AS DATE), NULL)"""


def rolling_agg_sql(
    agg_func: str, expr: str, size: int, lag: int, over: str = BY_TICKER
) -> str:
    """Build a rolling aggregate over ``size`` rows, ending ``lag`` rows before the current row.

    The result is NULL unless the window contains ``size`` non-null values.
    """
    frame = f"({over} ROWS BETWEEN {size + lag - 1} PRECEDING AND {lag} PRECEDING)"
    return f"if(count({expr}) OVER {frame} = {size}, {agg_func}({expr}) OVER {frame}, NULL)"


def log_return_sql(end_lag: int, start_lag: int) -> str:
    """Build SQL for the log return between two lagged closes; negative lags look ahead."""
    end, start = (
        f"lag(close, {lag}) OVER ({BY_TICKER})" for lag in (end_lag, start_lag)
    )
    return f"if({end} > 0 AND {start} > 0, ln({end} / {start}), NULL)"


def trend_ratio_sql(short: int, long: int) -> str:
    """Build SQL for the ratio of the ``short`` to the ``long`` SMA of closes, lagged one row."""
    return f"{rolling_agg_sql('avg', 'close', short, 1)} / nullif({rolling_agg_sql('avg', 'close', long, 1)}, 0)"


def features_sql(bars: str) -> str:
    """Build a subquery that adds the five standard features to ``bars``."""
    return f"""(
        SELECT *, {rolling_agg_sql("stddev_samp", "return_1d", 20, 0)} AS volatility_20d
        FROM (SELECT *, {log_return_sql(1, 2)} AS return_1d, {log_return_sql(1, 6)} AS return_5d,
                     {log_return_sql(1, 21)} AS return_20d, {trend_ratio_sql(20, 200)} AS sma_ratio_20_200
              FROM {bars}))"""


def equal_weight_sql(condition: str) -> str:
    """Build SQL that assigns 1/N to the N rows per date matching ``condition``, otherwise 0."""
    return f"if({condition}, 1 / count_if({condition}) OVER (PARTITION BY date), 0)"


def ledger_sql(sessions: str, targets: str, bars: str) -> str:
    """Build the CTEs that define ``ledger``, with one row per ``run`` and ``date``.

    ``sessions`` must have the columns ``run, date, trades, cost_bps, capital``, and ``targets``
    must have ``run, date, ticker, weight``.
    """
    return f"""
    WITH RECURSIVE
    sessions AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY run ORDER BY date) AS step FROM {sessions}),
    targets AS MATERIALIZED (FROM {targets}),
    days AS MATERIALIZED (
        SELECT run, step, grid.date, trades, cost_bps,
               list(grid.ticker ORDER BY grid.ticker) AS tickers,
               list(coalesce(close, 0) ORDER BY grid.ticker) AS prices,
               list(coalesce(weight, 0) ORDER BY grid.ticker) AS weights
        FROM (FROM sessions JOIN (SELECT DISTINCT run, ticker FROM targets) USING (run)
              LEFT JOIN targets USING (run, date, ticker)) grid
        ASOF LEFT JOIN (FROM {bars} WHERE close IS NOT NULL) quotes
            ON grid.ticker = quotes.ticker AND grid.date >= quotes.date
        GROUP BY ALL),
    books(run, step, value, traded, cash, shares, old_shares) AS (
        SELECT DISTINCT run, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, capital::DOUBLE,
               []::DOUBLE[], []::DOUBLE[]
        FROM sessions
        UNION ALL
        SELECT run, step, value, traded, cash - list_sum(flows) - traded * cost_bps / 10000,
               shares, old_shares
        FROM (SELECT *, list_sum([abs(flow) FOR flow IN flows]) AS traded
        FROM (SELECT *, [(shares[i] - old_shares[i]) * p FOR p, i IN prices] AS flows
        FROM (SELECT *, if(trades, [if(p > 0, weights[i] * value / p, 0) FOR p, i IN prices],
                           old_shares) AS shares
        FROM (SELECT *, cash + list_sum([old_shares[i] * p FOR p, i IN prices]) AS value
        FROM (SELECT days.*, cash, list_resize(shares, len(prices), 0) AS old_shares
              FROM books JOIN days ON days.run = books.run AND days.step = books.step + 1)))))),
    ledger AS (
        SELECT *, if(value > 0, traded / value, 0) AS turnover,
               coalesce(value / nullif(lag(equity) OVER so_far, 0) - 1, 0) AS gross_ret,
               coalesce(equity / nullif(lag(equity) OVER so_far, 0) - 1, 0) AS net_ret,
               equity / nullif(capital, 0) AS cumulative_net,
               if(max(equity) OVER so_far > 0, equity / max(equity) OVER so_far - 1, NULL)
                   AS drawdown
        FROM (SELECT *, traded * days.cost_bps / 10000 AS cost, value - cost AS equity
              FROM books JOIN days USING (run, step)
              JOIN (SELECT run, step, capital FROM sessions) USING (run, step))
        WINDOW so_far AS (PARTITION BY run ORDER BY date))"""


def metrics_sql(*names: str) -> str:
    """Build a select list of the named metrics, each aggregating the ledger rows of one run."""
    return ", ".join(f"{_METRICS[name]} AS {name}" for name in names)


_METRICS = {
    "n_days": "count(*)",
    "first_date": "min(date)",
    "last_date": "max(date)",
    "final_equity": "arg_max(equity, date)",
    "total_return_pct": "100 * (arg_max(cumulative_net, date) - 1)",
    "volatility_pct": "100 * sqrt(252) * coalesce(stddev_samp(net_ret), 0)",
    "sharpe": "coalesce(sqrt(252) * avg(net_ret) / nullif(stddev_samp(net_ret), 0), 0)",
    "sortino": (
        "sqrt(252) * avg(net_ret) / sqrt(sum(net_ret * net_ret) FILTER (net_ret < 0) / count(*))"
    ),
    "cagr_pct": """if(arg_max(equity, date) > 0,
                      100 * (pow(arg_max(cumulative_net, date), 252 / count(*)) - 1), NULL)""",
    "avg_turnover_pct": "100 * avg(turnover)",
    "max_drawdown_pct": "100 * min(drawdown)",
    "total_cost": "sum(cost)",
}

BARS = f"(SELECT DISTINCT ticker, date, {_FINITE_PRICES}, volume FROM daily_bars)"
FEATURES = features_sql(BARS)
CALENDAR = "(SELECT DISTINCT date FROM daily_bars)"

DELIVERIES = f"""(
    SELECT bar_id, ticker, fetched_at, {date_prefix_sql("bar_time")} AS date, {_FINITE_PRICES}, volume
    FROM vendor_bars)"""

LATEST_DELIVERIES = f"""(
    FROM {DELIVERIES} WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
)"""

WEIGHTS = """(
    SELECT DISTINCT portfolio_id, date, ticker,
           if(isfinite(target_weight), target_weight, 0) AS weight
    FROM target_weights)"""
