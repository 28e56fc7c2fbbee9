"""DuckDB reference SQL for the queries in :mod:`closebook.queries.panel`."""

from closebook.queries.common_sql import (
    BARS,
    BY_TICKER,
    CALENDAR,
    PRICE_COLUMNS,
    VALUE_LIST,
    VALUE_COLUMNS,
    log_return_sql,
    rolling_agg_sql,
)
from closebook.queries.signals_sql import BASELINE_WEIGHTS

SUMMARY = """
SELECT count(DISTINCT ticker) AS n_assets,
       coalesce(list(DISTINCT ticker ORDER BY ticker), []) AS tickers,
       min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       count(DISTINCT (ticker, date)) AS n_bars
FROM daily_bars
"""

MISSING_CELLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_missing FROM daily_bars
        WHERE {name} IS NULL {f"OR isnan({name})" if name in PRICE_COLUMNS else ""}"""
    for name in ("ticker", "date", *PRICE_COLUMNS, "volume")
)

_LAGGED_VALUES = {
    c: ", ".join(f"lag({c}, {n}) OVER earlier" for n in range(6)) for c in VALUE_COLUMNS
}
FILLED_PANEL = f"""
SELECT ticker, date, {", ".join(f"coalesce({lags}) AS {c}" for c, lags in _LAGGED_VALUES.items())}
FROM {BARS} WINDOW earlier AS ({BY_TICKER})
"""

_GRID = f"""(
    FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date
          FROM daily_bars GROUP BY ticker)
    JOIN {CALENDAR} ON true
    LEFT JOIN (SELECT ticker, date, close, true AS has_row FROM {BARS}) USING (ticker, date))"""

ALIGNED_PRICES = f"""
SELECT ticker, date, has_row IS TRUE AS has_row,
       last_value(close IGNORE NULLS) OVER ({BY_TICKER}) AS price,
       max(if(close IS NULL, NULL, date)) OVER ({BY_TICKER}) AS price_date
FROM {_GRID}
"""

REBASED_PRICES = f"""
SELECT ticker, date, 100 * close / nullif(base, 0) AS rebased
FROM {BARS} LEFT JOIN (
    SELECT ticker, close AS base FROM {BARS} WHERE date = (SELECT min(date) FROM daily_bars)
) USING (ticker)
"""

CLOSE_MATRIX = f"""
SELECT date, max(close) FILTER (ticker = 'ZZMARKET') AS zzmarket,
       max(close) FILTER (ticker = 'ZZTECH') AS zztech,
       max(close) FILTER (ticker = 'ZZBOND') AS zzbond,
       max(close) FILTER (ticker = 'ZZMETAL') AS zzmetal
FROM {BARS} GROUP BY date
"""

NUMBERED_PANEL = (
    "SELECT row_number() OVER (ORDER BY ticker, date) AS row_no, * FROM daily_bars"
)

COVERAGE = f"""
SELECT ticker, first_date, last_date, count(has_row) AS n_bars, count(close) AS n_closes,
       count(*) AS n_calendar_days, n_closes / n_calendar_days AS coverage,
       n_closes < 200 AS is_short
FROM {_GRID} WHERE date BETWEEN first_date AND last_date GROUP BY ticker, first_date, last_date
"""

RESEARCH_PANEL = f"""
SELECT * FROM {BARS} WHERE ticker IN (
    SELECT ticker FROM ({COVERAGE}) WHERE n_closes >= 200 AND 10 * n_closes >= 9 * n_calendar_days)
"""

LONG_GAPS = f"""
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days,
       count(*) - count(has_row) AS n_absent
FROM (SELECT *, count(close) OVER ({BY_TICKER}) AS closes_so_far
      FROM {_GRID} WHERE date BETWEEN first_date AND last_date)
WHERE close IS NULL GROUP BY ticker, closes_so_far HAVING n_days > 5
"""

STALE_RUNS = f"""
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows, close
FROM (SELECT *, row_number() OVER ({BY_TICKER})
                - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island
      FROM {BARS})
WHERE close IS NOT NULL GROUP BY ticker, close, island HAVING n_rows >= 6
"""

OUTLIERS = f"""
SELECT ticker, date, if(close <= 0, 'non_positive', 'jump') AS reason, close, log_return,
       if(s > 1e-6, (log_return - m) / s, NULL) AS z_score
FROM (SELECT *, {rolling_agg_sql("avg", "log_return", 20, 1)} AS m,
             {rolling_agg_sql("stddev_samp", "log_return", 20, 1)} AS s
      FROM (SELECT *, {log_return_sql(0, 1)} AS log_return FROM {BARS}))
WHERE close <= 0 OR abs(z_score) > 5
"""

ADJUSTMENT_EVENTS = f"""
SELECT ticker, date, lag(date) OVER earlier AS previous_date,
       close / lag(close) OVER earlier - 1 AS quoted_return,
       adj_close / lag(adj_close) OVER earlier - 1 AS adjusted_return,
       adj_close / close / lag(adj_close / close) OVER earlier AS factor
FROM {BARS} WHERE close > 0 AND adj_close > 0
WINDOW earlier AS ({BY_TICKER}) QUALIFY abs(ln(factor)) > 0.05
"""

MATRIX_BLOCKS = f"""
SELECT date, block_no, min(ticker) AS first_ticker, max(ticker) AS last_ticker,
       list(price ORDER BY ticker) AS prices,
       list(coalesce(trend_weight, 0) ORDER BY ticker) AS weights
FROM (SELECT *, ((dense_rank() OVER (ORDER BY ticker) - 1) // 32)::INT AS block_no
      FROM ({ALIGNED_PRICES}))
LEFT JOIN ({BASELINE_WEIGHTS}) USING (ticker, date) GROUP BY ALL
"""

STUDY_BARS = f"""
WITH spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date
    FROM target_weights GROUP BY ALL),
inside AS (FROM {BARS} JOIN spans USING (ticker) WHERE date BETWEEN first_date AND last_date),
earlier AS (
    FROM {BARS} JOIN spans USING (ticker)
    WHERE date < first_date AND ticker IN (SELECT ticker FROM inside)
    QUALIFY row_number() OVER ({BY_TICKER} DESC) <= 200)
SELECT ticker, date, date < first_date AS is_warm_up, {VALUE_LIST}
FROM (FROM inside UNION ALL FROM earlier)
"""
