"""DuckDB reference SQL for the final output of the queries in :mod:`closebook.queries.streams`."""

from closebook.queries.common_sql import (
    BARS,
    DELIVERIES,
    FEATURE_LIST,
    FEATURES,
    LATEST_DELIVERIES,
    VALUE_LIST,
)

LATEST_BARS = f"""
SELECT ticker, date, bar_id, {VALUE_LIST} FROM {LATEST_DELIVERIES}
WHERE ticker IN (SELECT ticker FROM universe)
"""

STANDARD_FEATURES = f"SELECT ticker, date, {FEATURE_LIST} FROM {FEATURES}"

NEXT_SESSION_WEIGHTS = f"""
WITH closes AS (
    FROM (FROM {DELIVERIES} WHERE date >= DATE '2015-01-01' UNION ALL BY NAME FROM {BARS})
    WHERE close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY fetched_at DESC NULLS LAST, bar_id DESC) = 1),
trends AS (
    SELECT ticker, max(date) AS last_date,
           if(count(*) >= 200,
              avg(close) FILTER (age <= 20) / nullif(avg(close) FILTER (age <= 200), 0), NULL)
               AS sma_ratio
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS age FROM closes)
    GROUP BY ticker)
SELECT ticker, last_date, sma_ratio, if(is_held, 1 / count_if(is_held) OVER (), 0) AS target_weight
FROM (SELECT *, sma_ratio > 1 + 1e-12 AND max(last_date) OVER () - last_date <= 31 AS is_held
      FROM trends)
"""

HOURLY_FEED_COUNTS = f"""
SELECT fetched_at::DATE AS fetch_date, hour(fetched_at)::INT AS fetch_hour, count(*) AS n_bars,
       count(DISTINCT ticker) AS n_tickers, count(*) - count(date) AS n_undated,
       count(*) - count(close) AS n_missing_close,
       count(*) FILTER (fetched_at::DATE - date > 7) AS n_backfilled
FROM (SELECT DISTINCT * FROM {DELIVERIES}) GROUP BY ALL
"""

RUN_STATUS = """
SELECT run_id, count(*) AS n_days, max(date) AS last_date,
       last(equity ORDER BY date) AS last_equity, last(drawdown ORDER BY date) AS last_drawdown,
       min(drawdown) AS max_drawdown, min(date) FILTER (drawdown < -0.1) AS first_breach_date
FROM (SELECT *, max(equity) OVER (PARTITION BY run_id ORDER BY date) AS peak,
             if(peak > 0, (equity - peak) / peak, NULL) AS drawdown
      FROM run_equity WHERE isfinite(equity))
GROUP BY run_id
"""
