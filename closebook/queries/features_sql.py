"""DuckDB reference queries for :mod:`closebook.queries.features`."""

from closebook.queries.common_sql import (
    BARS,
    BY_TICKER,
    CALENDAR,
    FEATURE_LIST,
    FEATURES,
    LATEST_DELIVERIES,
    VALUE_LIST,
    features_sql,
    log_return_sql,
    rolling_agg_sql,
)
from closebook.queries.features import MACRO_SERIES, SIGNALS
from closebook.schemas import FEATURE_COLUMNS

FEATURE_TABLE = f"SELECT ticker, date, {VALUE_LIST}, {FEATURE_LIST} FROM {FEATURES}"

BENCHMARK_FEATURES = (
    f"SELECT date, close, {FEATURE_LIST} FROM {FEATURES} WHERE ticker = 'ZZMARKET'"
)

REFRESHED_FEATURES = f"""
WITH merged AS (
    SELECT ticker, date, coalesce(d.close, s.close) AS close,
           s.ticker IS NULL OR coalesce(d.close, s.close) IS DISTINCT FROM s.close AS changed
    FROM {BARS} s
    FULL JOIN (FROM {LATEST_DELIVERIES} WHERE date >= DATE '2015-01-01') d USING (ticker, date))
SELECT ticker, date, close, {FEATURE_LIST} FROM {features_sql("merged")}
QUALIFY bool_or(changed) OVER ({BY_TICKER})
"""

FIRST_ROWS = f"""
SELECT ticker, (row_number() OVER ({BY_TICKER}))::INT AS row_no, date, close, return_1d,
       volatility_20d
FROM {FEATURES} QUALIFY row_no <= 25
"""

LOG_RETURNS = f"""
SELECT ticker, date, close, {log_return_sql(0, 1)} AS return_1d, {log_return_sql(0, 5)} AS return_5d,
       {log_return_sql(0, 20)} AS return_20d
FROM {BARS}
"""

VOLATILITIES = f"""
SELECT ticker, date, close, return_1d,
       {rolling_agg_sql("stddev_samp", "return_1d", 20, 0)} AS volatility_20d
FROM ({LOG_RETURNS})
"""

TREND_RATIOS = f"""
SELECT ticker, date, close,
       {rolling_agg_sql("avg", "close", 20, 0)} / nullif({rolling_agg_sql("avg", "close", 200, 0)}, 0)
           AS sma_ratio_20_200
FROM {BARS}
"""

INDICATORS = " UNION ALL ".join(
    f"""SELECT ticker, date, {lookback} AS lookback, {log_return_sql(0, lookback)} AS log_return,
               {rolling_agg_sql("stddev_samp", "step", lookback, 0)} AS volatility,
               {rolling_agg_sql("avg", "close", lookback, 0)} AS moving_average
        FROM (SELECT *, {log_return_sql(0, 1)} AS step FROM {BARS})"""
    for lookback in (5, 20, 60, 200)
)

VOLUME_FEATURES = f"""
SELECT ticker, date, {rolling_agg_sql("avg", "volume", 20, 1)} AS volume_mean_20d,
       if({rolling_agg_sql("min", "volume", 20, 1)} < {rolling_agg_sql("max", "volume", 20, 1)},
          (lag(volume) OVER ({BY_TICKER}) - volume_mean_20d)
          / {rolling_agg_sql("stddev_samp", "volume", 20, 1)}, NULL) AS volume_z_20d
FROM {BARS}
"""

STANDARDIZED_RETURNS = f"""
SELECT *, count(*) OVER day AS n_assets,
       percent_rank() OVER (day ORDER BY return_20d) AS rank_share,
       if(min(return_20d) OVER day < max(return_20d) OVER day,
          (return_20d - avg(return_20d) OVER day) / stddev_samp(return_20d) OVER day, NULL)
           AS z_score
FROM (SELECT ticker, date, round(return_20d, 10) AS return_20d FROM {FEATURES})
WHERE return_20d IS NOT NULL WINDOW day AS (PARTITION BY date)
"""

_LATEST_SCORES = ", ".join(
    f"last(score ORDER BY published_at, score) FILTER (signal_name = '{name}') AS {name}"
    for name in SIGNALS
)
DELAYED_SCORES = f"""
SELECT b.ticker, b.date, close, {_LATEST_SCORES}
FROM (SELECT *, lag(date) OVER ({BY_TICKER}) AS previous FROM {BARS}) b
LEFT JOIN signal_scores s
    ON s.ticker = b.ticker AND s.date = previous AND published_at < b.date AND isfinite(score)
GROUP BY ALL
"""

_KNOWN_READINGS = ", ".join(
    f"""last(reading ORDER BY period_start, released_at, reading)
        FILTER (series_name = '{name}') AS {name}""" for name in MACRO_SERIES
)
KNOWN_MACRO_READINGS = f"""
SELECT * FROM (SELECT DISTINCT ticker, date FROM daily_bars) JOIN (
    SELECT date, {_KNOWN_READINGS}
    FROM {CALENDAR} LEFT JOIN macro_releases ON released_at < date AND isfinite(reading)
    GROUP BY date
) USING (date)
"""

FORWARD_LABELS = " UNION ALL ".join(
    f"""SELECT ticker, date, {n} AS horizon, lead(date, {n}) OVER ({BY_TICKER}) AS label_end,
               {log_return_sql(-n, 0)} AS forward_return
        FROM {BARS}"""
    for n in (1, 5, 20)
)

_ANY_FEATURE_CHANGED = " OR ".join(
    f"abs(a.{name} - b.{name}) > 1e-6 OR (a.{name} IS NULL) != (b.{name} IS NULL)"
    for name in FEATURE_COLUMNS
)
LEAKAGE_REPORT = f"""
WITH altered AS (
    SELECT ticker, date, if(date >= DATE '2023-01-01', 2, 1) * close AS close FROM {BARS}),
compared AS (
    SELECT ticker, date, {_ANY_FEATURE_CHANGED} AS reacts,
           min(if(date >= DATE '2023-01-01', date, NULL)) OVER (PARTITION BY ticker)
               AS first_altered_date
    FROM {FEATURES} a JOIN {features_sql("altered")} b USING (ticker, date))
SELECT ticker, first_altered_date, min(date) FILTER (reacts) AS first_reaction_date,
       count(*) FILTER (reacts) AS n_reacting,
       count(*) FILTER (reacts AND date <= first_altered_date) AS n_leaks
FROM compared GROUP BY ALL
"""

QUARTERLY_DRIFT = f"""
WITH samples AS (
    SELECT date_trunc('quarter', date)::DATE AS quarter, feature, round(x, 10) AS x
    FROM (UNPIVOT (SELECT date, {FEATURE_LIST} FROM {FEATURES}
                   WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FEATURE_COLUMNS)})
          ON {FEATURE_LIST} INTO NAME feature VALUE x)),
sides AS (
    SELECT feature, quarter_start, x, quarter < quarter_start AS is_past
    FROM samples JOIN (SELECT DISTINCT quarter AS quarter_start FROM samples)
        ON quarter <= quarter_start),
counted AS (
    SELECT *, count_if(is_past) OVER lower / count_if(is_past) OVER whole
              - count_if(NOT is_past) OVER lower / count_if(NOT is_past) OVER whole AS gap
    FROM sides WINDOW whole AS (PARTITION BY feature, quarter_start), lower AS (whole ORDER BY x))
SELECT feature, quarter_start, count(*) FILTER (is_past) AS n_past,
       count(*) FILTER (NOT is_past) AS n_current, max(abs(gap)) AS distance,
       if(stddev_pop(x) FILTER (is_past) > 1e-9,
          (avg(x) FILTER (NOT is_past) - avg(x) FILTER (is_past)) / stddev_pop(x) FILTER (is_past),
          NULL) AS mean_shift
FROM counted GROUP BY ALL HAVING n_past > 0
"""
