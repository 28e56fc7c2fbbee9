"""DuckDB reference SQL for the queries in :mod:`closebook.queries.signals`."""

from closebook.queries.common_sql import (
    BARS,
    BY_TICKER,
    FEATURES,
    equal_weight_sql,
    log_return_sql,
    rolling_agg_sql,
    trend_ratio_sql,
)

_WARMED_UP = f"coalesce({rolling_agg_sql('min', 'close', 200, 1)} > 0, false)"

BASELINE_WEIGHTS = f"""
SELECT *, count(*) FILTER (is_eligible) OVER (PARTITION BY date) AS n_eligible,
       count(*) FILTER (is_bullish) OVER (PARTITION BY date) AS n_bullish,
       {equal_weight_sql("is_eligible")} AS equal_weight, {equal_weight_sql("is_bullish")} AS trend_weight
FROM (SELECT ticker, date, sma_ratio_20_200 IS NOT NULL AS is_eligible,
             coalesce(sma_ratio_20_200 > 1 + 1e-12, false) AS is_bullish
      FROM {FEATURES})
"""

MOMENTUM_WEIGHTS = f"""
SELECT *, {equal_weight_sql("momentum > 0")} AS target_weight
FROM (SELECT ticker, date, {log_return_sql(22, 253)} AS momentum FROM {BARS})
"""

ENSEMBLE_VOTES = f"""(
    SELECT ticker, date, coalesce({trend_ratio_sql(10, 50)} > 1 + 1e-12, false)::INT AS fast,
           coalesce({trend_ratio_sql(20, 100)} > 1 + 1e-12, false)::INT AS medium,
           coalesce({trend_ratio_sql(20, 200)} > 1 + 1e-12, false)::INT AS slow,
           if({_WARMED_UP} AND volatility_20d > 1e-6, 1 / volatility_20d, NULL) AS calm
    FROM {FEATURES})"""

ENSEMBLE_WEIGHTS = f"""
SELECT ticker, date, if(calm IS NULL, NULL, (fast + medium + slow) / 3) AS score,
       coalesce(score * calm / sum(calm) OVER (PARTITION BY date), 0) AS target_weight
FROM {ENSEMBLE_VOTES}
"""

INVERSE_VOLATILITY_WEIGHTS = f"""
SELECT ticker, date, volatility_20d AS volatility,
       coalesce(calm / sum(calm) OVER (PARTITION BY date), 0) AS target_weight
FROM (SELECT *, if(volatility_20d > 1e-6, 1 / volatility_20d, NULL) AS calm FROM {FEATURES})
"""

VOLATILITY_TARGETED_WEIGHTS = f"""
WITH members AS (
    SELECT ticker, date, {_WARMED_UP} AS eligible,
           lag(close, 1) OVER ({BY_TICKER}) / lag(close, 2) OVER ({BY_TICKER}) - 1 AS move
    FROM {BARS}),
basket AS (
    SELECT date, n,
           sqrt(252) * {rolling_agg_sql("stddev_samp", "move", 20, 0, "ORDER BY date")} AS risk
    FROM (SELECT date, avg(move) AS move, count(*) AS n FROM members WHERE eligible GROUP BY date))
SELECT ticker, date, risk AS basket_volatility,
       if(risk > 1e-6, least(2, 0.10 / risk), 0) AS exposure,
       if(eligible, exposure / n, 0) AS target_weight
FROM members LEFT JOIN basket USING (date)
"""

_LATEST_VERSION = """row_number() OVER (
    PARTITION BY signal_name, s.ticker, s.date ORDER BY published_at DESC, score DESC) = 1"""

SCORE_WEIGHTS = f"""
WITH centred AS (
    SELECT *, if(min(score) OVER day < max(score) OVER day, score - avg(score) OVER day, NULL)
               AS gap
    FROM (FROM signal_scores s WHERE isfinite(score) QUALIFY {_LATEST_VERSION})
    WINDOW day AS (PARTITION BY signal_name, date))
SELECT signal_name, date, ticker,
       if(score > 0, score / sum(score) FILTER (score > 0) OVER peers, 0) AS long_weight,
       coalesce(gap / sum(abs(gap)) OVER peers, 0) AS neutral_weight
FROM centred WINDOW peers AS (PARTITION BY signal_name, date)
"""

SCORE_TIMING = f"""
WITH classed AS (
    SELECT signal_name, date_trunc('month', s.date)::DATE AS month_start,
           CASE WHEN published_at < s.date THEN 'early' WHEN b.date IS NULL THEN 'unmatched'
                WHEN published_at >= b.date THEN 'late' ELSE 'on_time' END AS timing
    FROM (SELECT DISTINCT * FROM signal_scores WHERE isfinite(score)) s
    ASOF LEFT JOIN {BARS} b ON s.ticker = b.ticker AND s.date < b.date)
SELECT signal_name, month_start, count(*) AS n_scores,
       count(*) FILTER (timing = 'early') AS n_early,
       count(*) FILTER (timing = 'unmatched') AS n_unmatched,
       count(*) FILTER (timing = 'late') AS n_late,
       count(*) FILTER (timing = 'on_time') AS n_on_time
FROM classed GROUP BY ALL
"""

_OUTCOMES = f"""(
    SELECT signal_name, s.date, score, outcome
    FROM signal_scores s ASOF JOIN (SELECT *, {log_return_sql(-5, 0)} AS outcome FROM {BARS}) b
        ON s.ticker = b.ticker AND s.date < b.date
    WHERE isfinite(score) AND outcome IS NOT NULL AND published_at < b.date
    QUALIFY {_LATEST_VERSION})"""

RANK_CORRELATIONS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY signal_name, date ORDER BY score) AS x,
           row_number() OVER (PARTITION BY signal_name, date ORDER BY outcome) AS y
    FROM (SELECT * REPLACE (round(outcome, 10) AS outcome) FROM {_OUTCOMES}))
SELECT signal_name, date, count(*) AS n_assets,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rank_correlation
FROM (SELECT signal_name, date, avg(x) OVER (PARTITION BY signal_name, date, score) AS x,
             avg(y) OVER (PARTITION BY signal_name, date, outcome) AS y
      FROM numbered)
GROUP BY ALL
"""

QUINTILE_RETURNS = f"""
SELECT signal_name, quintile, sum(n)::BIGINT AS n_scores, count(*) AS n_dates,
       avg(outcome) AS mean_return
FROM (SELECT signal_name, date, quintile, count(*) AS n, avg(outcome) AS outcome
      FROM (SELECT *, (1 + 5 * (rank() OVER (day ORDER BY score) - 1) // count(*) OVER day)::INT
                      AS quintile
            FROM {_OUTCOMES} WINDOW day AS (PARTITION BY signal_name, date))
      GROUP BY ALL)
GROUP BY ALL
"""
