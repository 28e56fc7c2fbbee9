"""DuckDB SQL equivalents of the queries in :mod:`closebook.queries.weights`."""

from closebook.queries.common_sql import BARS, BY_TICKER, CALENDAR, WEIGHTS

_GRID = f"""(
    FROM (SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY date) AS step
          FROM (SELECT DISTINCT portfolio_id, date FROM target_weights))
    JOIN (SELECT DISTINCT portfolio_id, ticker FROM target_weights) USING (portfolio_id)
    LEFT JOIN {WEIGHTS} USING (portfolio_id, date, ticker))"""

PRICED_GRID = f"""
SELECT portfolio_id, g.date, g.ticker, coalesce(weight, 0) AS target_weight, close AS price,
       coalesce(close > 0, false) AS is_tradable
FROM {_GRID} g ASOF LEFT JOIN (FROM {BARS} WHERE close IS NOT NULL) b
    ON g.ticker = b.ticker AND g.date >= b.date
"""

CONSTRAINED_WEIGHTS = f"""
SELECT portfolio_id, date, ticker,
       cut / greatest(1, sum(abs(cut)) OVER (PARTITION BY portfolio_id, date)) AS weight
FROM (SELECT *, if(abs(weight) < 0.01, 0, least(greatest(weight, -0.25), 0.25)) AS cut
      FROM {WEIGHTS})
"""

REDISTRIBUTED_WEIGHTS = f"""
WITH trials AS (
    SELECT *, (sum(weight) OVER day - 0.25 * (rank() OVER (day ORDER BY weight DESC) - 1))
              / sum(weight) OVER (day ORDER BY weight) AS factor
    FROM {WEIGHTS} WHERE weight > 0 WINDOW day AS (PARTITION BY portfolio_id, date)),
factors AS (
    SELECT portfolio_id, date, arg_max(factor, weight) AS factor
    FROM trials WHERE factor * weight <= 0.25 GROUP BY ALL)
SELECT portfolio_id, date, ticker, if(weight > 0, least(0.25, factor * weight), weight) AS weight
FROM {WEIGHTS} LEFT JOIN factors USING (portfolio_id, date)
"""

SMOOTHED_WEIGHTS = f"""
SELECT portfolio_id, date, ticker, avg(coalesce(g.weight, 0)) OVER recent AS weight
FROM {_GRID} g WINDOW recent AS (PARTITION BY portfolio_id, ticker ORDER BY date ROWS 4 PRECEDING)
QUALIFY count(g.weight) OVER recent > 0
"""

TURNOVER_CAPPED_WEIGHTS = f"""
WITH RECURSIVE grid AS MATERIALIZED (
    SELECT *, coalesce(weight, 0) AS target FROM {_GRID}
    QUALIFY count(weight) OVER (PARTITION BY portfolio_id, ticker ORDER BY date) > 0),
walk(portfolio_id, step, date, ticker, held) AS (
    SELECT DISTINCT portfolio_id, 0::BIGINT, NULL::DATE, NULL::VARCHAR, 0::DOUBLE FROM grid
    UNION ALL
    SELECT portfolio_id, step, date, ticker,
           if(distance <= 0.1, target, held + (target - held) * 0.1 / distance)
    FROM (SELECT *, sum(abs(target - held)) OVER (PARTITION BY portfolio_id) AS distance
          FROM (SELECT grid.*, coalesce(held, 0) AS held
                FROM grid
                JOIN (SELECT DISTINCT portfolio_id, step + 1 AS step FROM walk)
                    USING (portfolio_id, step)
                LEFT JOIN walk USING (portfolio_id, ticker))))
SELECT portfolio_id, date, ticker, held AS weight FROM walk WHERE step > 0
"""

EXPOSURES = f"""
SELECT portfolio_id, date, count(*) FILTER (weight > 0) AS n_long,
       count(*) FILTER (weight < 0) AS n_short,
       sum(if(weight > 0, weight, 0)) AS long_exposure,
       sum(if(weight < 0, -weight, 0)) AS short_exposure,
       long_exposure + short_exposure AS gross_exposure,
       long_exposure - short_exposure AS net_exposure, max(abs(weight)) AS largest_weight
FROM {WEIGHTS} GROUP BY portfolio_id, date
"""

CLASS_EXPOSURES = f"""
SELECT portfolio_id, asset_class, avg(net) AS avg_net, avg(gross) AS avg_gross,
       max(gross) AS max_gross
FROM (SELECT portfolio_id, date, coalesce(class, 'unknown') AS asset_class,
             coalesce(sum(weight), 0) AS net, coalesce(sum(abs(weight)), 0) AS gross
      FROM {_GRID}
      LEFT JOIN (SELECT ticker, min(asset_class) AS class FROM universe GROUP BY ticker)
          USING (ticker)
      GROUP BY ALL)
GROUP BY ALL
"""

RECENT_RETURNS = f"""
WITH named AS (
    FROM {WEIGHTS} QUALIFY date = max(date) OVER (PARTITION BY portfolio_id)),
days AS (
    SELECT portfolio_id, c.date
    FROM (SELECT DISTINCT portfolio_id, date FROM named) p JOIN {CALENDAR} c ON c.date < p.date
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY c.date DESC) <= 60
        AND count(*) OVER (PARTITION BY portfolio_id) >= 60),
moves AS (
    SELECT ticker, date, if(close > 0 AND previous > 0, close / previous - 1, NULL) AS move
    FROM (SELECT *, lag(close) OVER ({BY_TICKER}) AS previous FROM {BARS}))
SELECT portfolio_id, ticker, date, coalesce(move, 0) AS value
FROM (SELECT portfolio_id, ticker FROM named) JOIN days USING (portfolio_id)
LEFT JOIN moves USING (ticker, date)
QUALIFY count(move) OVER (PARTITION BY portfolio_id, ticker) >= 40
"""

COVARIANCES = f"""
WITH returns AS MATERIALIZED ({RECENT_RETURNS})
SELECT portfolio_id, a.ticker AS ticker_a, b.ticker AS ticker_b,
       covar_samp(a.value, b.value) AS covariance,
       if(least(stddev_samp(a.value), stddev_samp(b.value)) > 1e-6, corr(a.value, b.value), NULL)
           AS correlation
FROM returns a JOIN returns b USING (portfolio_id, date) WHERE a.ticker <= b.ticker GROUP BY ALL
"""

TAIL_LOSSES = f"""
WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM {CALENDAR}),
returns AS (
    SELECT ticker, n, close / previous - 1 AS r
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM {BARS})
    JOIN days USING (date) WHERE close > 0 AND previous > 0),
used AS (
    SELECT date, unnest(range(before - 59, before + 1) || [after]) AS n, before
    FROM (SELECT w.date, count(*) FILTER (days.date < w.date) AS before,
                 min(n) FILTER (days.date > w.date) AS after
          FROM (SELECT DISTINCT date FROM target_weights) w, days GROUP BY ALL)
    WHERE before >= 60),
losses AS (
    SELECT portfolio_id, date, n > before AS is_next, -sum(weight * coalesce(r, 0)) AS loss
    FROM {WEIGHTS} JOIN used USING (date) LEFT JOIN returns USING (ticker, n)
    WHERE n IS NOT NULL GROUP BY portfolio_id, date, n, before)
SELECT portfolio_id, date, worst[3] AS value_at_risk, list_avg(worst) AS cvar, next_loss,
       next_loss - worst[3] > 1e-9 AS is_breach
FROM (SELECT portfolio_id, date, max(loss, 3) FILTER (NOT is_next) AS worst,
             max(loss) FILTER (is_next) AS next_loss
      FROM losses GROUP BY ALL)
"""


def _log_likelihood_sql(x: str, y: str) -> str:
    return f"list_sum([if(n > 0, n * ln(n / ({x} + {y})), 0) FOR n IN [{x}, {y}]])"


BREACH_TESTS = f"""
WITH counts AS (
    SELECT portfolio_id, count(*) FILTER (is_breach) AS b, count(*) FILTER (NOT is_breach) AS m,
           count(*) FILTER (NOT is_breach AND NOT next) AS n00,
           count(*) FILTER (NOT is_breach AND next) AS n01,
           count(*) FILTER (is_breach AND NOT next) AS n10,
           count(*) FILTER (is_breach AND next) AS n11
    FROM (SELECT *, lead(is_breach) OVER (PARTITION BY portfolio_id ORDER BY date) AS next
          FROM ({TAIL_LOSSES}) WHERE is_breach IS NOT NULL)
    GROUP BY ALL)
SELECT portfolio_id, b + m AS n_days, b AS n_breaches, n_days / 20 AS expected_breaches,
       n11 AS n_repeats,
       2 * ({_log_likelihood_sql("b", "m")} - b * ln(0.05) - m * ln(0.95)) AS coverage_stat,
       if(n00 + n01 + n10 + n11 > 0,
          2 * ({_log_likelihood_sql("n00", "n01")} + {_log_likelihood_sql("n10", "n11")}
               - {_log_likelihood_sql("n00 + n10", "n01 + n11")}), NULL) AS clustering_stat,
       coverage_stat > 3.841 AS is_miscalibrated,
       coalesce(clustering_stat > 3.841 AND n00 * n11 > n01 * n10, false) AS is_clustered
FROM counts
"""
