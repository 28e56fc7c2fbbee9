"""DuckDB statements of the results of :mod:`closebook.queries.forecasts` that SQL can state."""

from closebook.queries.common_sql import BARS, BY_TICKER, log_return_sql

FOLD_SIZES = f"""
WITH samples AS (
    SELECT date, lead(date, 5) OVER ({BY_TICKER}) AS label_end FROM {BARS}
    QUALIFY {log_return_sql(-5, 0)} IS NOT NULL),
folds AS (
    SELECT DISTINCT unnest(['expanding', 'rolling']) AS scheme,
           date_trunc('quarter', date)::DATE AS test_start
    FROM samples),
roles AS (
    SELECT *, date < test_start
              AND (scheme = 'expanding' OR date >= test_start - INTERVAL 12 MONTH) AS is_candidate,
           is_candidate AND label_end < test_start AS trains
    FROM folds JOIN samples ON date < test_start + INTERVAL 3 MONTH)
SELECT scheme, test_start, count(*) FILTER (trains) AS n_train,
       count(*) FILTER (is_candidate AND NOT trains) AS n_purged,
       count(*) FILTER (date >= test_start) AS n_test,
       min(date) FILTER (trains) AS first_train_date,
       max(label_end) FILTER (trains) AS last_label_end
FROM roles GROUP BY ALL
"""
