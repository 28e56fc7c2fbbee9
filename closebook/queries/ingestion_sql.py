"""DuckDB reference queries for :mod:`closebook.queries.ingestion`."""

from closebook.queries.common_sql import (
    BARS,
    BY_TICKER,
    DELIVERIES,
    LATEST_DELIVERIES,
    PRICE_COLUMNS,
    VALUE_LIST,
    VALUE_COLUMNS,
    date_prefix_sql,
)
from closebook.queries.panel import CORE_TICKERS
from closebook.schemas import VENDOR_FIELDS

_IN_RANGE = "date >= DATE '2015-01-01' AND date < DATE '2024-01-01'"

LANDED_BARS = f"""
SELECT bar_id, ticker, {date_prefix_sql("bar_time")} AS date, {", ".join(VALUE_COLUMNS)} FROM vendor_bars
WHERE {_IN_RANGE} AND ticker IN (SELECT ticker FROM universe)
"""

CLEAN_PANEL = f"""
SELECT ticker, date, {", ".join(f"last_value({c} IGNORE NULLS) OVER recent AS {c}" for c in VALUE_COLUMNS)}
FROM {LATEST_DELIVERIES}
WHERE {_IN_RANGE} AND ticker IN (SELECT ticker FROM universe)
WINDOW recent AS ({BY_TICKER} ROWS 5 PRECEDING)
"""

FILL_COUNTS = " UNION ALL ".join(
    f"""SELECT ticker, '{name}' AS column_name, count(d.{name}) AS n_delivered,
               count(p.{name}) - count(d.{name}) AS n_filled,
               count(*) - count(p.{name}) AS n_missing
        FROM ({CLEAN_PANEL}) p JOIN {LATEST_DELIVERIES} d USING (ticker, date) GROUP BY ticker"""
    for name in VALUE_COLUMNS
)

_CELLS = ", ".join(
    f"fields[list_position(header, '{f}')] AS {c}" for c, f in VENDOR_FIELDS.items()
)
_DECIMALS = ", ".join(
    rf"if(regexp_full_match({c}, '-?[0-9]+(\.[0-9]+)?'), {c}, NULL)::DOUBLE AS {c}"
    for c in PRICE_COLUMNS
)
CSV_BARS = rf"""
WITH files AS (
    SELECT file_id, ticker, string_split(replace(body, e'\r\n', e'\n'), e'\n') AS lines
    FROM vendor_files),
lines AS (
    SELECT file_id, ticker, string_split(lines[1], ',') AS header,
           generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), ',') AS fields
    FROM files),
cells AS (
    SELECT file_id, line_no, ticker, {date_prefix_sql("fields[1]")} AS date, {_CELLS}
    FROM lines WHERE line_no > 1 AND len(fields) = len(header))
SELECT file_id, line_no::INT AS line_no, ticker, date, {_DECIMALS},
       if(regexp_full_match(volume, '-?[0-9]+(\.0+)?'),
          try_cast(split_part(volume, '.', 1) AS BIGINT), NULL) AS volume
FROM cells WHERE date IS NOT NULL
"""

MERGED_PANEL = f"""
SELECT ticker, date, {", ".join(f"coalesce(d.{c}, s.{c}) AS {c}" for c in VALUE_COLUMNS)},
       CASE WHEN s.ticker IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"coalesce(d.{c}, s.{c}) IS DISTINCT FROM s.{c}" for c in VALUE_COLUMNS)}
            THEN 'updated' ELSE 'unchanged' END AS action
FROM {BARS} s
FULL JOIN (FROM {LATEST_DELIVERIES} WHERE date >= DATE '2015-01-01') d USING (ticker, date)
"""

TICKERS_WITHOUT_DATA = f"""
SELECT ticker, count(*) AS n_entries FROM universe
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM {DELIVERIES} WHERE {_IN_RANGE})
GROUP BY ticker
"""

RULE_VIOLATIONS = f"""
SELECT * FROM (
    SELECT DISTINCT bar_id, unnest([
        if(date IS NULL, 'bad_date', NULL),
        if(ticker IN (SELECT ticker FROM universe), NULL, 'unlisted_ticker'),
        if(close IS NULL, 'missing_close', NULL),
        if({" OR ".join(f"{c} <= 0" for c in PRICE_COLUMNS)}, 'non_positive_price', NULL),
        if(high < low, 'high_below_low', NULL),
        if(open > high OR close > high OR open < low OR close < low, 'outside_range', NULL),
        if(volume < 0, 'negative_volume', NULL)]) AS rule_name, ticker
    FROM {DELIVERIES})
WHERE rule_name IS NOT NULL
"""

DUPLICATE_KEYS = f"""
SELECT ticker, date, count(*) AS n_rows, count(DISTINCT bar_id) AS n_deliveries,
       count(DISTINCT close) AS n_closes,
       first(close ORDER BY fetched_at, bar_id) FILTER (close IS NOT NULL) AS first_close,
       last(close ORDER BY fetched_at, bar_id) FILTER (close IS NOT NULL) AS latest_close,
       n_closes > 1 AS is_revised
FROM {DELIVERIES} WHERE date IS NOT NULL GROUP BY ticker, date HAVING n_rows > 1
"""

DOWNLOADED_PANEL = f"""
SELECT ticker, date, file_id,
       {", ".join(f"last_value({c} IGNORE NULLS) OVER recent AS {c}" for c in VALUE_COLUMNS)}
FROM (FROM ({CSV_BARS}) JOIN (SELECT file_id, fetched_at FROM vendor_files) USING (file_id)
      WHERE {_IN_RANGE} AND ticker IN (SELECT ticker FROM universe)
      QUALIFY row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1)
WINDOW recent AS ({BY_TICKER} ROWS 5 PRECEDING)
"""

_FILLED_VALUES = ", ".join(
    f"last_value({c} IGNORE NULLS) OVER recent AS {c}" for c in VALUE_COLUMNS
)

REQUESTED_BARS = f"""
WITH bars AS (FROM ({CSV_BARS})), loaded AS (FROM bars WHERE {_IN_RANGE})
SELECT file_id, coalesce(line_no, 0) AS line_no, ticker,
       CASE WHEN line_no IS NOT NULL THEN 'loaded'
            WHEN file_id IN (SELECT file_id FROM bars) THEN 'out_of_range'
            ELSE 'no_bars' END AS status,
       date, {VALUE_LIST}
FROM vendor_files LEFT JOIN loaded USING (file_id, ticker) WHERE ticker IN {CORE_TICKERS}
"""

FILLED_VERSIONS = f"""
SELECT bar_id, ticker, date, {_FILLED_VALUES}
FROM (SELECT DISTINCT * FROM {DELIVERIES} WHERE date IS NOT NULL)
WINDOW recent AS ({BY_TICKER}, bar_id ROWS 5 PRECEDING)
"""

MONTHLY_CHANGES = f"""
WITH months AS (
    SELECT *, row_number() OVER (ORDER BY version_month) AS n
    FROM (SELECT DISTINCT date_trunc('month', fetched_at)::DATE AS version_month FROM vendor_bars)),
known AS (
    FROM {DELIVERIES} JOIN months ON fetched_at < version_month + INTERVAL 1 MONTH
    WHERE {_IN_RANGE} AND ticker IN (SELECT ticker FROM universe)
    QUALIFY row_number() OVER (PARTITION BY n, ticker, date
                               ORDER BY fetched_at DESC, bar_id DESC) = 1),
panels AS (
    SELECT n, version_month, ticker, date, {_FILLED_VALUES} FROM known
    WINDOW recent AS (PARTITION BY n, ticker ORDER BY date ROWS 5 PRECEDING)),
compared AS (
    SELECT p.*, q.n IS NULL AS added,
           NOT added AND ({" OR ".join(f"p.{c} IS DISTINCT FROM q.{c}" for c in VALUE_COLUMNS)}) AS revised
    FROM panels p LEFT JOIN panels q ON q.n = p.n - 1 AND q.ticker = p.ticker AND q.date = p.date)
SELECT version_month, ticker, count(*) AS n_rows, count(*) - count(close) AS n_missing_closes,
       max(date) AS last_date, count(*) FILTER (added) AS n_added,
       count(*) FILTER (revised) AS n_revised,
       min(date) FILTER (added OR revised) AS first_changed_date
FROM compared GROUP BY ALL
"""
