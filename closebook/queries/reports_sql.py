"""DuckDB reference SQL for the queries in :mod:`closebook.queries.reports`."""

from closebook.queries.common_sql import metrics_sql, rolling_agg_sql

_BY_RUN = "PARTITION BY run_id ORDER BY date"

_CURVES = f"""
WITH curves AS (
    SELECT *, coalesce(equity / nullif(lag(equity) OVER ({_BY_RUN}), 0) - 1, 0) AS net_ret,
           equity / initial_capital AS cumulative_net, max(equity) OVER ({_BY_RUN}) AS top,
           if(top > 0, (equity - top) / top, NULL) AS drawdown
    FROM run_equity JOIN runs USING (run_id)
    WHERE isfinite(equity) AND isfinite(turnover)
      AND isfinite(initial_capital) AND initial_capital > 0)"""

HEADLINE_METRICS = f"""
{_CURVES}
SELECT run_id, strategy,
       {metrics_sql("n_days", "total_return_pct", "volatility_pct", "sharpe", "avg_turnover_pct")}
FROM curves GROUP BY ALL
"""

PERFORMANCE_REPORT = f"""
{_CURVES}
SELECT run_id, strategy, {metrics_sql("cagr_pct", "sortino", "max_drawdown_pct")},
       100 * max(net_ret) AS best_day_pct, 100 * min(net_ret) AS worst_day_pct
FROM curves GROUP BY ALL
"""

DRAWDOWNS = f"""
{_CURVES}
SELECT run_id, date, net_ret, cumulative_net, top / initial_capital AS peak, drawdown FROM curves
"""

MONTHLY_RETURNS = f"""
{_CURVES}
SELECT run_id, date_trunc('month', date)::DATE AS month_start, count(*) AS n_days,
       if(arg_min(base, date) > 0, 100 * (arg_max(equity, date) / arg_min(base, date) - 1), NULL)
           AS return_pct,
       sum(turnover) AS turnover
FROM (SELECT *, coalesce(lag(equity) OVER ({_BY_RUN}), initial_capital) AS base FROM curves)
GROUP BY ALL
"""

DRAWDOWN_PERIODS = f"""
{_CURVES},
marked AS (
    SELECT *, top > 0 AND equity < top AS is_under,
           count(*) FILTER (NOT is_under) OVER ({_BY_RUN}) AS spell,
           lag(date) OVER ({_BY_RUN}) AS earlier, lead(date) OVER ({_BY_RUN}) AS later
    FROM curves)
SELECT run_id, min(earlier) AS peak_date, first(date ORDER BY equity, date) AS trough_date,
       last(later ORDER BY date) AS recovery_date, count(*) AS n_days,
       100 * min(drawdown) AS depth_pct
FROM marked WHERE is_under GROUP BY run_id, spell
"""

ROLLING_RISK = f"""
{_CURVES}
SELECT run_id, date, if(s > 1e-8, 100 * s * sqrt(252), 0) AS volatility_pct,
       if(s > 1e-8, sqrt(252) * m / s, 0) AS sharpe
FROM (SELECT *, {rolling_agg_sql("avg", "net_ret", 63, 0, _BY_RUN)} AS m,
             {rolling_agg_sql("stddev_samp", "net_ret", 63, 0, _BY_RUN)} AS s
      FROM curves)
WHERE m IS NOT NULL
"""

TEARSHEET = f"""
{_CURVES},
worst AS (SELECT run_id, baseline_run_id, 100 * min(drawdown) AS pct FROM curves GROUP BY ALL),
dates AS (
    SELECT run_id, date FROM curves
    UNION SELECT worst.run_id, date FROM worst JOIN curves ON curves.run_id = worst.baseline_run_id)
SELECT w.run_id, w.baseline_run_id, dates.date, a.cumulative_net AS growth, a.drawdown,
       w.pct AS worst_drawdown_pct, b.cumulative_net AS baseline_growth,
       b.drawdown AS baseline_drawdown, base.pct AS baseline_worst_drawdown_pct
FROM dates JOIN worst w ON w.run_id = dates.run_id
JOIN worst base ON base.run_id = w.baseline_run_id
LEFT JOIN curves a ON a.run_id = w.run_id AND a.date = dates.date
LEFT JOIN curves b ON b.run_id = base.run_id AND b.date = dates.date
"""

RELATIVE_PERFORMANCE = f"""
{_CURVES}
SELECT run_id, baseline_run_id, count(r) AS n_returns, 100 * 252 * avg(r - b) AS excess_return_pct,
       100 * sqrt(252) * stddev_samp(r - b) AS tracking_error_pct,
       if(stddev_samp(r - b) > 1e-8, excess_return_pct / tracking_error_pct, NULL)
           AS information_ratio,
       if(stddev_samp(b) > 1e-8, covar_samp(r, b) / var_samp(b), NULL) AS beta
FROM (SELECT own.run_id, own.baseline_run_id, own.equity / lag(own.equity) OVER shared - 1 AS r,
             base.equity / lag(base.equity) OVER shared - 1 AS b
      FROM curves own JOIN curves base ON base.run_id = own.baseline_run_id AND base.date = own.date
      WHERE own.equity > 0 AND base.equity > 0
      WINDOW shared AS (PARTITION BY own.run_id ORDER BY own.date))
GROUP BY run_id, baseline_run_id HAVING n_returns >= 2
"""

BEST_RUNS_BY_QUARTER = f"""
{_CURVES},
quarters AS (
    SELECT run_id, date_trunc('quarter', date)::DATE AS quarter_start,
           {metrics_sql("n_days", "sharpe")}
    FROM curves GROUP BY ALL),
past AS (
    SELECT run_id, quarter_start, {metrics_sql("sharpe")}
    FROM curves JOIN (SELECT DISTINCT quarter_start FROM quarters) ON date < quarter_start
    GROUP BY ALL HAVING count(*) >= 63 AND max(date) >= quarter_start - INTERVAL 3 MONTH)
SELECT quarter_start,
       (row_number() OVER (PARTITION BY quarter_start ORDER BY past.sharpe DESC, run_id))::INT
           AS place,
       run_id, past.sharpe AS past_sharpe, if(n_days >= 2, quarters.sharpe, NULL) AS test_sharpe
FROM past LEFT JOIN quarters USING (run_id, quarter_start) QUALIFY place <= 10
"""

LATEST_RESULTS = """
SELECT strategy, date, run_id, equity, turnover FROM run_equity JOIN (
    FROM runs WHERE finished_at IS NOT NULL AND run_id IN (SELECT run_id FROM run_equity)
    QUALIFY row_number() OVER (PARTITION BY strategy ORDER BY finished_at DESC, run_id DESC) = 1
) USING (run_id)
"""

_BY_SCENARIO = "PARTITION BY run_id, scenario ORDER BY date"
METRICS_BY_COST_SCENARIO = f"""
{_CURVES},
scaled AS (
    SELECT run_id, baseline_run_id, scenario, date, turnover, initial_capital,
           equity * product(if(new > 0 AND old > 0, new / old, 1)) OVER ({_BY_SCENARIO}) AS equity
    FROM (SELECT *, unnest(['as_run', '5bps', '10bps', '20bps']) AS scenario,
                 10000 - unnest([cost_bps, 5, 10, 20]) * turnover AS new,
                 10000 - cost_bps * turnover AS old
          FROM curves WHERE isfinite(cost_bps))),
metrics AS (
    SELECT run_id, scenario, baseline_run_id, {metrics_sql("cagr_pct", "volatility_pct", "sharpe")},
           {metrics_sql("max_drawdown_pct", "avg_turnover_pct")}
    FROM (SELECT *, equity / initial_capital AS cumulative_net,
                 coalesce(equity / nullif(lag(equity) OVER ({_BY_SCENARIO}), 0) - 1, 0) AS net_ret,
                 max(equity) OVER ({_BY_SCENARIO}) AS top,
                 if(top > 0, (equity - top) / top, NULL) AS drawdown
          FROM scaled)
    GROUP BY ALL)
SELECT own.* EXCLUDE (baseline_run_id), base.cagr_pct AS baseline_cagr_pct,
       base.sharpe AS baseline_sharpe, base.max_drawdown_pct AS baseline_max_drawdown_pct
FROM metrics own
LEFT JOIN metrics base ON base.run_id = own.baseline_run_id AND base.scenario = own.scenario
"""
