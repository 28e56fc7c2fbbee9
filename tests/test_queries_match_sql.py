"""Test that every query with a SQL equivalent matches the DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closebook.queries import (
    backtests,
    backtests_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    ingestion,
    ingestion_sql,
    panel,
    panel_sql,
    portfolios_sql,
    reports,
    reports_sql,
    signals,
    signals_sql,
    streams,
    streams_sql,
    weights,
    weights_sql,
)
from tests.support.compare import assert_same_rows, run_sql

QUERY_SQL_PAIRS = [
    (ingestion.scan_universe, ingestion_sql.LANDED_BARS),
    (ingestion.ingest_universe, ingestion_sql.CLEAN_PANEL),
    (ingestion.ingest_vendor_files, ingestion_sql.CSV_BARS),
    (ingestion.ingest_downloads_to_panel, ingestion_sql.DOWNLOADED_PANEL),
    (ingestion.load_requested_downloads, ingestion_sql.REQUESTED_BARS),
    (ingestion.stack_ticker_frames, ingestion_sql.FILLED_VERSIONS),
    (ingestion.publish_panel_versions, ingestion_sql.MONTHLY_CHANGES),
    (ingestion.upsert_daily_bars, ingestion_sql.MERGED_PANEL),
    (ingestion.missing_tickers, ingestion_sql.TICKERS_WITHOUT_DATA),
    (ingestion.fill_audit, ingestion_sql.FILL_COUNTS),
    (ingestion.validate_vendor_bars, ingestion_sql.RULE_VIOLATIONS),
    (ingestion.conflicting_bar_keys, ingestion_sql.DUPLICATE_KEYS),
    (panel.dataset_summary, panel_sql.SUMMARY),
    (panel.missing_value_counts, panel_sql.MISSING_CELLS),
    (panel.ffill_bounded, panel_sql.FILLED_PANEL),
    (panel.align_calendar_prices, panel_sql.ALIGNED_PRICES),
    (panel.rebase_prices, panel_sql.REBASED_PRICES),
    (panel.pivot_close_matrix, panel_sql.CLOSE_MATRIX),
    (panel.universe_matrices, panel_sql.MATRIX_BLOCKS),
    (panel.extract_study_panel, panel_sql.STUDY_BARS),
    (panel.sort_panel, panel_sql.NUMBERED_PANEL),
    (panel.coverage_snapshot, panel_sql.COVERAGE),
    (panel.drop_short_histories, panel_sql.RESEARCH_PANEL),
    (panel.long_gap_report, panel_sql.LONG_GAPS),
    (panel.stale_price_runs, panel_sql.STALE_RUNS),
    (panel.return_outliers, panel_sql.OUTLIERS),
    (panel.price_adjustment_events, panel_sql.ADJUSTMENT_EVENTS),
    (features.build_features, features_sql.FEATURE_TABLE),
    (features.explore_ticker_features, features_sql.BENCHMARK_FEATURES),
    (features.refresh_features, features_sql.REFRESHED_FEATURES),
    (features.preview_first_rows, features_sql.FIRST_ROWS),
    (features.log_returns, features_sql.LOG_RETURNS),
    (features.rolling_volatility, features_sql.VOLATILITIES),
    (features.sma_ratio, features_sql.TREND_RATIOS),
    (features.indicator_grid, features_sql.INDICATORS),
    (features.volume_features, features_sql.VOLUME_FEATURES),
    (features.cross_sectional_features, features_sql.STANDARDIZED_RETURNS),
    (features.lag_extra_features, features_sql.DELAYED_SCORES),
    (features.macro_asof_features, features_sql.KNOWN_MACRO_READINGS),
    (features.forward_return_labels, features_sql.FORWARD_LABELS),
    (features.feature_drift_report, features_sql.QUARTERLY_DRIFT),
    (features.feature_leakage_audit, features_sql.LEAKAGE_REPORT),
    (signals.baseline_target_weights, signals_sql.BASELINE_WEIGHTS),
    (signals.momentum_12_1, signals_sql.MOMENTUM_WEIGHTS),
    (signals.trend_ensemble_weights, signals_sql.ENSEMBLE_WEIGHTS),
    (signals.inverse_volatility_weights, signals_sql.INVERSE_VOLATILITY_WEIGHTS),
    (signals.volatility_targeted_weights, signals_sql.VOLATILITY_TARGETED_WEIGHTS),
    (signals.scores_to_weights, signals_sql.SCORE_WEIGHTS),
    (signals.score_timing_audit, signals_sql.SCORE_TIMING),
    (signals.signal_rank_correlation, signals_sql.RANK_CORRELATIONS),
    (signals.signal_quintile_returns, signals_sql.QUINTILE_RETURNS),
    (weights.align_weights, weights_sql.PRICED_GRID),
    (weights.constrain_weights, weights_sql.CONSTRAINED_WEIGHTS),
    (weights.redistribute_capped_weights, weights_sql.REDISTRIBUTED_WEIGHTS),
    (weights.smooth_weights, weights_sql.SMOOTHED_WEIGHTS),
    (weights.turnover_capped_weights, weights_sql.TURNOVER_CAPPED_WEIGHTS),
    (weights.exposure_summary, weights_sql.EXPOSURES),
    (weights.asset_class_exposure, weights_sql.CLASS_EXPOSURES),
    (weights.holdings_covariance, weights_sql.COVARIANCES),
    (weights.value_at_risk_calibration, weights_sql.BREACH_TESTS),
    (weights.portfolio_value_at_risk, weights_sql.TAIL_LOSSES),
    (backtests.backtest_trend, backtests_sql.TREND_RESULTS),
    (backtests.backtest_equal_weight, backtests_sql.EQUAL_WEIGHT_RESULTS),
    (backtests.research_run_end_to_end, backtests_sql.RESEARCH_SUMMARY),
    (backtests.export_research_datasets, backtests_sql.EXPORT_MANIFEST),
    (backtests.strategy_scorecard, backtests_sql.METRICS_BY_STRATEGY),
    (backtests.backtest_buy_and_hold, backtests_sql.BUY_AND_HOLD_RESULTS),
    (backtests.backtest_volatility_targeted, backtests_sql.VOLATILITY_TARGETED_RESULTS),
    (backtests.backtest_adjusted_prices, backtests_sql.METRICS_BY_PRICE_BASIS),
    (backtests.backtest_rebalance_schedules, backtests_sql.RESULTS_BY_SCHEDULE),
    (backtests.cost_sensitivity, backtests_sql.METRICS_BY_COST),
    (backtests.trend_window_sensitivity, backtests_sql.METRICS_BY_WINDOW),
    (backtests.ensemble_ablation, backtests_sql.METRICS_BY_ENSEMBLE),
    (reports.run_metrics, reports_sql.HEADLINE_METRICS),
    (reports.performance_report, reports_sql.PERFORMANCE_REPORT),
    (reports.standard_run_report, reports_sql.METRICS_BY_COST_SCENARIO),
    (reports.run_drawdowns, reports_sql.DRAWDOWNS),
    (reports.monthly_returns, reports_sql.MONTHLY_RETURNS),
    (reports.drawdown_episodes, reports_sql.DRAWDOWN_PERIODS),
    (reports.rolling_run_risk, reports_sql.ROLLING_RISK),
    (reports.compare_strategies, reports_sql.TEARSHEET),
    (reports.baseline_comparison, reports_sql.RELATIVE_PERFORMANCE),
    (reports.walk_forward_run_selection, reports_sql.BEST_RUNS_BY_QUARTER),
    (reports.publish_latest_results, reports_sql.LATEST_RESULTS),
    (forecasts.walk_forward_folds, forecasts_sql.FOLD_SIZES),
    (streams.stream_latest_bars, streams_sql.LATEST_BARS),
    (streams.stream_features, streams_sql.STANDARD_FEATURES),
    (streams.stream_next_session_weights, streams_sql.NEXT_SESSION_WEIGHTS),
    (streams.stream_feed_health, streams_sql.HOURLY_FEED_COUNTS),
    (streams.stream_run_monitor, streams_sql.RUN_STATUS),
    (streams.stream_portfolio_books, portfolios_sql.CLOSING_BOOKS),
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected query.

    Queries run concurrently because no single query saturates the cores.
    """
    tests = [item for item in request.session.items if item.module is request.module]

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(5) as pool:
        selected_queries = dict.fromkeys(
            test.callspec.params["query"] for test in tests
        )
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(results, data_dir, query, statement):
    assert_same_rows(results[query].result(), run_sql(data_dir, statement))
