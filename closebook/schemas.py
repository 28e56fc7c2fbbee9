"""Input table schemas and the column groups shared across operators."""

BAR_KEY = ("ticker", "date")
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = (*BAR_KEY, *VALUE_COLUMNS)
# Identifies a bar's source file. It is part of the bar, so it is not lagged.
ORIGIN_COLUMN = "file_id"
FEATURE_COLUMNS = (
    "return_1d",
    "return_5d",
    "return_20d",
    "volatility_20d",
    "sma_ratio_20_200",
)

# Maps each value column to its vendor field name.
VENDOR_FIELDS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

_VALUE_COLUMNS_DDL = "open double, high double, low double, close double, adj_close double, volume bigint"

SCHEMAS = {
    "vendor_bars": (
        f"bar_id bigint, ticker string, bar_time string, {_VALUE_COLUMNS_DDL}, fetched_at timestamp_ntz"
    ),
    "vendor_files": "file_id bigint, ticker string, fetched_at timestamp_ntz, body string",
    "universe": "ticker string, asset_class string, note string",
    "daily_bars": f"ticker string, date date, {_VALUE_COLUMNS_DDL}",
    "portfolios": "portfolio_id bigint, title string, cost_bps double, initial_capital double",
    "target_weights": "portfolio_id bigint, date date, ticker string, target_weight double",
    "signal_scores": (
        "signal_name string, ticker string, date date, score double, published_at timestamp_ntz"
    ),
    "runs": (
        "run_id bigint, strategy string, cost_bps double, initial_capital double, "
        "baseline_run_id bigint, finished_at timestamp_ntz, note string"
    ),
    "run_equity": "run_id bigint, date date, equity double, turnover double",
    "macro_releases": (
        "series_name string, period_start date, released_at timestamp_ntz, reading double"
    ),
}
