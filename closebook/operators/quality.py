"""Panel profiling and data quality checks for missing data, stale prices and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    expr,
    inline,
    isnan,
    isnull,
    lag,
    lead,
    lit,
    ln,
    percentile_approx,
    struct,
    trunc,
)

from closebook.functions import rolling
from closebook.functions.names import named
from closebook.operators.joins import broadcast_date_table
from closebook.operators.panel import (
    MAX_FILL_ROWS,
    get_closing_prices,
    fill_short_gaps,
    build_trading_calendar,
)
from closebook.schemas import BAR_KEY, VALUE_COLUMNS

MIN_CLOSES = 200
MIN_COVERAGE = 0.9
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def summarize_panel(bars: DataFrame) -> DataFrame:
    """Return a one-row summary of the panel's assets, date range and row counts.

    The ``tickers`` array grows with the universe; drop that column to skip computing it.
    """
    ticker_stats = bars.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_rows"),
        count_distinct("date").alias("n_bars"),
    )
    return ticker_stats.selectExpr(
        "count(*) AS n_assets",
        "sort_array(collect_list(ticker)) AS tickers",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_bars), 0) AS n_bars",
    )


def profile_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return each key's row count, date range and ``n_missing`` map of null counts by column."""
    null_count_entries = (
        part for c in df.columns for part in (lit(c), count_if(isnull(named(c))))
    )
    return df.groupBy(key).agg(
        count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        create_map(*null_count_entries).alias("n_missing"),
    )


def count_missing(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    counts = (
        count_if(
            isnull(name) | isnan(name)
            if data_type in ("double", "float")
            else isnull(name)
        ).alias(name)
        for name, data_type in df.dtypes
    )
    return df.agg(*counts).unpivot([], df.columns, "column_name", "n_missing")


def count_fills(panel: DataFrame) -> DataFrame:
    """Count the original, forward-filled and still missing values per ticker and value column."""
    with_originals = panel.withColumn("given", struct(*VALUE_COLUMNS))
    counts = (f"""struct('{name}' AS column_name, count(given.{name}) AS n_delivered,
                   count({name}) - count(given.{name}) AS n_filled,
                   count(*) - count({name}) AS n_missing)""" for name in VALUE_COLUMNS)
    return (
        fill_short_gaps(with_originals)
        .groupBy("ticker")
        .agg(array(*map(expr, counts)).alias("counts"))
        .select("ticker", inline("counts"))
    )


def coverage(bars: DataFrame, min_closes: int = MIN_CLOSES) -> DataFrame:
    """Return each ticker's date range and the fraction of its trading days that have a close."""
    return (
        get_closing_prices(bars)
        .join(broadcast_date_table(build_trading_calendar(bars)), "date")
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_bars"),
            count("close").alias("n_closes"),
            expr("bigint(max(day_no) - min(day_no) + 1) AS n_calendar_days"),
        )
        .withColumn("coverage", expr("n_closes / n_calendar_days"))
        .withColumn("is_short", col("n_closes") < min_closes)
    )


def find_ineligible_tickers(
    bars: DataFrame, min_closes: int = MIN_CLOSES, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Return tickers with insufficient history or coverage for research, with the reason."""
    return (
        coverage(bars, min_closes)
        .where(col("is_short") | (col("coverage") < min_coverage))
        .selectExpr(
            "ticker",
            "if(is_short, 'short_history', 'low_coverage') AS reason",
            "n_closes",
            "coverage",
        )
    )


def find_long_gaps(bars: DataFrame, max_days: int = MAX_FILL_ROWS) -> DataFrame:
    """Find gaps of more than ``max_days`` trading days without a close in a ticker's date range.

    Gap lengths are computed from day numbers, without generating the missing rows.
    """
    calendar = broadcast_date_table(build_trading_calendar(bars))
    day_before_next_row = lead("day_no").over(rolling.history("ticker")) - 1
    closes = get_closing_prices(bars).join(calendar, "date")
    # Gaps and islands: each non-null close starts a new segment.
    segments = closes.withColumns(
        {
            "stretch": count("close").over(rolling.so_far("ticker")),
            "through": coalesce(day_before_next_row, "day_no"),
        }
    )
    gaps = (
        segments.groupBy("ticker", "stretch")
        .agg(
            expr("min(if(close IS NULL, day_no, day_no + 1)) AS start_no"),
            expr("max(through) AS end_no"),
            expr("count_if(close IS NULL) AS n_blank"),
        )
        .withColumn("n_days", expr("bigint(end_no - start_no + 1)"))
        .where(col("n_days") > max_days)
    )
    return (
        gaps.join(calendar.toDF("start_no", "gap_start"), "start_no")
        .join(calendar.toDF("end_no", "gap_end"), "end_no")
        .selectExpr(
            "ticker", "gap_start", "gap_end", "n_days", "n_days - n_blank AS n_absent"
        )
    )


def find_stale_runs(panel: DataFrame, min_rows: int = MAX_FILL_ROWS + 1) -> DataFrame:
    """Find runs of at least ``min_rows`` consecutive rows with an identical close."""
    close_changed = ~col("close").eqNullSafe(
        lag("close").over(rolling.history("ticker"))
    )
    return (
        panel.withColumn("run", count_if(close_changed).over(rolling.so_far("ticker")))
        .where("close IS NOT NULL")
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_rows"),
            F.min("close").alias("close"),
        )
        .where(col("n_rows") >= min_rows)
        .drop("run")
    )


def find_outliers(panel: DataFrame, window: int = 20, max_z: float = 5.0) -> DataFrame:
    """Find non-positive closes and z-score outliers relative to the previous ``window`` returns."""
    rolling_stats = {
        "mean": rolling.moving_average("log_return", window, delay=1),
        "spread": rolling.rolling_stddev("log_return", window, delay=1),
    }
    return (
        panel.withColumn("log_return", rolling.log_return("close"))
        .withColumns(rolling_stats)
        .withColumn(
            "z_score", expr("if(spread > 1e-6, (log_return - mean) / spread, NULL)")
        )
        .where(expr("close <= 0") | (F.abs("z_score") > max_z))
        .withColumn("reason", expr("if(close <= 0, 'non_positive', 'jump')"))
        .select(*BAR_KEY, "reason", "close", "log_return", "z_score")
    )


def find_adjustment_events(panel: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Find days when ``close`` and ``adj_close`` log returns differ by more than ``threshold``.

    ``factor`` is the implied split ratio, e.g. 2 for a two-for-one split. Rows missing either
    price are skipped, and ``previous_date`` is the date used for the comparison.
    """
    previous = lag(struct("date", "close", "adj_close")).over(rolling.history("ticker"))
    with_previous = panel.where("close > 0 AND adj_close > 0").withColumn(
        "previous", previous
    )
    return with_previous.selectExpr(
        *BAR_KEY,
        "previous.date AS previous_date",
        "close / previous.close - 1 AS quoted_return",
        "adj_close / previous.adj_close - 1 AS adjusted_return",
        "(adj_close / close) / (previous.adj_close / previous.close) AS factor",
    ).where(F.abs(ln("factor")) > threshold)


def compute_return_quantiles(panel: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Compute approximate quantiles of all daily log returns in each month.

    The relative rank error is at most ``1 / accuracy``. The monthly aggregation shuffles only
    quantile sketches, so it scales to any number of rows per month.
    """
    probabilities = list(RETURN_QUANTILES.values())
    return (
        panel.withColumn("log_return", rolling.log_return("close"))
        .where("log_return IS NOT NULL")
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_returns"),
            percentile_approx("log_return", probabilities, accuracy).alias("estimates"),
        )
        .selectExpr(
            "month_start",
            "n_returns",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(RETURN_QUANTILES)
            ),
        )
    )
