"""Rolling window statistics over time series.

Lookbacks count rows, not days, and a statistic is null if any of its inputs is missing. With
``delay=1`` the window ends on the previous row, so the result is known before the current close.

Spark re-aggregates a sliding frame for every row. A long lookback is therefore assembled from
lagged blocks of ``BLOCK_ROWS`` rows, which takes 30 steps instead of 200 for the longest one.
Unlike differencing cumulative sums, this stops a bad tick from affecting later windows.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import expr, try_divide

BLOCK_ROWS = 20
_BY_TICKER = ("ticker",)


def history(*by: str) -> WindowSpec:
    """Return a window partitioned by the ``by`` columns and ordered by date.

    With one row per date, partition size is bounded by the number of dates. Omit ``by`` only for
    a DataFrame that is already aggregated to one row per date.
    """
    return Window.partitionBy(*by).orderBy("date")


def so_far(*by: str) -> WindowSpec:
    """Return an expanding window up to and including the current row."""
    return history(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def log_return(price: str, rows: int = 1, delay: int = 0) -> Column:
    """Compute a ticker's log return over ``rows`` rows, or null unless both prices are positive.

    A negative ``delay`` looks ahead, e.g. to compute labels.
    """
    return expr(_log_return(price, rows, delay))


def moving_average(
    value: str, rows: int, delay: int = 0, by: Sequence[str] = _BY_TICKER
) -> Column:
    """Return the mean of a column or SQL expression over ``rows`` rows."""
    return expr(_mean(value, rows, delay, by))


def rolling_stddev(
    value: str, rows: int, delay: int = 0, by: Sequence[str] = _BY_TICKER
) -> Column:
    """Return the sample standard deviation of a column or SQL expression over ``rows`` rows."""
    return expr(_stddev(value, rows, delay, by))


def volatility(price: str, rows: int, delay: int = 0) -> Column:
    """Return the sample standard deviation of a ticker's last ``rows`` one-period log returns."""
    return rolling_stddev(_log_return(price, 1, 0), rows, delay)


def moving_average_ratio(price: str, short: int, long: int, delay: int = 0) -> Column:
    """Return the ratio of a ticker's short to long moving average (above 1 in an uptrend)."""
    return try_divide(
        moving_average(price, short, delay), moving_average(price, long, delay)
    )


def all_positive(price: str, rows: int, delay: int = 0) -> Column:
    """Return whether a ticker's last ``rows`` prices are all present and positive (never null)."""
    count = (
        f"count_if({price} > 0) {_over_clause(_BY_TICKER, 'ROWS UNBOUNDED PRECEDING')}"
    )
    end, start = (
        f"coalesce({_lag(count, n, _BY_TICKER)}, 0)" for n in (delay, delay + rows)
    )
    return expr(f"{end} - {start} = {rows}")


def _over_clause(by: Sequence[str], frame: str = "") -> str:
    partition = f"PARTITION BY {', '.join(by)}" if by else ""
    return f"OVER ({partition} ORDER BY date {frame})"


def _lag(value: str, rows: int, by: Sequence[str]) -> str:
    return f"lag({value}, {rows}) {_over_clause(by)}"


def _full_window_aggregate(
    agg_func: str, value: str, rows: int, by: Sequence[str], delay: int = 0
) -> str:
    over = _over_clause(
        by, f"ROWS BETWEEN {delay + rows - 1} PRECEDING AND {delay} PRECEDING"
    )
    # Replace nulls with NaN so they propagate, which is cheaper than counting values per frame.
    result = f"nanvl({agg_func}(coalesce(double({value}), double('NaN'))) {over}, NULL)"
    return f"if(row_number() {_over_clause(by)} >= {delay + rows}, {result}, NULL)"


def _lookback_blocks(rows: int, delay: int) -> Iterator[tuple[int, int]]:
    """Yield the size of each block in a lookback and the lag of its last row."""
    if rows < 1:
        raise ValueError(f"A lookback needs at least one row, not {rows}.")
    for start in range(0, rows, BLOCK_ROWS):
        yield min(BLOCK_ROWS, rows - start), delay + start


def _log_return(price: str, rows: int, delay: int) -> str:
    positive_price = f"if({price} > 0, {price}, NULL)"
    end, start = (_lag(positive_price, n, _BY_TICKER) for n in (delay, delay + rows))
    return f"ln({end} / {start})"


def _mean(value: str, rows: int, delay: int, by: Sequence[str]) -> str:
    sums = (
        _lag(_full_window_aggregate("sum", value, n, by), lag, by)
        for n, lag in _lookback_blocks(rows, delay)
    )
    return f"({' + '.join(sums)}) / {rows}"


def _stddev(value: str, rows: int, delay: int, by: Sequence[str]) -> str:
    blocks = list(_lookback_blocks(rows, delay))
    if len(blocks) == 1:
        return _full_window_aggregate("stddev_samp", value, rows, by, delay)

    def aggregate_block(agg_func: str, size: int, lag: int) -> str:
        return _lag(_full_window_aggregate(agg_func, value, size, by), lag, by)

    # Add the within-block and between-block sums of squares. For numerical stability, center the
    # block means on the latest one so a large common offset cancels before squaring.
    latest_mean = aggregate_block("avg", *blocks[0])
    deltas = [
        (n, f"({aggregate_block('avg', n, lag)} - {latest_mean})")
        for n, lag in blocks[1:]
    ]
    within_ss = " + ".join(
        f"{n} * {aggregate_block('var_pop', n, lag)}" for n, lag in blocks
    )
    delta_ss = " + ".join(f"{n} * pow({delta}, 2)" for n, delta in deltas)
    delta_sum = " + ".join(f"{n} * {delta}" for n, delta in deltas)
    return (
        f"sqrt(({within_ss} + {delta_ss} - pow({delta_sum}, 2) / {rows}) / {rows - 1})"
    )
