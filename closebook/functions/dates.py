"""Parse trading dates from vendor timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

_DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_trading_date(timestamp_col: Column | str) -> Column:
    """Parse a string's leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid.

    Any time or offset is ignored: a bar is dated in its market's local time, and converting to
    UTC could change that date.
    """
    return regexp_extract(timestamp_col, _DATE_PREFIX_PATTERN, 0).try_cast("date")
