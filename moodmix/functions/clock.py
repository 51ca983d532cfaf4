"""``timestamp_ntz`` arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` all convert to the session time zone first,
which shifts wall-clock times around DST transitions. These functions avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, sequence, when

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def date_of(ts_col: str) -> Column:
    """Extract the date from a timestamp column."""
    return expr(f"date({ts_col})")


def start_of_hour(ts_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    midnight = f"cast(date({ts_col}) AS timestamp_ntz)"
    return expr(f"{midnight} + make_dt_interval(0, hour({ts_col}))")


def time_bucket_index(ts_col: str, width: timedelta) -> Column:
    """Return the timestamp's index among fixed-width buckets starting at ``datetime.min``."""
    return call_function(
        "div",
        col(ts_col) - timestamp_ntz_literal(datetime.min),
        interval_literal(width),
    )


def dates_around(ts_col: str, lookback: timedelta, lookahead: timedelta) -> Column:
    """Return an array of dates from ``ts_col - lookback`` through ``ts_col + lookahead``."""
    timestamp = col(ts_col)
    start = timestamp - interval_literal(lookback)
    end = timestamp + interval_literal(lookahead)
    return sequence(start.cast("date"), end.cast("date"))


def parse_date(text_col: str) -> Column:
    """Parse a date formatted exactly like ``2024-10-21``, or return null."""
    column = col(text_col)
    return when(column.rlike(rf"\A{_DATE_PATTERN}\z"), column.try_cast("date"))


def parse_minute(text_col: str) -> Column:
    """Parse a timestamp formatted exactly like ``2024-10-21T05:00``, or return null."""
    column = col(text_col)
    matches_format = column.rlike(rf"\A{_DATE_PATTERN}T\d{{2}}:\d{{2}}\z")
    return when(matches_format, column.try_cast("timestamp_ntz"))
