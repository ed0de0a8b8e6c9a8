"""Date arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, hour, lit, to_date, trunc, unix_date

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def timestamp_ntz_literal(value: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(to_date(timestamp), "week")


def weeks_between(start_monday: Column | str, end_monday: Column | str) -> Column:
    """Return the number of weeks between two Mondays."""
    return (datediff(end_monday, start_monday) / 7).cast("bigint")


def epoch_hours(timestamp: Column | str) -> Column:
    """Return whole hours since the Unix epoch."""
    return unix_date(to_date(timestamp)).cast("bigint") * 24 + hour(timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two timestamps, as a decimal."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact number of seconds since the Unix epoch, as a decimal."""
    return seconds_between(timestamp_ntz_literal("1970-01-01"), timestamp)


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return (epoch_seconds(timestamp) * MICROS_PER_SECOND).cast("bigint")


def in_year(timestamp_col: str, year: int) -> Column:
    """Build a calendar-year range predicate, which unlike ``year(col)`` supports pushdown."""
    start = timestamp_ntz_literal(date(year, 1, 1))
    end = timestamp_ntz_literal(date(year + 1, 1, 1))
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)
