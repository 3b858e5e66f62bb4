"""Date and ``timestamp_ntz`` helpers, independent of the session time zone and DST transitions."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import extract_full_match

# Matches the years 1678 to 2261; anything else is treated as a placeholder, such as 0000 or 9999.
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
TIMESTAMP_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]{_TIME_PATTERN})?"

_EPOCH = datetime(1970, 1, 1)

_MONTH_NAMES = "January February March April May June July August September October November December"
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


def to_timestamp(text: Column | str) -> Column:
    """Parse an ISO date with an optional time. Return null for other formats or invalid dates."""
    return extract_full_match(text, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def timestamp_ntz_literal(value: date | datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would apply the system time zone to a datetime."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours for timestamp arithmetic."""
    return F.expr(f"INTERVAL {hours:d} HOURS")


def day_of(time: str) -> Column:
    return F.col(time).cast("date")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def hour_of(time: str) -> Column:
    """Truncate a timestamp to the hour; ``date_trunc`` would use the session time zone."""
    return day_of(time).cast("timestamp_ntz") + hours_interval(1) * F.hour(time)


def month_name(date_col: Column) -> Column:
    """Return the full English month name; ``date_format`` would use the session time zone."""
    return F.split_part(F.lit(_MONTH_NAMES), F.lit(" "), F.month(date_col))


def day_name(date_col: Column) -> Column:
    return F.split_part(F.lit(_DAY_NAMES), F.lit(" "), F.weekday(date_col) + 1)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact fractional seconds from ``start`` to ``end``, assuming 24-hour days."""
    return (end - start).cast("decimal(18,6)")


def to_event_time(time: str) -> Column:
    """Convert a ``timestamp_ntz``, read as UTC, to the timestamp that Spark's time windows need."""
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_literal(_EPOCH), F.col(time))
    )


def from_event_time(event_time: Column) -> Column:
    """Convert an event time back to ``timestamp_ntz``; the inverse of ``to_event_time``."""
    return timestamp_ntz_literal(_EPOCH) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(event_time)
