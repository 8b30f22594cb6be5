"""Date parsing and calendar arithmetic.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. No expression here converts to a
timezone-aware timestamp, so results are independent of the session time zone and daylight saving.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    get,
    left,
    length,
    lit,
    month,
    pmod,
    regexp_replace,
    right,
    trim,
    weekday,
    when,
    year,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = "January February March April May June July August September October November December".split()

_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?"


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hours(num_hours: int) -> Column:
    """Create an interval of ``num_hours`` hours."""
    return expr(f"INTERVAL {num_hours:d} HOURS")


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``MM/DD/YYYY`` or an ISO date with optional time, fractional seconds and offset into UTC.

    Leading and trailing spaces are ignored. Other formats and invalid dates return null. The regex
    checks are needed because a plain cast would also accept strings such as ``2025`` or ``2025-1-2``.
    """
    text = trim(text)
    local_timestamp = left(text, length(text) - 6).try_cast("timestamp_ntz")
    utc_timestamp = local_timestamp - right(text, lit(6)).try_cast(
        "interval hour to minute"
    )
    iso_date = regexp_replace(text, "(..)/(..)/(....)", "$3-$1-$2")
    return (
        when(
            text.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?\z"),
            text.try_cast("timestamp_ntz"),
        )
        .when(
            text.rlike(
                rf"\A{_DATE_PATTERN}{_TIME_PATTERN}[+-]{_HOUR_MINUTE_PATTERN}\z"
            ),
            when(year(utc_timestamp).between(1, 9999), utc_timestamp),
        )
        .when(
            text.rlike(rf"\A\d\d/\d\d/{_YEAR_PATTERN}\z"),
            iso_date.try_cast("timestamp_ntz"),
        )
    )


def is_unreadable(text: Column | str) -> Column:
    """Return whether a date is present but unparseable. Null and empty strings count as missing, not invalid."""
    return coalesce(length(text) > 0, lit(False)) & parse_timestamp(text).isNull()


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_days_between(start: Column, end: Column) -> Column:
    """Count elapsed 24-hour periods, rounded down (``datediff`` counts date boundaries instead)."""
    micros = micros_between(start, end)
    floored_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return call_function("div", floored_micros, lit(MICROS_PER_DAY)).cast("int")


def day_name(timestamp: Column) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(DAY_NAMES), weekday(timestamp))


def month_name(timestamp: Column) -> Column:
    """Return the full English name of the month."""
    return get(lit(MONTH_NAMES), month(timestamp) - 1)


def is_weekend(timestamp: Column) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5
