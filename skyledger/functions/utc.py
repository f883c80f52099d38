"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_S = 1_000_000

# Unix seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
CALENDAR_RANGE_S = (-62_135_596_800, 253_402_300_799)


def from_unix_seconds(seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp. Return null outside years 1-9999, where overflow could fail the job."""
    return when(seconds.between(*CALENDAR_RANGE_S), timestamp_seconds(seconds))


def clock_or_current_timestamp(clock: datetime | None) -> Column:
    """Return ``clock`` if given, otherwise the processing time, which is constant within a query or micro-batch."""
    if clock is None:
        return current_timestamp()
    if clock.tzinfo is None:
        raise ValueError("The clock needs a time zone.")
    return lit(clock)


def period_number(timestamp: Column | str, period_s: int) -> Column:
    """Return the index of the ``period_s``-second period containing ``timestamp``. Period 0 starts at the epoch."""
    return floor(unix_seconds(timestamp) / period_s)


def period_start(timestamp: Column | str, period_s: int) -> Column:
    """Truncate ``timestamp`` to the start of its ``period_s``-second period."""
    return timestamp_seconds(period_number(timestamp, period_s) * period_s)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY_S).cast("int"))


def part_of_day(timestamp: Column | str, hours: int) -> Column:
    """Return the zero-based bucket of ``timestamp`` when the UTC day is split into buckets of length ``hours``."""
    return pmod(period_number(timestamp, hours * HOUR_S), 24 // hours).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_S
