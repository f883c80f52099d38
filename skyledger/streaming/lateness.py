"""Allowed lateness for observations."""

from pyspark.sql import Column

from skyledger.functions.utc import DAY_S, seconds_between

MAX_DELAY_S = DAY_S


def is_timely(arrival_col: str) -> Column:
    """Return whether ``event_time`` is at most a day before ``arrival_col`` and not after it."""
    return seconds_between("event_time", arrival_col).between(0, MAX_DELAY_S)
