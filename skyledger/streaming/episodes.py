"""Sessionisation helpers for episodes: time intervals, such as rain or frost events, that span micro-batches.

Episodes are never final, since late data can still change them. They are partitioned by end date, and each
micro-batch recomputes those ending on or after its earliest date. This covers a day or two when all topic partitions
are caught up, and extends as far back as needed when one lags.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from skyledger.functions.utc import period_number, seconds_between, utc_date
from skyledger.sources.stream_tables import UNDATED


def earliest_date(df: DataFrame, time_col: Column | str) -> date:
    """Return the earliest UTC date of ``time_col``, or ``UNDATED`` (which sorts last) if there are no rows."""
    return df.agg(F.min(utc_date(time_col))).first()[0] or UNDATED


def pre_aggregate_intervals(
    events: DataFrame, max_gap_s: int, aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate ``city, since, until`` rows to one per city and time bucket of ``max_gap_s`` seconds.

    This is safe because no gap within a bucket can exceed ``max_gap_s``.
    """
    return _aggregate_intervals(events, period_number("since", max_gap_s), aggs)


def merge_intervals(
    intervals: DataFrame, max_gap_s: int, aggs: Sequence[Column] = ()
) -> DataFrame:
    """Merge each city's intervals that overlap or are at most ``max_gap_s`` apart."""
    window = Window.partitionBy("city").orderBy("since")
    prev_max_end = F.max("until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = intervals.withColumn(
        "after_gap", seconds_between(prev_max_end, "since") > max_gap_s
    )
    return _aggregate_intervals(with_gap_flag, count_if("after_gap").over(window), aggs)


def _aggregate_intervals(
    intervals: DataFrame, group_id: Column, aggs: Sequence[Column]
) -> DataFrame:
    groups = intervals.withColumn("number", group_id).groupBy("city", "number")
    return groups.agg(
        F.min("since").alias("since"), F.max("until").alias("until"), *aggs
    ).drop("number")
