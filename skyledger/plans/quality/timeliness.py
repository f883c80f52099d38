"""Timeliness checks: ingestion delays, out-of-order arrivals and reporting gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, median, unix_micros, when

from skyledger.functions.utc import DAY_S, HOUR_S, period_number, seconds_between
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranks import (
    percentile_position,
    value_bucket,
    with_running_sums,
)
from skyledger.operators.readings import ingestion_date
from skyledger.operators.series import get_reading_intervals
from skyledger.sources.tables import HISTORY
from skyledger.workspace import truncate_lineage


def measure_delays(history: DataFrame) -> DataFrame:
    """Return delay statistics per ingestion date, and count rows that arrived after a newer row for the same city.

    An event time after the ingestion time indicates clock skew. Such rows are counted as ``future_rows`` and excluded
    from the delay and ordering metrics. ``p50_s`` and ``p99_s`` are exact.
    """
    arrivals = history.groupBy("ingestion_time", "event_time", "city").count()
    delays = (
        _with_out_of_order_flag(arrivals)
        .groupBy(
            ingestion_date(),
            seconds_between("event_time", "ingestion_time").alias("delay_s"),
        )
        .agg(
            F.sum("count").alias("rows"),
            expr("sum(if(overtaken, count, 0)) AS overtaken"),
        )
        .selectExpr("*", "if(delay_s < 0, 0, rows) AS arrived")
    )
    ranked = with_running_sums(
        truncate_lineage(delays),
        ["ingestion_date"],
        "delay_s",
        value_bucket("delay_s"),
        ["arrived"],
    )
    rank_conditions = {
        percent: f"arrived > 0 AND arrived_so_far >= {percentile_position(percent)}"
        for percent in (50, 99)
    }
    percentiles = [
        expr(f"min(if({rank_conditions[percent]}, delay_s, NULL)) AS p{percent}_s")
        for percent in rank_conditions
    ]
    by_date = ranked.withColumnRenamed("arrived_total", "n").groupBy("ingestion_date")
    return by_date.agg(
        F.sum("rows").alias("row_count"),
        expr("sum(rows - arrived) AS future_rows"),
        expr(f"sum(if(delay_s > {HOUR_S}, rows, 0)) AS over_hour"),
        expr(f"sum(if(delay_s > {DAY_S}, rows, 0)) AS over_day"),
        F.sum("overtaken").alias("out_of_order"),
        *percentiles,
    )


def find_gaps(
    history: DataFrame, min_gap_s: int = HOUR_S, median_factor: float = 2.5
) -> DataFrame:
    """Return intervals between a city's readings that exceed ``min_gap_s`` and ``median_factor`` times their median."""
    event_times = history.select("city", "event_time").distinct()
    intervals = truncate_lineage(
        get_reading_intervals(event_times).selectExpr(
            "city", "end_s", "end_s - start_s AS gap_s"
        )
    )
    # The median keeps one counter per distinct interval length. These are whole seconds that sum to at most
    # the series' time span, so even a century of data has fewer than 80,000 of them.
    median_intervals = intervals.groupBy("city").agg(
        median("gap_s").alias("usual_step_s")
    )
    return (
        join_lookup(
            intervals.filter(col("gap_s") > min_gap_s), median_intervals, ["city"]
        )
        .filter(col("gap_s") > col("usual_step_s") * median_factor)
        .selectExpr(
            "city",
            "timestamp_seconds(end_s - gap_s) AS gap_start",
            "timestamp_seconds(end_s) AS gap_end",
            "gap_s",
            "usual_step_s",
        )
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late and out-of-order arrivals, to help choose streaming watermarks."""
    return measure_delays(HISTORY.read(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each city's time series, relative to its median reporting interval."""
    return find_gaps(HISTORY.read(spark, data_dir))


def _with_out_of_order_flag(arrivals: DataFrame) -> DataFrame:
    """Flag rows ingested strictly after a row for the same city with a strictly later event time.

    The running maximum event time is computed within each ingestion hour, and across hours on hourly aggregates.
    """
    valid_event_time = when(
        col("event_time") <= col("ingestion_time"), col("event_time")
    )
    bucketed = truncate_lineage(arrivals).withColumns(
        {"hour": period_number("ingestion_time", HOUR_S), "observed": valid_event_time}
    )
    prior_hours_window = (
        Window.partitionBy("city")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_hours = (
        bucketed.groupBy("city", "hour")
        .agg(F.min("observed").alias("oldest"), F.max("observed").alias("newest"))
        .withColumn("newest_before_hour", F.max("newest").over(prior_hours_window))
        .filter("newest_before_hour > oldest")
    )
    hour_window = Window.partitionBy("city", "hour").orderBy(
        unix_micros("ingestion_time")
    )
    latest_in_hour = F.max("observed").over(
        hour_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    joined = bucketed.join(out_of_order_hours, ["city", "hour"], "left")
    return joined.withColumn(
        "overtaken", greatest("newest_before_hour", latest_in_hour) > col("observed")
    )
