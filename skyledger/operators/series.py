"""Ordered time series operations that avoid processing an entire series in one task.

Readings can be heavily skewed by city, so no window here spans all of a city's readings. Series are partitioned
into weekly blocks of at most 604,800 distinct seconds. Block boundaries are handled either by replicating the
rows near them, or by a second window over the first and last row of each block.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    struct,
    unix_seconds,
)

from skyledger.functions.utc import DAY_S, HOUR_S, period_number
from skyledger.sources.folders import estimate_input_bytes

BLOCK_S = 7 * DAY_S
# Roughly 170,000 rows of stored history.
STORED_BYTES_PER_PARTITION = 4 * 1024 * 1024


def assign_overlapping_blocks(
    df: DataFrame, look_back_s: int, look_ahead_s: int = 0
) -> DataFrame:
    """Partition readings by ``city`` and ``block``, replicating rows to cover each block's look-back and look-ahead.

    ``own`` is false for replicated rows. ``second`` is the event time in Unix seconds.
    """
    first = f"floor((second - {look_ahead_s}) / {BLOCK_S})"
    last = f"floor((second + {look_back_s}) / {BLOCK_S})"
    with_epoch = df.selectExpr(
        "* EXCEPT (event_time)", "unix_seconds(event_time) AS second"
    )
    blocks = _repartition_by_size(
        with_epoch.selectExpr("*", f"explode(sequence({first}, {last})) AS block"),
        ["city"],
    )
    is_own_block = f"block = floor(second / {BLOCK_S}) AS own"
    return blocks.selectExpr(
        "*", "timestamp_seconds(second) AS event_time", is_own_block
    )


def with_neighbours(readings: DataFrame, column: str, reach_s: int) -> DataFrame:
    """Add ``second``, the event time in Unix seconds, and the ``previous`` and ``next`` readings of the same city.

    Each neighbour is a struct of ``second`` and ``column``, or null if it is more than ``reach_s`` seconds away.
    """
    block_window = Window.partitionBy("city", "block").orderBy("second")
    offset_fns = {"previous": lag, "next": lead}
    neighbours = {
        side: struct(
            *[
                offset_fn(field).over(block_window).alias(field)
                for field in ("second", column)
            ]
        )
        for side, offset_fn in offset_fns.items()
    }
    in_range_exprs = [
        f"if(abs({side}.second - second) <= {reach_s}, {side}, NULL) AS {side}"
        for side in offset_fns
    ]
    blocks = assign_overlapping_blocks(readings, reach_s, reach_s)
    return (
        blocks.withColumns(neighbours)
        .filter("own")
        .selectExpr(*readings.columns, "second", *in_range_exprs)
    )


def interpolate_hourly(readings: DataFrame, column: str, max_span_s: int) -> DataFrame:
    """Linearly interpolate ``column`` per city onto an hourly UTC grid, ``grid_time``.

    ``span_s`` is the gap between the two surrounding readings, or 0 for a reading exactly on the hour. Gaps longer
    than ``max_span_s`` are not filled and nothing is extrapolated. Other columns come from the later reading.
    """
    # Each reading generates the grid points after the previous reading, up to and including its own time.
    first_grid_s = (
        f"(floor(coalesce(previous.second, second - 1) / {HOUR_S}) + 1) * {HOUR_S}"
    )
    prev_value = f"previous.{column}"
    linear = f"{prev_value} + ({column} - {prev_value}) * (grid_s - previous.second) / (second - previous.second)"
    interpolated = f"least(greatest({linear}, least({prev_value}, {column})), greatest({prev_value}, {column}))"
    return (
        with_neighbours(readings, column, max_span_s)
        .filter(f"{first_grid_s} <= second")
        .selectExpr(
            "*", f"explode(sequence({first_grid_s}, second, {HOUR_S})) AS grid_s"
        )
        .selectExpr(
            *[name for name in readings.columns if name not in (column, "event_time")],
            "timestamp_seconds(grid_s) AS grid_time",
            f"if(grid_s = second, {column}, {interpolated}) AS {column}",
            "if(grid_s = second, 0, second - previous.second) AS span_s",
        )
    )


def get_reading_intervals(event_times: DataFrame) -> DataFrame:
    """Return ``city, start_s, end_s`` for consecutive rows, whatever the gap. ``city, event_time`` must be unique."""
    blocks = event_times.select(
        "city",
        unix_seconds("event_time").alias("end_s"),
        period_number("event_time", BLOCK_S).alias("block"),
    )
    block_window = Window.partitionBy("city", "block").orderBy("end_s")
    intervals = _repartition_by_size(blocks, ["city"]).withColumns(
        {
            "start_s": lag("end_s").over(block_window),
            "closes_block": isnull(lead("end_s").over(block_window)),
        }
    )
    cross_block_intervals = (
        intervals.filter("start_s IS NULL OR closes_block")
        .withColumn(
            "border_s", lag("end_s").over(Window.partitionBy("city").orderBy("end_s"))
        )
        .filter("start_s IS NULL")
        .selectExpr("city", "border_s AS start_s", "end_s")
    )
    return (
        intervals.select("city", "start_s", "end_s")
        .unionByName(cross_block_intervals)
        .filter("start_s IS NOT NULL")
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    time: str = "event_time",
    least_of: Sequence[str] = (),
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive rows with equal ``values`` (gaps and islands) in each series of ``keys``.

    Values must not be null, and ``time`` must be unique within a series. Each run has its keys and values, its
    first and last times ``started_at`` and ``ended_at``, its ``length`` in rows, and the minimum of each column in
    ``least_of``. ``followed_at`` is the start of the series' next run, if there is one.
    """
    min_aggs = [F.min(column).alias(column) for column in least_of]

    window = Window.partitionBy(*keys, "block").orderBy(time)
    partial_runs = (
        _repartition_by_size(df.withColumn("block", period_number(time, BLOCK_S)), keys)
        .withColumns(
            {
                "continues": _equals_previous_row(values, window),
                "followed_at": lead(time).over(window),
            }
        )
        .withColumn("piece", _count_run_starts().over(window))
        .groupBy(*keys, "block", "piece", *values)
        .agg(
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            count("*").alias("length"),
            max_by("followed_at", time).alias("followed_at"),
            *min_aggs,
        )
    )

    # Only a block's first and last runs can extend into another block. The rest stay partitioned by block.
    at_boundary = "piece = 1 OR followed_at IS NULL"
    merge_window = Window.partitionBy(*keys, "inner_block").orderBy("started_at")
    return (
        partial_runs.filter(f"{at_boundary} OR length >= {min_length}")
        .withColumn("inner_block", expr(f"if({at_boundary}, NULL, block)"))
        .withColumns(
            {
                "continues": (col("piece") == 1)
                & _equals_previous_row(values, merge_window),
                "followed_at": coalesce(
                    "followed_at", lead("started_at").over(merge_window)
                ),
            }
        )
        .withColumn("run", _count_run_starts().over(merge_window))
        .groupBy(*keys, "inner_block", "run", *values)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("length").alias("length"),
            max_by("followed_at", "started_at").alias("followed_at"),
            *min_aggs,
        )
        .filter(f"length >= {min_length}")
        .drop("inner_block", "run")
    )


def _repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` and ``block``, scaling the partition count with the input size on disk.

    Spark would coalesce partitions by compressed size, but readings use tens of times as much memory during window
    sorts. For input that is small or not file-based, Spark chooses the partition count.
    """
    num_partitions = estimate_input_bytes(df) // STORED_BYTES_PER_PARTITION
    if num_partitions < 2:
        return df.repartition(*keys, "block")
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism),
        *keys,
        "block",
    )


def _equals_previous_row(columns: Sequence[str], order: WindowSpec) -> Column:
    return reduce(and_, [col(column) == lag(column).over(order) for column in columns])


def _count_run_starts() -> Column:
    return expr("count_if(continues IS NOT TRUE)")
