"""Detect rain systems by spatiotemporal clustering."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    min_by,
    timestamp_seconds,
)

from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.measures import is_wet
from skyledger.functions.utc import HOUR_S, period_number
from skyledger.operators.components import EDGES_PER_TASK, with_component
from skyledger.operators.readings import deduplicate_readings
from skyledger.plans.spatial.cells import encode_cell_id
from skyledger.sources.tables import HISTORY
from skyledger.workspace import truncate_lineage

# Adjacency is symmetric, so half of the 26 neighbour offsets are enough to find every edge.
_FORWARD_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def find_rain_systems(
    history: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find connected components of wet cells, with their first cell, time range, extent and peak precipitation.

    A cell spans one hour and one degree of latitude and longitude. Cells are adjacent if they share a face, edge
    or corner (26-connectivity), including across the antimeridian. Path length is unbounded.
    """
    wet_readings = truncate_lineage(
        deduplicate_readings(history, "latitude", "longitude", "precip_mm")
        .filter(is_wet() & is_valid_coordinate("latitude", "longitude"))
        .select(
            "city",
            "precip_mm",
            period_number("event_time", HOUR_S).alias("hour"),
            expr("int(floor(latitude)) AS lat"),
            expr("int(if(longitude = 180, -180, floor(longitude))) AS lon"),
        )
        .withColumn("node", encode_cell_id("hour", "lat", "lon"))
    )
    cells = wet_readings.select("node", "hour", "lat", "lon").distinct()
    edges = (
        cells.withColumn(
            "step",
            explode(
                expr(
                    f"array({', '.join(f'array{offset}' for offset in _FORWARD_OFFSETS)})"
                )
            ),
        )
        .select(
            col("node").alias("a"),
            encode_cell_id("hour + step[0]", "lat + step[1]", "lon + step[2]").alias(
                "b"
            ),
        )
        .join(cells.selectExpr("node AS b"), "b", "semi")
    )
    return (
        with_component(wet_readings, edges, edges_per_task)
        .groupBy("component")
        .agg(
            timestamp_seconds(F.min("hour") * HOUR_S).alias("first_hour"),
            min_by("lat", "node").alias("first_lat"),
            min_by("lon", "node").alias("first_lon"),
            timestamp_seconds(F.max("hour") * HOUR_S).alias("last_hour"),
            count_distinct("node").alias("cells"),
            count_distinct("city").alias("cities"),
            F.max("precip_mm").alias("peak_mm"),
        )
        .drop("component")
    )


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wet observations that are adjacent in space and time into rain systems."""
    return find_rain_systems(HISTORY.read(spark, data_dir))
