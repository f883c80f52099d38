"""Spatial temperature aggregation: regional rollups and grid interpolation."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    isnotnull,
    when,
)

from skyledger.functions.geo import EARTH_RADIUS_KM, distance_km, is_valid_coordinate
from skyledger.operators.proximity import catalog_sites
from skyledger.operators.readings import (
    aggregate_daily_temperatures,
    event_date,
    min_max_mean,
    filter_plausible_temperatures,
)
from skyledger.sources.tables import HISTORY, LOCATIONS

_DIMENSIONS = ("lat_band", "lon_band", "event_date")
ROLLUP_LEVELS = {
    "cell_day": ("lat_band", "lon_band", "event_date"),
    "band_day": ("lat_band", "event_date"),
    "day": ("event_date",),
    "cell": ("lat_band", "lon_band"),
    "all": (),
}


def roll_up_regions(history: DataFrame, band_deg: int = 10) -> DataFrame:
    """Aggregate temperatures at each of the ``ROLLUP_LEVELS``, from daily map cells up to the whole network.

    Means are computed over city-days rather than readings, so polling frequency does not affect a city's
    weight. Each city-day uses the coordinates of its latest reading.
    """
    city_days = (
        filter_plausible_temperatures(history, "latitude", "longitude")
        .filter(is_valid_coordinate("latitude", "longitude"))
        .groupBy(event_date(), "city")
        .agg(
            expr(
                f"int(floor(max_by(latitude, event_time) / {band_deg}) * {band_deg}) AS lat_band"
            ),
            expr(
                f"int(floor(max_by(longitude, event_time) / {band_deg}) * {band_deg}) AS lon_band"
            ),
            *min_max_mean("temperature_c"),
        )
    )
    grouping_keys = concat_ws(
        ",", *[when(isnotnull(dimension), dimension) for dimension in _DIMENSIONS]
    )
    level = coalesce(
        *[
            when(grouping_keys == ",".join(keys), name)
            for name, keys in ROLLUP_LEVELS.items()
        ]
    )
    return (
        city_days.groupingSets(list(ROLLUP_LEVELS.values()), *_DIMENSIONS)
        .agg(
            count_distinct("city").alias("cities"),
            count("*").alias("city_days"),
            avg("mean_c").alias("mean_c"),
            F.min("min_c").alias("min_c"),
            F.max("max_c").alias("max_c"),
        )
        .select(level.alias("level"), "*")
    )


def interpolate_grid(
    catalog: DataFrame,
    history: DataFrame,
    nodes_per_degree: int = 2,
    radius_km: float = 50.0,
) -> DataFrame:
    """Interpolate daily mean temperatures onto a regular grid from the sites within ``radius_km`` of each node.

    Uses inverse distance weighting (IDW) with power 2 and distances clamped to at least 1 km. Node coordinates are
    ``lat_index / nodes_per_degree`` and ``lon_index / nodes_per_degree``; the poles are excluded.
    """
    daily_means = aggregate_daily_temperatures(history).selectExpr(
        "city AS name", "event_date", "mean_c"
    )
    return (
        daily_means.join(
            _find_nearby_grid_nodes(
                catalog_sites(catalog), nodes_per_degree, radius_km
            ),
            "name",
        )
        .groupBy("event_date", "lat_index", "lon_index")
        .agg(
            count("*").alias("sites"),
            expr("sum(weight * mean_c) / sum(weight) AS temperature_c"),
        )
    )


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll temperatures up to map cells, latitude bands and the whole network."""
    return roll_up_regions(HISTORY.read(spark, data_dir))


def grid_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily mean temperatures from irregularly spaced sites onto a half-degree grid."""
    return interpolate_grid(
        LOCATIONS.read(spark, data_dir), HISTORY.read(spark, data_dir)
    )


def _find_nearby_grid_nodes(
    sites: DataFrame, nodes_per_deg: int, radius_km: float
) -> DataFrame:
    """Return each site's grid nodes within the radius and their IDW ``weight``, searching only its bounding box."""
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM)
    lon_offset = 180 * nodes_per_deg
    # The search circle's longitude span grows towards the poles, and covers all longitudes if it contains a pole.
    lon_delta = (
        f"degrees(asin(least(1D, sin(radians({radius_deg}D)) / cos(radians(lat)))))"
    )
    half_width = f"if(abs(lat) + {radius_deg}D >= 90, 180, {lon_delta})"
    south = f"floor((lat - {radius_deg}D) * {nodes_per_deg})"
    north = f"ceil((lat + {radius_deg}D) * {nodes_per_deg})"
    west = f"floor((lon - {half_width}) * {nodes_per_deg})"
    east = f"ceil((lon + {half_width}) * {nodes_per_deg})"
    return (
        sites.selectExpr("*", f"{west} AS west", f"{east} AS east")
        .selectExpr("*", f"explode(sequence(int({south}), int({north}))) AS lat_index")
        .filter(f"abs(lat_index) < {90 * nodes_per_deg}")
        .selectExpr(
            "*",
            f"explode(sequence(west, least(east, west + {2 * lon_offset - 1}))) AS eastwards",
        )
        .selectExpr(
            "*",
            f"int(pmod(eastwards + {lon_offset}, {2 * lon_offset}) - {lon_offset}) AS lon_index",
        )
        .withColumn(
            "distance_km",
            distance_km(
                "lat",
                "lon",
                f"lat_index / {nodes_per_deg}",
                f"lon_index / {nodes_per_deg}",
            ),
        )
        .filter(col("distance_km") <= radius_km)
        .selectExpr(
            "name",
            "lat_index",
            "lon_index",
            "pow(greatest(distance_km, 1), -2) AS weight",
        )
    )
