"""Buddy check: validation of each city's temperature against nearby cities."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr

from skyledger.functions.geo import EARTH_RADIUS_KM, is_valid_coordinate, unit_vectors
from skyledger.functions.utc import HOUR_S, period_number, period_start
from skyledger.operators.city_days import reduce_city_days
from skyledger.operators.joins import join_lookup, force_repartition
from skyledger.operators.proximity import explode_nearby_regions, explode_nearby_tiles
from skyledger.operators.readings import filter_plausible_temperatures
from skyledger.sources.tables import HISTORY
from skyledger.workspace import truncate_lineage

CITIES_PER_TASK = 32_768

_BUDDY_CHECK_SCHEMA = "city string, event_time timestamp, temperature_c double, buddies long, buddy_median_c double"
_MAX_DISTANCES_PER_BATCH = 1 << 21


def check_against_buddies(
    history: DataFrame,
    radius_km: float = 50.0,
    min_buddies: int = 3,
    tolerance_c: float = 5.0,
    cities_per_task: int = CITIES_PER_TASK,
    compacted: bool = False,
) -> DataFrame:
    """Compare each city's latest reading per hour with the exact median of the other cities within ``radius_km``.

    A reading is ``suspect`` if the two differ by more than ``tolerance_c``. City pairs are never materialized as rows.
    Each reading is shuffled by region, then replicated once to each map tile in range, where distances and medians
    are computed on arrays. Skewed regions, with over ``cities_per_task`` readings in an hour, are shuffled by tile
    instead. The cities of an oversized tile are hashed into buckets of about that size, and each bucket is checked
    against all nearby readings for that hour. Set ``compacted`` if the history is already deduplicated.
    """
    readings = explode_nearby_regions(
        truncate_lineage(_get_latest_per_hour(history, compacted)), radius_km
    )
    region_counts = readings.groupBy("hour", "region").agg(F.count("*").alias("crowd"))
    readings = join_lookup(
        readings,
        region_counts.filter(col("crowd") > cities_per_task),
        ["hour", "region"],
        "left",
    )
    tiles = (
        _group_tiles_by_region(readings.filter("crowd IS NULL"), radius_km)
        .union(
            _group_tiles_by_bucket(
                readings.filter("crowd IS NOT NULL"), radius_km, cities_per_task
            )
        )
        .filter(
            f"size(readings) > {min_buddies} AND exists(readings, reading -> reading.city IS NOT NULL)"
        )
    )
    medians = tiles.mapInArrow(
        partial(_check_tiles, radius_km=radius_km), _BUDDY_CHECK_SCHEMA
    )
    return medians.filter(col("buddies") >= min_buddies).select(
        "city",
        period_start("event_time", HOUR_S).alias("hour_start"),
        *medians.columns[1:],
        (expr("round(abs(temperature_c - buddy_median_c), 6)") > tolerance_c).alias(
            "suspect"
        ),
    )


def buddy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each city's hourly temperature against nearby cities, to detect biased or faulty sensors."""
    return check_against_buddies(HISTORY.read(spark, data_dir)).drop("event_time")


def _get_latest_per_hour(history: DataFrame, compacted: bool) -> DataFrame:
    latest_reading = expr(
        "max(struct(event_time, temperature_c, latitude AS lat, longitude AS lon)) AS last"
    )

    def aggregate_hourly(df: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
        # Both aggregations use this key prefix, so they share one sort.
        keys = ["city", *extra_keys, "hour"]
        with_hour = df.withColumn("hour", period_number("event_time", HOUR_S))
        readings = filter_plausible_temperatures(
            with_hour, "latitude", "longitude", compacted=compacted, within=keys
        )
        return (
            readings.filter(is_valid_coordinate("latitude", "longitude"))
            .groupBy(*keys)
            .agg(latest_reading)
        )

    hourly = (
        aggregate_hourly(history, [])
        if compacted
        else reduce_city_days(history, aggregate_hourly, arranged=False)
    )
    return hourly.select("city", "hour", "last.*")


def _group_tiles_by_region(readings: DataFrame, radius_km: float) -> DataFrame:
    tile_readings = explode_nearby_tiles(
        force_repartition(readings, "hour", "region"), radius_km, regional=True
    )
    return _collect_readings_by(
        _mask_unchecked_keys(tile_readings, "at_home"), "hour", "tile", "region"
    )


def _group_tiles_by_bucket(
    readings: DataFrame, radius_km: float, cities_per_task: int
) -> DataFrame:
    tile_readings = explode_nearby_tiles(readings, radius_km, regional=True)
    bucket_counts = (
        tile_readings.filter("at_home")
        .groupBy("hour", "tile")
        .agg(ceil(F.count("*") / cities_per_task).alias("lots"))
    )
    bucketed = (
        join_lookup(
            tile_readings, bucket_counts.filter("lots > 1"), ["hour", "tile"], "left"
        )
        .fillna(1, ["lots"])
        .selectExpr("*", "explode(sequence(0, lots - 1)) AS lot")
    )
    masked = _mask_unchecked_keys(
        bucketed, "at_home AND pmod(xxhash64(city), lots) = lot"
    )
    return _collect_readings_by(
        force_repartition(masked, "hour", "tile", "lot"), "hour", "tile", "lot"
    )


def _mask_unchecked_keys(tile_readings: DataFrame, check_condition: str) -> DataFrame:
    """Set ``city`` and ``event_time`` to null on rows that are used only as buddies."""
    return tile_readings.withColumns(
        {
            name: expr(f"if({check_condition}, {name}, NULL)")
            for name in ("city", "event_time")
        }
    )


def _collect_readings_by(tile_readings: DataFrame, *keys: str) -> DataFrame:
    sorted_readings = expr(
        "sort_array(collect_list(struct(temperature_c, lat, lon, city, event_time))) AS readings"
    )
    return tile_readings.groupBy(*keys).agg(sorted_readings).select("readings")


def _check_tiles(
    batches: Iterable[pa.RecordBatch], radius_km: float
) -> Iterator[pa.RecordBatch]:
    """Compute the buddy count and median temperature for readings with a non-null city.

    Each tile's readings are already sorted by temperature, so the median can be selected by rank.
    """
    min_cosine = math.cos(min(radius_km / EARTH_RADIUS_KM, math.pi))
    for batch in batches:
        readings = pa.RecordBatch.from_struct_array(batch["readings"].flatten())
        temperatures = readings["temperature_c"].to_numpy()
        positions = unit_vectors(readings["lat"].to_numpy(), readings["lon"].to_numpy())
        should_check = readings["city"].is_valid().to_numpy(zero_copy_only=False)
        buddy_counts = np.zeros(len(readings), np.int64)
        medians = np.zeros(len(readings))

        offsets = batch["readings"].offsets.to_numpy()
        for start, stop in pairwise((offsets - offsets[0]).tolist()):
            check_indices, chunk_size = (
                start + np.flatnonzero(should_check[start:stop]),
                _MAX_DISTANCES_PER_BATCH // (stop - start) + 1,
            )
            for chunk in (
                check_indices[i : i + chunk_size]
                for i in range(0, len(check_indices), chunk_size)
            ):
                is_buddy = positions[chunk] @ positions[start:stop].T >= min_cosine
                is_buddy[np.arange(len(chunk)), chunk - start] = False
                running_counts = is_buddy.cumsum(axis=1, dtype=np.int32)
                count = running_counts[:, -1:]
                lower, upper = (
                    start + (running_counts >= rank).argmax(axis=1)
                    for rank in ((count + 1) // 2, count // 2 + 1)
                )
                buddy_counts[chunk], medians[chunk] = (
                    count[:, 0],
                    (temperatures[lower] + temperatures[upper]) / 2,
                )

        passthrough_columns = {
            name: readings[name] for name in ("city", "event_time", "temperature_c")
        }
        yield pa.record_batch(
            passthrough_columns | {"buddies": buddy_counts, "buddy_median_c": medians}
        ).filter(buddy_counts > 0)
