"""Spatial thinning: select a subset of sites to poll so that every site has a polled site nearby."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, floor, row_number

from skyledger.functions.geo import EARTH_RADIUS_KM, cartesian_km, unit_vectors
from skyledger.operators.proximity import (
    catalog_sites,
    explode_nearby_tiles,
    join_nearby,
)
from skyledger.sources.tables import HISTORY, LOCATIONS
from skyledger.workspace import truncate_lineage

CANDIDATES_PER_CELL = 32

_SITE_COLUMNS = ("name", "lat", "lon", "readings")
_TILE_RADII = 40


def thin_sites(
    catalog: DataFrame,
    history: DataFrame,
    radius_km: float = 25.0,
    contenders_per_cell: int = CANDIDATES_PER_CELL,
) -> DataFrame:
    """Greedily select sites by descending ``readings``, then name, skipping any within the radius of a selected site.

    ``served_by`` is the nearest selected site, or the site itself if selected. Decisions can form long dependency
    chains, so selection is iterative. Each pass resolves all sites that can be decided within a single large tile.
    """
    reading_counts = (
        history.select("city", "event_time")
        .distinct()
        .groupBy(col("city").alias("name"))
        .count()
    )
    site_counts = catalog_sites(catalog).join(reading_counts, "name", "left")
    sites = pending = truncate_lineage(
        site_counts.selectExpr("name", "lat", "lon", "coalesce(count, 0) AS readings")
    )

    selected_batches = [sites.limit(0)]
    while not pending.isEmpty():
        selected_batches.append(
            truncate_lineage(
                _select_confirmed_sites(pending, radius_km, contenders_per_cell)
            )
        )
        covered = join_nearby(pending, selected_batches[-1], radius_km).select("name")
        pending = truncate_lineage(pending.join(covered, "name", "anti"))

    nearest = expr(
        "min(struct(round(distance_km, 6), other.name AS served_by, distance_km)) AS nearest"
    )
    return (
        join_nearby(sites, reduce(DataFrame.unionByName, selected_batches), radius_km)
        .groupBy("name", "readings")
        .agg(nearest)
        .selectExpr(
            "name",
            "readings",
            "name = nearest.served_by AS kept",
            "nearest.served_by",
            "nearest.distance_km",
        )
    )


def thin_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce API calls by selecting a subset of sites to poll, so that every site has a polled site nearby."""
    return thin_sites(LOCATIONS.read(spark, data_dir), HISTORY.read(spark, data_dir))


def _select_confirmed_sites(
    pending: DataFrame, radius_km: float, contenders_per_cell: int
) -> DataFrame:
    """Return the sites that can be selected in one pass, always including the top-ranked pending site.

    Cells are small enough that their sites are mutually exclusive. Only the top N per cell are candidates, and the
    next site acts as a proxy for the rest, which bounds the rows per tile regardless of catalog density.
    """
    cell_keys = [
        floor(coordinate / (radius_km / 2))
        for coordinate in cartesian_km("lat", "lon").values()
    ]
    rank = row_number().over(
        Window.partitionBy(*cell_keys).orderBy(desc("readings"), "name")
    )
    candidates = pending.withColumn("place", rank).filter(
        col("place") <= contenders_per_cell + 1
    )
    flagged = candidates.select(
        *_SITE_COLUMNS, (col("place") > contenders_per_cell).alias("stands_in")
    )
    tiles = explode_nearby_tiles(
        flagged, 2 * radius_km, _TILE_RADII * radius_km
    ).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _thin_tile(tile, radius_km), pending.select(*_SITE_COLUMNS).schema
    )


def _thin_tile(tile: pa.Table, radius_km: float) -> pa.Table:
    """Select a tile's sites in rank order, deferring any near a higher-ranked site that cannot be resolved locally."""
    tile = tile.sort_by([("readings", "descending"), ("name", "ascending")])
    positions = unit_vectors(tile["lat"].to_numpy(), tile["lon"].to_numpy())
    is_proxy = tile["stands_in"].to_numpy()
    deferred = ~tile["at_home"].to_numpy()
    selected = np.zeros(len(tile), bool)
    excluded = np.zeros(len(tile), bool)

    def is_near(site_index: int, radii: int = 1) -> np.ndarray:
        return positions @ positions[site_index] >= math.cos(
            min(radii * radius_km / EARTH_RADIUS_KM, math.pi)
        )

    for site_index in range(len(tile)):
        if is_proxy[site_index]:
            deferred |= is_near(site_index, radii=2)
        elif deferred[site_index] and not excluded[site_index]:
            deferred |= is_near(site_index)
        elif not excluded[site_index]:
            selected[site_index] = True
            excluded |= is_near(site_index)
    return tile.filter(selected).select(list(_SITE_COLUMNS))
