"""Radius searches and spatial joins that use a grid index to avoid a cross join.

Locations are converted to 3D Cartesian points and assigned to cubic cells. A search sphere overlaps at most eight
cells as wide as its diameter, so candidates come from an equi-join on the cell ID. The date line and the poles
need no special handling, and chord distance gives the same ordering as great-circle distance.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    MARGIN_KM,
    cartesian_km,
    chord_km,
    distance_km,
    is_valid_coordinate,
)
from skyledger.operators.joins import join_in_blocks, join_lookup
from skyledger.workspace import truncate_lineage

POINTS_PER_CELL = 128

_TILE_RADII = 4
# A power of two, so that rounding cannot assign a point to a tile but not to that tile's region.
_REGION_TILES = 8


def catalog_sites(catalog: DataFrame) -> DataFrame:
    """Return ``name, lat, lon`` for entries with valid coordinates, keeping the smallest ``lat, lon`` per name."""
    valid_entries = catalog.filter(
        isnotnull("name") & is_valid_coordinate("lat", "lon")
    )
    return (
        valid_entries.groupBy("name")
        .agg(F.min(struct("lat", "lon")).alias("place"))
        .select("name", "place.*")
    )


@dataclass(frozen=True)
class _Grid:
    """A hierarchical grid with negative integer cell IDs.

    Level-0 cells are as wide as the search sphere, and each further level divides the width by four.
    """

    radius_km: float
    _INDEX_BITS = 20

    @property
    def reach_km(self) -> float:
        """The search radius as a chord length."""
        return (
            2
            * EARTH_RADIUS_KM
            * math.sin(min(self.radius_km / EARTH_RADIUS_KM, math.pi) / 2)
        )

    @property
    def levels(self) -> list[int]:
        """The levels whose cell indices fit in ``_INDEX_BITS`` bits."""
        return [
            level
            for level in range(8)
            if 2 * EARTH_RADIUS_KM / self._width_km(level) < 2**self._INDEX_BITS - 4
        ]

    def cell(self, level: int, shift_km: float = 0.0) -> Column:
        """Return the ID of the cell containing ``x, y, z``: its three indices and level, packed into one integer."""
        origin = 2 ** (self._INDEX_BITS - 1)
        indices = [
            f"floor(({axis} + {shift_km}D) / {self._width_km(level)}D) + {origin}"
            for axis in AXES
        ]
        bit_fields = [
            f"shiftleft(bigint({field}), {i * self._INDEX_BITS})"
            for i, field in enumerate([*indices, level])
        ]
        return expr(f"-({' + '.join(bit_fields)})")

    def probe(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per level-0 ``cell`` that its search sphere may overlap."""
        axis_offsets = [(0, -1 << i * self._INDEX_BITS) for i in range(len(AXES))]
        corner_offsets = [sum(corner) for corner in itertools.product(*axis_offsets)]
        with_base_cell = points.withColumn("cell", self.cell(0, -self._width_km(0) / 2))
        exploded = with_base_cell.withColumn("corner", explode(lit(corner_offsets)))
        return exploded.withColumn("cell", expr("cell + corner")).drop("corner")

    def _width_km(self, level: int) -> float:
        return 2 * (self.reach_km + MARGIN_KM) / 4**level


@dataclass(frozen=True)
class Neighbourhoods:
    """Radius search results for each distinct point, stored as patches: individual points or whole grid cells.

    ``points`` has ``lat, lon``, a ``point`` ID, the ``patches`` containing it, and ``clique``, a cell small enough
    that all its points are within the radius of each other. ``cover`` maps each ``point`` to disjoint patches
    that together contain exactly the points within its radius, including itself.
    """

    points: DataFrame
    cover: DataFrame


def find_neighbourhoods(
    locations: DataFrame, radius_km: float, points_per_cell: int = POINTS_PER_CELL
) -> Neighbourhoods:
    """Find the exact set of points within ``radius_km`` of each distinct ``lat, lon`` in ``locations``.

    Enumerating pairs takes quadratic time in dense areas. If any cell has more than ``points_per_cell`` points,
    cells are therefore tested by bounding box: accepted if inside the search sphere, pruned if outside, and
    subdivided only if they cross its boundary.
    """
    grid = _Grid(radius_km)
    distinct_points = (
        locations.select("lat", "lon")
        .distinct()
        .withColumns(cartesian_km("lat", "lon"))
    )
    points = truncate_lineage(
        distinct_points.withColumn("point", monotonically_increasing_id())
    )
    depth = _choose_grid_level(points, grid, points_per_cell)

    candidate_cells = grid.probe(points.select("point", *AXES))
    contained_cells = []
    for level in range(1, depth + 1):
        overlapping_cells = truncate_lineage(
            _refine_cells(candidate_cells, points, grid, level)
        )
        contained_cells.append(
            overlapping_cells.filter("inside").select("point", "cell")
        )
        candidate_cells = overlapping_cells.filter("NOT inside").drop("inside")

    points_by_cell = points.select(
        grid.cell(depth).alias("cell"), struct("point", *AXES).alias("other")
    )
    point_pairs = candidate_cells.join(points_by_cell, "cell").filter(
        chord_km(col("other")) <= grid.reach_km
    )
    cover = point_pairs.selectExpr("point", "other.point AS patch")
    for cells in contained_cells:
        cover = cover.union(cells)
    patches = array(
        "point", *[grid.cell(level) for level in range(1, depth + 1)]
    ).alias("patches")
    return Neighbourhoods(
        points.select("lat", "lon", "point", patches, grid.cell(1).alias("clique")),
        cover,
    )


def find_site_pairs(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return ``name, neighbour, distance_km`` for each pair of sites within the radius, with ``name < neighbour``."""
    neighbourhoods = find_neighbourhoods(sites, radius_km)
    indexed_sites = truncate_lineage(
        join_lookup(sites, neighbourhoods.points, ["lat", "lon"])
    )
    left = indexed_sites.selectExpr("point", "name", "lat AS lat_a", "lon AS lon_a")
    right = indexed_sites.selectExpr(
        "explode(patches) AS patch", "name AS neighbour", "lat AS lat_b", "lon AS lon_b"
    )
    pairs = join_in_blocks(
        join_lookup(left, neighbourhoods.cover, ["point"]), right, "patch"
    ).filter("name < neighbour")
    return pairs.select(
        "name",
        "neighbour",
        distance_km("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_km"),
    )


def join_nearby(
    left: DataFrame, right: DataFrame, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join rows that match on ``keys`` and lie within the radius, returning the right row as the struct ``other``.

    Both sides need ``lat, lon``. All pairs are enumerated, so the right side must have bounded density (e.g. map cells).
    """
    grid = _Grid(radius_km)
    probes = grid.probe(left.withColumns(cartesian_km("lat", "lon"))).drop(*AXES)
    lookup = right.withColumns(cartesian_km("lat", "lon"))
    lookup = lookup.select(
        *keys, grid.cell(0).alias("cell"), struct(*right.columns).alias("other")
    )
    pairs = join_lookup(probes, lookup, [*keys, "cell"]).drop("cell")
    pairs = pairs.withColumn(
        "distance_km", distance_km("lat", "lon", "other.lat", "other.lon")
    )
    return pairs.filter(col("distance_km") <= radius_km)


def explode_nearby_tiles(
    df: DataFrame, radius_km: float, min_width_km: float = 0.0, regional: bool = False
) -> DataFrame:
    """Replicate each row for every cubic ``tile`` within the radius of its ``lat, lon``.

    ``at_home`` marks the tile that contains the point. With ``regional``, the input must come from
    ``explode_nearby_regions``, tiles must use the default width, and only tiles in the row's ``region`` are kept.
    """
    padded_radius = radius_km + MARGIN_KM
    width = max(_TILE_RADII * radius_km, min_width_km)
    points = df.withColumns(cartesian_km("lat", "lon"))
    for axis in AXES:
        indices = f"sequence(floor(({axis} - {padded_radius}D) / {width}D), floor(({axis} + {padded_radius}D) / {width}D))"
        points = points.selectExpr("*", f"explode({indices}) AS tile_{axis}")
    if regional:
        points = points.filter(
            "region = "
            + _cube_id_sql(*[f"floor(tile_{axis} / {_REGION_TILES})" for axis in AXES])
        )
    contains_point = " AND ".join(
        f"tile_{axis} = floor({axis} / {width}D)" for axis in AXES
    )
    tile_id = _cube_id_sql("tile_x", "tile_y", "tile_z")
    return points.selectExpr(
        *df.columns, f"{tile_id} AS tile", f"{contains_point} AS at_home"
    )


def explode_nearby_regions(df: DataFrame, radius_km: float) -> DataFrame:
    """Replicate each row for every ``region`` (a cube of whole tiles) within the radius. Most rows match only one."""
    regions = explode_nearby_tiles(
        df, radius_km, _REGION_TILES * _TILE_RADII * radius_km
    )
    return regions.withColumnRenamed("tile", "region").drop("at_home")


def _cube_id_sql(x: str, y: str, z: str) -> str:
    return f"({x} * {2**21} + {y}) * {2**21} + {z}"


def _choose_grid_level(points: DataFrame, grid: _Grid, points_per_cell: int) -> int:
    cells = points.select(
        posexplode(array(*map(grid.cell, grid.levels))).alias("level", "cell")
    )
    dense_cells = (
        cells.groupBy("level", "cell").count().filter(f"count > {points_per_cell}")
    )
    return min(
        dense_cells.agg(expr("coalesce(max(level) + 1, 0)")).first()[0], grid.levels[-1]
    )


def _refine_cells(
    candidate_cells: DataFrame, points: DataFrame, grid: _Grid, level: int
) -> DataFrame:
    """Replace each candidate cell with its children that overlap the search sphere, flagging those fully ``inside``."""
    bounds = [
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]
    bounding_boxes = points.groupBy(
        grid.cell(level - 1).alias("cell"), grid.cell(level).alias("finer")
    ).agg(*bounds)
    min_distance_sq = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0), 2)"
        for axis in AXES
    )
    max_distance_sq = " + ".join(
        f"pow(greatest({axis} - min_{axis}, max_{axis} - {axis}), 2)" for axis in AXES
    )
    return (
        candidate_cells.join(bounding_boxes, "cell")
        .filter(f"sqrt({min_distance_sq}) <= {grid.reach_km}D")
        .selectExpr(
            "point",
            *AXES,
            "finer AS cell",
            f"sqrt({max_distance_sq}) <= {grid.reach_km}D AS inside",
        )
    )
