"""Exact k-nearest-neighbour search for sites at any density and distance.

A fixed search radius cannot suit both dense and sparse areas. Each point therefore gets its own radius, guaranteed
to contain enough neighbours, and is compared with the regions that this radius overlaps. Space is partitioned into
regions with roughly equal site counts, so the search for a remote point is spread across many tasks.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    row_number,
    spark_partition_id,
    struct,
    transform,
)

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    MARGIN_KM,
    cartesian_km,
    chord_km,
    distance_km,
)
from skyledger.operators.joins import join_lookup
from skyledger.workspace import truncate_lineage

SITES_PER_REGION = 32

_POINT_COLUMNS = ["lat", "lon"]
_MAX_HALVINGS = 16
_SAMPLES_PER_REGION = 16


@dataclass(frozen=True)
class Regions:
    """A k-d tree whose leaves are regions. Node ``n`` splits on one axis into children ``2n`` and ``2n + 1``."""

    halvings: int
    axes: list[int]
    cuts: list[float]

    @classmethod
    def dividing(cls, sites: DataFrame) -> "Regions":
        """Build the tree from median splits of up to about a million sampled points. Splits affect only performance."""
        num_sites = max(sites.count(), 1)
        depth = min(
            max(math.ceil(math.log2(num_sites / SITES_PER_REGION)), 1), _MAX_HALVINGS
        )
        sample = (
            sites.select(*AXES)
            .sample(min(1.0, (_SAMPLES_PER_REGION << depth) / num_sites), 0)
            .toArrow()
        )
        points_by_node = {1: np.column_stack(sample.columns)}
        axes = [0]
        splits = [0.0]
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            axes.append(int(np.ptp(points, axis=0).argmax()) if len(points) else 0)
            splits.append(
                float(np.median(points[:, axes[node]])) if len(points) else 0.0
            )
            above_split = points[:, axes[node]] > splits[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~above_split],
                points[above_split],
            )
        return cls(depth, axes, splits)

    def within(self, radius: str) -> Column:
        """Return the IDs of regions that overlap a cube of half-width ``radius`` around the row's ``x, y, z``."""
        axis = f"from_json('{json.dumps(self.axes)}', 'array<int>')[node]"
        split_offset = f"array(x, y, z)[{axis}] - from_json('{json.dumps(self.cuts)}', 'array<double>')[node]"
        children = f"sequence(2 * node + int({split_offset} > {radius}), 2 * node + int({split_offset} > -{radius}))"
        descend_lambda = (
            f"(nodes, level) -> flatten(transform(nodes, node -> {children}))"
        )
        return expr(
            f"aggregate(sequence(1, {self.halvings}), array(1), {descend_lambda})"
        )


def find_nearest_sites(sites: DataFrame, count: int) -> DataFrame:
    """Return ``name, rank, neighbour, distance_km`` for each site's ``count`` nearest neighbours.

    Ties are broken by name, ascending. The search runs once per distinct point. Among co-located sites, only the
    first ``count + 1`` by name can be neighbours. Each point keeps one extra candidate to allow for a self-match.
    """
    normalized_lon = (
        "CASE WHEN abs(lat) = 90 THEN 0 WHEN lon = 180 THEN -180 ELSE lon END AS lon"
    )
    sites = sites.selectExpr("name", "lat", normalized_lon)
    eligible = _top_n(
        sites, count + 1, Window.partitionBy(_POINT_COLUMNS).orderBy("name")
    ).drop("rank")
    candidates = _find_candidate_neighbours(
        truncate_lineage(
            _with_search_radius(
                eligible.withColumns(cartesian_km(*_POINT_COLUMNS)), count
            )
        )
    )

    # Round distances so that values differing only by floating-point error are treated as ties.
    sort_keys = expr("rint(distance_km * 1e9)"), "neighbour"
    top_candidates = _top_n(
        candidates, count + 1, Window.partitionBy(_POINT_COLUMNS).orderBy(*sort_keys)
    ).drop("rank")
    site_candidates = join_lookup(sites, top_candidates, _POINT_COLUMNS).filter(
        "neighbour != name"
    )
    ranked = _top_n(
        site_candidates, count, Window.partitionBy("name").orderBy(*sort_keys)
    )
    return ranked.select("name", "rank", "neighbour", "distance_km")


def _with_search_radius(sites: DataFrame, count: int) -> DataFrame:
    """Add ``reach``, a search radius large enough to contain ``count`` other sites.

    Any choice of sites gives a valid upper bound. Adjacent sites on a Z-order curve give a tight one.
    """
    window = (
        Window.partitionBy("stretch")
        .orderBy("curve", "name")
        .rowsBetween(-count, count)
    )
    kth_distance = get(array_sort(transform("beside", chord_km)), count)
    return (
        sites.withColumn("curve", _z_order())
        .repartitionByRange("curve")
        .withColumn("stretch", spark_partition_id())
        .withColumn("beside", collect_list(struct(*AXES)).over(window))
        .withColumn(
            "reach", coalesce(kth_distance, lit(2 * EARTH_RADIUS_KM)) + MARGIN_KM
        )
        .select(*sites.columns, "reach")
    )


def _find_candidate_neighbours(sites: DataFrame) -> DataFrame:
    """Pair each distinct point with every ``neighbour`` in its search radius, including sites at the point itself."""
    regions = Regions.dividing(sites)
    sites_by_region = sites.select(
        explode(regions.within("0")).alias("region"), struct("*").alias("other")
    )
    query_points = _top_n(sites, 1, Window.partitionBy(_POINT_COLUMNS).orderBy("reach"))
    return (
        query_points.withColumn("region", explode(regions.within("reach")))
        .join(sites_by_region, "region")
        .filter(chord_km(col("other")) <= col("reach"))
        .withColumn("distance_km", distance_km("lat", "lon", "other.lat", "other.lon"))
        .selectExpr(*_POINT_COLUMNS, "other.name AS neighbour", "distance_km")
    )


def _z_order() -> Column:
    """Return the Z-order (Morton) code: three 42-bit coordinates interleaved into a struct of two integers."""

    def interleave_bits(shift: int) -> str:
        # Parsing binary digits as octal spaces them three bits apart.
        axis_bits = [
            f"shiftright(bigint(({axis} + {2**13}) * {2**28}), {shift}) & {2**21 - 1}"
            for axis in AXES
        ]
        return " + ".join(
            f"bigint(conv(bin({bits}), 8, 10)) * {2**i}"
            for i, bits in enumerate(axis_bits)
        )

    return expr(f"struct({interleave_bits(21)}, {interleave_bits(0)})")


def _top_n(df: DataFrame, count: int, window: WindowSpec) -> DataFrame:
    return df.withColumn("rank", row_number().over(window)).filter(f"rank <= {count}")
