"""Redundancy analysis of the observation network: nearest neighbours, clustering and correlation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr

from skyledger.operators.components import with_component
from skyledger.operators.joins import join_lookup
from skyledger.operators.nearest import find_nearest_sites
from skyledger.operators.proximity import (
    POINTS_PER_CELL,
    catalog_sites,
    find_site_pairs,
    find_neighbourhoods,
)
from skyledger.plans.spatial.paired_series import shared_hours, build_weekly_series
from skyledger.sources.tables import HISTORY, LOCATIONS
from skyledger.workspace import truncate_lineage


def cluster_sites(
    catalog: DataFrame, link_km: float = 40.0, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Link sites within ``link_km`` and return each site's connected component and number of direct ``links``.

    Each cluster takes its alphabetically first site name. Sites in the same small cell form a clique and are
    collapsed into one graph node, so graph size is bounded by the Earth's surface area rather than catalog size.
    """
    sites = catalog_sites(catalog)
    neighbourhoods = find_neighbourhoods(sites, link_km, points_per_cell)
    site_nodes = truncate_lineage(
        sites.join(neighbourhoods.points, ["lat", "lon"]).withColumnRenamed(
            "clique", "node"
        )
    )
    patches = (
        site_nodes.selectExpr("explode(patches) AS patch", "node")
        .groupBy("patch")
        .agg(count("*").alias("sites"), F.min("node").alias("linked_node"))
    )
    adjacency = (
        neighbourhoods.cover.join(patches, "patch")
        .groupBy("point")
        .agg(
            expr("sum(sites) - 1 AS links"),
            collect_set("linked_node").alias("linked_nodes"),
        )
    )
    site_links = truncate_lineage(site_nodes.join(adjacency, "point"))
    labelled = with_component(
        site_links.select("name", "links", "node"),
        site_links.selectExpr("node AS a", "explode(linked_nodes) AS b"),
    )
    clusters = labelled.groupBy("component").agg(
        F.min("name").alias("cluster_name"), count("*").alias("cluster_size")
    )
    return join_lookup(labelled, clusters, ["component"]).select(
        "name", "cluster_name", "cluster_size", "links"
    )


def correlate_neighbours(
    catalog: DataFrame, history: DataFrame, radius_km: float = 50.0, min_hours: int = 24
) -> DataFrame:
    """Correlate hourly temperatures for each pair of sites within ``radius_km``, over their shared hours.

    ``correlation`` is the Pearson coefficient, or null if either series is constant over those hours.
    """
    pairs = truncate_lineage(
        find_site_pairs(catalog_sites(catalog), radius_km)
    ).withColumnRenamed("name", "city")
    correlation = "least(greatest(try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), -1), 1)"
    return (
        shared_hours(build_weekly_series(history), pairs)
        .withColumnsRenamed(
            {"city": "name_a", "neighbour": "name_b", "mean_c": "a", "neighbour_c": "b"}
        )
        .groupBy("name_a", "name_b", "distance_km")
        .agg(
            count("*").alias("shared_hours"),
            expr(
                f"if(min(a) < max(a) AND min(b) < max(b), {correlation}, NULL) AS correlation"
            ),
            expr("avg(abs(a - b)) AS mean_abs_diff_c"),
        )
        .filter(col("shared_hours") >= min_hours)
    )


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's five nearest neighbours, to use as fallbacks when it stops reporting."""
    return find_nearest_sites(catalog_sites(LOCATIONS.read(spark, data_dir)), count=5)


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalog sites by proximity so that collectors can be assigned by area."""
    return cluster_sites(LOCATIONS.read(spark, data_dir))


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure temperature correlation between nearby sites to identify redundant API calls."""
    return correlate_neighbours(
        LOCATIONS.read(spark, data_dir), HISTORY.read(spark, data_dir)
    )
