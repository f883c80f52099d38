"""Validate the location catalog and reconcile it with the observation history."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnull, lit, translate, when

from skyledger.functions.geo import is_valid_coordinate
from skyledger.operators.joins import join_lookup
from skyledger.sources.catalog import read_catalog
from skyledger.sources.tables import HISTORY, LOCATIONS


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Annotate every catalog entry with the number of ``entries`` that share its name and a validation ``verdict``.

    The verdict is the first of ``no_name``, ``bad_coordinates`` and ``repeated_name`` that applies, or ``ok``.
    """
    duplicate_names = catalog.groupBy("name").count().filter("count > 1")
    entry_count = when(isnull("name"), 0).otherwise(coalesce("count", lit(1)))
    verdict = (
        when(isnull("name"), "no_name")
        .when(~is_valid_coordinate("lat", "lon").eqNullSafe(True), "bad_coordinates")
        .when(entry_count > 1, "repeated_name")
        .otherwise("ok")
    )
    with_counts = join_lookup(catalog, duplicate_names, ["name"], "left")
    return with_counts.select(
        *catalog.columns, entry_count.alias("entries"), verdict.alias("verdict")
    )


def reconcile_catalog(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per name in the catalog or the history, with a reconciliation ``status``.

    A name is ``silent`` if it has no history rows and ``unlisted`` if it has no catalog entry. Otherwise it is
    ``ok`` if any of its last ingested rows matches the coordinates of one of its entries, else
    ``other_coordinates``. For an unlisted city, ``likely_name`` is the catalog name that matches it ignoring
    case, spaces and underscores.
    """
    named_entries = catalog.filter("name IS NOT NULL")
    catalog_points = named_entries.distinct().withColumn("listed", lit(True))
    history_stats = (
        history.selectExpr(
            "city AS name", "latitude AS lat", "longitude AS lon", "ingestion_time"
        )
        .groupBy("name", "lat", "lon")
        .agg(
            count("*").alias("row_count"),
            F.max("ingestion_time").alias("last_ingested"),
        )
        .join(catalog_points, ["name", "lat", "lon"], "left")
        .groupBy("name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max("last_ingested").alias("last_ingested"),
            expr("max(if(listed, last_ingested, NULL)) AS last_at_listed_point"),
        )
    )
    status = expr("""CASE WHEN row_count = 0 THEN 'silent'
                WHEN entries = 0 THEN 'unlisted'
                WHEN last_at_listed_point = last_ingested THEN 'ok'
                ELSE 'other_coordinates' END AS status""")
    name_lookup = named_entries.groupBy(_normalize_name().alias("spelling")).agg(
        F.min("name").alias("listed_as")
    )
    return (
        named_entries.groupBy("name")
        .agg(count("*").alias("entries"))
        .join(history_stats, "name", "full")
        .fillna(0, ["entries", "row_count"])
        .withColumn("spelling", _normalize_name())
        .join(name_lookup, "spelling", "left")
        .withColumn("likely_name", expr("if(entries = 0, listed_as, NULL)"))
        .select("name", "entries", "row_count", "last_ingested", status, "likely_name")
    )


def location_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the location catalog as stored."""
    return read_catalog(spark, LOCATIONS.path(data_dir), "parquet")


def load_location_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog and flag entries that would fail a sweep or produce unusable observations."""
    return validate_catalog(location_catalog(spark, data_dir))


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries with no observations, cities missing from the catalog, and coordinate mismatches."""
    return reconcile_catalog(
        LOCATIONS.read(spark, data_dir), HISTORY.read(spark, data_dir)
    )


def _normalize_name() -> Column:
    # translate() deletes characters that have no replacement. Unlike lower(), it leaves letters outside A-Z unchanged.
    return translate("name", string.ascii_uppercase + " _", string.ascii_lowercase)
