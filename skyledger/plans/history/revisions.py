"""Track changes to city coordinates and reading values over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from skyledger.functions.measures import is_finite
from skyledger.functions.utc import period_number
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranks import with_running_sums
from skyledger.operators.readings import deduplicate_readings
from skyledger.operators.series import BLOCK_S, find_runs
from skyledger.schemas import READING_KEY, READING_VALUES
from skyledger.sources.tables import HISTORY


def build_coordinate_versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each city's coordinates, each valid from its first reading until the next version.

    Reverting to earlier coordinates creates a new version. Readings without finite coordinates are skipped.
    """
    readings = deduplicate_readings(history, "latitude", "longitude").filter(
        is_finite("latitude") & is_finite("longitude")
    )
    runs = find_runs(readings, ["city"], ["latitude", "longitude"]).withColumn(
        "versions", lit(1)
    )
    versions = with_running_sums(
        runs, ["city"], "started_at", period_number("started_at", BLOCK_S), ["versions"]
    )
    return versions.selectExpr(
        "city",
        "int(versions_so_far) AS version",
        "latitude",
        "longitude",
        "started_at AS valid_from",
        "followed_at AS valid_to",
        "length AS readings",
    )


def find_conflicting_readings(history: DataFrame) -> DataFrame:
    """Find readings stored with conflicting values, listing the columns that differ in ``changed_columns``.

    Duplicates are rare, so find the duplicate keys first and compare values only for those rows.
    """
    duplicate_keys = (
        history.groupBy(*READING_KEY).count().filter("count > 1").drop("count")
    )
    duplicate_rows = join_lookup(history, duplicate_keys, READING_KEY, "semi")
    versions = duplicate_rows.groupBy(*READING_KEY, *READING_VALUES).agg(
        count("*").alias("copies"),
        F.min("ingestion_time").alias("first"),
        F.max("ingestion_time").alias("last"),
    )
    changed_column_exprs = [
        f"if(min({column}) != max({column}) OR count({column}) NOT IN (0, count(*)), '{column}', NULL)"
        for column in READING_VALUES
    ]
    return (
        versions.groupBy(*READING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first").alias("first_ingested"),
            F.max("last").alias("last_ingested"),
            expr(
                f"concat_ws(',', {', '.join(changed_column_exprs)}) AS changed_columns"
            ),
        )
        .filter("versions > 1")
    )


def location_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each city's coordinate history from its observations."""
    return build_coordinate_versions(HISTORY.read(spark, data_dir))


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observations that arrived with conflicting values, and which columns were revised."""
    return find_conflicting_readings(HISTORY.read(spark, data_dir))
