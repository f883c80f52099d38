"""Split a large catalog into sweeps that are likely to publish successfully."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from skyledger.operators.proximity import catalog_sites
from skyledger.operators.ranks import with_running_sums
from skyledger.operators.replies import MINIMAL_BODY_SCHEMA, classify_replies
from skyledger.sources.tables import LOCATIONS, REPLIES
from skyledger.workspace import truncate_lineage

# Authentication errors, throttling and outages can affect any request, so they don't count against a location.
_NON_LOCATION_FAILURE_SQL = (
    "status IS NULL OR status IN (401, 403, 429) OR status BETWEEN 500 AND 599"
)


def assign_sweeps(
    catalog: DataFrame,
    replies: DataFrame,
    sweep_size: int = 30,
    max_failure_share: float = 0.1,
) -> DataFrame:
    """Assign each valid catalog name to a named ``sweep`` and a 1-based ``position`` within it.

    Publishing a sweep is all-or-nothing, so one repeatedly failing location blocks the rest. A location is
    ``isolated`` in its own sweep if more than ``max_failure_share`` of its answered calls failed. The others are
    assigned in name-hash order, so that a failed sweep does not leave a whole region without data.
    """
    failure_rates = (
        classify_replies(
            replies.filter(f"NOT ({_NON_LOCATION_FAILURE_SQL})"), MINIMAL_BODY_SCHEMA
        )
        .groupBy("name")
        .agg(expr("count(failure) / count(*) AS failure_share"))
    )
    locations = truncate_lineage(
        catalog_sites(catalog)
        .join(failure_rates, "name", "left")
        .selectExpr(
            "*",
            f"(failure_share > {max_failure_share}D) IS TRUE AS isolated",
            "sha2(name, 256) AS lot",
        )
    )
    hash_bucket = expr("int(conv(left(lot, 4), 16, 10))")
    ranked = with_running_sums(
        locations.withColumn("places", lit(1)),
        ["isolated"],
        "lot",
        hash_bucket,
        ["places"],
    )
    return ranked.selectExpr(
        "name",
        "lat",
        "lon",
        "failure_share",
        "isolated",
        f"if(isolated, 'alone-' || places_so_far, 'shared-' || ((places_so_far - 1) div {sweep_size} + 1)) AS sweep",
        f"int(if(isolated, 1, (places_so_far - 1) % {sweep_size} + 1)) AS position",
    )


def sweep_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catalog into sweeps of 30 calls, isolating frequently failing locations so they can't block others."""
    return assign_sweeps(LOCATIONS.read(spark, data_dir), REPLIES.read(spark, data_dir))
