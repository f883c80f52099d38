"""Parse and audit the provider's raw reply bodies, as received before the collector transforms them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from skyledger.functions.utc import from_unix_seconds, seconds_between, utc_date
from skyledger.operators.ranks import compute_medians, value_bucket
from skyledger.operators.replies import (
    MINIMAL_BODY_SCHEMA,
    classify_replies,
    rain_with_fallback,
    with_parsed_body,
)
from skyledger.schemas import LONG, REPLY_BODY, extend_schema, build_schema
from skyledger.sources.tables import REPLIES
from skyledger.workspace import truncate_lineage, save, create_scratch_folder


def flatten_replies(replies: DataFrame) -> DataFrame:
    """Flatten each reply's 14 leaf fields into columns, regardless of status, keeping both raw rain values."""
    return with_parsed_body(replies).selectExpr(
        "reply_id",
        "name",
        "reply.dt",
        "reply.main.*",
        "reply.wind.*",
        "reply.rain.`1h` AS rain_1h",
        "reply.rain.`3h` AS rain_3h",
        "reply.clouds.all AS clouds_all",
        "reply.visibility",
    )


def audit_rain_sources(replies: DataFrame) -> DataFrame:
    """Count valid replies and sum their published rainfall by day and rain source.

    The collector falls back to the three-hour total when the hourly value is missing (``three_hour``) or zero
    (``three_hour_over_zero``), converts an hourly zero with no fallback to null (``zero_lost``) and ignores
    snow. This audit measures the impact of each behavior.
    """
    rain_source = expr("""CASE WHEN reply.rain.`1h` != 0 THEN 'one_hour'
                WHEN reply.rain.`1h` = 0 AND reply.rain.`3h` IS NOT NULL THEN 'three_hour_over_zero'
                WHEN reply.rain.`3h` IS NOT NULL THEN 'three_hour'
                WHEN reply.rain.`1h` = 0 THEN 'zero_lost'
                ELSE 'unreported' END AS source""")
    return (
        classify_replies(
            replies,
            extend_schema(
                MINIMAL_BODY_SCHEMA,
                rain=REPLY_BODY["rain"].dataType,
                snow=build_schema(),
            ),
        )
        .filter("failure IS NULL")
        .groupBy(utc_date("fetched_at").alias("fetch_date"), rain_source)
        .agg(
            count("*").alias("replies"),
            F.sum(rain_with_fallback()).alias("rain_mm"),
            count("reply.snow").alias("snow_replies"),
        )
    )


def measure_redundant_polls(replies: DataFrame) -> DataFrame:
    """Compute each location's share of successful polls with no new data, and median observation age at first fetch."""
    observations = truncate_lineage(
        classify_replies(
            replies.filter("name IS NOT NULL"),
            extend_schema(MINIMAL_BODY_SCHEMA, dt=LONG),
        )
        .withColumn("observed_at", from_unix_seconds(col("reply.dt")))
        .filter("failure IS NULL AND observed_at IS NOT NULL")
        .groupBy("name", "observed_at")
        .agg(
            count("*").alias("polls"),
            seconds_between("observed_at", F.min("fetched_at")).alias("age_s"),
        )
    )
    poll_counts = observations.groupBy("name").agg(F.sum("polls").alias("polls"))
    median_ages = compute_medians(
        observations, ["name"], "age_s", value_bucket("age_s", relative_width=0.1)
    )
    return poll_counts.join(median_ages, "name").selectExpr(
        "name",
        "polls",
        "n AS observations",
        "(polls - n) / polls AS wasted_share",
        "median AS median_age_s",
    )


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored replies and write them to a typed table."""
    return save(
        flatten_replies(REPLIES.read(spark, data_dir)),
        f"{create_scratch_folder(spark, 'replies')}/typed",
    )


def rain_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much published rain comes from three-hour totals, and how often zeros and snow are dropped."""
    return audit_rain_sources(REPLIES.read(spark, data_dir))


def unchanged_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redundant polls per location, to help tune the polling frequency against the API quota."""
    return measure_redundant_polls(REPLIES.read(spark, data_dir))
