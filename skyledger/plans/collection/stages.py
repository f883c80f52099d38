"""Intermediate output of each collector stage, for tracing a call through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skyledger.operators import replies
from skyledger.operators.calls import with_request_url
from skyledger.operators.messages import envelope_json
from skyledger.plans.collection.sweep import DRY_RUN_ENDPOINT, sweep_catalog
from skyledger.sources.tables import LOCATIONS, REPLIES


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request URL for each catalog entry, without the API key."""
    return with_request_url(LOCATIONS.read(spark, data_dir), DRY_RUN_ENDPOINT)


def http_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP response for each catalog entry in a dry-run sweep."""
    return sweep_catalog(spark, data_dir).select(
        "name", "lat", "lon", "status", "body", "error"
    )


def paced_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each caller's call count and first and last start times in a dry-run sweep."""
    schedule_aggs = (
        count("*").alias("calls"),
        F.min("start_s").alias("first_s"),
        F.max("start_s").alias("last_s"),
    )
    return sweep_catalog(spark, data_dir).groupBy("caller").agg(*schedule_aggs)


def check_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored reply's failure reason, or null if it is publishable."""
    classified = replies.classify_replies(
        REPLIES.read(spark, data_dir), replies.MINIMAL_BODY_SCHEMA
    )
    return classified.select("reply_id", "sweep_id", "failure")


def attach_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalog coordinates for each stored reply."""
    enriched = replies.with_location(
        REPLIES.read(spark, data_dir), LOCATIONS.read(spark, data_dir)
    )
    return enriched.select("reply_id", "name", "lat", "lon", "listed")


def rain_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored reply's one-hour and three-hour rain values alongside the published value."""
    parsed = replies.with_parsed_body(REPLIES.read(spark, data_dir)).withColumn(
        "rain_mm", replies.rain_with_fallback()
    )
    return parsed.selectExpr(
        "reply_id",
        "reply.rain.`1h` AS rain_1h",
        "reply.rain.`3h` AS rain_3h",
        "rain_mm",
    )


def to_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened envelope for each valid stored reply whose location is in the catalog."""
    return _load_envelopes(spark, data_dir).select(
        "reply_id", "envelope.location.*", "envelope.data.*"
    )


def encode_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON message for each valid stored reply whose location is in the catalog."""
    return _load_envelopes(spark, data_dir).select(
        "reply_id", envelope_json(col("envelope")).alias("value")
    )


def _load_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = replies.with_location(
        REPLIES.read(spark, data_dir), LOCATIONS.read(spark, data_dir)
    )
    valid_replies = replies.classify_replies(enriched).filter(
        "listed AND failure IS NULL"
    )
    return valid_replies.select("reply_id", replies.build_envelope().alias("envelope"))
