"""Export the stored history to downstream systems as JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from skyledger.functions.json_objects import evaluate_once
from skyledger.functions.measures import null_if_not_finite, is_finite
from skyledger.operators.messages import encode_observations, message_keys
from skyledger.operators.readings import deduplicate_readings, event_date
from skyledger.schemas import DOUBLE, STRING, build_schema
from skyledger.sources.tables import HISTORY
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.workspace import create_scratch_folder

_DOCUMENT_MEASURES = ("temperature_c", "humidity_pct", "wind_speed_ms", "precip_mm")


def republish(history: DataFrame, sink: Topic) -> None:
    """Republish every history row, including duplicates, as its original cleaned message."""
    sink.publish(encode_observations(history))


def build_city_day_documents(history: DataFrame) -> DataFrame:
    """Build one nested record per city and UTC day, with its readings (at most 86,400) sorted by time.

    Coordinates come from the day's latest reading with a finite latitude and longitude. NaN and infinities
    become null, because strict JSON cannot represent them.
    """
    observation = struct(
        unix_seconds("event_time").alias("epoch_s"),
        *[null_if_not_finite(column).alias(column) for column in _DOCUMENT_MEASURES],
    )
    location = when(
        is_finite("latitude") & is_finite("longitude"),
        struct("event_time", "latitude", "longitude"),
    )
    return (
        deduplicate_readings(history, "latitude", "longitude", *_DOCUMENT_MEASURES)
        .groupBy("city", event_date())
        .agg(
            F.max(location).alias("place"),
            count("*").alias("readings"),
            sort_array(collect_list(observation)).alias("observations"),
        )
        .select(
            "city",
            "event_date",
            "place.latitude",
            "place.longitude",
            "readings",
            "observations",
        )
    )


def export_documents(history: DataFrame, path: str) -> DataFrame:
    """Write the city-day documents to a new folder as JSON Lines and read them back."""
    documents = build_city_day_documents(history)
    documents.write.json(path, ignoreNullFields=False)
    return history.sparkSession.read.schema(documents.schema).json(path)


def republish_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the history as cleaned messages, and return them as a new consumer would receive them."""
    topic = FolderTopic(f"{create_scratch_folder(spark, 'republish')}/cleaned")
    republish(HISTORY.read(spark, data_dir), topic)

    message_schema = build_schema(
        city=STRING, temperature_c=DOUBLE, event_time=STRING, ingestion_time=STRING
    )
    return (
        topic.read(spark)
        .select(col("value").cast("string"))
        .withColumn("message", evaluate_once(from_json("value", message_schema)))
        .select("message.*", message_keys(), "value")
        .withColumnsRenamed(
            {"event_time": "event_time_text", "ingestion_time": "ingestion_time_text"}
        )
    )


def export_city_day_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as one nested JSON document per city and day, ready for a document store."""
    return export_documents(
        HISTORY.read(spark, data_dir),
        f"{create_scratch_folder(spark, 'export')}/documents",
    )
