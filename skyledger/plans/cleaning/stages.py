"""Intermediate output of each cleaning stage, for debugging messages from the raw topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cleaning
from skyledger.operators.messages import encode_observations
from skyledger.plans import REPLAY_CLOCK
from skyledger.schemas import READING_VALUES
from skyledger.sources.tables import RAW_MESSAGES


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to text, or null if it is not valid UTF-8."""
    return cleaning.with_text(RAW_MESSAGES.read(spark, data_dir)).select(
        "message_id", "text"
    )


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's nested fields into columns, before any defaults or filters are applied."""
    flattened = cleaning.with_flat_columns(
        cleaning.with_envelope(decode_payload(spark, data_dir))
    )
    return flattened.select("message_id", "city", *READING_VALUES, "observed_s")


def default_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's two rain columns, with missing values defaulted to 0.0."""
    defaulted = cleaning.with_rain_defaults(flatten_observations(spark, data_dir))
    return defaulted.select("message_id", *cleaning.RAIN_COLUMNS)


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's observation time in Unix seconds and as a timestamp."""
    timestamped = cleaning.with_event_time(flatten_observations(spark, data_dir))
    return timestamped.select("message_id", "observed_s", "event_time")


def ingestion_time(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPLAY_CLOCK
) -> DataFrame:
    """Return each message's broker time and the ingestion time assigned during cleaning."""
    timestamped = cleaning.with_ingestion_time(
        RAW_MESSAGES.read(spark, data_dir), clock
    )
    return timestamped.select("message_id", "broker_time", "ingestion_time")


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that pass the completeness check, with the three required fields."""
    complete = cleaning.drop_incomplete(
        cleaning.with_event_time(flatten_observations(spark, data_dir))
    )
    return complete.select("message_id", "city", "temperature_c", "event_time")


def encode_cleaned(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPLAY_CLOCK
) -> DataFrame:
    """Return the JSON messages that cleaning would publish."""
    return encode_observations(
        cleaning.clean_messages(RAW_MESSAGES.read(spark, data_dir), clock)
    )
