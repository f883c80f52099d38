"""Parse and clean raw messages into flat, typed observations.

Every step is a projection or filter that passes other columns through, so the same code works for batch and
streaming input and requires no shuffle.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, isnull, lit, octet_length, when
from pyspark.sql.types import StructType

from skyledger.functions.json_objects import evaluate_once, parse_object, decode_utf8
from skyledger.functions.utc import clock_or_current_timestamp, from_unix_seconds
from skyledger.schemas import (
    ENVELOPE,
    ENVELOPE_DATA,
    MEASURE_COLUMNS,
    MEASURES,
    OBSERVATION_COLUMNS,
    extend_schema,
)

RAIN_COLUMNS = ("precip_mm", "rain_acc_mm")


def clean_messages(
    messages: DataFrame,
    clock: datetime | None = None,
    keep: Sequence[str] = (),
    measures: Collection[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Return one observation for each message that has a city, a temperature and an event time.

    Malformed messages never fail the job. Duplicates, late rows and implausible values pass through unchanged.
    ``clock`` sets ``ingestion_time`` and defaults to the processing time. ``keep`` lists message columns to retain.
    Selecting fewer ``measures`` skips parsing the others without changing which rows are returned.
    """
    observations = to_observations(with_envelope(with_text(messages), measures), clock)
    return drop_incomplete(observations).select(
        *_existing_columns(observations, OBSERVATION_COLUMNS), *keep
    )


def classify_messages(
    messages: DataFrame,
    clock: datetime | None = None,
    measures: Collection[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Return every message with its observation columns and a rejection ``reason``, which is null if it is valid."""
    reason = (
        when(isnull("value") | (octet_length("value") == 0), "empty")
        .when(isnull("envelope"), "not_object")
        .otherwise(first_missing_field())
    )
    observations = to_observations(with_envelope(with_text(messages), measures), clock)
    return observations.select(
        *messages.columns,
        *_existing_columns(observations, OBSERVATION_COLUMNS),
        reason.alias("reason"),
    )


def to_observations(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add the observation columns derived from ``envelope``, without dropping any rows."""
    return with_ingestion_time(
        with_event_time(with_rain_defaults(with_flat_columns(df))), clock
    )


def with_text(messages: DataFrame) -> DataFrame:
    """Add ``text``, the message value decoded as UTF-8."""
    return messages.withColumn("text", decode_utf8("value"))


def with_envelope(
    df: DataFrame, measures: Collection[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Add ``envelope`` by parsing ``text`` with the envelope schema. It is null if the text is not a JSON object.

    The struct contains the location, observation time, temperature and the fields for the given ``measures``.
    """
    excluded_fields = {
        measure.leaf
        for measure in MEASURES
        if measure.column not in {"temperature_c", *measures}
    }
    schema = extend_schema(
        ENVELOPE,
        data=StructType(
            [field for field in ENVELOPE_DATA if field.name not in excluded_fields]
        ),
    )
    return df.withColumn("envelope", evaluate_once(parse_object("text", schema)))


def with_flat_columns(df: DataFrame) -> DataFrame:
    """Flatten the envelope's fields into top-level columns, unchanged. ``observed_s`` remains in Unix seconds."""
    data_fields = df.schema["envelope"].dataType["data"].dataType.names
    field_paths = {
        "city": "location.name",
        "latitude": "location.lat",
        "longitude": "location.lon",
        **{
            measure.column: f"data.{measure.leaf}"
            for measure in MEASURES
            if measure.leaf in data_fields
        },
        "observed_s": "data.observationTime",
    }
    return df.selectExpr(
        "*", *[f"envelope.{path} AS {column}" for column, path in field_paths.items()]
    )


def with_rain_defaults(df: DataFrame) -> DataFrame:
    """Fill null rain values with zero, because the provider omits them in dry weather. NaN is preserved."""
    return df.withColumns(
        {
            column: coalesce(column, lit(0.0))
            for column in _existing_columns(df, RAIN_COLUMNS)
        }
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null if ``observed_s`` lies outside the years 1-9999."""
    return df.withColumn("event_time", from_unix_seconds(col("observed_s")))


def with_ingestion_time(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add ``ingestion_time`` from ``clock``, defaulting to the processing time."""
    return df.withColumn("ingestion_time", clock_or_current_timestamp(clock))


def drop_incomplete(observations: DataFrame) -> DataFrame:
    """Keep the observations that have a city, a temperature other than NaN, and an event time."""
    return observations.filter(first_missing_field().isNull())


def first_missing_field() -> Column:
    """Return the rejection reason for the first missing required field, or null if all are present."""
    return (
        when(isnull("city"), "no_city")
        .when(isnull("temperature_c") | isnan("temperature_c"), "no_temperature")
        .when(isnull("observed_s"), "no_time")
        .when(isnull("event_time"), "time_out_of_range")
    )


def _existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [column for column in columns if column in df.columns]
