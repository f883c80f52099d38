"""Observation schemas for each pipeline stage: provider response, raw envelope and cleaned row."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with new fields appended and the types of matching fields replaced."""
    return build_schema(**{field.name: field.dataType for field in schema} | fields)


class Measure(NamedTuple):
    """A measured quantity: its cleaned column name, its field name in the envelope's ``data``, and its type."""

    column: str
    leaf: str
    dtype: DataType


# The wire format of both topics. Consumers depend on these names and on their order.
MEASURES = (
    Measure("temperature_c", "temperature", DOUBLE),
    Measure("feels_like_c", "temperatureApparent", DOUBLE),
    Measure("temperature_min_c", "temperatureMin", DOUBLE),
    Measure("temperature_max_c", "temperatureMax", DOUBLE),
    Measure("humidity_pct", "humidity", INT),
    Measure("pressure_hpa", "pressureSurfaceLevel", INT),
    Measure("wind_speed_ms", "windSpeed", DOUBLE),
    Measure("wind_direction_deg", "windDirection", INT),
    Measure("wind_gust_ms", "windGust", DOUBLE),
    Measure("precip_mm", "precipitationIntensity", DOUBLE),
    Measure("rain_acc_mm", "rainAccumulation", DOUBLE),
    Measure("cloud_cover_pct", "cloudCover", INT),
    Measure("visibility_m", "visibility", INT),
)
MEASURE_COLUMNS = tuple(measure.column for measure in MEASURES)

READING_KEY = ("city", "event_time")
READING_VALUES = ("latitude", "longitude", *MEASURE_COLUMNS)

LOCATION = build_schema(name=STRING, lat=DOUBLE, lon=DOUBLE)

# The subset of fields parsed from the provider's JSON response body.
REPLY_BODY = build_schema(
    dt=LONG,
    main=build_schema(
        temp=DOUBLE,
        feels_like=DOUBLE,
        temp_min=DOUBLE,
        temp_max=DOUBLE,
        humidity=INT,
        pressure=INT,
    ),
    wind=build_schema(speed=DOUBLE, deg=INT, gust=DOUBLE),
    rain=build_schema(**{"1h": DOUBLE, "3h": DOUBLE}),
    clouds=build_schema(all=INT),
    visibility=INT,
)

STORED_REPLY = build_schema(
    reply_id=LONG,
    sweep_id=LONG,
    name=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
    error=STRING,
)

ENVELOPE_DATA = build_schema(
    observationTime=LONG, **{measure.leaf: measure.dtype for measure in MEASURES}
)
ENVELOPE = build_schema(location=LOCATION, data=ENVELOPE_DATA)

MESSAGE = build_schema(
    message_id=LONG, topic_partition=INT, broker_time=TIMESTAMP, value=BinaryType()
)

UNSTAMPED_OBSERVATION = build_schema(
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    **{measure.column: measure.dtype for measure in MEASURES},
    event_time=TIMESTAMP,
)
OBSERVATION = extend_schema(UNSTAMPED_OBSERVATION, ingestion_time=TIMESTAMP)
OBSERVATION_COLUMNS = tuple(OBSERVATION.names)
