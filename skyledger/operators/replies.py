"""Convert provider replies to raw envelopes in both batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from skyledger.functions.json_objects import evaluate_once, parse_object
from skyledger.operators.joins import join_lookup
from skyledger.operators.messages import envelope_json
from skyledger.schemas import ENVELOPE_DATA, LOCATION, REPLY_BODY, build_schema

PUBLISHED = "published"

# Minimal schema needed to detect a failed call. Extend it with the fields that a job reads.
MINIMAL_BODY_SCHEMA = build_schema(main=build_schema(), wind=build_schema())

# Maps each envelope field, except the two rain fields, to its path in the provider's reply body.
_BODY_PATHS = {
    "observationTime": "dt",
    "temperature": "main.temp",
    "temperatureApparent": "main.feels_like",
    "temperatureMin": "main.temp_min",
    "temperatureMax": "main.temp_max",
    "humidity": "main.humidity",
    "pressureSurfaceLevel": "main.pressure",
    "windSpeed": "wind.speed",
    "windDirection": "wind.deg",
    "windGust": "wind.gust",
    "cloudCover": "clouds.all",
    "visibility": "visibility",
}


def with_parsed_body(replies: DataFrame, schema: StructType = REPLY_BODY) -> DataFrame:
    """Parse the body with ``schema`` into a ``reply`` column, which is null if the body is not a JSON object."""
    return replies.withColumn("reply", evaluate_once(parse_object("body", schema)))


def classify_replies(replies: DataFrame, schema: StructType = REPLY_BODY) -> DataFrame:
    """Add the parsed ``reply`` and a ``failure`` reason, which is null for valid replies."""
    failure = (
        when(isnull("status"), "no_answer")
        .when(col("status").between(400, 599), "http_error")
        .when(isnull("reply"), "bad_body")
        .when(isnull("reply.main"), "no_main")
        .when(isnull("reply.wind"), "no_wind")
    )
    return with_parsed_body(replies, schema).withColumn("failure", failure)


def with_location(replies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join stored replies to the catalog by name, adding ``lat``, ``lon`` and a ``listed`` match flag.

    The catalog is deduplicated to avoid join fan-out, keeping the smallest coordinates per name, nulls last.
    """
    nulls_last = struct(isnull("lat"), "lat", isnull("lon"), "lon")
    locations = catalog.groupBy("name").agg(F.min(nulls_last).alias("place"))
    locations = locations.select(
        "name", "place.lat", "place.lon", lit(True).alias("listed")
    )
    return join_lookup(replies, locations, ["name"], "left").fillna({"listed": False})


def classify_reply_outcomes(replies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each stored reply independently, adding its ``outcome`` and, if published, its message ``value``."""
    outcome = coalesce(
        "failure", when(col("listed"), PUBLISHED).otherwise("unknown_location")
    )
    value = when(outcome == PUBLISHED, envelope_json(build_envelope()))
    classified = classify_replies(with_location(replies, catalog))
    return classified.select(
        *replies.columns, outcome.alias("outcome"), value.alias("value")
    )


def to_raw_messages(enriched_replies: DataFrame) -> DataFrame:
    """Serialize each row as a raw message. The input must have the catalog columns and a parsed ``reply``."""
    return enriched_replies.select(envelope_json(build_envelope()).alias("value"))


def build_envelope() -> Column:
    """Build the ``{location, data}`` struct. The location always comes from the catalog, not the reply body."""
    rain = rain_with_fallback()
    fields = {name: col(f"reply.{path}") for name, path in _BODY_PATHS.items()}
    fields |= {"precipitationIntensity": rain, "rainAccumulation": rain}
    data = struct(*[fields[name].alias(name) for name in ENVELOPE_DATA.names])
    return struct(struct(*LOCATION.names).alias("location"), data.alias("data"))


def rain_with_fallback() -> Column:
    """Return the one-hour rainfall, falling back to the unscaled three-hour total if it is null or zero."""
    rain_1h = col("reply.rain.1h")
    return when(rain_1h != 0, rain_1h).otherwise(col("reply.rain.3h"))
