"""Builders for test input rows. All locations and readings are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 1, 1)
START_S = 1_704_067_200
FIXED_NOW = datetime(2024, 2, 1, tzinfo=UTC)
ABSENT = object()

_ids = count(1)


def at(hours: float = 0, seconds: float = 0) -> datetime:
    """Return a naive UTC datetime at the given offset from the start of 2024."""
    return START + timedelta(hours=hours, seconds=seconds)


def place(
    name: str | None = "Port_Example",
    lat: float | None = 41.5,
    lon: float | None = -72.25,
) -> dict:
    return {"name": name, "lat": lat, "lon": lon}


def observation(
    city: str = "Port_Example", event_time: datetime = START, **columns: object
) -> dict:
    """Build a history row. ``ingestion_time`` defaults to one minute after ``event_time``."""
    defaults = {
        "latitude": 41.5,
        "longitude": -72.25,
        "temperature_c": 3.5,
        "precip_mm": 0.0,
        "rain_acc_mm": 0.0,
    }
    ingestion_time = columns.pop("ingestion_time", None) or event_time + timedelta(
        minutes=1
    )
    return {
        "city": city,
        "event_time": event_time,
        "ingestion_time": ingestion_time,
        **defaults,
        **columns,
    }


def envelope(name: object = "Port_Example", **fields: object) -> str:
    """Build the JSON payload of a raw message, omitting fields set to ``ABSENT``."""
    data = {"observationTime": START_S, "temperature": 3.5, "humidity": 81} | fields
    return json.dumps(
        {
            "location": _drop_absent_fields(place(name)),
            "data": _drop_absent_fields(data),
        }
    )


def message(
    value: str | bytes | None, broker_time: datetime = at(seconds=30), **columns: object
) -> dict:
    payload = value.encode() if isinstance(value, str) else value
    return {
        "message_id": next(_ids),
        "topic_partition": 0,
        "broker_time": broker_time,
        "value": payload,
    } | columns


def body(**fields: object) -> str:
    """Build the JSON body of a provider response, omitting fields set to ``ABSENT``."""
    main = {
        "temp": 3.5,
        "feels_like": 1.25,
        "temp_min": 2.0,
        "temp_max": 5.0,
        "humidity": 81,
        "pressure": 1012,
    }
    defaults = {
        "dt": START_S,
        "name": "Elsewhere",
        "main": main,
        "wind": {"speed": 4.5, "deg": 250},
    }
    return json.dumps(
        _drop_absent_fields(
            defaults | {"clouds": {"all": 75}, "visibility": 10000} | fields
        )
    )


def reply(**columns: object) -> dict:
    defaults = {
        "reply_id": next(_ids),
        "sweep_id": 1,
        "name": "Port_Example",
        "fetched_at": at(seconds=20),
        "status": 200,
    }
    return defaults | {"body": body()} | columns


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_history_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return frame(spark, schemas.OBSERVATION, rows)


def make_messages_df(spark: SparkSession, *values: str | bytes | None) -> DataFrame:
    """Build a messages DataFrame from the given payloads, with message IDs starting at 0."""
    return frame(
        spark,
        schemas.MESSAGE,
        [message(value, message_id=i) for i, value in enumerate(values)],
    )


def make_replies_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return frame(spark, schemas.STORED_REPLY, rows)


def make_catalog_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return frame(spark, schemas.LOCATION, rows)


def append_parquet_file(
    directory: Path | str, schema: StructType, rows: Iterable[Mapping]
) -> None:
    """Atomically add a Parquet file to a directory, so running streams never read a partial file."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    temp_path = Path(directory, "_writing")
    pq.write_table(_to_arrow_table(schema, rows), temp_path)
    temp_path.rename(Path(directory, f"part-{next(_ids):08}.parquet"))


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _drop_absent_fields(fields: Mapping) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}
