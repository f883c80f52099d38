"""Parallel, rate-limited provider API requests for each catalog entry."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import DOUBLE, INT, LOCATION, STRING, extend_schema
from skyledger.sources.provider import (
    Clock,
    MissingAccessKey,
    Reply,
    SendFn,
    Transport,
    WallClock,
)

CALL_SCHEMA = extend_schema(
    LOCATION,
    url=STRING,
    status=INT,
    body=STRING,
    error=STRING,
    caller=INT,
    start_s=DOUBLE,
)


@dataclass(frozen=True)
class RateLimit:
    """Rate limit and concurrency settings for one sweep of the catalog.

    Tasks share no state, so the rate limit is split evenly across ``callers`` and their first requests are
    staggered. Adding callers hides provider latency but never raises the overall rate. The default is the
    minimum number needed to sustain the rate even if every request times out.
    """

    seconds_per_call: float = 3.0
    callers: int | None = None
    timeout_s: float = 10.0
    clock: Callable[[], Clock] = WallClock

    def __post_init__(self) -> None:
        if self.seconds_per_call <= 0 or self.timeout_s <= 0 or self.caller_count < 1:
            raise ValueError(
                "A sweep needs a positive pause, a positive timeout and at least one caller."
            )

    @property
    def caller_count(self) -> int:
        return (
            math.ceil(self.timeout_s / self.seconds_per_call)
            if self.callers is None
            else self.callers
        )


def with_request_url(catalog: DataFrame, endpoint: str) -> DataFrame:
    """Add a request ``url`` with the entry's coordinates and metric units. It never includes the access key."""
    coordinates = [
        concat(lit(f"{axis}="), col(axis).cast("string")) for axis in ("lat", "lon")
    ]
    query = concat_ws("&", *coordinates, lit("units=metric"))
    return catalog.withColumn(
        "url", concat(lit(endpoint + ("&" if "?" in endpoint else "?")), query)
    )


def call_provider(
    requests: DataFrame, transport: Transport, rate_limit: RateLimit
) -> DataFrame:
    """Send each request once, without retries, and return one row per request, including failures.

    Every action on the result calls the provider again, so write it once and read it back. Keep speculative
    execution disabled, because a duplicate task attempt would use that task's share of the rate limit twice.
    """
    prepared, send = transport.prepare(requests)
    arrow_schema = to_arrow_schema(CALL_SCHEMA)

    def send_throttled_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        clock = rate_limit.clock()
        next_call_s = partition_id * rate_limit.seconds_per_call
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                start_s = clock.wait_until(next_call_s)
                next_call_s = (
                    start_s + rate_limit.caller_count * rate_limit.seconds_per_call
                )
                row.update(
                    _try_send(send, row, rate_limit.timeout_s)._asdict(),
                    caller=partition_id,
                    start_s=start_s,
                )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return prepared.repartition(rate_limit.caller_count).mapInArrow(
        send_throttled_requests, CALL_SCHEMA
    )


def _try_send(send: SendFn, request: Mapping[str, Any], timeout_s: float) -> Reply:
    try:
        return send(request, timeout_s)
    except MissingAccessKey:
        raise
    except Exception as exc:
        # Record only the exception type: the message may contain the URL and leak the access key.
        return Reply(error=type(exc).__name__)
