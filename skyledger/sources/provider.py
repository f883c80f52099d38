"""Transports for the weather provider's API, and clocks for rate limiting requests."""

import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from skyledger.operators.joins import join_lookup


class Reply(NamedTuple):
    """The result of a request. ``error`` holds the failure type if no response was received."""

    status: int | None = None
    body: str | None = None
    error: str | None = None


SendFn = Callable[[Mapping[str, Any], float], Reply]
"""Sends one request from an executor, given the request row and a timeout in seconds."""


class Transport(Protocol):
    """Interface for fetching replies from the provider."""

    def prepare(self, requests: DataFrame) -> tuple[DataFrame, SendFn]:
        """Return the requests with any extra columns needed to send them, and a function that sends one."""


class MissingAccessKey(RuntimeError):
    """Raised when the executor has no access key, since every request in the sweep would fail."""


@dataclass(frozen=True)
class HttpTransport:
    """Calls the provider over HTTP.

    The access key is read from the executor's environment at request time, so it never appears in a query plan,
    task or column. It is also redacted from any response body that echoes it.
    """

    key_variable: str = "WEATHER_API_KEY"

    def prepare(self, requests: DataFrame) -> tuple[DataFrame, SendFn]:
        return requests, self.send

    def send(self, request: Mapping[str, Any], timeout_s: float) -> Reply:
        key = os.environ.get(self.key_variable)
        if not key:
            raise MissingAccessKey(
                f"Set {self.key_variable} in the environment of the executors."
            )
        quoted_key = urllib.parse.quote(key, safe="")
        try:
            response = urllib.request.urlopen(
                f"{request['url']}&appid={quoted_key}", timeout=timeout_s
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", errors="replace")
            return Reply(
                response.status, body.replace(key, "[key]").replace(quoted_key, "[key]")
            )


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the latest stored reply for each location, to dry-run a sweep without network access.

    Recorded replies are joined to the requests, so each is sent only to the task that needs it.
    """

    replies: DataFrame

    def prepare(self, requests: DataFrame) -> tuple[DataFrame, SendFn]:
        latest_reply = F.max(struct("fetched_at", "reply_id", *Reply._fields)).alias(
            "newest"
        )
        recordings = self.replies.groupBy("name").agg(latest_reply)
        recordings = recordings.select(
            "name", "newest.reply_id", *[f"newest.{field}" for field in Reply._fields]
        )
        return join_lookup(requests, recordings, ["name"], "left"), _replay_reply


def _replay_reply(request: Mapping[str, Any], timeout_s: float) -> Reply:
    if request["reply_id"] is None:
        return Reply(error="NoReply")
    return Reply(request["status"], request["body"], request["error"])


class Clock(Protocol):
    """Measures elapsed seconds since the clock was created."""

    def wait_until(self, target_s: float) -> float:
        """Wait until at least ``target_s`` seconds have elapsed, and return the elapsed time."""


class WallClock:
    """A clock that sleeps in real time."""

    def __init__(self) -> None:
        self._origin = time.monotonic()

    def wait_until(self, target_s: float) -> float:
        while (now := time.monotonic() - self._origin) < target_s:
            time.sleep(target_s - now)
        return now


class SimulatedClock:
    """A clock that advances without sleeping, so a dry run produces a sweep's schedule immediately."""

    def __init__(self) -> None:
        self._now = 0.0

    def wait_until(self, target_s: float) -> float:
        self._now = max(self._now, target_s)
        return self._now
