"""Tests for collection, from the catalog to raw messages. No test opens a network connection."""

import io
import json
import time
import urllib.error
import urllib.request
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from urllib.response import addinfourl

import pytest

from skyledger.operators.calls import RateLimit, with_request_url
from skyledger.operators.cleaning import clean_messages
from skyledger.operators.replies import classify_reply_outcomes
from skyledger.plans.collection.stages import paced_sweep
from skyledger.plans.collection.sweep import stage_sweep, sweep_catalog
from skyledger.sources.catalog import read_catalog
from skyledger.sources.provider import (
    HttpTransport,
    Reply,
    SendFn,
    SimulatedClock,
    WallClock,
)
from skyledger.sources.tables import LOCATIONS
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.rows import (
    INF,
    NAN,
    START_S,
    at,
    body,
    make_catalog_df,
    place,
    make_replies_df,
    reply,
)

ENDPOINT = "https://weather.example/current"
NO_WAIT_RATE_LIMIT = RateLimit(callers=2, clock=SimulatedClock)

# Dummy API key for tests; not valid with any provider.
MADE_UP_KEY = "made-up/key"


@dataclass
class FunctionTransport:
    send: SendFn

    def prepare(self, requests):
        return requests, self.send


def test_envelope_preserves_nulls_and_uses_catalog_location(spark):
    catalog = make_catalog_df(
        spark, place(lat=None), place(lat=50.0), place(), place(lon=None)
    )
    [(value,)] = to_tuples(
        classify_reply_outcomes(make_replies_df(spark, reply()), catalog).select(
            "value"
        )
    )
    assert json.dumps(json.loads(value)) == json.dumps(
        {
            "location": {"name": "Port_Example", "lat": 41.5, "lon": -72.25},
            "data": {
                "observationTime": START_S,
                "temperature": 3.5,
                "temperatureApparent": 1.25,
                "temperatureMin": 2.0,
                "temperatureMax": 5.0,
                "humidity": 81,
                "pressureSurfaceLevel": 1012,
                "windSpeed": 4.5,
                "windDirection": 250,
                "windGust": None,
                "precipitationIntensity": None,
                "rainAccumulation": None,
                "cloudCover": 75,
                "visibility": 10000,
            },
        }
    )


def test_non_finite_numbers_and_lookalike_names_round_trip_through_raw_topic(spark):
    names = ["NaN", "-Infinity", 'x":"NaN']
    replies = make_replies_df(
        spark,
        *[
            reply(name=n, body=body(main={"temp": -INF}, wind={"gust": NAN}))
            for n in names
        ],
    )
    cleaned = clean_messages(
        classify_reply_outcomes(replies, make_catalog_df(spark, *map(place, names)))
    )
    assert_rows_equal(
        cleaned.select("city", "temperature_c", "wind_gust_ms"),
        [(name, -INF, NAN) for name in names],
    )


def test_request_urls_omit_null_coordinates(spark):
    catalog = make_catalog_df(
        spark, place(), place(lat=None), place(lat=None, lon=None)
    )
    queries = [
        "lat=41.5&lon=-72.25&units=metric",
        "lon=-72.25&units=metric",
        "units=metric",
    ]
    assert_rows_equal(
        with_request_url(catalog, ENDPOINT).select("url"),
        [(f"{ENDPOINT}?{query}",) for query in queries],
    )


def test_sweep_respects_rate_limit(spark, data_dir):
    starts_by_caller = defaultdict(list)
    for caller, start_s in sorted(
        to_tuples(sweep_catalog(spark, data_dir).select("caller", "start_s"))
    ):
        starts_by_caller[caller].append(start_s)
    all_starts = sorted(
        start for starts in starts_by_caller.values() for start in starts
    )

    assert (
        len(starts_by_caller) > 1
        and len(all_starts) == LOCATIONS.read(spark, data_dir).count()
    )
    assert all(
        later - earlier >= 3 * len(starts_by_caller)
        for starts in starts_by_caller.values()
        for earlier, later in pairwise(starts)
    )
    assert all(later - earlier >= 3 for earlier, later in pairwise(all_starts))
    assert_rows_equal(
        paced_sweep(spark, data_dir),
        [
            (caller, len(starts), starts[0], starts[-1])
            for caller, starts in starts_by_caller.items()
        ],
    )


def test_rereading_staged_sweep_does_not_resend_requests(spark, tmp_path):
    log_path = tmp_path / "calls.log"

    def send(request, timeout_s):
        with log_path.open("a") as log_file:
            log_file.write(f"{request['name']} {timeout_s}\n")
        return Reply(200, "{}")

    catalog = make_catalog_df(spark, place("A"), place("A"), place("B"))
    staged = stage_sweep(
        catalog,
        ENDPOINT,
        FunctionTransport(send),
        f"{tmp_path}/staged",
        NO_WAIT_RATE_LIMIT,
    )
    assert staged.count() == len(staged.collect()) == 3
    assert sorted(log_path.read_text().splitlines()) == ["A 10.0", "A 10.0", "B 10.0"]


def test_transport_failure_is_recorded_without_exception_message(spark, tmp_path):
    def send(request, timeout_s):
        raise TimeoutError(f"{request['url']}&appid={MADE_UP_KEY}")

    staged = stage_sweep(
        make_catalog_df(spark, place()),
        ENDPOINT,
        FunctionTransport(send),
        f"{tmp_path}/s",
        NO_WAIT_RATE_LIMIT,
    )
    assert_rows_equal(
        staged.select("status", "body", "error"), [(None, None, "TimeoutError")]
    )
    assert MADE_UP_KEY not in repr(to_tuples(staged))


def test_http_transport_adds_api_key_on_send_and_redacts_it_from_reply(monkeypatch):
    calls = []

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        if "lat=1" in url:
            return addinfourl(io.BytesIO('{"name": "Café"}'.encode()), {}, url, 200)
        raise urllib.error.HTTPError(
            url, 401, "Unauthorized", {}, io.BytesIO(f"bad key {MADE_UP_KEY}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("WEATHER_API_KEY", MADE_UP_KEY)
    assert HttpTransport().send({"url": f"{ENDPOINT}?lat=1"}, 4.0) == Reply(
        200, '{"name": "Café"}'
    )
    assert HttpTransport().send({"url": f"{ENDPOINT}?lat=2"}, 4.0) == Reply(
        401, "bad key [key]"
    )
    assert calls[0] == (f"{ENDPOINT}?lat=1&appid=made-up%2Fkey", 4.0)


def test_api_key_is_read_from_executor_environment(spark, tmp_path, monkeypatch):
    # A data URL returns its own payload, so it echoes the query string without a network connection.
    catalog = make_catalog_df(spark, place())
    echo_url = "data:,"
    transport = HttpTransport("MADE_UP_KEY")
    with pytest.raises(Exception, match="Set MADE_UP_KEY"):
        stage_sweep(
            catalog, echo_url, transport, f"{tmp_path}/without", NO_WAIT_RATE_LIMIT
        )

    monkeypatch.setitem(spark.sparkContext.environment, "MADE_UP_KEY", MADE_UP_KEY)
    staged = stage_sweep(
        catalog, echo_url, transport, f"{tmp_path}/with", NO_WAIT_RATE_LIMIT
    )
    query = "?lat=41.5&lon=-72.25&units=metric"
    assert_rows_equal(
        staged.select("url", "body", "error"),
        [(echo_url + query, f"{query}&appid=[key]", None)],
    )


def test_wall_clock_blocks_until_target_time():
    start_time, clock = time.monotonic(), WallClock()
    assert clock.wait_until(0.05) >= 0.05
    assert time.monotonic() - start_time >= 0.05


@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        ("csv", 'name,lat,lon\n"Old ""Pier"", East",1.5,-2\n Spaced ,,3\n'),
        (
            "json",
            '{"name": "Old \\"Pier\\", East", "lat": 1.5, "lon": -2}\n{"lon": 3, "name": " Spaced "}\n',
        ),
    ],
)
def test_read_catalog_preserves_csv_and_json_values(spark, tmp_path, file_format, text):
    (tmp_path / "catalog").write_text(text)
    catalog = read_catalog(spark, f"{tmp_path}/catalog", file_format)
    assert_rows_equal(
        catalog, [('Old "Pier", East', 1.5, -2.0), (" Spaced ", None, 3.0)]
    )
