"""Generate a small dataset of mostly edge cases. All names, readings and corrupted messages are synthetic.

Values and timestamps are drawn from short lists, so ties and exact boundary values are common. The data is skewed:
one city has a third of the rows, and locations cluster around the antimeridian and the North Pole.
"""

import random
from datetime import datetime, timedelta

from skyledger.sources.tables import (
    HISTORY,
    LOCATIONS,
    MESH_PRESSURES,
    RAW_MESSAGES,
    REPLIES,
)
from tests.support.rows import (
    ABSENT,
    INF,
    NAN,
    append_parquet_file,
    body,
    envelope,
    message,
    observation,
    place,
    reply,
)

PLACES = {
    "Busy_Bay": (10.0, 179.9),
    "busy bay": (10.0, 179.9),
    "": (10.1, -179.95),
    " ": (9.9, 180.0),
    "NaN": (10.2, -179.8),
    'Quote"d,\\Town': (10.45, -179.6),
    "Café": (89.9, 0.0),
    "Café": (89.85, 170.0),
    "\U0001f327": (89.95, -100.0),
    "Ｗide": (89.8, 60.0),
    "Lone": (-33.3, 18.4),
}
SKEWED_CITY = "Busy_Bay"

_FIRST_DAY = datetime(2024, 2, 27)
_EDGE_CASE_TIMES = (
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
    datetime(1, 1, 2),
    datetime(9999, 12, 30),
)
_DELAYS_S = (
    0,
    0.25,
    60,
    60,
    60,
    1800,
    3600,
    3600.001,
    7200,
    86_400,
    86_400.001,
    200_000,
    -5,
)
_TEMPERATURES = (
    -90.0,
    -90.5,
    -12.5,
    -0.5,
    0.0,
    1.0,
    2.0,
    10.1,
    20.1,
    25.0,
    60.0,
    290.0,
    1e30,
    INF,
    -INF,
)


def write_edge_case_tables(data_dir: str, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        LOCATIONS: _make_catalog(),
        HISTORY: _make_history(rng),
        RAW_MESSAGES: _generate_messages(rng),
    }
    for table, rows in (tables | {REPLIES: _replies(rng)}).items():
        rng.shuffle(rows)
        for part in (rows[0::2], rows[1::2]):
            append_parquet_file(table.path(data_dir), table.schema, part)


def write_empty_tables(data_dir: str) -> None:
    for table in (LOCATIONS, HISTORY, MESH_PRESSURES, RAW_MESSAGES, REPLIES):
        append_parquet_file(table.path(data_dir), table.schema, [])


def _make_catalog() -> list[dict]:
    entries = [
        place(name, *point) for name, point in PLACES.items() if name != "busy bay"
    ]
    colocated = [place(f"Twin_{i}", *PLACES[SKEWED_CITY]) for i in range(8)]
    duplicates = [
        place(SKEWED_CITY, *PLACES[SKEWED_CITY]),
        place("Lone", -33.3, None),
        place("Lone", 5.0, 5.0),
    ]
    return [
        *entries,
        *colocated,
        *duplicates,
        place(None),
        place("Off", 91.0, 0.0),
        place("Lost", None),
        place("Void", NAN),
    ]


def _random_city(rng: random.Random) -> str:
    return SKEWED_CITY if rng.random() < 0.3 else rng.choice(list(PLACES))


def _random_timestamp(rng: random.Random, first_day: int, days: int) -> datetime:
    half_hours = rng.randrange(48 * first_day, 48 * (first_day + days))
    return _FIRST_DAY + timedelta(
        minutes=30 * half_hours, seconds=rng.choice((0, 0, 0, 1, -1))
    )


def _make_history(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(4000):
        city = _random_city(rng)
        event_time = _random_timestamp(rng, 0, 11)
        if city in ("Lone", "NaN") and event_time.day in (2, 3, 4, 7, 8, 9):
            continue
        ingestion_time = event_time + timedelta(seconds=rng.choice(_DELAYS_S))
        if rng.random() < 0.005:
            event_time = rng.choice(_EDGE_CASE_TIMES)
        row = observation(
            city,
            event_time,
            ingestion_time=ingestion_time,
            **_random_measurements(rng, city, event_time),
        )
        rows += [row] * rng.choice((1, 1, 1, 2))
        if rng.random() < 0.2:
            column, value = rng.choice(
                list(_random_measurements(rng, city, event_time).items())
            )
            rows.append(row | {column: value})
    return rows


def _random_measurements(rng: random.Random, city: str, event_time: datetime) -> dict:
    choice = rng.choice
    latitude, longitude = (
        PLACES[city]
        if rng.random() < 0.97
        else choice(((None, 1.0), (NAN, INF), (-0.5, -0.5)))
    )
    is_stuck = city == "Lone" and event_time.day != 5
    return {
        "latitude": latitude,
        "longitude": longitude,
        "temperature_c": (
            4.25
            if is_stuck
            else choice((choice(_TEMPERATURES), round(rng.gauss(4, 4), 2)))
        ),
        "feels_like_c": choice((None, NAN, -0.0, 0.0, 1.5)),
        "temperature_min_c": choice((None, 1.0, 5.0, INF)),
        "temperature_max_c": choice((None, 1.0, 5.0, NAN)),
        "humidity_pct": choice((None, 0, 1, 55, 80, 100, 250, -(2**31))),
        "pressure_hpa": choice((None, 0, 850, 990, 1013, 1020, 1100, 1101, -(2**31))),
        "wind_speed_ms": choice(
            (
                choice((None, NAN, -1.0, 0.0, 0.5, 3.0, 10.0, 115.0)),
                rng.weibullvariate(5, 2),
            )
        ),
        "wind_direction_deg": choice(
            (None, 0, 22, 23, 180, 337, 338, 360, 999, 2**31 - 1)
        ),
        "wind_gust_ms": choice((None, None, NAN, 2.0, 12.0, INF)),
        "precip_mm": choice((0.0,) * 10 + (NAN, -1.0, 0.25, 3.0, 400.0, 400.5)),
        "rain_acc_mm": choice((0.0, 0.25)),
        "cloud_cover_pct": choice((None, -1, 0, 40, 100)),
        "visibility_m": choice((None, -1, 0, 10_000)),
    }


def _generate_messages(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    for _ in range(1500):
        event_time = _random_timestamp(rng, 9, 10)
        epoch_s = int((event_time - datetime(1970, 1, 1)).total_seconds())
        edge_case_time = choice(
            (
                None,
                ABSENT,
                str(epoch_s),
                epoch_s * 1000 + 999,
                str(epoch_s * 1000),
                2**63,
                0,
                -1,
                1.0,
            )
        )
        text = envelope(
            choice((_random_city(rng),) * 12 + (None, ABSENT, 7)),
            observationTime=choice((epoch_s,) * 5 + (edge_case_time,)),
            temperature=choice(
                (
                    *_TEMPERATURES,
                    3,
                    3,
                    None,
                    ABSENT,
                    NAN,
                    "3.5",
                    "-7",
                    "1e1",
                    "Infinity",
                    True,
                )
            ),
            Temperature=choice((ABSENT, ABSENT, 8.5, "8.5")),
            humidity=choice((81, 81, 81.0, "81", 3_000_000_000, None, [1])),
            windGust=choice((None, None, NAN, "NaN", {"gust": 1})),
            precipitationIntensity=choice((ABSENT, None, 0, 0.5, NAN)),
        )
        broker_time = event_time + timedelta(seconds=choice(_DELAYS_S))
        for resend_delay_s in (0, 3000)[: choice((1, 1, 2))]:
            sent_at = broker_time + timedelta(seconds=resend_delay_s)
            rows.append(
                message(
                    _corrupt_json(rng, text), sent_at, topic_partition=choice((0, 1))
                )
            )
    return rows


def _replies(rng: random.Random) -> list[dict]:
    choice, rows = rng.choice, []
    for _ in range(900):
        fetched_at = _random_timestamp(rng, 1, 2) + timedelta(
            seconds=choice((0, 2.999, 3, 6, 599))
        )
        epoch_s = (
            int((fetched_at - datetime(1970, 1, 1)).total_seconds()) // 7200 * 7200
        )
        text = body(
            dt=choice((epoch_s,) * 8 + (ABSENT, str(epoch_s), epoch_s * 1000)),
            main=choice(
                ({"temp": choice((*_TEMPERATURES, NAN, "1")), "humidity": 81.0},) * 20
                + ({}, None, 5, ABSENT)
            ),
            wind=choice(({"speed": 4, "gust": NAN},) * 20 + ({}, None, [], ABSENT)),
            rain=choice(
                (
                    ABSENT,
                    None,
                    {},
                    3,
                    {"1h": 0.5},
                    {"1h": 0},
                    {"3h": 0},
                    {"1h": 0, "3h": 2.25},
                    {"1h": "1"},
                )
            ),
            snow=choice((ABSENT, None, {}, {"1h": 1}, "some")),
        )
        payload = _corrupt_json(rng, text)
        provider_is_down = fetched_at.hour in (23, 0, 1, 12) and rng.random() < 0.7
        rows.append(
            reply(
                body=(
                    payload.decode(errors="replace")
                    if isinstance(payload, bytes)
                    else payload
                ),
                sweep_id=choice((0, rng.randrange(300), rng.randrange(300))),
                name=choice((_random_city(rng),) * 10 + (None, "Lost", "Void")),
                fetched_at=fetched_at,
                status=(
                    choice((None, 500, 599))
                    if provider_is_down
                    else choice((200,) * 20 + (399, 400, 429, 600))
                ),
            )
        )
    return rows


def _corrupt_json(rng: random.Random, text: str) -> str | bytes | None:
    if rng.random() < 0.8:
        return text
    with_duplicate_key = text.replace(
        '"temperature":', '"temperature": -40.5, "temperature":'
    )
    non_objects = (
        None,
        "",
        " ",
        "null",
        "plain text",
        b"\x1f\x8b\xff",
        f"[{text}, {text}]",
        text + "}",
        text * 2,
    )
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        (
            rng.choice(non_objects),
            truncated,
            "{}",
            f" [{text}]\n",
            with_duplicate_key,
            f"\n{text} ",
        )
    )
