"""Results worked out by hand, at the boundaries and ties of each job's rules. All places are made up."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from skyledger.jobs import all_jobs
from skyledger.sources.tables import HISTORY, LOCATIONS, REPLIES
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    INF,
    NAN,
    START_S,
    append_parquet_file,
    at,
    body,
    observation,
    place,
    reply,
)

KM_PER_DEGREE = 111.19492664455873


class Example(NamedTuple):
    """The input of a job, and the rows that it must give for the ``shown`` SQL expressions, or else all columns."""

    expected: list[tuple]
    shown: tuple[str, ...] = ("*",)
    history: list[dict] = []
    replies: list[dict] = []
    catalog: list[dict] = []


def day(number):
    return date.fromordinal(date(2024, 1, 1).toordinal() + number)


def series(city, column, values, step_hours=1):
    return [
        observation(city, at(i * step_hours), **{column: value})
        for i, value in enumerate(values)
    ]


def failing_locations():
    calls = [
        ("A", 1, 0, 500),
        ("A", 2, 1, 200),
        ("A", 3, 1, 404),
        ("A", 4, 2, None),
        (None, 4, 2, 500),
    ]
    calls += [
        ("B", 5, 0, 599),
        ("B", 5, 1, 400),
        ("C", 1, 0, 500),
        ("C", 2, 1, 399),
        ("Fine", 3, 0, 600),
    ]
    return Example(
        [
            ("A", 4, 3, 2, at(1), at(1), 1),
            ("B", 2, 2, 2, at(0), None, 1),
            ("C", 2, 1, 0, None, at(1), 0),
        ],
        replies=[
            reply(name=n, sweep_id=sweep, fetched_at=at(hour), status=code)
            for n, sweep, hour, code in calls
        ],
    )


def provider_outages():
    """The first outage bridges empty buckets, and ends at one where exactly half the calls are unserved."""
    calls = [("A", 0, None), ("A", 599, 599), ("B", 599, 404), (None, 3_000, 500)]
    calls += [("A", 3_600, 500), ("A", 4_199, 499), ("B", 4_200, 503)]
    return Example(
        [
            (at(0), at(1), 4, 3, 1, 2),
            (at(seconds=4_200), at(seconds=4_800), 1, 1, 1, 1),
        ],
        replies=[
            reply(name=n, sweep_id=s // 600, fetched_at=at(seconds=s), status=code)
            for n, s, code in calls
        ],
    )


def unchanged_polls():
    polls = [
        (START_S, 10.5),
        (START_S, 99),
        (START_S, 99),
        (START_S + 60, 58),
        (str(START_S), 1),
        (10**12, 1),
    ]
    replies = [
        reply(name="A", body=body(dt=dt), fetched_at=at(seconds=second))
        for dt, second in polls
    ]
    return Example(
        [("A", 4, 2, 0.5, 4.25)],
        replies=[*replies, reply(name="A", status=500), reply(name=None)],
    )


def catalog_reconciliation():
    usual = map(place, ["Twice", "Moved", "New_Bay", "New Bay", "Été"])
    moved = [observation("Moved", at(0)), observation("Moved", at(1), latitude=1.0)]
    return Example(
        [
            ("Twice", 2, 1, "ok", None),
            ("Moved", 1, 2, "other_coordinates", None),
            ("Blank", 1, 1, "other_coordinates", None),
            ("New_Bay", 1, 0, "silent", None),
            ("New Bay", 1, 0, "silent", None),
            ("Été", 1, 0, "silent", None),
            ("newbay ", 0, 1, "unlisted", "New Bay"),
            ("été", 0, 1, "unlisted", None),
        ],
        shown=("name", "entries", "row_count", "status", "likely_name"),
        catalog=[*usual, place("Twice", 0.0), place("Blank", None)],
        history=[
            *map(observation, ["Twice", "newbay ", "été"]),
            *moved,
            observation("Blank", latitude=None),
        ],
    )


def arrival_delays():
    """Neither a row from the future nor one that was ingested at the same time overtakes another."""
    times = [
        (99, 24),
        (24, 25),
        (24.5, 25),
        (24, 25.5),
        (24, 25.5),
        (2, 26),
        (1, 26),
        (24.5, 27),
        (60, 50),
    ]
    return Example(
        [
            (day(1), 8, 1, 5, 1, 4, 5_400.0, 90_000.0),
            (day(2), 1, 1, 0, 0, 0, None, None),
        ],
        history=[
            observation("A", at(observed), ingestion_time=at(ingested))
            for observed, ingested in times
        ],
    )


def reporting_gaps():
    hours = {
        "Slow": [0, 2, 2, 4, 6, 11, 17],
        "Quick": [0, 0.1, 0.2, 0.3, 1.3, 2.4],
        "Once": [0],
    }
    return Example(
        [
            ("Slow", at(11), at(17), 21_600, 7_200.0),
            ("Quick", at(1.3), at(2.4), 3_960, 360.0),
        ],
        history=[observation(city, at(hour)) for city in hours for hour in hours[city]],
    )


def daily_summary():
    return Example(
        [
            (day(0), 4, -4.0, 8.0, 4.0, at(1), 150.0, 6.0, 1),
            (day(1), 1, None, None, None, None, None, None, 0),
        ],
        shown=(
            "* EXCEPT (city, mean_pressure_hpa, mean_wind_ms, mean_cloud_pct, min_visibility_m)",
        ),
        history=[
            observation(
                "A",
                at(0),
                temperature_c=-4.0,
                humidity_pct=250,
                wind_gust_ms=NAN,
                precip_mm=INF,
            ),
            observation(
                "A",
                at(1),
                temperature_c=8.0,
                humidity_pct=50,
                wind_gust_ms=6.0,
                precip_mm=0.1,
            ),
            observation("A", at(2), temperature_c=8.0, precip_mm=NAN),
            observation("A", at(24, -1), temperature_c=INF),
            observation("A", at(24), temperature_c=-INF),
        ],
    )


def degree_days():
    temperatures = {
        0: [0.0, 1.0, 20.0, 60.5],
        2: [18.0],
        30: [-14.0, 60.0],
        31: [-90.0],
    }
    return Example(
        [
            ("A", day(0), 10.0, 8.0, 0.0, 8.0, 0.0),
            ("A", day(2), 18.0, 0.0, 0.0, 8.0, 0.0),
            ("A", day(30), 23.0, 0.0, 5.0, 8.0, 5.0),
            ("A", day(31), -90.0, 108.0, 0.0, 108.0, 0.0),
        ],
        history=[
            observation("A", at(24 * number + hour), temperature_c=value)
            for number, values in temperatures.items()
            for hour, value in enumerate(values)
        ],
    )


def warm_spells():
    """Of nine highs the sixth is the threshold. A day with only an impossible value is missing and ends a spell."""
    return Example(
        [("A", day(1), day(3), 3, 8.0, 6.0)],
        history=series(
            "A", "temperature_c", [1.0, 6.0, 8.0, 7.0, 5.0, 9.0, 2.0, 3.0, 4.0], 24
        )
        + series("Broken", "temperature_c", [5.0, 5.0, 99.0, 5.0, 5.0], 24),
    )


def daily_extremes():
    tied = [observation(city, temperature_c=5.0) for city in "aBCDEFGHIJ"]
    wild = series("Z", "temperature_c", [61.0, 60.0, 60.0, -90.0])
    ends = [
        ("hottest", 1, "Z", 60.0, at(1)),
        ("coldest", 1, "Z", -90.0, at(3)),
        ("wettest", 1, "B", 400.0, at(5)),
    ]
    rest = [
        (kind, n, city, 5.0, at(0))
        for kind in ("hottest", "coldest")
        for n, city in enumerate("BCDEFGHIJ", 2)
    ]
    return Example(
        ends + rest,
        shown=("category", "rank", "city", "score", "observed_at"),
        history=[
            *tied,
            *wild,
            observation(
                "B", at(5), temperature_c=5.0, precip_mm=400.0, wind_speed_ms=115.5
            ),
        ],
    )


def wind_rose():
    winds = [
        (0.25, 999),
        (0.5, 22),
        (2.5, 360),
        (3.0, 23),
        (6.0, 337),
        (10.0, 338),
        (115.0, 0),
        (1.5, 0),
    ]
    winds += [(5.0, 361), (5.0, None), (-1.0, 0), (116.0, 0)]
    return Example(
        [
            ("A", "calm", 0, 1, 0.25, 1 / 8),
            ("A", "N", 0, 3, 1.5, 3 / 8),
            ("A", "NE", 1, 1, 3.0, 1 / 8),
            ("A", "NW", 2, 1, 6.0, 1 / 8),
            ("A", "N", 3, 2, 62.5, 2 / 8),
        ],
        history=[
            observation("A", at(i), wind_speed_ms=v, wind_direction_deg=deg)
            for i, (v, deg) in enumerate(winds)
        ],
    )


def regional_rollup():
    """A city that moves counts where it was last, and its three readings weigh as much as the other city's one."""
    moving = [
        *series("A", "temperature_c", [0.0, 0.0]),
        observation("A", at(2), temperature_c=6.0, latitude=-0.5),
    ]
    south = (1, 1, 2.0, 0.0, 6.0)
    north = (1, 1, 10.0, 10.0, 10.0)
    both = (2, 2, 6.0, 0.0, 10.0)
    levels = [
        ("cell_day", -80, day(0)),
        ("band_day", None, day(0)),
        ("cell", -80, None),
    ]
    parts = [
        (level, lat, lon, when, *row)
        for level, lon, when in levels
        for lat, row in ((-10, south), (40, north))
    ]
    return Example(
        [*parts, ("day", None, None, day(0), *both), ("all", None, None, None, *both)],
        history=[*moving, observation("B", temperature_c=10.0, latitude=40.0)],
    )


def grid_temperature():
    """A site on a node counts as one kilometre away. The other lies halfway to the next node, across the date line."""
    weight = 1 / (KM_PER_DEGREE / 4) ** 2
    return Example(
        [
            (day(0), 0, -360, 2, (10 + 30 * weight) / (1 + weight)),
            (day(0), 0, 359, 1, 30.0),
        ],
        catalog=[place("On", 0.0, 180.0), place("Between", 0.0, 179.75)],
        history=[
            *series("On", "temperature_c", [5.0, 15.0]),
            observation("Between", temperature_c=30.0),
        ],
    )


def neighbour_correlation():
    rising = [float(hour) for hour in range(24)]
    values = {
        "A": rising,
        "B": rising[::-1],
        "Flat": [23.0] * 24,
        "Short": rising[:23],
        "Far": rising,
    }
    latitudes = {"A": 0.0, "B": 0.1, "Flat": 0.0, "Short": 0.0, "Far": 0.55}
    apart = KM_PER_DEGREE / 10
    return Example(
        [
            ("A", "B", apart, 24, -1.0, 12.0),
            ("A", "Flat", 0.0, 24, None, 11.5),
            ("B", "Flat", apart, 24, None, 11.5),
        ],
        catalog=[place(name, lat, 0.0) for name, lat in latitudes.items()],
        history=[
            row
            for name in values
            for row in series(name, "temperature_c", values[name])
        ],
    )


def sweep_plan():
    """One failure in ten is tolerated, and an outage is not the place's fault."""
    statuses = {
        "P0": [404] + [200] * 8,
        "P1": [404] + [200] * 9,
        "P2": [503, 429, None],
    }
    shared = [(False, "shared-1", position) for position in range(1, 31)]
    return Example(
        [(True, "alone-1", 1), *shared, (False, "shared-2", 1)],
        shown=("name = 'P0'", "sweep", "position"),
        catalog=[
            *(place(f"P{i}") for i in range(32)),
            place("P5"),
            place(None),
            place("Nowhere", 91.0),
        ],
        replies=[
            reply(name=name, status=status)
            for name in statuses
            for status in statuses[name]
        ],
    )


def kelvin_readings():
    return Example(
        [
            ("A", 10.0, 6.0, True),
            ("Wild", 30.0, 5.0, False),
            ("Late", 0.0, None, False),
        ],
        shown=("city", "temperature_c", "nearby_c", "confirmed"),
        history=series("A", "temperature_c", [4.0, 283.15, 8.0], 12)
        + series("Wild", "temperature_c", [5.0, 303.15, 334.0, 183.0])
        + series("Late", "temperature_c", [0.0, 273.15], 12.5),
    )


EXAMPLES = [
    *(
        failing_locations,
        provider_outages,
        unchanged_polls,
        catalog_reconciliation,
        sweep_plan,
    ),
    *(arrival_delays, reporting_gaps, kelvin_readings),
    *(daily_summary, degree_days, warm_spells, daily_extremes, wind_rose),
    *(regional_rollup, grid_temperature, neighbour_correlation),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """The coming result of the job that each example is named after."""
    root = tmp_path_factory.mktemp("examples")
    jobs = all_jobs()

    def run(name, example):
        for table, rows in (
            (HISTORY, example.history),
            (REPLIES, example.replies),
            (LOCATIONS, example.catalog),
        ):
            append_parquet_file(table.path(f"{root}/{name}"), table.schema, rows)
        return (
            jobs[name](spark.newSession(), f"{root}/{name}")
            .selectExpr(*example.shown)
            .toArrow()
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            example: pool.submit(run, example.__name__, example())
            for example in EXAMPLES
        }


@pytest.mark.parametrize("example", EXAMPLES)
def test_job_gives_the_worked_result(results, example):
    assert_rows_equal(results[example].result(), example().expected)
