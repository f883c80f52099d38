"""Tests comparing sketch estimates with exact results, on inputs large enough to exceed every sketch's capacity."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from skyledger.plans.sketches.daily import (
    QUANTILES,
    approx_daily_quantiles,
    approx_distinct_readings,
    heavy_hitter_cities,
    build_daily_sketches,
)
from skyledger.sources.tables import HISTORY
from tests.support.compare import to_dicts, to_tuples


@pytest.fixture(scope="module")
def flood_dir(spark, tmp_path_factory):
    """Write a large, skewed history covering three ingestion days across a week boundary.

    One city has a third of the rows, one exactly 2% and one just under 1%.
    """
    output_dir = str(tmp_path_factory.mktemp("flood"))
    spark.range(0, 150_000, numPartitions=6).selectExpr(
        """CASE WHEN id < 3000 THEN '' WHEN id >= 148530 THEN 'just_under' WHEN id div 3 % 3 = 0 THEN 'third'
                ELSE concat('city', id % 40009) END AS city""",
        "timestamp_seconds(1709300000 + id % 70001) AS event_time",
        "timestamp_seconds(1709380800 + id % 3 * 86400) AS ingestion_time",
        "if(id % 50 = 0, double('NaN'), tan(id)) AS temperature_c",
        "int(id div 1000) AS pressure_hpa",
        "if(id % 3 = 0, NULL, sqrt(id)) AS wind_speed_ms",
    ).write.parquet(HISTORY.path(output_dir))
    return output_dir


@pytest.fixture(params=["awkward_dir", "flood_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    measures = ("temperature_c", "pressure_hpa", "wind_speed_ms")
    values = defaultdict(list)
    for event_time, *row in to_tuples(
        HISTORY.read(spark, folder).select("event_time", *measures)
    ):
        for measure, value in zip(measures, row):
            if value is not None and math.isfinite(value):
                values[event_time.date(), measure].append(value)

    for estimate in to_dicts(approx_daily_quantiles(spark, folder)):
        sorted_values = sorted(
            values.pop((estimate["event_date"], estimate["measure"]))
        )
        n = len(sorted_values)
        assert estimate["value_count"] == n
        for name, q in QUANTILES.items():
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n) + 1, n)
            assert (
                sorted_values[min_rank - 1]
                <= estimate[name]
                <= sorted_values[max_rank - 1]
            )
    assert not values


def test_distinct_counts_are_within_five_percent(spark, folder):
    readings_by_period = defaultdict(list)
    for ingested_at, *reading in to_tuples(
        HISTORY.read(spark, folder).select("ingestion_time", "city", "event_time")
    ):
        readings_by_period["day", ingested_at.date()].append(tuple(reading))
        readings_by_period[
            "week", ingested_at.date() - timedelta(days=ingested_at.weekday())
        ].append(tuple(reading))

    for estimate in to_dicts(approx_distinct_readings(spark, folder)):
        readings = readings_by_period.pop((estimate["level"], estimate["period_start"]))
        assert estimate["row_count"] == len(readings)
        assert estimate["cities"] == pytest.approx(
            len({city for city, _ in readings}), rel=0.05, abs=0.5
        )
        assert estimate["observations"] == pytest.approx(
            len(set(readings)), rel=0.05, abs=0.5
        )
    assert not readings_by_period


def test_daily_sketches_have_bounded_size(spark, flood_dir):
    assert all(
        len(row["observations"]) < 17_000
        for row in to_dicts(build_daily_sketches(HISTORY.read(spark, flood_dir)))
    )


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    rows = to_tuples(HISTORY.read(spark, folder).select("ingestion_time", "city"))
    exact_counts = Counter((ts.date(), city) for ts, city in rows)
    daily_totals = Counter(ts.date() for ts, _ in rows)
    reported = {
        (day, city): metrics
        for day, city, *metrics in to_tuples(heavy_hitter_cities(spark, folder))
    }

    assert {
        key for key, count in exact_counts.items() if count * 50 >= daily_totals[key[0]]
    } <= set(reported)
    for (day, city), (estimate, day_rows) in reported.items():
        assert day_rows == daily_totals[day] <= exact_counts[day, city] * 100
        assert abs(estimate - exact_counts[day, city]) * 100 <= day_rows
