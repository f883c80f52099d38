"""Tests for climate jobs: reference implementations for those not expressible in SQL, boundary cases for the rest."""

import itertools
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from skyledger.plans.climate.across_days import median_slope, find_nearest_earlier_rows
from skyledger.plans.climate.baselines import (
    SigmaClipping,
    clip_temperatures,
    clipped_baselines,
)
from skyledger.plans.climate.daily import compute_daily_rainfall
from skyledger.plans.climate.time_series import (
    compute_pressure_changes,
    resample_hourly,
    compute_rolling_24h_stats,
)
from skyledger.plans.climate.wind import (
    WeibullEstimator,
    fit_wind_speeds,
    wind_weibull_fit,
)
from skyledger.sources.tables import HISTORY
from skyledger.sql_specs import load_sql_spec
from tests.support.compare import assert_rows_equal, to_tuples, run_sql
from tests.support.rows import at, make_history_df, observation


def values_by_city(data_dir, column, condition):
    city_values = defaultdict(list)
    query = (
        f"SELECT city, {column} FROM ({load_sql_spec('readings')}) WHERE {condition}"
    )
    for city, value in to_tuples(run_sql(query, data_dir)):
        city_values[city].append(value)
    return city_values


def reference_sigma_clip(data_dir):
    for city, values in values_by_city(
        data_dir, "temperature_c", "isfinite(temperature_c)"
    ).items():
        remaining = values
        for iteration in itertools.count():
            mean, stddev = statistics.mean(remaining), statistics.pstdev(remaining)
            inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
            if inliers == remaining:
                yield city, len(values), len(values) - len(
                    inliers
                ), iteration, mean, stddev
                break
            remaining = inliers


def reference_weibull_fit(data_dir):
    for city, values in values_by_city(
        data_dir, "wind_speed_ms", "wind_speed_ms > 0 AND wind_speed_ms <= 115"
    ).items():
        if len(set(values)) >= 20:
            speeds, low, high = np.array(values), 0.01, 100.0
            for _ in range(80):
                shape = (low + high) / 2
                score = (
                    np.average(np.log(speeds), weights=speeds**shape)
                    - 1 / shape
                    - np.log(speeds).mean()
                )
                low, high = (shape, high) if score < 0 else (low, shape)
            yield city, len(values), shape, float(np.mean(speeds**shape) ** (1 / shape))


def test_clipped_baselines_match_reference(spark, data_dir):
    assert_rows_equal(
        clipped_baselines(spark, data_dir), reference_sigma_clip(data_dir)
    )


def test_sigma_clipping_handles_city_spanning_multiple_shards(spark, awkward_dir):
    assert_rows_equal(
        clip_temperatures(HISTORY.read(spark, awkward_dir), shard_size=400),
        reference_sigma_clip(awkward_dir),
    )


def test_sigma_clipping_has_no_iteration_limit_and_keeps_boundary_values():
    multiscale_outliers = np.array([0.0] * 50 + [10.0**power for power in range(60)])
    assert SigmaClipping().fit(multiscale_outliers)[1:6] == (110, 50, 60, 0.0, 0.0)
    assert SigmaClipping().fit(np.array([0.1] * 9 + [0.7])).remaining == 10


def test_weibull_fit_matches_reference(spark, data_dir):
    assert_rows_equal(
        wind_weibull_fit(spark, data_dir), reference_weibull_fit(data_dir)
    )


def test_weibull_fit_handles_city_spanning_multiple_shards(spark, awkward_dir):
    assert_rows_equal(
        fit_wind_speeds(HISTORY.read(spark, awkward_dir), shard_size=400),
        reference_weibull_fit(awkward_dir),
    )


@pytest.mark.parametrize("shape", [0.1, 2.0, 5_000.0])
def test_weibull_fit_recovers_extreme_shapes(shape):
    fitted = WeibullEstimator().fit(
        100 * np.random.default_rng(0).weibull(shape, 50_000)
    )
    assert math.isclose(fitted.shape, shape, rel_tol=0.02)
    assert math.isclose(fitted.scale_ms, 100, rel_tol=0.02 / shape)


@pytest.mark.parametrize("days", [2, 3, 4, 64, 301])
def test_median_slope_matches_reference_without_materializing_pairs(days):
    rng = np.random.default_rng(days)
    x = np.sort(rng.choice(20_000, days, replace=False))
    for y in (
        rng.normal(size=days) + x / 1000,
        rng.integers(0, 3, days).astype(float),
        np.ones(days),
    ):
        slopes = [
            (y[j] - y[i]) / (x[j] - x[i])
            for i, j in itertools.combinations(range(days), 2)
        ]
        assert median_slope(x, y, pairs_in_memory=0) == pytest.approx(
            statistics.median(slopes), abs=1e-12
        )


def test_analogs_are_independent_of_memory_limit():
    profiles = np.random.default_rng(0).integers(0, 3, (40, 4)).astype(float)
    expected = []
    for row, profile in enumerate(profiles):
        ranked = sorted(
            range(row),
            key=lambda earlier_row: (
                round(math.dist(profile, profiles[earlier_row]), 6),
                -earlier_row,
            ),
        )
        expected += [
            (row, rank, match) for rank, match in enumerate(ranked[:3], start=1)
        ]
    for memory_limit in (1, 300, 10_000):
        assert (
            sorted(zip(*find_nearest_earlier_rows(profiles, 3, memory_limit)[:3]))
            == expected
        )


def temperatures(spark, *readings):
    return make_history_df(
        spark, [observation("A", time, temperature_c=value) for time, value in readings]
    )


def test_resampling_only_interpolates_gaps_up_to_six_hours(spark):
    history_df = temperatures(
        spark, (at(0.5), 0.0), (at(6.5), 6.0), (at(12.5, seconds=1), 9.0), (at(20), 1.0)
    )
    expected = [(at(hour), hour - 0.5, 21_600) for hour in range(1, 7)] + [
        (at(20), 1.0, 0)
    ]
    assert_rows_equal(resample_hourly(history_df).drop("city"), expected)


def test_rolling_window_excludes_reading_exactly_24h_old(spark):
    history_df = temperatures(
        spark, (at(5), -9.0), (at(5, seconds=1), 1.0), (at(29), 2.0)
    )
    assert max(to_tuples(compute_rolling_24h_stats(history_df).drop("city"))) == (
        at(29),
        2,
        1.0,
        2.0,
        1.5,
    )


def test_pressure_change_breaks_ties_by_earlier_reading(spark):
    pressures = {at(0): 1000, at(1): 1010, at(3.5): 1020, at(4.5, seconds=1): 1030}
    history_df = make_history_df(
        spark,
        [
            observation("A", time, pressure_hpa=value)
            for time, value in pressures.items()
        ],
    )
    assert_rows_equal(
        compute_pressure_changes(history_df).dropna().drop("city"),
        [(at(3.5), 1020, at(0), 20)],
    )


def test_frequent_polling_does_not_double_count_rainfall(spark):
    history_df = make_history_df(
        spark,
        [
            observation("A", at(24.5 + minute / 60), precip_mm=6.0)
            for minute in range(31)
        ],
    )
    assert_rows_equal(
        compute_daily_rainfall(history_df).drop("city", "rain_date"),
        [(1800, 1800, 3.0), (3600, 3600, 6.0)],
    )
