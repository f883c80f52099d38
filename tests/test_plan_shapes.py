"""Tests for the physical plan properties that determine scalability."""

import os
import re

import pytest

from skyledger.jobs import all_jobs
from skyledger.operators import series
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.plans import get_final_plan

JOBS = all_jobs()


def count_shuffles(plan):
    return len(re.findall(r"(?<!Reused)(?<!Broadcast)Exchange ", plan))


def test_cleaning_parses_json_in_one_plan_node_without_shuffles_or_python_udfs(
    spark, small_data_dir
):
    plan = get_final_plan(JOBS["normalize_observations"](spark, small_data_dir))
    assert sum("from_json" in line for line in plan.splitlines()) == 1
    assert count_shuffles(plan) == 0
    assert "Python" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("latest_conditions", 1),
        ("comfort_indices", 1),
        ("range_checks", 1),
        ("approx_daily_quantiles", 1),
        ("heavy_hitter_cities", 1),
        ("daily_summary", 2),
        ("hourly_resample", 2),
        ("rolling_day_stats", 2),
        ("pressure_tendency", 2),
        ("temperature_spikes", 2),
        ("schema_drift_report", 2),
        ("stuck_sensors", 3),
    ],
)
def test_jobs_scan_once_and_stay_within_shuffle_limit(
    spark, small_data_dir, name, most
):
    plan = get_final_plan(JOBS[name](spark, small_data_dir))
    assert plan.count("FileScan") == 1
    assert 1 <= count_shuffles(plan) <= most


@pytest.mark.parametrize(
    "name",
    ["rolling_day_stats", "pressure_tendency", "hourly_resample", "stuck_sensors"],
)
def test_series_partition_count_scales_with_input_size(
    spark, small_data_dir, monkeypatch, name
):
    expected = to_tuples(JOBS[name](spark, small_data_dir))
    size_bytes = os.path.getsize(f"{small_data_dir}/observation_history.parquet")
    for num_partitions in (7, 21):
        monkeypatch.setattr(
            series, "STORED_BYTES_PER_PARTITION", size_bytes // num_partitions
        )
        result = JOBS[name](spark, small_data_dir)
        assert re.search(
            rf"\(city#\d+, block#\d+L, {num_partitions}\), REPARTITION_BY_NUM",
            get_final_plan(result),
        )
        assert_rows_equal(result, expected)


@pytest.mark.parametrize("name", ["temperature_anomalies", "location_versions"])
def test_plan_branches_reuse_single_history_scan(spark, data_dir, name):
    assert get_final_plan(JOBS[name](spark, data_dir)).count("FileScan") == 1


def test_temperature_jobs_prune_unused_columns(spark, small_data_dir):
    assert "humidity_pct" not in get_final_plan(
        JOBS["degree_days"](spark, small_data_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(JOBS["daily_extremes"](spark, small_data_dir)),
    )
