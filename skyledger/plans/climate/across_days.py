"""Pairwise comparisons of each city's days: temperature trends and analog days.

Spark aggregates readings to one entry per city and day, so series length is independent of reporting frequency.
Days are then compared within a task, in bounded memory, without materializing the pairs as rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_list,
    count,
    expr,
    flatten,
    pandas_udf,
    sort_array,
    struct,
)

from skyledger.functions.utc import DAY_S, part_of_day, period_number
from skyledger.operators.readings import (
    aggregate_daily_temperatures,
    filter_plausible_temperatures,
)
from skyledger.sources.tables import HISTORY

MAX_PAIRS_IN_MEMORY = 1_000_000

_PARTS_OF_DAY = 4


def estimate_trends(history: DataFrame) -> DataFrame:
    """Compute the Theil-Sen slope of daily mean temperatures for each city with at least two days of data."""

    @pandas_udf("double")
    def slope_udf(days: pd.Series, means: pd.Series) -> pd.Series:
        return pd.Series([median_slope(x, y) for x, y in zip(days, means)])

    return (
        aggregate_daily_temperatures(history)
        .groupBy("city")
        .agg(
            count("*").alias("days"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            expr(
                "sort_array(collect_list(struct(unix_date(event_date) AS day, mean_c))) AS series"
            ),
        )
        .where("days >= 2")
        .withColumn("slope_c_per_day", slope_udf("series.day", "series.mean_c"))
        .drop("series")
    )


def find_analogs(history: DataFrame, k: int = 3) -> DataFrame:
    """For each city and day, find the ``k`` earlier days with the most similar temperature profiles.

    A day's profile is its mean temperature in each quarter of the UTC day; days missing a quarter are excluded.
    Profiles are ranked by Euclidean distance rounded to 6 decimals, and ties go to the later date.
    """

    @pandas_udf(
        "day array<int>, rank array<int>, analog array<int>, distance_c array<double>"
    )
    def analogs_udf(days: pd.Series, profiles: pd.Series) -> pd.DataFrame:
        results = []
        for city_days, city_profiles in zip(days, profiles):
            rows, ranks, matches, distances = find_nearest_earlier_rows(
                city_profiles.reshape(-1, _PARTS_OF_DAY), k
            )
            results.append(
                (city_days[rows], ranks.astype(np.int32), city_days[matches], distances)
            )
        return pd.DataFrame(results, columns=["day", "rank", "analog", "distance_c"])

    means = [
        expr(f"avg(if(part = {part}, temperature_c, NULL))")
        for part in range(_PARTS_OF_DAY)
    ]
    return (
        filter_plausible_temperatures(history)
        .withColumn("part", part_of_day("event_time", hours=24 // _PARTS_OF_DAY))
        .groupBy("city", period_number("event_time", DAY_S).cast("int").alias("day"))
        .agg(array_compact(array(*means)).alias("profile"))
        .where(F.size("profile") == _PARTS_OF_DAY)
        .groupBy("city")
        .agg(sort_array(collect_list(struct("day", "profile"))).alias("series"))
        .select(
            "city", analogs_udf("series.day", flatten("series.profile")).alias("found")
        )
        .select("city", "found.*")
        .selectExpr("city", "inline(arrays_zip(day, rank, analog, distance_c))")
        .selectExpr(
            "city",
            "date_from_unix_date(day) AS event_date",
            "rank",
            "date_from_unix_date(analog) AS analog_date",
            "distance_c",
        )
    )


def median_slope(
    x: np.ndarray, y: np.ndarray, pairs_in_memory: int = MAX_PAIRS_IN_MEMORY
) -> float:
    """Return the median pairwise slope for strictly increasing ``x``. Pairs are not materialized for long series."""
    x = (x - x[len(x) // 2]).astype(float)
    num_pairs = len(x) * (len(x) - 1) // 2
    if num_pairs <= pairs_in_memory:
        earlier, later = np.triu_indices(len(x), 1)
        return float(np.median((y[later] - y[earlier]) / (x[later] - x[earlier])))
    return float(
        np.mean(
            [
                _find_kth_slope(x, y, k)
                for k in {(num_pairs + 1) // 2, num_pairs // 2 + 1}
            ]
        )
    )


def find_nearest_earlier_rows(
    profiles: np.ndarray, k: int, pairs_in_memory: int = MAX_PAIRS_IN_MEMORY
) -> tuple[np.ndarray, ...]:
    """Return arrays of row index, rank, match index and distance for each row's ``k`` nearest earlier rows."""
    matches = []
    batch_size = max(1, pairs_in_memory // len(profiles))
    for start in range(0, len(profiles), batch_size):
        rows = np.arange(start, min(start + batch_size, len(profiles)))
        # Order candidates latest first, so argmin breaks ties by the most recent row.
        candidates = np.arange(rows[-1], -1, -1)
        distances = np.linalg.norm(
            profiles[rows, np.newaxis] - profiles[candidates], axis=2
        )
        sort_keys = np.where(
            candidates < rows[:, np.newaxis], distances.round(6), np.inf
        )
        for rank in range(1, k + 1):
            eligible = np.flatnonzero(rows >= rank)
            best = sort_keys.argmin(axis=1)[eligible]
            matches.append(
                (
                    rows[eligible],
                    np.full(len(eligible), rank),
                    candidates[best],
                    distances[eligible, best],
                )
            )
            sort_keys[eligible, best] = np.inf
    return tuple(np.concatenate(column) for column in zip(*matches))


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's warming or cooling rate with a method that is robust to outliers."""
    return estimate_trends(HISTORY.read(spark, data_dir))


def analog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar earlier days for each city and day, for analog forecasting."""
    return find_analogs(HISTORY.read(spark, data_dir))


def _find_kth_slope(x: np.ndarray, y: np.ndarray, k: int) -> float:
    """Find the ``k``-th smallest pairwise slope by bisection, to double precision.

    Two points have a slope below ``t`` if and only if they form an inversion in ``y - t * x``.
    """
    adjacent_slopes = np.diff(y) / np.diff(x)
    low = adjacent_slopes.min()
    high = adjacent_slopes.max()
    for _ in range(64):
        mid = (low + high) / 2
        low, high = (low, mid) if _count_inversions(y - mid * x) >= k else (mid, high)
    return low


def _count_inversions(values: np.ndarray) -> int:
    """Count the pairs in which the later value is smaller, using a merge sort approach."""
    size = len(values)
    ranks = np.argsort(np.argsort(values, kind="stable"))
    inversions = 0
    for level in range((size - 1).bit_length()):
        block, half = np.divmod(np.arange(size) >> level, 2)
        keys = block * size + ranks
        left_keys = np.sort(keys[half == 0])
        right_mask = half == 1
        inversions += (
            ((block[right_mask] + 1) << level)
            - np.searchsorted(left_keys, keys[right_mask])
        ).sum()
    return inversions
