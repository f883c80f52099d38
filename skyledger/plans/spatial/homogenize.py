"""Homogenize temperature series by removing step changes caused by sensor relocation or replacement.

Weather affects neighbouring cities similarly, so it cancels out of their pairwise differences, whereas a sensor
change appears as a persistent level shift in one city relative to all its neighbours.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    expr,
    inline,
    map_from_entries,
    max_by,
    median,
    pandas_udf,
    sort_array,
    struct,
)

from skyledger.functions.utc import HOUR_S
from skyledger.operators.nearest import find_nearest_sites
from skyledger.operators.proximity import catalog_sites
from skyledger.plans.spatial.paired_series import (
    explode_hours,
    shared_hours,
    build_weekly_series,
)
from skyledger.sources.tables import HISTORY, LOCATIONS
from skyledger.workspace import truncate_lineage

# Scale factor from median absolute deviation (MAD) to standard deviation, assuming Gaussian noise.
_MAD_TO_STDDEV = 1.4826


@dataclass(frozen=True)
class ShiftRules:
    """Thresholds for neighbour selection and level shift detection.

    A shift must have a magnitude of at least ``min_shift_c``, at least ``min_days`` of data on either side, and
    a score of at least ``min_score`` standard errors.
    """

    neighbours: int = 5
    radius_km: float = 300.0
    min_days: int = 3
    min_shift_c: float = 2.0
    min_score: float = 6.0

    def __post_init__(self) -> None:
        if self.min_days < 2:
            raise ValueError("A level must last at least two days.")


def compute_pair_differences(series: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compute the daily mean ``difference_c`` for each city-neighbour pair, and its median baseline ``usual_c``.

    Only hours present in both series are compared, so different polling times do not bias the result.
    """
    return (
        shared_hours(series, neighbours)
        .groupBy("city", "neighbour", "day")
        .agg(expr("avg(mean_c - neighbour_c) AS difference_c"))
        .withColumn(
            "usual_c",
            median("difference_c").over(Window.partitionBy("city", "neighbour")),
        )
    )


def compute_daily_departures(differences: DataFrame) -> DataFrame:
    """Compute ``departure_c``, each city's daily temperature anomaly relative to its neighbours.

    Subtracting each pair's baseline allows the set of neighbours to vary by day. The median across neighbours is
    robust to a shift in one of them. Each day needs at least two neighbours to identify which city shifted.
    """
    # For an even count, use the value closest to zero between the two middle values, to require a strict majority.
    lower = "sorted[(size(sorted) - 1) div 2]"
    upper = "sorted[size(sorted) div 2]"
    return (
        differences.groupBy("city", "day")
        .agg(expr("sort_array(collect_list(difference_c - usual_c)) AS sorted"))
        .where("size(sorted) >= 2")
        .selectExpr(
            "city",
            "day",
            "size(sorted) AS neighbours",
            f"greatest({lower}, least({upper}, 0)) AS departure_c",
        )
    )


def find_change_points(departures: np.ndarray, rules: ShiftRules) -> list[int]:
    """Return the indices at which the series shifts to a new level.

    One shift can mask another, so the series is first split at every candidate. The weakest is then pruned until
    all remaining candidates meet the thresholds. Segment levels are medians, for robustness to outlier days.
    """
    change_points = (
        _find_candidate_change_points(departures, rules)
        if len(departures) >= 2 * rules.min_days
        else []
    )
    while change_points:
        # Estimate noise from first differences, which are pure noise except on the few days with a shift.
        noise = _MAD_TO_STDDEV * np.median(np.abs(np.diff(departures))) / np.sqrt(2)
        levels, sizes = np.array(
            [
                (np.median(segment), len(segment))
                for segment in np.split(departures, change_points)
            ]
        ).T
        thresholds = np.maximum(
            rules.min_shift_c,
            rules.min_score * noise * np.sqrt(1 / sizes[:-1] + 1 / sizes[1:]),
        )
        scores = np.abs(np.diff(levels)) / thresholds
        if scores.min() >= 1:
            break
        del change_points[scores.argmin()]
    return change_points


def detect_shifts(departures: DataFrame, rules: ShiftRules = ShiftRules()) -> DataFrame:
    """Return one row per shift: ``city``, the new level's ``first_day``, and levels ``before_c`` and ``after_c``."""

    @pandas_udf("array<struct<first_day: int, before_c: double, after_c: double>>")
    def detect_shifts_udf(days: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _build_shift_records(*city_series, rules)
                for city_series in zip(days, values)
            ]
        )

    # The collected array holds only one entry per day for each city.
    return (
        departures.groupBy("city")
        .agg(sort_array(collect_list(struct("day", "departure_c"))).alias("series"))
        .select("city", inline(detect_shifts_udf("series.day", "series.departure_c")))
    )


def estimate_shift_onsets(
    shifts: DataFrame, differences: DataFrame, series: DataFrame
) -> DataFrame:
    """Estimate each shift's size ``shift_c`` and onset ``first_hour``, which is on its first day or the day before.

    Hourly departures cross the midpoint between the two levels at the onset, so the cumulative sum (CUSUM) of
    their deviations from that midpoint peaks there.
    """
    pairs = (
        differences.select("city", "neighbour", "usual_c")
        .distinct()
        .join(shifts, "city")
    )
    score_expr = "avg(mean_c - neighbour_c - usual_c - (before_c + after_c) / 2) * signum(after_c - before_c) AS newness"
    reverse_window = Window.partitionBy("city", "first_day").orderBy(desc("hour"))
    return (
        shared_hours(series, pairs)
        .where("first_day - day IN (0, 1)")
        .groupBy(*shifts.columns, "hour")
        .agg(expr(score_expr))
        .withColumn("newness", F.sum("newness").over(reverse_window))
        .groupBy("city", "first_day", expr("after_c - before_c AS shift_c"))
        .agg(max_by("hour", struct("newness", "hour")).alias("first_hour"))
        .drop("first_day")
    )


def homogenize(
    catalog: DataFrame, history: DataFrame, rules: ShiftRules = ShiftRules()
) -> DataFrame:
    """Return each city's daily mean temperature and ``adjusted_c``, the mean adjusted to its current sensor.

    Each hourly mean is adjusted by the sum of all later shifts. Days with a shift report its size in ``shift_c``
    and its onset hour in ``shifted_at``. Cities with too few ``neighbours`` cannot be checked and are left
    unadjusted.
    """
    series = build_weekly_series(history)
    nearest = find_nearest_sites(catalog_sites(catalog), rules.neighbours).where(
        col("distance_km") <= rules.radius_km
    )
    differences = truncate_lineage(
        compute_pair_differences(
            series, nearest.selectExpr("name AS city", "neighbour")
        )
    )
    departures = compute_daily_departures(differences)
    shifts = estimate_shift_onsets(
        truncate_lineage(detect_shifts(departures, rules)), differences, series
    )

    shifts_by_hour = map_from_entries(collect_list(struct("first_hour", "shift_c")))
    city_shifts = shifts.groupBy("city").agg(shifts_by_hour.alias("shifts"))
    later_shifts = (
        "map_values(map_filter(shifts, (first_hour, height) -> first_hour > hour))"
    )
    return (
        explode_hours(series.join(city_shifts, "city", "left"))
        .groupBy("city", "day")
        .agg(
            avg("mean_c").alias("mean_c"),
            expr("sum(shifts[hour]) AS shift_c"),
            expr(
                f"timestamp_seconds(min(if(shifts[hour] IS NULL, NULL, hour)) * {HOUR_S}L) AS shifted_at"
            ),
            expr(
                f"avg(aggregate({later_shifts}, 0D, (total, height) -> total + height)) AS adjustment_c"
            ),
        )
        .join(departures, ["city", "day"], "left")
        .fillna(0, ["neighbours", "adjustment_c"])
        .selectExpr(
            "city",
            "date_from_unix_date(day) AS event_date",
            "mean_c",
            "neighbours",
            "departure_c",
            "shift_c",
            "shifted_at",
            "adjustment_c",
            "mean_c + adjustment_c AS adjusted_c",
        )
    )


def homogenize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and correct persistent shifts in each city's temperature relative to its neighbours."""
    return homogenize(LOCATIONS.read(spark, data_dir), HISTORY.read(spark, data_dir))


def _build_shift_records(
    days: np.ndarray, departures: np.ndarray, rules: ShiftRules
) -> list[dict]:
    change_points = find_change_points(departures, rules)
    levels = pairwise(
        np.median(segment) for segment in np.split(departures, change_points)
    )
    return [
        {"first_day": day, "before_c": old, "after_c": new}
        for day, (old, new) in zip(days[change_points], levels)
    ]


def _find_candidate_change_points(
    departures: np.ndarray, rules: ShiftRules
) -> list[int]:
    """Find candidates by binary segmentation using the standard normal homogeneity test (SNHT) statistic."""
    smoothed = np.median(
        np.lib.stride_tricks.sliding_window_view(np.pad(departures, 1, "reflect"), 3),
        axis=1,
    )
    change_points, segments = [], [(0, smoothed)]
    while segments:
        start, segment = segments.pop()
        splits = np.arange(rules.min_days, len(segment) - rules.min_days + 1)
        if splits.size and np.ptp(segment) >= rules.min_shift_c:
            statistic = np.cumsum(segment - segment.mean())[splits - 1] ** 2 / (
                splits * (len(segment) - splits)
            )
            split = int(splits[statistic.argmax()])
            change_points.append(start + split)
            segments += [(start, segment[:split]), (start + split, segment[split:])]
    return sorted(change_points)
