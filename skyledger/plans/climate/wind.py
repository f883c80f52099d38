"""Wind statistics per city: wind roses and Weibull fits of wind speed."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from skyledger.functions.measures import is_plausible, null_if_implausible
from skyledger.functions.meteorology import compass_sector
from skyledger.operators.fitting import (
    VALUES_PER_SHARD,
    IterativeEstimator,
    fit_per_city,
)
from skyledger.operators.readings import deduplicate_readings
from skyledger.sources.tables import HISTORY

CALM_THRESHOLD_MS = 0.5
BAND_LOWER_BOUNDS_MS = (3, 6, 10)


def compute_wind_rose(history: DataFrame) -> DataFrame:
    """Compute each city's count, mean speed and ``share`` of readings by compass ``sector`` and speed ``band``.

    Calm readings have no direction and get their own sector. Other readings without a direction are dropped.
    """
    speed = col("wind_speed_ms")
    sector = when(speed < CALM_THRESHOLD_MS, "calm").otherwise(
        compass_sector(null_if_implausible("wind_direction_deg"))
    )
    band = sum(
        (speed >= lower_bound).cast("int") for lower_bound in BAND_LOWER_BOUNDS_MS
    )
    return (
        deduplicate_readings(history, "wind_speed_ms", "wind_direction_deg")
        .filter(is_plausible("wind_speed_ms") & sector.isNotNull())
        .groupBy("city", sector.alias("sector"), band.alias("band"))
        .agg(F.count("*").alias("readings"), avg(speed).alias("mean_speed_ms"))
        .withColumn(
            "share",
            col("readings") / F.sum("readings").over(Window.partitionBy("city")),
        )
    )


class _WeibullState(NamedTuple):
    done: float = False
    readings: float = 0
    shape: float = 2.0
    scale_ms: float = 0.0
    shape_above: float = 0.0
    shape_below: float = math.inf


@dataclass(frozen=True)
class WeibullEstimator(IterativeEstimator):
    """Maximum likelihood estimator using Newton's method on the shape, with a bisection fallback to prevent divergence.

    Stops immediately with a scale of 0 if there are fewer than ``min_distinct`` distinct speeds.
    """

    min_distinct: int = 20
    tolerance: float = 1e-11
    start = _WeibullState()

    def measure(self, values: np.ndarray, state: _WeibullState) -> np.ndarray:
        logs = np.log(values)
        # Normalize by the maximum speed so the powers cannot overflow for any shape.
        powers = np.exp(state.shape * (logs - logs.max()))
        stats = [
            len(values),
            logs.sum(),
            logs.max(),
            powers.sum(),
            powers @ logs,
            powers @ logs**2,
        ]
        distinct_sample = (
            np.resize(np.unique(values), self.min_distinct)
            if state.readings == 0
            else []
        )
        return np.concatenate([stats, distinct_sample])

    def advance(self, shard_stats: np.ndarray, state: _WeibullState) -> _WeibullState:
        if (
            state.readings == 0
            and len(np.unique(shard_stats[:, 6:])) < self.min_distinct
        ):
            return state._replace(done=True)
        shape = state.shape
        max_log = shard_stats[:, 2].max()
        count, log_sum = shard_stats[:, :2].sum(axis=0)
        weight, first_moment, second_moment = (
            np.exp(shape * (shard_stats[:, 2] - max_log)) @ shard_stats[:, 3:6]
        )
        weighted_mean = first_moment / weight

        score = weighted_mean - 1 / shape - log_sum / count
        step = score / (
            max(second_moment / weight - weighted_mean**2, 0) + 1 / shape**2
        )
        lower, upper = (
            (shape, state.shape_below) if score < 0 else (state.shape_above, shape)
        )
        if min(abs(step), upper - lower) <= self.tolerance * shape:
            return _WeibullState(
                True, count, shape, math.exp(max_log + math.log(weight / count) / shape)
            )
        shape = shape - step if lower < shape - step < upper else (lower + upper) / 2
        return _WeibullState(False, count, shape, 0.0, lower, upper)


def fit_wind_speeds(
    history: DataFrame, min_distinct: int = 20, shard_size: int = VALUES_PER_SHARD
) -> DataFrame:
    """Fit a Weibull distribution to each city's nonzero wind speeds and return its ``shape`` and ``scale_ms``."""
    speeds = (
        deduplicate_readings(history, "wind_speed_ms")
        .filter(is_plausible("wind_speed_ms"))
        .filter("wind_speed_ms > 0")
    )
    city_counts = history.groupBy("city").count()
    fits = fit_per_city(
        speeds,
        "wind_speed_ms",
        WeibullEstimator(max(min_distinct, 2)),
        city_counts,
        shard_size,
    )
    return fits.filter("scale_ms > 0").selectExpr(
        "city", "bigint(readings) AS readings", "shape", "scale_ms"
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's frequency distribution of wind direction and speed."""
    return compute_wind_rose(HISTORY.read(spark, data_dir))


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's wind speed distribution, the usual first step in assessing a wind power site."""
    return fit_wind_speeds(HISTORY.read(spark, data_dir))
