"""Per-city baseline temperatures, estimated by sigma clipping without assuming physical limits."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.measures import is_finite
from skyledger.operators.fitting import (
    VALUES_PER_SHARD,
    IterativeEstimator,
    fit_per_city,
)
from skyledger.operators.readings import deduplicate_readings
from skyledger.sources.tables import HISTORY

# Keep values that lie exactly on the threshold, regardless of floating-point rounding.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


class _ClippingState(NamedTuple):
    done: float = False
    readings: float = 0
    remaining: float = 0
    clippings: float = 0
    mean_c: float = 0.0
    stddev_c: float = 0.0
    lowest_kept: float = -math.inf
    highest_kept: float = math.inf


@dataclass(frozen=True)
class SigmaClipping(IterativeEstimator):
    """Remove values more than ``deviations`` standard deviations from the mean, iterating until convergence.

    The retained values are always defined by a single interval.
    """

    deviations: float = 3.0
    start = _ClippingState()

    def measure(self, values: np.ndarray, state: _ClippingState) -> np.ndarray:
        inliers = values[(values >= state.lowest_kept) & (values <= state.highest_kept)]
        if inliers.size == 0:
            return np.array([0, 0, 0, math.inf, -math.inf])
        return np.array(
            [inliers.size, inliers.mean(), inliers.var(), inliers.min(), inliers.max()]
        )

    def advance(self, shard_stats: np.ndarray, state: _ClippingState) -> _ClippingState:
        counts, means, variances, lows, highs = shard_stats.T
        remaining = counts.sum()
        low = lows.min()
        high = highs.max()
        state = state._replace(
            readings=max(state.readings, remaining), remaining=remaining
        )
        if low == high:
            return state._replace(done=True, mean_c=low, stddev_c=0.0)

        mean = counts @ means / remaining
        stddev = math.sqrt(counts @ (variances + (means - mean) ** 2) / remaining)
        threshold = self.deviations * stddev * _ROUNDING_TOLERANCE_FACTOR
        if low < mean - threshold or high > mean + threshold:
            bounds = {
                "lowest_kept": max(low, mean - threshold),
                "highest_kept": min(high, mean + threshold),
            }
            return state._replace(clippings=state.clippings + 1, **bounds)
        return state._replace(done=True, mean_c=mean, stddev_c=stddev)


def clip_temperatures(
    history: DataFrame, deviations: float = 3.0, shard_size: int = VALUES_PER_SHARD
) -> DataFrame:
    """Compute each city's mean temperature and population standard deviation after iterative sigma clipping.

    A single value in kelvin inflates the variance enough to mask smaller outliers, so clipping repeats until
    convergence, with no iteration limit.
    """
    if deviations < 1:
        raise ValueError("Less than one deviation could remove every value.")
    temperatures = deduplicate_readings(history, "temperature_c").filter(
        is_finite("temperature_c")
    )
    city_counts = history.groupBy("city").count()
    return fit_per_city(
        temperatures,
        "temperature_c",
        SigmaClipping(deviations),
        city_counts,
        shard_size,
    ).selectExpr(
        "city",
        "bigint(readings) AS readings",
        "bigint(readings - remaining) AS removed",
        "int(clippings) AS rounds",
        "mean_c",
        "stddev_c",
    )


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's baseline temperature and standard deviation by iteratively removing outliers."""
    return clip_temperatures(HISTORY.read(spark, data_dir))
