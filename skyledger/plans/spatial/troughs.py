"""Detect low-pressure trough passages at each station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, struct

from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.measures import is_plausible
from skyledger.functions.utc import HOUR_S
from skyledger.operators.readings import deduplicate_readings
from skyledger.operators.series import (
    assign_overlapping_blocks,
    interpolate_hourly,
    with_neighbours,
)

_MAX_SPAN_S = 6 * HOUR_S
_FLANK_S = 12 * HOUR_S
_SPIKE_HPA = 6


def find_trough_passages(history: DataFrame, min_depth_hpa: float) -> DataFrame:
    """Return one row per local minimum of a station's pressure, using a window of twelve hours either side.

    ``depth_hpa`` is measured from ``rim``, the lower of the maxima on either side, so barometer bias cancels out.
    ``passed_h`` is the centroid of the trough below that level, in epoch hours. It is constrained by the steep slopes
    and is far more precise than the time of the minimum reading. ``samples`` is the effective number of readings used.
    """
    hourly = interpolate_hourly(_remove_spikes(history), "pressure_hpa", _MAX_SPAN_S)
    centred_window = (
        Window.partitionBy("city", "block")
        .orderBy("second")
        .rangeBetween(-_FLANK_S, _FLANK_S)
    )
    before = "filter(around, r -> r.second < second)"
    after = "filter(around, r -> r.second > second)"
    depth = "rim - r.pressure_hpa"

    def sum_trough(term: str) -> str:
        return f"aggregate(trough, 0D, (total, r) -> total + {term})"

    return (
        assign_overlapping_blocks(
            hourly.withColumnRenamed("grid_time", "event_time"), _FLANK_S, _FLANK_S
        )
        .withColumn(
            "around",
            collect_list(struct("pressure_hpa", "second", "span_s")).over(
                centred_window
            ),
        )
        .filter("own AND array_min(around).second = second")
        .filter(
            f"array_max(around.second) - array_min(around.second) = (size(around) - 1) * {HOUR_S}"
        )
        .filter(f"size({before}) > 0 AND size({after}) > 0")
        .selectExpr(
            "*",
            f"least(array_max({before}).pressure_hpa, array_max({after}).pressure_hpa) AS rim",
        )
        .filter(f"rim - pressure_hpa >= {min_depth_hpa} AND rim > pressure_hpa")
        .selectExpr(
            "*",
            f"array_max(filter({before}, r -> r.pressure_hpa >= rim).second) AS entered",
            f"array_min(filter({after}, r -> r.pressure_hpa >= rim).second) AS exited",
        )
        .selectExpr(
            "*",
            "filter(around, r -> r.second > entered AND r.second < exited) AS trough",
        )
        .selectExpr(
            "latitude AS lat",
            "longitude AS lon",
            "pressure_hpa",
            "rim - pressure_hpa AS depth_hpa",
            f"(second + {sum_trough(f'({depth}) * (r.second - second)')} / {sum_trough(depth)}) / {HOUR_S} AS passed_h",
            f"{sum_trough(f'{HOUR_S} / greatest(r.span_s, {HOUR_S})')} AS samples",
        )
    )


def _remove_spikes(history: DataFrame) -> DataFrame:
    readings = deduplicate_readings(history, "latitude", "longitude", "pressure_hpa")
    valid_readings = readings.filter(
        is_plausible("pressure_hpa") & is_valid_coordinate("latitude", "longitude")
    )
    neighbours = "previous.pressure_hpa, next.pressure_hpa"
    spike_size = f"greatest(pressure_hpa - greatest({neighbours}), least({neighbours}) - pressure_hpa)"
    despiked = with_neighbours(valid_readings, "pressure_hpa", _MAX_SPAN_S).filter(
        f"{spike_size} < {_SPIKE_HPA}"
    )
    return despiked.select(*valid_readings.columns)
