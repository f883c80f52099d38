"""Detection of temperature readings that are plausible in isolation but anomalous within their time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skyledger.functions.measures import is_finite
from skyledger.functions.utc import HOUR_S, seconds_between
from skyledger.operators.readings import deduplicate_readings
from skyledger.operators.series import find_runs, with_neighbours
from skyledger.sources.tables import HISTORY


def find_spikes(
    history: DataFrame,
    threshold_c: float = 10.0,
    max_gap_s: int = 3 * HOUR_S,
    compacted: bool = False,
) -> DataFrame:
    """Return readings more than ``threshold_c`` above both adjacent readings, or that far below both.

    Both neighbours must be within ``max_gap_s``. The jump is rounded to 6 decimals so that floating-point error
    cannot affect the result at exactly ``threshold_c``. Set ``compacted`` if the history is already deduplicated.
    """
    above = "temperature_c - greatest(previous_c, next_c)"
    below = "least(previous_c, next_c) - temperature_c"
    jump = expr(f"greatest({above}, {below})")
    return (
        with_neighbours(
            _get_finite_temperatures(history, compacted), "temperature_c", max_gap_s
        )
        .filter("previous IS NOT NULL AND next IS NOT NULL")
        .selectExpr(
            "*", "previous.temperature_c AS previous_c", "next.temperature_c AS next_c"
        )
        .filter((jump > threshold_c - 1) & (F.round(jump, 6) > threshold_c))
        .select("city", "event_time", "temperature_c", "previous_c", "next_c")
    )


def find_stuck_periods(
    history: DataFrame,
    min_readings: int = 4,
    min_duration_s: int = 6 * HOUR_S,
    compacted: bool = False,
) -> DataFrame:
    """Return runs of at least ``min_readings`` identical temperatures that last at least ``min_duration_s``.

    Gaps do not end a run. Set ``compacted`` if the history is already deduplicated.
    """
    return (
        find_runs(
            _get_finite_temperatures(history, compacted),
            ["city"],
            ["temperature_c"],
            min_length=min_readings,
        )
        .filter(seconds_between("started_at", "ended_at") >= min_duration_s)
        .selectExpr(
            "city", "started_at", "ended_at", "length AS readings", "temperature_c"
        )
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated temperature spikes relative to the previous and next readings."""
    return find_spikes(HISTORY.read(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a city keeps reporting exactly the same temperature."""
    return find_stuck_periods(HISTORY.read(spark, data_dir))


def _get_finite_temperatures(history: DataFrame, compacted: bool) -> DataFrame:
    return deduplicate_readings(history, "temperature_c", compacted=compacted).filter(
        is_finite("temperature_c")
    )
