"""Validity checks and helper expressions for measure columns."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, get, lit, posexplode, when

from skyledger.schemas import MEASURE_COLUMNS

# Physically possible values at ground level. Bounds are inclusive.
PHYSICAL_RANGES = {
    "temperature_c": (-90, 60),
    "humidity_pct": (0, 100),
    "pressure_hpa": (850, 1100),
    "wind_speed_ms": (0, 115),
    "wind_direction_deg": (0, 360),
    "precip_mm": (0, 400),
    "cloud_cover_pct": (0, 100),
    "visibility_m": (0, sys.float_info.max),
}


def is_plausible(measure: str) -> Column:
    """Check that the column is within its physical range. Return false for NaN and infinities, and null for null."""
    return col(measure).between(*PHYSICAL_RANGES[measure])


def null_if_implausible(measure: str) -> Column:
    """Replace values outside the measure's physical range with null."""
    return when(is_plausible(measure), col(measure))


def is_wet() -> Column:
    """Check that a reading reports a positive, plausible amount of precipitation."""
    return is_plausible("precip_mm") & (col("precip_mm") > 0)


def is_finite(column: str) -> Column:
    """Check that the column is finite. Return false for NaN, which Spark orders above infinity, and null for null."""
    return expr(f"abs(double({column})) < double('Infinity')")


def null_if_not_finite(column: str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(column), col(column))


def stable_mean(value: Column | str) -> Column:
    """Return an aggregate mean that is exact when all values are equal, so a constant series stays constant."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def explode_measures() -> Column:
    """Unpivot the measures into ``measure_index, value`` rows. Grouping by index is faster than grouping by name."""
    values = array(*[col(measure).cast("double") for measure in MEASURE_COLUMNS])
    return posexplode(values).alias("measure_index", "value")


def measure_name() -> Column:
    """Look up the measure name for ``measure_index``."""
    return get(lit(list(MEASURE_COLUMNS)), "measure_index").alias("measure")
