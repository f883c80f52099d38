"""Conversion of readings reported in kelvin, which happens when an API call does not request metric units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from skyledger.functions.measures import PHYSICAL_RANGES, is_plausible
from skyledger.functions.utc import HOUR_S
from skyledger.operators.readings import deduplicate_readings
from skyledger.operators.series import with_neighbours
from skyledger.sources.tables import HISTORY

FREEZING_K = 273.15
TEMPERATURE_COLUMNS = (
    "temperature_c",
    "feels_like_c",
    "temperature_min_c",
    "temperature_max_c",
)


def convert_kelvin_readings(
    history: DataFrame, max_gap_s: int = 12 * HOUR_S, tolerance_c: float = 15.0
) -> DataFrame:
    """Return readings whose temperature is plausible only in kelvin, with their kelvin values converted to Celsius.

    Range checks would otherwise reject these readings. ``nearby_c`` is the mean of the city's previous and next
    readings, where within ``max_gap_s``. A converted value within ``tolerance_c`` of that mean is ``confirmed``,
    which distinguishes a unit error from an outlier.
    """
    kelvin_range = [limit + FREEZING_K for limit in PHYSICAL_RANGES["temperature_c"]]
    celsius_columns = {
        name: when(col(name).between(*kelvin_range), col(name) - FREEZING_K).otherwise(
            col(name)
        )
        for name in TEMPERATURE_COLUMNS
    }
    readings = (
        deduplicate_readings(history, *TEMPERATURE_COLUMNS)
        .withColumn("was_kelvin", col("temperature_c").between(*kelvin_range))
        .filter(col("was_kelvin") | is_plausible("temperature_c"))
        .withColumns(celsius_columns)
    )
    previous_temp = "previous.temperature_c"
    next_temp = "next.temperature_c"
    return (
        with_neighbours(readings, "temperature_c", max_gap_s)
        .filter("was_kelvin")
        .withColumn(
            "nearby_c",
            expr(
                f"coalesce(({previous_temp} + {next_temp}) / 2, {previous_temp}, {next_temp})"
            ),
        )
        .withColumn(
            "confirmed",
            expr(f"(abs(temperature_c - nearby_c) <= {tolerance_c}) IS TRUE"),
        )
        .select("city", "event_time", *TEMPERATURE_COLUMNS, "nearby_c", "confirmed")
    )


def kelvin_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert readings reported in kelvin to Celsius, and validate each against the previous and next readings."""
    return convert_kelvin_readings(HISTORY.read(spark, data_dir))
