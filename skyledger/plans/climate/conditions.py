"""Point-in-time weather conditions: latest observations and comfort indices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from skyledger.functions.meteorology import dew_point_c, humidex, wind_chill_c
from skyledger.operators.readings import filter_plausible_temperatures
from skyledger.schemas import OBSERVATION_COLUMNS, READING_VALUES
from skyledger.sources.tables import HISTORY


def get_latest_observations(history: DataFrame) -> DataFrame:
    """Return the full, unmodified row with the latest event time for each city.

    Rows with an event time after their ingestion time are ignored, since one future-dated row could otherwise
    remain the latest indefinitely.
    """
    latest = F.max(struct("event_time", "ingestion_time", *READING_VALUES)).alias(
        "newest"
    )
    latest_by_city = (
        history.filter("event_time <= ingestion_time").groupBy("city").agg(latest)
    )
    return latest_by_city.select("city", "newest.*").select(*OBSERVATION_COLUMNS)


def compute_comfort_indices(history: DataFrame) -> DataFrame:
    """Compute dew point, humidex and wind chill, where defined, for each reading with a plausible temperature."""
    temperature = col("temperature_c")
    humidity = col("humidity_pct")
    return filter_plausible_temperatures(
        history, "humidity_pct", "wind_speed_ms"
    ).select(
        "city",
        "event_time",
        dew_point_c(temperature, humidity).alias("dew_point_c"),
        humidex(temperature, humidity).alias("humidex"),
        wind_chill_c(temperature, col("wind_speed_ms")).alias("wind_chill_c"),
    )


def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current conditions for each city."""
    return get_latest_observations(HISTORY.read(spark, data_dir))


def comfort_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive dew point, humidex and wind chill for every reading."""
    return compute_comfort_indices(HISTORY.read(spark, data_dir))
