"""Imputation of wind gusts, which are missing from about half of all readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, when

from skyledger.functions.measures import (
    PHYSICAL_RANGES,
    is_plausible,
    is_wet,
    null_if_implausible,
)
from skyledger.functions.utc import clock_or_current_timestamp
from skyledger.operators.readings import deduplicate_readings
from skyledger.plans.learning.training import TRAIN_CUTOFF, fit_linear_regression
from skyledger.sources.tables import HISTORY
from skyledger.workspace import materialize


def estimate_gusts(history: DataFrame, train_before: datetime) -> DataFrame:
    """Return the observed gust (if plausible) and an estimated gust for each reading with a plausible wind speed.

    The model predicts how much gusts exceed the mean wind from wind speed, rain and cloud cover (the last two indicate
    unstable air). An estimate never uses the reading's own gust as a feature and is never below its wind speed.
    """
    speed = col("wind_speed_ms")
    gust = col("wind_gust_ms")
    plausible_gust = when(
        gust.between(speed, PHYSICAL_RANGES["wind_speed_ms"][1]), gust
    )
    readings = materialize(
        deduplicate_readings(
            history, "wind_speed_ms", "wind_gust_ms", "precip_mm", "cloud_cover_pct"
        )
        .filter(is_plausible("wind_speed_ms"))
        .select(
            "city",
            "event_time",
            speed,
            plausible_gust.alias("observed_gust_ms"),
            is_wet().cast("double").alias("is_wet"),
            coalesce(null_if_implausible("cloud_cover_pct") / 100, lit(0.5)).alias(
                "cloud"
            ),
        ),
        "gust-cases",
    )
    train_df = readings.filter(
        isnotnull("observed_gust_ms")
        & (col("event_time") < clock_or_current_timestamp(train_before))
    )
    predicted_excess = fit_linear_regression(
        train_df, ["wind_speed_ms", "is_wet", "cloud"], col("observed_gust_ms") - speed
    )
    estimated_gust = (speed + greatest(predicted_excess, lit(0.0))).alias(
        "estimated_gust_ms"
    )
    return readings.select(
        "city", "event_time", speed, "observed_gust_ms", estimated_gust
    )


def impute_gusts(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Train a gust speed model on the other measures, and estimate the gust for every reading."""
    return estimate_gusts(HISTORY.read(spark, data_dir), train_before)
