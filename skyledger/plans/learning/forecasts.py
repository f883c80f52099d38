"""Short-range forecasts, trained on earlier days and evaluated on later ones.

A single model covers all cities, so new cities also get a forecast. Features are computed with window functions over
one row per city and hour, and use no data from after the hour in which the forecast is made.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    expr,
    lit,
    log1p,
    sin,
)

from skyledger.functions.measures import null_if_not_finite, is_wet, null_if_implausible
from skyledger.functions.utc import HOUR_S, clock_or_current_timestamp, period_number
from skyledger.operators.readings import (
    deduplicate_readings,
    filter_plausible_temperatures,
)
from skyledger.plans.learning.training import (
    TRAIN_CUTOFF,
    fit_logistic_regression,
    fit_linear_regression,
)
from skyledger.sources.tables import HISTORY
from skyledger.workspace import materialize

# Typical values used to centre the features, so that missing features can be imputed as 0.
_FEATURE_DEFAULTS = {
    "humidity_pct": 70,
    "cloud_cover_pct": 50,
    "pressure_hpa": 1013,
    "wind_speed_ms": 4,
}


def forecast_temperatures(
    history: DataFrame, train_before: datetime, lead_hours: int = 6
) -> DataFrame:
    """Return the actual, persistence and predicted temperature per city and hour from ``train_before`` onwards.

    The persistence baseline is the temperature ``lead_hours`` earlier. The model predicts the change from it using
    the sun's position, the city's deviation from its rolling means, and the temperature a day before the target hour.
    """
    if not 1 <= lead_hours < 24:
        raise ValueError("The lead time must be from 1 to 23 hours.")
    current_temp = col("persistence_c")
    solar_angle = expr("radians(pmod(hour, 24) * 15 + longitude)")
    features = {
        "sun_sin": sin(solar_angle),
        "sun_cos": cos(solar_angle),
        "to_day_mean": avg(current_temp).over(_hour_range_window(-23, 0))
        - current_temp,
        "to_three_day_mean": avg(current_temp).over(_hour_range_window(-71, 0))
        - current_temp,
        "to_yesterday": avg(current_temp).over(
            _hour_range_window(lead_hours - 25, lead_hours - 23)
        )
        - current_temp,
    }
    hourly = (
        filter_plausible_temperatures(history, "longitude")
        .groupBy("city", period_number("event_time", HOUR_S).alias("hour"))
        .agg(
            avg("temperature_c").alias("persistence_c"),
            F.max(null_if_not_finite("longitude")).alias("longitude"),
        )
    )
    train_df, test_df = _split_train_test(
        hourly, features, current_temp, lead_hours, train_before
    )
    predicted_change = fit_linear_regression(
        train_df, list(features), col("outcome") - current_temp
    )
    return test_df.select(
        "city",
        "target_hour",
        col("outcome").alias("actual_c"),
        current_temp,
        (current_temp + predicted_change).alias("predicted_c"),
    )


def forecast_rain(
    history: DataFrame, train_before: datetime, lead_hours: int = 3
) -> DataFrame:
    """Return the observed ``wet`` flag and predicted ``probability`` per city and hour from ``train_before`` onwards.

    The features are rain, humidity, cloud cover, pressure and wind ``lead_hours`` earlier, plus recent trends.
    """
    features = {"is_wet": col("wet").cast("double"), "rain": log1p("precip_mm")}
    for measure, default in _FEATURE_DEFAULTS.items():
        features[f"{measure}_level"] = col(measure) - default
        features[f"{measure}_change"] = col(measure) - avg(measure).over(
            _hour_range_window(-6, -1)
        )
    hourly = (
        deduplicate_readings(history, "precip_mm", *_FEATURE_DEFAULTS)
        .groupBy("city", period_number("event_time", HOUR_S).alias("hour"))
        .agg(
            bool_or(is_wet()).alias("wet"),
            *[
                avg(null_if_implausible(m)).alias(m)
                for m in ("precip_mm", *_FEATURE_DEFAULTS)
            ],
        )
    )
    train_df, test_df = _split_train_test(
        hourly, features, col("wet"), lead_hours, train_before
    )
    probability = fit_logistic_regression(train_df, list(features), col("outcome"))
    return test_df.select(
        "city",
        "target_hour",
        col("outcome").alias("wet"),
        probability.alias("probability"),
    )


def forecast_temperature(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Train a model to forecast each city's temperature six hours ahead, and test it on later days."""
    return forecast_temperatures(HISTORY.read(spark, data_dir), train_before)


def predict_rain(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_CUTOFF
) -> DataFrame:
    """Train a model to predict the probability of rain three hours ahead, and test it on later days."""
    return forecast_rain(HISTORY.read(spark, data_dir), train_before)


def _hour_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("city").orderBy("hour").rangeBetween(start, end)


def _split_train_test(
    hourly: DataFrame,
    features: dict[str, Column],
    target: Column,
    lead_hours: int,
    train_before: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Split rows with a known ``outcome`` (the target ``lead_hours`` later) into training and test sets by time."""
    outcome = F.max(target).over(_hour_range_window(lead_hours, lead_hours))
    imputed_features = {
        name: coalesce(feature, lit(0.0)) for name, feature in features.items()
    }
    samples = materialize(
        hourly.withColumns(imputed_features | {"outcome": outcome})
        .filter("outcome IS NOT NULL")
        .selectExpr(
            "*", f"timestamp_seconds((hour + {lead_hours}) * {HOUR_S}) AS target_hour"
        ),
        "forecast-cases",
    )
    cutoff = clock_or_current_timestamp(train_before)
    return samples.filter(
        expr("target_hour + INTERVAL 1 HOUR") <= cutoff
    ), samples.filter(col("target_hour") >= cutoff)
