"""Weather aggregates per city and UTC day. Windows here operate on daily rows, never on individual readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    struct,
    timestamp_seconds,
    trunc,
    unix_date,
    when,
)

from skyledger.functions.measures import (
    null_if_not_finite,
    is_plausible,
    is_wet,
    null_if_implausible,
)
from skyledger.functions.utc import DAY_S, HOUR_S
from skyledger.operators.readings import (
    aggregate_daily_temperatures,
    deduplicate_readings,
    event_date,
    min_max_mean,
)
from skyledger.operators.series import with_neighbours
from skyledger.schemas import MEASURE_COLUMNS
from skyledger.sources.tables import HISTORY


def summarize_days(history: DataFrame) -> DataFrame:
    """Compute extremes and unweighted means per city and day. NaN and infinite values are treated as missing."""
    temperature = null_if_not_finite("temperature_c")
    return (
        deduplicate_readings(history, *MEASURE_COLUMNS)
        .groupBy(event_date(), "city")
        .agg(
            count("*").alias("readings"),
            *min_max_mean(temperature),
            _get_peak_time(_max_with_time(temperature)).alias("warmest_at"),
            avg("humidity_pct").alias("mean_humidity_pct"),
            avg("pressure_hpa").alias("mean_pressure_hpa"),
            avg(null_if_not_finite("wind_speed_ms")).alias("mean_wind_ms"),
            avg("cloud_cover_pct").alias("mean_cloud_pct"),
            F.max(null_if_not_finite("wind_gust_ms")).alias("max_gust_ms"),
            F.min("visibility_m").alias("min_visibility_m"),
            count_if(null_if_not_finite("precip_mm") > 0).alias("wet_readings"),
        )
        .selectExpr("city", "* EXCEPT (city)")
    )


def compute_daily_rainfall(history: DataFrame) -> DataFrame:
    """Compute daily rainfall per city, with the seconds covered by readings and the seconds with rain.

    Each reading reports the trailing hour's rainfall, so a plain sum would double-count in frequently polled
    cities. Each is instead treated as a rate over the interval since the previous reading, capped at one hour
    and split at midnight.
    """
    readings = deduplicate_readings(history, "precip_mm").filter(
        is_plausible("precip_mm")
    )
    return (
        with_neighbours(readings, "precip_mm", HOUR_S)
        .selectExpr(
            "city",
            "precip_mm",
            f"coalesce(previous.second, second - {HOUR_S}) AS from_s",
            "second AS to_s",
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor(from_s / {DAY_S}), floor((to_s - 1) / {DAY_S}))) AS day",
        )
        .selectExpr(
            "*",
            f"least(to_s, (day + 1) * {DAY_S}) - greatest(from_s, day * {DAY_S}) AS seconds",
        )
        .groupBy("city", expr("date_from_unix_date(int(day)) AS rain_date"))
        .agg(
            F.sum("seconds").alias("covered_s"),
            expr("sum(if(precip_mm > 0, seconds, 0)) AS wet_s"),
            expr(f"sum(precip_mm * seconds) / {HOUR_S} AS rain_mm"),
        )
    )


def accumulate_degree_days(history: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute degree days: how far the daily midpoint is below (``heating``) or above (``cooling``) ``base_c``.

    The midpoint is the mean of the daily minimum and maximum temperature. Running totals reset each calendar month.
    """
    mid = col("mid_c")
    month_to_date = Window.partitionBy("city", trunc("event_date", "month")).orderBy(
        "event_date"
    )
    return (
        aggregate_daily_temperatures(history)
        .selectExpr("city", "event_date", "(min_c + max_c) / 2 AS mid_c")
        .withColumns(
            {
                "heating": greatest(base_c - mid, lit(0.0)),
                "cooling": greatest(mid - base_c, lit(0.0)),
            }
        )
        .withColumns(
            {
                f"{kind}_to_date": F.sum(kind).over(month_to_date)
                for kind in ("heating", "cooling")
            }
        )
    )


def find_warm_spells(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive dates whose high reaches ``threshold_c``, the upper tercile of the city's highs."""
    window = Window.partitionBy("city")
    is_threshold = row_number().over(window.orderBy("max_c")) == ceil(
        count("*").over(window) * 2 / 3
    )
    # Gaps and islands: the date minus the row number is constant across consecutive warm days.
    spell_id = unix_date("event_date") - row_number().over(window.orderBy("event_date"))
    return (
        aggregate_daily_temperatures(history)
        .withColumn("threshold_c", when(is_threshold, col("max_c")))
        .withColumn("threshold_c", F.max("threshold_c").over(window))
        .filter("max_c >= threshold_c")
        .withColumn("spell", spell_id)
        .groupBy("city", "spell")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("*").cast("int").alias("days"),
            F.max("max_c").alias("peak_c"),
            F.max("threshold_c").alias("threshold_c"),
        )
        .filter(col("days") >= min_days)
        .drop("spell")
    )


def rank_extremes(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's ``top_n`` hottest, coldest, windiest and wettest cities.

    Implausible values are ignored, and ties are broken by city name.
    """
    # In every category, a higher score means a more extreme value.
    scores = {
        "hottest": null_if_implausible("temperature_c"),
        "coldest": -null_if_implausible("temperature_c"),
        "windiest": null_if_implausible("wind_speed_ms"),
        "wettest": when(is_wet(), col("precip_mm")),
    }
    rank_window = Window.partitionBy("event_date", "category").orderBy(
        desc("peak.value"), "city"
    )
    return (
        deduplicate_readings(history, "temperature_c", "wind_speed_ms", "precip_mm")
        .groupBy(event_date(), "city")
        .agg(
            *[
                _max_with_time(score).alias(category)
                for category, score in scores.items()
            ]
        )
        .unpivot(["event_date", "city"], list(scores), "category", "peak")
        .filter("peak.value IS NOT NULL")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .withColumn("score", expr("if(category = 'coldest', -peak.value, peak.value)"))
        .select(
            "event_date",
            "category",
            "rank",
            "city",
            "score",
            _get_peak_time(col("peak")).alias("observed_at"),
        )
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each city's weather per day."""
    return summarize_days(HISTORY.read(spark, data_dir))


def daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily rainfall totals from overlapping trailing-hour readings."""
    return compute_daily_rainfall(HISTORY.read(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date heating and cooling degree days per city, for estimating energy demand."""
    return accumulate_degree_days(HISTORY.read(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of days that are unusually warm for their city."""
    return find_warm_spells(HISTORY.read(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten hottest, coldest, windiest and wettest cities."""
    return rank_extremes(HISTORY.read(spark, data_dir))


def _max_with_time(value: Column) -> Column:
    """Aggregate to a struct of the maximum ``value`` and its event time, negated so ties go to the earliest."""
    return F.max(
        struct(value.alias("value"), expr("-unix_seconds(event_time) AS earliness"))
    )


def _get_peak_time(peak: Column) -> Column:
    return when(peak["value"].isNotNull(), timestamp_seconds(-peak["earliness"]))
