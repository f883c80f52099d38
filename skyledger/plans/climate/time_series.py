"""Time series analysis per city: resampling, rolling statistics, pressure changes and anomaly scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, var_pop

from skyledger.functions.measures import is_plausible
from skyledger.functions.utc import DAY_S, HOUR_S, MINUTE_S, part_of_day, period_number
from skyledger.operators.joins import repartition_for_reuse
from skyledger.operators.readings import (
    deduplicate_readings,
    min_max_mean,
    filter_plausible_temperatures,
)
from skyledger.operators.series import assign_overlapping_blocks, interpolate_hourly
from skyledger.sources.tables import HISTORY

# Limits each (city, three-hour slot, season) group to at most a million readings.
_SEASON_S = 92 * DAY_S


def resample_hourly(history: DataFrame, max_span_s: int = 6 * HOUR_S) -> DataFrame:
    """Resample each city's temperature to UTC hours, interpolating between readings at most ``max_span_s`` apart."""
    hourly = interpolate_hourly(
        filter_plausible_temperatures(history), "temperature_c", max_span_s
    )
    return hourly.select("city", "grid_time", "temperature_c", "span_s")


def compute_rolling_24h_stats(history: DataFrame) -> DataFrame:
    """For each reading, compute the count, min, max and mean of its city's temperatures over the trailing 24 hours.

    Spark recomputes a sliding window frame for every row, which is quadratic for a city that reports every
    second. Instead, split the window into today so far and the remainder of yesterday, and compute both as
    running aggregates: one ascending and one descending by time of day.
    """
    exploded = (
        assign_overlapping_blocks(filter_plausible_temperatures(history), DAY_S)
        .selectExpr("*", "explode(array(0, 1)) AS days_ago")
        .selectExpr(
            "*",
            f"floor(second / {DAY_S}) + days_ago AS day",
            f"pmod(second, {DAY_S}) AS clock_s",
        )
    )
    running_window = Window.partitionBy("city", "block", "day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Today's reading sorts first on a time-of-day tie, which excludes the reading exactly 24 hours older.
    day_windows = {
        "today": (0, running_window.orderBy("clock_s")),
        "yesterday": (1, running_window.orderBy(desc("clock_s"), "days_ago")),
    }
    partial_aggs = {
        f"{prefix}_{statistic}": expr(
            f"{statistic}(if(days_ago = {days_ago}, temperature_c, NULL))"
        ).over(window)
        for prefix, (days_ago, window) in day_windows.items()
        for statistic in ("count", "min", "max", "sum")
    }
    return (
        exploded.withColumns(partial_aggs)
        .filter("days_ago = 0 AND own")
        .selectExpr(
            "city",
            "event_time",
            "today_count + yesterday_count AS readings",
            "least(today_min, yesterday_min) AS min_c",
            "greatest(today_max, yesterday_max) AS max_c",
            "(today_sum + coalesce(yesterday_sum, 0)) / (today_count + yesterday_count) AS mean_c",
        )
    )


def compute_pressure_changes(
    history: DataFrame, lag_s: int = 3 * HOUR_S, tolerance_s: int = 30 * MINUTE_S
) -> DataFrame:
    """Compute each plausible pressure's change from the same city's reading nearest to ``lag_s`` earlier.

    The match must be within ``tolerance_s`` of the target time; ties go to the earlier reading. To avoid a
    range join, each reading is duplicated as a probe row at its target time, and lag/lead find the readings on
    either side of the probe.
    """
    readings = deduplicate_readings(history, "pressure_hpa").filter(
        is_plausible("pressure_hpa")
    )
    reading_sql = "if(is_probe, NULL, struct(second, pressure_hpa))"
    window_sql = (
        "IGNORE NULLS OVER (PARTITION BY city, block ORDER BY second, is_probe)"
    )
    after_is_nearer = "before IS NULL OR after.second - second < second - before.second"
    return (
        assign_overlapping_blocks(
            readings, lag_s + tolerance_s, max(tolerance_s - lag_s, 0)
        )
        .selectExpr("*", "explode(array(false, true)) AS is_probe")
        .withColumn("second", expr(f"second - if(is_probe, {lag_s}, 0)"))
        .selectExpr(
            "*",
            f"lag({reading_sql}) {window_sql} AS before",
            f"lead({reading_sql}) {window_sql} AS after",
        )
        .filter("is_probe AND own")
        .selectExpr("*", f"if({after_is_nearer}, after, before) AS nearest")
        .selectExpr(
            "*",
            f"if(abs(nearest.second - second) <= {tolerance_s}, nearest, NULL) AS partner",
        )
        .selectExpr(
            "city",
            "event_time",
            "pressure_hpa",
            "timestamp_seconds(partner.second) AS earlier_time",
            "pressure_hpa - partner.pressure_hpa AS change_hpa",
        )
    )


def score_anomalies(history: DataFrame, min_baseline: int = 5) -> DataFrame:
    """Compute each reading's ``z_score`` against all its city's readings in the same three-hour slot of the UTC day.

    The score is null if the baseline has fewer than ``min_baseline`` readings or zero variance. Baselines are
    aggregated and joined back per season, which reduces skew by spreading a high-volume city over many tasks.
    """
    slot = part_of_day("event_time", hours=3)
    season = period_number("event_time", _SEASON_S)
    readings = repartition_for_reuse(
        filter_plausible_temperatures(history), "city", slot=slot, season=season
    )
    season_stats = readings.groupBy("city", "slot", "season").agg(
        count("*").alias("n"),
        *min_max_mean("temperature_c"),
        var_pop("temperature_c").alias("variance"),
    )
    baseline_window = Window.partitionBy("city", "slot")
    baselines = season_stats.withColumns(
        {
            "baseline_readings": F.sum("n").over(baseline_window),
            "normal_c": expr("sum(n * mean_c)").over(baseline_window)
            / F.sum("n").over(baseline_window),
            "varies": F.min("min_c").over(baseline_window)
            < F.max("max_c").over(baseline_window),
        }
    ).withColumn(
        "squares",
        expr("sum(n * (variance + pow(mean_c - normal_c, 2)))").over(baseline_window),
    )
    stddev_sql = f"if(varies AND baseline_readings >= {min_baseline}, sqrt(squares / (baseline_readings - 1)), NULL)"
    return readings.join(baselines, ["city", "slot", "season"]).selectExpr(
        "city",
        "event_time",
        "temperature_c",
        "baseline_readings",
        "normal_c",
        f"try_divide(temperature_c - normal_c, {stddev_sql}) AS z_score",
    )


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's irregular temperature readings to an hourly grid, interpolating short gaps."""
    return resample_hourly(HISTORY.read(spark, data_dir))


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's rolling 24-hour min, max and mean temperature at every reading."""
    return compute_rolling_24h_stats(HISTORY.read(spark, data_dir))


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's three-hour pressure change, a standard indicator of an approaching storm."""
    return compute_pressure_changes(HISTORY.read(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading against its city's baseline for that time of day."""
    return score_anomalies(HISTORY.read(spark, data_dir))
