"""Align hourly temperature series for pairs of cities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, map_from_entries, struct

from skyledger.functions.measures import stable_mean
from skyledger.functions.utc import HOUR_S, period_number
from skyledger.operators.joins import repartition_for_reuse
from skyledger.operators.readings import filter_plausible_temperatures
from skyledger.workspace import truncate_lineage

_HOURS_PER_WEEK = 7 * 24


def build_weekly_series(history: DataFrame) -> DataFrame:
    """Return one row per city and ``week``, with a ``means`` map from UTC epoch hour to mean temperature.

    Each city is joined to several neighbours, so packing by week shuffles one row instead of 168 hourly rows.
    ``slots`` holds the same means in an array indexed by hour of the week, for constant-time lookup.
    """
    week = period_number("event_time", _HOURS_PER_WEEK * HOUR_S)
    slots = f"transform(sequence(0, {_HOURS_PER_WEEK - 1}), slot -> means[int(week * {_HOURS_PER_WEEK} + slot)]) AS slots"
    return truncate_lineage(
        repartition_for_reuse(filter_plausible_temperatures(history), "city", week=week)
        .groupBy(
            "city",
            "week",
            period_number("event_time", HOUR_S).cast("int").alias("hour"),
        )
        .agg(stable_mean("temperature_c").alias("mean_c"))
        .groupBy("city", "week")
        .agg(map_from_entries(collect_list(struct("hour", "mean_c"))).alias("means"))
        .selectExpr("*", slots)
    )


def explode_hours(series: DataFrame) -> DataFrame:
    """Explode weekly series into one row per ``hour``, with its ``mean_c`` and epoch ``day``."""
    hourly = series.selectExpr("* EXCEPT (means)", "explode(means) AS (hour, mean_c)")
    return hourly.selectExpr("*", "int(floor(hour / 24)) AS day")


def shared_hours(series: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``mean_c`` and ``neighbour_c`` for each ``city, neighbour`` pair and hour present in both series."""
    neighbour_series = series.selectExpr("city AS neighbour", "week", "slots AS theirs")
    paired_series = series.join(pairs, "city").join(
        neighbour_series, ["neighbour", "week"]
    )
    return (
        explode_hours(paired_series)
        .selectExpr(
            *pairs.columns,
            "day",
            "hour",
            "mean_c",
            f"theirs[pmod(hour, {_HOURS_PER_WEEK})] AS neighbour_c",
        )
        .filter("neighbour_c IS NOT NULL")
    )
