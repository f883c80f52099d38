"""Analysis-ready history: all readings, with values that fail quality control set to null."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sequence,
    sort_array,
    when,
)

from skyledger.functions.utc import period_number
from skyledger.operators.joins import join_lookup
from skyledger.operators.readings import compact, deduplicate_readings
from skyledger.operators.series import BLOCK_S
from skyledger.plans.quality.sensors import find_spikes, find_stuck_periods
from skyledger.plans.quality.values import value_rules
from skyledger.plans.spatial.buddies import check_against_buddies
from skyledger.schemas import OBSERVATION_COLUMNS, READING_KEY
from skyledger.sources.tables import HISTORY
from skyledger.workspace import materialize, save, create_scratch_folder

_TEMPERATURE_FLAGS = ("buddy", "spike", "stuck")


def screen_readings(history: DataFrame) -> DataFrame:
    """Return one row per reading, with failing values set to null and sorted, comma-separated reasons in ``flags``.

    Each reading is checked against the value rules, its own time series (``spike``, ``stuck``) and nearby
    cities (``buddy``). All checks run on the original values, before any are masked.

    Full rows are shuffled only once, for deduplication, and the join with the flags reuses that partitioning. The
    checks that compare readings share one narrow table of locations, times and temperatures.
    """
    readings = compact(history).drop("copies")
    temperatures = materialize(
        deduplicate_readings(history, "latitude", "longitude", "temperature_c"),
        "temperatures",
    )
    rules = value_rules()
    rule_flags = array_compact(
        array(*[when(rule.is_broken, rule.name) for rule in rules])
    )
    flagged = readings.join(
        _collect_temperature_flags(temperatures), list(READING_KEY), "left"
    ).withColumn("flags", sort_array(concat(rule_flags, coalesce("flags", array()))))

    flags_by_column = {"temperature_c": list(_TEMPERATURE_FLAGS)}
    for rule in rules:
        for column in rule.suspects:
            flags_by_column.setdefault(column, []).append(rule.name)
    masked_columns = {
        name: when(~arrays_overlap("flags", lit(flags_by_column[name])), col(name))
        for name in flags_by_column
    }
    return flagged.withColumns(masked_columns).select(
        *OBSERVATION_COLUMNS, array_join("flags", ",").alias("flags")
    )


def screen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analysis-ready history, with failing values set to null and flags naming the failed checks."""
    return save(
        screen_readings(HISTORY.read(spark, data_dir)),
        f"{create_scratch_folder(spark, 'screened')}/history",
    )


def _collect_temperature_flags(readings: DataFrame) -> DataFrame:
    failures = (
        check_against_buddies(readings, compacted=True).filter("suspect"),
        find_spikes(readings, compacted=True),
        _find_stuck_readings(readings),
    )
    flag_dfs = (
        df.select(*READING_KEY, lit(flag).alias("flag"))
        for flag, df in zip(_TEMPERATURE_FLAGS, failures)
    )
    return (
        reduce(DataFrame.union, flag_dfs)
        .groupBy(*READING_KEY)
        .agg(collect_list("flag").alias("flags"))
    )


def _find_stuck_readings(readings: DataFrame) -> DataFrame:
    """Return the readings within stuck periods. The join key includes the week to split up each city's series."""
    weeks = sequence(
        period_number("started_at", BLOCK_S), period_number("ended_at", BLOCK_S)
    )
    stuck_periods = find_stuck_periods(readings, compacted=True)
    periods_by_week = stuck_periods.select(
        "city", "started_at", "ended_at", explode(weeks).alias("week")
    )
    reading_keys = readings.select(
        *READING_KEY, period_number("event_time", BLOCK_S).alias("week")
    )
    return join_lookup(reading_keys, periods_by_week, ["city", "week"]).filter(
        "event_time BETWEEN started_at AND ended_at"
    )
