"""Validation and profiling of measure values, which the cleaning step does not range-check."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    expr,
    inline,
    when,
)

from skyledger.functions.measures import (
    PHYSICAL_RANGES,
    explode_measures,
    null_if_not_finite,
    is_finite,
    is_plausible,
    measure_name,
)
from skyledger.operators.readings import deduplicate_readings, ingestion_date
from skyledger.schemas import MEASURE_COLUMNS
from skyledger.sources.tables import HISTORY


class ValueRule(NamedTuple):
    """A row-level validation rule and the columns that a violation invalidates."""

    name: str
    suspects: tuple[str, ...]
    is_broken: Column


def value_rules() -> list[ValueRule]:
    """Return the range and cross-column validation rules.

    Each range rule is named after its column; nulls pass, while NaN and infinities fail.
    ``min_above_max`` and ``gust_below_speed`` compare two columns where both are finite.
    """
    min_max_columns = "temperature_min_c", "temperature_max_c"
    return [
        *(
            ValueRule(column, (column,), ~is_plausible(column))
            for column in PHYSICAL_RANGES
        ),
        ValueRule("min_above_max", min_max_columns, _exceeds(*min_max_columns)),
        ValueRule(
            "gust_below_speed",
            ("wind_gust_ms",),
            _exceeds("wind_speed_ms", "wind_gust_ms"),
        ),
    ]


def broken_rules(history: DataFrame) -> DataFrame:
    """Return one row per reading and violated ``rule``, with the ``observed`` value."""
    violations = [
        when(
            rule.is_broken,
            expr(
                f"named_struct('rule', '{rule.name}', 'observed', double({rule.suspects[0]}))"
            ),
        )
        for rule in value_rules()
    ]
    return (
        deduplicate_readings(history, *MEASURE_COLUMNS)
        .filter(coalesce(*violations).isNotNull())
        .select("city", "event_time", inline(array_compact(array(*violations))))
    )


def profile_fields(history: DataFrame) -> DataFrame:
    """Return null, non-finite and zero counts, and statistics of the finite values, per ingestion date and measure.

    All metrics are derived from value frequencies, which are counted in one pass before the shuffle.
    """
    return (
        history.select(ingestion_date(), explode_measures())
        .groupBy("ingestion_date", "measure_index", "value")
        .agg(count("*").alias("n"))
        .withColumn("usable", null_if_not_finite("value"))
        .groupBy("ingestion_date", measure_name())
        .agg(
            F.sum("n").alias("row_count"),
            expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            expr(
                "sum(if(value IS NOT NULL AND usable IS NULL, n, 0)) AS non_finite_count"
            ),
            expr("sum(if(value = 0, n, 0)) AS zero_count"),
            count("usable").alias("distinct_count"),
            F.min("usable").alias("min_value"),
            F.max("usable").alias("max_value"),
            expr("sum(usable * n) / sum(if(usable IS NULL, NULL, n)) AS mean_value"),
        )
    )


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag physically impossible values that the cleaning step does not reject."""
    return broken_rules(HISTORY.read(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure by ingestion date, to detect missing fields and changes in value range."""
    return profile_fields(HISTORY.read(spark, data_dir))


def _exceeds(left: str, right: str) -> Column:
    return is_finite(left) & is_finite(right) & expr(f"{left} > {right}")
