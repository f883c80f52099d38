"""Approximate daily quantiles, distinct counts and heavy hitters. Only a small sketch per task and day is shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from skyledger.functions.measures import null_if_not_finite
from skyledger.operators.readings import event_date, ingestion_date
from skyledger.sources.tables import HISTORY
from skyledger.workspace import save, create_scratch_folder

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Gives a relative rank error of about 0.1%.
_QUANTILE_ACCURACY = 1_000
# 2^14 registers take 16 KB at most and give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# With this many counters, a frequency is overestimated by at most 0.35% of the day's rows and never underestimated.
_FREQUENCY_COUNTERS = 768

_DISTINCT_KEYS = {"cities": ("city",), "observations": ("city", "event_time")}


def estimate_quantiles(
    history: DataFrame,
    measures: Sequence[str] = ("temperature_c", "pressure_hpa", "wind_speed_ms"),
) -> DataFrame:
    """Return the exact count and approximate ``QUANTILES`` of the finite values per event date and measure."""
    summaries = []
    for measure in measures:
        value = null_if_not_finite(measure).cast("double")
        estimates = percentile_approx(
            value, list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("estimates")
        summaries.append(
            struct(
                lit(measure).alias("measure"),
                count(value).alias("value_count"),
                estimates,
            )
        )
    return (
        history.groupBy(event_date())
        .agg(array(*summaries).alias("summaries"))
        .selectExpr("event_date", "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (estimates)",
            *[f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)],
        )
    )


def build_daily_sketches(history: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of ``cities`` and ``observations`` per ingestion date."""
    # Hash first to support composite keys and to count empty city names, which the sketch would otherwise skip.
    sketches = [
        hll_sketch_agg(xxhash64(*key), _HLL_LG_CONFIG_K).alias(name)
        for name, key in _DISTINCT_KEYS.items()
    ]
    return history.groupBy(ingestion_date()).agg(
        count("*").alias("row_count"), *sketches
    )


def estimate_distinct(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day and per week (starting on Monday) using only the daily sketches."""
    periods = "stack(2, 'day', ingestion_date, 'week', trunc(ingestion_date, 'week')) AS (level, period_start)"
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _DISTINCT_KEYS
    ]
    by_period = daily_sketches.selectExpr("*", periods).groupBy("level", "period_start")
    return by_period.agg(F.sum("row_count").alias("row_count"), *estimates)


def find_heavy_hitters(history: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the cities whose estimated share of an ingestion date's rows is at least ``min_share``.

    The default reports every city with at least 2% of the rows and none with under 1%, regardless of input order.
    """
    if not 0.005 <= min_share <= 1:
        raise ValueError(
            "The share must be from 0.005 to 1. A smaller one would drown in the sketch's error."
        )
    most_frequent = expr(
        f"approx_top_k(city, {int(2 / min_share)}, {_FREQUENCY_COUNTERS}) AS most_frequent"
    )
    return (
        history.groupBy(ingestion_date())
        .agg(most_frequent, count("*").alias("day_rows"))
        .selectExpr(
            "ingestion_date",
            "inline(most_frequent) AS (city, estimated_rows)",
            "day_rows",
        )
        .filter(col("estimated_rows") >= col("day_rows") * min_share)
    )


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's network-wide quantiles of temperature, pressure and wind."""
    return estimate_quantiles(HISTORY.read(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sketches and use them to estimate distinct cities and observations per day and week."""
    sketches = save(
        build_daily_sketches(HISTORY.read(spark, data_dir)),
        f"{create_scratch_folder(spark, 'sketches')}/daily",
    )
    return estimate_distinct(sketches)


def heavy_hitter_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities that account for a large share of each day's ingested rows."""
    return find_heavy_hitters(HISTORY.read(spark, data_dir))
