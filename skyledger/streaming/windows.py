"""Streaming aggregations over event-time windows.

Each micro-batch appends partial aggregates (counts, sums, minima and maxima) that merge across batches. Readers can
therefore query a window before it is complete, and a row is counted regardless of which batch it arrives in.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, cos, lit, radians, sin, window
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.measures import (
    null_if_not_finite,
    is_plausible,
    null_if_implausible,
)
from skyledger.functions.utc import HOUR_S, period_start
from skyledger.operators.cleaning import clean_messages
from skyledger.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from skyledger.sources.stream_tables import StreamTable, aggregate_by
from skyledger.sources.tables import HISTORY, RAW_MESSAGES
from skyledger.streaming.lateness import is_timely
from skyledger.streaming.run import StreamRun, available_now_run
from skyledger.workspace import create_scratch_folder


def hourly_table(path: str) -> StreamTable:
    """Define the table of temperature, humidity and precipitation aggregates per city and hour."""
    sum_columns = {
        "row_count": LONG,
        "temperatures": LONG,
        "sum_c": DOUBLE,
        "humidities": LONG,
        "sum_pct": LONG,
    }
    schema = build_schema(
        city=STRING,
        hour_start=TIMESTAMP,
        min_c=DOUBLE,
        max_c=DOUBLE,
        max_precip_mm=DOUBLE,
        **sum_columns,
    )
    combine = aggregate_by(
        ["hour_start", "city"],
        sum=list(sum_columns),
        min=["min_c"],
        max=["max_c", "max_precip_mm"],
    )
    mean_exprs = (
        "try_divide(sum_c, temperatures) AS mean_c",
        "try_divide(sum_pct, humidities) AS mean_humidity_pct",
    )
    output_exprs = (
        "city",
        "hour_start",
        "row_count",
        "min_c",
        "max_c",
        *mean_exprs,
        "max_precip_mm",
    )
    return StreamTable(
        path, schema, "hour_start", combine, lambda df: df.selectExpr(*output_exprs)
    )


def wind_table(path: str) -> StreamTable:
    """Define the table of wind aggregates per city and three-hour window."""
    sum_columns = {
        "row_count": LONG,
        "sum_ms": DOUBLE,
        "vectors": LONG,
        "sum_east": DOUBLE,
        "sum_north": DOUBLE,
    }
    schema = build_schema(
        city=STRING, window_start=TIMESTAMP, max_gust_ms=DOUBLE, **sum_columns
    )
    combine = aggregate_by(
        ["window_start", "city"], sum=list(sum_columns), max=["max_gust_ms"]
    )
    vector_speed_expr = (
        "try_divide(hypot(sum_east, sum_north), vectors) AS vector_speed_ms"
    )
    output_exprs = (
        "city",
        "window_start",
        "row_count",
        "sum_ms / row_count AS mean_speed_ms",
        "max_gust_ms",
        vector_speed_expr,
    )
    return StreamTable(
        path, schema, "window_start", combine, lambda df: df.selectExpr(*output_exprs)
    )


def start_hourly_summary(
    messages: DataFrame, table: StreamTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that aggregates on-time raw messages by city and UTC event hour, without deduplicating them."""
    cleaned_df = clean_messages(
        messages,
        keep=["broker_time"],
        measures=["temperature_c", "humidity_pct", "precip_mm"],
    )
    partials_df = cleaned_df.filter(is_timely("broker_time")).select(
        "city",
        period_start("event_time", HOUR_S).alias("hour_start"),
        lit(1).alias("row_count"),
        *[
            null_if_not_finite("temperature_c").alias(name)
            for name in ("min_c", "max_c", "sum_c")
        ],
        _non_null_indicator(null_if_not_finite("temperature_c")).alias("temperatures"),
        col("humidity_pct").alias("sum_pct"),
        _non_null_indicator(col("humidity_pct")).alias("humidities"),
        null_if_not_finite("precip_mm").alias("max_precip_mm"),
    )
    return run.start(partials_df.writeStream.foreachBatch(table.append))


def start_sliding_wind(
    observations: DataFrame, table: StreamTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that aggregates wind per city over three-hour windows with a one-hour slide.

    ``vector_speed_ms`` is the magnitude of the mean wind vector. It falls below the mean speed as the direction varies.
    """
    speed = col("wind_speed_ms")
    direction = radians(null_if_implausible("wind_direction_deg"))
    partials_df = observations.filter(
        is_plausible("wind_speed_ms") & is_timely("ingestion_time")
    ).select(
        "city",
        window("event_time", "3 hours", "1 hour")["start"].alias("window_start"),
        lit(1).alias("row_count"),
        speed.alias("sum_ms"),
        _non_null_indicator(direction).alias("vectors"),
        (speed * sin(direction)).alias("sum_east"),
        (speed * cos(direction)).alias("sum_north"),
        null_if_not_finite("wind_gust_ms").alias("max_gust_ms"),
    )
    return run.start(partials_df.writeStream.foreachBatch(table.append))


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw stream per city in hourly windows, accepting messages up to one day late."""
    folder = create_scratch_folder(spark, "hourly")
    table = hourly_table(f"{folder}/table")
    start_hourly_summary(
        RAW_MESSAGES.stream(spark, data_dir), table, available_now_run(folder)
    ).awaitTermination()
    return table.read(spark)


def stream_sliding_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean wind speed, vector speed and peak gust per city over three-hour windows that slide hourly."""
    folder = create_scratch_folder(spark, "wind")
    table = wind_table(f"{folder}/table")
    start_sliding_wind(
        HISTORY.stream(spark, data_dir), table, available_now_run(folder)
    ).awaitTermination()
    return table.read(spark)


def _non_null_indicator(value: Column) -> Column:
    return value.isNotNull().cast("int")
