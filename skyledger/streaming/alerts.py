"""Streaming alerts for frost, extreme temperatures and cities that stop reporting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from skyledger.functions.measures import is_plausible
from skyledger.functions.utc import DAY_S, seconds_between, utc_date
from skyledger.operators.cleaning import clean_messages
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranks import percentile_position, compute_order_statistics
from skyledger.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from skyledger.sources.stream_tables import StreamTable, aggregate_by
from skyledger.sources.tables import HISTORY, RAW_MESSAGES
from skyledger.streaming.episodes import (
    earliest_date,
    pre_aggregate_intervals,
    merge_intervals,
)
from skyledger.streaming.lateness import is_timely
from skyledger.streaming.run import StreamRun, available_now_run
from skyledger.workspace import cached, create_scratch_folder

FREEZING_C = 0
THAW_THRESHOLD_C = 2
MAX_SILENCE_S = DAY_S

_TEMPERATURE_SCHEMA = build_schema(
    city=STRING, event_time=TIMESTAMP, temperature_c=DOUBLE
)


def frost_table(path: str) -> StreamTable:
    """Return the table with one row per frost alert. ``closed_at`` is null while the alert is open."""
    days_type = ArrayType(build_schema(opened_at=TIMESTAMP, lowest_c=DOUBLE))
    schema = build_schema(
        city=STRING,
        opened_at=TIMESTAMP,
        closed_at=TIMESTAMP,
        lowest_c=DOUBLE,
        days=days_type,
    )
    return StreamTable(
        path, schema, "closed_at", present=lambda alerts: alerts.drop("days")
    )


def silence_table(path: str) -> StreamTable:
    """Return the table with one row per silence alert. ``heard_again`` is null until the city reports again."""

    def select_alerts(intervals: DataFrame) -> DataFrame:
        alerts = intervals.filter(col("silent_s") > MAX_SILENCE_S)
        return alerts.selectExpr(
            "city", "until AS last_heard", "heard_again", "silent_s"
        )

    schema = build_schema(
        city=STRING,
        since=TIMESTAMP,
        until=TIMESTAMP,
        heard_again=TIMESTAMP,
        silent_s=DOUBLE,
    )
    return StreamTable(path, schema, "heard_again", present=select_alerts)


def extremes_table(path: str) -> StreamTable:
    """Return the table with one row per extreme-temperature message, plus the breached limit and its ``kind``."""
    reading_schema = build_schema(
        message_id=LONG, city=STRING, event_time=TIMESTAMP, temperature_c=DOUBLE
    )
    return StreamTable(
        path, extend_schema(reading_schema, kind=STRING, limit_c=DOUBLE), "event_time"
    )


def start_frost_alerts(
    observations: DataFrame, table: StreamTable, run: StreamRun
) -> StreamingQuery:
    """Open an alert when a city drops to 0 °C and close it at 2 °C. The hysteresis prevents flapping.

    Readings with the same city and event time are reduced to the minimum. Timely rows are applied in event-time order
    whenever they arrive, so any alert can still shift, split or merge. The temperature history needed to recompute
    alerts is stored under the checkpoint location.
    """
    aggregate_min = aggregate_by(["event_time", "city"], min=["temperature_c"])
    temperatures = StreamTable(
        f"{run.checkpoint}/temperatures",
        _TEMPERATURE_SCHEMA,
        "event_time",
        aggregate_min,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as rows:
            start_date = earliest_date(rows, "event_time")
            temperatures.append(rows, batch_id)
        readings, alerts = (
            t.stored(batch.sparkSession, lambda day: day >= start_date)
            for t in (temperatures, table)
        )
        prior_days = alerts.select("city", inline("days")).filter(
            utc_date("opened_at") < start_date
        )
        table.replace_since(
            start_date, _compute_frost_alerts(readings, prior_days), batch_id
        )

    valid_observations = observations.filter(
        is_timely("ingestion_time") & is_plausible("temperature_c")
    )
    return run.start(
        valid_observations.select(*_TEMPERATURE_SCHEMA.names).writeStream.foreachBatch(
            process_batch
        )
    )


def start_silence_alerts(
    observations: DataFrame, table: StreamTable, run: StreamRun
) -> StreamingQuery:
    """Alert when nothing has been ingested for a city for more than a day, and record when ingestion resumes.

    Open gaps are measured against the latest ingestion time across all cities, so an alert fires while the city is
    still silent. A late-arriving row shortens, splits or retracts the alert it falls within.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(pre_aggregate_intervals(batch, MAX_SILENCE_S)) as updates:
            start_date = earliest_date(updates, "since")
            df = updates.union(
                table.stored(batch.sparkSession, lambda day: day >= start_date).select(
                    *updates.columns
                )
            )
            max_ingestion_time = timestamp_micros(
                lit(df.agg(unix_micros(F.max("until"))).first()[0])
            )
            activity_intervals = (
                merge_intervals(df, MAX_SILENCE_S)
                .withColumn(
                    "heard_again",
                    lead("since").over(Window.partitionBy("city").orderBy("since")),
                )
                .withColumn(
                    "silent_s",
                    seconds_between(
                        "until", coalesce("heard_again", max_ingestion_time)
                    ),
                )
            )
            table.replace_since(start_date, activity_intervals, batch_id)

    intervals = observations.selectExpr(
        "city", "ingestion_time AS since", "ingestion_time AS until"
    )
    return run.start(intervals.writeStream.foreachBatch(process_batch))


def compute_temperature_limits(history: DataFrame, min_rows: int = 24) -> DataFrame:
    """Compute the exact 5th (``low``) and 95th (``high``) percentiles of each city's plausible past temperatures."""
    valid_history = history.filter(is_plausible("temperature_c"))
    positions = {"low": percentile_position(5), "high": percentile_position(95)}
    limits = compute_order_statistics(
        valid_history, ["city"], "temperature_c", floor("temperature_c"), **positions
    )
    return limits.filter(col("n") >= min_rows).drop("n")


def start_extreme_alerts(
    messages: DataFrame, limits: DataFrame, table: StreamTable, run: StreamRun
) -> StreamingQuery:
    """Alert on every message whose temperature is plausible but outside its city's static limits."""
    observations = clean_messages(
        messages, keep=["message_id"], measures=["temperature_c"]
    )
    alerts = (
        join_lookup(
            observations.filter(is_plausible("temperature_c")), limits, ["city"]
        )
        .filter("temperature_c < low OR temperature_c > high")
        .withColumn("kind", expr("if(temperature_c < low, 'low', 'high')"))
        .withColumn("limit_c", expr("if(temperature_c < low, low, high)"))
    )
    return run.start(
        alerts.select(*table.schema.names).writeStream.foreachBatch(table.append)
    )


def stream_frost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise a frost alert when a city's temperature drops to freezing, and clear it at the thaw threshold."""
    folder = create_scratch_folder(spark, "frost")
    table = frost_table(f"{folder}/table")
    start_frost_alerts(
        HISTORY.stream(spark, data_dir), table, available_now_run(folder)
    ).awaitTermination()
    return table.read(spark)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a city has sent no data for more than a day, and record when it resumes."""
    folder = create_scratch_folder(spark, "silence")
    table = silence_table(f"{folder}/table")
    start_silence_alerts(
        HISTORY.stream(spark, data_dir), table, available_now_run(folder)
    ).awaitTermination()
    return table.read(spark)


def stream_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an incoming temperature is extreme for its city, based on the stored history."""
    folder = create_scratch_folder(spark, "extremes")
    table = extremes_table(f"{folder}/table")
    limits = compute_temperature_limits(HISTORY.read(spark, data_dir))
    start_extreme_alerts(
        RAW_MESSAGES.stream(spark, data_dir), limits, table, available_now_run(folder)
    ).awaitTermination()
    return table.read(spark)


def _compute_frost_alerts(readings: DataFrame, prior_days: DataFrame) -> DataFrame:
    """Compute frost alerts from full days of readings and the earlier ``days`` entries of alerts already open.

    Each day is first pre-aggregated to its frost intervals and first thaw, which may close the previous day's alert.
    """
    is_freezing = col("temperature_c") <= FREEZING_C
    is_thawing = col("temperature_c") >= THAW_THRESHOLD_C
    events = readings.filter(is_freezing | is_thawing).select(
        "city",
        utc_date("event_time").alias("day"),
        when(is_freezing, col("event_time")).alias("opened_at"),
        when(is_thawing, col("event_time")).alias("closed_at"),
        when(is_freezing, col("temperature_c")).alias("lowest_c"),
    )
    daily = _aggregate_between_thaws(events, ["city", "day"]).filter(
        "opened_at IS NOT NULL OR thaws_before = 0"
    )
    days_agg = expr(
        "collect_list(if(opened_at IS NULL, NULL, (opened_at, lowest_c))) AS days"
    )
    intervals = daily.unionByName(prior_days, allowMissingColumns=True)
    return _aggregate_between_thaws(intervals, ["city"], days_agg).filter(
        "opened_at IS NOT NULL"
    )


def _aggregate_between_thaws(
    df: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(coalesce("opened_at", "closed_at"))
    thaws_before = count("closed_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    min_aggs = [
        F.min(column).alias(column) for column in ("opened_at", "closed_at", "lowest_c")
    ]
    return (
        df.withColumn("thaws_before", thaws_before)
        .groupBy(*keys, "thaws_before")
        .agg(*min_aggs, *extra_aggs)
    )
