"""Continuously updated tables of current conditions per city and ingestion metrics for the raw topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.utc import HOUR_S, period_start, seconds_between
from skyledger.operators.cleaning import classify_messages, clean_messages
from skyledger.schemas import (
    INT,
    LONG,
    TIMESTAMP,
    UNSTAMPED_OBSERVATION,
    extend_schema,
    build_schema,
)
from skyledger.sources.stream_tables import StreamTable, aggregate_by
from skyledger.sources.tables import RAW_MESSAGES
from skyledger.streaming.run import StreamRun, available_now_run
from skyledger.workspace import create_scratch_folder


def conditions_table(path: str) -> StreamTable:
    """Return the table of each city's latest observation, with its source message's ID and broker time."""
    schema = extend_schema(
        UNSTAMPED_OBSERVATION, message_id=LONG, broker_time=TIMESTAMP
    )

    def get_latest_per_city(df: DataFrame) -> DataFrame:
        latest = max_by(
            struct(*schema.names), struct("event_time", "broker_time", "message_id")
        )
        return df.groupBy("city").agg(latest.alias("newest")).select("newest.*")

    return StreamTable(path, schema, combine=get_latest_per_city)


def metrics_table(path: str) -> StreamTable:
    """Return the table of message counts per topic partition and hour of broker time."""
    count_fields = dict.fromkeys(
        ("messages", "value_bytes", "kept", "dropped", "late"), LONG
    )
    schema = build_schema(
        topic_partition=INT, hour_start=TIMESTAMP, **count_fields, last_message_id=LONG
    )
    combine = aggregate_by(
        ["topic_partition", "hour_start"],
        sum=list(count_fields),
        max=["last_message_id"],
    )
    return StreamTable(path, schema, "hour_start", combine)


def start_tracking_conditions(
    messages: DataFrame, table: StreamTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each city's latest observation by event time, regardless of arrival order.

    Observations with an event time after their broker time are dropped, since one bad clock could block later updates.
    """
    observations = clean_messages(messages, keep=["message_id", "broker_time"]).filter(
        "event_time <= broker_time"
    )
    return run.start(observations.writeStream.foreachBatch(table.append))


def start_ingest_metrics(
    messages: DataFrame, table: StreamTable, run: StreamRun, late_after_s: int = HOUR_S
) -> StreamingQuery:
    """Maintain hourly counts of received, kept, dropped and late messages for each partition of the raw topic."""
    is_valid = isnull("reason")
    counts = classify_messages(messages, measures=[]).select(
        "topic_partition",
        period_start("broker_time", HOUR_S).alias("hour_start"),
        lit(1).alias("messages"),
        expr("coalesce(octet_length(value), 0) AS value_bytes"),
        is_valid.cast("int").alias("kept"),
        (~is_valid).cast("int").alias("dropped"),
        (is_valid & (seconds_between("event_time", "broker_time") > late_after_s))
        .cast("int")
        .alias("late"),
        col("message_id").alias("last_message_id"),
    )
    return run.start(counts.writeStream.foreachBatch(table.append))


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each city's current conditions from the raw stream."""
    folder = create_scratch_folder(spark, "conditions")
    table = conditions_table(f"{folder}/table")
    start_tracking_conditions(
        RAW_MESSAGES.stream(spark, data_dir), table, available_now_run(folder)
    ).awaitTermination()
    return table.read(spark).drop("broker_time")


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly message counts for each partition of the raw topic."""
    folder = create_scratch_folder(spark, "metrics")
    table = metrics_table(f"{folder}/table")
    start_ingest_metrics(
        RAW_MESSAGES.stream(spark, data_dir), table, available_now_run(folder)
    ).awaitTermination()
    return table.read(spark)
