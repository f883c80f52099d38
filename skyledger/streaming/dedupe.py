"""Deduplicate observations from the raw stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.cleaning import clean_messages
from skyledger.operators.joins import join_lookup
from skyledger.operators.readings import event_date
from skyledger.schemas import (
    INT,
    LONG,
    READING_KEY,
    TIMESTAMP,
    UNSTAMPED_OBSERVATION,
    extend_schema,
)
from skyledger.sources.dated_table import collect_partition_dates
from skyledger.sources.stream_tables import StreamTable
from skyledger.sources.tables import RAW_MESSAGES
from skyledger.streaming.lateness import is_timely
from skyledger.streaming.run import StreamRun, available_now_run
from skyledger.workspace import cached, create_scratch_folder

_POSITION_FIELDS = {
    "message_id": LONG,
    "topic_partition": INT,
    "broker_time": TIMESTAMP,
}


def unique_table(path: str) -> StreamTable:
    """Return the table of deduplicated observations."""
    return StreamTable(path, UNSTAMPED_OBSERVATION, dated_by="event_time")


def untimely_table(path: str) -> StreamTable:
    """Return the table of late or future-dated observations, each with its message's position in the topic."""
    return StreamTable(
        path,
        extend_schema(UNSTAMPED_OBSERVATION, **_POSITION_FIELDS),
        dated_by="broker_time",
    )


def start_deduplicating(
    messages: DataFrame, unique: StreamTable, untimely: StreamTable, run: StreamRun
) -> StreamingQuery:
    """Append cleaned observations, dropping exact duplicates. Corrections differ in some value, so they are kept.

    Observations sent before their event time, or more than a day after it, are routed to ``untimely``. The rest are
    deduplicated against the existing rows in their date partitions. Duplicates within a batch are combined before the
    shuffle, so a heavily repeated message does not cause skew.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.withColumn("timely", is_timely("broker_time"))) as rows:
            untimely.append(rows.filter("timely IS NOT TRUE"), batch_id)
            incoming = rows.filter("timely").select(*unique.schema.names)
            dates = set(collect_partition_dates(incoming.select(event_date())))
            existing = unique.stored(batch.sparkSession, dates.__contains__)
            key_matches = join_lookup(
                existing, incoming.select(*READING_KEY).distinct(), READING_KEY, "semi"
            )
            unique.append(
                incoming.distinct().subtract(key_matches.select(*incoming.columns)),
                batch_id,
            )

    return run.start(
        clean_messages(messages, keep=list(_POSITION_FIELDS)).writeStream.foreachBatch(
            process_batch
        )
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw stream, dropping resent and re-polled duplicates."""
    folder = create_scratch_folder(spark, "dedupe")
    unique = unique_table(f"{folder}/unique")
    untimely = untimely_table(f"{folder}/untimely")
    start_deduplicating(
        RAW_MESSAGES.stream(spark, data_dir),
        unique,
        untimely,
        available_now_run(folder),
    ).awaitTermination()
    return unique.read(spark)
