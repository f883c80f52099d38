"""Streaming job that cleans messages from the raw topic and writes them to the cleaned topic."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.cleaning import clean_messages
from skyledger.operators.messages import (
    decode_observations,
    encode_observations,
    message_keys,
)
from skyledger.plans import REPLAY_CLOCK
from skyledger.plans.collection.publish import publish_complete_sweeps
from skyledger.sources.folders import Folder
from skyledger.sources.tables import LOCATIONS, RAW_MESSAGES, REPLIES
from skyledger.sources.topics import FolderTopic, StartPosition, Topic
from skyledger.streaming.run import StreamRun, available_now_run
from skyledger.workspace import create_scratch_folder

_STARTED = "_STARTED"


def start_cleaning(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    run: StreamRun,
    start: StartPosition = "latest",
    clock: datetime | None = None,
) -> StreamingQuery:
    """Append one cleaned JSON message to ``sink`` per valid raw message. Invalid messages never fail the query.

    ``start`` applies only to the first run, where ``latest`` skips the source's existing backlog. Restarts resume
    from the checkpoint without skipping messages. The query is stateless and requires no shuffle. Without a
    ``clock``, each micro-batch is timestamped with its own processing time.
    """
    if start not in ("earliest", "latest"):
        raise ValueError(f"Unknown start position: {start}")
    checkpoint = Folder(spark, run.checkpoint)
    if not checkpoint.is_marked(_STARTED):
        if start == "latest" and (backlog := source.fast_forward(spark)) is not None:
            replace(run, until_drained=True).start(
                sink.writer(backlog)
            ).awaitTermination()
        # Spark records no offsets for an empty source, so a marker is needed to tell a first run from a restart.
        checkpoint.mark(_STARTED)
    return run.start(
        sink.writer(
            encode_observations(clean_messages(source.stream(spark, start), clock))
        )
    )


def collect_and_clean(
    catalog: DataFrame,
    replies: DataFrame,
    raw_topic: Topic,
    cleaned_topic: Topic,
    report_path: str,
    run: StreamRun,
    clock: datetime | None = None,
) -> StreamingQuery:
    """Publish complete sweeps from stored replies to ``raw_topic``, then start cleaning it into ``cleaned_topic``."""
    publish_complete_sweeps(catalog, replies, raw_topic, report_path)
    return start_cleaning(
        replies.sparkSession, raw_topic, cleaned_topic, run, "earliest", clock
    )


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic to storage unchanged, preserving messages beyond the topic's retention period."""
    folder = create_scratch_folder(spark, "raw-copy")
    messages = FolderTopic(RAW_MESSAGES.path(data_dir)).stream(spark)
    available_now_run(folder).start(
        messages.writeStream.format("parquet").option("path", f"{folder}/raw")
    ).awaitTermination()
    return FolderTopic(f"{folder}/raw").read(spark)


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream over the raw topic and return the serialised cleaned messages."""
    folder = create_scratch_folder(spark, "cleaning")
    source = FolderTopic(RAW_MESSAGES.path(data_dir))
    sink = FolderTopic(f"{folder}/cleaned")
    start_cleaning(
        spark, source, sink, available_now_run(folder), "earliest"
    ).awaitTermination()
    return sink.read(spark).select(col("value").cast("string"))


def stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream over the raw topic and return each cleaned message's decoded columns and keys."""
    return decode_observations(stream_sink(spark, data_dir), message_keys())


def collect_and_normalize(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPLAY_CLOCK
) -> DataFrame:
    """Run collection and cleaning end to end: stored replies to raw messages to cleaned messages."""
    folder = create_scratch_folder(spark, "end-to-end")
    catalog = LOCATIONS.read(spark, data_dir)
    replies = REPLIES.read(spark, data_dir)
    raw = FolderTopic(f"{folder}/raw")
    cleaned = FolderTopic(f"{folder}/cleaned")
    query = collect_and_clean(
        catalog,
        replies,
        raw,
        cleaned,
        f"{folder}/failed_sweeps",
        available_now_run(folder),
        clock,
    )
    query.awaitTermination()
    return decode_observations(cleaned.read(spark))
