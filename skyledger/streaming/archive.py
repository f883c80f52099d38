"""Archive the cleaned topic as the observation history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.messages import decode_observations
from skyledger.schemas import MESSAGE, OBSERVATION
from skyledger.sources.stream_tables import REJECTED, StreamTable
from skyledger.sources.topics import Topic
from skyledger.streaming.run import StreamRun


def archive_table(path: str) -> StreamTable:
    """Return the observations table of the archive at ``path``, partitioned by UTC event date."""
    return StreamTable(f"{path}/observations", OBSERVATION, dated_by="event_time")


def rejected_table(path: str) -> StreamTable:
    """Return the dead-letter table of the archive at ``path``: unmodified messages missing a city or event time."""
    return StreamTable(f"{path}/refused", MESSAGE, dated_by="broker_time")


def start_archiving(
    spark: SparkSession, cleaned_topic: Topic, path: str, run: StreamRun
) -> StreamingQuery:
    """Append each cleaned message to the observations or dead-letter table exactly once, even across restarts.

    Late observations, duplicates and those with implausible timestamps are all stored. Each batch adds one file per
    date partition, or more for a large partition, and files are compacted as batches accumulate.
    """
    is_observation = expr("city IS NOT NULL AND event_time IS NOT NULL")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_observations(batch, struct(*MESSAGE.names).alias("message"))
        rows = decoded.withColumn(REJECTED, when(~is_observation, col("message")))
        archive_table(path).append(rows, batch_id, rejects=rejected_table(path))

    return run.start(
        cleaned_topic.stream(spark, "earliest").writeStream.foreachBatch(process_batch)
    )
