"""Streaming sessionisation of rain events per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.measures import is_wet
from skyledger.functions.utc import HOUR_S
from skyledger.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from skyledger.sources.stream_tables import StreamTable
from skyledger.sources.tables import HISTORY
from skyledger.streaming.episodes import (
    earliest_date,
    pre_aggregate_intervals,
    merge_intervals,
)
from skyledger.streaming.lateness import is_timely
from skyledger.streaming.run import StreamRun, available_now_run
from skyledger.workspace import cached, create_scratch_folder

MAX_GAP_S = 2 * HOUR_S


def sessions_table(path: str) -> StreamTable:
    """Return the table with one row per rain session, spanning its first to its latest wet observation."""
    schema = build_schema(
        city=STRING,
        first_wet=TIMESTAMP,
        last_wet=TIMESTAMP,
        row_count=LONG,
        peak_mm=DOUBLE,
    )
    return StreamTable(
        path, schema, dated_by=f"last_wet + INTERVAL {MAX_GAP_S} SECONDS"
    )


def start_rain_sessions(
    observations: DataFrame, table: StreamTable, run: StreamRun
) -> StreamingQuery:
    """Group each city's timely wet observations into sessions separated by gaps of more than two hours.

    An out-of-order observation may extend a session or merge two. Dry observations do not close a session.
    """
    aggs = expr("sum(row_count) AS row_count"), expr("max(peak_mm) AS peak_mm")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(pre_aggregate_intervals(batch, MAX_GAP_S, aggs)) as updates:
            start_date = earliest_date(updates, "since")
            existing = table.stored(batch.sparkSession, lambda day: day >= start_date)
            sessions = merge_intervals(updates.union(existing), MAX_GAP_S, aggs)
            table.replace_since(
                start_date, sessions.toDF(*table.schema.names), batch_id
            )

    wet_rows = observations.filter(is_timely("ingestion_time") & is_wet())
    intervals = wet_rows.selectExpr(
        "city",
        "event_time since",
        "event_time until",
        "1L row_count",
        "precip_mm peak_mm",
    )
    return run.start(intervals.writeStream.foreachBatch(process_batch))


def stream_rain_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each city's wet observations into rain sessions, including sessions that are still open."""
    folder = create_scratch_folder(spark, "rain")
    table = sessions_table(f"{folder}/table")
    start_rain_sessions(
        HISTORY.stream(spark, data_dir), table, available_now_run(folder)
    ).awaitTermination()
    return table.read(spark)
