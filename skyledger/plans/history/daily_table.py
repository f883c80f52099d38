"""A materialized table of daily temperatures, refreshed incrementally from new messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from skyledger.functions.measures import null_if_not_finite
from skyledger.operators.joins import join_lookup
from skyledger.operators.readings import deduplicate_readings, event_date, min_max_mean
from skyledger.plans import REPLAY_CLOCK
from skyledger.plans.history.maintenance import merge_messages, write_compacted
from skyledger.schemas import BOOLEAN, DATE, DOUBLE, LONG, STRING, build_schema
from skyledger.sources.dated_table import DatePartitionedTable, collect_partition_dates
from skyledger.sources.tables import HISTORY, RAW_MESSAGES
from skyledger.workspace import truncate_lineage, create_scratch_folder

DAILY_TEMPERATURES = build_schema(
    city=STRING,
    event_date=DATE,
    readings=LONG,
    min_c=DOUBLE,
    max_c=DOUBLE,
    mean_c=DOUBLE,
    refreshed=BOOLEAN,
)

_CITY_DAY_KEY = ["city", "event_date"]


def create_daily_table(
    history: DataFrame, path: str, compacted: bool = False
) -> DatePartitionedTable:
    """Write each city's daily reading count and the min, max and mean of its finite temperatures.

    Set ``compacted`` if the history is already deduplicated to one row per reading.
    """
    table = DatePartitionedTable(path, DAILY_TEMPERATURES)
    table.replace_all(
        _aggregate_daily_temperatures(
            deduplicate_readings(history, "temperature_c", compacted=compacted),
            refreshed=False,
        )
    )
    return table


def refresh_daily_table(
    table: DatePartitionedTable,
    history: DatePartitionedTable,
    messages: DataFrame,
    clock: datetime | None = None,
) -> None:
    """Merge raw messages into the stored ``history``, and upsert the affected city-days, flagged as ``refreshed``.

    A correction can invalidate a day's min or max, so each affected day is fully recomputed from its readings.
    Only the affected date partitions of either table are read. Rerun to recover from an interruption.
    """
    spark = messages.sparkSession
    affected_keys = truncate_lineage(
        merge_messages(history, messages, clock).select(*_CITY_DAY_KEY).distinct()
    )
    dates = collect_partition_dates(affected_keys)
    readings = join_lookup(
        history.read(spark, dates), affected_keys, _CITY_DAY_KEY, "semi"
    )
    unchanged = table.read(spark, dates).join(affected_keys, _CITY_DAY_KEY, "anti")
    table.replace_dates(
        unchanged.unionByName(_aggregate_daily_temperatures(readings, refreshed=True))
    )


def refresh_daily_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily temperature table from the history, then refresh it incrementally with the new messages."""
    folder = create_scratch_folder(spark, "daily")
    history = write_compacted(HISTORY.read(spark, data_dir), f"{folder}/history")
    table = create_daily_table(
        history.read(spark), f"{folder}/temperatures", compacted=True
    )
    refresh_daily_table(
        table, history, RAW_MESSAGES.read(spark, data_dir), REPLAY_CLOCK
    )
    return table.read(spark)


def _aggregate_daily_temperatures(readings: DataFrame, refreshed: bool) -> DataFrame:
    return readings.groupBy("city", event_date()).agg(
        count("*").alias("readings"),
        *min_max_mean(null_if_not_finite("temperature_c")),
        lit(refreshed).alias("refreshed"),
    )
