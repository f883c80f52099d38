"""Deduplicate a history of repeated and revised readings to one row per city and event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, struct

from skyledger.functions.measures import is_plausible
from skyledger.functions.utc import utc_date
from skyledger.schemas import OBSERVATION_COLUMNS, READING_KEY, READING_VALUES

MESSAGE_ORDER_COLUMNS = ("broker_time", "message_id")


def deduplicate_readings(
    history: DataFrame,
    *columns: str,
    compacted: bool = False,
    within: Sequence[str] = ()
) -> DataFrame:
    """Return ``city``, ``event_time`` and the given columns from the latest record of each reading.

    Records are ranked by ``ingestion_time``, with ties broken by the greatest ``READING_VALUES`` in column order.
    Columns after the last requested one cannot affect the result, so they are not read. Duplicates are reduced
    map-side before the shuffle, however many there are. No shuffle is needed if the history is ``compacted``
    (already deduplicated) or is partitioned by columns listed in ``within``. Those columns must be constant
    across a reading's duplicates and are included in the output.

    Event times are whole seconds, so the result has at most 86,400 rows per city and day. Jobs rely on
    this bound when they process a city's day or week in a single task.
    """
    output_columns = (*READING_KEY, *columns, *within)
    if compacted:
        return history.select(*output_columns)
    tiebreak_columns = READING_VALUES[: 1 + max(map(READING_VALUES.index, columns))]
    return _max_row_per_reading(
        history, "ingestion_time", *tiebreak_columns, within=within
    ).select(*output_columns)


def compact(history: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each reading's full latest record, as in ``deduplicate_readings``, with its row count as ``copies``."""
    latest_records = _max_row_per_reading(
        history, "ingestion_time", *READING_VALUES, within=within
    )
    return latest_records.select(*OBSERVATION_COLUMNS, "copies", *within)


def get_latest_changes(
    observations: DataFrame, within: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return the observation from each reading's latest message, ordered by ``broker_time`` and ``message_id``.

    Ties are broken by the greatest remaining values in column order. ``aggregates`` are computed over all rows of
    a reading. See ``deduplicate_readings`` for ``within``.
    """
    keys = [*within, "event_time", "city"]
    columns = [
        column for column in observations.columns if column not in MESSAGE_ORDER_COLUMNS
    ]
    latest = F.max(
        struct(
            *MESSAGE_ORDER_COLUMNS,
            *[column for column in columns if column not in keys]
        )
    ).alias("newest")
    readings = observations.groupBy(*keys).agg(
        latest, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return readings.select("*", "newest.*").select(*columns, *aggregates)


def filter_plausible_temperatures(
    history: DataFrame,
    *columns: str,
    compacted: bool = False,
    within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate readings and keep those with a physically plausible temperature."""
    readings = deduplicate_readings(
        history, "temperature_c", *columns, compacted=compacted, within=within
    )
    return readings.filter(is_plausible("temperature_c"))


def aggregate_daily_temperatures(history: DataFrame) -> DataFrame:
    """Compute ``min_c``, ``max_c`` and ``mean_c`` per city and UTC ``event_date``."""
    return (
        filter_plausible_temperatures(history)
        .groupBy("city", event_date())
        .agg(*min_max_mean("temperature_c"))
    )


def event_date() -> Column:
    """Return the UTC date of ``event_time``."""
    return utc_date("event_time").alias("event_date")


def ingestion_date() -> Column:
    """Return the UTC date of ``ingestion_time``."""
    return utc_date("ingestion_time").alias("ingestion_date")


def min_max_mean(temperature: Column | str) -> list[Column]:
    """Return the ``min_c``, ``max_c`` and ``mean_c`` aggregate expressions."""
    return [
        F.min(temperature).alias("min_c"),
        F.max(temperature).alias("max_c"),
        avg(temperature).alias("mean_c"),
    ]


def _max_row_per_reading(
    df: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    # Taking the max of a struct sorts by the grouping key, and timestamps compare faster than city names.
    grouped = df.groupBy(*within, "event_time", "city")
    max_rows = grouped.agg(
        F.max(struct(*columns)).alias("winner"), count("*").alias("copies")
    )
    return max_rows.select(*READING_KEY, "winner.*", "copies", *within)
