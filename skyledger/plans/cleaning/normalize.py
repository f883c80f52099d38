"""Normalize a batch of raw messages into tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from skyledger.operators.cleaning import (
    clean_messages,
    classify_messages,
    with_envelope,
    with_text,
)
from skyledger.plans import REPLAY_CLOCK
from skyledger.schemas import OBSERVATION_COLUMNS
from skyledger.sources.tables import RAW_MESSAGES
from skyledger.workspace import cached, save, create_scratch_folder


def land_envelopes(messages: DataFrame, landing_path: str) -> DataFrame:
    """Write every message to a landing table as typed ``location`` and ``data`` structs, and return the table.

    Nothing is dropped or defaulted, so missing rainfall remains distinguishable from zero rainfall.
    """
    parsed = with_envelope(with_text(messages))
    return save(parsed.select("message_id", "broker_time", "envelope.*"), landing_path)


def clean_and_quarantine(
    messages: DataFrame,
    cleaned_path: str,
    quarantine_path: str,
    clock: datetime | None = None,
) -> DataFrame:
    """Write valid observations and rejected messages to separate tables, and return the quarantine table.

    A quarantined message keeps its position and original bytes, with an added ``reason``. Every message is
    parsed once and written to exactly one of the two tables.
    """
    rejected_bytes = when(isnotnull("reason"), col("value"))
    with cached(
        classify_messages(messages, clock).withColumn("value", rejected_bytes)
    ) as classified:
        save(
            classified.filter("reason IS NULL").select(*OBSERVATION_COLUMNS),
            cleaned_path,
        )
        return save(
            classified.filter("reason IS NOT NULL").select(*messages.columns, "reason"),
            quarantine_path,
        )


def normalize_observations(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPLAY_CLOCK
) -> DataFrame:
    """Convert raw messages to flat, typed observations, dropping incomplete records."""
    return clean_messages(RAW_MESSAGES.read(spark, data_dir), clock)


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw topic into a typed landing table without dropping any messages."""
    landed = land_envelopes(
        RAW_MESSAGES.read(spark, data_dir),
        f"{create_scratch_folder(spark, 'landing')}/envelopes",
    )
    return landed.select("message_id", "broker_time", "location.*", "data.*")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages rejected by cleaning, and return each one's rejection reason and size."""
    scratch_dir = create_scratch_folder(spark, "quarantine")
    messages = RAW_MESSAGES.read(spark, data_dir)
    rejected = clean_and_quarantine(
        messages, f"{scratch_dir}/cleaned", f"{scratch_dir}/rejected", REPLAY_CLOCK
    )
    value_bytes = "bigint(coalesce(octet_length(value), 0)) AS value_bytes"
    return rejected.selectExpr("message_id", "broker_time", "reason", value_bytes)
