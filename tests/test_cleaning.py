"""Tests for cleaning raw messages into observations. All corrupted messages are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from skyledger.operators.cleaning import clean_messages, classify_messages
from skyledger.plans.cleaning.drift import profile_json_keys
from skyledger.plans.cleaning.normalize import clean_and_quarantine
from skyledger.sources.tables import RAW_MESSAGES
from tests.support.compare import assert_rows_equal, to_dicts, to_tuples
from tests.support.rows import (
    ABSENT,
    FIXED_NOW,
    INF,
    NAN,
    START,
    START_S,
    envelope,
    make_messages_df,
)


def test_rejected_messages_get_first_matching_reason(spark):
    cases = [
        (None, "empty"),
        ("", "empty"),
        (" ", "not_object"),
        (f"[{envelope()}]", "not_object"),
        (envelope().encode().replace(b"Port", b"P\xffrt"), "not_object"),
        ("{}", "no_city"),
        (envelope(None, temperature=None), "no_city"),
        (envelope(temperature=NAN), "no_temperature"),
        (envelope(temperature="3.5"), "no_temperature"),
        (envelope(temperature=ABSENT, Temperature=3.5), "no_temperature"),
        (envelope(observationTime=float(START_S)), "no_time"),
        (envelope(observationTime=START_S * 1000), "time_out_of_range"),
        (envelope(observationTime=2**63 - 1), "time_out_of_range"),
        (envelope(observationTime=253_402_300_800), "time_out_of_range"),
        (envelope(observationTime=253_402_300_799), None),
        (envelope(observationTime=-62_135_596_800), None),
    ]
    classified_df = classify_messages(
        make_messages_df(spark, *[value for value, _ in cases])
    )
    assert_rows_equal(
        classified_df.select("message_id", "reason"),
        [(i, reason) for i, (_, reason) in enumerate(cases)],
    )


def test_keeps_complete_messages_with_edge_case_values(spark):
    payload = envelope(
        "",
        temperature=INF,
        humidity=250,
        precipitationIntensity=NAN,
        observationTime=-1,
    )
    cleaned_df = clean_messages(
        make_messages_df(
            spark,
            payload,
            payload,
            envelope(7, temperature=0, humidity=81.0, uvIndex=3),
        )
    )
    assert_rows_equal(
        cleaned_df.select(
            "city", "temperature_c", "humidity_pct", "precip_mm", "event_time"
        ),
        [("", INF, 250, NAN, datetime(1969, 12, 31, 23, 59, 59))] * 2
        + [("7", 0.0, None, 0.0, START)],
    )


def test_selecting_subset_of_measures_returns_same_rows(spark, awkward_dir):
    messages_df = RAW_MESSAGES.read(spark, awkward_dir)
    projected_df = clean_messages(messages_df, FIXED_NOW, measures=["precip_mm"])
    assert "humidity_pct" not in projected_df.columns
    assert_rows_equal(
        projected_df,
        to_tuples(clean_messages(messages_df, FIXED_NOW).select(*projected_df.columns)),
    )


def test_ingestion_time_defaults_to_single_processing_timestamp(spark):
    before = datetime.now(UTC).replace(tzinfo=None)
    [(ingestion_time,)] = set(
        to_tuples(
            clean_messages(make_messages_df(spark, envelope(), envelope("B"))).select(
                "ingestion_time"
            )
        )
    )
    assert before <= ingestion_time <= datetime.now(UTC).replace(tzinfo=None)


def test_rejects_timezone_naive_ingestion_time(spark):
    with pytest.raises(ValueError, match="time zone"):
        clean_messages(make_messages_df(spark), START)


def test_every_message_is_cleaned_or_quarantined_with_raw_payload(
    spark, awkward_dir, tmp_path
):
    messages_df = RAW_MESSAGES.read(spark, awkward_dir)
    rejected_df = clean_and_quarantine(
        messages_df, f"{tmp_path}/cleaned", f"{tmp_path}/rejected", FIXED_NOW
    )
    cleaned_df = spark.read.parquet(f"{tmp_path}/cleaned")
    assert_rows_equal(cleaned_df, to_tuples(clean_messages(messages_df, FIXED_NOW)))
    assert cleaned_df.count() + rejected_df.count() == messages_df.count()
    assert rejected_df.drop("reason").exceptAll(messages_df).isEmpty()


def test_json_key_profile_distinguishes_types_and_skips_malformed_json(spark):
    mixed_types = (
        '{"a": 1, "a": "1", "b:1": -Infinity, "c": 1E5, "d": [1, "x"], "e": "{}", "data": {"f": 1'
        + "0" * 30
        + "}}"
    )
    duplicate_path = '{"data.f": 2, "data": {"f": 3, "g": {"deeper": 1}, "h": "NaN", "i": NaN, "humidity": false}}'
    malformed = [
        '{"z": 01}',
        '{"z": 1.}',
        '{"z": "\\q"}',
        '{"z": "\t"}',
        '{"z": 1 2}',
        "{1: 2}",
        '{"z": 1}x',
    ]
    profile = to_dicts(
        profile_json_keys(
            make_messages_df(spark, mixed_types, duplicate_path, *malformed)
        )
    )
    assert {(row["path"], row["json_type"]): row["messages"] for row in profile} == {
        ("a", "string"): 1,
        ("b:1", "decimal"): 1,
        ("c", "decimal"): 1,
        ("d", "array"): 1,
        ("e", "string"): 1,
        ("data", "object"): 2,
        ("data.f", "integer"): 2,
        ("data.g", "object"): 1,
        ("data.h", "string"): 1,
        ("data.i", "decimal"): 1,
        ("data.humidity", "boolean"): 1,
    }
    assert {row["path"] for row in profile if row["declared"]} == {
        "data",
        "data.humidity",
    }
