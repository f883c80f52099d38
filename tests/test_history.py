"""Tests for compacting, merging, backfilling and exporting the history table."""

import json
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from skyledger.operators.readings import compact, deduplicate_readings
from skyledger.plans.history.daily_table import refresh_daily_temperatures
from skyledger.plans.history.export import export_documents
from skyledger.schemas import MESSAGE
from skyledger.sources.tables import HISTORY, RAW_MESSAGES
from tests.support.compare import assert_rows_equal
from tests.support.plans import count_shuffled_rows
from tests.support.rows import (
    INF,
    NAN,
    append_parquet_file,
    at,
    envelope,
    make_history_df,
    message,
    make_messages_df,
    observation,
)

DAY_S = 86_400


@pytest.fixture
def three_days(spark):
    return make_history_df(
        spark,
        [
            observation(city, at(24 * day), wind_speed_ms=2.0)
            for city in "AB"
            for day in range(3)
        ],
    )


def list_data_files(spark, table, *days):
    """Return the table's input files for the given days of January 2024, or for all dates if none are given."""
    return sorted(
        table.read(spark, [date(2024, 1, day) for day in days] or None).inputFiles()
    )


def test_deduplication_keeps_latest_record_and_breaks_ties_by_greatest_value(spark):
    history = make_history_df(
        spark,
        [
            observation("A", temperature_c=9.0, ingestion_time=at(1)),
            observation("A", temperature_c=1.0, ingestion_time=at(2)),
            observation("B", latitude=None, temperature_c=9.0, wind_gust_ms=9.0),
            observation("B", temperature_c=2.0, wind_gust_ms=INF),
            observation("B", temperature_c=2.0, wind_gust_ms=NAN),
        ],
    )
    compacted = compact(history).select(
        "city", "temperature_c", "wind_gust_ms", "copies"
    )
    assert_rows_equal(compacted, [("A", 1.0, None, 2), ("B", 2.0, NAN, 3)])
    assert_rows_equal(
        deduplicate_readings(history, "temperature_c").drop("event_time"),
        [("A", 1.0), ("B", 2.0)],
    )


def corrections(spark):
    return make_messages_df(
        spark,
        envelope("A", temperature=7.0),
        envelope("A", temperature=8.0),
        envelope("C"),
    )


def first_day(spark, table):
    return table.read(spark, [date(2024, 1, 1)]).select(
        "city", "temperature_c", "wind_speed_ms", "action"
    )


MERGED_FIRST_DAY = [
    ("A", 8.0, None, "updated"),
    ("B", 3.5, 2.0, "kept"),
    ("C", 3.5, None, "inserted"),
]


def test_refresh_shuffles_each_reading_once_per_write(spark, tmp_path, monkeypatch):
    two_day_rows = [
        observation(city, at(seconds=120 * step))
        for city in "AB"
        for step in range(1_440)
    ]
    append_parquet_file(HISTORY.path(tmp_path), HISTORY.schema, two_day_rows)
    append_parquet_file(
        RAW_MESSAGES.path(tmp_path),
        RAW_MESSAGES.schema,
        [message(envelope("A", temperature=7.0))],
    )
    shuffled_row_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path):
        shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    daily = refresh_daily_temperatures(spark, str(tmp_path))
    assert_rows_equal(
        daily.filter("refreshed").select("city", "readings", "max_c"), [("A", 720, 7.0)]
    )
    written_row_count = len(two_day_rows) + len(two_day_rows) // 2
    assert written_row_count <= sum(shuffled_row_counts) < 1.1 * written_row_count


def test_exported_documents_are_strict_json(spark, awkward_dir, tmp_path):
    documents = export_documents(
        HISTORY.read(spark, awkward_dir), f"{tmp_path}/documents"
    )
    lines = [
        line
        for file in tmp_path.glob("documents/*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert len(lines) == documents.count() > 0
    for line in lines:
        observations = json.loads(line, parse_constant=pytest.fail)["observations"]
        assert not any(
            isinstance(value, str)
            for record in observations
            for value in record.values()
        )
