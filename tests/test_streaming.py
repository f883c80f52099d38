"""Tests for streaming jobs across micro-batches, restarts and replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from skyledger.schemas import (
    LONG,
    MESSAGE,
    OBSERVATION,
    OBSERVATION_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from skyledger.sources import stream_tables
from skyledger.sources.folders import Folder
from skyledger.sources.stream_tables import StreamTable, aggregate_by
from skyledger.sources.tables import HISTORY, RAW_MESSAGES
from skyledger.sql_specs import load_sql_spec
from skyledger.streaming import alerts, current, dedupe, rain, windows
from skyledger.streaming.cleaning import stream_normalize
from skyledger.streaming.run import StreamRun, available_now_run
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_dicts,
    to_tuples,
)
from tests.support.rows import (
    append_parquet_file,
    at,
    envelope,
    frame,
    message,
    observation,
)


def copy_in_batches(source, data_dir, sort_column, target_dir, parts=4, lagging=False):
    """Copy a table to ``target_dir`` in batches ordered by ``sort_column``, yielding each batch index once written.

    If ``lagging`` is set, each batch instead simulates a whole topic partition and spans the full time range.
    """
    rows = pq.read_table(source.path(data_dir)).sort_by(sort_column).to_pylist()
    for batch_id in range(parts):
        start = len(rows) * batch_id // parts
        end = len(rows) * (batch_id + 1) // parts
        append_parquet_file(
            source.path(target_dir),
            source.schema,
            rows[batch_id::parts] if lagging else rows[start:end],
        )
        yield batch_id


def delete_last_commit(run):
    """Delete the latest checkpoint commit to simulate a crash between write and commit, forcing a batch replay."""
    commits_dir = Path(run.checkpoint, "commits")
    last_commit = max((file.name for file in commits_dir.glob("[0-9]*")), key=int)
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


STREAMS = {
    "stream_frost_alerts": (
        HISTORY,
        "ingestion_time",
        alerts.frost_table,
        alerts.start_frost_alerts,
    ),
    "stream_silence_alerts": (
        HISTORY,
        "ingestion_time",
        alerts.silence_table,
        alerts.start_silence_alerts,
    ),
    "stream_rain_sessions": (
        HISTORY,
        "ingestion_time",
        rain.sessions_table,
        rain.start_rain_sessions,
    ),
    "stream_hourly_summary": (
        RAW_MESSAGES,
        "broker_time",
        windows.hourly_table,
        windows.start_hourly_summary,
    ),
    "stream_sliding_wind": (
        HISTORY,
        "ingestion_time",
        windows.wind_table,
        windows.start_sliding_wind,
    ),
    "stream_ingest_metrics": (
        RAW_MESSAGES,
        "message_id",
        current.metrics_table,
        current.start_ingest_metrics,
    ),
    "stream_latest_upsert": (
        RAW_MESSAGES,
        "value",
        current.conditions_table,
        current.start_tracking_conditions,
    ),
}


@pytest.fixture(scope="module")
def interrupted(spark, awkward_dir, tmp_path_factory):
    """Yield futures for each stream's output after incremental runs and a simulated crash.

    The runs spend most of their time waiting, so several execute concurrently.
    """
    root = tmp_path_factory.mktemp("interrupted")

    def run_incrementally(spec, lagging):
        source, sort_column, make_table, start = STREAMS[spec]
        session = spark.newSession()
        work_dir = root / f"{spec}-{lagging}"
        table = make_table(f"{work_dir}/table")
        run = available_now_run(work_dir)
        for batch_id in copy_in_batches(
            source, awkward_dir, sort_column, work_dir, lagging=lagging
        ):
            start(source.stream(session, work_dir), table, run).awaitTermination()
            if batch_id == 1:
                delete_last_commit(run)
        return table.read(session).drop("broker_time")

    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(run_incrementally, *case)
            for case in product(STREAMS, (False, True))
        }


@pytest.mark.parametrize("lagging", [False, True])
@pytest.mark.parametrize("spec", STREAMS)
def test_output_is_unaffected_by_restarts_replays_and_lagging_partitions(
    interrupted, awkward_dir, spec, lagging
):
    assert_matches_sql(
        interrupted[spec, lagging].result(), load_sql_spec(spec), awkward_dir
    )


@pytest.mark.parametrize(
    ("spec", "make_table", "start"),
    [
        ("stream_sliding_wind", windows.wind_table, windows.start_sliding_wind),
        ("stream_rain_sessions", rain.sessions_table, rain.start_rain_sessions),
    ],
)
def test_single_run_over_many_micro_batches_matches_sql(
    spark, awkward_dir, tmp_path, spec, make_table, start
):
    table = make_table(f"{tmp_path}/table")
    source_dir = Path(HISTORY.path(tmp_path))
    source_dir.mkdir()
    query = start(
        HISTORY.stream(spark, tmp_path), table, StreamRun(f"{tmp_path}/checkpoint")
    )
    try:
        for batch_id in copy_in_batches(
            HISTORY, awkward_dir, "ingestion_time", tmp_path, parts=12
        ):
            while not Path(tmp_path, "checkpoint", "commits", str(batch_id)).exists():
                query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(table.read(spark), load_sql_spec(spec), awkward_dir)


@pytest.mark.parametrize("lagging", [False, True])
def test_deduplicates_across_restarts_and_retains_untimely_rows(
    spark, awkward_dir, tmp_path, lagging
):
    unique = dedupe.unique_table(f"{tmp_path}/unique")
    untimely = dedupe.untimely_table(f"{tmp_path}/untimely")
    run = available_now_run(tmp_path)
    for batch_id in copy_in_batches(
        RAW_MESSAGES, awkward_dir, "broker_time", tmp_path, lagging=lagging
    ):
        dedupe.start_deduplicating(
            RAW_MESSAGES.stream(spark, tmp_path), unique, untimely, run
        ).awaitTermination()
        if batch_id == 1:
            delete_last_commit(run)

    assert_matches_sql(unique.read(spark), load_sql_spec("stream_dedupe"), awkward_dir)
    cleaned_sql = load_sql_spec("cleaned_messages")
    timely_sql = load_sql_spec("timely_messages")
    untimely_sql = f"SELECT message_id FROM ({cleaned_sql}) ANTI JOIN ({timely_sql}) USING (message_id)"
    assert_matches_sql(
        untimely.read(spark).select("message_id"), untimely_sql, awkward_dir
    )


def test_drops_duplicates_and_accepts_corrections_after_future_dated_message(
    spark, tmp_path
):
    unique = dedupe.unique_table(f"{tmp_path}/unique")
    untimely = dedupe.untimely_table(f"{tmp_path}/untimely")
    next_day_payload = envelope(
        "B", observationTime=int(at(24).replace(tzinfo=UTC).timestamp())
    )
    batches = [
        [message(envelope("A"), at(0))],
        [message(next_day_payload, at(24)), message(next_day_payload, at(24 * 30))],
        [message(next_day_payload, at(24))],
        [
            message(envelope("A", rainAccumulation=0), at(24)),
            message(envelope("A", temperature=4.0), at(24)),
        ],
    ]
    for batch in batches:
        append_parquet_file(RAW_MESSAGES.path(tmp_path), MESSAGE, batch)
        messages = RAW_MESSAGES.stream(spark, tmp_path)
        dedupe.start_deduplicating(
            messages, unique, untimely, available_now_run(tmp_path)
        ).awaitTermination()
    assert_rows_equal(
        unique.read(spark).select("city", "temperature_c"),
        [("A", 3.5), ("A", 4.0), ("B", 3.5)],
    )


def test_extreme_alerts_are_appended_exactly_once(spark, awkward_dir, tmp_path):
    table = alerts.extremes_table(f"{tmp_path}/table")
    run = available_now_run(tmp_path)
    limits = alerts.compute_temperature_limits(HISTORY.read(spark, awkward_dir))
    for batch_id in copy_in_batches(
        RAW_MESSAGES, awkward_dir, "broker_time", tmp_path, parts=2
    ):
        alerts.start_extreme_alerts(
            RAW_MESSAGES.stream(spark, tmp_path), limits, table, run
        ).awaitTermination()
        if batch_id == 0:
            delete_last_commit(run)
    assert_matches_sql(
        table.read(spark), load_sql_spec("stream_extreme_alerts"), awkward_dir
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends observations to the source, runs a stream and returns its output for city A."""

    def process_batch(start, table, *rows):
        append_parquet_file(HISTORY.path(tmp_path), OBSERVATION, rows)
        start(
            HISTORY.stream(spark, tmp_path), table, available_now_run(tmp_path)
        ).awaitTermination()
        return table.read(spark).filter("city = 'A'").drop("city")

    return process_batch


def test_late_rain_reading_merges_two_open_sessions(feed, tmp_path):
    stream = rain.start_rain_sessions, rain.sessions_table(f"{tmp_path}/table")
    separate_sessions = feed(
        *stream,
        observation("A", at(0), precip_mm=1.0),
        observation("A", at(4), precip_mm=2.0),
    )
    assert_rows_equal(
        separate_sessions, [(at(0), at(0), 1, 1.0), (at(4), at(4), 1, 2.0)]
    )
    feed(*stream, observation("B", at(26), ingestion_time=at(26)))
    merged_sessions = feed(
        *stream, observation("A", at(2), precip_mm=3.0, ingestion_time=at(26))
    )
    assert_rows_equal(merged_sessions, [(at(0), at(4), 3, 3.0)])
    assert_rows_equal(
        feed(*stream, observation("B", at(99), precip_mm=1.0)), [(at(0), at(4), 3, 3.0)]
    )
    assert_rows_equal(
        feed(*stream, observation("A", at(-2), precip_mm=1.0)),
        [(at(-2), at(4), 4, 3.0)],
    )


def test_long_frost_alert_stays_open_and_is_split_by_late_thaw_reading(feed, tmp_path):
    stream = alerts.start_frost_alerts, alerts.frost_table(f"{tmp_path}/table")

    def make_reading(hour, temperature_c, **columns):
        return observation("A", at(hour), temperature_c=temperature_c, **columns)

    assert_rows_equal(
        feed(
            *stream, make_reading(0, 0.0), make_reading(1, -3.0), make_reading(2, 1.9)
        ),
        [(at(0), None, -3.0)],
    )
    assert_rows_equal(
        feed(*stream, make_reading(60, -1.0), make_reading(100, -8.0)),
        [(at(0), None, -8.0)],
    )
    split_alerts = feed(*stream, make_reading(90, 2.0, ingestion_time=at(101)))
    assert_rows_equal(split_alerts, [(at(0), at(90), -3.0), (at(100), None, -8.0)])
    assert_rows_equal(
        feed(*stream, make_reading(90, 1.0, ingestion_time=at(102))),
        [(at(0), None, -8.0)],
    )
    assert_rows_equal(
        feed(*stream, make_reading(110, 5.0), make_reading(200, 5.0)),
        [(at(0), at(110), -8.0)],
    )
    assert_rows_equal(
        feed(*stream, make_reading(30, 2.0)),
        [(at(0), at(30), -3.0), (at(60), at(110), -8.0)],
    )


def test_silence_alert_is_emitted_before_city_resumes_reporting(feed, tmp_path):
    stream = alerts.start_silence_alerts, alerts.silence_table(f"{tmp_path}/table")

    def make_reading(city, ingestion_hour):
        return observation(city, ingestion_time=at(ingestion_hour))

    assert_rows_equal(feed(*stream, make_reading("A", 0), make_reading("B", 24)), [])
    assert_rows_equal(feed(*stream, make_reading("B", 25)), [(at(0), None, 90_000.0)])
    assert_rows_equal(feed(*stream, make_reading("C", 24.5)), [(at(0), None, 90_000.0)])
    assert_rows_equal(feed(*stream), [(at(0), None, 90_000.0)])
    assert_rows_equal(
        feed(*stream, make_reading("A", 30)), [(at(0), at(30), 108_000.0)]
    )
    assert_rows_equal(feed(*stream, make_reading("A", 23.9)), [])


def send(topic, *cities):
    append_parquet_file(
        topic.path, MESSAGE, [message(envelope(city)) for city in cities]
    )


def test_stream_normalize_matches_batch_output(spark, awkward_dir):
    start_time = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    cleaned = stream_normalize(spark, awkward_dir)
    expected_sql = f"SELECT * EXCLUDE (ingestion_time) FROM ({load_sql_spec('normalize_observations')})"
    assert_matches_sql(
        cleaned.drop("ingestion_time", "json_keys"), expected_sql, awkward_dir
    )
    rows = to_dicts(cleaned)
    assert all(
        row["json_keys"]
        == ",".join(c for c in OBSERVATION_COLUMNS if row[c] is not None)
        for row in rows
    )
    [ingestion_time] = {row["ingestion_time"] for row in rows}
    assert ingestion_time >= start_time


# Synthetic test payloads: one valid cleaned message, and messages missing a city or an event time.
VALID_CLEANED_MESSAGE = b'{"city": "A", "event_time": "2024-01-01T00:00:00.000Z"}'
INVALID_MESSAGES = [
    None,
    b"",
    b"no JSON",
    b'{"city": "Timeless"}',
    b'{"event_time": "2024-01-01T00:00:00.000Z"}',
]


def test_compaction_reduces_input_files_and_preserves_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_tables, "FOLDERS_PER_MERGE", 2)
    schema = build_schema(key=STRING, time=TIMESTAMP, n=LONG)
    table = StreamTable(
        str(tmp_path), schema, "time", aggregate_by(["key", "time"], sum=["n"])
    )
    for num_batches in range(1, 9):
        table.append(
            frame(
                spark,
                schema,
                [{"key": "a", "time": ts, "n": 1} for ts in (at(0), None)],
            ),
            num_batches - 1,
        )
        assert_rows_equal(
            table.read(spark), [("a", at(0), num_batches), ("a", None, num_batches)]
        )
        assert len(table.read(spark).inputFiles()) == 2 * num_batches.bit_count()
    assert len(table.obsolete_folders(spark)) == 2 * (8 + 4 + 2)


def test_out_of_range_timestamp_is_written_to_undated_partition(spark, tmp_path):
    table = StreamTable(str(tmp_path), build_schema(time=TIMESTAMP), "time")
    table.append(spark.sql("SELECT timestamp_seconds(1e12) AS time"), 0)
    assert table.stored(spark, lambda day: day == stream_tables.UNDATED).count() == 1


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 7, 10_000])
def test_latest_manifest_is_found_with_few_existence_checks(
    spark, tmp_path, monkeypatch, count
):
    probed_ids = []

    def fake_exists(folder):
        probed_ids.append(int(Path(folder.path).name))
        return probed_ids[-1] <= count

    monkeypatch.setattr(Folder, "exists", fake_exists)
    assert Folder(spark, str(tmp_path)).first_missing("{}", start=1) == count + 1
    assert len(probed_ids) <= 30


def test_uncommitted_batch_is_invisible_and_replaced_on_retry(
    spark, tmp_path, monkeypatch
):
    table = StreamTable(str(tmp_path), build_schema(id=LONG))
    table.append(spark.range(1), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", Mock(side_effect=InterruptedError))
        table.append(spark.range(99, 100), 1)
    assert_rows_equal(table.read(spark), [(0,)])
    table.append(spark.range(1, 2), 1)
    table.append(spark.range(7, 9), 1)
    assert sorted(to_tuples(table.read(spark))) == [(0,), (1,)]


def test_table_rejects_writes_from_different_checkpoint(spark, tmp_path):
    append_parquet_file(RAW_MESSAGES.path(tmp_path), MESSAGE, [message(envelope())])
    messages = RAW_MESSAGES.stream(spark, tmp_path)
    table = current.conditions_table(f"{tmp_path}/table")
    current.start_tracking_conditions(
        messages, table, available_now_run(f"{tmp_path}/first")
    ).awaitTermination()
    with pytest.raises(
        StreamingQueryException, match="not written from this checkpoint"
    ):
        current.start_tracking_conditions(
            messages, table, available_now_run(f"{tmp_path}/second")
        ).awaitTermination()
