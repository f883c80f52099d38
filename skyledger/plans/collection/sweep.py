"""The live collector: call the provider for every catalog entry, validate the replies, publish the envelopes."""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from skyledger.functions.utc import MICROS_PER_S, clock_or_current_timestamp
from skyledger.operators.calls import RateLimit, call_provider, with_request_url
from skyledger.operators.messages import decode_envelopes
from skyledger.operators.replies import (
    MINIMAL_BODY_SCHEMA,
    classify_replies,
    to_raw_messages,
)
from skyledger.schemas import STORED_REPLY
from skyledger.sources.provider import RecordedTransport, SimulatedClock, Transport
from skyledger.sources.tables import LOCATIONS, REPLIES
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.workspace import save, create_scratch_folder

DRY_RUN_ENDPOINT = "https://weather.example/current"

_log = logging.getLogger(__name__)


class PublishMode(StrEnum):
    """How a sweep handles failed calls: ``STRICT`` publishes nothing, ``LENIENT`` publishes the valid replies."""

    STRICT = "strict"
    LENIENT = "lenient"


@dataclass(frozen=True)
class SweepReport:
    """Result of a sweep: whether it was ``published``, and its ``failed_calls`` with their ``failure`` reasons."""

    published: bool
    failed_count: int
    failed_calls: DataFrame


def stage_sweep(
    catalog: DataFrame,
    endpoint: str,
    transport: Transport,
    staging_path: str,
    rate_limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Call the provider once per entry, write every reply to a new staging table, and return that table.

    Downstream actions read the staging table, so they do not repeat the API calls.
    """
    return save(
        call_provider(with_request_url(catalog, endpoint), transport, rate_limit),
        staging_path,
    )


def log_sweep(staged: DataFrame, started_at: datetime, replies_path: str) -> None:
    """Append a staged sweep to the stored replies table, which feeds the failure and polling reports."""
    started_micros = unix_micros(clock_or_current_timestamp(started_at))
    with_metadata = staged.withColumns(
        {
            "sweep_id": started_micros,
            "reply_id": xxhash64(started_micros, "caller", "start_s"),
            "fetched_at": timestamp_micros(
                started_micros + ceil(col("start_s") * MICROS_PER_S)
            ),
        }
    )
    with_metadata.select(*STORED_REPLY.names).write.parquet(replies_path, mode="append")


def publish_sweep(
    staged: DataFrame, sink: Topic, mode: PublishMode = PublishMode.STRICT
) -> SweepReport:
    """Validate all replies in a staged sweep, then publish according to ``mode``.

    Published messages cannot be rolled back, so a strict sweep must be validated before the write starts.
    """
    return _publish_validated(staged, _validate_sweep(staged), sink, mode)


def run_collector(
    catalog: DataFrame,
    endpoint: str,
    transport: Transport,
    staging_path: str,
    sink: Topic,
    mode: PublishMode = PublishMode.STRICT,
    rate_limit: RateLimit = RateLimit(),
    replies_path: str | None = None,
) -> SweepReport:
    """Run one sweep from the catalog to the raw topic, also logging its calls to ``replies_path`` if given."""
    started_at = datetime.now(UTC)
    staged = stage_sweep(catalog, endpoint, transport, staging_path, rate_limit)
    if replies_path:
        log_sweep(staged, started_at, replies_path)
    return publish_sweep(staged, sink, mode)


def sweep_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a rate-limited sweep, replaying stored replies in place of the provider, and stage every reply."""
    transport = RecordedTransport(REPLIES.read(spark, data_dir))
    rate_limit = RateLimit(
        callers=spark.sparkContext.defaultParallelism, clock=SimulatedClock
    )
    staging_path = f"{create_scratch_folder(spark, 'sweep')}/staged"
    return stage_sweep(
        LOCATIONS.read(spark, data_dir),
        DRY_RUN_ENDPOINT,
        transport,
        staging_path,
        rate_limit,
    )


def sweep_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a sweep, publish it in both modes, and return the messages written to each mode's topic."""
    staged = sweep_catalog(spark, data_dir)
    report = _validate_sweep(staged)

    def publish_and_read(mode: PublishMode) -> DataFrame:
        topic = FolderTopic(create_scratch_folder(spark, f"{mode}-topic"))
        _publish_validated(staged, report, topic, mode)
        return decode_envelopes(topic.read(spark)).select(
            lit(mode.value).alias("mode"), "*"
        )

    return publish_and_read(PublishMode.STRICT).union(
        publish_and_read(PublishMode.LENIENT)
    )


def _validate_sweep(staged: DataFrame) -> SweepReport:
    failed_calls = (
        classify_replies(staged, MINIMAL_BODY_SCHEMA)
        .filter("failure IS NOT NULL")
        .drop("reply")
    )
    return SweepReport(False, failed_calls.count(), failed_calls)


def _publish_validated(
    staged: DataFrame, report: SweepReport, sink: Topic, mode: PublishMode
) -> SweepReport:
    should_publish = (
        PublishMode(mode) is PublishMode.LENIENT or report.failed_count == 0
    )
    if report.failed_count:
        _log.warning(
            "%d calls failed; publishing %s.",
            report.failed_count,
            "the others" if should_publish else "nothing",
        )
    if should_publish:
        sink.publish(
            to_raw_messages(classify_replies(staged).filter("failure IS NULL"))
        )
    return replace(report, published=should_publish)
