"""Report failed provider calls by sweep, location and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from skyledger.functions.utc import (
    DAY_S,
    MICROS_PER_S,
    MINUTE_S,
    period_number,
    period_start,
)
from skyledger.operators.joins import join_lookup
from skyledger.operators.replies import MINIMAL_BODY_SCHEMA, classify_replies
from skyledger.operators.series import find_runs
from skyledger.sources.tables import REPLIES
from skyledger.workspace import truncate_lineage


def summarize_sweeps(replies: DataFrame, min_interval_s: int = 3) -> DataFrame:
    """Summarize each sweep's call and failure counts, first failure, and valid replies ``withheld`` due to failures.

    ``hasty_calls`` counts calls made less than ``min_interval_s`` after the previous one. To avoid sorting a
    whole sweep, calls are pre-aggregated into time buckets of that length. Every call after the first in a bucket
    violates the interval, so only adjacent buckets need comparing: first within each day, then across days.
    """
    buckets = (
        _with_failed_flag(replies)
        .groupBy(
            "sweep_id",
            period_number("fetched_at", DAY_S).alias("day"),
            period_number("fetched_at", min_interval_s),
        )
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed"),
            expr("count_if(status = 429) AS throttled"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            expr("count(*) - 1 AS hasty_calls"),
            expr("min(if(failed, struct(fetched_at, reply_id), NULL)) AS first_failed"),
        )
    )
    sweeps = _merge_span_summaries(
        _merge_span_summaries(buckets, ["sweep_id", "day"], min_interval_s),
        ["sweep_id"],
        min_interval_s,
    )
    return sweeps.selectExpr(
        "* EXCEPT (first_failed)",
        "first_failed.reply_id AS first_failed_id",
        "if(failed > 0, calls - failed, 0) AS withheld",
    )


def summarize_failing_places(replies: DataFrame) -> DataFrame:
    """Summarize call counts, the current failure streak and blocked sweeps for each location with a failed call.

    ``sweeps_blocked_alone`` counts the sweeps that would have been published if not for this location.
    """
    sort_key = struct("fetched_at", "reply_id")
    calls = truncate_lineage(
        _with_failed_flag(replies).select(
            "name", "sweep_id", "fetched_at", "reply_id", "failed"
        )
    )
    location_stats = (
        calls.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failed"),
            F.max(when(~col("failed"), sort_key)).alias("last_good"),
        )
        .filter("failed > 0")
        .selectExpr(
            "*",
            "last_good.fetched_at AS last_good_at",
            "last_good.reply_id AS last_good_id",
        )
    )
    failures = calls.filter("failed")
    streaks = (
        join_lookup(
            failures,
            location_stats.select("name", "last_good_at", "last_good_id"),
            ["name"],
        )
        .filter(
            isnull("last_good_at") | (sort_key > struct("last_good_at", "last_good_id"))
        )
        .groupBy("name")
        .agg(
            count("*").alias("current_streak"),
            F.min("fetched_at").alias("failing_since"),
        )
    )
    blocked_sweep_counts = (
        failures.groupBy("sweep_id")
        .agg(
            expr(
                "if(min(name) = max(name) AND count(name) = count(*), min(name), NULL) AS name"
            )
        )
        .groupBy("name")
        .agg(count("*").alias("sweeps_blocked_alone"))
    )
    return (
        location_stats.join(streaks, "name", "left")
        .join(blocked_sweep_counts, "name", "left")
        .fillna(0, ["current_streak", "sweeps_blocked_alone"])
        .select(
            "name",
            "calls",
            "failed",
            "current_streak",
            "failing_since",
            "last_good_at",
            "sweeps_blocked_alone",
        )
    )


def find_outages(replies: DataFrame, bucket_s: int = 10 * MINUTE_S) -> DataFrame:
    """Find maximal runs of time buckets in which most calls got no response or a server error.

    Empty buckets neither start nor end an outage. ``places`` and ``sweeps`` count the affected locations and sweeps.
    """
    calls = replies.withColumns(
        {
            "bucket": period_start("fetched_at", bucket_s),
            "unserved": expr("status IS NULL OR status div 100 = 5"),
        }
    )
    buckets = truncate_lineage(
        calls.groupBy("bucket")
        .agg(count("*").alias("calls"), count_if("unserved").alias("unserved"))
        .withColumns(
            {
                "down": expr("2 * unserved > calls"),
                "day": period_number("bucket", DAY_S),
            }
        )
    )
    days_spanned = sequence(
        period_number("started_at", DAY_S), period_number("ended_at", DAY_S)
    )
    outage_days = (
        find_runs(buckets, [], ["down"], time="bucket")
        .filter("down")
        .select("started_at", "ended_at", explode(days_spanned).alias("day"))
    )
    outage_lookup = (
        buckets.join(outage_days, "day")
        .filter("bucket BETWEEN started_at AND ended_at")
        .select(
            "bucket",
            "started_at",
            timestamp_seconds(unix_seconds("ended_at") + bucket_s).alias("ended_at"),
        )
    )
    return (
        join_lookup(calls, outage_lookup, ["bucket"])
        .groupBy("started_at", "ended_at")
        .agg(
            count("*").alias("calls"),
            count_if("unserved").alias("unserved"),
            expr("count(DISTINCT if(unserved, name, NULL)) AS places"),
            expr("count(DISTINCT if(unserved, sweep_id, NULL)) AS sweeps"),
        )
    )


def sweep_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sweep was publishable, its first failure and any rate limit violations."""
    return summarize_sweeps(REPLIES.read(spark, data_dir))


def failing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failing locations, when they started failing, and how many sweeps each one alone has blocked."""
    return summarize_failing_places(REPLIES.read(spark, data_dir))


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which the provider was down for most calls."""
    return find_outages(REPLIES.read(spark, data_dir))


def _with_failed_flag(replies: DataFrame) -> DataFrame:
    return classify_replies(replies, MINIMAL_BODY_SCHEMA).withColumn(
        "failed", isnotnull("failure")
    )


def _merge_span_summaries(
    spans: DataFrame, keys: list[str], min_interval_s: int
) -> DataFrame:
    """Roll up span summaries by ``keys``, adding one to ``hasty_calls`` for each gap under ``min_interval_s``."""
    previous_end = lag("ended_at").over(Window.partitionBy(*keys).orderBy("started_at"))
    gap_too_short = (
        unix_micros("started_at") - unix_micros(previous_end)
        < min_interval_s * MICROS_PER_S
    )
    return (
        spans.withColumn("starts_hastily", gap_too_short)
        .groupBy(*keys)
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("calls", "failed", "throttled")
            ],
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            expr("sum(hasty_calls) + count_if(starts_hastily) AS hasty_calls"),
            F.min("first_failed").alias("first_failed"),
        )
    )
