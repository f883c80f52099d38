"""Helpers for inspecting Spark query plans and execution metrics."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written by its final plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.toArrow()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def count_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Call ``action`` and return the number of tasks completed across the Spark jobs it triggers."""
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a config value on the shared Spark session."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
