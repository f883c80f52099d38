"""Batch jobs and reports, grouped by subject.

Each job is exposed in two forms: a composable function that takes DataFrames, topics and tables, and a
``(spark, data_dir)`` entry point that runs it on a directory of input tables and returns the result.
"""

from datetime import UTC, datetime

REPLAY_CLOCK = datetime(2024, 4, 1, tzinfo=UTC)
"""Default ingestion time for jobs that read a data directory, fixed so that reruns are deterministic."""
