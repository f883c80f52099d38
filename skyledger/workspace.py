"""Helpers for keeping intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder in shared storage. It exists until the application ends."""
    return Folder(spark, _get_shared_folder(spark)).make_scratch(purpose).path


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with an eager, reliable checkpoint. Intended for narrow or iterative results."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a scratch table, so it is computed once and reads benefit from column pruning."""
    return save(rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/table")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder and set the checkpoint directory if unset. Only local mode may leave it unconfigured."""
    context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
        or _create_local_scratch_folder(spark)
    )
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def _create_local_scratch_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return Folder(spark, f"file:{tempfile.gettempdir()}").make_scratch("skyledger").path
