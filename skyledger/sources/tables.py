"""Input tables in a data folder, each read with its declared schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.dated_table import DatePartitionedTable
from skyledger.sources.folders import Folder

# By default Spark ignores files over a week older than the newest one, which can skip files moved or copied in.
_MAX_FILE_AGE = "100000d"


@dataclass(frozen=True)
class InputTable:
    """A Parquet file, folder of Parquet files or date-partitioned table named ``<name>.parquet``."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        table = DatePartitionedTable(self.path(data_dir), self.schema)
        return (
            table.read(spark)
            if table.exists(spark)
            else spark.read.schema(self.schema).parquet(table.path)
        )

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        if DatePartitionedTable(self.path(data_dir), self.schema).exists(spark):
            raise ValueError(
                f"{self.path(data_dir)} is not append-only, so it cannot be streamed."
            )
        return stream_files(spark, self.path(data_dir), self.schema)


LOCATIONS = InputTable("locations", schemas.LOCATION)
REPLIES = InputTable("provider_replies", schemas.STORED_REPLY)
RAW_MESSAGES = InputTable("raw_messages", schemas.MESSAGE)
HISTORY = InputTable("observation_history", schemas.OBSERVATION)
MESH_PRESSURES = InputTable("mesh_pressures", schemas.OBSERVATION)
"""Readings from barometer masts. They only measure pressure, so all other measures are null."""


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a folder or a single file as a stream. New files are picked up regardless of modification time."""
    # The file source requires a directory or a glob, so wrap a single file's name in a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    source = f"{parent}{slash}{{{name}}}" if Folder(spark, path).is_file() else path
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    return reader.options(**options or {}).load(source)
