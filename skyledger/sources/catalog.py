"""Reader for the manually maintained location catalog."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import LOCATION

# Fail fast on malformed records: skipping one would silently drop a location from every polling sweep.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


def read_catalog(
    spark: SparkSession, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Read ``name, lat, lon`` entries from Parquet, ORC, CSV, JSON or any other format that Spark supports."""
    reader_options = _FORMAT_OPTIONS.get(file_format, {}) | options
    return (
        spark.read.schema(LOCATION)
        .format(file_format)
        .options(**reader_options)
        .load(path)
    )
