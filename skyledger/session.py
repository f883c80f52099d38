"""Default Spark session setup. The jobs also work with any other session, in any time zone."""

from pyspark.sql import SparkSession


def build_session(
    name: str, local_cores: int | None = None, **overrides: str
) -> SparkSession:
    """Get or create a session in local mode if ``local_cores`` is set, otherwise on the ``spark-submit`` master."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    if local_cores:
        defaults |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | overrides)
        .getOrCreate()
    )
