"""Date-partitioned Parquet tables with atomic partition overwrites."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from skyledger.sources.folders import Folder
from skyledger.sources.manifests import ManifestLog

PARTITION_COLUMN = "event_date"

_MARKER_FILE = "_DATED_TABLE"


def collect_partition_dates(df: DataFrame) -> list[date]:
    """Collect the distinct partition dates of ``df``. The result is bounded by the date range, not the data volume."""
    return sorted(
        row[PARTITION_COLUMN]
        for row in df.select(PARTITION_COLUMN).distinct().collect()
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table stored in ``version=N/event_date=...`` directories, where each date is read from its latest version.

    Overwriting a partition in place is not atomic, and an interrupted write could cause permanent data loss.
    Instead, each write adds a version containing only the replaced partitions and commits it to a manifest.
    This class never deletes files. Concurrent writers are not supported.

    Writes shuffle rows by date, unless ``arranged`` indicates that the input is already partitioned for writing.
    """

    path: str
    schema: StructType

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).is_marked(_MARKER_FILE)

    def read(
        self, spark: SparkSession, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read the current snapshot. If ``dates`` is given, other partitions are pruned before file listing."""
        paths = self._current_folders(spark)
        selected_dates = paths.keys() if dates is None else paths.keys() & dates
        return Folder(spark, self.path).read_partitions(
            [paths[day] for day in sorted(selected_dates)], self.schema
        )

    def replace_all(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the entire table with ``df``."""
        self._add_version(df, clears=(date.min, date.max), arranged=arranged)

    def replace_range(self, df: DataFrame, start: date, end: date) -> None:
        """Overwrite the partitions from ``start`` to ``end`` inclusive. Rows outside the range are ignored.

        Partitions in the range with no rows in ``df`` are cleared.
        """
        self._add_version(
            df.filter(col(PARTITION_COLUMN).between(start, end)), clears=(start, end)
        )

    def replace_dates(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the partitions present in ``df``, which may itself be derived from this table."""
        self._add_version(df, clears=None, arranged=arranged)

    def obsolete_folders(self, spark: SparkSession) -> list[str]:
        """List unreferenced partition directories. They are safe to delete when no job is using the table."""
        root = Folder(spark, self.path)
        version_dirs = (
            root / f"version={version}" for version in root.names_after("version=")
        )
        all_paths = {
            f"{folder.path}/{PARTITION_COLUMN}={day}"
            for folder in version_dirs
            for day in _list_partition_dates(folder)
        }
        return sorted(all_paths.difference(self._current_folders(spark).values()))

    def _add_version(
        self, df: DataFrame, clears: tuple[date, date] | None, arranged: bool = False
    ) -> None:
        root = Folder(df.sparkSession, self.path)
        if not root.claim(_MARKER_FILE):
            raise ValueError(f"{self.path} holds something other than a dated table.")
        manifest_log = ManifestLog(root)
        next_version = root.first_missing("version={}", start=1)
        version_dir = root / f"version={next_version}"
        output_df = df.select(*self.schema.names)
        if not arranged:
            # Rebalance so that small partitions produce a single file and large ones are split to a target size.
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        output_df.write.partitionBy(PARTITION_COLUMN).parquet(version_dir.path)
        manifest = manifest_log.latest()
        if clears:
            manifest = {
                day: version
                for day, version in manifest.items()
                if not clears[0] <= date.fromisoformat(day) <= clears[1]
            }
        manifest_log.add(
            manifest | dict.fromkeys(_list_partition_dates(version_dir), next_version)
        )

    def _current_folders(self, spark: SparkSession) -> dict[date, str]:
        manifest = ManifestLog(Folder(spark, self.path)).latest()
        return {
            date.fromisoformat(day): f"{self.path}/version={n}/{PARTITION_COLUMN}={day}"
            for day, n in manifest.items()
        }


def _list_partition_dates(version_dir: Folder) -> list[str]:
    return version_dir.names_after(f"{PARTITION_COLUMN}=")
