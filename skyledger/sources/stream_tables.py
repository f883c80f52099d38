"""Parquet tables maintained by streaming queries.

The tables also hold the query's state. State never expires, so rows count no matter how far their partition lags.
A batch's cost is proportional to the data it changes, and replays after a failure are idempotent. This module never
deletes files.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull, lit, unix_seconds, when
from pyspark.sql.types import StructType

from skyledger.functions.utc import from_unix_seconds, utc_date
from skyledger.sources.dated_table import PARTITION_COLUMN
from skyledger.sources.folders import Folder, empty_dataframe
from skyledger.sources.manifests import ManifestLog

UNDATED = date.max
FOLDERS_PER_MERGE = 8
REJECTED = "rejected"

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


def aggregate_by(
    keys: Sequence[str], **columns_by_aggregate: Sequence[str]
) -> Transform:
    """Build a transform that aggregates by key, e.g. ``aggregate_by(["city"], sum=["rows"], max=["peak"])``."""
    aggregates = [
        f"{fn}({column}) AS {column}"
        for fn, columns in columns_by_aggregate.items()
        for column in columns
    ]
    return lambda rows: rows.groupBy(*keys).agg(*map(expr, aggregates))


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamTable:
    """A table owned by a single streaming query. Each batch is committed atomically.

    Rows are partitioned by the UTC date of the SQL expression ``dated_by``, or ``UNDATED`` if it is null. For partial
    aggregates, ``combine`` reduces any number of rows to one per key. ``present`` builds the view that readers see.
    """

    path: str
    schema: StructType
    dated_by: str = "timestamp(NULL)"
    combine: Transform = _identity
    present: Transform = _identity

    def read(self, spark: SparkSession) -> DataFrame:
        return self.present(self.stored(spark))

    def stored(
        self, spark: SparkSession, is_wanted: Callable[[date], bool] = lambda day: True
    ) -> DataFrame:
        """Return the combined rows for dates matching ``is_wanted``. Other partitions are pruned before listing."""
        manifest = ManifestLog(Folder(spark, self.path)).latest()
        partitions = [
            parts
            for day, parts in manifest.items()
            if is_wanted(date.fromisoformat(day))
        ]
        rows = self._load(spark, partitions)
        return (
            self.combine(rows).select(*self.schema.names)
            if any(len(parts) > 1 for parts in partitions)
            else rows
        )

    def append(
        self, rows: DataFrame, batch_id: int, rejects: "StreamTable | None" = None
    ) -> None:
        """Append a micro-batch, using tiered compaction to keep the number of folders low.

        Once a date has ``FOLDERS_PER_MERGE`` folders at one level, they are compacted into one at the next level.

        If ``rejects`` is given, rows with a non-null ``REJECTED`` struct are routed to that table, which stores the
        struct's fields. A single write splits valid from rejected rows, so ``rows`` is computed once without caching.
        """
        manifests = self._manifests(rows.sparkSession)
        if batch_id < manifests.count:
            return
        manifest = manifests.latest()
        written = self._write(rows, sets_aside=rejects is not None)
        level = 0
        if rejects is not None:
            # Commit rejected rows first, because a replay returns early once this table has committed the batch.
            self._hand_over(
                rows.sparkSession, written.pop(_NULL_PARTITION, None), rejects, batch_id
            )
        while written:
            to_compact = []
            for day, folder in written.items():
                parts = manifest[day] = [*manifest.get(day, []), (folder, level)]
                if (
                    len(parts) >= FOLDERS_PER_MERGE
                    and parts[-FOLDERS_PER_MERGE][1] == level
                ):
                    to_compact.append(parts[-FOLDERS_PER_MERGE:])
                    del parts[-FOLDERS_PER_MERGE:]
            written = (
                self._write(self._load(rows.sparkSession, to_compact))
                if to_compact
                else {}
            )
            level = level + 1
        manifests.add(manifest)

    def replace_since(self, first: date, rows: DataFrame, batch_id: int) -> None:
        """Overwrite all partitions from ``first`` onwards, including ``UNDATED``, with a micro-batch's ``rows``."""
        manifests = self._manifests(rows.sparkSession)
        if batch_id >= manifests.count:
            retained = {
                day: parts
                for day, parts in manifests.latest().items()
                if date.fromisoformat(day) < first
            }
            manifests.add(
                retained
                | {day: [(folder, 0)] for day, folder in self._write(rows).items()}
            )

    def obsolete_folders(self, spark: SparkSession) -> list[str]:
        """List partition folders absent from the latest manifest. They can be deleted while the stream is stopped."""
        root = Folder(spark, self.path)
        active = {
            folder
            for parts in ManifestLog(root).latest().values()
            for folder, _ in parts
        }
        written = (
            _list_partition_paths(root, f"write-{name}").values()
            for name in root.names_after("write-")
        )
        return sorted(
            f"{self.path}/{folder}"
            for folders in written
            for folder in folders
            if folder not in active
        )

    def _manifests(self, spark: SparkSession) -> ManifestLog:
        root = Folder(spark, self.path)
        # A new checkpoint restarts batch IDs at 0, so its batches would be mistaken for replays.
        if not root.claim(
            f"_QUERY-{spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}"
        ):
            raise ValueError(
                f"{self.path} was not written from this checkpoint. Give the stream a new table."
            )
        return ManifestLog(root)

    def _write(self, rows: DataFrame, sets_aside: bool = False) -> dict[str, str]:
        """Stage rows without committing them and return each date's folder. Rejected rows go to the null partition."""
        name = f"write-{uuid.uuid4().hex[:16]}"
        seconds = unix_seconds(expr(self.dated_by))
        day = coalesce(utc_date(from_unix_seconds(seconds)), lit(UNDATED))
        columns = self.schema.names
        if sets_aside:
            columns = [*columns, REJECTED]
            day = when(isnull(REJECTED), day)
        output = self.combine(rows).select(*columns, day.alias(PARTITION_COLUMN))
        output.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(f"{self.path}/{name}")
        return _list_partition_paths(Folder(rows.sparkSession, self.path), name)

    def _hand_over(
        self,
        spark: SparkSession,
        folder: str | None,
        rejects: "StreamTable",
        batch_id: int,
    ) -> None:
        """Append the rejected rows staged in ``folder`` to ``rejects``, or commit an empty batch if there are none."""
        if folder:
            rejected = spark.read.schema(
                StructType().add(REJECTED, rejects.schema)
            ).parquet(f"{self.path}/{folder}")
            rejects.append(rejected.select(f"{REJECTED}.*"), batch_id)
        elif batch_id >= (manifests := rejects._manifests(spark)).count:
            manifests.add(manifests.latest())

    def _load(self, spark: SparkSession, dates: Iterable[list]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for parts in dates for folder, _ in parts]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, self.schema)
        )


def _list_partition_paths(root: Folder, subdir: str) -> dict[str, str]:
    return {
        day: f"{subdir}/{PARTITION_COLUMN}={day}"
        for day in (root / subdir).names_after(f"{PARTITION_COLUMN}=")
    }
