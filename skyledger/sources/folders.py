"""Minimal file system helpers that work with any Hadoop-compatible path."""

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

_FILE_SAMPLE_SIZE = 64


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser recognises as empty."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, if any. Large file lists are estimated from a sample."""
    files = sorted(df.inputFiles())
    sizes = [
        Folder(df.sparkSession, unquote(file)).size()
        for file in files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    ]
    return sum(sizes) * len(files) // max(len(sizes), 1)


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return (
            self._files.getContentSummary(self._location).getLength()
            if self.exists()
            else 0
        )

    def names_after(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``, with the prefix removed."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def first_missing(self, pattern: str, start: int) -> int:
        """Find the next unused sequence number in O(log n) existence checks. Numbering must have no gaps."""

        def is_missing(number: int) -> bool:
            return not (self / pattern.format(number)).exists()

        bound = 1
        while not is_missing(start + bound - 1):
            bound *= 2
        return start + bisect_left(
            range(start, start + bound - 1), True, lo=bound // 2, key=is_missing
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open((self / name)._location)) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file via a temporary file and a rename, so readers never see a partial write."""
        temp_path = (self / f"_draft-{uuid.uuid4().hex}")._location
        with closing(self._files.create(temp_path)) as file:
            file.write(text.encode())
        if (self / name).exists() or not self._files.rename(
            temp_path, (self / name)._location
        ):
            raise FileExistsError(f"Another job has written {self.path}/{name}.")

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the folder."""
        self._files.createNewFile((self / marker)._location)

    def is_marked(self, marker: str) -> bool:
        return (self / marker).exists()

    def claim(self, marker: str) -> bool:
        """Create the marker file if the folder is empty, and return whether the marker exists."""
        if not self.is_marked(marker):
            if self.names_after(""):
                return False
            self.mark(marker)
        return True

    def read_partitions(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given ``column=value`` Parquet partitions under this folder as one DataFrame."""
        if not paths:
            return empty_dataframe(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def make_scratch(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        scratch = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(scratch._location)
        self._files.deleteOnExit(scratch._location)
        return scratch
