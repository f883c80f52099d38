"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from skyledger.llm.arrays import SLICE_BYTES
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranks import with_running_sums
from skyledger.workspace import create_scratch_folder

NUM_SALTS = 256

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 64,
}
# By default, Parquet checks its buffer sizes only every 100 rows, and readers load whole row groups.
_LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id`` (as a long), ``text`` and ``extra_cols``, to avoid collisions with internal columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *extra_cols,
    )


def text_hash() -> Column:
    """Return the non-null ``text_hash`` column, which distinguishes rows with a duplicate or null ``doc_id``."""
    return xxhash64(col("text").cast("string")).alias("text_hash")


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``doc_keys`` on ``doc_id`` and ``text_hash`` (null-safe), preserving all columns."""
    return _join_document_keys(docs, doc_keys, "anti").select("row.*")


def select_distinct_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one full row per ``doc_id`` and ``text_hash`` in ``doc_keys``, deduplicating by lowest row hash."""
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return (
        _join_document_keys(docs, doc_keys, "semi")
        .groupBy("name")
        .agg(min_hash_row)
        .select("row.*")
    )


def save_large_rows(df: DataFrame, path: str) -> DataFrame:
    """Write rows of up to several megabytes each to a new Parquet table and read it back."""
    df.write.options(**_LARGE_ROW_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_large_rows(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows of up to several megabytes each to a scratch table in the shared folder."""
    return save_large_rows(
        df, f"{create_scratch_folder(df.sparkSession, purpose)}/table"
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Parquet reader and Arrow batch sizes, preserving any already set on the session.

    A batch of thousands of texts takes tens of megabytes. Each task's Parquet reader doubles its buffer until the batch
    fits, and these large arrays can exhaust the heap. The JVM and Python each hold additional off-heap copies.
    """
    unset_keys = [key for key in _SMALL_BATCH_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _SMALL_BATCH_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows of each group, without sorting a group in a single task.

    ``order_by`` must be unique within a group, and its first column must be spread over the long range, like a hash.
    That range is split into roughly as many buckets as the session has shuffle partitions.
    """
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    weighted = df.withColumns({output_col: weight, "sort_key": struct(*order_by)})
    summed = with_running_sums(
        weighted,
        keys,
        "sort_key",
        shiftright(order_by[0], 64 - bucket_bits),
        [output_col],
    )
    return summed.select(
        *df.columns, (col(f"{output_col}_so_far") - col(output_col)).alias(output_col)
    )


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str, spread_by: str
) -> DataFrame:
    """Add the minimum of ``value_col`` per ``key``, salting the join by ``spread_by`` to handle heavily skewed keys."""
    salted = df.withColumn("salt", compute_salt(spread_by))
    groups = salted.groupBy(key).agg(
        F.min(value_col).alias(output_col), collect_set("salt").alias("salts")
    )
    return join_by_salt(salted, groups, key)


def compute_salt(column: Column | str) -> Column:
    """Hash ``column`` to a salt in ``[0, NUM_SALTS)``, used to distribute rows that share a key."""
    return pmod(F.hash(column), lit(NUM_SALTS))


def join_by_salt(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to ``groups`` on ``key`` and ``salt``, replicating each group for every value in its ``salts``."""
    replicated = groups.withColumn("salt", explode("salts")).drop("salts")
    return df.join(replicated.hint("merge"), [key, "salt"]).drop("salt")


def _join_document_keys(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    # A struct join key is null-safe: structs compare equal even when a field is null on both sides.
    keyed_docs = docs.select(
        struct(col("doc_id").cast("long").alias("doc_id"), text_hash()), struct("*")
    )
    distinct_keys = (
        doc_keys.select("doc_id", "text_hash")
        .distinct()
        .select(struct("*").alias("name"))
    )
    return join_lookup(keyed_docs.toDF("name", "row"), distinct_keys, ["name"], how)
