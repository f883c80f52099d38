"""Skew-aware joins to aggregates and lookup tables that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, pmod, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from skyledger.workspace import truncate_lineage

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 2_000_000
ROWS_PER_BLOCK = 256

_SAMPLED_ROWS_PER_SALT = 200
_DEFAULT_NUM_SALTS = 32
_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch or streaming DataFrame to a ``lookup`` table with one or a few rows per key.

    The lookup is materialized once and its size is estimated. A small lookup is broadcast. A large one uses a salted
    sort-merge join, with hot keys salted by row count. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    lookup = truncate_lineage(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    df, lookup = _with_salt_counts(df, lookup, list(keys))
    # Salting by input partition ID spreads even identical rows and is deterministic across task retries.
    salted = df.selectExpr("* EXCEPT (salts)", "spark_partition_id() % salts AS salt")
    replicated_lookup = lookup.selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0, salts - 1)) AS salt"
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def join_in_blocks(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join that handles skew on both sides. Both inputs are read twice.

    The rows of each hot key are hashed into blocks, and each pair of left and right blocks is joined in its own
    task. This limits a task's output to about ``ROWS_PER_BLOCK`` squared rows per key.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    block_counts = tagged_keys.groupBy(key).agg(
        F.expr(f"count_if(is_left) div {ROWS_PER_BLOCK} + 1 AS left_blocks"),
        F.expr(f"count_if(NOT is_left) div {ROWS_PER_BLOCK} + 1 AS right_blocks"),
    )
    hot_keys = truncate_lineage(block_counts.filter("left_blocks * right_blocks > 1"))
    if hot_keys.isEmpty():
        return left.join(right, key)

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_block_counts = join_lookup(df, hot_keys, [key], "left").fillna(
            1, ["left_blocks", "right_blocks"]
        )
        block_id = pmod(xxhash64(*df.columns), f"{side}_blocks").alias(f"{side}_block")
        other_block_ids = F.expr(
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        return with_block_counts.select(*df.columns, block_id, other_block_ids)

    keys = [key, "left_block", "right_block"]
    joined = force_repartition(assign_blocks(left, "left", "right"), *keys).join(
        force_repartition(assign_blocks(right, "right", "left"), *keys), keys
    )
    return joined.drop("left_block", "right_block")


def force_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count, so AQE cannot coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_for_reuse(
    df: DataFrame, *keys: str, **computed_keys: Column
) -> DataFrame:
    """Repartition so that an aggregation, the join back to its input, and windows on these keys share one shuffle.

    Computed keys must be non-null integers. They are marked non-nullable because the join would otherwise add a
    null filter to only one branch, and Spark reuses an exchange only if its plan is identical in both.
    """
    keyed = df.withColumns(
        {name: coalesce(expr, lit(0)) for name, expr in computed_keys.items()}
    )
    return keyed.repartition(*keys, *computed_keys)


def _with_salt_counts(
    df: DataFrame, lookup: DataFrame, keys: list[str]
) -> list[DataFrame]:
    """Add ``salts``, the salt count per key, to both sides. An estimate is safe: any count gives the same result."""
    if not df.isStreaming:
        sample_counts = (
            df.select(*keys)
            .sample(min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT), 0)
            .groupBy(*keys)
            .count()
        )
        salt_count_sql = (
            f"int(ceil(count / {min(_SAMPLED_ROWS_PER_SALT, ROWS_PER_SALT)})) AS salts"
        )
        hot_keys = truncate_lineage(
            sample_counts.selectExpr(*keys, salt_count_sql).filter("salts > 1")
        )
        if fits_broadcast(hot_keys):
            # Null keys never match, so their rows can go to any partition.
            has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
            salt_count = F.expr(
                f"coalesce(salts, if({has_null_key}, {_DEFAULT_NUM_SALTS}, 1))"
            )
            sides = [
                side.join(broadcast(hot_keys), keys, "left") for side in (df, lookup)
            ]
            return [side.withColumn("salts", salt_count) for side in sides]
    return [side.withColumn("salts", lit(_DEFAULT_NUM_SALTS)) for side in (df, lookup)]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size in bytes, including nested fields, is within the broadcast limit."""
    size_exprs = [
        str(_ROW_OVERHEAD_BYTES),
        *(_byte_size_sql(field.name, field.dataType) for field in df.schema),
    ]
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= BROADCAST_LIMIT_BYTES
    )


def _byte_size_sql(value: str, dtype: DataType) -> str:
    size_exprs = [str(_FIELD_BYTES)]
    if isinstance(dtype, StringType | BinaryType):
        size_exprs.append(f"coalesce(octet_length({value}), 0)")
    elif isinstance(dtype, ArrayType):
        merge_lambda = (
            f"(total, item) -> total + {_byte_size_sql('item', dtype.elementType)}"
        )
        size_exprs.append(f"coalesce(aggregate({value}, 0L, {merge_lambda}), 0)")
    elif isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        size_exprs.append(
            _byte_size_sql(f"map_entries({value})", ArrayType(entry_type))
        )
    elif isinstance(dtype, StructType):
        size_exprs += [
            _byte_size_sql(f"{value}.{field.name}", field.dataType) for field in dtype
        ]
    return " + ".join(size_exprs)
