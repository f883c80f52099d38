"""Running sums and exact order statistics for groups that are too large to sort in one task.

Both split each group into ordered buckets. Only the bucket totals pass through a window over the whole group,
and each bucket is then sorted independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from skyledger.operators.joins import join_lookup, repartition_for_reuse


def value_bucket(value: str, relative_width: float = 0.001) -> Column:
    """Return an order-preserving, log-scale bucket ID for any finite value. Bucket width grows with magnitude."""
    return expr(f"floor(signum({value}) * log1p(abs({value})) / {relative_width}D)")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    part: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<column>_so_far`` and the group total ``<column>_total`` for each column.

    ``order_by`` must be unique per group of ``keys``, and the bucket expression ``part`` must be non-decreasing in it.
    """
    bucketed = repartition_for_reuse(df, *keys, part=part)
    bucket_totals = bucketed.groupBy(*keys, "part").agg(
        *[F.sum(column).alias(f"{column}_in_part") for column in columns]
    )
    joined = bucketed.join(_with_offsets(bucket_totals, keys, columns), [*keys, "part"])
    return _running_sums_within_buckets(joined, keys, order_by, columns)


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value: str, part: Column, **positions: str
) -> DataFrame:
    """Return each group's count ``n`` and the exact value at each requested position in ascending order.

    Positions are 1-based SQL expressions of ``n``. The bucket expression ``part`` must be non-decreasing in ``value``.
    The input is read twice: to count the rows per bucket, and to select the buckets containing a requested position.
    """
    bucketed = df.withColumn("part", part)
    bucket_counts = bucketed.groupBy(*keys, "part").agg(
        count("*").alias("count_in_part")
    )
    target_buckets = (
        _with_offsets(bucket_counts, keys, ["count"])
        .withColumnRenamed("count_total", "n")
        .filter(
            " OR ".join(
                f"({pos}) - count_before BETWEEN 1 AND count_in_part"
                for pos in positions.values()
            )
        )
    )
    value_counts = (
        join_lookup(bucketed, target_buckets, [*keys, "part"])
        .groupBy(*target_buckets.columns, value)
        .count()
    )
    agg_exprs = [
        expr(f"min(if(count_so_far >= ({pos}), {value}, NULL)) AS {name}")
        for name, pos in positions.items()
    ]
    return (
        _running_sums_within_buckets(value_counts, keys, value, ["count"])
        .groupBy(*keys, "n")
        .agg(*agg_exprs)
    )


def percentile_position(percent: int) -> str:
    """Return SQL for the nearest-rank position ``ceil(percent * n / 100)``, using integer arithmetic."""
    return f"({percent} * n + 99) div 100"


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: str, part: Column
) -> DataFrame:
    """Return each group's count ``n`` and exact ``median``, averaging the two middle values for an even count."""
    middle_values = compute_order_statistics(
        df, keys, value, part, lower="(n + 1) div 2", upper="n div 2 + 1"
    )
    return middle_values.selectExpr(*keys, "n", "(lower + upper) / 2 AS median")


def _with_offsets(
    bucket_totals: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy("part")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for column in columns:
        bucket_total = col(f"{column}_in_part")
        sums[f"{column}_before"] = (
            F.sum(bucket_total).over(running_window) - bucket_total
        )
        sums[f"{column}_total"] = F.sum(bucket_total).over(group_window)
    return bucket_totals.withColumns(sums)


def _running_sums_within_buckets(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, "part").orderBy(order_by)
    sums = {
        f"{column}_so_far": F.sum(column).over(bucket_window) + col(f"{column}_before")
        for column in columns
    }
    temp_columns = [
        f"{column}_{suffix}" for column in columns for suffix in ("before", "in_part")
    ]
    return df.withColumns(sums).drop("part", *temp_columns)
