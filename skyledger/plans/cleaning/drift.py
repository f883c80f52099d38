"""Detect schema drift (keys and types) and distribution drift (values) in producer messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    lit,
    map_entries,
    regexp_replace,
    struct,
    transform,
    when,
)

from skyledger.functions.json_objects import (
    evaluate_once,
    parse_object_as_map,
    decode_utf8,
)
from skyledger.functions.measures import explode_measures, is_finite, measure_name
from skyledger.operators.cleaning import clean_messages
from skyledger.operators.ranks import value_bucket, with_running_sums
from skyledger.schemas import ENVELOPE, MEASURES
from skyledger.sources.tables import HISTORY, RAW_MESSAGES

DECLARED_PATHS = (
    *ENVELOPE.names,
    *[f"{field.name}.{leaf}" for field in ENVELOPE for leaf in field.dataType.names],
)

_STRING_REST = r'(?>[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*)(?=(?<point>[.eE]?))(?:\.\d+)?(?:[eE][+-]?\d+)?(?=[\s,\]}])"
_VALUE_PREFIX = rf'(?>"{_STRING_REST}\s*:|[\s,{{}}\[\]]+|-?[A-Za-z]+)*+'

# Matches successive string or number values and stops at invalid JSON. The placeholders are 11 for an integer,
# 1.1 or 1e1 for a decimal and " 11" for a string, which preserves keys, types and syntax errors.
_NEXT_VALUE = rf'\G(?<kept>{_VALUE_PREFIX})(?:{_NUMBER}|(?<quote>"){_STRING_REST})'
_PLACEHOLDER_TEMPLATE = "${kept}${quote} 1${point}1${quote}"


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Report the message count, first and last seen times, and ``declared`` flag for each path and JSON type.

    Paths are the top-level keys and the keys of ``location`` and ``data``. For duplicate keys, the last is used.
    Producers use few layouts, so values are first replaced with placeholders and messages are grouped by layout.
    Only the distinct layouts are shuffled and parsed.
    """
    layout = regexp_replace(
        decode_utf8("value"), _NEXT_VALUE, _PLACEHOLDER_TEMPLATE
    ).alias("layout")
    layouts = messages.groupBy(layout).agg(
        count("*").alias("messages"),
        F.min("broker_time").alias("first"),
        F.max("broker_time").alias("last"),
    )
    layouts = layouts.withColumn("top", evaluate_once(parse_object_as_map("layout")))
    paths = [_extract_typed_paths(col("top"), prefix="")]
    paths += [
        _extract_typed_paths(parse_object_as_map(f"top['{key}']"), prefix=f"{key}.")
        for key in ENVELOPE.names
    ]
    return (
        layouts.select(
            inline(array_distinct(concat(*paths))), "messages", "first", "last"
        )
        .groupBy(
            "path", "json_type", col("path").isin(*DECLARED_PATHS).alias("declared")
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def compare_distributions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare the finite values of each measure in two samples by count, mean and distribution.

    ``ks_distance`` is the exact two-sample Kolmogorov-Smirnov distance: 0 for equal distributions and 1 for
    disjoint ones, e.g. after a change of units. It is null if either sample has no values.
    """
    # Add a placeholder row per measure, in neither sample, so measures with no values still appear in the report.
    measure_indices = old.sparkSession.range(0, len(MEASURES), numPartitions=1)
    values = (
        old.select(explode_measures(), lit(False).alias("is_new"))
        .union(new.select(explode_measures(), lit(True)))
        .union(measure_indices.selectExpr("int(id)", "0D", "NULL"))
        .filter(is_finite("value"))
    )
    counts = values.groupBy("measure_index", "value").agg(
        expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new")
    )
    cumulative = with_running_sums(
        counts, ["measure_index"], "value", value_bucket("value"), ["old", "new"]
    )
    return cumulative.groupBy(measure_name()).agg(
        F.sum("old").alias("old_values"),
        F.sum("new").alias("new_values"),
        expr("try_divide(sum(value * old), sum(old)) AS old_mean"),
        expr("try_divide(sum(value * new), sum(new)) AS new_mean"),
        expr(
            "max(abs(try_divide(old_so_far, old_total) - try_divide(new_so_far, new_total))) AS ks_distance"
        ),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types that producers send and when each was first seen."""
    return profile_json_keys(RAW_MESSAGES.read(spark, data_dir))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure in the new messages with the history to detect a change of units or provider."""
    return compare_distributions(
        HISTORY.read(spark, data_dir),
        clean_messages(RAW_MESSAGES.read(spark, data_dir)),
    )


def _extract_typed_paths(json_map: Column, prefix: str) -> Column:
    def to_typed_path(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            when(value.isNull(), "null")
            .when(value.isin("true", "false"), "boolean")
            .when(value == "11", "integer")
            .when(value == " 11", "string")
            .when(value.startswith("["), "array")
            .when(value.startswith("{"), "object")
            .otherwise("decimal")
        )
        return struct(
            concat(lit(prefix), entry["key"]).alias("path"),
            json_type.alias("json_type"),
        )

    return coalesce(transform(map_entries(json_map), to_typed_path), array())
