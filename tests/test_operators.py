"""Tests comparing the generic operators with brute force. Thresholds are lowered to cover large-data code paths."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import lit, spark_partition_id, unix_seconds

from skyledger.operators import joins
from skyledger.operators.components import with_component
from skyledger.operators.ranks import (
    compute_medians,
    percentile_position,
    value_bucket,
    compute_order_statistics,
    with_running_sums,
)
from skyledger.operators.series import (
    BLOCK_S,
    find_runs,
    get_reading_intervals,
    with_neighbours,
)
from skyledger.schemas import DOUBLE, LONG, STRING, build_schema
from tests.support.compare import assert_rows_equal, to_tuples
from tests.support.plans import get_final_plan
from tests.support.rows import frame


def table(spark, rows, **columns):
    return frame(
        spark, build_schema(**columns), [dict(zip(columns, row)) for row in rows]
    )


@pytest.fixture(scope="module")
def series():
    """Return (epoch second, value) pairs for two cities, near block boundaries before and after the Unix epoch."""
    rng = random.Random(1)
    boundary_seconds = [
        block * BLOCK_S + offset
        for block in (-2, -1, 0, 1, 5, 6, 9)
        for offset in range(-6, 7)
    ]
    return {
        "changing": [
            (s, rng.choice((1, 1, 2))) for s in sorted(rng.sample(boundary_seconds, 60))
        ],
        "constant": [(block * BLOCK_S, 1) for block in (-3, 0, 1, 2, 7)],
    }


@pytest.fixture(scope="module")
def readings(spark, series):
    df = table(
        spark,
        [(city, *row) for city in series for row in series[city]],
        city=STRING,
        s=LONG,
        value=LONG,
    )
    return df.selectExpr(
        "city", "timestamp_seconds(s) AS event_time", "value", "-s AS negated"
    )


def test_neighbours_are_found_across_block_boundaries(readings, series):
    expected = []
    for city, rows in series.items():
        seconds = [second for second, _ in rows]
        for second in seconds:
            previous_second = max(
                (s for s in seconds if second - 2 <= s < second), default=None
            )
            next_second = min(
                (s for s in seconds if second < s <= second + 2), default=None
            )
            expected.append((city, second, previous_second, next_second))
    result = with_neighbours(readings, "value", reach_s=2)
    assert_rows_equal(
        result.selectExpr(
            "city", "second", "previous.second AS before", "next.second AS after"
        ),
        expected,
    )


def test_reading_intervals_span_empty_blocks(readings, series):
    expected = [
        (city, a[0], b[0]) for city, rows in series.items() for a, b in pairwise(rows)
    ]
    assert_rows_equal(get_reading_intervals(readings), expected)


@pytest.mark.parametrize("min_length", [1, 3])
def test_runs_are_merged_across_blocks(readings, series, min_length):
    expected = []
    for city, rows in series.items():
        runs = [
            (value, [second for second, _ in run])
            for value, run in groupby(rows, key=lambda row: row[1])
        ]
        for (value, run), (_, next_run) in pairwise([*runs, (None, [None])]):
            if len(run) >= min_length:
                expected.append(
                    (city, value, len(run), -run[-1], run[0], run[-1], next_run[0])
                )
    runs = find_runs(
        readings, ["city"], ["value"], least_of=["negated"], min_length=min_length
    )
    time_cols = map(unix_seconds, ("started_at", "ended_at", "followed_at"))
    assert_rows_equal(
        runs.select("city", "value", "length", "negated", *time_cols), expected
    )


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(2)
    return {
        "single": [4.0],
        "equal": [2.5] * 6,
        "one slice": [1 + i * 1e-12 for i in range(100)],
        "every size": [
            rng.choice((-1, 0, 1)) * 10 ** rng.uniform(-300, 300) for _ in range(301)
        ],
        "ties": [float(rng.randrange(-3, 4)) for _ in range(200)],
    }


def test_order_statistics_are_exact(spark, groups):
    df = table(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        key=STRING,
        value=DOUBLE,
    )
    expected = [
        (key, len(v), min(v), sorted(v)[-(-95 * len(v) // 100) - 1], max(v))
        for key, v in groups.items()
    ]
    positions = {"least": "1", "p95": percentile_position(95), "greatest": "n"}
    result = compute_order_statistics(
        df, ["key"], "value", value_bucket("value"), **positions
    )
    assert sorted(to_tuples(result)) == sorted(expected)
    expected_medians = [
        (key, len(v), statistics.median(v)) for key, v in groups.items()
    ]
    assert sorted(
        to_tuples(compute_medians(df, ["key"], "value", value_bucket("value")))
    ) == sorted(expected_medians)


def test_running_sums_accumulate_across_buckets(spark, groups):
    rows, expected = [], []
    for key, values in groups.items():
        distinct = sorted(set(values))
        counts = [values.count(value) for value in distinct]
        rows += [(key, *pair) for pair in zip(distinct, counts)]
        expected += [
            (key, *row, len(values))
            for row in zip(distinct, counts, accumulate(counts))
        ]
    value_counts = table(spark, rows, key=STRING, value=DOUBLE, n=LONG)
    result = with_running_sums(
        value_counts, ["key"], "value", value_bucket("value"), ["n"]
    )
    assert_rows_equal(
        result.select("key", "value", "n", "n_so_far", "n_total"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_is_broadcast_only_below_size_limit(spark, monkeypatch, how):
    df = table(
        spark, enumerate(["hot"] * 60 + ["cold", "missing", None]), id=LONG, key=STRING
    )
    lookup = table(
        spark,
        [("hot", 1), ("cold", 2), ("unused", 3), (None, 4)],
        key=STRING,
        found=LONG,
    )
    expected = to_tuples(df.join(lookup, "key", how))

    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    for limit, needs_shuffle in ((10_000, False), (100, True), (0, True)):
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
        joined = joins.join_lookup(df, lookup, ["key"], how)
        assert_rows_equal(joined, expected)
        assert ("SortMergeJoin" in get_final_plan(joined)) == needs_shuffle


@pytest.mark.parametrize(
    "nested",
    ["array(text)", "array(array(text), NULL)", "map(1, text)", "array((1, text))"],
)
def test_lookup_size_estimate_includes_nested_values(spark, monkeypatch, nested):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 5_000)
    for length, needs_shuffle in ((10, False), (1_000, True)):
        lookup = (
            spark.range(10)
            .withColumn("text", lit("x" * length))
            .selectExpr("id", f"{nested} AS nested")
        )
        assert (
            "SortMergeJoin"
            in get_final_plan(joins.join_lookup(spark.range(20), lookup, ["id"]))
        ) == needs_shuffle


def test_salting_spreads_identical_rows_of_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1_000)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1_000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 60_000, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    joined = joins.join_lookup(skewed_df, session.range(60_000).toDF("key"), ["key"])
    rows_per_task = (
        joined.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    counts = [count for _, count in to_tuples(rows_per_task)]
    assert sum(counts) == 20_000 and max(counts) <= 10_000


@pytest.mark.parametrize("edges_per_task", [100_000, 150])
def test_connected_components_of_chain_star_pairs_and_isolated_nodes(
    spark, edges_per_task
):
    rng = random.Random(3)
    ids = rng.sample(range(-(10**15), 10**15), 900)
    chain = ids[:500]
    star = ids[500:800]
    paired = ids[800:890]
    isolated = ids[890:]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        *zip(paired[0::2], paired[1::2]),
    ]

    nodes = table(spark, [(node,) for node in ids], node=LONG)
    members = defaultdict(set)
    for node, component in to_tuples(
        with_component(nodes, table(spark, edges * 2, a=LONG, b=LONG), edges_per_task)
    ):
        members[component].add(node)

    expected = [chain, star, *zip(paired[0::2], paired[1::2]), *zip(isolated)]
    assert set(map(frozenset, members.values())) == set(map(frozenset, expected))
    assert all(component in nodes for component, nodes in members.items())
