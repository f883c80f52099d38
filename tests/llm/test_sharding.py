"""Tests for balanced label propagation, which co-locates linked nodes while keeping shard sizes even."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from skyledger.llm import sharding
from skyledger.llm.queries import document_shards
from skyledger.llm.sharding import assign_shards, compute_move_quotas, shard_documents
from skyledger.operators import joins
from tests.llm.corpora import make_docs_df, make_edge_case_rows
from tests.support.compare import assert_rows_equal, to_dicts, to_tuples
from tests.support.plans import session_setting, count_tasks


def assert_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def shards_by_text(rows):
    shards = defaultdict(set)
    for row in rows:
        shards[row["text_crc32"]].add(row["shard"])
    return shards


def test_move_quotas_respect_capacity_and_are_maximal():
    rng = np.random.default_rng(0)
    for _ in range(200):
        demand = (
            rng.integers(9, size=(5, 5))
            * (rng.random((5, 5)) < 0.4)
            * (1 - np.eye(5, dtype=int))
        )
        free_capacity = rng.integers(4, size=5) * rng.integers(2)
        quotas = compute_move_quotas(demand, free_capacity)
        remaining_capacity = free_capacity + quotas.sum(axis=1) - quotas.sum(axis=0)
        assert (
            (quotas >= 0).all()
            and (quotas <= demand).all()
            and (remaining_capacity >= 0).all()
        )
        assert not compute_move_quotas(demand - quotas, remaining_capacity).any()


def test_move_quotas_allow_cyclic_moves_between_full_shards():
    demand = np.array([[0, 5, 0], [0, 0, 3], [4, 0, 0]])
    assert compute_move_quotas(demand, np.zeros(3, int)).tolist() == [
        [0, 3, 0],
        [0, 0, 3],
        [3, 0, 0],
    ]


def test_colocates_communities_when_all_shards_are_full(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LINKS_PER_SALT", 4)
    rng = random.Random(1)
    nodes = range(400)
    edges = [
        (node, nodes[i // 10 * 10 + rng.randrange(10)])
        for i, node in enumerate(nodes)
        for _ in range(4)
    ]
    rows = to_dicts(
        assign_shards(
            spark.createDataFrame(
                [(node, "clash") for node in nodes], "node long, shard string"
            ),
            spark.createDataFrame([*edges, (None, nodes[0])], "a long, b long"),
            shards=4,
            max_passes=8,
        )
    )
    assert_balanced_and_contiguous(rows, 4)
    shard_by_node = {row["node"]: row["shard"] for row in rows}
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) < 0.15 * len(
        edges
    )


def test_handles_edge_case_rows_and_group_larger_than_shard(spark):
    rows = make_edge_case_rows() + [
        (100 + i, "flood" if i < 100 else f"text {i}") for i in range(300)
    ]
    assignments = shard_documents(
        make_docs_df(spark, rows, "node shard slot digest"), shards=5
    ).toArrow()
    expected = [
        (i, len((text or "").encode()), zlib.crc32((text or "").encode()))
        for i, text in rows
    ]
    assert_rows_equal(
        assignments.select(["doc_id", "text_bytes", "text_crc32"]), expected
    )
    assert_balanced_and_contiguous(to_dicts(assignments), 5)
    shards = shards_by_text(to_dicts(assignments))
    assert len(shards.pop(zlib.crc32(b"flood"))) == 2
    assert all(len(shard_ids) == 1 for shard_ids in shards.values())


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_documents_than_shards(spark, size):
    rows = to_dicts(
        shard_documents(
            make_docs_df(spark, [(i, "same") for i in range(size)]), shards=24
        )
    )
    assert len(rows) == size
    assert_balanced_and_contiguous(rows, 24)


def test_assignments_are_independent_of_input_partitioning(spark):
    docs_df = make_docs_df(spark, [(i, f"text {i % 90}") for i in range(100)])
    assert_rows_equal(
        shard_documents(docs_df.repartition(3), shards=3),
        to_tuples(shard_documents(docs_df, shards=3)),
    )


def test_many_shuffle_partitions_keep_task_count_bounded_and_result_unchanged(spark):
    docs_df = make_docs_df(spark, [(i, f"text {i % 1_500}") for i in range(2_000)])
    assignments = []
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", "64"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        num_tasks = count_tasks(
            spark,
            lambda: assignments.extend(to_tuples(shard_documents(docs_df, shards=3))),
        )
    assert num_tasks < 14 * 64
    assert_rows_equal(shard_documents(docs_df, shards=3), assignments)


def test_assignments_are_unchanged_when_too_large_to_broadcast(spark, monkeypatch):
    docs_df = make_docs_df(spark, [(i, f"text {i % 90}") for i in range(100)])
    expected = to_tuples(shard_documents(docs_df, shards=3))
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_rows_equal(shard_documents(docs_df, shards=3), expected)


def test_colocates_duplicates_in_sample_corpus(spark, data_dir, sample_docs):
    assignments = document_shards(spark, data_dir).toArrow()
    texts = [(doc["doc_id"], doc["text"].encode()) for doc in sample_docs]
    expected = [(i, len(text) + 8, zlib.crc32(text), "rows", None) for i, text in texts]
    assert_rows_equal(assignments.drop_columns(["shard", "slot"]), expected)
    assert_balanced_and_contiguous(to_dicts(assignments), 24)
    assert all(
        len(shard_ids) == 1
        for shard_ids in shards_by_text(to_dicts(assignments)).values()
    )
