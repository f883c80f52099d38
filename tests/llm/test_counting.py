"""Tests for corpus-wide counts computed by multi-level aggregation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import counting
from skyledger.llm.counting import (
    AggregationLevel,
    SplitRole,
    compute_corpus_counts,
    plan_aggregation_levels,
)
from tests.support.compare import to_dicts

FULL_HASH_RANGE = [0, 2**64 - 1]


def test_multi_level_aggregation_is_exact_with_bounded_fan_in(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vocabulary = rng.integers(2**64, size=500, dtype=np.uint64)
    block_hashes = [
        FULL_HASH_RANGE + rng.choice(vocabulary, 20).tolist() for _ in range(200)
    ]
    roles = rng.choice(list(SplitRole), len(block_hashes)).astype(np.int32)
    packed_hashes = [np.array(hashes, np.uint64).tobytes() for hashes in block_hashes]
    blocks_df = spark.createDataFrame(
        pa.table(
            {"block": range(len(block_hashes)), "role": roles, "hashes": packed_hashes}
        )
    )
    build_replies = counting._replies

    def build_replies_with_fan_in_check(requests, *totals):
        if len(requests) > 24:
            raise ValueError(f"One owner heard from {len(requests)} askers.")
        return build_replies(requests, *totals)

    monkeypatch.setattr(counting, "_replies", build_replies_with_fan_in_check)
    levels = plan_aggregation_levels(
        len(block_hashes), owners=len(block_hashes), team_size=6
    )
    replies = compute_corpus_counts(
        blocks_df,
        lambda block: np.frombuffer(block["hashes"][0].as_py(), np.uint64),
        levels,
    )
    replies = sorted(to_dicts(replies), key=lambda row: row["owner"])

    def count_hashes(*included_roles):
        return Counter(
            key
            for hashes, role in zip(block_hashes, roles)
            if role in included_roles
            for key in hashes
        )

    def get_block_counts(block, column):
        return [
            count for row in replies if row["block"] == block for count in row[column]
        ]

    train_counts = count_hashes(SplitRole.KEPT, SplitRole.DELETED)
    kept_counts = count_hashes(SplitRole.KEPT)
    for block, (hashes, role) in enumerate(zip(block_hashes, roles)):
        requested_hashes = sorted(set(hashes))
        assert get_block_counts(block, "counts") == [
            train_counts[key] for key in requested_hashes
        ]
        assert get_block_counts(block, "kept_counts") == [
            kept_counts[key] for key in requested_hashes if role == SplitRole.DELETED
        ]
    assert sum(row["n_types"] for row in replies) == len(train_counts)
    assert sum(row["n_kept_types"] for row in replies) == len(kept_counts)


def test_adds_levels_only_when_block_count_exceeds_fan_in():
    assert plan_aggregation_levels(0, 1, 4096) == [AggregationLevel(1, 1)]
    assert plan_aggregation_levels(4096, 4000, 4096) == [AggregationLevel(1, 4000)]
    assert plan_aggregation_levels(4096**2, 4096**2, 4096) == [
        AggregationLevel(3 * 4096, 4096),
        AggregationLevel(1, 4096**2),
    ]
    with pytest.raises(ValueError):
        plan_aggregation_levels(10, 10, 1)
