"""Tests for winnowing-based contamination detection against a brute-force n-gram index."""

import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm.decontamination import find_contamination, winnow
from skyledger.llm.queries import benchmark_contamination
from skyledger.operators import joins
from skyledger.sql_specs import load_sql_spec
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_edge_case_rows, make_text
from tests.support.compare import assert_rows_equal, to_tuples


def make_benchmark_df(spark, items):
    return make_docs_df(spark, items, "fingerprint needed").withColumnRenamed(
        "doc_id", "item_id"
    )


def assert_finds_all(spark, rows, items, window=13, k=8):
    docs_df = make_docs_df(spark, rows, "item_id n_words position text_hash k")
    result_df = find_contamination(docs_df, make_benchmark_df(spark, items), window, k)
    positions_expr = (
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    )
    expected = brute_force.contamination([text for _, text in rows], items, window)
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_words", "n_hit", positions_expr, "item_ids"),
        [
            (i, n_words, len(positions), positions, item_ids)
            for (i, _), (n_words, positions, item_ids) in zip(rows, expected)
        ],
    )


@pytest.mark.parametrize(
    ("window", "k", "shortest"), [(13, 8, 13), (13, 8, 5), (7, 1, 6), (7, 20, 6)]
)
def test_handles_hash_ties_from_two_word_vocabulary(spark, window, k, shortest):
    rng = random.Random(window + k + shortest)
    rows = [(i, " ".join(rng.choices("aB", k=i))) for i in range(120)]
    items = [(i, ", ".join(rng.choices("Ab", k=shortest + i))) for i in range(20)]
    assert_finds_all(spark, rows, items, window, k)


def test_handles_edge_case_rows_and_items_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    longest_text_suffix = " ".join(make_text(0, 200_000).split()[-13:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (10, "Repeated"),
        (9, "repeated-row"),
        (9, "ONE"),
        (None, "no id"),
    ]
    assert_finds_all(
        spark,
        make_edge_case_rows(),
        items * 2 + [(4, "la " * 30), (5, longest_text_suffix), (6, "one two")],
    )


def test_contamination_requires_13_word_match_and_5_percent_overlap(spark):
    item_words = [f"q{number}" for number in range(30)]
    rows = [
        (1, " ".join(item_words[3:15])),
        *((n, " ".join(item_words[3:16]) + " filler" * (n - 13)) for n in (260, 261)),
    ]
    result_df = find_contamination(
        make_docs_df(spark, rows), make_benchmark_df(spark, [(1, " ".join(item_words))])
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_hit", "contaminated"),
        [(1, 0, False), (260, 13, True), (261, 13, False)],
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_distinguishes_items_with_shared_prompt_prefix(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    prompts = make_text(1, 12, "bb"), make_text(2, 15, "bb")
    items = [
        (i, f"{prompts[i % 2]} topic{i % 20} {make_text(i, 10)}") for i in range(60)
    ]
    rows = [
        (i, f"{make_text(-i, 5, 'cc')} {prompts[i % 2]} topic{i % 50}")
        for i in range(100)
    ]
    assert_finds_all(spark, [*rows, (100, f"{items[0][1]} {items[1][1]}")], items)


def test_merges_overlapping_adjacent_and_nested_spans(spark):
    items = [(1, "a b c d"), (2, "b"), (3, "d e"), (4, "f"), (5, "h")]
    result_df = find_contamination(
        make_docs_df(spark, [(1, "a b c d e f g h")]), make_benchmark_df(spark, items)
    )
    assert [tuple(span) for span in result_df.first()["spans"]] == [(0, 6), (7, 8)]


def test_shared_prompt_does_not_cause_join_explosion(spark):
    def make_prompted_df(n_rows, id_column, suffix_expr):
        return spark.range(n_rows).selectExpr(
            f"id AS {id_column}",
            f"concat('{make_text(1, 12)} ', {suffix_expr}) AS text",
        )

    result_df = find_contamination(
        make_prompted_df(100_000, "doc_id", "'x', id"),
        make_prompted_df(20_000, "item_id", "id"),
        k=4,
    )
    assert_rows_equal(result_df.groupBy("n_words", "n_hit").count(), [(13, 0, 100_000)])


def test_handles_empty_tables(spark):
    assert_finds_all(spark, [], [(1, "an item")])
    assert_finds_all(spark, [(1, "a text")], [])


def test_winnowing_covers_every_window_at_expected_density():
    hashes = np.random.default_rng(0).integers(1 << 62, size=10_000)
    selected_positions = winnow(hashes, 6, np.arange(len(hashes) - 5))
    assert np.diff(selected_positions).max() <= 6 and len(
        selected_positions
    ) == pytest.approx(2 / 7 * len(hashes), rel=0.05)


def test_sample_corpus_matches_brute_force_and_sql_spec(spark, data_dir, sample_docs):
    items = to_tuples(pq.read_table(f"{data_dir}/benchmark.parquet"))
    reference_matches = brute_force.contamination(
        [doc["text"] for doc in sample_docs], items
    )
    expected = [
        (
            doc["doc_id"],
            n_words,
            len(positions),
            len(ids),
            brute_force.sha256(ids),
            bool(positions) and 20 * len(positions) >= n_words,
        )
        for doc, (n_words, positions, ids) in zip(sample_docs, reference_matches)
    ]
    assert any(row[-1] for row in expected)
    result = benchmark_contamination(spark, data_dir).toArrow()
    assert_rows_equal(result, expected)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create(table)
        assert_rows_equal(
            result, connection.sql(load_sql_spec("benchmark_contamination")).fetchall()
        )
