"""Tests for deleted interpolation against an in-memory reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm import interpolation, mixture
from skyledger.llm.interpolation import score_by_deleted_interpolation
from skyledger.llm.mixture import learn_weights, fit_mixture_weights
from skyledger.llm.queries import language_model_scores
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_edge_case_rows, make_text
from tests.support.compare import assert_rows_equal, to_dicts


@pytest.fixture
def learned(monkeypatch):
    """Capture the weights returned by each ``learn_weights`` call during the test."""
    captured_weights = []

    def learn_and_capture_weights(events, order):
        captured_weights.append(learn_weights(events, order))
        return captured_weights[-1]

    monkeypatch.setattr(interpolation, "learn_weights", learn_and_capture_weights)
    return captured_weights


def reference_mixture_scores(texts, training_texts, weights, order):
    def extract_ngrams(text):
        return brute_force.sliding_windows(
            [" start"] * (order - 1) + brute_force.tokens(text), order
        )

    suffixes = [
        gram[start:]
        for text in training_texts
        for gram in extract_ngrams(text)
        for start in range(order)
    ]
    counts = Counter(suffixes)
    context_counts = Counter(suffix[:-1] for suffix in suffixes)
    uniform_prob = 1 / (sum(len(suffix) == 1 for suffix in counts) + 1)

    def probability(gram):
        usable_suffixes = [
            gram[-length:]
            for length in range(1, order + 1)
            if context_counts[gram[-length:-1]]
        ]
        bucket = (
            64 * len(usable_suffixes)
            + context_counts[usable_suffixes[-1][:-1]].bit_length()
        )
        estimates = [
            uniform_prob,
            *(
                counts[suffix] / context_counts[suffix[:-1]]
                for suffix in usable_suffixes
            ),
        ]
        return sum(
            weight * estimate for weight, estimate in zip(weights[bucket], estimates)
        )

    return [
        sum(math.log10(probability(gram)) for gram in extract_ngrams(text))
        for text in texts
    ]


@pytest.mark.parametrize(
    ("order", "cut"),
    [(3, {"block_tokens": 400}), (3, {"block_tokens": 200, "team_size": 8}), (2, {})],
)
def test_scores_match_reference_regardless_of_partitioning(
    spark, learned, monkeypatch, order, cut
):
    monkeypatch.setattr(mixture, "_TOKENS_AT_ONCE", 150)
    rows = [(i, make_text(i % 90, i % 40) + " the end of it") for i in range(150)]
    scores_df = score_by_deleted_interpolation(
        make_docs_df(spark, rows), col("doc_id") < 20, order, 4, **cut
    )
    texts = [text for _, text in rows]
    assert_rows_equal(
        scores_df.select("doc_id", "score"),
        enumerate(reference_mixture_scores(texts, texts[20:], learned[0], order)),
    )
    assert np.allclose(learned[0].sum(axis=1), 1)


def test_weights_favour_ngram_order_that_best_predicts_deleted_split(spark, learned):
    rows = [(i, f"start{i} " + "a b a c " * 20) for i in range(60)]
    score_by_deleted_interpolation(
        make_docs_df(spark, rows), lit(False), deleted_one_in=3
    )
    assert learned[0][:, 3].max() > 0.95


def test_expectation_maximisation_recovers_known_weights():
    components = np.array([[0.7, 0.1, 0.2], [0.2, 0.8, 0.1], [0.1, 0.1, 0.7]])
    counts = 1e6 * components @ [0.5, 0.3, 0.2]
    assert fit_mixture_weights(components, counts, np.ones(3)) == pytest.approx(
        [0.5, 0.3, 0.2], abs=1e-3
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    scores_df = score_by_deleted_interpolation(
        make_docs_df(spark, rows, "role block score held_out"), col("doc_id") == 4
    )
    expected = brute_force.unigram_scores(
        [text for _, text in rows], [text for i, text in rows if i != 4]
    )
    is_finite_negative = col("score").between(-1e9, -1e-9)
    assert_rows_equal(
        scores_df.withColumn("score", is_finite_negative),
        [(i, i == 4, *row, True) for (i, _), row in zip(rows, expected)],
    )


def test_handles_empty_training_set(spark):
    assert (
        score_by_deleted_interpolation(make_docs_df(spark, []), lit(False)).count() == 0
    )
    scores_df = score_by_deleted_interpolation(
        make_docs_df(spark, [(1, "a b")]), lit(True)
    )
    assert_rows_equal(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0)])


def test_sample_corpus_held_out_perplexity_beats_unigram_baseline(
    spark, data_dir, sample_docs
):
    held_out_flags = [
        zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in sample_docs
    ]
    texts = [doc["text"] for doc in sample_docs]
    expected = brute_force.unigram_scores(
        texts,
        [text for text, is_held_out in zip(texts, held_out_flags) if not is_held_out],
    )
    scores = language_model_scores(spark, data_dir).toArrow()
    rows = [
        (doc["doc_id"], is_held_out, *row)
        for doc, is_held_out, row in zip(sample_docs, held_out_flags, expected)
    ]
    assert_rows_equal(scores.drop_columns("score"), rows)
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in to_dicts(scores)
            if row["held_out"]
        )
        > 0
    )
