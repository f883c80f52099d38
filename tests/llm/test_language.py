"""Tests for Kneser-Ney models against the textbook recursion, and for language identification on held-out texts."""

import statistics
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm.kneser_ney import count_ngrams
from skyledger.llm.language import train_language_identifier
from skyledger.llm.ngrams import (
    END,
    START,
    STRETCH_SYMBOLS,
    SortedHashIndex,
    characters,
)
from skyledger.llm.queries import document_languages
from skyledger.llm.training import text_key, training_sample
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_edge_case_rows, make_text
from tests.support.compare import assert_rows_equal, to_dicts, to_tuples


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").withColumn(
        "label", lit("clash")
    )


def predict_languages(spark, identifier, rows):
    predictions_df = make_docs_df(spark, rows, "language verdict").withColumn(
        "verdict", identifier.identify(col("text"))
    )
    return to_dicts(predictions_df.select("text", "verdict.*"))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (language, make_text(i, 5 + i % 60, language))
        for i in range(600)
        for language in ("aa", "bb")
    ]
    return train_language_identifier(
        make_labelled_df(
            spark, [*rows, (None, "no language"), ("dd", None), ("ee", "")]
        )
    )


def reference_cross_entropy(text, training_text, order):
    def extract_ngrams(chars):
        return brute_force.sliding_windows(
            ["start"] * (order - 1) + [*chars, "end"], order
        )

    counts_by_order = [Counter(extract_ngrams(training_text))]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(gram[1:] for gram in counts_by_order[0]))

    def probability(gram):
        if not gram:
            return 1 / 0x110001
        counts = counts_by_order[len(gram) - 1]
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == gram[:-1]
        ]
        backoff_prob = probability(gram[1:])
        return (
            (max(counts[gram] - 0.75, 0) + 0.75 * len(successor_counts) * backoff_prob)
            / sum(successor_counts)
            if successor_counts
            else backoff_prob
        )

    return -statistics.mean(
        np.log([probability(gram) for gram in extract_ngrams(text)])
    )


@pytest.mark.parametrize("stretch", [1, 2, 7, STRETCH_SYMBOLS])
def test_model_matches_interpolated_kneser_ney_and_breaks_ties_alphabetically(
    spark, monkeypatch, stretch
):
    monkeypatch.setattr("skyledger.llm.ngrams.STRETCH_SYMBOLS", stretch)
    training_text = make_text(1, 100)
    texts = [make_text(2, 20), make_text(3, 5, "cc"), "k", ""]
    tied_identifier = train_language_identifier(
        make_labelled_df(
            spark, [(name, training_text) for name in ("two", "one", "one")]
        ),
        order=3,
    )
    expected = [reference_cross_entropy(text, training_text, 3) for text in texts]
    assert tied_identifier.cross_entropies(pa.array(texts))[0].T == pytest.approx(
        np.array([expected] * 2), rel=1e-6
    )
    [prediction] = predict_languages(spark, tied_identifier, [(1, texts[0])])
    assert (
        prediction["language"],
        prediction["confidence"],
        prediction["rejected"],
    ) == ("one", 0.5, False)


def test_accepts_known_languages_and_rejects_unknown(spark, identifier):
    assert identifier.languages == ["aa", "bb"]
    true_labels = {
        make_text(1000 + i, 10 + i, language): language
        for i in range(100)
        for language in ("aa", "bb", "cc")
    }
    predictions = predict_languages(spark, identifier, enumerate(true_labels))
    known_language_rows = [
        row for row in predictions if true_labels[row["text"]] != "cc"
    ]
    assert all(
        row["language"] == true_labels[row["text"]] and row["confidence"] > 0.9
        for row in known_language_rows
    )
    assert sum(row["rejected"] for row in known_language_rows) <= 0.04 * len(
        known_language_rows
    )
    assert all(
        row["rejected"] for row in predictions if true_labels[row["text"]] == "cc"
    )


def test_prediction_uses_full_text(spark, identifier):
    [prediction] = predict_languages(
        spark,
        identifier,
        [(1, make_text(1, 20_000, "aa") + make_text(1, 60_000, "bb"))],
    )
    assert prediction["language"] == "bb"


def test_counts_ngrams_once_across_chunk_boundaries(spark):
    texts = [
        (make_text(1, 1_000) * 400)[:size]
        for size in (5, STRETCH_SYMBOLS, 2 * STRETCH_SYMBOLS + 1)
    ]
    padded = ([int(START)] * 2 + [*map(ord, text), int(END)] for text in texts)
    expected = Counter(
        gram for symbols in padded for gram in brute_force.sliding_windows(symbols, 3)
    )
    counts_df = count_ngrams(
        make_labelled_df(spark, [("aa", text) for text in texts]).coalesce(1),
        characters,
        3,
    )
    assert {tuple(row["gram"]): row["count"] for row in to_dicts(counts_df)} == expected


def test_peak_memory_per_symbol_is_bounded_for_long_text(identifier):
    texts = pa.array([make_text(1, 1_000) * 2_000])
    tracemalloc.start()
    [length] = identifier.cross_entropies(texts)[1]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert length > 10_000_000 and peak_bytes < 16 * length


def test_handles_edge_case_rows(spark, identifier):
    predictions = predict_languages(spark, identifier, make_edge_case_rows())
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            (row["language"] != "und")
            == (row["cross_entropy"] is not None)
            == has_letter
        )
        assert 0 <= row["confidence"] <= 1
    assert predict_languages(spark, identifier, []) == []


def test_handles_empty_training_set(spark):
    [prediction] = predict_languages(
        spark, train_language_identifier(make_labelled_df(spark, [])), [(1, "words")]
    )
    assert (
        prediction["language"],
        prediction["confidence"],
        prediction["rejected"],
    ) == ("und", 0.0, True)


def test_training_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    rows = [("common", f"{i:010}") for i in range(2_000)] * 2 + [("rare", "x" * 5_000)]
    texts_df = spark.createDataFrame(rows, "label string, text string")
    keys_df = texts_df.select("label", *text_key())
    sample = training_sample(texts_df, keys_df, 2_000)
    repartitioned_sample = training_sample(
        texts_df.repartition(7), keys_df.repartition(3), 2_000
    )
    assert sample.texts_by_label == {"common": 2_000, "rare": 1}
    assert_rows_equal(
        sample.fitting.union(sample.calibration).groupBy("label").count(),
        [("common", 100), ("rare", 1)],
    )
    assert_rows_equal(sample.fitting, to_tuples(repartitioned_sample.fitting))


def test_sorted_hash_index_finds_clustered_and_extreme_keys():
    keys = np.array([2**64 - 1, 5, 0, 7, 6, 2**63], np.uint64)
    index = SortedHashIndex(keys, np.arange(6), default=-1)
    assert index[
        np.append(keys, np.array([1, 8, 2**64 - 2], np.uint64))
    ].tolist() == [*range(6), -1, -1, -1]


def test_held_out_accuracy_on_sample_corpus(spark, data_dir, sample_docs):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample_docs}
    rows = to_dicts(document_languages(spark, data_dir))
    assert len(rows) == len(true_labels)
    assert (
        statistics.mean(
            row["lang_pred"] == true_labels[row["doc_id"]]
            for row in rows
            if row["held_out"]
        )
        > 0.98
    )
