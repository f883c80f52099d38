"""Tests for the quality rules against a pure Python reference implementation."""

import random

from pyspark.sql.functions import array_join, col

from skyledger.llm.quality import QualityRule, assess_quality
from skyledger.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_edge_case_rows, make_text
from tests.support.compare import assert_rows_equal, to_dicts
from tests.support.plans import get_final_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def broken(spark, texts, **settings):
    failed_rules = array_join(assess_quality(col("text"), **settings)["broken"], ",")
    return [
        row[1]
        for row in sorted(
            make_docs_df(spark, enumerate(texts))
            .select("doc_id", failed_rules)
            .collect()
        )
    ]


def test_counts_match_reference_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    tokens = ["a", "a", "a", "b", "A", "#|", "\n", "\r"]
    rows = make_edge_case_rows() + [
        (100 + i, " ".join(rng.choices(tokens, k=i))) for i in range(150)
    ]
    counts = assess_quality(col("text"))["counts"].alias("found")
    result_df = make_docs_df(spark, rows, "words lines counts kept").select(
        "doc_id", counts
    )
    expected = [(i, *brute_force.quality_counts(text)) for i, text in rows]
    assert_rows_equal(
        result_df.select("doc_id", *(f"found.{name}" for name in COUNT_COLUMNS)),
        expected,
    )


def test_each_rule_at_its_boundary(spark):
    repeated_passage = make_numbered_words(0, 9)
    cases = {
        make_numbered_words(0, 20): "",
        make_numbered_words(0, 19): "too_short",
        None: "too_short",
        f"{repeated_passage} the of {make_numbered_words(10, 50)} {repeated_passage}": "",
        f"{repeated_passage} the of {make_numbered_words(10, 49)} {repeated_passage}": "repeated_passages",
        " ".join("bcdfghjklmnpqrstvwxz"): "word_length",
        "#### " + make_numbered_words(0, 19): "",
        "##### " + make_numbered_words(0, 19): "symbols",
        make_text(1, 30).upper(): "capitals",
        "The " + make_numbered_words(0, 49): "",
        make_numbered_words(0, 50): "stop_words",
        make_numbered_words(0, 20) + "\nbuy now" * 4: "repeated_lines",
        make_numbered_words(0, 20).replace(" ", "\n"): "short_lines",
    }
    assert broken(spark, cases) == list(cases.values())


def test_supports_custom_rules_and_stop_words(spark):
    rules = [QualityRule("chatty", "n_stop_words", per="n_words", most=0.5)]
    assert broken(
        spark, ["um Um well", "the the um", ""], rules=rules, stop_words=["um"]
    ) == ["chatty", "", ""]
    assert broken(spark, ["anything"], rules=[], stop_words=[]) == [""]
    assert broken(spark, []) == []


def test_sample_corpus_is_assessed_in_single_pass_and_matches_labels(
    spark, data_dir, sample_docs, sample_labels
):
    result_df = quality_verdicts(spark, data_dir)
    plan = get_final_plan(result_df)
    assert not any(operator in plan for operator in ("Exchange", "Python", "Generate"))
    assert plan.count("xxhash64") == 1

    table = result_df.toArrow()
    expected = [
        (doc["doc_id"], *brute_force.quality_counts(doc["text"])) for doc in sample_docs
    ]
    assert_rows_equal(table.select(["doc_id", *COUNT_COLUMNS]), expected)
    rows = to_dicts(table)
    for row in rows:
        assert row["base_failed"] == (
            row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        )
    labelled_rows = [
        row for row in rows if row["doc_id"] in sample_labels and row["n_words"] >= 20
    ]
    assert sum(
        row["kept"] == sample_labels[row["doc_id"]]["quality"] for row in labelled_rows
    ) > 0.98 * len(labelled_rows)
