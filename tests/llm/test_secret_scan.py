"""Tests for secret scanning and redaction. All keys, tokens and passwords here are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import col

from skyledger.llm.queries import secret_findings
from skyledger.llm.randomness import (
    BASE64_ALPHABET,
    SINGLE_CASE_ALPHABETS,
    battery,
    inferred_alphabet,
    randomness_p_value,
)
from skyledger.llm.secret_scan import SecretScanner, calibrate_scanner, redact
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_edge_case_rows, make_text
from tests.support.compare import to_dicts
from tests.support.plans import get_final_plan

NON_RANDOM_TOKENS = [
    "donaudampfschifffahrtsgesellschaft",
    "Antidisestablishmentarianism",
    "PNEUMONOULTRAMICROSCOPIC",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications/defaults",
    "this_is_a_long_variable_name_2",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "x1" * 15,
    "-" * 40,
    "1" * 23,
]


def random_token(seed, length, alphabet=BASE64_ALPHABET):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def evaluate_expression(spark, texts, expression):
    result_df = make_docs_df(spark, enumerate(texts), "token spans").select(
        "doc_id", expression(col("text")).alias("value")
    )
    return [
        row["value"]
        for row in sorted(to_dicts(result_df), key=lambda row: row["doc_id"])
    ]


def spans(spark, scanner, texts):
    return [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in evaluate_expression(spark, texts, scanner.spans)
    ]


def test_known_patterns_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += [
        "token=",
        "secret: ",
        "abc",
        "abcdef",
        "AKIA",
        "AKIA" + "Z" * 15,
        "7",
        "0123456789ab",
        "f" * 23,
    ]
    texts = [text for _, text in make_edge_case_rows()] + [
        "".join(rng.choices(fragments, k=i % 60)) for i in range(400)
    ]
    texts += ["token=token =abcdefg", "😀 secret='hunter22' " * 5_000]
    actual = [
        [span for span in doc_spans if span[0] != "random"]
        for doc_spans in spans(spark, SecretScanner({}), texts)
    ]
    assert actual == list(map(brute_force.known_secrets, texts))
    assert {span[0] for doc_spans in actual for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }


def test_findings_span_full_match_and_min_length_applies_to_value(spark, tmp_path):
    cases = {
        None: [],
        "password = abcde": [],
        "😀 PassWord: 'hunter22'": ["assign:2:21"],
        "token=abc token=abcdef": ["assign:10:22"],
        f"api_key=AKIA{'Z' * 16} secret={'f' * 24}": [
            "assign:0:28",
            "access:8:28",
            "assign:29:60",
            "hex:36:60",
        ],
    }
    make_docs_df(spark, enumerate(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    findings = to_dicts(
        secret_findings(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    )
    for row, expected in zip(findings, cases.values(), strict=True):
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == expected
        assert row["base_sha256"] == brute_force.sha256(expected)
        assert row["n_assign"] == sum(span.startswith("assign") for span in expected)


def test_infers_token_alphabet(spark):
    alphabets = [*SINGLE_CASE_ALPHABETS, BASE64_ALPHABET[:62], BASE64_ALPHABET]
    assert (
        evaluate_expression(
            spark,
            [random_token(1, 300, alphabet) for alphabet in alphabets],
            inferred_alphabet,
        )
        == alphabets
    )


def test_each_randomness_test_detects_its_target_pattern(spark):
    char_pairs = zip(
        random_token(1, 100, string.ascii_uppercase),
        random_token(2, 100, "ghijklmnopqrstuvwxyz0123456789"),
    )
    tokens = {
        "symbols": random_token(1, 100, "05af9c"),
        "classes": random_token(1, 30, string.ascii_lowercase),
        "runs": "".join(map("".join, char_pairs)),
        "serial": BASE64_ALPHABET,
    }
    for name, p_values in zip(
        tokens, evaluate_expression(spark, tokens.values(), battery)
    ):
        assert p_values[name] < 1e-6


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [(SINGLE_CASE_ALPHABETS[0], 20), (BASE64_ALPHABET, 24), (BASE64_ALPHABET, 200)],
)
def test_p_values_are_calibrated_for_random_tokens(spark, alphabet, length):
    p_values = evaluate_expression(
        spark,
        [random_token(i, length, alphabet) for i in range(1_000)],
        randomness_p_value,
    )
    assert (
        20 <= sum(p <= 0.05 for p in p_values) <= 80
        and sum(p <= 0.01 for p in p_values) <= 20
    )


def test_flags_random_tokens_and_ignores_non_random_tokens(spark):
    secrets = [random_token(i, 20 + i % 60) for i in range(300)]
    texts = [
        f"é {token} {make_text(i, 5)}"
        for i, token in enumerate(secrets + NON_RANDOM_TOKENS)
    ]
    actual = spans(
        spark, calibrate_scanner(make_docs_df(spark, enumerate(texts), "token")), texts
    )
    assert (
        sum(
            ("random", 2, 2 + len(token)) in doc_spans
            for token, doc_spans in zip(secrets, actual)
        )
        >= 297
    )
    assert actual[len(secrets) :] == [[]] * len(NON_RANDOM_TOKENS)


def test_thresholds_match_benjamini_hochberg_per_length_band(spark):
    skewed_alphabet = BASE64_ALPHABET + string.ascii_lowercase * 2
    tokens = [
        random_token(i, length, skewed_alphabet)
        for length in (24, 48)
        for i in range(200)
    ]
    p_values = evaluate_expression(spark, tokens, randomness_p_value)
    scanner = calibrate_scanner(
        make_docs_df(spark, enumerate(tokens + tokens[:1] * 1_000)),
        false_discovery_rate=0.05,
    )
    is_rejected = [
        not any(kind == "random" for kind, _, _ in doc_spans)
        for doc_spans in spans(spark, scanner, tokens)
    ]
    for band in (slice(0, 200), slice(200, 400)):
        ranked = list(enumerate(sorted(p_values[band]), 1))
        min_rejected, max_rejected = (
            max(rank for rank, p in ranked if p * tolerance <= 0.05 * rank / 200)
            for tolerance in (1.05, 1)
        )
        assert min_rejected <= sum(is_rejected[band]) <= max_rejected < 200


def test_calibration_without_candidates_sets_no_thresholds(spark):
    assert (
        calibrate_scanner(make_docs_df(spark, []))
        == calibrate_scanner(make_docs_df(spark, [(1, None)]))
        == SecretScanner({})
    )


def test_redaction_masks_overlapping_spans_once(spark):
    key = random_token(3, 40, "0123456789abcdef")
    cases = {
        None: None,
        "": "",
        "nothing to hide 😀": "nothing to hide 😀",
        key: "[SECRET]",
        f'﻿😀 token = "{key}" é passwd:hunter22 end': '﻿😀 token = "[SECRET]" é passwd:[SECRET] end',
        f"secret=a.{key}.b.{key}.c d": "secret=[SECRET] d",
        "token=hunter22 " * 5_000: "token=[SECRET] " * 5_000,
    }
    assert evaluate_expression(
        spark, cases, lambda text: redact(text, SecretScanner({}).spans(text))
    ) == list(cases.values())


def test_scans_sample_corpus_without_python_udfs_or_text_shuffle(
    spark, data_dir, sample_docs
):
    findings_df = secret_findings(spark, data_dir)
    assert not any(
        operator in get_final_plan(findings_df) for operator in ("Exchange", "Python")
    )
    for doc, row in zip(
        sample_docs, to_dicts(findings_df.toArrow().sort_by("doc_id")), strict=True
    ):
        expected = [
            ":".join(map(str, span))
            for span in brute_force.known_secrets(doc["text"], whole_matches=True)
        ]
        assert row["base_sha256"] == brute_force.sha256(expected)
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == expected
