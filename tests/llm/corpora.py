"""Small test corpora. All texts are synthetic, including the credentials and insults."""

import random

import pyarrow as pa

_SYLLABLES = {
    "aa": "ka lo mi nu ta ri po".split(),
    "bb": "sch ung ber ach eit för".split(),
    "cc": "жа ли ко ну ше ва".split(),
}
INSULTS = ["grumbleworm", "snotwaffle", "blargface"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "nul\x00inside and\x1cseparators\x85that\xa0are no　blanks",
    "😀 beyond the 𝔅asic plane, İstanbul ÉCOLE école",
    "﻿1234 5678 !?",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "la " * 40,
    "x" * 3_000,
]


def make_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = make_text(seed, n_words).split()
    for _ in range(2 + n_words // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_edge_case_rows():
    """Return ``(id, text)`` pairs with edge-case and very long texts; null, extreme and duplicate ids; and duplicate rows."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, make_text(0, 200_000))]
    rows += [
        (None, "no id"),
        (None, None),
        (-(2**63), "least id"),
        (2**63 - 1, "greatest id"),
    ]
    return rows + [(60, "a repeated row")] * 3 + [(60, "the same id with another text")]


def make_docs_df(spark, rows, extra_columns=""):
    """Build a DataFrame from ``(id, text)`` pairs, adding dummy ``extra_columns`` to test for name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    dummy_columns = {
        name: pa.array(["clash"] * len(rows), pa.string())
        for name in extra_columns.split()
    }
    return spark.createDataFrame(pa.table(columns | dummy_columns))
