"""Tests for encoder parity with the tokenizers library and lossless grammar and token store round trips."""

import tracemalloc
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from skyledger.llm import grammar, tokenizing
from skyledger.llm.grammar import Grammar, compress
from skyledger.llm.queries import stored_token_ids
from skyledger.llm.token_store import TokenStore
from skyledger.llm.tokenizing import Encoder, Vocabulary
from tests.llm.brute_force import pack_token_ids
from tests.llm.corpora import make_docs_df, make_edge_case_rows, make_text
from tests.support.compare import assert_rows_equal, to_tuples

DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "᠎",
    ",",
    ".",
    "!",
    "'",
    "'s",
]
FRAGMENTS += ["a", "Word", "ll", "à", "é", "7", "😀", "\x00", "<|endoftext|>"]
REPEATED_PHRASES = st.tuples(
    st.lists(st.integers(0, 3), max_size=6), st.integers(1, 30)
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def encode_texts(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encode_texts(encoder, texts) == [[*encode(text), 7] for text in texts]


def test_cache_eviction_does_not_change_token_ids(vocabulary, encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_PARTS", 50)
    small_cache_encoder = Encoder(vocabulary)
    for text in (make_text(seed, 700) for seed in range(3)):
        assert encode_texts(small_cache_encoder, [text]) == [[*encode(text), 7]]


def test_encoder_cache_uses_under_50_bytes_per_word(vocabulary):
    new_encoder, n_words = Encoder(vocabulary), 20_000
    texts = pa.array([f" w{i}" for i in range(n_words)])
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        new_encoder.encode(texts)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert len(new_encoder._known) == n_words and retained_bytes < 50 * n_words


def test_other_tokenizer_types_fall_back_to_full_text_encoding(vocabulary, tmp_path):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.normalizer = normalizers.Replace("a b", "joined")
    tokenizer.save(str(tmp_path / "other.json"))
    custom_vocabulary = Vocabulary.from_file(str(tmp_path / "other.json"), end_id=1)
    assert encode_texts(Encoder(custom_vocabulary), ["a b c", None]) == [
        [*tokenizer.encode("a b c").ids, 1],
        [1],
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(REPEATED_PHRASES), st.integers(-5, 200), st.integers(0, 90))
def test_grammar_round_trips_and_extracts_any_range(runs, start, length):
    ids = [symbol for phrase, repeats in runs for symbol in phrase * repeats]
    compressed = compress(np.array(ids), min_uses=2)
    assert compressed.decode().tolist() == ids
    assert (
        compressed.extract(start, start + length).tolist()
        == ids[max(start, 0) : max(start + length, 0)]
    )


def test_more_frequent_overlapping_pair_becomes_rule():
    phrases = [[1, 2, 3]] * 5 + [[2, 3]] * 5
    compressed = compress(
        np.array(
            [symbol for i, phrase in enumerate(phrases) for symbol in (*phrase, 10 + i)]
        )
    )
    assert list(zip(compressed.left, compressed.right, compressed.rule_lengths)) == [
        (2, 3, 2),
        (1, 20, 3),
    ]


@pytest.mark.parametrize("phrase", [[5], list(range(100))])
def test_repetitive_input_has_high_compression_ratio(phrase):
    compressed = compress(np.resize(phrase, 100_000))
    assert len(compressed.sequence) + 3 * len(compressed.left) < 500


def test_groups_pairs_when_positions_do_not_fit_in_packed_key():
    sequence = np.array([1, 2, 1, 2, 0, 1, 2], np.uint32)
    for n_symbols in (3, 1 << 31):
        positions, counts = grammar._group_positions_by_pair(sequence, n_symbols)
        assert counts.tolist() == [1, 3, 1, 1] and sorted(positions[1:4]) == [0, 2, 5]


def test_decode_rejects_corrupt_grammar():
    # Synthetic corruption: a rule that references itself.
    with pytest.raises(ValueError, match="damaged"):
        Grammar(1, np.array([1]), np.array([0]), np.array([2]), np.array([1])).decode()


def test_store_orders_edge_case_rows_and_supports_range_reads(
    spark, vocabulary, encode, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = make_edge_case_rows() + [(1_000 - i, make_text(i, i)) for i in range(100)]
    store = TokenStore(str(tmp_path))
    store.write(
        make_docs_df(session, rows, "shard origin text_hash start"),
        vocabulary,
        shard_bytes=2_000,
    )

    doc_ids, starts, lengths, ids = zip(
        *to_tuples(store.read_documents(session).orderBy("start"))
    )
    assert sorted(zip(doc_ids, ids), key=repr) == sorted(
        ((i, pack_token_ids([*encode(t), 7])) for i, t in rows), key=repr
    )
    assert list(doc_ids) == [None, None, *sorted(i for i, _ in rows if i is not None)]
    assert list(starts) == [0, *accumulate(lengths[:-1])]

    stream, n_tokens = b"".join(ids), sum(lengths)
    for start, stop in [
        (0, 1),
        (100_000, 100_050),
        (n_tokens - 9_000, n_tokens + 5),
        (7, 7),
        (n_tokens, n_tokens + 1),
    ]:
        parts = sorted(to_tuples(store.read_range(session, start, stop)))
        assert b"".join(part for _, part in parts) == stream[4 * start : 4 * stop]


def test_store_handles_empty_input_and_invalid_utf8(
    spark, vocabulary, encode, tmp_path
):
    # Synthetic corruption: a string containing a byte that is never valid in UTF-8.
    corrupt_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    for name, docs_df, expected in [
        ("none", make_docs_df(spark, []), []),
        ("one", corrupt_df, [(pack_token_ids([*encode("a�b"), 7]),)]),
    ]:
        store = TokenStore(f"{tmp_path}/{name}")
        store.write(docs_df, vocabulary)
        assert_rows_equal(store.read_documents(spark).select("ids"), expected)


def test_sample_corpus_token_ids_match_reference(spark, data_dir, sample_docs, encode):
    ids = [[*encode(doc["text"]), 0] for doc in sample_docs]
    docs_with_offsets = zip(sample_docs, accumulate(map(len, ids), initial=0), ids)
    expected = [
        (doc["doc_id"], start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        for doc, start, token_ids in docs_with_offsets
    ]
    assert_rows_equal(stored_token_ids(spark, data_dir), expected)
