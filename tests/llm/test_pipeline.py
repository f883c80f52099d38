"""End-to-end pipeline tests on a synthetic corpus with one case for each stage. The password is fake."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

import corpus_pipeline
from skyledger.llm import arrays, ngrams, toxicity
from skyledger.llm.frames import small_batches
from skyledger.llm.queries import read_table
from skyledger.llm.secret_scan import calibrate_scanner
from skyledger.llm.tokenizing import Encoder
from skyledger.llm.training import text_key, training_sample
from skyledger.operators import joins
from skyledger.workspace import save
from tests.llm.brute_force import pack_token_ids
from tests.llm.corpora import make_toxic_text, make_edge_case_rows, make_text
from tests.support.compare import assert_rows_equal, to_dicts

BENCHMARK_QUESTION = make_text(-1, 30, "bb")
CLEAN_DOCS = {1_000 + i: make_text(1_000 + i, 40 + i) for i in range(150)}
TOXIC_DOCS = {2_000 + i: make_toxic_text(2_000 + i, 40 + i) for i in range(30)}
DUPLICATE_DOCS = {
    3_000: CLEAN_DOCS[1_000],
    3_001: CLEAN_DOCS[1_001].upper().replace(" ", "\n"),
}
CONTAMINATED_DOCS = {4_000: f"{make_text(4_000, 50)} {BENCHMARK_QUESTION}"}
DOCS_WITH_SECRETS = {5_000: f"{make_text(5_000, 50)} password=hunter22"}
FIXTURE_DOCS = (
    CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS
)
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
READER_BATCH_SIZE_SETTING = "spark.sql.parquet.columnarReaderBatchSize"


def write_tables(folder, rows):
    """Write documents (with column names the stages also use), labels for most fixture documents, and the benchmark."""
    ids = pa.array([i for i, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    dummy_columns = dict.fromkeys(
        ["row", "redacted", "salt", "toxic", "score", "dotted.name"], ids
    )
    n_chars = pa.array(
        [None if text is None else len(text) for _, text in rows], pa.int64()
    )
    labelled_ids = pa.array(
        [i for i, _ in rows if i in CLEAN_DOCS | TOXIC_DOCS and i % 10], pa.int64()
    )
    tables = {
        "documents": {
            "text": texts,
            "doc_id": ids,
            "n_chars": n_chars,
            **dummy_columns,
        },
        "labels": {
            "doc_id": labelled_ids,
            "toxic": pa.array(
                [int(i in TOXIC_DOCS) for i in labelled_ids.to_pylist()], pa.int32()
            ),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, encode):
    folder = write_tables(tmp_path, [*FIXTURE_DOCS.items(), *make_edge_case_rows()])
    docs_df = input_df = read_table(spark, folder, "documents")
    expected_ids = set(FIXTURE_DOCS)
    for (name, stage), dropped_docs in zip(
        corpus_pipeline.STAGES, [TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}]
    ):
        docs_df, expected_ids = save(
            stage(spark, docs_df, folder), f"{folder}/{name}"
        ), expected_ids.difference(dropped_docs)
        assert docs_df.dtypes == input_df.dtypes
        assert {
            row["doc_id"] for row in to_dicts(docs_df)
        } & FIXTURE_DOCS.keys() == expected_ids

    texts = {
        row["doc_id"]: row["text"]
        for row in to_dicts(docs_df)
        if row["doc_id"] in expected_ids
    }
    assert texts == CLEAN_DOCS | {
        i: text.replace("hunter22", "[SECRET]") for i, text in DOCS_WITH_SECRETS.items()
    }
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
    packed_rows = to_dicts(corpus_pipeline.STAGES[-1][1](spark, docs_df, folder))
    expected_tokens = {
        i: pack_token_ids([*encode(text), 2]) for i, text in texts.items()
    }
    assert {
        row["doc_id"]: row["ids"]
        for row in packed_rows
        if row["doc_id"] in expected_ids
    } == expected_tokens


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, tmp_path, either_join
):
    a, b, c, d, e = (make_text(seed, 40) for seed in range(5))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (None, d),
        (3, e),
        (3, e.upper()),
    ]
    folder = write_tables(tmp_path, rows)
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, read_table(spark, folder, "documents"), folder
    )
    assert_rows_equal(
        deduplicated_df.selectExpr("doc_id", "lower(text)"),
        [(1, a), (2, b), (None, c), (None, d), (3, e)],
    )


def test_decontamination_filters_per_row_with_null_or_duplicate_ids(
    spark, tmp_path, either_join
):
    clean_rows = [
        (1, make_text(1, 40)),
        (1, make_text(1, 40)),
        (None, make_text(2, 40)),
        (None, None),
    ]
    folder = write_tables(
        tmp_path,
        [
            *clean_rows,
            (1, BENCHMARK_QUESTION),
            (None, BENCHMARK_QUESTION),
            (None, BENCHMARK_QUESTION),
        ],
    )
    decontaminated_df = corpus_pipeline.drop_contaminated(
        spark, read_table(spark, folder, "documents"), folder
    )
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    "name",
    ["toxicity", "simhash_near_dedup", "benchmark_decontamination", "best_fit_packing"],
)
def test_python_workers_receive_size_limited_text_batches(
    spark, tmp_path, monkeypatch, name
):
    max_bytes = 2 * arrays.SLICE_BYTES

    def with_size_check(function):
        def wrapper(texts, *args):
            if texts.nbytes > max_bytes:
                raise MemoryError(
                    f"A task was sent {texts.nbytes} bytes of text at once."
                )
            return function(texts, *args)

        return wrapper

    for module, function_name in [
        (arrays, "text_spans"),
        (toxicity, "text_spans"),
        (ngrams, "utf8"),
    ]:
        monkeypatch.setattr(
            module, function_name, with_size_check(getattr(module, function_name))
        )
    long_docs = {6_000 + i: f"{make_text(6_000 + i, 100)} " * 50 for i in range(120)}
    folder = write_tables(tmp_path, [*FIXTURE_DOCS.items(), *long_docs.items()])
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, read_table(spark, folder, "documents"), folder
    )
    assert {
        row["doc_id"] for row in to_dicts(result_df.select("doc_id"))
    } >= long_docs.keys()
    assert spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None


def test_small_batches_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_SETTING, "4096")
    with small_batches(session):
        assert session.conf.get(ARROW_BATCH_BYTES_SETTING) == "4096"
    assert session.conf.get(ARROW_BATCH_BYTES_SETTING) == "4096"


def test_small_batches_temporarily_sets_only_unconfigured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(READER_BATCH_SIZE_SETTING, "1000")
    with small_batches(session):
        assert (
            session.conf.get(READER_BATCH_SIZE_SETTING),
            session.conf.get(ARROW_BATCH_BYTES_SETTING),
        ) == ("1000", str(arrays.SLICE_BYTES))
    assert (
        session.conf.get(READER_BATCH_SIZE_SETTING),
        session.conf.get(ARROW_BATCH_BYTES_SETTING, None),
    ) == ("1000", None)


@pytest.mark.parametrize("step", ["sampling", "calibrating", "packing"])
def test_reads_texts_in_small_parquet_batches(spark, tmp_path, step):
    @udf("string")
    def check_batch_size(text):
        if (
            batch_size := int(
                TaskContext.get().getLocalProperty(READER_BATCH_SIZE_SETTING) or 4096
            )
        ) > 64:
            raise MemoryError(f"A task reads {batch_size} texts at once.")
        return text

    folder = write_tables(tmp_path, list(CLEAN_DOCS.items()))
    docs_df = read_table(spark, folder, "documents").withColumn(
        "text", check_batch_size("text")
    )
    steps = {
        "sampling": lambda: training_sample(
            docs_df, docs_df.select(lit("any").alias("label"), *text_key()), 10_000
        ),
        "calibrating": lambda: calibrate_scanner(docs_df),
        "packing": lambda: corpus_pipeline.pack_sequences(spark, docs_df, folder),
    }
    steps[step]()
    assert spark.conf.get(READER_BATCH_SIZE_SETTING, None) is None


@pytest.mark.parametrize("moment", ["after the last slice", "before a tokenizer loads"])
def test_worker_releases_freed_memory_to_os(vocabulary, moment):
    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            // 1024
        )

    # Keep some blocks alive to fragment the heap, so the allocator cannot trim it automatically.
    blocks = [np.ones(1 << 12) for _ in range(10_000)]
    blocks = blocks[99::100]
    rss_before_mb = get_rss_mb()
    if moment == "after the last slice":
        list(arrays.slice_text_batches([pa.record_batch({"text": ["a few words"]})]))
    else:
        Encoder(vocabulary)
    assert get_rss_mb() < rss_before_mb - 150


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).count() == 0
