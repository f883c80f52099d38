"""Queries that run each corpus operator with production settings on the tables in a data directory.

The directory contains ``documents`` (``doc_id, text, lang``), ``benchmark`` (``item_id, text``) and ``labels``
(``doc_id, toxic``). The results are reports, so large outputs such as token ids appear as checksums. Jobs that train
a model exclude a fixed subset of the documents, marked ``held_out``, for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    transform,
)

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.interpolation import score_by_deleted_interpolation
from skyledger.llm.language import train_language_identifier
from skyledger.llm.packing import tokenize_into_pieces, pack_pieces
from skyledger.llm.quality import assess_quality
from skyledger.llm.secret_scan import (
    CANDIDATE_PATTERN,
    KNOWN_PATTERNS,
    calibrate_scanner,
)
from skyledger.llm.sharding import shard_documents
from skyledger.llm.simhash import group_near_duplicates
from skyledger.llm.token_store import TokenStore
from skyledger.llm.tokenizing import Vocabulary
from skyledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
)
from skyledger.workspace import create_scratch_folder

NUM_SHARDS = 24
SEQUENCE_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
STORED_END_ID = 0
PACKED_END_ID = 2

_ID_BYTES = 8
_SCORING_FOLD = (7, 2)
_LANGUAGE_FOLD = (5, 0)
_TOXICITY_FOLD = (4, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_production_vocabulary(
    end_id: int, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the byte-level tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id,
    )


def train_toxicity_model_with_holdout(
    docs: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    return train_toxicity_model(docs, labels.filter(~_is_held_out(*_TOXICITY_FOLD)))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    return score_by_deleted_interpolation(
        read_table(spark, data_dir, "documents"), _is_held_out(*_SCORING_FOLD)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the quality rules. ``base_failed`` flags those too short or too repetitive."""
    assessed = read_table(spark, data_dir, "documents").select(
        "doc_id", assess_quality(col("text")).alias("quality")
    )
    return assessed.selectExpr(
        "doc_id",
        *(
            f"quality.counts.{name}"
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        "arrays_overlap(quality.broken, array('too_short', 'repeated_passages')) AS base_failed",
        "quality.kept",
        "array_join(quality.broken, ',') AS broken_rules",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram shared with a benchmark item."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document with a model trained on four fifths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(*_LANGUAGE_FOLD)
    prediction = train_language_identifier(docs.filter(~held_out)).identify(col("text"))
    identified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    )
    return identified.selectExpr(
        "doc_id",
        "held_out",
        "verdict.language AS lang_pred",
        "verdict.confidence AS score",
        "verdict.cross_entropy",
        "verdict.rejected",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, with counts and a checksum of the spans that match a known pattern.

    Each span covers the full match, so an assignment's span starts at the key name.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    findings = docs.select(
        "doc_id",
        calibrate_scanner(docs).spans(col("text"), whole_matches=True).alias("spans"),
    )
    kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return findings.select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        sha2(
            format_spans(
                F.filter("spans", lambda span: span["kind"] != CANDIDATE_PATTERN.kind)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, read it back, and report each document's offset, token count and checksum."""
    store = TokenStore(create_scratch_folder(spark, "token-store"))
    store.write(
        read_table(spark, data_dir, "documents"),
        load_production_vocabulary(STORED_END_ID, tokenizer_dir),
    )
    return store.read_documents(spark).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 24 shards, co-locating identical texts.

    ``size`` is the byte size of the text plus its id. ``law`` is the balancing criterion, here equal numbers of
    ``rows``. Adding a shard requires a full reshard, so ``grown_shard`` is always null.
    """
    return shard_documents(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        f"text_bytes + {_ID_BYTES} AS size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 1024 tokens and report the placement of every piece."""
    vocabulary = load_production_vocabulary(PACKED_END_ID, tokenizer_dir)
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), vocabulary, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on three quarters of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model_with_holdout(
        docs, read_table(spark, data_dir, "labels")
    ).score(col("text"))
    scored = docs.select(
        "doc_id", _is_held_out(*_TOXICITY_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of a document's id assigns it to ``fold``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
