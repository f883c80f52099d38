"""Turn raw documents into packed training sequences: filter toxicity, deduplicate, decontaminate, redact and pack.

Every stage takes a session, the previous stage's output, and the data directory with the ``labels`` and ``benchmark``
tables. All stages except the last preserve their input columns, regardless of name. Null text is treated as empty,
and empty input produces empty output. Each row is evaluated on its own text, even if its id is null or shared with
other rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, struct, when

from skyledger.llm.decontamination import find_contamination
from skyledger.llm.frames import (
    select_id_and_text,
    select_distinct_documents,
    small_batches,
    text_hash,
    exclude_documents,
)
from skyledger.llm.packing import tokenize_into_pieces, pack_pieces
from skyledger.llm.queries import (
    PACKED_END_ID,
    SEQUENCE_TOKENS,
    load_production_vocabulary,
    read_table,
    train_toxicity_model_with_holdout,
)
from skyledger.llm.secret_scan import calibrate_scanner, redact
from skyledger.llm.simhash import group_near_duplicates
from skyledger.llm.toxicity import TOXICITY_THRESHOLD
from skyledger.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Null or empty text is toxic only if the toxic base rate reaches 30%. With no toxic examples, nothing is dropped.
    """
    model = train_toxicity_model_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    toxic_docs = select_id_and_text(docs).filter(
        model.score(col("text")) >= TOXICITY_THRESHOLD
    )
    with small_batches(spark):
        toxic_keys = materialize(toxic_docs.select("doc_id", text_hash()), "toxic-rows")
    return exclude_documents(docs, toxic_keys)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest id, nulls last.

    Identical rows also count as duplicates, and all texts without words form a single group.
    """
    key_counts = (
        group_near_duplicates(docs).groupBy("doc_id", "text_hash", "is_first").count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT is_first OR count > 1"), "surplus-rows"
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("is_first")
    return (
        unique_docs
        if repeated_keys.isEmpty()
        else unique_docs.union(select_distinct_documents(docs, repeated_keys))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content from the benchmark. Texts without words are kept."""
    return exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets without dropping rows. Update ``n_chars``, if present, where the text changes."""
    text = col("text")
    df = docs.select(
        struct("*").alias("row"),
        redact(text, calibrate_scanner(docs).spans(text)).alias("redacted"),
    )
    row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(expr("redacted != row.text"), length).otherwise(col("row.n_chars")),
        )
    return df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a training sequence."""
    pieces = tokenize_into_pieces(
        docs, load_production_vocabulary(PACKED_END_ID), SEQUENCE_TOKENS
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
