"""Size-bounded sampling of labelled texts for fitting and calibrating a classifier."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from skyledger.llm.frames import small_batches, with_exclusive_prefix_sum
from skyledger.operators.joins import join_lookup
from skyledger.workspace import materialize

MAX_LABELS = 10_000

_CALIBRATION_ONE_IN = 5


@dataclass(frozen=True)
class TrainingSample:
    """Two disjoint splits of ``label, text`` rows, and the distinct text count per label before sampling."""

    fitting: DataFrame
    calibration: DataFrame
    texts_by_label: dict


def text_key() -> list[Column]:
    """Return the ``hash`` and ``size`` columns used in place of ``text`` when joining labels and sampling."""
    text = col("text").cast("string")
    return [xxhash64(text).alias("hash"), octet_length(text).alias("size")]


def training_sample(
    docs: DataFrame, labelled_keys: DataFrame, max_bytes: int
) -> TrainingSample:
    """Sample distinct, untruncated texts from ``docs``, splitting the ``max_bytes`` budget equally between labels.

    ``labelled_keys`` pairs a ``label`` with a ``text_key``, so only the sampled texts are shuffled. Texts are taken in
    hash order until the label's budget is reached. Only a label's last text can therefore exceed the budget, and the
    sample does not depend on partitioning or row order. About a fifth is held out for calibration, but never a
    label's first text. Null labels and null or empty texts are excluded.
    """
    valid_keys = labelled_keys.filter("label IS NOT NULL AND size > 0").select(
        "label", "hash", "size"
    )
    with small_batches(docs.sparkSession):
        text_sizes = materialize(valid_keys.distinct(), "text-sizes")
    texts_by_label = dict(
        text_sizes.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    )
    if len(texts_by_label) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels.")

    sampled_keys = (
        with_exclusive_prefix_sum(
            text_sizes, ["label"], ["hash"], col("size"), "bytes_before"
        )
        .filter(col("bytes_before") < max_bytes / max(1, len(texts_by_label)))
        .selectExpr(
            "label",
            "hash",
            f"bytes_before > 0 AND hash % {_CALIBRATION_ONE_IN} = 0 AS calibrates",
        )
    )
    with small_batches(docs.sparkSession):
        sampled_texts = join_lookup(
            docs.select(col("text").cast("string"), *text_key()), sampled_keys, ["hash"]
        )
        sample = materialize(
            sampled_texts.select("label", "text", "calibrates").distinct(),
            "training-sample",
        )
    fitting, calibration = (
        sample.filter(predicate).drop("calibrates")
        for predicate in ("NOT calibrates", "calibrates")
    )
    return TrainingSample(fitting, calibration, texts_by_label)
