"""Language identification using one character-level Kneser-Ney model per language."""

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, struct, when

from skyledger.llm.arrays import from_lists, rows_to_lists, sums, text_spans
from skyledger.llm.kneser_ney import (
    KneserNey,
    continuation_counts,
    count_ngrams,
    lookup_keys,
    select_ngrams_of_order,
)
from skyledger.llm.ngrams import characters
from skyledger.llm.training import text_key, training_sample
from skyledger.workspace import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<language: string, confidence: double, cross_entropy: double, rejected: boolean>"
_ALPHABET_SIZE = 0x110001
_SHARPNESS_GRID = np.geomspace(0.01, 100, 41)
# Beyond roughly this many characters, cross-entropy varies more with topic than with sampling noise.
_STABLE_ENTROPY_LENGTH = 500


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with their calibrated confidence scale, baseline cross-entropies and rejection threshold."""

    languages: list[str]
    models: list[KneserNey]
    order: int
    usual_entropies: np.ndarray
    sharpness: float = 1.0
    surprise_limit: float = math.inf

    def identify(self, text: Column) -> Column:
        """Return a struct of ``language``, ``confidence``, ``cross_entropy`` and ``rejected`` for each full text.

        The predicted language has the lowest cross-entropy, in nats per character, with ties broken by name.
        Confidence ranges from 0 to 1 and is relative to the other languages. A text is rejected if it is an outlier
        even for the predicted language, as with junk or an unknown language. Texts that are null or contain no letters
        are ``und`` and rejected, with confidence 0 and null cross-entropy, as are all texts if no language was trained.
        Very long texts are scored in chunks, which does not affect the result. No other column is read, so duplicate
        rows get the same prediction.
        """
        undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(None), lit(True)).cast(
            _PREDICTION_SCHEMA
        )
        if not self.languages:
            return undetermined

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            entropies, lengths = self.cross_entropies(texts)
            best = entropies.argmin(axis=1)
            min_entropies = entropies.min(axis=1)
            fields = {
                "language": pa.array(self.languages).take(best),
                "confidence": np.exp(
                    _log_confidences(entropies, lengths, self.sharpness).max(axis=1)
                ),
                "cross_entropy": min_entropies,
                "rejected": _outlier_score(
                    min_entropies - self.usual_entropies[best], lengths
                )
                > self.surprise_limit,
            }
            return pa.record_batch(fields).to_struct_array()

        return when(text.rlike(r"\p{L}"), predict(text.cast("string"))).otherwise(
            undetermined
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text-by-language cross-entropy matrix and each text's character count, including its end token."""
        entropies = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for start, stop in text_spans(texts):
            for chunk in characters(texts[start:stop]).stretches(self.order):
                rows = start + chunk.texts
                keys = lookup_keys(chunk.grams)
                lengths[rows] += chunk.lengths
                for column, model in enumerate(self.models):
                    entropies[rows, column] -= sums(
                        np.log(model.probabilities(keys))[chunk.which], chunk.lengths
                    )
        return entropies / lengths[:, None], lengths


def train_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_sample_bytes: int = 8_000_000,
    rejection_rate: float = 0.01,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns. Rows missing either are ignored, and duplicates count once.

    Training uses a sample of ``max_sample_bytes`` of text, which limits the models to that many n-grams per order.
    The rejection threshold is calibrated on a held-out part of the sample, so that at most ``rejection_rate`` of new
    texts in the known languages exceed it. With too few calibration texts, nothing is rejected as an outlier.
    """
    sample = training_sample(
        docs, docs.select(expr("string(lang) AS label"), *text_key()), max_sample_bytes
    )
    levels = [
        materialize(count_ngrams(sample.fitting, characters, order), "character-ngrams")
    ]
    while len(levels) < order:
        levels.append(continuation_counts(levels[-1]))
    counts = reduce(DataFrame.union, levels).toArrow()

    languages = list(sample.texts_by_label)
    models = [
        _build_model(counts.filter(pc.equal(counts["label"], language)), order)
        for language in languages
    ]
    identifier = LanguageIdentifier(
        languages, models, order, np.full(len(languages), np.inf)
    )
    return _calibrate_identifier(identifier, sample.calibration, rejection_rate)


def _build_model(counts: pa.Table, order: int) -> KneserNey:
    levels = (select_ngrams_of_order(counts, length) for length in range(1, order + 1))
    return KneserNey(
        [(ngrams, rows["count"].to_numpy()) for ngrams, rows in levels], _ALPHABET_SIZE
    )


def _calibrate_identifier(
    identifier: LanguageIdentifier, labelled_df: DataFrame, rejection_rate: float
) -> LanguageIdentifier:
    @arrow_udf("array<double>")
    def compute_entropies(texts: pa.Array) -> pa.Array:
        return rows_to_lists(identifier.cross_entropies(texts)[0])

    scored = labelled_df.select(
        "label",
        (F.length("text") + 1).alias("n"),
        compute_entropies("text").alias("each"),
    ).toArrow()
    n_texts = len(scored)
    if not n_texts:
        return identifier
    entropies = from_lists(scored["each"])[0].reshape(n_texts, -1)
    lengths = scored["n"].to_numpy()
    label_ids = pc.index_in(scored["label"], pa.array(identifier.languages)).to_numpy()

    # Label smoothing: one pseudo-example with a uniform label prevents overconfidence on an error-free sample.
    targets = np.full(entropies.shape, 1 / entropies.size)
    targets[np.arange(n_texts), label_ids] += 1
    sharpness = max(
        _SHARPNESS_GRID,
        key=lambda scale: (targets * _log_confidences(entropies, lengths, scale)).sum(),
    )

    label_entropies = entropies[np.arange(n_texts), label_ids]
    baselines = identifier.usual_entropies.copy()
    for label_id in np.unique(label_ids):
        baselines[label_id] = np.median(label_entropies[label_ids == label_id])
    outlier_scores = np.append(
        np.sort(_outlier_score(label_entropies - baselines[label_ids], lengths)), np.inf
    )
    threshold = outlier_scores[math.ceil((n_texts + 1) * (1 - rejection_rate)) - 1]
    return replace(
        identifier,
        usual_entropies=baselines,
        sharpness=sharpness,
        surprise_limit=threshold,
    )


def _log_confidences(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return the log-softmax over languages of the scaled negative cross-entropies.

    Logits scale with the square root of the text length, because neighbouring characters are not independent.
    """
    logits = (
        (entropies.min(axis=1, keepdims=True) - entropies)
        * sharpness
        * np.sqrt(lengths)[:, None]
    )
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _outlier_score(excess_entropy: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Normalize the excess over a language's baseline cross-entropy, allowing for higher variance in short texts."""
    return excess_entropy / np.sqrt(1 / lengths + 1 / _STABLE_ENTROPY_LENGTH)
