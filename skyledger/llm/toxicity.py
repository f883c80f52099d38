"""Toxicity scoring with two Kneser-Ney language models, one for toxic text and one for ordinary text.

Independently fitted models would differ on every rare word by chance, and that noise would outweigh the few
informative words. Both models therefore use pooled counts. An n-gram's count is split between the classes in the same
ratio as its backoff's, unless its own counts give evidence otherwise. A phrase backs off to its last word, and a word
to its stem.
"""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exp,
    expr,
    lit,
    shiftrightunsigned,
)

from skyledger.llm.arrays import text_spans
from skyledger.llm.frames import small_batches
from skyledger.llm.kneser_ney import (
    KneserNey,
    continuation_counts,
    count_ngrams,
    lookup_keys,
    select_ngrams_of_order,
)
from skyledger.llm.ngrams import (
    ALPHANUMERIC_SPLITTER,
    END,
    SUFFIX_BITS,
    RARE,
    SortedHashIndex,
    hash_rows,
)
from skyledger.llm.training import TrainingSample, text_key, training_sample
from skyledger.operators.joins import join_lookup
from skyledger.workspace import materialize

TOXICITY_THRESHOLD = 0.3

_NUM_STEM_BUCKETS = 1 << 20
_NUM_SUFFIX_BUCKETS = 1 << 10
# Prior odds that an n-gram's class distribution differs from its backoff's.
_CLASS_SPECIFIC_PRIOR_ODDS = 1e-3
# Words are bursty by topic and language, so occurrences are not independent. Cap each count's effective sample size
# at this value or the number of texts in the minority class, whichever is lower.
_MAX_EVIDENCE = 50
# Pseudocount of neutral words added to every text, so that one word cannot give a very short text an extreme ratio.
_NEUTRAL_WORDS = 30
# Prior for the calibration slope, equivalent to treating every text as this many words long.
_PRIOR_SLOPE = 100.0
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class _WordModel:
    """The word n-gram model for one class. It backs off to a stem model with a uniform distribution over suffixes."""

    words: KneserNey
    stems: KneserNey

    @classmethod
    def of(cls, levels: list[tuple[np.ndarray, np.ndarray]]) -> "_WordModel":
        return cls(
            KneserNey(levels[1:], _NUM_SUFFIX_BUCKETS),
            KneserNey(levels[:1], _NUM_STEM_BUCKETS),
        )

    def probabilities(self, word_keys: list, stem_keys: list) -> np.ndarray:
        return self.words.probabilities(word_keys, self.stems.probabilities(stem_keys))


@dataclass(frozen=True)
class ToxicityModel:
    """The two class models and the logistic calibration that maps their log-likelihood ratio to a probability."""

    toxic: _WordModel
    ordinary: _WordModel
    order: int
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the text as a whole is toxic. Null is scored as empty text."""
        return 1 / (1 + exp(-(self.log_ratio(text) * self.slope + self.intercept)))

    def log_ratio(self, text: Column) -> Column:
        """Return the per-word log-likelihood ratio of toxic to ordinary, counting each n-gram once per text."""

        @arrow_udf("double")
        def log_ratio_udf(texts: pa.Array) -> pa.Array:
            ratios = np.empty(len(texts))
            for start, stop in text_spans(texts):
                ratios[start:stop] = self._log_ratios(texts[start:stop])
            return pa.array(ratios)

        return log_ratio_udf(text.cast("string"))

    def _log_ratios(self, texts: pa.Array) -> np.ndarray:
        words = ALPHANUMERIC_SPLITTER.stemmed(texts)
        ngrams, inverse_indices = words.distinct_ngrams(self.order)
        keys = lookup_keys(ngrams), lookup_keys(ngrams[:, -1:] >> SUFFIX_BITS)
        ngram_log_ratios = np.log(
            self.toxic.probabilities(*keys) / self.ordinary.probabilities(*keys)
        )
        ngram_log_ratios[ngrams[:, -1] == END] = 0
        unique_pairs = pd.unique(
            np.repeat(np.arange(len(texts)) * len(ngrams), words.lengths + 1)
            + inverse_indices
        )
        text_idx, ngram_idx = np.divmod(unique_pairs, len(ngrams))
        return np.bincount(text_idx, ngram_log_ratios[ngram_idx]) / (
            np.bincount(text_idx) + _NEUTRAL_WORDS
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 2,
    max_sample_bytes: int = 32_000_000,
) -> ToxicityModel:
    """Train on the documents that have text and a ``toxic`` flag in ``labels``, joined on ``doc_id``.

    Training uses a sample of ``max_sample_bytes`` of text, at most half from each class, which limits the models to
    one n-gram per order and sampled word. Every order uses continuation counts (the number of distinct preceding
    words), so duplicates, near duplicates and boilerplate add no weight. If either class has no examples, every text
    gets the same score: 1 if all examples are toxic, otherwise 0. Null ids and flags are ignored, and an id with
    conflicting flags is treated as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(expr("max(boolean(toxic)) AS label"))
    sample = training_sample(
        docs,
        join_lookup(docs.select("doc_id", *text_key()), doc_labels, ["doc_id"]),
        max_sample_bytes,
    )
    higher_order_counts = count_ngrams(
        sample.fitting, ALPHANUMERIC_SPLITTER.stemmed, order + 1
    )
    with small_batches(docs.sparkSession):
        levels = [materialize(continuation_counts(higher_order_counts), "word-ngrams")]
    while len(levels) < order:
        levels.insert(0, continuation_counts(levels[0]))
    levels.insert(
        0,
        levels[0].withColumn(
            "gram", array(shiftrightunsigned(col("gram")[0], SUFFIX_BITS))
        ),
    )
    counts_with_level = (
        counts.withColumn("level", lit(level)) for level, counts in enumerate(levels)
    )
    pooled = _pool_counts(reduce(DataFrame.union, counts_with_level)).toArrow()
    max_evidence = min([_MAX_EVIDENCE, *sample.texts_by_label.values()])
    return _calibrate_model(
        ToxicityModel(*_build_class_models(pooled, order, max_evidence), order), sample
    )


def _pool_counts(counts: DataFrame) -> DataFrame:
    """Sum the total (``shared``) and ``toxic`` counts per ``gram``, merging singletons that have the same context."""
    sum_exprs = expr("sum(shared) AS shared"), expr("sum(toxic) AS toxic")
    by_class = counts.selectExpr(
        "level", "gram", "count AS shared", "if(label, count, 0) AS toxic"
    )
    pruned_ngram = expr(
        f"if(shared > 1, gram, array_append(slice(gram, 1, size(gram) - 1), {RARE}L)) AS gram"
    )
    return (
        by_class.groupBy("level", "gram")
        .agg(*sum_exprs)
        .groupBy("level", pruned_ngram)
        .agg(*sum_exprs)
    )


def _build_class_models(
    pooled: pa.Table, order: int, max_evidence: int
) -> tuple[_WordModel, _WordModel]:
    """Build the toxic and ordinary models, scaling each to the pooled total so that both are discounted equally."""
    levels = [
        select_ngrams_of_order(
            pooled.filter(pc.equal(pooled["level"], level)), max(level, 1)
        )
        for level in range(order + 1)
    ]
    stems = levels[0][1]
    base_rate = (stems["toxic"].to_numpy().sum() + 1) / (
        stems["shared"].to_numpy().sum() + 2
    )
    backoff_fractions = SortedHashIndex(
        np.empty(0, np.uint64), np.empty(0), default=base_rate
    )
    toxic_levels, ordinary_levels = [], []
    for ngrams, counts in levels:
        backoffs = ngrams[:, 1:] if ngrams.shape[1] > 1 else ngrams >> SUFFIX_BITS
        total = counts["shared"].to_numpy()
        prior = (
            backoff_fractions[hash_rows(backoffs)].astype(float).clip(1e-6, 1 - 1e-6)
        )
        toxic_fraction = _estimate_toxic_fraction(
            counts["toxic"].to_numpy(), total, prior, max_evidence
        )
        toxic_fraction[ngrams[:, -1] == RARE] = base_rate
        toxic_levels.append((ngrams, total * toxic_fraction / base_rate))
        ordinary_levels.append((ngrams, total * (1 - toxic_fraction) / (1 - base_rate)))
        backoff_fractions = SortedHashIndex(
            hash_rows(ngrams), toxic_fraction, default=base_rate
        )
    return _WordModel.of(toxic_levels), _WordModel.of(ordinary_levels)


def _estimate_toxic_fraction(
    toxic: np.ndarray, total: np.ndarray, prior: np.ndarray, max_evidence: int
) -> np.ndarray:
    """Estimate each toxic fraction by Bayesian model averaging: it either equals ``prior`` or is uniform on [0, 1]."""

    def log_factorial(values: np.ndarray) -> np.ndarray:
        integers = np.arange(max_evidence + 2)
        return np.interp(values, integers, np.cumsum(np.log(np.maximum(integers, 1))))

    scale = np.minimum(max_evidence / total, 1)
    positives = toxic * scale
    negatives = (total - toxic) * scale
    log_lik_specific = (
        log_factorial(positives)
        + log_factorial(negatives)
        - log_factorial(positives + negatives + 1)
    )
    log_lik_backoff = positives * np.log(prior) + negatives * np.log1p(-prior)
    p_specific = _logistic(
        np.log(_CLASS_SPECIFIC_PRIOR_ODDS) + log_lik_specific - log_lik_backoff
    )
    return p_specific * (toxic + prior) / (total + 1) + (1 - p_specific) * prior


def _calibrate_model(model: ToxicityModel, sample: TrainingSample) -> ToxicityModel:
    """Fit the logistic calibration on the held-out texts, reweighted to the true class proportions.

    A text with a log-likelihood ratio of zero, such as an empty one, never scores above the toxic base rate.
    """
    n_toxic, n_ordinary = (
        sample.texts_by_label.get(label, 0) for label in (True, False)
    )
    if not (n_toxic and n_ordinary):
        return replace(model, intercept=np.inf if n_toxic else -np.inf)
    with small_batches(sample.calibration.sparkSession):
        scored = sample.calibration.select(
            "label", model.log_ratio(col("text")).alias("ratio")
        ).toArrow()
    scored = scored.sort_by([("ratio", "ascending"), ("label", "ascending")])
    labels = scored["label"].to_numpy().astype(np.int64)
    class_priors = np.array([n_ordinary, n_toxic]) / (n_ordinary + n_toxic)
    weights = class_priors[labels] * len(labels) / np.bincount(labels)[labels]
    features = np.stack(
        [scored["ratio"].to_numpy() * _PRIOR_SLOPE, np.ones(len(labels))], axis=1
    )
    base_log_odds = np.log(n_toxic / n_ordinary)
    slope, intercept = _fit_logistic(
        features, labels, weights, np.array([1.0, base_log_odds])
    )
    return replace(
        model,
        slope=float(max(slope, 0) * _PRIOR_SLOPE),
        intercept=float(min(intercept, base_log_odds)),
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with damped Newton steps.

    A unit-variance normal prior regularizes the fit when examples are few or separable.
    """
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probabilities = _logistic(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - labels)) + coefficients - prior
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / (1 + 4 * np.abs(step).max())
    return coefficients


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
