"""Mixture weights for deleted interpolation, fitted by expectation-maximisation (EM)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import from_lists, rows_to_lists
from skyledger.llm.ngrams import hash_rows

EVENT_SCHEMA = "bucket long, grades array<long>, count long"

_BUCKETS_PER_ORDER = 64
_LEVELS_PER_BIT = 4
_ZERO_PROBABILITY_LEVEL = 64 * _LEVELS_PER_BIT
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-6
_TOKENS_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class Estimates:
    """Corpus counts of each token's n-gram and its context, with one array per order, lowest order first."""

    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    even_chance: float

    def parts(self) -> Iterator["Estimates"]:
        """Yield the tokens in small chunks, since processing them takes many times the memory of their counts."""
        for start in range(0, len(self.counts[0]), _TOKENS_AT_ONCE):
            chunk = slice(start, start + _TOKENS_AT_ONCE)
            counts, contexts = (
                [column[chunk] for column in columns]
                for columns in (self.counts, self.contexts)
            )
            yield Estimates(counts, contexts, self.even_chance)

    def components(self) -> Iterator[np.ndarray]:
        """Yield token probabilities under the uniform distribution, then each order's maximum-likelihood estimate."""
        yield np.full(len(self.counts[0]), self.even_chance)
        for count, context in zip(self.counts, self.contexts):
            yield count / np.maximum(context, 1)

    def buckets(self) -> np.ndarray:
        """Bucket each token by the highest order with an observed context and that context's count on a log2 scale."""
        buckets = np.zeros(len(self.counts[0]), np.int64)
        for order, context in enumerate(self.contexts, 1):
            buckets = np.where(
                context > 0, order * _BUCKETS_PER_ORDER + np.frexp(context)[1], buckets
            )
        return buckets

    def mixed(self, weights: np.ndarray) -> np.ndarray:
        """Return each token's probability under the weighted mixture."""
        buckets = self.buckets()
        return sum(
            weight[buckets] * component
            for weight, component in zip(weights.T, self.components())
        )


def count_events(estimates: Estimates) -> pa.Table:
    """Count tokens by bucket and component probabilities, quantised to within 9% to bound event cardinality."""
    with np.errstate(divide="ignore"):
        levels = [
            np.rint(-np.log2(probs) * _LEVELS_PER_BIT)
            for probs in estimates.components()
        ]
    columns = [
        estimates.buckets(),
        *(np.minimum(level, _ZERO_PROBABILITY_LEVEL) for level in levels),
    ]
    events = np.stack(columns, axis=1, dtype=np.uint16, casting="unsafe")
    codes, unique_hashes = pd.factorize(hash_rows(events))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    uniques = events[unique_indices].astype(np.int64)
    return pa.table(
        {
            "bucket": uniques[:, 0],
            "grades": rows_to_lists(uniques[:, 1:]),
            "count": np.bincount(codes),
        }
    )


def learn_weights(events: DataFrame, order: int) -> np.ndarray:
    """Fit the bucket-by-component weight matrix that maximises the likelihood of the held-out ``events``.

    Components with an unseen context get zero weight, so every mixture sums to one. The others get a pseudocount
    of one, which keeps their weights positive and gives uniform weights to buckets with no events.
    """
    highest_order = (
        np.arange((order + 1) * _BUCKETS_PER_ORDER)[:, None] // _BUCKETS_PER_ORDER
    )
    active_mask = np.arange(order + 1) <= highest_order

    def fit_bucket(bucket_events: pa.Table) -> pa.Table:
        bucket = bucket_events["bucket"][0].as_py()
        levels = from_lists(bucket_events["grades"])[0].reshape(len(bucket_events), -1)
        probs = np.where(
            levels == _ZERO_PROBABILITY_LEVEL, 0.0, np.exp2(-levels / _LEVELS_PER_BIT)
        )
        fitted = fit_mixture_weights(
            probs, bucket_events["count"].to_numpy(), active_mask[bucket]
        )
        return pa.table({"bucket": [bucket], "weights": [fitted]})

    event_counts = events.groupBy("bucket", "grades").agg(F.sum("count").alias("count"))
    weights = active_mask / active_mask.sum(axis=1, keepdims=True)
    for bucket, fitted in (
        event_counts.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    ):
        weights[bucket] = fitted
    return weights


def fit_mixture_weights(
    probs: np.ndarray, counts: np.ndarray, pseudocounts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights to an event-by-component probability matrix using EM."""
    weights = pseudocounts / pseudocounts.sum()
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * ((counts / (probs @ weights)) @ probs) + pseudocounts
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
