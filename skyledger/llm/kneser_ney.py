"""Interpolated Kneser-Ney n-gram models, counted with Spark, stored as sorted hash arrays and applied on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from skyledger.llm.arrays import from_lists, rows_to_lists, slice_text_batches
from skyledger.llm.ngrams import RARE, Sequences, SortedHashIndex, hash_rows

DISCOUNT = 0.75


def count_ngrams(
    labelled_df: DataFrame, tokenize: Callable[[pa.Array], Sequences], order: int
) -> DataFrame:
    """Count the n-grams of the given order in ``label, text`` rows, returning ``label, gram, count``."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for label in pc.unique(batch["label"]):
                for chunk in tokenize(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ).stretches(order):
                    counts = np.bincount(chunk.which, minlength=len(chunk.grams))
                    columns = [
                        pa.repeat(label, len(counts)),
                        rows_to_lists(chunk.grams),
                        counts,
                    ]
                    yield pa.record_batch(
                        columns, names=["label", "gram", "count"]
                    ).filter(counts > 0)

    schema = f"label {labelled_df.schema['label'].dataType.simpleString()}, gram array<long>, count long"
    return (
        labelled_df.mapInArrow(count_batches, schema)
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
    )


def continuation_counts(counts: DataFrame) -> DataFrame:
    """Return ``label, gram, count`` for the next lower order, counting each n-gram's distinct preceding symbols."""
    return counts.groupBy(
        "label", F.slice("gram", 2, size("gram") - 1).alias("gram")
    ).count()


def select_ngrams_of_order(counts: pa.Table, order: int) -> tuple[np.ndarray, pa.Table]:
    """Return the collected n-grams of the given order as a symbol matrix, along with their rows."""
    rows = counts.filter(pc.equal(pc.list_value_length(counts["gram"]), order))
    return from_lists(rows["gram"])[0].view(np.uint64).reshape(-1, order), rows


def lookup_keys(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash each n-gram's suffixes and their contexts, shortest first. The keys can be reused across models."""
    suffix_starts = reversed(range(ngrams.shape[1]))
    return [
        (hash_rows(ngrams[:, start:]), hash_rows(ngrams[:, start:-1]))
        for start in suffix_starts
    ]


class KneserNey:
    """An interpolated Kneser-Ney model, built from ``(ngrams, counts)`` for each order, lowest first.

    Each count is reduced by ``DISCOUNT``, and the discounted mass goes to the next lower order. The lowest order backs
    off to a uniform distribution over ``alphabet_size`` symbols. An n-gram ending in ``RARE`` represents pruned
    n-grams, and its entire count goes to the backoff weight.
    """

    def __init__(
        self, levels: Sequence[tuple[np.ndarray, np.ndarray]], alphabet_size: int
    ):
        self._alphabet_size = alphabet_size
        self._levels = []
        for ngrams, counts in levels:
            discounted_counts = np.where(
                ngrams[:, -1] == RARE, 0.0, np.maximum(counts - DISCOUNT, 0.0)
            )
            contexts, context_indices = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            probs = (
                discounted_counts
                / np.bincount(context_indices, counts)[context_indices]
            )
            backoff_weights = 1.0 - np.bincount(context_indices, probs)
            self._levels.append(
                (
                    SortedHashIndex(
                        hash_rows(ngrams[probs > 0]), probs[probs > 0], default=0.0
                    ),
                    SortedHashIndex(
                        contexts[backoff_weights < 1],
                        backoff_weights[backoff_weights < 1],
                        default=1.0,
                    ),
                )
            )

    def probabilities(
        self,
        keys: list[tuple[np.ndarray, np.ndarray]],
        alphabet_prior: np.ndarray | float = 1,
    ) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol, given its ``lookup_keys``.

        With multiple alphabets, ``alphabet_prior`` is the probability of the alphabet each symbol belongs to.
        """
        probability = alphabet_prior / np.float64(self._alphabet_size)
        for (probs, backoff_weights), (ngrams, contexts) in zip(
            self._levels, keys, strict=True
        ):
            probability = probs[ngrams] + backoff_weights[contexts] * probability
        return probability
