"""Score texts with an n-gram model trained on the corpus itself and smoothed by deleted interpolation.

The model has roughly as many n-grams as the corpus has words, so it stays distributed. Documents are grouped into
blocks, and each block receives corpus-wide counts for only the n-grams it contains.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when, xxhash64

from skyledger.llm.arrays import (
    deflate,
    dense_ranks,
    from_lists,
    inflate,
    lengths_to_offsets,
    sums,
    slice_text_batches,
    to_lists,
)
from skyledger.llm.counting import (
    AggregationLevel,
    SplitRole,
    compute_corpus_counts,
    plan_aggregation_levels,
)
from skyledger.llm.frames import (
    select_id_and_text,
    materialize_large_rows,
    releasing_shuffles,
)
from skyledger.llm.mixture import EVENT_SCHEMA, Estimates, count_events, learn_weights
from skyledger.llm.ngrams import WHITESPACE_SPLITTER, Sequences, hash_rows

_BLOCK_SCHEMA = (
    "block long, role int, n_docs long, n_tokens long,"
    " doc_ids array<long>, lengths array<long>, vocabulary binary, words binary"
)
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class _CorpusTotals:
    """Document, token and distinct-token totals for one count column of the replies."""

    column: str
    docs: int
    tokens: int
    types: int


def score_by_deleted_interpolation(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    deleted_one_in: int = 10,
    block_tokens: int = 1_000_000,
    team_size: int = 4096,
) -> DataFrame:
    """Score every text with a model trained on all rows except those where ``held_out`` is true.

    Tokens are whitespace-separated words, with A-Z lowercased, plus an end token. A token's probability interpolates
    a uniform distribution and the maximum-likelihood estimates of each order up to ``order``, with weights that depend
    on its context count. To fit the weights, one in ``deleted_one_in`` training texts, along with its duplicates, is
    excluded from the counts and predicted from the rest. Scoring then uses all training counts. Each task holds about
    ``block_tokens`` tokens. With more than ``team_size`` blocks, counts are pre-aggregated in groups of that size.
    Neither setting affects the result.

    Returns one row per input row, with ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams) and ``score`` (under the mixture).
    Null text is treated as empty, so it has one token. Ids are passed through and may be null or duplicated, and
    duplicate rows are each counted. A null ``held_out`` is treated as false. With no training text both scores are 0,
    and empty input produces no rows. Very long texts go into a larger block unsplit. Other columns are ignored.
    """
    is_deleted = xxhash64("text") % deleted_one_in == 0
    role = (
        when(held_out, SplitRole.HELD_OUT.value)
        .when(is_deleted, SplitRole.DELETED.value)
        .otherwise(SplitRole.KEPT.value)
    )
    texts = select_id_and_text(docs, role.alias("role"))
    blocks = materialize_large_rows(
        texts.mapInArrow(lambda batches: _blocks(batches, block_tokens), _BLOCK_SCHEMA),
        "word-blocks",
    )
    agg_exprs = map(
        expr, ("count(*) AS blocks", "sum(n_docs) AS docs", "sum(n_tokens) AS tokens")
    )
    role_stats = blocks.groupBy("role").agg(*agg_exprs).collect()
    n_partitions = max(
        1, math.ceil(sum(row.tokens for row in role_stats) / block_tokens)
    )
    levels = plan_aggregation_levels(
        sum(row.blocks for row in role_stats), n_partitions, team_size
    )

    with releasing_shuffles(docs.sparkSession):
        replies_by_length = [
            _ngram_counts(blocks, length, levels) for length in range(order, 0, -1)
        ]
        replies = reduce(DataFrame.union, replies_by_length)
        vocab_size, kept_vocab_size = (
            replies_by_length[-1].agg(F.sum("n_types"), F.sum("n_kept_types")).first()
        )

        def compute_totals(
            column: str, n_types: int | None, *roles: SplitRole
        ) -> _CorpusTotals:
            stats = [row for row in role_stats if row.role in roles]
            return _CorpusTotals(
                column,
                sum(row.docs for row in stats),
                sum(row.tokens for row in stats),
                n_types or 0,
            )

        kept_totals = compute_totals("kept_counts", kept_vocab_size, SplitRole.KEPT)
        train_totals = compute_totals(
            "counts", vocab_size, SplitRole.KEPT, SplitRole.DELETED
        )

        def count_block_events(block: pa.Table, block_replies: pa.Table) -> pa.Table:
            return pa.concat_tables(
                map(
                    count_events,
                    _compute_estimates(
                        block, block_replies, order, kept_totals
                    ).parts(),
                )
            )

        events = _cogroup_with_replies(
            blocks.where(col("role") == SplitRole.DELETED.value),
            replies.where("size(kept_counts) > 0").drop("counts"),
            count_block_events,
            EVENT_SCHEMA,
        )
        weights = learn_weights(events, order)

    def score(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        return _score_block(
            block,
            _compute_estimates(block, block_replies, order, train_totals),
            weights,
            train_totals,
        )

    return _cogroup_with_replies(
        blocks, replies.drop("kept_counts"), score, _SCORE_SCHEMA
    )


def _blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield one dictionary-encoded row per block: a vocabulary of word hashes, and the texts as indices into it."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, (role, chunks) in enumerate(
        _batch_by_role(batches, block_tokens), first_block_id
    ):
        lengths = np.concatenate([words.lengths for _, words in chunks])
        word_ids, vocabulary = pd.factorize(
            np.concatenate([words.symbols for _, words in chunks])
        )
        row = {
            "block": [block_id],
            "role": pa.array([role], pa.int32()),
            "n_docs": [len(lengths)],
            "n_tokens": [len(word_ids) + len(lengths)],
            "doc_ids": to_lists(
                pa.concat_arrays([ids for ids, _ in chunks]), [len(lengths)]
            ),
            "lengths": to_lists(lengths, [len(lengths)]),
            "vocabulary": [vocabulary.tobytes()],
            "words": [deflate(word_ids)],
        }
        yield pa.record_batch(row)


def _batch_by_role(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[int, list]]:
    buffers: dict[int, list[tuple[pa.Array, Sequences]]] = {}
    for batch in slice_text_batches(batches, block_tokens):
        for role in pc.unique(batch["role"]).to_pylist():
            rows = batch.filter(pc.equal(batch["role"], role))
            buffers.setdefault(role, []).append(
                (rows["doc_id"], WHITESPACE_SPLITTER.hashed(rows["text"]))
            )
            if (
                sum(len(words.symbols) + len(ids) for ids, words in buffers[role])
                >= block_tokens
            ):
                yield role, buffers.pop(role)
    yield from buffers.items()


def _ngram_hashes(block: pa.Table | pa.RecordBatch, length: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each token of a block."""
    symbols = np.frombuffer(block["vocabulary"][0].as_buffer(), np.uint64)[
        inflate(block["words"][0].as_buffer())
    ]
    stream, positions = Sequences(symbols, from_lists(block["lengths"])[0]).padded(
        length
    )
    positions -= length - 1
    return hash_rows(sliding_window_view(stream, length))[positions]


def _ngram_counts(
    blocks: DataFrame, length: int, levels: list[AggregationLevel]
) -> DataFrame:
    replies = compute_corpus_counts(
        blocks.drop("doc_ids"), partial(_ngram_hashes, length=length), levels
    )
    return replies.withColumn("length", lit(length))


def _cogroup_with_replies(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(func, schema)
    )


def _compute_estimates(
    block: pa.Table, replies: pa.Table, order: int, totals: _CorpusTotals
) -> Estimates:
    """Build per-token estimates by aligning the counts in ``replies`` with a block's tokens.

    A context's count is that of the (n-1)-gram ending at the previous token, or the document count at a text's start.
    """
    text_starts = lengths_to_offsets(from_lists(block["lengths"])[0] + 1)[:-1]
    counts = []
    for length in range(1, order + 1):
        # Arrow's memory pool retains freed memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()
        ngram_indices = dense_ranks(_ngram_hashes(block, length))
        counts.append(
            _extract_reply_counts(replies, length, totals.column)[ngram_indices]
        )
    context_counts = [np.broadcast_to(totals.tokens, counts[0].shape)]
    for lower_order_counts in counts[:-1]:
        context_counts.append(np.roll(lower_order_counts, 1))
        context_counts[-1][text_starts] = totals.docs
    return Estimates(counts, context_counts, even_chance=1 / (totals.types + 1))


def _extract_reply_counts(replies: pa.Table, length: int, column: str) -> np.ndarray:
    """Return the counts of a block's distinct n-grams of the given length, ordered by hash."""
    rows = np.flatnonzero(replies["length"].to_numpy() == length)
    sorted_rows = rows[np.argsort(replies["owner"].to_numpy()[rows])]
    count_lists = replies[column]
    return np.concatenate(
        [count_lists[row].values.to_numpy() for row in sorted_rows.tolist()]
    )


def _score_block(
    block: pa.Table,
    estimates: Estimates,
    weights: np.ndarray,
    train_totals: _CorpusTotals,
) -> pa.Table:
    n_tokens = from_lists(block["lengths"])[0] + 1
    word_counts = estimates.counts[0]
    scores = {
        "doc_id": pc.list_flatten(block["doc_ids"]),
        "held_out": np.full(
            len(n_tokens), block["role"][0].as_py() == SplitRole.HELD_OUT
        ),
        "n_tokens": n_tokens,
        "n_known": sums(np.sign(word_counts), n_tokens),
        "train_tokens": np.full(len(n_tokens), train_totals.tokens),
        "base_score": sums(
            np.log10(
                (word_counts + 1) / (train_totals.tokens + train_totals.types + 1)
            ),
            n_tokens,
        ),
        "score": sums(
            np.concatenate(
                [np.log10(chunk.mixed(weights)) for chunk in estimates.parts()]
            ),
            n_tokens,
        ),
    }
    return pa.table(scores)
