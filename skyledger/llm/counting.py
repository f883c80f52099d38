"""Count hashed n-grams across the corpus and return the totals to each block of documents that contains them.

Hashes are range-partitioned, with one reducer (``owner``) per range. Each block sends its distinct hashes and their
counts to the reducers, which sum them and reply with the totals in request order, so replies need no keys. A frequent
n-gram costs its reducer one entry per requester (``asker``).

When there are too many blocks for one level, they are split into groups (``teams``) for tree aggregation. A group's
intermediate reducers sum their requests, query the next level as a block would, and distribute the replies. At any
scale, a reducer's fan-in is therefore about one group per role, it holds about as many n-grams as a block, and its
fan-out is about the group size.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.arrays import from_lists, to_lists
from skyledger.llm.frames import materialize_large_rows

_BLOCK_REQUEST_SCHEMA = (
    "owner long, asker long, role int, hashes array<long>, counts array<int>"
)
_RELAY_REQUEST_SCHEMA = (
    "owner long, asker long, role int, hashes array<long>, counts array<long>"
)
_REPLY_SCHEMA = "asker long, owner long, counts array<long>, kept_counts array<long>, n_types long, n_kept_types long"
_RANGE_BITS = 32


class SplitRole(IntEnum):
    """A document's data split.

    ``KEPT`` and ``DELETED`` are training data, with ``DELETED`` left out of the counts while the weights are fitted.
    ``HELD_OUT`` documents are only scored.
    """

    KEPT = 0
    DELETED = 1
    HELD_OUT = 2


@dataclass(frozen=True)
class AggregationLevel:
    """An aggregation tree level with ``teams`` groups, each with one reducer for each of ``ranges`` equal hash ranges.

    A group's id modulo the number of roles is its role, so all requesters of an intermediate reducer share one role.
    """

    teams: int
    ranges: int

    def requests(
        self, asker: int, group_id: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition the sorted, distinct ``hashes`` by range and return one request row per target reducer."""
        range_ids, sizes = np.unique(
            (hashes >> _RANGE_BITS) * self.ranges >> _RANGE_BITS, return_counts=True
        )
        columns = {
            "owner": group_id % self.teams << _RANGE_BITS | range_ids.view(np.int64),
            "asker": np.full(len(range_ids), asker),
            "role": np.full(len(range_ids), group_id % len(SplitRole), np.int32),
            "hashes": to_lists(hashes, sizes),
            "counts": to_lists(counts, sizes),
        }
        return pa.record_batch(columns)


def plan_aggregation_levels(
    n_blocks: int, owners: int, team_size: int
) -> list[AggregationLevel]:
    """Return the intermediate levels needed for ``n_blocks``, then a final level with at least ``owners`` reducers.

    Each level subdivides the previous level's ranges, so a reducer has at most one upstream reducer per group.
    """
    if team_size < 2:
        raise ValueError("A team needs at least two members.")
    levels, n_requesters, n_ranges = [], n_blocks, 1
    while n_requesters > team_size:
        n_requesters = math.ceil(n_requesters / team_size)
        n_ranges *= math.ceil(owners / n_requesters / n_ranges)
        levels.append(AggregationLevel(n_requesters * len(SplitRole), n_ranges))
    return [*levels, AggregationLevel(1, n_ranges * math.ceil(owners / n_ranges))]


def compute_corpus_counts(
    blocks: DataFrame,
    get_hashes: Callable[[pa.RecordBatch], np.ndarray],
    levels: Sequence[AggregationLevel],
) -> DataFrame:
    """Return corpus-wide n-gram counts for input rows with a ``block`` id and a ``role``.

    When sorted by ``owner``, a block's replies align with its sorted hashes. ``counts`` covers all training blocks.
    ``DELETED`` blocks also get ``kept_counts``, which covers only ``KEPT`` blocks. Summed over all replies, ``n_types``
    and ``n_kept_types`` give the numbers of distinct hashes in those two sets of blocks.
    """

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            hashes, counts = np.unique(get_hashes(block), return_counts=True)
            block_id = block["block"][0].as_py()
            group_id = (
                zlib.crc32(block_id.to_bytes(8)) * len(SplitRole)
                + block["role"][0].as_py()
            )
            yield levels[0].requests(
                block_id, group_id, hashes, counts.astype(np.int32)
            )

    return _resolve_requests(
        blocks.mapInArrow(build_requests, _BLOCK_REQUEST_SCHEMA), levels[1:]
    ).withColumnRenamed("asker", "block")


def _resolve_requests(
    requests: DataFrame, next_levels: Sequence[AggregationLevel]
) -> DataFrame:
    by_owner = requests.groupBy("owner")
    if next_levels:
        forwarded = by_owner.applyInArrow(
            lambda table: _forward_requests(table, next_levels[0]),
            _RELAY_REQUEST_SCHEMA,
        )
        replies_by_requester = _resolve_requests(forwarded, next_levels[1:]).groupBy(
            "asker"
        )
        replies = by_owner.cogroup(replies_by_requester).applyInArrow(
            _distribute_replies, _REPLY_SCHEMA
        )
    else:
        replies = by_owner.applyInArrow(_answer_requests, _REPLY_SCHEMA)
    return materialize_large_rows(replies, "ngram-counts")


def _answer_requests(requests: pa.Table) -> pa.Table:
    hashes, sizes = from_lists(requests["hashes"])
    counts = from_lists(requests["counts"])[0]
    roles = np.repeat(requests["role"].to_numpy(), sizes)
    inverse = pd.factorize(hashes)[0]
    train_counts = np.bincount(inverse, counts * (roles != SplitRole.HELD_OUT)).astype(
        np.int64
    )
    kept_counts = np.bincount(inverse, counts * (roles == SplitRole.KEPT)).astype(
        np.int64
    )
    return _replies(
        requests,
        inverse,
        train_counts,
        kept_counts,
        np.count_nonzero(train_counts),
        np.count_nonzero(kept_counts),
    )


def _forward_requests(requests: pa.Table, level: AggregationLevel) -> pa.Table:
    hashes, inverse = _distinct_hashes(requests)
    counts = np.bincount(inverse, from_lists(requests["counts"])[0]).astype(np.int64)
    reducer_id = requests["owner"][0].as_py()
    return pa.table(
        level.requests(reducer_id, reducer_id >> _RANGE_BITS, hashes, counts)
    )


def _distribute_replies(requests: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("owner")
    totals = (from_lists(answers[column])[0] for column in ("counts", "kept_counts"))
    type_counts = (
        answers[column].to_numpy().sum() for column in ("n_types", "n_kept_types")
    )
    return _replies(requests, _distinct_hashes(requests)[1], *totals, *type_counts)


def _distinct_hashes(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        from_lists(requests["hashes"])[0].view(np.uint64), return_inverse=True
    )


def _replies(
    requests: pa.Table,
    which: np.ndarray,
    trained: np.ndarray,
    kept: np.ndarray,
    n_types: int,
    n_kept_types: int,
) -> pa.Table:
    """Build the replies. ``which`` maps each requested hash to its index in the ``trained`` and ``kept`` totals."""
    sizes = from_lists(requests["hashes"])[1]
    is_deleted = requests["role"].to_numpy() == SplitRole.DELETED
    is_first = np.arange(len(requests)) == 0
    columns = {
        "asker": requests["asker"],
        "owner": requests["owner"],
        "counts": to_lists(trained[which], sizes),
        "kept_counts": to_lists(
            kept[which[np.repeat(is_deleted, sizes)]], sizes * is_deleted
        ),
        "n_types": is_first * n_types,
        "n_kept_types": is_first * n_kept_types,
    }
    return pa.table(columns)
