"""Best-fit packing of documents into training sequences, with a lower bound on each partition's sequence count."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.arrays import (
    lengths_to_offsets,
    ranges,
    slice_text_batches,
    to_binaries,
)
from skyledger.llm.bin_packing import best_fit_decreasing, lower_bound, repack
from skyledger.llm.frames import materialize_large_rows, small_batches
from skyledger.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    Encoder,
    Vocabulary,
    sanitize_texts,
)
from skyledger.workspace import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "key long, length long, sequence_id long, offset long, partition long, sequences long, lower_bound long"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition", "sequences", "lower_bound")
_PARTITIONS_PER_GROUP = 4
_SEQUENCES_PER_PARTITION_BITS = 32


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each full text, append the end token id, and split only the documents that exceed ``capacity`` tokens.

    Every piece except a document's first is full. Each output row has ``doc_id``, ``piece`` (zero-based), ``start``
    within the document, ``length`` and ``ids`` (little-endian uint32). Null text is treated as empty and yields only
    the end token id. Document ids are passed through, so they may be null or duplicated. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in slice_text_batches(batches, ENCODE_BATCH_BYTES):
            ids, n_ids = encoder.encode(batch["text"])
            n_pieces = -(-n_ids // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = ranges(np.zeros_like(n_pieces), n_pieces)
            stop = n_ids[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            start = np.maximum(stop - capacity, 0)
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": to_binaries(ids, stop - start),
            }
            yield pa.record_batch(columns)

    return sanitize_texts(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 50_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Pack rows by ``length`` into sequences of size ``capacity``, heuristically minimising the sequence count.

    Pieces are hash-partitioned into partitions of about ``partition_size`` rows and packed by best-fit decreasing. A
    partition that meets its lower bound is optimal and left as is. The rest are repacked in groups of up to four,
    and the resulting sequences are redistributed within each group. Each round uses different groups and never makes
    a packing worse. Repacking stops early once a round brings no improvement.

    Every row, including duplicates, gains a ``sequence_id`` and an ``offset`` in that sequence, with no gaps between
    pieces. As an optimality certificate, it also gains its ``partition``, that partition's number of ``sequences``
    and their ``lower_bound``. Existing columns with these names are replaced. Pieces of equal length are packed in
    input order, and empty input returns no rows. A length that is null or outside 1 to ``capacity`` raises an error;
    ``tokenize_into_pieces`` never produces one.
    """
    is_valid = col("length").between(1, capacity)
    length = when(is_valid, col("length").cast("long")).otherwise(
        raise_error(f"A length must be 1 to {capacity}.")
    )
    columns = (
        monotonically_increasing_id().alias("key"),
        length.alias("length"),
        struct("*").alias("piece"),
    )
    with small_batches(pieces.sparkSession):
        keyed_pieces = materialize_large_rows(
            pieces.drop(*_PLACEMENT_COLUMNS).select(*columns), "pieces"
        )
    n_partitions = max(1, math.ceil(keyed_pieces.count() / partition_size))

    def pack_partition(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        return _redistribute_bins_with_bounds(
            rows, best_fit_decreasing(rows["length"].to_numpy(), capacity), capacity
        )

    def repack_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        current_bins = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)[1]
        return _redistribute_bins_with_bounds(
            rows, repack(rows["length"].to_numpy(), current_bins, capacity), capacity
        )

    partitioned = keyed_pieces.select(
        "key", "length", pmod(xxhash64("key"), lit(n_partitions)).alias("partition")
    )
    placements = materialize(
        partitioned.groupBy("partition").applyInArrow(
            pack_partition, _PLACEMENT_SCHEMA
        ),
        "packing",
    )
    best_count = math.inf
    has_gap = col("sequences") > col("lower_bound")
    for stride in (
        _PARTITIONS_PER_GROUP**i
        for i in range(max_repack_rounds)
        if _PARTITIONS_PER_GROUP**i < n_partitions
    ):
        n_sequences, n_with_gaps = (
            summarize_partition_bounds(placements)
            .agg(F.sum("sequences"), count_if(has_gap))
            .first()
        )
        if n_with_gaps < 2 or n_sequences == best_count:
            break
        group_id = expr(
            f"partition - partition div {stride} % {_PARTITIONS_PER_GROUP} * {stride}"
        )
        repacked = (
            placements.filter(has_gap)
            .withColumn("team", group_id)
            .groupBy("team")
            .applyInArrow(repack_group, _PLACEMENT_SCHEMA)
        )
        placements = materialize(placements.filter(~has_gap).union(repacked), "packing")
        best_count = n_sequences
    return (
        keyed_pieces.select("key", "piece")
        .join(placements.hint("merge"), "key")
        .select("piece.*", *_PLACEMENT_COLUMNS)
    )


def summarize_partition_bounds(placements: DataFrame) -> DataFrame:
    """Return each ``partition`` with its number of ``sequences`` and the ``lower_bound`` for packing its pieces."""
    return placements.select("partition", "sequences", "lower_bound").distinct()


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        placements.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _redistribute_bins_with_bounds(
    rows: pa.Table, bin_ids: np.ndarray, capacity: int
) -> pa.Table:
    """Assign bins round-robin to the rows' source partitions and recompute each partition's lower bound."""
    sizes = rows["length"].to_numpy()
    partitions = np.unique(rows["partition"].to_numpy())
    sequence_idx, partition_idx = np.divmod(bin_ids, len(partitions))
    n_sequences = np.bincount(np.arange(bin_ids.max() + 1) % len(partitions))
    bounds = np.array(
        [
            lower_bound(sizes[partition_idx == i], capacity)
            for i in range(len(n_sequences))
        ]
    )

    sort_order = np.lexsort((-sizes, bin_ids))
    offsets = np.empty_like(sizes)
    offsets[sort_order] = lengths_to_offsets(sizes[sort_order])[:-1]
    offsets -= lengths_to_offsets(np.bincount(bin_ids, sizes))[bin_ids]
    placements = {
        "key": rows["key"],
        "length": sizes,
        "sequence_id": partitions[partition_idx] << _SEQUENCES_PER_PARTITION_BITS
        | sequence_idx,
        "offset": offsets,
        "partition": partitions[partition_idx],
        "sequences": n_sequences[partition_idx],
        "lower_bound": bounds[partition_idx],
    }
    return pa.table(placements)
