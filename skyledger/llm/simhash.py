"""Near-duplicate detection with SimHash fingerprints, bucketed by the anchors (codewords) of a covering code.

The anchors are the 67 million codewords of the Hamming code of length 31. The code is perfect with covering radius 1:
every word is within one bit of exactly one anchor, its nearest anchor. A word replicated to every anchor within the
covering radius plus a threshold therefore reaches the nearest anchor of every word within that threshold.

Fingerprints at most three bits apart differ by at most one bit in one of their halves, so each half is covered
separately with a threshold of one. This takes 32 copies of each fingerprint. A Hamming code over the full length,
with the full threshold, would take ten thousand.
"""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.arrays import from_lists, lengths_to_offsets, ranges, spans
from skyledger.llm.frames import (
    select_id_and_text,
    join_by_salt,
    compute_salt,
    small_batches,
    text_hash,
    with_group_minimum,
)
from skyledger.llm.ngrams import WHITESPACE_SPLITTER
from skyledger.operators.components import find_component_roots, with_component
from skyledger.operators.joins import join_lookup
from skyledger.workspace import materialize

MAX_DISTANCE = 3
HASH_SEED = 42

_HALF_BITS = 32
_COMPARISONS_PER_BATCH = 1 << 20
_SHINGLES_PER_BATCH = (1 << 16) - 1


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a long. A bit is set if it is set in the XXH64 of more than half the shingles.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` words joined by spaces,
    and every occurrence counts. A shorter text forms a single shingle. Null text or text without words hashes to 0.
    """

    def compute_fingerprint(words: list[bytes]) -> int:
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_fingerprint, WHITESPACE_SPLITTER.split(texts)), pa.int64()
        )

    return simhash_udf(text.cast("string"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is the
    smallest id in the connected component. Texts without words share fingerprint 0 and are linked like any others.
    Ids may be duplicated or null, and ``component_id`` is null only if every id in the component is null. Texts are
    never truncated, tied fingerprint bits are 0, empty input gives empty output, and other columns are ignored.

    ``is_first`` marks the component's representative row, along with any rows that have the same id and text. The
    representative has the smallest id (nulls last), with ties broken by the smallest text hash.
    """
    row_salt = compute_salt(monotonically_increasing_id()).alias("salt")
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    with small_batches(docs.sparkSession):
        fingerprints = materialize(
            select_id_and_text(docs).select(
                "doc_id", text_hash(), fingerprint, row_salt
            ),
            "fingerprints",
        )
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    summary = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("rank"), collect_set("salt").alias("salts")
    )
    distinct = materialize(summary, "distinct-fingerprints")

    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, block_size
    )
    components = materialize(
        with_component(distinct.withColumn("node", col("fingerprint")), edges),
        "components",
    )
    with_representative = with_group_minimum(
        components, "component", "rank", "first", spread_by="fingerprint"
    )
    labelled = join_by_salt(
        fingerprints,
        with_representative.select("fingerprint", "salts", "first"),
        "fingerprint",
    )
    component_id = col("first.doc_id").alias("component_id")
    is_first = (sort_key == col("first")).alias("is_first")
    return labelled.select("doc_id", "text_hash", "fingerprint", component_id, is_first)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, block_size: int = 1024
) -> DataFrame:
    """Return edges ``a, b`` with the same connectivity as all distinct fingerprint pairs within ``max_distance`` bits.

    In each anchor's bucket, the fingerprints nearest to that anchor (the build side, ``hosts``) are compared with all
    fingerprints in the bucket (the probe side, ``guests``). Skewed buckets are split into tiles of about
    ``block_size`` by ``block_size``, and a tile emits no more edges than it has fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The anchors cover distances from 0 to {MAX_DISTANCE} bits.")
    exploded = explode_anchors(fingerprints)
    block_counts = exploded.groupBy("anchor").agg(
        ceil(count_if("at_home") / block_size).alias("home_blocks"),
        ceil(count("*") / block_size).alias("guest_blocks"),
    )
    with_block_counts = join_lookup(
        exploded, block_counts.filter("guest_blocks > 1"), ["anchor"], "left"
    )
    tiled = (
        with_block_counts.fillna(1, ["home_blocks", "guest_blocks"])
        .filter("home_blocks > 0")
        .select("*", inline(_assign_tiles()))
    )
    tiles = (
        tiled.select("anchor", "row", "column", "as_host", "fingerprint")
        .repartition("anchor", "row", "column")
        .groupBy("anchor", "row", "column")
        .agg(
            expr("collect_list(if(as_host, fingerprint, NULL)) AS hosts"),
            expr("collect_list(if(as_host, NULL, fingerprint)) AS guests"),
        )
        .filter(
            "size(hosts) > 0 AND size(guests) > 0 AND (size(guests) > 1 OR hosts != guests)"
        )
    )
    return tiles.select("hosts", "guests").mapInArrow(
        lambda batches: _compare_tiles(batches, max_distance), "a long, b long"
    )


def explode_anchors(fingerprints: DataFrame) -> DataFrame:
    """Return ``fingerprint, anchor, at_home`` for every anchor within two bits of either half of a fingerprint.

    Bits 1 to 31 of a half form a codeword if the XOR of the set bit positions, the syndrome, is zero. A nonzero
    syndrome is cleared by flipping any two bits whose positions XOR to it. Bit 0 is not part of the code, so the pair
    that includes it gives the nearest anchor (``at_home``), and bit 0 of the anchor is free to identify the half.
    """
    parity_masks = [
        sum(1 << bit for bit in range(_HALF_BITS) if bit >> digit & 1)
        for digit in range(5)
    ]
    syndrome = " + ".join(
        f"bit_count(word & {mask}L) % 2 * {1 << digit}"
        for digit, mask in enumerate(parity_masks)
    )
    return (
        fingerprints.selectExpr("fingerprint", "explode(array(0, 1)) AS half")
        .selectExpr(
            "*",
            f"shiftright(fingerprint, half * {_HALF_BITS}) & {(1 << _HALF_BITS) - 1}L AS word",
        )
        .selectExpr("*", f"{syndrome} AS syndrome")
        .selectExpr("*", f"explode(sequence(0, {_HALF_BITS - 1})) AS bit")
        .filter("bit = 0 OR bit < (bit ^ syndrome)")
        .selectExpr(
            "fingerprint",
            "((word ^ shiftleft(1L, bit) ^ shiftleft(1L, bit ^ syndrome)) & -2L) + half AS anchor",
            "bit = 0 AS at_home",
        )
    )


def _assign_tiles() -> Column:
    """Assign a fingerprint to one tile column as a probe and, at its nearest anchor, to one tile row as build input."""

    def make_tile(row: Column, column: Column, is_build_side: bool) -> Column:
        return struct(
            row.alias("row"),
            column.alias("column"),
            lit(is_build_side).alias("as_host"),
        )

    def all_block_ids(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def hash_to_block(count_col: str) -> Column:
        return pmod(xxhash64("fingerprint"), count_col)

    probe_tiles = transform(
        all_block_ids("home_blocks"),
        lambda row: make_tile(row, hash_to_block("guest_blocks"), False),
    )
    build_tiles = transform(
        all_block_ids("guest_blocks"),
        lambda column: make_tile(hash_to_block("home_blocks"), column, True),
    )
    return when(col("at_home"), concat(probe_tiles, build_tiles)).otherwise(probe_tiles)


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        (build_side, build_sizes), (probe_side, probe_sizes) = from_lists(
            tiles["hosts"]
        ), from_lists(tiles["guests"])
        nodes, node_indices = np.unique(
            np.concatenate([build_side, probe_side]), return_inverse=True
        )
        probe_offsets = np.repeat(lengths_to_offsets(probe_sizes)[:-1], build_sizes)
        probe_counts = np.repeat(probe_sizes, build_sizes)
        roots = np.arange(len(nodes))
        for start, stop in spans(probe_counts, _COMPARISONS_PER_BATCH):
            build_idx = np.repeat(np.arange(start, stop), probe_counts[start:stop])
            probe_idx = ranges(probe_offsets[start:stop], probe_counts[start:stop])
            is_match = (
                np.bitwise_count(
                    (build_side[build_idx] ^ probe_side[probe_idx]).view(np.uint64)
                )
                <= max_distance
            )
            endpoints = (
                roots[node_indices[build_idx[is_match]]],
                roots[node_indices[len(build_side) + probe_idx[is_match]]],
            )
            roots = find_component_roots(len(nodes), *endpoints)[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})
