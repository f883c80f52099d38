"""Detect benchmark contamination in training documents using winnowing fingerprints.

Winnowing selects the k-gram with the minimum hash from each window of ``w`` consecutive word k-grams. Two texts that
share ``w + k - 1`` consecutive words share a window and select the same k-gram, so a join on these fingerprints finds
every shared passage of that length. Each candidate match is then extended with the surrounding words and verified
against the same extension of the benchmark items.

Items often share a prompt, and documents a phrase. To avoid join fan-out, matches are never joined to individual
items: the benchmark is deduplicated by fingerprint and passage, and item ids are aggregated once for all documents
that match the same item sets.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyledger.llm.arrays import (
    lengths_to_offsets,
    ranges,
    rows_to_lists,
    slice_text_batches,
)
from skyledger.llm.expressions import let, prefix_scan, total
from skyledger.llm.frames import select_id_and_text, small_batches, text_hash
from skyledger.llm.ngrams import ALPHANUMERIC_SPLITTER, END, START, Sequences, hash_rows
from skyledger.operators.joins import join_lookup
from skyledger.workspace import materialize

_FINGERPRINT_SCHEMA = (
    "fingerprint long, position long, k long, before array<long>, after array<long>"
)
_BITMAP_FILTER_BITS = 27


@dataclass(frozen=True)
class _Winnower:
    """Fingerprint generator. ``passage_by_k`` maps each k-gram size to the minimum passage length it must detect."""

    passage_by_k: Mapping[int, int]
    window: int

    def fingerprints(
        self, words: Sequences, pad_symbol: np.uint64, bitmap: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield the text indices and columns of the selected k-grams. Texts are padded with ``pad_symbol``."""
        text_starts = lengths_to_offsets(words.lengths + self.window) + self.window
        stream = np.full(text_starts[-1], pad_symbol)
        stream[ranges(text_starts[:-1], words.lengths)] = words.symbols
        for k, min_length in self.passage_by_k.items():
            hashes = hash_rows(sliding_window_view(stream, k)).view(np.int64)
            positions = winnow(
                hashes,
                min_length - k + 1,
                ranges(text_starts[:-1], np.maximum(words.lengths - min_length + 1, 0)),
            )
            if bitmap is not None:
                slots = hashes[positions] % (1 << _BITMAP_FILTER_BITS)
                positions = positions[bitmap[slots >> 6] >> (slots & 63) & 1 == 1]
            text_indices = np.searchsorted(text_starts, positions, "right") - 1
            context_offsets = np.arange(self.window - k)
            columns = {
                "fingerprint": hashes[positions],
                "position": positions - text_starts[text_indices],
                "k": np.full(len(positions), k),
                "before": rows_to_lists(
                    stream[positions[:, None] - 1 - context_offsets]
                ),
                "after": rows_to_lists(
                    stream[positions[:, None] + k + context_offsets]
                ),
            }
            yield text_indices, columns


def winnow(hashes: np.ndarray, width: int, window_starts: np.ndarray) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the leftmost on a tie.

    Each window holds ``width`` hashes. ``window_starts`` must be in ascending order.
    """
    min_positions = (
        window_starts + sliding_window_view(hashes, width).argmin(axis=1)[window_starts]
    )
    return min_positions[np.diff(min_positions, prepend=-1) != 0]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    k: int = 8,
    contaminated_percent: int = 5,
) -> DataFrame:
    """Find the spans in each document that match ``window`` consecutive words of a benchmark item.

    Shorter items must match in full. Words are runs of ASCII letters, digits and characters of any other script, with
    A-Z lowercased. ``benchmark`` must have ``item_id`` and ``text`` columns. ``k`` trades the number of fingerprints
    against false-positive candidates and does not affect the result.

    Returns one row per input row, with ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (matched word count),
    ``spans`` (zero-based ``start, end`` word offsets, end exclusive), ``item_ids`` (distinct, as sorted strings) and
    ``contaminated`` (at least one word and at least ``contaminated_percent`` percent of all words matched).

    Null text is treated as empty in both inputs. Document ids may be null or duplicated. Items with a null id are
    matched but not listed, and duplicate items count once. Texts are never truncated. An empty benchmark produces no
    matches, and empty ``docs`` produces no rows. Other columns are ignored.
    """
    items = benchmark.selectExpr("string(item_id) AS item_id", "string(text) AS text")
    with small_batches(docs.sparkSession):
        winnower = _Winnower(_min_passage_lengths(items, window, k), window)
        passages = materialize(
            _build_benchmark_passages(items, winnower), "benchmark-passages"
        )
        scanned = materialize(
            _scan_documents(docs, winnower, passages), "document-fingerprints"
        )

    by_document = (
        scanned.where("fingerprint IS NULL")
        .select("doc_id", "text_hash", "n_words")
        .unionByName(
            _match_passages(scanned.where("fingerprint IS NOT NULL"), passages),
            allowMissingColumns=True,
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_words").alias("n_words"),
            count("n_words").alias("n_rows"),
            sort_array(collect_set("item_set")).alias("item_sets"),
            let(sort_array(collect_set("span")), _merge_spans).alias("spans"),
        )
    )
    doc_matches = _with_item_ids(
        materialize(by_document, "contaminated-spans"), passages
    )
    n_hit = col("n_hit")
    return (
        doc_matches.withColumn(
            "n_hit",
            total(transform("spans", lambda span: span["end"] - span["start"]), "long"),
        )
        .withColumn(
            "contaminated",
            (n_hit > 0) & (n_hit * 100 >= col("n_words") * contaminated_percent),
        )
        .withColumn("row", explode(sequence(lit(1), "n_rows")))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            "n_hit",
            "spans",
            "item_ids",
            "contaminated",
        )
    )


def _min_passage_lengths(items: DataFrame, window: int, k: int) -> dict[int, int]:
    """Map each k-gram size to the minimum passage length it must detect.

    Items shorter than ``k`` words need k-grams of their own length. Other short items need a smaller winnowing window.
    """

    @arrow_udf("long")
    def get_passage_lengths(texts: pa.Array) -> pa.Array:
        return pa.array(
            [min(len(words), window) for words in ALPHANUMERIC_SPLITTER.split(texts)],
            pa.int64(),
        )

    lengths = sorted(
        (
            row[0]
            for row in items.select(get_passage_lengths("text")).distinct().collect()
        ),
        reverse=True,
    )
    return {min(length, k): length for length in lengths if length}


def _build_benchmark_passages(items: DataFrame, winnower: _Winnower) -> DataFrame:
    """Return one row per distinct fingerprint extension, with its ``item_ids`` and their hash, ``item_set``."""
    max_k = max(winnower.passage_by_k, default=0)

    def fingerprint_items(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = ALPHANUMERIC_SPLITTER.hashed(batch["text"])
            for item_indices, columns in winnower.fingerprints(words, END):
                lengths = np.minimum(words.lengths[item_indices], winnower.window)
                rows = pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_indices),
                        "needed": lengths,
                        **columns,
                    }
                )
                yield rows.filter(columns["k"] == np.minimum(lengths, max_k))

    return (
        _extend_fingerprints(
            items.mapInArrow(
                fingerprint_items, f"item_id string, needed long, {_FINGERPRINT_SCHEMA}"
            )
        )
        .where(~array_contains("added", int(END)))
        .groupBy("fingerprint", "k", "needed", "extension")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("item_set", xxhash64("item_ids"))
    )


def _scan_documents(
    docs: DataFrame, winnower: _Winnower, passages: DataFrame
) -> DataFrame:
    """Return one row with ``n_words`` per document, plus one row per fingerprint that may be in the benchmark.

    A fixed-size 16 MB bitmap of the benchmark's fingerprints filters out nearly all non-matches before the join.
    """
    slots = passages.selectExpr(
        f"int(pmod(fingerprint, {1 << _BITMAP_FILTER_BITS})) AS slot"
    )
    bitmap_df = slots.groupBy(expr("slot div 64 AS cell")).agg(
        expr("bit_or(shiftleft(1L, slot % 64)) AS bits")
    )
    cells, bits = (column.to_numpy() for column in bitmap_df.toArrow())
    fingerprint_type = to_arrow_type(StructType.fromDDL(_FINGERPRINT_SCHEMA))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.zeros(1 << _BITMAP_FILTER_BITS - 6, np.int64)
        bitmap[cells] = bits
        for batch in slice_text_batches(batches):
            words = ALPHANUMERIC_SPLITTER.hashed(batch["text"])
            keys = pa.table(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_words": words.lengths,
                }
            )
            yield from keys.append_column(
                "kept", pa.nulls(len(keys), fingerprint_type)
            ).to_batches()
            for doc_indices, columns in winnower.fingerprints(words, START, bitmap):
                fingerprints = pa.record_batch(columns).to_struct_array()
                yield from keys.take(doc_indices).append_column(
                    "kept", fingerprints
                ).to_batches()

    texts = select_id_and_text(docs, text_hash())
    scanned = texts.mapInArrow(
        scan_batches,
        f"doc_id long, text_hash long, n_words long, kept struct<{_FINGERPRINT_SCHEMA}>",
    )
    return scanned.select("doc_id", "text_hash", "n_words", "kept.*")


def _extend_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Extend each k-gram to ``needed`` words at every offset. The first ``lead`` of the ``added`` words precede it."""
    return (
        fingerprints.selectExpr("*", "explode(sequence(0, int(needed - k))) AS lead")
        .selectExpr(
            "*",
            "concat(slice(before, 1, lead), slice(after, 1, int(needed - k) - lead)) AS added",
        )
        .selectExpr("*", "xxhash64(lead, added) AS extension")
    )


def _match_passages(fingerprints: DataFrame, passages: DataFrame) -> DataFrame:
    """Join document and benchmark fingerprints, extend the candidates, and return each verified ``span``."""
    lookup = passages.groupBy("fingerprint", "k").agg(
        collect_set("needed").alias("needed")
    )
    candidates = join_lookup(fingerprints, lookup, ["fingerprint", "k"]).withColumn(
        "needed", explode("needed")
    )
    join_keys = ["fingerprint", "extension"]
    matches = join_lookup(
        _extend_fingerprints(candidates),
        passages.select(*join_keys, "item_set"),
        join_keys,
    )
    span_expr = "(position - lead AS start, position - lead + needed AS end) AS span"
    return matches.selectExpr("doc_id", "text_hash", "item_set", span_expr)


def _with_item_ids(doc_matches: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``item_ids``, the union of the ids in each row's ``item_sets``. Unmatched rows bypass the join."""
    keyed = doc_matches.withColumn("combination", xxhash64("item_sets"))
    is_unmatched = size("item_sets") == 0
    matched = keyed.where(~is_unmatched)
    item_sets = matched.select(
        "combination", explode("item_sets").alias("item_set")
    ).distinct()
    ids_by_combination = (
        join_lookup(
            item_sets, passages.select("item_set", "item_ids").distinct(), ["item_set"]
        )
        .select("combination", explode_outer("item_ids").alias("item_id"))
        .groupBy("combination")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    unmatched = keyed.where(is_unmatched).withColumn(
        "item_ids", array().cast("array<string>")
    )
    return unmatched.unionByName(
        join_lookup(matched, ids_by_combination, ["combination"])
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in a sorted array of ``start, end`` structs."""

    def merge(max_ends: Column) -> Column:
        starts = F.filter(
            spans["start"],
            lambda start, i: coalesce(start > get(max_ends, i - 1), lit(True)),
        )
        ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(spans, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(prefix_scan(spans["end"], greatest), merge)
