"""Store a corpus as a single stream of token ids in ``doc_id`` order, split into grammar-compressed shards.

The store is a directory with two Parquet tables. ``shards`` has one row per shard of whole documents, holding their
ids and lengths and the shard's Re-Pair grammar as compressed arrays of 32-bit integers. ``index`` records each
shard's offset in the stream.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from skyledger.llm.arrays import (
    deflate,
    inflate,
    lengths_to_offsets,
    slice_text_batches,
    to_binaries,
    to_lists,
)
from skyledger.llm.frames import save_large_rows
from skyledger.llm.grammar import Grammar, compress
from skyledger.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    ID_TYPE,
    Encoder,
    Vocabulary,
    sanitize_texts,
)
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranks import with_running_sums

_GRAMMAR_ARRAYS = ("left", "right", "rule_lengths", "sequence")
_SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,"
    " first_rule long, left binary, right binary, rule_lengths binary, sequence binary"
)
_INDEX_SCHEMA = "shard long, start long, stop long"
_SHARDS_PER_TASK_BITS = 32
_TASKS_PER_INDEX_PART_BITS = 10


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``. The read methods return ``ids`` as little-endian unsigned 32-bit integers."""

    path: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        shard_bytes: int = ENCODE_BATCH_BYTES,
    ) -> None:
        """Tokenize each text without truncation, append the end id, and write the store, which must not exist yet.

        A shard holds up to about ``shard_bytes`` of text, or more if a single text is longer. Null text is treated as
        empty and encodes to just the end id. Null ids sort first. Rows with duplicate ids are all stored, ordered by
        text hash. Empty input creates an empty store, and other columns are ignored.
        """

        def encode_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(vocabulary)
            first_shard_id = TaskContext.get().partitionId() << _SHARDS_PER_TASK_BITS
            for shard_id, batch in enumerate(
                slice_text_batches(batches, shard_bytes), first_shard_id
            ):
                ids, lengths = encoder.encode(batch["text"])
                grammar = compress(ids)
                row = {
                    "shard": [shard_id],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_lists(batch["doc_id"], [len(batch)]),
                    "doc_lengths": to_lists(lengths, [len(batch)]),
                    "first_rule": [grammar.first_rule],
                }
                yield pa.record_batch(
                    row
                    | {
                        name: [deflate(getattr(grammar, name))]
                        for name in _GRAMMAR_ARRAYS
                    }
                )

        # Including the source partition id lets range partitioning split large runs of identical rows, avoiding skew.
        sort_keys = ("doc_id", "text_hash", "origin")
        texts = sanitize_texts(docs).withColumns(
            {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        )
        ordered = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
        )
        shard_sizes = save_large_rows(
            ordered.mapInArrow(encode_shards, _SHARD_SCHEMA), f"{self.path}/shards"
        ).select("shard", "n_tokens")

        bucket = shiftright("shard", _SHARDS_PER_TASK_BITS + _TASKS_PER_INDEX_PART_BITS)
        running_totals = with_running_sums(
            shard_sizes, [], "shard", bucket, ["n_tokens"]
        )
        index = running_totals.selectExpr(
            "shard", "n_tokens_so_far - n_tokens AS start", "n_tokens_so_far AS stop"
        )
        index.write.parquet(f"{self.path}/index")

    def read_documents(self, spark: SparkSession) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``."""

        def decode_documents(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                lengths = shard["doc_lengths"].values.to_numpy()
                columns = {
                    "doc_id": shard["doc_ids"].values,
                    "start": shard["start"].as_py() + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": to_binaries(
                        _decode_grammar(shard).decode().astype(ID_TYPE, copy=False),
                        lengths,
                    ),
                }
                yield pa.record_batch(columns)

        shards_with_offsets = join_lookup(
            self._shards(spark), self._index(spark), ["shard"]
        )
        return shards_with_offsets.mapInArrow(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read_range(self, spark: SparkSession, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one ``start, ids`` row per overlapping shard.

        Only those shards are read, and only the grammar rules that overlap the range are expanded.
        """

        def extract_slices(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                offset = shard["start"].as_py()
                ids = _decode_grammar(shard).extract(start - offset, stop - offset)
                yield pa.record_batch(
                    {
                        "start": [max(start, offset)],
                        "ids": [ids.astype(ID_TYPE).tobytes()],
                    }
                )

        overlapping = self._index(spark).filter(
            greatest("start", lit(start)) < least("stop", lit(stop))
        )
        min_shard, max_shard = overlapping.agg(F.min("shard"), F.max("shard")).first()
        shards = self._shards(spark).filter(col("shard").between(min_shard, max_shard))
        return join_lookup(shards, overlapping, ["shard"]).mapInArrow(
            extract_slices, "start long, ids binary"
        )

    def _shards(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _index(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_grammar(shard: pa.StructScalar) -> Grammar:
    return Grammar(
        shard["first_rule"].as_py(),
        *(inflate(shard[name].as_buffer()) for name in _GRAMMAR_ARRAYS),
    )
