"""Turning texts into the ids of a ``tokenizers`` vocabulary, inside tasks.

A byte-level BPE tokenizer cuts a text at word boundaries and encodes the parts separately. Most parts recur, so only
those that a task has not met yet go to the library, which is several times faster and gives the same ids.
"""

import json
import os
import string
import sys
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    release_memory,
    to_binaries,
    to_lists,
    utf8,
)
from skyledger.llm.frames import select_id_and_text

ID_TYPE = np.dtype("<u4")
ENCODE_BATCH_BYTES = 2 << 20

_MAX_REMEMBERED_PARTS = 600_000
_PARTS_PER_CALL = 200
_PART_START_CHARS = " \n,."
_ENCODED_PART_SCHEMA = pa.schema({"part": pa.binary(), "ids": pa.list_(pa.uint32())})


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, which travels with the tasks, and the id that closes every document.

    ``token_bytes`` is the length of each id's text. It is there only if texts may be encoded in parts.
    """

    definition: str
    end_id: int
    token_bytes: np.ndarray | None

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        """Read a tokenizer's JSON file on the submitting machine. Executors need no copy of it."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, end_id, _token_byte_lengths(json.loads(definition)))


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with a replacement character for any bytes that are not UTF-8."""
    return select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))


class Encoder:
    """One task's tokenizer, with a bounded memory of the parts that it has encoded.

    They are kept in an Arrow table, since as Python objects they would take several times the space.
    """

    def __init__(self, vocabulary: Vocabulary):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Otherwise the tokenizer comes on top of what earlier tasks left in this worker.
        release_memory()
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _ENCODED_PART_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and every text's number of them. Null is empty."""
        in_parts = self._vocabulary.token_bytes is not None
        ids, ends = (self._encode_in_parts if in_parts else self._encode_whole)(
            utf8(texts)
        )
        return (
            np.insert(ids, ends, self._vocabulary.end_id),
            np.diff(ends, prepend=0) + 1,
        )

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = [
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), _offsets(encoded)[1:]

    def _encode_in_parts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_edges = _offsets(texts)
        is_edge = _is_word_boundary(data)
        is_edge[text_edges] = True
        edges = np.flatnonzero(is_edge)
        parts = to_binaries(data, np.diff(edges)).dictionary_encode()

        ids, lengths = from_lists(self._recall(parts.dictionary).take(parts.indices))
        return ids, lengths_to_offsets(lengths)[np.searchsorted(edges, text_edges[1:])]

    def _recall(self, parts: pa.BinaryArray) -> pa.ChunkedArray:
        """The ids of each of these distinct parts. They are the side that is hashed, not the many known ones."""
        if len(self._known) > _MAX_REMEMBERED_PARTS:
            self._known = _ENCODED_PART_SCHEMA.empty_table()
        met = self._known.filter(pc.is_in(self._known["part"], parts))
        new = self._learn(utf8(parts.filter(pc.invert(pc.is_in(parts, met["part"])))))
        self._known, wanted = pa.concat_tables([self._known, new]), pa.concat_tables(
            [met, new]
        )
        return wanted["ids"].take(pc.index_in(parts, wanted["part"]))

    def _learn(self, parts: list[bytes]) -> pa.Table:
        """Encode many parts per call, strung together wherever the tokenizer is sure to cut them apart again."""
        data, edges = b"".join(parts), _offsets(parts)
        ends_call = ~_is_word_boundary(np.frombuffer(data, np.uint8))[edges]
        ends_call[::_PARTS_PER_CALL] = True
        ids = self._encode_whole(
            [data[first:stop] for first, stop in pairwise(edges[ends_call].tolist())]
        )[0]
        lengths = np.diff(
            np.searchsorted(
                lengths_to_offsets(self._vocabulary.token_bytes[ids]), edges
            )
        )
        return pa.table([parts, to_lists(ids, lengths)], schema=_ENCODED_PART_SCHEMA)


def _offsets(items: list) -> np.ndarray:
    return lengths_to_offsets(np.fromiter(map(len, items), np.int64, len(items)))


def _last_two_bytes_table(characters: str) -> np.ndarray:
    """For any two bytes, whether UTF-8 that ends in them may end in one of these characters."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table.ravel()


_AFTER_SPACE = _last_two_bytes_table(
    "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))
)
_AFTER_LETTER = _last_two_bytes_table(string.ascii_letters)


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """For the place before each byte and after the last, whether the tokenizer cuts there whatever the context.

    It does where a blank or line feed follows anything but white space, and where a comma or stop follows a letter.
    """
    places = (
        np.flatnonzero(
            np.logical_or.reduce(
                [data[1:] == ord(opener) for opener in _PART_START_CHARS]
            )
        )
        + 1
    )
    preceding = data[places - 2].astype(np.int64) << 8 | data[places - 1]
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[places] = np.where(
        data[places] <= ord(" "), ~_AFTER_SPACE[preceding], _AFTER_LETTER[preceding]
    )
    return boundaries


def _token_byte_lengths(spec: dict) -> np.ndarray | None:
    """Each id's length in bytes, if the tokenizer is a plain byte-level BPE with the usual word boundaries."""
    model = spec["model"]
    splitter = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens", [])
    plain = (
        model.get("type") == "BPE"
        and not spec.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not any(
            token.get(option)
            for token in added
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(set(token["content"]) & set(_PART_START_CHARS) for token in added)
    )
    if not plain:
        return None
    sizes = {number: len(token) for token, number in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array(
        [sizes.get(number, 0) for number in range(max(sizes) + 1)], np.int32
    )
