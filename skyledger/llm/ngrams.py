"""Encode texts as sequences of 64-bit symbols and hash their n-grams.

Words and n-grams are identified by 64-bit hashes. Two distinct values collide with a probability of about 5e-20.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.arrays import lengths_to_offsets, ranges, utf8

# Sentinel symbols just above the Unicode range, so they cannot collide with any character.
START, END, RARE = (np.uint64(code) for code in (0x110000, 0x110001, 0x110002))
SUFFIX_BITS = 32
STRETCH_SYMBOLS = 1 << 19

_STEM_BYTES = 5
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramChunk:
    """Dictionary-encoded n-grams for one chunk of each of several texts.

    ``texts`` holds the text indices and ``lengths`` their n-gram counts in this chunk. ``grams`` holds the distinct
    n-grams, and ``which`` maps each position to a row of ``grams``.
    """

    texts: np.ndarray
    lengths: np.ndarray
    grams: np.ndarray
    which: np.ndarray


@dataclass(frozen=True)
class Sequences:
    """The concatenated ``symbols`` of several texts, with each text's symbol count in ``lengths``."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[np.ndarray]) -> "Sequences":
        texts = list(texts)
        return cls(
            np.concatenate(texts, dtype=np.uint64),
            np.array([len(text) for text in texts]),
        )

    def padded(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text with ``order - 1`` leading ``START`` symbols and one trailing ``END``.

        Return the padded stream and the positions of all symbols other than ``START``.
        """
        starts = lengths_to_offsets(self.lengths + order)[:-1] + order - 1
        stream = np.full(len(self.symbols) + order * len(self.lengths), START)
        stream[ranges(starts, self.lengths)] = self.symbols
        stream[starts + self.lengths] = END
        return stream, np.flatnonzero(stream != START)

    def distinct_ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams as symbol rows, and the index of the n-gram ending at each symbol or ``END``."""
        stream, positions = self.padded(order)
        positions -= order - 1
        windows = sliding_window_view(stream, order)
        codes, unique_hashes = pd.factorize(
            hash_rows(windows)[positions], size_hint=1 << 16
        )
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = positions
        return windows[unique_indices], codes

    def stretches(self, order: int) -> Iterator[NgramChunk]:
        """Yield all n-grams in chunks of at most ``STRETCH_SYMBOLS`` per text.

        Chunking limits memory use, since n-grams take many times the memory of their text.
        """
        offsets = lengths_to_offsets(self.lengths)[:-1]
        for start in range(0, self.lengths.max() + 1, STRETCH_SYMBOLS):
            overlap = min(start, order - 1)
            texts = np.flatnonzero(self.lengths >= start)
            remaining = self.lengths[texts] - start
            slice_sizes = overlap + remaining.clip(max=STRETCH_SYMBOLS)
            lengths = (remaining + 1).clip(max=STRETCH_SYMBOLS)
            chunk = Sequences(
                self.symbols[ranges(offsets[texts] + start - overlap, slice_sizes)],
                slice_sizes,
            )
            grams, codes = chunk.distinct_ngrams(order)
            yield NgramChunk(
                texts,
                lengths,
                grams,
                codes[
                    ranges(lengths_to_offsets(slice_sizes + 1)[:-1] + overlap, lengths)
                ],
            )


class WordSplitter:
    """Lowercases A-Z and splits on the ASCII characters matched by ``separators``, including whitespace."""

    def __init__(self, separators: bytes):
        self._folded = re.sub(separators, b" ", bytes(range(256)).lower())

    def split(self, texts: pa.Array) -> Iterator[list[bytes]]:
        return (text.translate(self._folded).split() for text in utf8(texts))

    def hashed(self, texts: pa.Array) -> Sequences:
        """Encode each word as its hash."""
        return Sequences.of(map(_word_hashes, self.split(texts)))

    def stemmed(self, texts: pa.Array) -> Sequences:
        """Encode each word as its stem hash followed by ``SUFFIX_BITS`` bits of the full word's hash.

        The first few bytes of the word serve as a language-independent stem.
        """
        return Sequences.of(map(_stemmed_hashes, self.split(texts)))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _stemmed_hashes(words: list[bytes]) -> np.ndarray:
    stems = np.array(words, f"S{_STEM_BYTES}").astype("S8").view("<u8") * _GOLDEN_RATIO
    return stems >> SUFFIX_BITS << SUFFIX_BITS | _word_hashes(words) >> 64 - SUFFIX_BITS


WHITESPACE_SPLITTER = WordSplitter(rb"[\x20\x09-\x0D]")
ALPHANUMERIC_SPLITTER = WordSplitter(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def characters(texts: pa.Array) -> Sequences:
    """Return the code points of each lowercased text."""
    utf32_texts = (
        text.decode(errors="replace").lower().encode("utf-32-le")
        for text in utf8(texts)
    )
    return Sequences.of(np.frombuffer(text, "<u4") for text in utf32_texts)


def hash_rows(grams: np.ndarray) -> np.ndarray:
    """Hash each row of symbols. The leading bits of the hashes are uniformly distributed."""
    hashes = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        hashes += column
        hashes *= _GOLDEN_RATIO
    return hashes


class SortedHashIndex:
    """A map from distinct hashes to numbers, stored as two arrays sorted by hash and indexed by hash prefix."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(hashes)
        prefix_bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._values = np.append(values[order], default).astype(np.float32)
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64)
        self._directory = np.searchsorted(self._hashes >> self._shift, prefixes).astype(
            np.int32
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        positions = self._directory[(keys >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes[positions] < keys)
        while pending.size:
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < keys[pending]]
        return self._values[np.where(self._hashes[positions] == keys, positions, -1)]
