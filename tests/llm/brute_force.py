"""Brute-force reference implementations used to verify the corpus operators."""

import hashlib
import math
import re
import struct
from collections import Counter
from itertools import combinations

import xxhash


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def tokens(text):
    return [*words(lower(text)), " end"]


def unigram_scores(texts, training_texts):
    """Return ``(n_tokens, n_known, train_tokens, base_score)`` for each text."""
    counts = Counter(token for text in training_texts for token in tokens(text))
    n_train_tokens = counts.total()
    return [
        (
            len(text_tokens),
            sum(token in counts for token in text_tokens),
            n_train_tokens,
            sum(
                math.log10((counts[token] + 1) / (n_train_tokens + len(counts) + 1))
                for token in text_tokens
            ),
        )
        for text_tokens in map(tokens, texts)
    ]


def quality_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for a text."""
    text_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = sliding_windows(text_words, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for pos in range(start, start + 8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(text_words),
        sum(map(len, text_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def contamination(texts, items, window=13):
    """Yield the word count, matched word positions and matching benchmark item ids for each text."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = {}
    for item_id, text in items:
        if text_words := tokenize(text):
            for ngram in sliding_windows(text_words, min(window, len(text_words))):
                ngram_index.setdefault(ngram, set()).add(item_id)
    sizes = set(map(len, ngram_index))
    for text_words in map(tokenize, texts):
        matches = [
            (start, gram)
            for size in sizes
            for start, gram in enumerate(sliding_windows(text_words, size))
            if gram in ngram_index
        ]
        positions = {
            pos for start, gram in matches for pos in range(start, start + len(gram))
        }
        item_ids = {
            str(item_id)
            for _, gram in matches
            for item_id in ngram_index[gram]
            if item_id is not None
        }
        yield len(text_words), sorted(positions), sorted(item_ids)


def known_secrets(text, whole_matches=False):
    """Return ``(kind, start, end)`` for each match of a known secret pattern, sorted by start offset."""
    assignment_regex = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_regex, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, regex, group, min_length in patterns
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text):
    text_words = words(lower(text))
    shingles = (
        sliding_windows(text_words, min(3, len(text_words))) if text_words else []
    )
    hashes = [
        format(xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def components(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance ``max_distance``."""
    groups = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups
