"""Re-Pair compression for a shard of token ids: repeatedly replace frequent pairs with grammar rules."""

from dataclasses import dataclass

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, ranges

MIN_USES = 4

_MIN_SAVING = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` in which symbol ``first_rule + n`` expands to ``left[n]`` followed by ``right[n]``.

    Symbols below ``first_rule`` are token ids. ``rule_lengths[n]`` is the number of ids that rule ``n`` expands to.
    A rule may only reference earlier rules.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def decode(self) -> np.ndarray:
        """Decode all token ids. Each rule is expanded once from its two children, then copied wherever it is used."""
        lengths = self._symbol_lengths()
        offsets = lengths_to_offsets(lengths)
        expansions = np.arange(offsets[-1], dtype=np.uint32)
        max_dependency = np.maximum.accumulate(np.maximum(self.left, self.right))
        n_expanded = 0
        while n_expanded < len(self.left):
            n_ready = int(np.searchsorted(max_dependency, self.first_rule + n_expanded))
            if n_ready <= n_expanded:
                raise ValueError(
                    "The grammar is damaged: a rule uses itself or a later one."
                )
            children = np.stack(
                [self.left[n_expanded:n_ready], self.right[n_expanded:n_ready]], axis=1
            ).ravel()
            start = offsets[self.first_rule + n_expanded]
            stop = offsets[self.first_rule + n_ready]
            expansions[start:stop] = expansions[
                ranges(offsets[children], lengths[children])
            ]
            n_expanded = n_ready
        return expansions[ranges(offsets[self.sequence], lengths[self.sequence])]

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using the stored lengths to expand only overlapping rules."""
        lengths = self._symbol_lengths()
        symbols = self.sequence
        while True:
            offsets = lengths_to_offsets(lengths[symbols])
            overlapping = np.flatnonzero(
                np.maximum(offsets[:-1], start) < np.minimum(offsets[1:], stop)
            )
            symbols = symbols[overlapping]
            rule_positions = np.flatnonzero(symbols >= self.first_rule)
            if not rule_positions.size:
                return symbols
            start = start - offsets[overlapping[0]]
            stop = stop - offsets[overlapping[0]]
            rules = symbols[rule_positions] - self.first_rule
            symbols[rule_positions] = self.right[rules]
            symbols = np.insert(symbols, rule_positions, self.left[rules])

    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.int64), self.rule_lengths])


def compress(token_ids: np.ndarray, min_uses: int = MIN_USES) -> Grammar:
    """Replace frequent pairs with rules until a pass shortens the sequence by less than 2%.

    Each pass replaces many distinct pairs at once. Overlaps are resolved in favour of the more frequent pair, as in
    sequential replacement. Storing a rule takes three integers, so it must be used at least ``min_uses`` times.
    """
    sequence = token_ids.astype(np.uint32)
    first_rule = int(sequence.max(initial=0)) + 1
    lengths = np.ones(first_rule, np.uint32)
    left = right = np.empty(0, np.uint32)
    while len(sequence) >= 2 * min_uses:
        positions, uses = _select_replacements(sequence, len(lengths), min_uses)
        first_positions = positions[lengths_to_offsets(uses)[:-1]]
        new_left = sequence[first_positions]
        new_right = sequence[first_positions + 1]
        sequence[positions] = np.repeat(
            np.arange(len(lengths), len(lengths) + len(uses), dtype=np.uint32), uses
        )
        sequence = np.delete(sequence, positions + 1)
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        lengths = np.append(lengths, lengths[new_left] + lengths[new_right])
        if len(positions) < _MIN_SAVING * len(sequence):
            break
    return Grammar(first_rule, left, right, lengths[first_rule:], sequence)


def _select_replacements(
    sequence: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-overlapping positions to replace in this pass, grouped by pair, and the count for each pair."""
    positions, counts = _group_positions_by_pair(sequence, n_symbols)
    is_frequent = counts >= min_uses
    positions = positions[np.repeat(is_frequent, counts)]
    counts = counts[is_frequent]
    if not counts.size:
        return positions, counts

    # All pairs in a run of one symbol have the same rank, so the lowest bit breaks ties at alternating positions.
    ranks = np.empty(len(counts), np.int32)
    ranks[np.lexsort((np.arange(len(counts)) * 40503 % 65536, counts))] = np.arange(
        2, 2 * len(counts) + 1, 2
    )
    priority = np.zeros(len(sequence) + 1, np.int32)
    current = priority[1:-1]
    before = priority[:-2]
    after = priority[2:]
    current[positions] = np.repeat(ranks, counts)
    current[::2] += current[::2] > 0
    replace_mask = np.zeros(len(current), bool)
    for _ in range(2):
        replace_mask |= (current > before) & (current > after)
        for overlapping in (current, before, after):
            overlapping *= ~replace_mask

    is_selected = replace_mask[positions]
    uses = np.add.reduceat(is_selected, lengths_to_offsets(counts)[:-1], dtype=np.int64)
    meets_min_uses = uses >= min_uses
    return (
        positions.compress(is_selected & np.repeat(meets_min_uses, counts)),
        uses[meets_min_uses],
    )


def _group_positions_by_pair(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of adjacent symbol pairs, grouped by pair, and the count for each pair."""
    pairs = sequence[:-1] * np.int64(n_symbols)
    pairs += sequence[1:]
    position_bits = len(pairs).bit_length()
    if n_symbols**2 << position_bits < 1 << 63:
        # Packing the position into the low bits and sorting directly is several times faster than argsort.
        pairs <<= position_bits
        pairs |= np.arange(len(pairs))
        pairs.sort()
        positions = pairs & (1 << position_bits) - 1
        pairs >>= position_bits
    else:
        positions = np.argsort(pairs)
        pairs = pairs[positions]
    return positions, np.diff(
        np.flatnonzero(pairs[1:] != pairs[:-1]), prepend=-1, append=len(pairs) - 1
    )
