"""Quality rules: a table of thresholds, compiled into one column expression of built-in functions."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from skyledger.llm.expressions import let, total

REPEAT_WINDOW = 8

# The commonest function words of each language.
_STOP_WORDS_BY_LANGUAGE = {
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "a con de del el en es la las los no para por que se un una y",
    "fr": "au avec dans de des du en est et la le les par pour que qui sur un une",
}
STOP_WORDS = frozenset(" ".join(_STOP_WORDS_BY_LANGUAGE.values()).split())

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """A text passes if the count ``measure``, divided by the count ``per``, lies from ``least`` to ``most``.

    The rule is waived if there is nothing to divide by, or if the text has fewer than ``from_words`` words.
    """

    name: str
    measure: str
    per: str | None = None
    least: float = -math.inf
    most: float = math.inf
    from_words: int = 0

    def broken_by(self, counts: Column) -> Column:
        value = (
            try_divide(counts[self.measure], counts[self.per])
            if self.per
            else counts[self.measure]
        )
        return (counts["n_words"] >= self.from_words) & ~value.between(
            float(self.least), float(self.most)
        )


RULES = (
    QualityRule("too_short", "n_words", least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", most=0.3),
    QualityRule("word_length", "word_chars", per="n_words", least=2, most=15),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.2),
    QualityRule("capitals", "n_capitals", per="word_chars", most=0.5),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.02, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", least=2),
)


def assess_quality(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """A struct of ``counts``, the names of the ``broken`` rules in table order, and ``kept``, which is true if none.

    Words lie between ASCII white space, and lines between line feeds. The counts, which rules refer to, are:

    - ``n_words`` and ``word_chars``, the code points in them;
    - ``n_symbols``, the characters ``#*$%&|<>``, and ``n_capitals``, the upper-case letters;
    - ``n_stop_words``, the words that equal one of ``stop_words`` as given or capitalised;
    - ``n_lines``, the lines that hold a word, and ``n_dup_lines``, those of them that equal an earlier one;
    - ``n_repeat_words``, the words within any run of eight that occurs more than once, judged by a 64-bit hash.

    Every text is judged whole and by itself, in n log n time, so this needs no shuffle and works on streams too.
    Repeated rows get the same verdict, and no other column is read. A null text is empty: all its counts are 0. A
    value that ties with a threshold passes.
    """

    def verdict(counts: Column) -> Column:
        names = array(
            *[when(rule.broken_by(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        broken = F.filter(names, lambda name: name.isNotNull())
        return struct(
            counts.alias("counts"),
            broken.alias("broken"),
            (size(broken) == 0).alias("kept"),
        )

    whole = coalesce(text.cast("string"), lit(""))
    words = regexp_extract_all(whole, lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    parts = struct(whole.alias("text"), words.alias("words"), lines.alias("lines"))
    return let(
        let(
            parts,
            lambda split: _compute_text_counts(
                split["text"], split["words"], split["lines"], stop_words
            ),
        ),
        verdict,
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_lines": size(lines),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    def covered(hashes: Column) -> Column:
        numbered = transform(
            hashes,
            lambda hashed, start: struct(hashed.alias("hash"), start.alias("start")),
        )
        starts = let(sort_array(numbered), _find_repeat_starts)
        return when(
            size(array_distinct(hashes)) < size(hashes),
            let(starts, _count_covered_words),
        ).otherwise(0)

    firsts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        firsts, lambda first: xxhash64(F.slice(words, first, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, let(windows, covered)).otherwise(0)


def _find_repeat_starts(by_hash: Column) -> Column:
    def has_twin(window: Column, at: Column) -> Column:
        return window["hash"].isin(
            get(by_hash, at - 1)["hash"], get(by_hash, at + 1)["hash"]
        )

    return sort_array(F.filter(by_hash, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words that the one before it did not reach."""
    added = transform(
        starts,
        lambda start, at: F.least(start - get(starts, at - 1), lit(REPEAT_WINDOW)),
    )
    return total(added, "long")
