"""Finding and redacting secrets with built-in functions only: by known patterns, and by looking random."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from skyledger.llm.expressions import floor_log2, let, prefix_scan
from skyledger.llm.frames import small_batches
from skyledger.llm.randomness import randomness_p_value

_NUM_LENGTH_BUCKETS = 32
_P_VALUE_BINS_PER_BIT = 16
_MIN_P_VALUE = 2.0**-50


@dataclass(frozen=True)
class SecretPattern:
    """Matches are leftmost and do not overlap. The secret is ``group``, which ends the match, if it is long enough."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}")


@dataclass(frozen=True)
class SecretScanner:
    """For each band of token lengths, the grade of evidence against randomness from which a token is dismissed."""

    dismissed_from: Mapping[int, int]

    def spans(self, text: Column, whole_matches: bool = False) -> Column:
        """An array of ``kind, start, end`` for the secrets in a whole text. It is empty for a null or empty text.

        Positions count code points from 0, and the end is exclusive. Spans are ordered by start, and then as in
        ``KNOWN_PATTERNS``, with ``random`` last. Those of different kinds may overlap. There is no limit on their
        number or length. No other column is read, so repeated rows get the same spans.

        The span of an assignment is its value, which is all that needs masking. With ``whole_matches`` it is all that
        the pattern matched, from the name on.
        """
        whole = coalesce(text.cast("string"), lit(""))
        patterns = (*KNOWN_PATTERNS, CANDIDATE_PATTERN)
        found = [
            _find_matches(whole, pattern, rank, whole_matches)
            for rank, pattern in enumerate(patterns)
        ]
        found[-1] = F.filter(
            found[-1], lambda match: ~self._dismisses(match["covered"])
        )
        kinds = lit([pattern.kind for pattern in patterns])
        return transform(
            sort_array(concat(*found)),
            lambda match: _named_struct(
                kind=get(kinds, match["rank"]), start=match["start"], end=match["end"]
            ),
        )

    def _dismisses(self, token: Column) -> Column:
        limits = lit(
            [self.dismissed_from.get(band) for band in range(_NUM_LENGTH_BUCKETS)]
        ).cast("array<long>")
        return coalesce(
            _p_value_bin(token) >= get(limits, _length_bucket(token)), lit(False)
        )


def calibrate_scanner(
    docs: DataFrame, false_discovery_rate: float = 0.01
) -> SecretScanner:
    """Decide, from all long tokens in the ``text`` of all documents, which are too orderly to be secrets.

    A token is taken for random unless the tests discover structure in it. The Benjamini-Hochberg procedure keeps the
    expected share of truly random tokens among those dismissed below ``false_discovery_rate``. It is applied to each
    band of lengths, a power of two wide, by itself, so that easy discoveries in long tokens do not lower the bar for
    short ones. A token counts once however often it is copied. In a band without discoveries, and so for an empty
    corpus, none is dismissed.
    """
    token = explode(
        regexp_extract_all(col("text").cast("string"), lit(CANDIDATE_PATTERN.regex), 0)
    )
    tokens = docs.select(token.alias("token")).distinct()
    histogram = tokens.groupBy(
        _length_bucket(tokens.token).alias("band"),
        _p_value_bin(tokens.token).alias("grade"),
    ).count()
    band = Window.partitionBy("band")
    share_so_far = F.sum("count").over(band.orderBy(desc("grade"))) / F.sum(
        "count"
    ).over(band)
    discovered = (
        F.pow(2, -col("grade") / _P_VALUE_BINS_PER_BIT)
        <= false_discovery_rate * share_so_far
    )
    limits = (
        histogram.withColumn("discovered", discovered)
        .filter("discovered")
        .groupBy("band")
        .min("grade")
    )
    with small_batches(docs.sparkSession):
        return SecretScanner(dict(limits.collect()))


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with one ``mask`` for each group of spans that overlap or touch. Null stays null."""

    def masked(found: Column, characters: Column, reach: Column) -> Column:
        def lead_in(span: Column, at: Column) -> Column:
            done = coalesce(get(reach, at - 1), lit(0))
            between = array_join(
                F.slice(characters, done + 1, span["start"] - done), ""
            )
            return when((at == 0) | (span["start"] > done), concat(between, lit(mask)))

        rest = F.slice(characters, element_at(reach, -1) + 1, size(characters))
        return array_join(concat(transform(found, lead_in), rest), "")

    def rewritten(found: Column) -> Column:
        parts = _named_struct(
            characters=split(text, ""), reach=prefix_scan(found["end"], greatest)
        )
        changed = let(
            parts, lambda part: masked(found, part["characters"], part["reach"])
        )
        return when(size(found) > 0, changed).otherwise(text)

    return let(spans, rewritten)


def _find_matches(
    text: Column, pattern: SecretPattern, rank: int, whole_matches: bool
) -> Column:
    """``start, rank, end`` and ``covered`` text of each match. Its end is the length of all matches and gaps so far."""

    def placed(secrets: Column) -> Column:
        wholes = (
            regexp_extract_all(text, lit(pattern.regex), 0)
            if pattern.group
            else secrets
        )
        strides = zip_with(
            split(text, pattern.regex),
            wholes,
            lambda gap, whole: length(gap) + length(whole),
        )
        ends = when(
            size(secrets) > 0, prefix_scan(strides, lambda a, b: a + b)
        ).otherwise(array())
        matches = zip_with(
            wholes if whole_matches else secrets,
            ends,
            lambda covered, end: _named_struct(
                start=end - length(covered), rank=lit(rank), end=end, covered=covered
            ),
        )
        return F.filter(
            matches, lambda _, at: length(get(secrets, at)) >= pattern.min_length
        )

    return let(regexp_extract_all(text, lit(pattern.regex), pattern.group), placed)


def _length_bucket(token: Column) -> Column:
    return floor_log2(octet_length(token))


def _p_value_bin(token: Column) -> Column:
    """The p-value on a fine logarithmic scale, so that a histogram of fixed size can stand in for sorting them all."""
    p_value = greatest(randomness_p_value(token), lit(_MIN_P_VALUE))
    return floor(-log2(p_value) * _P_VALUE_BINS_PER_BIT)


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
