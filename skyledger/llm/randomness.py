"""A battery of tests, in built-in functions, of whether a token was drawn evenly at random from an alphabet."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    exp,
    get,
    instr,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from skyledger.llm.expressions import let, total

_BASE62 = string.ascii_uppercase + string.ascii_lowercase + string.digits

# Encodings that use one case of letters, narrowest first.
SINGLE_CASE_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
)
BASE64_ALPHABET = _BASE62 + "+/"

_CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")


def inferred_alphabet(token: Column) -> Column:
    """The narrowest common encoding that can have produced a token of base64 characters.

    Only a token with both digits and letters can be in one case. Plain words and numbers are held against base62,
    where the characters that they lack give them away.
    """
    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    fitting = [
        when(mixed & ~token.rlike(f"[^{alphabet}]"), alphabet)
        for alphabet in SINGLE_CASE_ALPHABETS
    ]
    return coalesce(*fitting, when(token.rlike("[+/]"), BASE64_ALPHABET), lit(_BASE62))


def battery(token: Column) -> Column:
    """A struct of p-values for a token of two or more base64 characters, in the standard or the URL spelling.

    ``symbols`` and ``classes`` are chi-squared tests that all characters, and that capitals, small letters and the
    rest, are as frequent as in the alphabet. ``runs`` tests how often the token switches between the alphabet's two
    halves, and ``serial`` whether each character's value depends on the one before.
    """

    def tests(standard: Column, alphabet: Column) -> Column:
        middle = (length(alphabet) + 1) / 2
        values = transform(
            split(standard, ""), lambda character: instr(alphabet, character) - middle
        )
        return let(
            values,
            lambda centred: struct(
                _symbol_uniformity_p_value(standard, alphabet).alias("symbols"),
                _class_uniformity_p_value(standard, alphabet).alias("classes"),
                _runs_test_p_value(centred).alias("runs"),
                _serial_correlation_p_value(centred).alias("serial"),
            ),
        )

    return let(
        translate(token, "-_", "+/"),
        lambda standard: let(
            inferred_alphabet(standard), lambda alphabet: tests(standard, alphabet)
        ),
    )


def randomness_p_value(token: Column) -> Column:
    """The chance that a random token does as badly in one of the four tests as this one does in its worst."""
    worst = let(
        battery(token),
        lambda p: least(p["symbols"], p["classes"], p["runs"], p["serial"]),
    )
    return 1 - F.pow(1 - worst, 4)


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Tokens are too short for the usual distribution, so the one with the statistic's exact skewness is used."""
    n = octet_length(token).cast("double")
    k = octet_length(alphabet).cast("double")
    squares = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(n - octet_length(replace(token, symbol)), 2),
    )
    statistic = total(squares) * k / n - n
    variance = 2 * (k - 1) * (n - 1) / n
    freedom = 2 * variance * F.pow(n / (k + 2 * n - 6), 2)
    return _chi_squared_tail(
        freedom + (statistic - (k - 1)) * sqrt(2 * freedom / variance), freedom
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    terms, present = [], []
    for pattern in map(lit, _CHARACTER_CLASSES):
        expected = (
            regexp_count(alphabet, pattern)
            / octet_length(alphabet)
            * octet_length(token)
        )
        terms.append(
            when(
                expected > 0,
                F.pow(regexp_count(token, pattern) - expected, 2) / expected,
            ).otherwise(0)
        )
        present.append(signum(expected))
    return _chi_squared_tail(sum(terms), sum(present) - 1)


def _runs_test_p_value(centred: Column) -> Column:
    """Each step stays in its half of the alphabet or starts a new run, with even chances."""
    stays_less_switches = total(
        transform(_neighbour_products(centred), lambda product: signum(product))
    )
    return 2 * _normal_tail(F.abs(stays_less_switches) / sqrt(size(centred) - 1))


def _serial_correlation_p_value(centred: Column) -> Column:
    correlation = total(_neighbour_products(centred)) / total(
        transform(centred, lambda value: value * value)
    )
    return 2 * _normal_tail(F.abs(correlation) * sqrt(size(centred)))


def _neighbour_products(values: Column) -> Column:
    return transform(
        F.slice(values, 2, size(values)),
        lambda value, before: value * get(values, before),
    )


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """By Wilson and Hilferty's cube-root transformation."""
    variance = 2 / (9 * freedom)
    return _normal_tail((cbrt(statistic / freedom) - 1 + variance) / sqrt(variance))


def _normal_tail(score: Column) -> Column:
    """By Börjesson and Sundberg's approximation, which is within 0.3% even far out in the tail."""

    def tail(z: Column) -> Column:
        beyond = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, least(beyond, lit(0.5))).otherwise(1 - beyond)

    return let(score, tail)
