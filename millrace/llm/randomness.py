"""Statistical randomness tests for tokens, implemented as column expressions.

Unlike generated keys, words and identifiers have skewed character frequencies, long runs within a
character class, and correlation between adjacent characters. The tests compare each property with
what uniform sampling from the token's alphabet would produce.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    cbrt,
    coalesce,
    exp,
    get,
    instr,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from millrace.functions.literals import collection_literal
from millrace.llm.columns import let

# Assumed minimum contribution of each character of human-written text to the combined statistic.
TEXT_EFFECT_SIZE = 1.0
# About 1 in 10,000 random tokens exceeds this value of the combined statistic.
MAX_RANDOM_STATISTIC = 40.0


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes.

    Encodings that would match any plain word set ``needs_digit`` to require at least one digit.
    """

    name: str
    classes: tuple[str, ...]
    needs_digit: bool = False

    @property
    def pattern(self) -> str:
        """The regex that matches tokens in this encoding."""
        return f"^{'(?=[^0-9]*[0-9])' * self.needs_digit}[{re.escape(''.join(self.classes))}]+$"

    @property
    def facts(self) -> dict:
        """The alphabet metadata used by the randomness tests."""
        alphabet = "".join(self.classes)
        return {
            "name": self.name,
            "alphabet": alphabet,
            "class_of": [
                class_id for class_id, chars in enumerate(self.classes) for _ in chars
            ],
            "shares": [len(chars) / len(alphabet) for chars in self.classes],
        }


# Common key encodings, in ascending order of alphabet size.
ENCODINGS = (
    Encoding("decimal", ("01234", "56789")),
    Encoding("base16", (digits, "abcdef")),
    Encoding("base16", (digits, "ABCDEF")),
    Encoding("base32", ("234567", ascii_uppercase), needs_digit=True),
    Encoding("base36", (digits, ascii_lowercase), needs_digit=True),
    Encoding("base36", (digits, ascii_uppercase), needs_digit=True),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", ("+/" + digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64url", ("-_" + digits, ascii_uppercase, ascii_lowercase)),
)
ENCODINGS_TYPE = "array<struct<name: string, alphabet: string, class_of: array<int>, shares: array<double>>>"


def run_randomness_tests(token: Column) -> Column:
    """Test a token of at least three characters, using the first encoding that matches it.

    Returns a struct of ``encoding``; the z-scores ``uniformity``, ``runs`` and ``serial``;
    ``balance``, the chi-squared statistic of the character classes; and ``p_text``, the probability
    that human-written text of this length would look this random. Null if no encoding matches.
    """
    encoding_index = coalesce(
        *(when(token.rlike(e.pattern), i) for i, e in enumerate(ENCODINGS))
    )
    length = F.length(token)

    def build_scores(metadata: Column, values: Column, classes: Column) -> Column:
        return struct(
            metadata["name"].alias("encoding"),
            _uniformity_z_score(token, metadata["alphabet"]).alias("uniformity"),
            _class_balance_chi_squared(classes, metadata["shares"]).alias("balance"),
            _runs_z_score(classes, metadata["shares"]).alias("runs"),
            _serial_correlation_z_score(values, size(metadata["class_of"])).alias(
                "serial"
            ),
        )

    def run_tests(metadata: Column) -> Column:
        def score_values(values: Column) -> Column:
            classes = transform(values, lambda value: metadata["class_of"][value])
            return let(
                classes,
                lambda bound_classes: build_scores(metadata, values, bound_classes),
            )

        values = transform(
            split(token, ""), lambda c: instr(metadata["alphabet"], c) - 1
        )
        dof = size(metadata["shares"]) + 2
        result = let(
            let(values, score_values),
            lambda scores: _with_text_p_value(scores, length, dof),
        )
        return when(metadata.isNotNull(), result)

    return let(
        get(
            collection_literal(
                [encoding.facts for encoding in ENCODINGS], ENCODINGS_TYPE
            ),
            encoding_index,
        ),
        run_tests,
    )


def benjamini_hochberg_cutoff(p_values: Column, rate: float) -> Column:
    """Return the largest significant p-value at the given false discovery rate, or null if none is.

    Uses the step-up procedure of Benjamini and Hochberg (1995).
    """

    def find_cutoff(sorted_p_values: Column) -> Column:
        return array_max(
            F.filter(
                sorted_p_values,
                lambda p, i: p * size(sorted_p_values) <= rate * (i + 1),
            )
        )

    return let(sort_array(p_values), find_cutoff)


def _with_text_p_value(scores: Column, length: Column, dof: Column) -> Column:
    """Add ``p_text``, the p-value under the null hypothesis that the token is human-written text.

    With text as the null hypothesis, passing low-power tests is not evidence of randomness. For
    text, the combined statistic is noncentral chi-squared, and its square root is roughly normal
    with a mean that grows with length. A short token must therefore look very random to be flagged.
    """
    squares = [scores[name] * scores[name] for name in ("uniformity", "runs", "serial")]
    statistic = sum(squares, scores["balance"])
    z_score = sqrt(statistic) - sqrt(TEXT_EFFECT_SIZE * length + dof - 1)
    p_text = when(
        statistic <= MAX_RANDOM_STATISTIC, let(z_score, _normal_cdf)
    ).otherwise(1.0)
    return scores.withField("p_text", p_text)


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared statistic of character counts as a z-score (Wilson and Hilferty, 1931)."""
    length = octet_length(token)
    alphabet_size = octet_length(alphabet)
    stripped_tokens = transform(split(alphabet, ""), lambda char: replace(token, char))
    sum_of_squares = _sum(
        stripped_tokens, lambda stripped: (length - octet_length(stripped)) ** 2
    )
    variance = 2 / (9 * (alphabet_size - 1))
    reduced_chi_squared = (alphabet_size * sum_of_squares / length - length) / (
        alphabet_size - 1
    )
    return (cbrt(reduced_chi_squared) - 1 + variance) / sqrt(variance)


def _class_balance_chi_squared(classes: Column, class_probs: Column) -> Column:
    """Return the chi-squared statistic of class counts, which is informative even for short tokens."""

    def compute_term(prob: Column, class_id: Column) -> Column:
        expected = prob * size(classes)
        return (
            size(F.filter(classes, lambda c: c == class_id)) - expected
        ) ** 2 / expected

    return _sum(transform(class_probs, compute_term))


def _runs_z_score(classes: Column, class_probs: Column) -> Column:
    """Return the z-score of the number of same-class character runs."""
    n_pairs = size(classes) - 1
    n_transitions = size(F.filter(classes, lambda c, i: c != get(classes, i - 1)))
    p_same_pair = _sum(class_probs, lambda p: p * p)
    p_same_triple = _sum(class_probs, lambda p: p * p * p)
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return (n_transitions - n_pairs * (1 - p_same_pair)) / sqrt(variance)


def _serial_correlation_z_score(values: Column, alphabet_size: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the character values."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    n_pairs = size(values) - 1
    prev_values = F.slice(values, 1, n_pairs)
    next_values = F.slice(values, 2, n_pairs)
    products = zip_with(prev_values, next_values, lambda a, b: (a - mean) * (b - mean))
    return _sum(products) / variance / sqrt(n_pairs)


def _normal_cdf(x: Column) -> Column:
    """Approximate the standard normal CDF with the logistic formula of Bowling et al. (2009)."""
    return 1 / (1 + exp(-1.5976 * x - 0.07056 * x * x * x))


def _sum(
    values: Column, func: Callable[[Column], Column] = lambda value: value
) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + func(value))
