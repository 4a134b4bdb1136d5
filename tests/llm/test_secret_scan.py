"""Test secret scanning against reference regexes and statistics. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from millrace.llm import queries
from millrace.llm.randomness import run_randomness_tests, benjamini_hochberg_cutoff
from tests.compare import collect_rows
from tests.llm.documents import numbered

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
WORDS = (
    "abstract request handler factory default session manager internal connection buffer stream "
    "message window partition result control update service"
).split()


def reference_secret_spans(text):
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_randomness_statistics_match_reference_formulas(spark):
    token = "9f3a00c1e47b2d5586aa"
    alphabet = "0123456789abcdef"
    [(actual,)] = collect_rows(spark.range(1).select(run_randomness_tests(lit(token))))
    n = len(token)
    counts = Counter(token)
    values = [alphabet.index(c) for c in token]
    chi_squared = sum((counts[c] - n / 16) ** 2 / (n / 16) for c in alphabet)
    n_digits = sum(c.isdigit() for c in token)
    n_transitions = sum(a.isdigit() != b.isdigit() for a, b in pairwise(token))
    p_transition = 2 * 0.625 * 0.375
    variance = (n - 1) * p_transition * (1 - p_transition) + 2 * (n - 2) * (
        p_transition / 2 - p_transition**2
    )
    lag_product_sum = sum((a - 7.5) * (b - 7.5) for a, b in pairwise(values))
    expected = {
        "encoding": "base16",
        "uniformity": (math.cbrt(chi_squared / 15) - 1 + 2 / 135) / math.sqrt(2 / 135),
        "balance": (n_digits - 0.625 * n) ** 2 / (0.625 * 0.375 * n),
        "runs": (n_transitions - (n - 1) * p_transition) / math.sqrt(variance),
        "serial": lag_product_sum / 21.25 / math.sqrt(n - 1),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize(
    ("p_values", "cutoff"),
    [([0.04, 0.9, 0.03, 0.07], 0.07), ([0.04, 0.9, 0.9], None), ([], None)],
)
def test_benjamini_hochberg_cutoff(spark, p_values, cutoff):
    p_values_col = lit(p_values).cast("array<double>")
    assert collect_rows(
        spark.range(1).select(benjamini_hochberg_cutoff(p_values_col, rate=0.1))
    ) == [(cutoff,)]
