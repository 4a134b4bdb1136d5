"""Deterministic, format-preserving pseudonymization of PII.

A pseudonym depends only on the value and the key, so it is consistent across documents and runs
without a lookup table. Anyone with the key can recover the original value.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm import batches
from millrace.llm.columns import with_struct_fields
from millrace.llm.feistel import FeistelPermutation
from millrace.llm.personal_formats import PII_FORMATS

MIN_KEY_BYTES = 16
# Texts that do not match this prefilter skip the full PII scan.
PII_PREFILTER_PATTERN = r"@|[0-9][0-9.]{3}|\+[1-9]|[0-9A-Fa-f]:[0-9A-Fa-f:]"
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize PII throughout ``text`` and add a ``pii_spans`` column of the replaced spans.

    Covers email addresses, IBANs, IP addresses, card, Social Security and phone numbers, and dates
    that are numeric or use English month names. Values that fail validation and non-ASCII letters
    are left unchanged. Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code
    points. Lengths are preserved, so the offsets apply to both the input and the output text.
    Null text stays null and has no spans.
    """
    return _rewrite_pii(docs, FeistelPermutation(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _rewrite_pii(docs, FeistelPermutation(key, step=-1))


def rewrite(
    text: str, permutation: FeistelPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII permuted, and the PII spans sorted by position."""
    all_matches, masked_text = [], text
    for pii_format in PII_FORMATS:
        valid_matches = [
            (match.start(), replacement, pii_format.kind)
            for match in pii_format.pattern.finditer(masked_text)
            if (replacement := pii_format.rewrite(match, permutation)) is not None
        ]
        masked_text = _apply_patches(
            masked_text,
            [
                (start, "\0" * len(replacement))
                for start, replacement, _ in valid_matches
            ],
        )
        all_matches += valid_matches
    all_matches.sort()
    spans = [
        (kind, start, start + len(replacement))
        for start, replacement, kind in all_matches
    ]
    return (
        _apply_patches(
            text, [(start, replacement) for start, replacement, _ in all_matches]
        ),
        spans,
    )


def _rewrite_pii(docs: DataFrame, permutation: FeistelPermutation) -> DataFrame:
    if len(permutation.key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")

    def rewrite_batch(texts: pa.Array) -> list[pa.Array]:
        may_contain_pii = pc.match_substring_regex(
            texts, PII_PREFILTER_PATTERN
        ).fill_null(False)
        spans, new_texts = [[]] * len(texts), []
        for index in pc.indices_nonzero(may_contain_pii).to_pylist():
            new_text, spans[index] = rewrite(texts[index].as_py(), permutation)
            new_texts.append(new_text)
        texts = pc.replace_with_mask(
            texts, may_contain_pii, pa.array(new_texts, texts.type)
        )
        return [texts, pa.array(spans, SPANS_TYPE)]

    schema = "text string, pii_spans array<struct<kind: string, start: int, end: int>>"
    return with_struct_fields(docs, batches.apply_to_text(rewrite_batch, schema))


def _apply_patches(text: str, patches: list[tuple[int, str]]) -> str:
    """Overwrite ``text`` with ``(start, replacement)`` patches, which must be sorted by start."""
    parts, cursor = [], 0
    for start, replacement in patches:
        parts += [text[cursor:start], replacement]
        cursor = start + len(replacement)
    return "".join([*parts, text[cursor:]])
