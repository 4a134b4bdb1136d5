"""Vectorized text tokenization and 64-bit token hashing, deterministic across processes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.batches import lengths_to_offsets, offsets_to_row_indices

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class RaggedHashes:
    """A ragged array with one hash sequence per text, stored as flat values and offsets."""

    values: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def grams(self, positions: Sequence[int]) -> RaggedHashes:
        """Hash the n-grams at the given relative positions, skipping any that cross a text boundary."""
        count = max(len(self.values) - positions[-1], 0)
        hashes = combine(
            [self.values[position : position + count] for position in positions]
        )
        row_indices = offsets_to_row_indices(self.offsets)
        lengths = np.maximum(np.diff(self.offsets) - positions[-1], 0)
        return RaggedHashes(
            hashes[row_indices[:count] == row_indices[positions[-1] :]],
            lengths_to_offsets(lengths),
        )

    @classmethod
    def of_runs(cls, sequences: Sequence[np.ndarray]) -> RaggedHashes:
        """Concatenate one or more per-text hash sequences into a ragged array."""
        return cls(
            np.concatenate(sequences),
            lengths_to_offsets(np.array([len(seq) for seq in sequences])),
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts: ``places`` indexes into ``spellings``."""

    spellings: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace and lowercase ASCII letters. Null texts yield no tokens."""
        tokens, offsets = _flatten_non_empty(
            pc.ascii_split_whitespace(pc.ascii_lower(texts))
        )
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> TokenizedTexts:
        """Split into lowercase runs of letters, marks and digits. Each Han character is a token."""
        chunks = cls.between_spaces(texts)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(chunks.spellings), r"[^\pL\pM\pN]+", " "
        )
        normalized = pc.replace_substring_regex(normalized, r"\p{Han}", r" \0 ")
        vocabulary, vocab_offsets = _flatten_non_empty(
            pc.ascii_split_whitespace(normalized)
        )
        counts = np.diff(vocab_offsets)[chunks.places]
        offsets = lengths_to_offsets(counts)
        token_ids = np.repeat(
            vocab_offsets[chunks.places] - offsets[:-1], counts
        ) + np.arange(offsets[-1])
        return cls(vocabulary, token_ids, offsets[chunks.offsets])

    def stems(self, length: int) -> TokenizedTexts:
        """Truncate each token to its first ``length`` characters."""
        return TokenizedTexts(
            pc.utf8_slice_codeunits(self.spellings, 0, length),
            self.places,
            self.offsets,
        )

    def hashes(self) -> RaggedHashes:
        """Return the 64-bit hash of each token."""
        vocabulary = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return RaggedHashes(vocab_hashes[self.places], self.offsets)


def combine(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one hash per row. The result depends on column order and count."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        hashes *= GOLDEN_RATIO_64
        hashes += column
    for multiplier in MIX_MULTIPLIERS:
        hashes ^= hashes >> np.uint64(30)
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten lists of strings into values and offsets, dropping empty strings."""
    texts = lists.flatten()
    is_non_empty = pc.binary_length(texts).to_numpy() > 0
    list_offsets = lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return (
        texts.filter(pa.array(is_non_empty, pa.bool_())),
        lengths_to_offsets(is_non_empty)[list_offsets],
    )
