"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Each pass finds the length of the longest uncovered match and marks the matches of that length.
Windows are matched by intersecting two hash arrays rather than pairwise, so memory stays linear in
the size of the two texts, even when they are highly repetitive.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from millrace.llm.words import GOLDEN_RATIO_64

GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Tile(NamedTuple):
    """A contiguous span of words that occurs in both a benchmark item and a document."""

    item_word: int
    doc_word: int
    length: int


class _Windows(NamedTuple):
    """Fixed-length word windows and their hashes, sorted by start position."""

    starts: np.ndarray
    hashes: np.ndarray

    def also_in(self, other: _Windows) -> _Windows:
        is_shared = np.isin(self.hashes, other.hashes)
        return _Windows(self.starts[is_shared], self.hashes[is_shared])


class _WordSequence:
    """A sequence of word hashes that tracks the remaining candidate start positions for tiles."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self._is_free = np.ones(len(words), bool)
        self._starts = np.arange(len(words))
        self._room = len(words) - self._starts
        powers = np.full(len(words), GOLDEN_RATIO_64).cumprod()
        self._sums = np.concatenate([np.zeros(1, np.uint64), (words * powers).cumsum()])
        self._inverse_powers = np.full(len(words), GOLDEN_RATIO_INVERSE).cumprod()

    def is_free(self, start: np.ndarray | int, length: int) -> np.ndarray:
        """Check whether a window is uncovered. No existing tile is shorter, so the endpoints suffice."""
        return self._is_free[start] & self._is_free[start + length - 1]

    def cover(self, start: int, length: int) -> None:
        self._is_free[start : start + length] = False

    def free_windows(self, length: int) -> _Windows:
        """Return the uncovered candidate windows of the given length with their Karp-Rabin hashes."""
        starts = self._starts[self._room >= length]
        starts = starts[self.is_free(starts, length)]
        sums = self._sums[starts + length] - self._sums[starts]
        return _Windows(starts, sums * self._inverse_powers[starts])

    def narrow_to(self, seeds: np.ndarray, seed_length: int) -> int:
        """Restrict candidates to runs of consecutive seeds and return the maximum possible tile length."""
        run_ends = seeds[np.diff(seeds, append=-1) != 1]
        self._starts, self._room = (
            seeds,
            run_ends[np.searchsorted(run_ends, seeds)] - seeds + seed_length,
        )
        return int(self._room.max(initial=0))


def greedy_string_tiling(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest uncovered match until none has at least ``min_match`` words.

    Ties are broken by earliest position in the item, then by earliest position in the document.
    """
    item = _WordSequence(item_words)
    doc = _WordSequence(doc_words)
    tiles, max_length = [], len(item_words)
    while True:
        item_seeds, doc_seeds = _find_shared_windows(item, doc, min_match)
        max_length = min(
            max_length,
            item.narrow_to(item_seeds.starts, min_match),
            doc.narrow_to(doc_seeds.starts, min_match),
        )
        if max_length < min_match:
            return tiles
        length = _longest_match_length(item, doc, range(max_length, min_match - 1, -1))
        tiles += _mark_tiles(item, doc, length)
        max_length = length - 1


def _find_shared_windows(
    item: _WordSequence, doc: _WordSequence, length: int
) -> tuple[_Windows, _Windows]:
    item_windows = item.free_windows(length)
    doc_windows = doc.free_windows(length).also_in(item_windows)
    return item_windows.also_in(doc_windows), doc_windows


def _longest_match_length(
    item: _WordSequence, doc: _WordSequence, lengths: range
) -> int:
    """Binary search descending ``lengths`` for the longest match. The first usually matches, so try it first."""

    def has_match(length: int) -> bool:
        return (
            len(doc.free_windows(length).also_in(item.free_windows(length)).starts) > 0
        )

    return lengths[
        0 if has_match(lengths[0]) else bisect_left(lengths, True, key=has_match)
    ]


def _mark_tiles(item: _WordSequence, doc: _WordSequence, length: int) -> Iterator[Tile]:
    """Pair each uncovered item window with its first uncovered document match and mark both covered."""
    item_windows, doc_windows = _find_shared_windows(item, doc, length)
    doc_starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(
        doc_windows.starts.tolist(), doc_windows.hashes.tolist()
    ):
        doc_starts_by_hash[window_hash].append(start)
    for start, window_hash in zip(
        item_windows.starts.tolist(), item_windows.hashes.tolist()
    ):
        if not item.is_free(start, length):
            continue
        candidates = doc_starts_by_hash[window_hash]
        words = item.words[start : start + length]
        while candidates and not doc.is_free(candidates[0], length):
            candidates.popleft()
        for doc_start in candidates:
            if (
                doc.is_free(doc_start, length)
                and (doc.words[doc_start : doc_start + length] == words).all()
            ):
                item.cover(start, length)
                doc.cover(doc_start, length)
                yield Tile(start, doc_start, length)
                break
