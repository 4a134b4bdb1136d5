"""Set similarity search over a bounded number of sets, using a prefix tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from millrace.llm.batches import lengths_to_offsets, offsets_to_row_indices


class OrderedSets:
    """Sets with a global item order, stored as both rank arrays and bitmaps.

    Items unique to one set cannot contribute to an overlap, so they count only toward its size.
    """

    def __init__(
        self, items: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> None:
        _, inverse, counts = np.unique(items, return_inverse=True, return_counts=True)
        is_shared = (counts > 1)[inverse]
        ranks = lengths_to_offsets(counts > 1)[inverse[is_shared]]
        offsets = lengths_to_offsets(is_shared)[offsets]
        self.sizes, self.lengths = sizes, np.diff(offsets)
        self.ranks = [ranks[start:end] for start, end in pairwise(offsets.tolist())]
        self._bits = np.zeros((len(sizes), ranks.max(initial=0) // 64 + 1), np.uint64)
        np.add.at(
            self._bits, (offsets_to_row_indices(offsets), ranks >> 6), _bit_mask(ranks)
        )
        self._up_to_word = np.bitwise_count(self._bits).cumsum(axis=1, dtype=np.int32)

    def overlaps(self, set_indices: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Count how many of ``ranks`` (sorted ascending) each selected set contains."""
        words = ranks >> 6
        word_starts = np.flatnonzero(np.diff(words, prepend=-1))
        masks = np.add.reduceat(_bit_mask(ranks), word_starts)
        return np.bitwise_count(
            self._bits[set_indices[:, None], words[word_starts]] & masks
        ).sum(1, int)

    def remaining(self, set_indices: np.ndarray, rank: int) -> np.ndarray:
        """Count the items after ``rank`` in each selected set."""
        word, bit = divmod(int(rank), 64)
        remaining_in_word = np.bitwise_count(self._bits[set_indices, word] >> bit >> 1)
        return (
            self.lengths[set_indices]
            - self._up_to_word[set_indices, word]
            + remaining_in_word
        )


class PrefixTree:
    """A compressed trie over selected sets. Each node is a range of the lexicographically sorted sets."""

    def __init__(self, sets: OrderedSets, set_indices: Sequence[int]) -> None:
        self._sets = sets
        self._stored = np.array(
            sorted(set_indices, key=lambda i: sets.ranks[i].astype(">u4").tobytes())
        )
        self._common = np.array(
            [
                _common_prefix_length(sets.ranks[a], sets.ranks[b])
                for a, b in pairwise(self._stored)
            ],
            int,
        )

    def matches(
        self, probes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each matched set's index, the probes similar to it, and their overlap counts.

        All probes traverse the trie together, so the overlap with a common prefix is computed once
        per subtree. A probe is pruned from a subtree if it would miss the threshold against the
        smallest set there even if all remaining items of the probe or of the longest set matched.
        """
        sets = self._sets
        stack = [(0, len(self._stored), 0, probes, np.zeros(len(probes), int))]
        while stack and len(self._stored):
            low, high, depth, candidates, overlaps = stack.pop()
            subtree = self._stored[low:high]
            prefix_lengths = self._common[low : high - 1]
            prefix_end = prefix_lengths.min(initial=sets.lengths[subtree[0]])
            max_remaining = sets.lengths[subtree].max() - prefix_end
            if prefix_end > depth:
                edge = sets.ranks[subtree[0]][depth:prefix_end]
                overlaps = overlaps + sets.overlaps(candidates, edge)
                max_remaining = max_remaining and np.minimum(
                    max_remaining, sets.remaining(candidates, edge[-1])
                )
            total_size = sets.sizes[candidates] + sets.sizes[subtree].min()
            can_match = (100 + percent) * (
                overlaps + max_remaining
            ) >= percent * total_size
            candidates, overlaps = candidates[can_match], overlaps[can_match]
            if not len(candidates):
                continue
            if len(subtree) == 1:
                yield int(subtree[0]), candidates, overlaps
            else:
                child_bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(prefix_lengths == prefix_end)),
                    high,
                ]
                stack += [
                    (a, b, prefix_end, candidates, overlaps)
                    for a, b in pairwise(child_bounds)
                ]


def _bit_mask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks & 63).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length
