"""Byte-level suffix automata and vectorized greedy parsing of text batches against them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from millrace.llm.batches import lengths_to_offsets, offsets_to_row_indices

# Texts are split into blocks of BLOCK_BYTES that are parsed in lockstep, each after a warm-up on the
# last WARMUP_BYTES of the previous block. Neither setting affects results.
BLOCK_BYTES = 384
WARMUP_BYTES = 64
# Packed table entries use 24 bits for the state, which is enough for a source of this size.
MAX_SOURCE_BYTES = 1024 * 1024


def build_suffix_automaton(source: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton whose paths from state 0 are exactly the substrings of ``source``.

    Uses the online linear-time construction of the minimal automaton (Blumer et al., 1985).
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in source:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


def build_packed_automaton(source: bytes) -> np.ndarray:
    """Build a suffix automaton as a cache-friendly transition table with a few entries per source byte.

    Each state has a unique base offset, which is 0 for the initial state. Its transition on a byte
    is stored at ``base + byte``, with the target state's base in the upper 24 bits and the byte
    itself in the lower 8.
    """
    if len(source) > MAX_SOURCE_BYTES:
        raise ValueError(f"an automaton takes at most {MAX_SOURCE_BYTES} bytes of text")
    transitions = build_suffix_automaton(source)
    is_occupied = bytearray(2**24)
    bases = []
    used_bases = set()
    cursor = 0
    for edges in transitions:
        min_byte = min(edges, default=0)
        base = is_occupied.find(0, max(cursor, min_byte)) - min_byte
        while base in used_bases or any(is_occupied[base + byte] for byte in edges):
            base = is_occupied.find(0, base + min_byte + 1) - min_byte
        for byte in edges:
            is_occupied[base + byte] = 1
        bases.append(base)
        used_bases.add(base)
        cursor = max(cursor + 1, base + min_byte - 16)
    # 0xFF never occurs in valid UTF-8, so it is a safe sentinel for empty entries.
    table = np.full(max(bases) + 256, 0xFF, np.uint32)
    for base, edges in zip(bases, transitions):
        for byte, target in edges.items():
            table[base + byte] = bases[target] << 8 | byte
    return table


class _GreedyParser:
    """Greedy parser in which each byte extends the current phrase if possible, or starts a new one."""

    def __init__(self, table: np.ndarray) -> None:
        self.no_phrase = np.uint32(len(table))
        has_transition = table[:256] & 0xFF == np.arange(256)
        self._first_step = np.where(has_transition, table[:256] >> 8, self.no_phrase)
        self._table = np.concatenate([table, np.full(256, 0xFF, np.uint32)])

    def walk_all(self, states: np.ndarray, steps: Sequence[np.ndarray]) -> np.ndarray:
        """Advance ``states`` in place and count new phrases. A step of n bytes advances the first n."""
        counts = np.zeros(len(states), np.uint16)
        for symbols in steps:
            active = slice(len(symbols))
            entries = self._table.take(states[active] + symbols)
            is_new_phrase = entries.astype(np.uint8) != symbols
            states[active] = np.where(
                is_new_phrase, self._first_step.take(symbols), entries >> 8
            )
            counts[active] += is_new_phrase
        return counts

    def walk_one(self, state: int, symbols: bytes) -> tuple[int, int]:
        """Parse ``symbols`` from ``state`` and return the final state and the number of new phrases."""
        table = self._table.data
        root_transitions = self._first_step.data
        count = 0
        for byte in symbols:
            entry = table[state + byte]
            if entry & 0xFF == byte:
                state = entry >> 8
            else:
                state, count = root_transitions[byte], count + 1
        return state, count


class TextBlocks:
    """UTF-8 texts split into blocks so that one vectorized operation advances every block by a byte.

    Parses that start at different offsets usually converge within a few phrases, so a warm-up
    predicts each block's start state. The few mispredicted blocks are reparsed. The counts therefore
    match a sequential pass over each full text, and the total work stays linear.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._data, self._texts = data, len(offsets) - 1
        block_offsets = lengths_to_offsets(-(-np.diff(offsets) // BLOCK_BYTES))
        self._owners = row_indices = offsets_to_row_indices(block_offsets)
        block_numbers = np.arange(len(row_indices)) - block_offsets[row_indices]
        self._starts = offsets[row_indices] + block_numbers * BLOCK_BYTES
        self._ends = np.minimum(offsets[row_indices + 1], self._starts + BLOCK_BYTES)
        self._later = np.flatnonzero(block_numbers)
        boundaries = self._starts[self._later]
        self._run_up = [data[boundaries + step] for step in range(-WARMUP_BYTES, 0)]
        self._longest_first = np.argsort(self._starts - self._ends, kind="stable")
        starts = self._starts[self._longest_first]
        ends = self._ends[self._longest_first]
        active_counts = np.searchsorted(
            starts - ends, -np.arange((ends - starts).max(initial=0))
        )
        self._steps = [
            data[starts[:count] + step] for step, count in enumerate(active_counts)
        ]

    def phrases(self, table: np.ndarray) -> np.ndarray:
        """Count the phrases in each text's greedy longest-match parse against the automaton.

        A byte that does not occur in the automaton counts as its own phrase.
        """
        parser = _GreedyParser(table)
        continuation_blocks = self._later
        order = self._longest_first
        start_states = np.full(len(order), parser.no_phrase)
        predicted = start_states[continuation_blocks]
        parser.walk_all(predicted, self._run_up)
        start_states[continuation_blocks] = predicted
        states = start_states[order]
        end_states = np.empty_like(start_states)
        counts = np.empty(len(order), int)
        counts[order] = parser.walk_all(states, self._steps)
        end_states[order] = states
        start_states = start_states.tolist()
        end_states = end_states.tolist()
        for block in continuation_blocks.tolist():
            if start_states[block] != end_states[block - 1]:
                symbols = self._data[self._starts[block] : self._ends[block]].tobytes()
                end_states[block], counts[block] = parser.walk_one(
                    end_states[block - 1], symbols
                )
        return np.bincount(self._owners, counts, self._texts)
