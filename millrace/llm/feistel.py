"""Keyed pseudorandom permutations over integer ranges of arbitrary size."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of any finite range. Use ``step=-1`` for the inverse.

    A Feistel network defines a key-dependent ordering of the range, and each value maps to its
    successor in that ordering. There are no fixed points unless the range has only one value.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute a value in ``range(size)``. Each tweak selects an independent permutation."""
        hasher = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}/{size}/".encode()
        )
        position = _cycle_walk(value, size, hasher, forward=True)
        return _cycle_walk((position + self.step) % size, size, hasher, forward=False)

    def fields(self, values: Sequence, domains: Sequence[Sequence], tweak: str) -> list:
        """Jointly permute values, each within its domain. Every output depends on all inputs."""
        rank = 0
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


def _cycle_walk(value: int, size: int, hasher, forward: bool) -> int:
    """Encrypt or decrypt over the smallest enclosing square domain until the result is in range.

    This is the cycle-walking construction of Black and Rogaway (2002).
    """
    modulus = math.isqrt(size - 1) + 1

    def round_function(round_index: int, half: int) -> int:
        state = hasher.copy()
        state.update(f"{round_index}/{half}".encode())
        return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16))

    while True:
        left, right = divmod(value, modulus)
        if forward:
            for round_index in range(NUM_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        else:
            for round_index in reversed(range(NUM_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        value = left * modulus + right
        if value < size:
            return value
