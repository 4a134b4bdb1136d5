"""FTRL-proximal logistic regression on sparse features (McMahan et al., 2013)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with L1 and L2 regularization.

    Each feature has learning rate ``alpha / (beta + sqrt(n))``. Its state is ``z``, the adjusted
    sum of gradients, and ``n``, the sum of squared gradients. Its weight is zero while
    ``abs(z) <= l1``.
    """

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute feature weights from the optimizer state."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one sparse example. ``indices`` must be unique."""
        old_z, old_n = z[indices], n[indices]
        weights = self.weights(old_z, old_n)
        gradients = (sigmoid((weights * values).sum()) - label) * values
        new_n = old_n + gradients * gradients
        z[indices] = (
            old_z + gradients - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        n[indices] = new_n


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -margin))
