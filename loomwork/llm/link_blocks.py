"""Links within one task's block, from boolean matrices of matching pairs."""

from __future__ import annotations

import numpy as np


def spanning_labels(n: int, hits: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over pairs given in parts."""
    label = np.arange(n)
    while True:
        before = label.copy()
        for a, b in hits:
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label
