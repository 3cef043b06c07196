"""Union-find over arrays, for links found within one task."""

from __future__ import annotations

import numpy as np


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each item's smallest known partner) after joining ``a[i]`` with ``b[i]``."""
    while True:
        apart = labels[a] != labels[b]
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
