"""The best rows of each group, in memory."""

from __future__ import annotations

import numpy as np


def best_of_each(group: np.ndarray, score: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's ``k`` highest scores, best first; equal scores go to the smaller name."""
    order = np.lexsort((name, -score, group))
    groups = group[order]
    return order[np.arange(len(order)) - np.searchsorted(groups, groups) < k]
