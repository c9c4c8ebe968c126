"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance, or 3 if the lengths differ by more than 2."""
    if abs(len(a) - len(b)) > 2:
        return 3
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def exact_pagerank(
    nodes: Sequence[int], edges: Mapping[tuple[int, int], int]
) -> dict[int, float]:
    """Compute PageRank with a damping factor of 0.85 by solving the linear system."""
    n = len(nodes)
    index = {node: i for i, node in enumerate(nodes)}
    adj = np.zeros((n, n))
    for (source, target), weight in edges.items():
        adj[index[target], index[source]] = weight
    adj[:, adj.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * adj / adj.sum(axis=0), np.full(n, 0.15 / n)
    )
    return dict(zip(nodes, scores))


def area_under_curve(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Compute ROC AUC: the fraction of (positive, negative) pairs ranked correctly, ties as 0.5."""
    return float(np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2
