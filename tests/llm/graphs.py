"""Naive reference implementation of connected components."""

from __future__ import annotations

from collections.abc import Iterable


def component_labels(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node in `range(num_nodes)` with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
