"""Partition-local union-find that reduces the edge count while preserving connectivity."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

MAX_EDGES_PER_BATCH = 1_000_000


def collapse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each ``node`` to the smallest id (``other``) in its component, within bounded batches of edges."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= MAX_EDGES_PER_BATCH:
            yield _build_spanning_forest(pd.concat(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _build_spanning_forest(pd.concat(buffer))


def _build_spanning_forest(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, indices = np.unique(
        np.concatenate([edges["node"], edges["other"]]), return_inverse=True
    )
    left, right = np.split(indices, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "other": nodes[root]})[
        root != np.arange(len(nodes))
    ]
