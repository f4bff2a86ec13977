"""Reduce a batch of graph edges to a minimal set with the same connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

EDGES_PER_BATCH = 2_000_000


def contract_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``(high, low)`` edges with one from each node to its local component's minimum."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += batch.num_rows
        if num_edges >= EDGES_PER_BATCH:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["high"].to_numpy(), edges["low"].to_numpy()])
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    high, low = np.split(node_idx, 2)
    root = np.arange(len(nodes))
    while len(high):
        np.minimum.at(root, np.maximum(high, low), np.minimum(high, low))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[high] != root[low]
        high = root[high[roots_differ]]
        low = root[low[roots_differ]]
    is_child = nodes != nodes[root]
    return pa.RecordBatch.from_pydict(
        {"high": nodes[is_child], "low": nodes[root[is_child]]}
    )
