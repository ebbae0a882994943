"""The partition-local step of connected components, which contracts edges into star graphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offermill.session import pickle_module_by_value


def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges independently."""
    for batch in batches:
        yield from _contract_to_stars(pa.Table.from_batches([batch])).to_batches()


def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract all edges of a partition in memory. The caller must bound the partition size."""
    all_batches = list(batches)
    if all_batches:
        yield from _contract_to_stars(pa.Table.from_batches(all_batches)).to_batches()


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Return an edge from each non-root node to the smallest node of its connected component in ``edges``."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    left, right = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("node", "root")
    )
    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while not np.array_equal(root[left], root[right]):
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(root, root[root]):
            root = root[root]
    non_roots = np.flatnonzero(root != node_indices)
    return pa.table(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )


pickle_module_by_value(__name__)
