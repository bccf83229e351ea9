"""The per-partition step of the connected components algorithm."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_EDGES_PER_BATCH = 2_000_000


def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges (`id_a`, `id_b`, `ticket_a`, `ticket_b`) into (`id`, `root`) rows, using a bounded buffer."""
    buffer, n_buffered_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_edges += len(batch)
        if n_buffered_edges >= MAX_EDGES_PER_BATCH:
            yield _find_roots(pa.concat_batches(buffer))
            buffer, n_buffered_edges = [], 0
    if n_buffered_edges:
        yield _find_roots(pa.concat_batches(buffer))


def _find_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to its root: the node with the lowest hash in its connected component of `edges`."""
    ids = pa.concat_arrays([edges["id_a"], edges["id_b"]])
    hash_order = np.argsort(np.concatenate([edges["ticket_a"], edges["ticket_b"]]))
    nodes = ids.take(hash_order).dictionary_encode()
    node_indices = np.empty(len(ids), np.int64)
    node_indices[hash_order] = nodes.indices
    root = label_connected_components(
        *node_indices.reshape(2, -1), len(nodes.dictionary)
    )
    return pa.record_batch(
        {"id": nodes.dictionary, "root": nodes.dictionary.take(root)}
    )


def label_connected_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each zero-indexed node with the lowest index in its component, given edges from `left` to `right`."""
    parent = np.arange(n_nodes)
    while (is_unmerged := parent[left] != parent[right]).any():
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent
