"""Map-side step of connected components: collapse each partition's edges into star graphs."""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With Spark's default of 10,000 rows per Arrow batch, a task buffers up to a million edges.
_MAX_BUFFERED_BATCHES = 100


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest id in its connected component."""
    parent = np.arange(num_nodes)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def collapse_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce edges ``(a, b, a_rank, b_rank)`` to star graphs with the same connectivity.

    The input is processed in chunks. Each chunk yields one ``(node, leader, rank)`` row per node,
    linking it to the lowest-ranked node of its connected component within that chunk.
    """
    while buffered_batches := list(itertools.islice(batches, _MAX_BUFFERED_BATCHES)):
        edges = pa.Table.from_batches(buffered_batches)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(ranks)
        src, dst = np.split(np.argsort(rank_order)[codes], 2)
        roots = rank_order[label_connected_components(src, dst, len(ranks))]
        yield pa.record_batch(
            [
                endpoints.dictionary.take(rank_order),
                endpoints.dictionary.take(roots),
                ranks[roots],
            ],
            names=["node", "leader", "rank"],
        )
