"""Connected components: merge within each task, emitting at most one edge per row, before merging across tasks."""

import numpy as np
import pyarrow as pa

LINK_SCHEMA = "a BIGINT, b BIGINT"


class Forest:
    """Disjoint-set (union-find) forest over the given nodes, which are addressed by array index."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots[left]
            right = self._roots[right]
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each node to the smallest node in its set, excluding self-loops."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        min_nodes = min_nodes[self._roots]
        has_edge = min_nodes != self._nodes
        return pa.record_batch({"a": self._nodes[has_edge], "b": min_nodes[has_edge]})
