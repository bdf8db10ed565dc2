"""A BK-tree over 64-bit fingerprints, stored as two arrays so that it can be serialised in a DataFrame row."""

from dataclasses import dataclass

import numpy as np

NUM_DISTANCES = 65


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKTree:
    """A BK-tree stored in breadth-first order. The edge to node ``i + 1`` is ``edges[i] = parent * 65 + distance``.

    This keeps the edges sorted, so a node's children within a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build level by level from one or more distinct fingerprints. The first on each new edge becomes its node."""
        nodes, edges = fingerprints[:1], fingerprints[:0]
        pending = fingerprints[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * NUM_DISTANCES + hamming(pending, nodes[parents])
            new_edges, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_idx, first_idx)
            nodes = np.append(nodes, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(nodes, edges)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs with a Hamming distance of at most ``radius``.

        By the triangle inequality, a query at distance d from a node can only have matches under the edges
        from d - radius to d + radius. All other subtrees are pruned.
        """
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        matched_queries = [query_idx[:0]]
        matched_nodes = [node_idx[:0]]
        while len(query_idx):
            dist = hamming(queries[query_idx], self.nodes[node_idx])
            matched_queries.append(query_idx[dist <= radius])
            matched_nodes.append(node_idx[dist <= radius])
            start = np.searchsorted(
                self.edges, node_idx * NUM_DISTANCES + np.maximum(dist - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                node_idx * NUM_DISTANCES + np.minimum(dist + radius + 1, NUM_DISTANCES),
            )
            num_children = end - start
            query_idx = np.repeat(query_idx, num_children)
            node_idx = np.arange(1, len(query_idx) + 1) + np.repeat(
                end - np.cumsum(num_children), num_children
            )
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)
