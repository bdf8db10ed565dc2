"""A k-d tree over mixed numeric and categorical coordinates, and k-nearest-neighbour search within one block.

Bounding boxes prune poorly on categorical coordinates, so a block is not searched with a single tree. Instead, it is
grouped by every subset of categorical columns that two points could match on, largest subsets first. The excluded
columns add a known mismatch penalty, which prunes most queries from the later, coarser grouping sets and leaves the
rest with a small search radius.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np

# Relative tolerance on bounds, so that rounding errors never prune a true neighbour.
_EPSILON = 1e-12
_LEAF = -1
MAX_LEAF_POINTS = 192
# Groups too small for a tree are compared in batches of roughly this many points.
QUERY_BATCH_SIZE = 96
# Building a tree costs about as much as a brute-force search for this many queries.
MIN_QUERIES_FOR_TREE = 256
PAIRS_PER_BATCH = 2**17
# Each categorical column doubles the number of grouping sets. Columns beyond this limit are handled by the trees.
MAX_GROUPED_CATEGORIES = 4
# Cells track category codes modulo this value, so their metadata stays small regardless of cardinality.
CATEGORY_SLOTS = 2048
SPLIT_SAMPLE_SIZE = 512


@dataclass(frozen=True)
class DistanceMetric:
    """Squared Euclidean distance on the first ``numerics`` coordinates, plus ``mismatch`` per differing category."""

    numerics: int
    mismatch: float

    def squared(self, diffs: np.ndarray) -> np.ndarray:
        """Return each row's squared distance. Summation order is fixed, so equal rows give bit-identical results."""
        total = self.mismatch * np.count_nonzero(
            diffs[:, self.numerics :], axis=1
        ).astype(float)
        for column in np.square(diffs[:, : self.numerics]).T:
            total += column
        return total

    def least(
        self, points: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the squared distance from each point to a bounding box."""
        diffs = np.maximum(points, low)
        np.minimum(diffs, high, out=diffs)
        diffs -= points
        np.square(diffs, out=diffs)
        diffs[:, self.numerics :] = diffs[:, self.numerics :] > 0
        return (
            diffs
            @ np.where(np.arange(len(low)) < self.numerics, 1, self.mismatch)
            * (1 - _EPSILON)
        )

    def estimates(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return pairwise squared distances, estimated with one matrix product, and a bound on their error."""
        a = left[:, : self.numerics]
        b = right[:, : self.numerics]
        a_squared, b_squared = (np.einsum("ij,ij->i", side, side) for side in (a, b))
        distances = np.column_stack([a, a_squared, np.ones(len(a))]) @ np.vstack(
            [-2 * b.T, np.ones(len(b)), b_squared]
        )
        for left_codes, right_codes in zip(
            left[:, self.numerics :].T, right[:, self.numerics :].T
        ):
            distances += self.mismatch * (left_codes[:, None] != right_codes)
        return distances, _EPSILON * (
            a_squared.max() + b_squared.max() + self.mismatch * left.shape[1]
        )

    def spreads(self, points: np.ndarray) -> np.ndarray:
        """Return each coordinate's mean contribution to the pairwise squared distance."""
        frequencies = (
            np.unique(codes, return_counts=True)[1] / len(codes)
            for codes in points[:, self.numerics :].T
        )
        variances = (points[:, : self.numerics] - points[0, : self.numerics]).var(
            axis=0
        )
        return np.append(
            2 * variances, [self.mismatch * (1 - freq @ freq) for freq in frequencies]
        )


def _find_balanced_split(column: np.ndarray) -> float:
    """Return the threshold that splits a non-constant column most evenly. Values equal to it go left."""
    values, counts = np.unique(column, return_counts=True)
    return values[np.abs(np.cumsum(counts[:-1]) - len(column) / 2).argmin()]


class KDTree:
    """A k-d tree that splits on the axis of greatest spread until each cell (leaf) has at most ``most`` points.

    Nodes are numbered depth-first, and a cell's id is its node number.
    """

    def __init__(self, metric: DistanceMetric, points: np.ndarray, most: int):
        self.metric = metric
        self._axes, self._cuts, self._rights = [], [], {}
        stack = [(points, None)]
        while stack:
            node_points, right_child_of = stack.pop()
            self._rights[right_child_of] = node = len(self._axes)
            axis, threshold = (
                self._halving(node_points) if len(node_points) > most else (_LEAF, 0.0)
            )
            self._axes.append(axis)
            self._cuts.append(threshold)
            if axis != _LEAF:
                is_left = node_points[:, axis] <= threshold
                stack += [(node_points[~is_left], node), (node_points[is_left], None)]
        self._lows = np.full((len(self._axes), points.shape[1]), np.inf)
        self._highs = -self._lows

    def _halving(self, points: np.ndarray) -> tuple[int, float]:
        spreads = self.metric.spreads(points)
        if not spreads.any():
            return _LEAF, 0.0
        return int(spreads.argmax()), _find_balanced_split(points[:, spreads.argmax()])

    def enclose(self, boxes: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Set the bounding box of each cell's actual contents and propagate it up the tree, for :meth:`within`."""
        for node in reversed(range(len(self._axes))):
            if self._axes[node] != _LEAF:
                children = [node + 1, self._rights[node]]
                self._lows[node], self._highs[node] = self._lows[children].min(
                    0
                ), self._highs[children].max(0)
            elif node in boxes:
                self._lows[node], self._highs[node] = boxes[node]

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        cells = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            cells[rows] = node
            if len(rows) and self._axes[node] != _LEAF:
                is_left = points[rows, self._axes[node]] <= self._cuts[node]
                stack += [
                    (node + 1, rows[is_left]),
                    (self._rights[node], rows[~is_left]),
                ]
        return cells

    def within(
        self, points: np.ndarray, reach: np.ndarray, penalty: float = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the points that may be within squared distance ``reach`` of it.

        ``penalty`` is added to every distance. The caller may shrink ``reach`` in place during iteration.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if self._lows[node, 0] == np.inf:
                continue
            lower_bounds = self.metric.least(
                points.take(rows, 0), self._lows[node], self._highs[node]
            )
            rows = rows[lower_bounds + penalty * (1 - _EPSILON) <= reach[rows]]
            if len(rows) and self._axes[node] == _LEAF:
                yield node, rows
            elif len(rows):
                stack += [(node + 1, rows), (self._rights[node], rows)]


class SpatialPartitioner(KDTree):
    """A k-d tree whose cells are distributed across executors, so a query is replicated to every cell it searches.

    Cells also track their integer category codes, and splits are chosen to maximise the separation between the two
    sides. This often favours a categorical axis, which adds a full ``mismatch`` to every pair across the split.
    """

    def __init__(self, metric: DistanceMetric, points: np.ndarray, most: int):
        super().__init__(metric, points, most)
        self._held: dict[int, np.ndarray] = {}

    def _slots(self, points: np.ndarray) -> np.ndarray:
        return points[:, self.metric.numerics :].astype(np.int64) % CATEGORY_SLOTS

    @staticmethod
    def _marked(slots: Sequence[Sequence[int]]) -> np.ndarray:
        slot_mask = np.zeros((len(slots), CATEGORY_SLOTS), bool)
        for column_mask, column_slots in zip(slot_mask, slots):
            column_mask[column_slots] = True
        return slot_mask

    def _least(
        self,
        points: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        slot_mask: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on each point's squared distance to a box with the categories in ``slot_mask``."""
        num_numeric = self.metric.numerics
        mismatches = np.count_nonzero(
            ~slot_mask[np.arange(len(slot_mask)), self._slots(points)], axis=1
        )
        box_distances = self.metric.least(
            points[:, :num_numeric], low[:num_numeric], high[:num_numeric]
        )
        return box_distances + self.metric.mismatch * mismatches * (1 - _EPSILON)

    def _parting(self, points: np.ndarray, axis: int) -> float:
        """Score a split on ``axis`` by mean distance to the other side, down-weighting outliers and uneven splits."""
        is_left = points[:, axis] <= _find_balanced_split(points[:, axis])
        sides = points[is_left], points[~is_left]
        distances = [
            self._least(
                side,
                opposite.min(0),
                opposite.max(0),
                self._marked(self._slots(opposite).T),
            )
            for side, opposite in (sides, sides[::-1])
        ]
        return np.sqrt(np.concatenate(distances)).mean() * is_left.var()

    def _halving(self, points: np.ndarray) -> tuple[int, float]:
        sample = points[:: math.ceil(len(points) / SPLIT_SAMPLE_SIZE)]
        varying_axes = np.flatnonzero(np.ptp(sample, axis=0)).tolist()
        if not varying_axes:
            return super()._halving(points)
        axis = max(varying_axes, key=partial(self._parting, sample))
        return axis, _find_balanced_split(points[:, axis])

    def hold(self, slots: dict[int, Sequence[Sequence[int]]]) -> None:
        """Record the category codes, modulo ``CATEGORY_SLOTS``, of every cell that has a bounding box."""
        self._held = {
            cell: self._marked(cell_slots) for cell, cell_slots in slots.items()
        }

    def within(
        self, points: np.ndarray, reach: np.ndarray, penalty: float = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        for cell, rows in super().within(points, reach, penalty):
            lower_bounds = self._least(
                points.take(rows, 0),
                self._lows[cell],
                self._highs[cell],
                self._held[cell],
            )
            yield cell, rows[lower_bounds + penalty * (1 - _EPSILON) <= reach[rows]]


def _group_indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(order, starts[1:])))


def _iter_grouping_sets(categories: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each subset of columns, largest first, yield the number of excluded columns and each row's group id."""
    num_columns = categories.shape[1]
    ranks = [np.unique(codes, return_inverse=True)[1] for codes in categories.T]
    groups = {(): np.zeros(len(categories), np.int64)}
    for size in range(1, num_columns + 1):
        for *prefix, last in combinations(range(num_columns), size):
            composite_keys = groups[*prefix] * len(categories) + ranks[last]
            groups[*prefix, last] = np.unique(composite_keys, return_inverse=True)[1]
    return (
        (num_columns - len(subset), group_ids)
        for subset, group_ids in reversed(groups.items())
    )


class _NeighbourSearch:
    """Search state: each query's nearest neighbours so far and its remaining squared search radius, ``reach``.

    Queries and candidates are rows of one matrix, queries first. The last ``num_grouped`` columns are the categorical
    grouping columns. To avoid duplicates, a pair is accepted only in the grouping set of exactly its matching columns.
    """

    def __init__(
        self,
        metric: DistanceMetric,
        k: int,
        ids: np.ndarray,
        points: np.ndarray,
        reach: np.ndarray,
        num_grouped: int,
    ):
        self.metric = metric
        self.k = k
        self.ids = ids
        self.points = points
        self.reach = reach.copy()
        self.ungrouped = np.ascontiguousarray(
            points[:, : points.shape[1] - num_grouped]
        )
        self.distances = np.full((len(reach), k), np.inf)
        self.found = np.zeros((len(reach), k), np.int64)

    def in_groups(self, groups: np.ndarray, mismatches: int) -> None:
        """Search each query's own group, skipping queries whose radius is below the penalty for ``mismatches``."""
        group_sizes = np.bincount(groups[len(self.reach) :], minlength=len(groups))
        queries = np.flatnonzero(self.reach >= self.metric.mismatch * mismatches)
        queries = queries[group_sizes[groups[queries]] > 0]
        group_sizes[np.bincount(groups[queries], minlength=len(groups)) == 0] = 0
        candidates = np.flatnonzero(group_sizes[groups[len(self.reach) :]]) + len(
            self.reach
        )

        is_large = group_sizes > QUERY_BATCH_SIZE
        batch_ids = np.where(
            is_large,
            ~np.arange(len(groups)),
            np.cumsum(group_sizes * ~is_large) // QUERY_BATCH_SIZE,
        )[groups]
        members = _group_indices_by_key(batch_ids[candidates])
        for batch_id, batch_queries in _group_indices_by_key(
            batch_ids[queries]
        ).items():
            batch_queries = queries[batch_queries]
            batch_candidates = candidates[members[batch_id]]
            if (
                len(batch_candidates) > MAX_LEAF_POINTS
                and len(batch_queries) > MIN_QUERIES_FOR_TREE
            ):
                self._through_tree(batch_queries, batch_candidates, mismatches)
            else:
                self._compare(
                    batch_queries,
                    batch_candidates,
                    mismatches,
                    groups if batch_id >= 0 else None,
                )

    def _through_tree(
        self, queries: np.ndarray, candidates: np.ndarray, mismatches: int
    ) -> None:
        query_points = self.ungrouped.take(queries, 0)
        points = self.ungrouped.take(candidates, 0)
        tree = KDTree(self.metric, points, MAX_LEAF_POINTS)
        members = {
            cell: candidates[indices]
            for cell, indices in _group_indices_by_key(tree.homes(points)).items()
        }
        boxes = {
            cell: (self.ungrouped[rows].min(0), self.ungrouped[rows].max(0))
            for cell, rows in members.items()
        }
        tree.enclose(boxes)
        for cell, rows in members.items():
            # An oversized leaf contains only identical points, so only the lowest ids can win the tie-break.
            if len(rows) > MAX_LEAF_POINTS:
                members[cell] = rows[np.argsort(self.ids[rows])[: self.k + 1]]

        query_cells = tree.homes(query_points)
        for cell, query_indices in _group_indices_by_key(query_cells).items():
            self._compare(queries[query_indices], members[cell], mismatches)
        reach = self.reach[queries]
        for cell, query_indices in tree.within(
            query_points, reach, self.metric.mismatch * mismatches
        ):
            self._compare(
                queries[query_indices[query_cells[query_indices] != cell]],
                members[cell],
                mismatches,
            )
            reach[query_indices] = self.reach[queries[query_indices]]

    def _compare(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        mismatches: int,
        groups: np.ndarray | None = None,
    ) -> None:
        """Compare ``queries`` with ``candidates`` by brute force, within the same group if ``groups`` is given."""
        points = self.ungrouped.take(candidates, 0)
        penalty = self.metric.mismatch * mismatches
        batch_size = max(PAIRS_PER_BATCH // len(candidates), 16)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            estimates, tolerance = self.metric.estimates(
                self.ungrouped.take(batch, 0), points
            )
            tolerance += _EPSILON * penalty
            in_range = estimates <= (self.reach[batch] - penalty + tolerance)[:, None]
            if groups is not None:
                in_range &= groups[batch, None] == groups[candidates]
            if np.count_nonzero(in_range) > 2 * self.k * len(batch):
                cutoffs = np.partition(
                    np.where(in_range, estimates, np.inf), self.k, axis=1
                )[:, self.k]
                in_range &= estimates <= (cutoffs + 2 * tolerance)[:, None]
            query_indices, candidate_indices = np.divmod(
                np.flatnonzero(in_range), len(candidates)
            )
            self._take(batch[query_indices], candidates[candidate_indices], mismatches)

    def _take(
        self, queries: np.ndarray, candidates: np.ndarray, mismatches: int
    ) -> None:
        """Compute exact distances for the given pairs and update each query's top ``k`` neighbours."""
        diffs = self.points.take(queries, 0) - self.points.take(candidates, 0)
        in_grouping_set = (
            np.count_nonzero(diffs[:, self.ungrouped.shape[1] :], axis=1) == mismatches
        )
        valid_pairs = np.flatnonzero(
            in_grouping_set & (self.ids[queries] != self.ids[candidates])
        )
        if not len(valid_pairs):
            return
        affected = np.unique(queries[valid_pairs])
        pair_queries = np.append(np.repeat(affected, self.k), queries[valid_pairs])
        distances = np.append(
            self.distances[affected], self.metric.squared(diffs[valid_pairs])
        )
        ids = np.append(self.found[affected], self.ids[candidates[valid_pairs]])
        order = np.lexsort((ids, distances, pair_queries))
        top_k = order[
            np.searchsorted(pair_queries[order], affected)[:, None] + np.arange(self.k)
        ]
        self.distances[affected], self.found[affected] = distances[top_k], ids[top_k]
        self.reach[affected] = np.minimum(
            self.reach[affected], self.distances[affected, -1]
        )


def find_nearest_in_block(
    metric: DistanceMetric,
    k: int,
    ids: np.ndarray,
    points: np.ndarray,
    query_ids: np.ndarray,
    query_points: np.ndarray,
    reach: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and ids of each query's ``k`` nearest neighbours within ``reach``.

    Self-matches are excluded, and ties go to the smaller id. Results are padded to ``k`` with infinite distances.
    """
    all_points = np.vstack([query_points, points])
    num_grouped = min(points.shape[1] - metric.numerics, MAX_GROUPED_CATEGORIES)
    search = _NeighbourSearch(
        metric, k, np.append(query_ids, ids), all_points, reach, num_grouped
    )
    for mismatches, groups in _iter_grouping_sets(
        all_points[:, all_points.shape[1] - num_grouped :]
    ):
        search.in_groups(groups, mismatches)
    return search.distances, search.found
