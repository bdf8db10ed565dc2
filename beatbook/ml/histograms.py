"""Level-wise, histogram-based decision tree training on compact blocks, following MLlib's split rules.

Each row has one code per input: a category index or a bin index. One histogram of an input's codes gives the sums
for all its splits, so the cost per row is independent of cardinality. Callers round their values so that every sum
is exact. The trees are therefore independent of partitioning, and ties are broken by the lowest slot index.
"""

import threading
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode

from beatbook.ml import compact
from beatbook.ml.bundles import UnbundledCodes
from beatbook.ml.compact import Rows, Shape
from beatbook.workspace import create_local_df, ship_library

MIN_SAMPLED_FOR_BINS = 10_000
# Masking a whole column is faster than indexing into it, unless fewer than this fraction of rows are selected.
MIN_MASKED_SHARE = 1 / 24
_NODE_SCHEMA = """
    treeID INT, nodeData STRUCT<
        id: INT, prediction: DOUBLE, impurity: DOUBLE, impurityStats: ARRAY<DOUBLE>, rawCount: BIGINT, gain: DOUBLE,
        leftChild: INT, rightChild: INT,
        split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, numCategories: INT>>
"""

# The inputs to compute histograms for, each with its category indices, or None for all its splits.
HistogramRequest = list[tuple[int, list[int] | None]]

_binned_cache: WeakKeyDictionary[DataFrame, tuple[threading.Lock, dict]] = (
    WeakKeyDictionary()
)
_binned_cache_lock = threading.Lock()


class DictionaryEncoded(NamedTuple):
    """Per-row values stored as indices into a ``table`` of distinct values."""

    table: np.ndarray
    of_row: np.ndarray

    def take(self, rows: np.ndarray) -> np.ndarray:
        return self.table.take(
            self.of_row if len(rows) == len(self.of_row) else self.of_row.take(rows)
        )


class InvertedIndex(list):
    """Per-row codes for each input, with a lazily built index from category to row indices."""

    def __init__(self, codes: list[np.ndarray]):
        super().__init__(codes)
        self._by_place: dict[int, list[np.ndarray]] = {}

    def by_place(self, column: int, size: int) -> list[np.ndarray]:
        if column not in self._by_place:
            end_offsets = np.bincount(self[column], minlength=size).cumsum()
            self._by_place[column] = np.split(
                self[column].argsort(kind="stable"), end_offsets
            )
        return self._by_place[column]


class TreeSample(NamedTuple):
    """One tree's training sample within a block, selected by the ``rows`` mask. Weights default to 1.

    Given row indices, ``weights.take`` returns their weights and ``values`` returns weight times target.
    If ``codes`` is an :class:`InvertedIndex`, ``weights`` and ``all_values`` hold an integer for every row.
    """

    codes: list[np.ndarray] | UnbundledCodes
    rows: np.ndarray
    weights: np.ndarray | DictionaryEncoded | None
    values: Callable[[np.ndarray], np.ndarray]
    all_values: np.ndarray | None = None


@dataclass(eq=False, slots=True)
class Node:
    """A tree node. Rows go to the right child if ``column`` equals ``code`` (categorical) or exceeds it (numeric)."""

    weight: float = 0.0
    total: float = 0.0
    gain: float = -1.0
    column: int = -1
    code: int = -1
    is_flag: bool = False
    children: tuple["Node", ...] = ()
    asked: HistogramRequest | None = None

    @property
    def mean(self) -> float:
        return self.total / self.weight if self.weight else 0.0

    def walk(self) -> Iterator["Node"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def reach(
        self,
        codes: list[np.ndarray] | UnbundledCodes,
        rows: np.ndarray,
        only_asked: bool = False,
        masks: bool = False,
    ) -> Iterator[tuple["Node", np.ndarray]]:
        """Yield each leaf with the indices of the rows routed to it. ``rows`` is a boolean mask or an index array.

        If ``masks`` is set, leaves with many rows get a boolean mask instead of indices.
        """
        if only_asked and not (self.children or self.asked):
            return
        allow_mask = masks or self.children
        if rows.dtype == bool and (
            not allow_mask or np.count_nonzero(rows) < MIN_MASKED_SHARE * len(rows)
        ):
            rows = np.flatnonzero(rows)
        if not self.children:
            yield self, rows
            return
        is_mask = rows.dtype == bool
        if is_mask:
            column_codes = codes[self.column]
        else:
            column_codes = (
                codes.at(self.column, rows)
                if isinstance(codes, UnbundledCodes)
                else codes[self.column].take(rows)
            )
        goes_right = (
            column_codes == self.code if self.is_flag else column_codes > self.code
        )
        for child, child_mask in zip(self.children, (~goes_right, goes_right)):
            yield from child.reach(
                codes,
                rows & child_mask if is_mask else rows.compress(child_mask),
                only_asked,
                masks,
            )


def _find_split_thresholds(max_bins: int, value_weights: pa.Table) -> pa.Table:
    """Return the midpoints between one input's values, or if too many, those giving bins of roughly equal weight."""
    value_weights = value_weights.sort_by("value")
    values = value_weights["value"].to_numpy()
    cum_weights = value_weights["weight"].to_numpy().cumsum().tolist()
    thresholds = (values[:-1] + values[1:]) / 2
    if len(thresholds) >= max_bins:
        selected_indices = []
        target_weight = cum_weights[-1] / max_bins
        for i in range(len(thresholds)):
            if abs(cum_weights[i] - target_weight) < abs(
                cum_weights[i + 1] - target_weight
            ):
                selected_indices.append(i)
                target_weight += cum_weights[-1] / max_bins
        thresholds = thresholds[selected_indices]
    return pa.table(
        {
            "input": value_weights["input"][:1],
            "cuts": pa.array([thresholds], pa.list_(pa.float64())),
        }
    )


class Splits:
    """The candidate splits: one per one-hot slot and one per threshold of each numeric input."""

    def __init__(self, shape: Shape, thresholds: list[np.ndarray]):
        self.shape, self.thresholds = shape, thresholds
        self.sizes = [*shape.groups, *map(len, thresholds)]
        self.starts = list(accumulate(self.sizes, initial=0))

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        shape: Shape,
        max_bins: int,
        weight_expr: str = "1D",
    ) -> "Splits":
        """Compute thresholds from a sample of about ``max_bins`` squared rows, as in MLlib. Training uses all rows."""
        ship_library(features_df.sparkSession)
        sample_size = max(max_bins**2, MIN_SAMPLED_FOR_BINS)
        numeric_features = compact.extract_numeric_features(features_df, shape)
        thresholds_df = (
            features_df.filter(
                f"pmod(xxhash64(id, 'bins'), {max(shape.rows, 1)}L) < {sample_size}"
            )
            .select(
                expr(f"double({weight_expr}) AS weight"),
                posexplode(numeric_features).alias("input", "value"),
            )
            .groupBy("input", "value")
            .agg(F.sum("weight").alias("weight"))
            .groupBy("input")
            .applyInArrow(
                lambda table: _find_split_thresholds(max_bins, table),
                "input INT, cuts ARRAY<DOUBLE>",
            )
        )
        thresholds_by_input = dict(thresholds_df.collect())
        return cls(
            shape,
            [
                np.array(thresholds_by_input.get(i, []), float)
                for i in range(shape.numerics)
            ],
        )

    def codes(self, rows: Rows) -> list[np.ndarray]:
        """Return each input's codes in the smallest dtype that fits them."""
        bin_indices = (
            np.searchsorted(edges, values)
            for edges, values in zip(self.thresholds, rows.numbers)
        )
        return [
            indices.astype(np.min_scalar_type(size))
            for indices, size in zip([*rows.places, *bin_indices], self.sizes)
        ]

    def binned(self, rows: Rows) -> Rows:
        """Return the rows with every input's codes in ``places`` and with ``numbers`` empty."""
        return rows._replace(places=self.codes(rows), numbers=rows.numbers[:0])

    def _located(self, number: int) -> tuple[int, int]:
        column = bisect_right(self.starts, number) - 1
        return column, int(number - self.starts[column])

    def question(self, slots: Sequence[int]) -> HistogramRequest:
        """Build a histogram request for the splits on ``slots``, which must be sorted."""
        request: dict[int, list[int] | None] = {}
        for slot in slots:
            if slot < self.shape.flags:
                column, category_idx = self._located(slot)
                request.setdefault(column, []).append(category_idx)
            else:
                request[len(self.shape.groups) + slot - self.shape.flags] = None
        return list(request.items())

    def numbers(self, asked: HistogramRequest) -> np.ndarray:
        split_ids = (
            self.starts[column] + np.array(categories or np.arange(self.sizes[column]))
            for column, categories in asked
        )
        return np.concatenate(list(split_ids))

    def rule(self, node: Node) -> tuple[int, float]:
        """Return the slot and threshold that an internal node splits on."""
        if node.is_flag:
            return int(self.starts[node.column]) + node.code, 0.5
        numeric_idx = node.column - len(self.shape.groups)
        return self.shape.flags + numeric_idx, float(
            self.thresholds[numeric_idx][node.code]
        )

    def divide(self, node: Node, numbers: np.ndarray, sums: np.ndarray) -> None:
        """Set the sums on ``node`` and apply the split with the greatest variance reduction, if any is positive."""
        node.weight, node.total = sums[:, 0].tolist()
        right = sums[:, 1:]
        left = sums[:, :1] - sums[:, 1:]
        valid = np.flatnonzero((right[0] > 0) & (left[0] > 0))
        right = right.take(valid, axis=1)
        left = left.take(valid, axis=1)
        gains = (
            right[0]
            * left[0]
            / node.weight**2
            * np.square(right[1] / right[0] - left[1] / left[0])
        )
        if gains.any():
            best = gains.argmax()
            node.gain, (node.column, node.code) = float(gains[best]), self._located(
                numbers[valid[best]]
            )
            node.is_flag = node.column < len(self.shape.groups)
            node.children = (
                Node(*left[:, best].tolist()),
                Node(*right[:, best].tolist()),
            )


def get_binned_blocks(
    features_df: DataFrame, shape: Shape, max_bins: int, weight_expr: str = "1D"
) -> tuple[Splits, RDD]:
    """Return the candidate splits and binned blocks, cached across fits for the lifetime of the DataFrame."""
    with _binned_cache_lock:
        df_lock, df_cache = _binned_cache.setdefault(
            features_df, (threading.Lock(), {})
        )
    with df_lock:
        if (shape, max_bins, weight_expr) not in df_cache:
            splits = Splits.of(features_df, shape, max_bins, weight_expr)
            df_cache[shape, max_bins, weight_expr] = splits, compact.blocks(
                features_df, shape, splits.binned, weight_expr
            )
        return df_cache[shape, max_bins, weight_expr]


def _sums(
    sample: TreeSample,
    rows: np.ndarray,
    asked: HistogramRequest,
    sizes: list[int],
    groups: int,
) -> Iterator[np.ndarray]:
    """Yield the sums of weights and weighted targets for ``rows``, then for the right side of each split."""
    is_full_block = len(rows) == len(sample.rows)
    # Pack weights and values into complex numbers to sum both in a single pass.
    packed = np.empty(len(rows), complex)
    packed.real, packed.imag = (
        1 if sample.weights is None else sample.weights.take(rows)
    ), sample.values(rows)
    yield packed.sum(keepdims=True)
    reduced = (
        dict(sample.codes.reduced(rows, packed))
        if isinstance(sample.codes, UnbundledCodes)
        else {}
    )
    for column, categories in asked:
        if reduced:
            codes, stats = reduced[column]
        else:
            codes = (
                sample.codes[column]
                if is_full_block
                else sample.codes[column].take(rows)
            )
            stats = packed
        histogram = np.zeros(sizes[column] + 1, complex)
        np.add.at(histogram, codes.astype(np.intp, copy=False), stats)
        yield (
            histogram[categories or slice(-1)]
            if column < groups
            else histogram[:0:-1].cumsum()[::-1]
        )


def _indexed_sums(
    sample: TreeSample,
    mask: np.ndarray,
    asked: HistogramRequest,
    sizes: list[int],
    groups: int,
) -> Iterator[np.ndarray]:
    """Like :func:`_sums`, but look up only the requested categories' rows. Suits large nodes with few categories."""
    weights = sample.weights * mask
    values = sample.all_values * mask
    yield np.array([complex(weights.sum(), values.sum())])
    rows_by_category = sample.codes.by_place
    if postings := [
        rows_by_category(column, sizes[column])[category]
        for column, categories in asked
        for category in categories or ()
    ]:
        rows = np.concatenate(postings)
        packed = np.zeros(len(rows) + 1, complex)
        packed.real[1:], packed.imag[1:] = weights.take(rows), values.take(rows)
        yield np.diff(packed.cumsum()[list(accumulate(map(len, postings), initial=0))])
    if numeric_request := [
        (column, categories) for column, categories in asked if column >= groups
    ]:
        yield from islice(
            _sums(sample, np.flatnonzero(mask), numeric_request, sizes, groups), 1, None
        )


def _compute_histograms(
    roots: list[Node], sample_of: Callable, sizes: list[int], groups: int, block: object
) -> np.ndarray:
    histograms = []
    for tree_id, root in enumerate(roots):
        if any(node.asked for node in root.walk()):
            sample = sample_of(block, tree_id)
            is_indexed = groups > 0 and isinstance(sample.codes, InvertedIndex)
            for leaf, rows in root.reach(
                sample.codes, sample.rows, only_asked=True, masks=is_indexed
            ):
                histograms += (_indexed_sums if rows.dtype == bool else _sums)(
                    sample, rows, leaf.asked, sizes, groups
                )
    sums = np.concatenate(histograms)
    return np.array([sums.real, sums.imag])


def grow_trees(
    data: RDD,
    sample_of: Callable[[object, int], TreeSample],
    splits: Splits,
    max_depths: Sequence[int],
    sample_slots: Callable[[], Sequence[int]] | None = None,
) -> list[Node]:
    """Grow one tree per entry in ``max_depths``, running one Spark job per level.

    Each node considers the slots from ``sample_slots()``, or all slots by default. The default uses histogram
    subtraction: only the child with less weight is aggregated, and its sibling's sums are derived from the parent's.
    """
    full_request: HistogramRequest = [
        (column, None) for column in range(len(splits.sizes))
    ]
    roots = [Node() for _ in max_depths]
    all_split_ids = splits.numbers(full_request)
    active_nodes, siblings = list(roots), {}
    for depth in range(1, max(max_depths) + 1):
        if not active_nodes:
            break
        for node in active_nodes:
            node.asked = (
                splits.question(sample_slots()) if sample_slots else full_request
            )
        split_ids = [
            splits.numbers(node.asked) if sample_slots else all_split_ids
            for node in active_nodes
        ]
        histograms = compact.summed(
            data,
            partial(
                _compute_histograms,
                roots,
                sample_of,
                splits.sizes,
                len(splits.shape.groups),
            ),
        )
        node_sums = np.split(
            histograms, np.cumsum([len(ids) + 1 for ids in split_ids])[:-1], axis=1
        )

        level = list(zip(active_nodes, split_ids, node_sums))
        level += [
            (siblings[node][0], ids, siblings[node][1] - sums)
            for node, ids, sums in level
            if siblings
        ]
        next_nodes, siblings = set(), {}
        for node, ids, sums in level:
            node.asked = None
            splits.divide(node, ids, sums)
            if sample_slots:
                next_nodes.update(node.children)
            elif node.children:
                smaller_child, larger_child = sorted(
                    node.children, key=lambda child: child.weight
                )
                next_nodes.add(smaller_child)
                siblings[smaller_child] = larger_child, sums
        active_roots = (
            root for root, max_depth in zip(roots, max_depths) if max_depth > depth
        )
        active_nodes = [
            node for root in active_roots for node in root.walk() if node in next_nodes
        ]
    return roots


def to_mllib_tables(
    spark: SparkSession,
    roots: list[Node],
    weights: list[float],
    splits: Splits,
    kind: str,
    describe: Callable,
) -> dict[str, DataFrame]:
    """Convert the trees to the tables MLlib uses to persist trees of class ``kind``.

    ``describe`` returns a node's prediction, impurity, impurity statistics, row count and gain.
    """
    node_rows = []
    for tree_id, root in enumerate(roots):
        node_ids = {node: node_id for node_id, node in enumerate(root.walk())}
        for node, node_id in node_ids.items():
            split_fields = (-1, -1, (-1, [], -1))
            if node.children:
                slot, threshold = splits.rule(node)
                split_fields = (
                    *(node_ids[child] for child in node.children),
                    (slot, [threshold], -1),
                )
            node_rows.append((tree_id, (node_id, *describe(node), *split_fields)))
    tree_rows = [
        (i, compact.build_model_metadata(spark, kind, f"tree_{i}", {}), weight)
        for i, weight in enumerate(weights)
    ]
    return {
        "data": create_local_df(spark, node_rows, _NODE_SCHEMA),
        "treesMetadata": create_local_df(
            spark, tree_rows, "_1 INT, _2 STRING, _3 DOUBLE"
        ),
    }
