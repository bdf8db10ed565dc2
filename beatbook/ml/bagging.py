"""MLlib's random forest for binary classification, fitted on compact blocks.

Each tree uses a Poisson bootstrap sample, and each node considers sqrt(n) of the n vector slots. The bootstrap counts
are hashes of the seed and the row id, so they need no storage and are stable across task retries. Slots are sampled
level by level, so a shallower forest is a truncation of a deeper one.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from beatbook.ml import compact, histograms
from beatbook.ml.compact import Shape
from beatbook.ml.histograms import InvertedIndex, Node, TreeSample

_SUPPORTED_PARAMS = {"numTrees", "maxDepth", "maxBins", "seed"}
_RANDOM_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
).astype(np.uint8)


def accepts(classifier: Estimator) -> bool:
    if not isinstance(classifier, RandomForestClassifier):
        return False
    return (
        compact.get_explicit_params(classifier).keys() <= _SUPPORTED_PARAMS
        and classifier.getMaxDepth() > 0
    )


def _bootstrap(multipliers: np.ndarray, block: tuple, tree_no: int) -> TreeSample:
    codes, labels, keys = block
    counts = _POISSON_LOOKUP.take(
        (keys * multipliers[tree_no] >> np.uint64(64 - _RANDOM_BITS)).view(np.int64)
    )
    weighted_labels = counts * labels
    return TreeSample(codes, counts > 0, counts, weighted_labels.take, weighted_labels)


def _top(node: Node, depth: int) -> Node:
    return replace(
        node, children=tuple(_top(child, depth - 1) for child in node.children if depth)
    )


def _prune(node: Node) -> None:
    """Merge sibling leaves that predict the same class, as MLlib does."""
    for child in node.children:
        _prune(child)
    if (
        not any(child.children for child in node.children)
        and len({child.mean > 0.5 for child in node.children}) == 1
    ):
        node.children = ()


def _get_node_stats(node: Node) -> tuple:
    # For two classes, Gini impurity is twice the variance.
    impurity = 2 * node.mean * (1 - node.mean)
    gain = 2 * node.gain if node.children else -1.0
    return (
        float(node.mean > 0.5),
        impurity,
        [node.weight - node.total, node.total],
        int(node.weight),
        gain,
    )


def shared_settings(classifier: RandomForestClassifier) -> tuple:
    """Return the params that must match for classifiers to be fitted together."""
    return classifier.getNumTrees(), classifier.getMaxBins(), classifier.getSeed()


def fit(
    classifier: RandomForestClassifier, train_df: DataFrame, shape: Shape
) -> RandomForestClassificationModel:
    return fit_together([classifier], train_df, shape)[0]


def fit_together(
    classifiers: Sequence[RandomForestClassifier], train_df: DataFrame, shape: Shape
) -> list[RandomForestClassificationModel]:
    [(num_trees, max_bins, seed)] = set(map(shared_settings, classifiers))
    max_depth = max(clf.getMaxDepth() for clf in classifiers)
    rng = np.random.default_rng(seed % 2**64)
    multipliers = rng.integers(2**64, size=num_trees, dtype=np.uint64) | np.uint64(1)
    slots_per_node = math.ceil(math.sqrt(shape.slots)) if num_trees > 1 else shape.slots
    splits, blocks = histograms.get_binned_blocks(train_df, shape, max_bins)

    def sample_slots() -> list[int]:
        return sorted(rng.choice(shape.slots, slots_per_node, replace=False).tolist())

    rdd = compact.cache_rdd(
        blocks.map(lambda rows: (InvertedIndex(rows.places), rows.labels, rows.keys))
    )
    try:
        sample_fn = partial(_bootstrap, multipliers)
        full_trees = histograms.grow_trees(
            rdd, sample_fn, splits, [max_depth] * num_trees, sample_slots
        )
    finally:
        rdd.unpersist()

    def build_model(
        classifier: RandomForestClassifier,
    ) -> RandomForestClassificationModel:
        roots = [_top(root, classifier.getMaxDepth()) for root in full_trees]
        for root in roots:
            _prune(root)
        tree_class = "classification.DecisionTreeClassificationModel"
        tables = histograms.to_mllib_tables(
            train_df.sparkSession,
            roots,
            [1.0] * num_trees,
            splits,
            tree_class,
            _get_node_stats,
        )
        metadata = {"numFeatures": shape.slots, "numClasses": 2, "numTrees": num_trees}
        return compact.load_model_from_tables(
            RandomForestClassificationModel, classifier, tables, **metadata
        )

    return list(map(build_model, classifiers))
