"""MLlib's gradient-boosted trees for logistic loss, fitted on compact blocks.

The first tree is fitted to the labels encoded as -1 and 1. Each later tree is fitted to the pseudo-residuals and
weighted by ``stepSize``. Margins are stored in the blocks, so no tree is evaluated twice; rows that reached the same
leaves share a margin. Models differing only in depth and step size are trained in the same blocks and Spark jobs.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from beatbook.ml import compact, histograms
from beatbook.ml.bundles import Bundle, UnbundledCodes, bundle_features, downcast
from beatbook.ml.compact import Rows, Shape
from beatbook.ml.histograms import DictionaryEncoded, Node, TreeSample, Splits

_SUPPORTED_PARAMS = {"maxIter", "maxDepth", "stepSize", "maxBins", "seed", "weightCol"}
_MAX_GRADIENT = 4
_EXACT_BITS = 52


class _Cohorts(NamedTuple):
    """Groups of rows with the same label, weight and leaf in every tree so far. ``of_row`` is each row's group index.

    ``weights`` is None if every row has weight 1. ``margins`` is None before the first tree.
    """

    of_row: np.ndarray
    signs: np.ndarray
    weights: np.ndarray | None
    margins: np.ndarray | None


class _Block(NamedTuple):
    """``cohorts`` has one entry per model. ``tallies`` has each leaf's row count and weighted sum of squared targets."""

    bundles: list[Bundle]
    cohorts: list[_Cohorts]
    tallies: np.ndarray


def accepts(classifier: Estimator) -> bool:
    if not isinstance(classifier, GBTClassifier):
        return False
    params_supported = (
        compact.get_explicit_params(classifier).keys() <= _SUPPORTED_PARAMS
    )
    return (
        params_supported and min(classifier.getMaxIter(), classifier.getMaxDepth()) > 0
    )


def _round_to_unit(values: np.ndarray, unit: float) -> np.ndarray:
    return np.rint(values / unit) * unit


def _start(splits: Splits, unit: float, models: int, rows: Rows) -> _Block:
    weights, weight_indices = np.unique(
        _round_to_unit(rows.weights, unit), return_inverse=True
    )
    signs = np.tile(np.array([-1, 1], np.int8), len(weights))
    cohort_weights = None if (weights == 1).all() else weights.repeat(2)
    cohorts = _Cohorts(
        downcast(2 * weight_indices + rows.labels, len(signs)),
        signs,
        cohort_weights,
        None,
    )
    return _Block(
        bundle_features(splits.codes(rows)), [cohorts] * models, np.empty((0, 2))
    )


def _values(unit: float, cohorts: _Cohorts) -> np.ndarray:
    """Return the per-row weighted target of each cohort."""
    _, signs, weights, margins = cohorts
    weights = 1.0 if weights is None else weights
    if margins is None:
        return signs * weights
    return _round_to_unit(
        weights * (_MAX_GRADIENT * signs / (1 + np.exp(2 * signs * margins))), unit
    )


def _build_sample(unit: float, block: _Block, model_no: int) -> TreeSample:
    cohorts = block.cohorts[model_no]
    weights = (
        None
        if cohorts.weights is None
        else DictionaryEncoded(cohorts.weights, cohorts.of_row)
    )
    values = DictionaryEncoded(_values(unit, cohorts), cohorts.of_row)
    return TreeSample(
        UnbundledCodes(block.bundles),
        np.ones(len(cohorts.of_row), bool),
        weights,
        values.take,
    )


def _split_cohorts(
    root: Node, step: float, unit: float, codes: UnbundledCodes, cohorts: _Cohorts
) -> tuple[_Cohorts, list]:
    """Split the cohorts by the leaves of a new tree. Return the updated cohorts and per-leaf statistics."""
    squared_targets = np.square(_values(unit, cohorts)) / (
        1 if cohorts.weights is None else np.maximum(cohorts.weights, unit)
    )
    new_cohort_ids = np.empty(len(cohorts.of_row), np.int32)
    id_map = np.empty(len(squared_targets), np.int32)
    parent_ids = []
    margin_deltas = []
    leaf_stats = []
    num_cohorts = 0
    for leaf, rows in root.reach(codes, np.ones(len(new_cohort_ids), bool)):
        cohort_ids = cohorts.of_row.take(rows).astype(np.intp)
        counts = np.bincount(cohort_ids)
        distinct_ids = np.flatnonzero(counts > 0)
        id_map[distinct_ids] = np.arange(num_cohorts, num_cohorts + len(distinct_ids))
        new_cohort_ids[rows] = id_map.take(cohort_ids)
        num_cohorts += len(distinct_ids)
        parent_ids.append(distinct_ids)
        margin_deltas.append(np.full(len(distinct_ids), step * leaf.mean))
        leaf_stats.append(
            (
                len(rows),
                (counts.take(distinct_ids) * squared_targets.take(distinct_ids)).sum(),
            )
        )
    parent_ids = np.concatenate(parent_ids)
    weights = None if cohorts.weights is None else cohorts.weights.take(parent_ids)
    margins = (
        0.0 if cohorts.margins is None else cohorts.margins.take(parent_ids)
    ) + np.concatenate(margin_deltas)
    return (
        _Cohorts(
            downcast(new_cohort_ids, num_cohorts),
            cohorts.signs.take(parent_ids),
            weights,
            margins,
        ),
        leaf_stats,
    )


def _update_block(
    roots: list[Node], steps: Sequence[float], unit: float, block: _Block
) -> _Block:
    codes = UnbundledCodes(block.bundles)
    updates = (
        _split_cohorts(root, step, unit, codes, model_cohorts)
        for root, step, model_cohorts in zip(roots, steps, block.cohorts)
    )
    cohorts, leaf_stats = zip(*updates)
    return _Block(block.bundles, list(cohorts), np.vstack([block.tallies, *leaf_stats]))


def _get_step_sizes(classifier: GBTClassifier) -> list[float]:
    return [1.0, *[classifier.getStepSize()] * (classifier.getMaxIter() - 1)]


def shared_settings(classifier: GBTClassifier) -> tuple:
    """Return the params that must match for classifiers to be fitted together."""
    return (
        classifier.getMaxIter(),
        classifier.getMaxBins(),
        compact.get_explicit_params(classifier).get("weightCol"),
    )


def fit(
    classifier: GBTClassifier, train_df: DataFrame, shape: Shape
) -> GBTClassificationModel:
    return fit_together([classifier], train_df, shape)[0]


def fit_together(
    classifiers: Sequence[GBTClassifier], train_df: DataFrame, shape: Shape
) -> list[GBTClassificationModel]:
    [(_, max_bins, weight_expr)] = set(map(shared_settings, classifiers))
    weight_expr = weight_expr or "1D"
    total_weight = train_df.selectExpr(f"sum({weight_expr})").first()[0]
    if not total_weight:
        raise ValueError("There are no training rows to learn from")
    # Sums of multiples of this unit are exact in double precision.
    unit = 2.0 ** (math.ceil(math.log2(_MAX_GRADIENT * total_weight)) - _EXACT_BITS)
    splits, blocks = histograms.get_binned_blocks(
        train_df, shape, max_bins, weight_expr
    )
    depths = [clf.getMaxDepth() for clf in classifiers]

    roots_by_round, cached_rdds = [], []
    rdd = blocks.map(partial(_start, splits, unit, len(classifiers)))
    try:
        for steps in zip(*map(_get_step_sizes, classifiers)):
            cached_rdds.append(compact.cache_rdd(rdd))
            roots_by_round.append(
                histograms.grow_trees(rdd, partial(_build_sample, unit), splits, depths)
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            rdd = rdd.map(partial(_update_block, roots_by_round[-1], steps, unit))
        leaf_stats = compact.summed(rdd, lambda block: block.tallies)
    finally:
        for cached_rdd in cached_rdds:
            cached_rdd.unpersist()
    leaves = (
        node
        for roots in roots_by_round
        for root in roots
        for node in root.walk()
        if not node.children
    )
    stats_by_leaf = dict(zip(leaves, leaf_stats, strict=True))
    return [
        _model(train_df.sparkSession, *model_args, splits, stats_by_leaf)
        for model_args in zip(classifiers, map(list, zip(*roots_by_round)))
    ]


def _model(
    spark: SparkSession,
    classifier: GBTClassifier,
    roots: list[Node],
    splits: Splits,
    tallies: dict,
) -> GBTClassificationModel:
    def get_node_stats(node: Node) -> tuple:
        count, sum_squares = sum(
            tallies[leaf] for leaf in node.walk() if not leaf.children
        ).tolist()
        variance = max(sum_squares / node.weight - node.mean**2, 0.0)
        return (
            node.mean,
            variance,
            [node.weight, node.total, sum_squares],
            int(count),
            node.gain,
        )

    tree_class = "regression.DecisionTreeRegressionModel"
    tables = histograms.to_mllib_tables(
        spark, roots, _get_step_sizes(classifier), splits, tree_class, get_node_stats
    )
    metadata = {"numFeatures": splits.shape.slots, "numTrees": len(roots)}
    return compact.load_model_from_tables(
        GBTClassificationModel, classifier, tables, **metadata
    )
