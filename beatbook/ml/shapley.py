"""Exact SHAP values for gradient-boosted trees (path-dependent TreeSHAP).

Values are computed per input feature, so all one-hot slots of a categorical feature count as one. When a feature
is excluded, a row follows both branches of its splits, weighted by training cover. A leaf's contribution to each
feature depends only on which features on its path have their conditions satisfied by the row, so contributions
are precomputed per leaf, and explaining a row takes one table lookup per leaf.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row

from beatbook.functions.values import literal
from beatbook.ml import training
from beatbook.ml.encoding import INPUTS, select_feature_inputs, unpack_sparse_vector
from beatbook.workspace import ship_library

# A split condition: (slot, threshold, is_left). The left branch takes values at or below the threshold.
Condition = tuple[int, float, bool]


def _iter_leaf_paths(
    nodes: Sequence[Row],
) -> Iterator[tuple[float, list[tuple[Condition, float]]]]:
    """Yield each leaf's value and path. Each step is a condition and the fraction of rows that satisfy it."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes}
    stack = [(node, []) for node in nodes if node.node_no == 0]
    while stack:
        node, path = stack.pop()
        if node.slot is None:
            yield node.leaf_value, path
            continue
        for child_no, is_left in ((node.at_most, True), (node.above, False)):
            child = nodes_by_id[node.tree_no, child_no]
            stack.append(
                (
                    child,
                    [
                        *path,
                        (
                            (node.slot, node.threshold, is_left),
                            child.cover / node.cover,
                        ),
                    ],
                )
            )


def _build_leaf_table(
    leaf_value: float, cover_fractions: Sequence[float]
) -> np.ndarray:
    """Build a leaf's contribution table, indexed by feature and by the bitmask of features whose conditions hold."""
    num_features = len(cover_fractions)
    satisfied = (np.arange(2**num_features) >> np.arange(num_features)[:, None]) & 1
    shapley_weights = np.array(
        [
            1 / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    table = np.empty((num_features, 2**num_features))
    for feature in range(num_features):
        # reach_probs[size] sums the probability of reaching the leaf over all coalitions of `size` other features.
        reach_probs = np.zeros((num_features, 2**num_features))
        reach_probs[0] = 1
        for other in set(range(num_features)) - {feature}:
            reach_probs = (
                reach_probs * cover_fractions[other]
                + np.roll(reach_probs, 1, axis=0) * satisfied[other]
            )
        table[feature] = (
            leaf_value
            * (satisfied[feature] - cover_fractions[feature])
            * (shapley_weights @ reach_probs)
        )
    return table


def _build_shapley_tables(
    nodes: Sequence[Row], slot_to_feature: Sequence[int]
) -> tuple[float, list]:
    """Return the expected log odds and, for each leaf, its path features, their conditions and its lookup table."""
    base_log_odds, tables = 0.0, []
    for leaf_value, path in _iter_leaf_paths(nodes):
        features = sorted({slot_to_feature[slot] for (slot, _, _), _ in path})
        feature_steps = [
            [step for step in path if slot_to_feature[step[0][0]] == feature]
            for feature in features
        ]
        cover_fractions = [
            math.prod(fraction for _, fraction in steps) for steps in feature_steps
        ]
        base_log_odds += leaf_value * math.prod(cover_fractions)
        if features:
            tables.append(
                (
                    features,
                    [[condition for condition, _ in steps] for steps in feature_steps],
                    _build_leaf_table(leaf_value, cover_fractions),
                )
            )
    return base_log_odds, tables


def _compute_contributions(
    tables: list, get_slot_values: Callable[[int], np.ndarray], num_rows: int
) -> np.ndarray:
    """Return SHAP values with shape (features, rows). Each condition is evaluated once and reused across leaves."""

    @cache
    def evaluate_condition(condition: Condition) -> np.ndarray:
        slot, threshold, is_left = condition
        return ((get_slot_values(slot) <= threshold) == is_left).view(np.uint8)

    contributions = np.zeros((len(INPUTS), num_rows))
    for features, condition_groups, table in tables:
        bitmask = np.zeros(num_rows, np.min_scalar_type(table.shape[1] - 1))
        for conditions in reversed(condition_groups):
            bitmask += bitmask
            bitmask += reduce(np.bitwise_and, map(evaluate_condition, conditions))
        bitmask = bitmask.astype(np.intp)
        for feature, feature_table in zip(features, table):
            contributions[feature] += feature_table.take(bitmask)
    return contributions


def explain(model: PipelineModel, nodes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return one row per complete incident and feature, with the feature's value and its contribution in log odds.

    ``base_log_odds`` plus an incident's contributions equals the log odds of its ``probability``.
    ``contribution_rank`` is 1 for the feature with the largest absolute contribution. No shuffle is required.
    """
    ship_library(incidents.sparkSession)
    slot_to_feature = [INPUTS.index(name) for name, _ in model.stages[0].slots()]
    base_log_odds, tables = _build_shapley_tables(nodes.collect(), slot_to_feature)
    used_slots = sorted(
        {
            slot
            for _, groups, _ in tables
            for conditions in groups
            for slot, _, _ in conditions
        }
    )
    slot_to_row = np.full(len(slot_to_feature), len(used_slots))
    slot_to_row[used_slots] = np.arange(len(used_slots))
    num_features = len(INPUTS)

    def add_contributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_rows = batch.num_rows
            values = np.zeros((len(used_slots) + 1, num_rows))
            incident_indices = np.repeat(
                np.arange(num_rows), batch["slots"].value_lengths()
            )
            values[
                slot_to_row[batch["slots"].flatten().to_numpy()], incident_indices
            ] = (batch["slot_values"].flatten().to_numpy())
            contributions = _compute_contributions(
                tables, dict(zip(used_slots, values)).get, num_rows
            )
            ranks = (
                np.argsort(
                    np.argsort(-np.abs(contributions), axis=0, kind="stable"), axis=0
                ).astype(np.int32)
                + 1
            )
            offsets = pa.array(np.arange(num_rows + 1, dtype=np.int32) * num_features)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, pa.array(matrix.T.ravel()))
                for matrix in (contributions, ranks)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["probability"], batch["shown"], *list_arrays],
                ["id", "probability", "shown", "contributions", "ranks"],
            )

    display_values_expr = (
        f"array({', '.join(f'CAST({name} AS STRING)' for name in INPUTS)}) AS shown"
    )
    scored = training.with_probability(model.transform(incidents))
    keep_cols = ["id", "probability", "features"]
    return (
        unpack_sparse_vector(
            select_feature_inputs(scored, keep=keep_cols).selectExpr(
                *keep_cols, display_values_expr
            )
        )
        .mapInArrow(
            add_contributions,
            "id BIGINT, probability DOUBLE, shown ARRAY<STRING>, contributions ARRAY<DOUBLE>, ranks ARRAY<INT>",
        )
        .selectExpr(
            "id",
            f"inline(arrays_zip(array({', '.join(map(literal, INPUTS))}), shown, contributions, ranks))"
            " AS (feature, feature_value, contribution, contribution_rank)",
            f"{base_log_odds!r}D AS base_log_odds",
            "probability",
        )
    )
