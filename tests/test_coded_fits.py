"""Check that tree models fitted without feature vectors, or jointly, match those fitted individually on vectors."""

import gc
from functools import partial

import numpy as np
import pytest

from beatbook.ml import bagging, compact, training, tuning
from beatbook.ml.compact import Rows, Shape
from beatbook.ml.histograms import Node, Splits
from beatbook.plans import features
from beatbook.workspace import ship_library


@pytest.fixture
def train(spark, small_dir, monkeypatch):
    """Return the training split and force the large-dataset code path."""
    monkeypatch.setattr(compact, "MAX_DENSE_VALUES", 0)
    return features.read_split(spark, small_dir).train


def rules(trees):
    return trees.toDebugString.split("\n", 1)[1]


def test_coded_fit_matches_vector_fit_on_large_dataset(train, monkeypatch):
    classifiers = [
        training.boosted_trees(maxIter=2, maxDepth=3),
        training.random_forest(numTrees=3, maxDepth=3),
    ]
    dataset = training.TrainingSet(train)
    expected = [
        rules(training.fit_classifier(classifier, dataset.vectors, dataset.shape))
        for classifier in classifiers
    ]
    monkeypatch.setattr(training, "labelled_vectors", None)
    dataset = training.TrainingSet(train.repartition(3))
    assert [
        rules(dataset.fit(classifier).stages[-1]) for classifier in classifiers
    ] == expected


def test_balanced_coded_fit_matches_vector_fit(train, monkeypatch):
    assert_same_without_vectors(training.TrainingSet.fit_balanced, train, monkeypatch)


def test_oversampled_coded_fit_matches_vector_fit(train, monkeypatch):
    assert_same_without_vectors(
        training.TrainingSet.fit_oversampled, train, monkeypatch
    )


def assert_same_without_vectors(fit, train_df, monkeypatch):
    classifier = training.boosted_trees(maxIter=2, maxDepth=2)
    with monkeypatch.context() as patch:
        patch.setattr(training.TrainingSet, "takes_codes", lambda *_: False)
        expected = fit(training.TrainingSet(train_df), classifier)
    monkeypatch.setattr(training, "labelled_vectors", None)
    assert rules(fit(training.TrainingSet(train_df), classifier).stages[-1]) == rules(
        expected.stages[-1]
    )


def test_high_cardinality_feature_does_not_widen_other_dtypes():
    rows = Rows(None, np.array([[0, 300], [3, 1]]), np.array([[0.0, 2.0]]), None, None)
    codes = Splits(Shape(2, (300, 3), 1), [np.array([1.0])]).codes(rows)
    assert [(column.tolist(), column.itemsize) for column in codes] == [
        ([0, 300], 2),
        ([3, 1], 1),
        ([0, 1], 1),
    ]


def test_masked_rows_are_routed_to_leaves_through_common_and_rare_branches():
    values = np.arange(1000)
    common_branch, rare_branch = (
        Node(column=1, code=499, children=(Node(), Node())) for _ in range(2)
    )
    root = Node(column=0, code=7, is_flag=True, children=(common_branch, rare_branch))
    rows_by_leaf = [
        rows.tolist() for _, rows in root.reach([values % 100, values], values % 3 > 0)
    ]
    assert rows_by_leaf == [
        [n for n in range(1000) if n % 3 and 2 * (n % 100 == 7) + (n > 499) == leaf]
        for leaf in range(4)
    ]


def test_workers_freeze_imported_objects_to_skip_gc_scans(spark):
    ship_library(spark)
    blocks = spark.sparkContext.parallelize(range(2), 2)
    assert (
        compact.summed(
            blocks, lambda _: int(gc.get_freeze_count() > len(gc.get_objects()))
        )
        == 2
    )


@pytest.fixture
def passes(monkeypatch):
    """Spy on ``compact.summed`` and return a list with one entry per pass over the compact blocks."""
    calls, original_summed = [], compact.summed
    monkeypatch.setattr(
        compact, "summed", lambda *args: calls.append(1) or original_summed(*args)
    )
    return calls


def test_gbt_candidates_share_passes_without_changing_scores(
    train, passes, monkeypatch
):
    param_values = {"maxDepth": (1, 2), "stepSize": (0.1, 0.9)}
    grid = tuning.SearchGrid(
        "Boosted", "gbt", partial(training.boosted_trees, maxIter=3), param_values
    )
    dataset = training.TrainingSet(train)
    candidates = [(grid, params) for params in grid.settings()[1:]]
    joint_scores = tuning._cross_validate(dataset, candidates, 3)
    assert len(passes) == 3 * (3 * 2 + 1)
    monkeypatch.setattr(training.TrainingSet, "takes_codes", lambda *_: False)
    assert joint_scores == pytest.approx(
        tuning._cross_validate(dataset, candidates, 9), abs=1e-12
    )


def test_forests_of_different_depths_share_passes_and_match_individual_fits(
    train, passes
):
    dataset = training.TrainingSet(train)
    forests = [training.random_forest(numTrees=5, maxDepth=depth) for depth in (2, 4)]
    joint_models = bagging.fit_together(forests, dataset.coded, dataset.shape)
    assert len(passes) == 4
    assert list(map(rules, joint_models)) == [
        rules(dataset.fit(forest).stages[-1]) for forest in forests
    ]
