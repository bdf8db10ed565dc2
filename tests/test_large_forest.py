"""Tests comparing the random forest trained on compact blocks with the MLlib implementation."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from beatbook.ml import bagging, compact, training
from beatbook.operators import metrics
from beatbook.plans import features


def test_large_forest_matches_mllib_quality(spark, medium_dir, out, monkeypatch):
    train, test = features.read_split(spark, medium_dir)
    training_set = training.TrainingSet(train)
    mllib_model = training_set.fit(training.random_forest())
    monkeypatch.setattr(compact, "MAX_DENSE_VALUES", 0)
    monkeypatch.setattr(RandomForestClassifier, "_fit", None)
    training.save_model(training_set.fit(training.random_forest()), out)
    model = training.load_model(out)
    actual, expected = metrics.evaluate_models(
        [training.score_with_labels(m, test) for m in (model, mllib_model)]
    )
    assert (actual.auc_roc, actual.auc_pr) == pytest.approx(
        (expected.auc_roc, expected.auc_pr), abs=0.02
    )
    forest = model.stages[-1]
    assert forest.getNumTrees == 50 and max(tree.depth for tree in forest.trees) == 10
    assert forest.totalNumNodes == pytest.approx(
        mllib_model.stages[-1].totalNumNodes, rel=0.2
    )
    assert forest.featureImportances.toArray().sum() == pytest.approx(1)


def test_bootstrap_weights_are_independent_poisson_draws():
    keys, multipliers = np.split(
        np.random.default_rng(0).integers(2**64, size=200_002, dtype=np.uint64), [-2]
    )
    block = (None, np.ones(len(keys), bool), keys)
    weights = [
        bagging._bootstrap(multipliers | np.uint64(1), block, tree_index).weights
        for tree_index in range(2)
    ]
    assert np.mean(weights, axis=1) == pytest.approx([1, 1], abs=0.01)
    assert np.cov(weights) == pytest.approx(np.eye(2), abs=0.02)
