"""Tests comparing the multilayer perceptron trained on compact blocks with the MLlib implementation."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from beatbook.ml import compact, network, training
from beatbook.ml.compact import Rows, Shape
from beatbook.operators import metrics
from beatbook.plans import features


def test_large_network_matches_mllib_quality(spark, medium_dir, out, monkeypatch):
    train, test = features.read_split(spark, medium_dir)
    training_set = training.TrainingSet(train)
    classifier = training.perceptron(len(training_set.encoder.slots()))
    mllib_model = training_set.fit(classifier)
    monkeypatch.setattr(compact, "MAX_DENSE_VALUES", 0)
    monkeypatch.setattr(MultilayerPerceptronClassifier, "_fit", None)
    training.save_model(training_set.fit(classifier), out)
    models = (training.load_model(out), mllib_model)
    actual, expected = metrics.evaluate_models(
        [training.score_with_labels(model, test) for model in models]
    )
    assert actual.auc_roc > 0.72 and actual.auc_roc == pytest.approx(
        expected.auc_roc, abs=0.03
    )


@pytest.mark.parametrize("hidden", [(4,), (4, 3)])
def test_gradient_matches_finite_differences(hidden):
    rng = np.random.default_rng(0)
    shape = Shape(50, (3, 2), 2)
    category_indices = np.array(
        [rng.integers(size + 1, size=shape.rows) for size in shape.groups]
    )
    rows = Rows(
        None,
        category_indices,
        rng.random((2, shape.rows)),
        rng.random(shape.rows) < 0.4,
        None,
    )
    layer_sizes = [shape.slots, *hidden, 2]
    block = network._encode_block(shape, np.zeros(2), np.ones(2), rows)
    weights = rng.normal(
        size=sum(
            (inputs + 1) * outputs
            for inputs, outputs in zip(layer_sizes, layer_sizes[1:])
        )
    )

    def evaluate(params):
        return network._loss_and_gradient(params, layer_sizes, shape.flags, block)

    numerical_grad = [
        (evaluate(weights + step)[1] - evaluate(weights - step)[1]) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert evaluate(weights)[2:] == pytest.approx(numerical_grad, abs=1e-6)
