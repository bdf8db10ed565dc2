"""Fit a pipeline of a scaler and MLlib's multilayer perceptron on compact blocks.

The layers, cross-entropy loss and full-batch L-BFGS match MLlib. The first layer looks up one row of weights
per categorical input, whereas MLlib multiplies a cached dense matrix of all slots.
"""

from collections import deque
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from beatbook.ml import compact
from beatbook.ml.compact import Rows, Shape
from beatbook.workspace import create_local_df

ROWS_PER_BATCH = 4096
LBFGS_HISTORY_SIZE = 10
MAX_LINE_SEARCH_TRIALS = 20
_SUPPORTED_PARAMS = {"featuresCol", "layers", "maxIter", "seed", "tol"}
# Wolfe condition constants for the line search: sufficient decrease (c1) and curvature (c2).
_ENOUGH_FALL, _ENOUGH_FLATTENING = 1e-4, 0.9


def accepts(classifier: Estimator) -> bool:
    match classifier.getStages() if isinstance(classifier, Pipeline) else None:
        case [MinMaxScaler() as scaler, MultilayerPerceptronClassifier() as mlp]:
            preserves_one_hot = (scaler.getMin(), scaler.getMax()) == (0, 1)
            return (
                preserves_one_hot
                and compact.get_explicit_params(mlp).keys() <= _SUPPORTED_PARAMS
            )
    return False


def _unpack_layers(
    flat: np.ndarray, sizes: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return views into ``flat`` of each layer's weight matrix (inputs by outputs) and bias vector."""
    layers = []
    for n_in, n_out in pairwise(sizes):
        weights, biases, flat = np.split(flat, [n_in * n_out, (n_in + 1) * n_out])
        layers.append((weights.reshape(n_in, n_out), biases))
    return layers


def _encode_block(shape: Shape, low: np.ndarray, high: np.ndarray, rows: Rows) -> tuple:
    """Return slot indices, scaled numeric features and labels. Categories without a slot map to ``shape.flags``."""
    ranges = (high - low)[:, None]
    scaled = np.divide(
        rows.numbers - low[:, None],
        ranges,
        out=np.full_like(rows.numbers, 0.5),
        where=ranges > 0,
    )
    sizes = np.array(shape.groups, np.int32)[:, None]
    slots = np.where(
        rows.places < sizes, rows.places + sizes.cumsum(axis=0) - sizes, shape.flags
    )
    return (
        slots.astype(np.min_scalar_type(shape.flags)),
        scaled.astype(np.float32),
        rows.labels,
    )


def _loss_and_gradient(
    flat: np.ndarray, sizes: Sequence[int], flags: int, block: tuple
) -> np.ndarray:
    """Return a block's row count, summed loss and summed gradient in a single array."""
    sums = np.zeros(len(flat) + 2)
    layers = _unpack_layers(flat, sizes)
    gradients = _unpack_layers(sums[2:], sizes)
    input_weights, input_biases = layers[0]
    slot_weights = np.hstack(
        [input_weights[:flags].T, np.zeros((len(input_biases), 1))]
    )
    for start in range(0, len(block[-1]), ROWS_PER_BATCH):
        slots, numerics, labels = (
            part[..., start : start + ROWS_PER_BATCH] for part in block
        )
        slots = slots.astype(np.intp)
        numerics = numerics.astype(float)
        logits = input_weights[flags:].T @ numerics + input_biases[:, None]
        activations = []
        for column_slots in slots:
            logits += slot_weights.take(column_slots, axis=1)
        for weights, biases in layers[1:]:
            activations.append(0.5 + 0.5 * np.tanh(logits / 2))
            logits = weights.T @ activations[-1] + biases[:, None]

        logits -= logits.max(axis=0)
        logits -= np.log(np.exp(logits).sum(axis=0))
        one_hot_labels = np.arange(len(logits))[:, None] == labels
        sums[:2] += len(labels), -(logits * one_hot_labels).sum()
        delta = np.exp(logits) - one_hot_labels
        for (weights, _), (weight_grad, bias_grad), activation in reversed(
            list(zip(layers[1:], gradients[1:], activations))
        ):
            weight_grad += activation @ delta.T
            bias_grad += delta.sum(axis=1)
            delta = (weights @ delta) * activation * (1 - activation)
        weight_grad, bias_grad = gradients[0]
        weight_grad[flags:] += numerics @ delta.T
        bias_grad += delta.sum(axis=1)
        for column_slots in slots:
            weight_grad[:flags] += np.array(
                [
                    np.bincount(column_slots, unit_delta, flags + 1)[:flags]
                    for unit_delta in delta
                ]
            ).T
    return sums


def _search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, iterations: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS with a Wolfe line search. ``objective`` returns the loss and gradient for given parameters."""
    (loss, gradient), history = objective(params), deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        if np.linalg.norm(gradient) <= tolerance * max(loss, tolerance):
            break
        direction = _search_direction(gradient, history)
        slope = gradient @ direction
        step_size = 1.0
        min_step = 0.0
        max_step = np.inf
        for _ in range(MAX_LINE_SEARCH_TRIALS):
            new_loss, new_gradient = objective(params + step_size * direction)
            if not new_loss <= loss + _ENOUGH_FALL * step_size * slope:
                max_step = step_size
            elif new_gradient @ direction < _ENOUGH_FLATTENING * slope:
                min_step = step_size
            else:
                break
            step_size = min((min_step + max_step) / 2, 2 * step_size)
        else:
            break
        history.append((step_size * direction, new_gradient - gradient))
        params = params + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return params


def fit(classifier: Pipeline, features_df: DataFrame, shape: Shape) -> PipelineModel:
    """Fit the pipeline. One-hot slots must be non-constant, as the encoder ensures, so scaling preserves them."""
    scaler, mlp = classifier.getStages()
    scaler_model = scaler.fit(features_df)
    sizes = mlp.getLayers()
    low, high = (
        bound.toArray()[shape.flags :]
        for bound in (scaler_model.originalMin, scaler_model.originalMax)
    )
    rng = np.random.default_rng(mlp.getSeed() % 2**64)
    initial_weights = np.concatenate(
        [
            rng.uniform(-2.4, 2.4, (n_in + 1) * n_out) / n_in**0.5
            for n_in, n_out in pairwise(sizes)
        ]
    )
    blocks_rdd = compact.cache_rdd(
        compact.blocks(features_df, shape, partial(_encode_block, shape, low, high))
    )

    def objective(flat: np.ndarray) -> tuple[float, np.ndarray]:
        sums = compact.summed(
            blocks_rdd, partial(_loss_and_gradient, flat, sizes, shape.flags)
        )
        return sums[1] / sums[0], sums[2:] / sums[0]

    try:
        weights = _minimise_lbfgs(
            objective, initial_weights, mlp.getMaxIter(), mlp.getTol()
        )
    finally:
        blocks_rdd.unpersist()
    weights_df = create_local_df(
        features_df.sparkSession, [(weights.tolist(),)], "weights ARRAY<DOUBLE>"
    )
    tables = {"data": weights_df.select(array_to_vector("weights").alias("weights"))}
    return PipelineModel(
        [
            scaler_model,
            compact.load_model_from_tables(
                MultilayerPerceptronClassificationModel, mlp, tables
            ),
        ]
    )
