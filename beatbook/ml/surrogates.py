"""Model-agnostic explanations from a weighted linear surrogate fitted around each incident (LIME).

A perturbation keeps some of an incident's features and replaces the slots of the others with their training means.
The model scores every perturbation, and the log odds are regressed on the binary mask of retained features. All
incidents share the same masks, so identical inputs get identical explanations and the least-squares problem is
solved only once: each fit is then the product of a small matrix and the scores.

Any MLlib classifier can score perturbations as DataFrame rows. Logistic regression and multilayer perceptrons have
a fast path that gives the same scores without building vectors or shuffling, because their first layer is additive
over features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
)
from pyspark.ml.feature import MinMaxScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    getbit,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from beatbook.ml.encoding import INPUTS, unpack_sparse_vector
from beatbook.workspace import ship_library

NUM_PERTURBATIONS = 256
# A perturbation that masks this fraction of the features has a kernel weight of 1 / e.
KERNEL_WIDTH = 0.5
INCIDENTS_PER_BATCH = 128
# Keeps the log odds finite when a predicted probability is exactly 0 or 1.
_MIN_PROBABILITY = 1e-300
_SURROGATE_SCHEMA = "id BIGINT, coefficients ARRAY<DOUBLE>, intercept DOUBLE, fidelity DOUBLE, log_odds DOUBLE"


class Neighbourhood:
    """Distinct perturbation masks. ``kept`` has shape (perturbations, features); its first row keeps every feature.

    All leave-one-out masks are included, so the fit has a unique solution.
    """

    def __init__(
        self,
        inputs: int = len(INPUTS),
        variations: int = NUM_PERTURBATIONS,
        seed: int = 42,
    ):
        if not inputs < variations <= 2**inputs:
            raise ValueError(
                f"{inputs} inputs take from {inputs + 1} to {2**inputs} variations"
            )
        rng = np.random.default_rng(seed)
        masks = dict.fromkeys(map(tuple, ~np.eye(inputs + 1, inputs, k=-1, dtype=bool)))
        while len(masks) < variations:
            masks[tuple(rng.permutation(inputs) < rng.integers(inputs))] = None
        self.kept = np.array(list(masks), float)
        kernel_weights = np.exp(-np.square((1 - self.kept.mean(axis=1)) / KERNEL_WIDTH))
        self.weights = kernel_weights / kernel_weights.sum()
        self._design = np.column_stack([np.ones(variations), self.kept])
        self._solver = np.linalg.pinv(
            self._design * np.sqrt(self.weights)[:, None]
        ) * np.sqrt(self.weights)

    def fit(self, ids: pa.Array, scores: np.ndarray) -> pa.RecordBatch:
        """Fit each incident's linear surrogate to the log odds of its perturbations."""
        # Batched matrix multiplication makes an incident's result independent of its position in the batch.
        deltas = (scores - scores[:, :1])[:, :, None]
        solution = self._solver @ deltas
        ss_residual = self.weights @ np.square(deltas - self._design @ solution)
        ss_total = self.weights @ np.square(deltas - (self.weights @ deltas)[:, None])
        fidelity = 1 - np.divide(
            ss_residual, ss_total, out=np.zeros_like(ss_total), where=ss_total > 0
        )
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * self.kept.shape[1]
        return pa.record_batch(
            {
                "id": ids,
                "coefficients": pa.ListArray.from_arrays(
                    offsets, solution[:, 1:].ravel()
                ),
                "intercept": solution[:, 0, 0] + scores[:, 0],
                "fidelity": fidelity.ravel().clip(0, 1),
                "log_odds": scores[:, 0].copy(),
            }
        )


def _sigmoid_in_place(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


@dataclass(frozen=True)
class _Layers:
    """Weights and biases of affine layers with sigmoid activations between them. The last layer outputs log odds."""

    layers: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, classifier: Transformer) -> "_Layers | None":
        match classifier:
            case LogisticRegressionModel() if classifier.coefficientMatrix.numRows == 1:
                # A model trained on a single class has an infinite intercept.
                bias = np.clip(
                    [classifier.intercept],
                    np.log(_MIN_PROBABILITY),
                    -np.log(_MIN_PROBABILITY),
                )
                return cls([(classifier.coefficients.toArray()[:, None], bias)])
            case PipelineModel(
                stages=[MinMaxScalerModel(), MultilayerPerceptronClassificationModel()]
            ):
                scaler, mlp = classifier.stages
                flat_weights, layers = mlp.weights.toArray(), []
                for fan_in, fan_out in pairwise(mlp.getLayers()):
                    weights, biases, flat_weights = np.split(
                        flat_weights, [fan_in * fan_out, (fan_in + 1) * fan_out]
                    )
                    layers.append((weights.reshape(fan_in, fan_out), biases))
                data_min, (weights, biases) = scaler.originalMin.toArray(), layers[0]
                scale = (scaler.getMax() - scaler.getMin()) / (
                    scaler.originalMax.toArray() - data_min
                )
                layers[0] = (
                    weights * scale[:, None],
                    biases + (scaler.getMin() - data_min * scale) @ weights,
                )
                layers[-1] = tuple(np.diff(params) for params in layers[-1])
                return cls(layers)
        return None

    def score(
        self,
        batch: pa.RecordBatch,
        slot_to_feature: np.ndarray,
        means: np.ndarray,
        masks: np.ndarray,
    ) -> np.ndarray:
        """Return the log odds of each incident's perturbations. ``slot_to_feature`` maps slots to feature indices."""
        (weights, biases), *remaining_layers = self.layers
        slots, values = (
            pc.list_flatten(batch[name]).to_numpy() for name in ("slots", "slot_values")
        )
        incident_indices = np.repeat(
            np.arange(batch.num_rows), pc.list_value_length(batch["slots"])
        )
        baseline = np.zeros((masks.shape[1], len(biases)))
        np.add.at(baseline, slot_to_feature, means[:, None] * weights)
        contributions = np.zeros((batch.num_rows, *baseline.shape))
        np.add.at(
            contributions,
            (incident_indices, slot_to_feature[slots]),
            values[:, None] * weights[slots],
        )
        logits = masks @ (contributions - baseline)
        logits += biases + baseline.sum(axis=0)
        for weights, biases in remaining_layers:
            logits = _sigmoid_in_place(logits) @ weights + biases
        return logits[:, :, 0]


def slot_means(vectors: DataFrame) -> np.ndarray:
    return vectors.select(Summarizer.mean(col("features"))).first()[0].toArray()


def _score_with_spark(
    classifier: Transformer,
    encoded: DataFrame,
    slot_to_feature: np.ndarray,
    means: np.ndarray,
    masks: np.ndarray,
) -> DataFrame:
    """Return each ``id`` with the ``scores`` of its perturbations, computed with the classifier's ``transform``."""
    bitmasks = lit(masks.astype(np.int64) @ (1 << np.arange(masks.shape[1])))
    exploded = encoded.select(
        "id",
        vector_to_array("features").alias("own"),
        posexplode(bitmasks).alias("place", "mask"),
    )
    perturbed_values = transform(
        "own",
        lambda value, slot: when(
            getbit("mask", lit(slot_to_feature)[slot]) == 1, value
        ).otherwise(lit(means)[slot]),
    )
    scored = classifier.transform(
        exploded.select(
            "id", "place", array_to_vector(perturbed_values).alias("features")
        )
    )
    log_p0, log_p1 = (
        log(greatest(vector_to_array("probability")[label], lit(_MIN_PROBABILITY)))
        for label in (0, 1)
    )
    ordered_scores = sort_array(
        collect_list(struct("place", (log_p1 - log_p0).alias("score")))
    )
    return scored.groupBy("id").agg(ordered_scores["score"].alias("scores"))


def explain(
    model: PipelineModel,
    incidents: DataFrame,
    means: np.ndarray,
    neighbourhood: Neighbourhood,
) -> DataFrame:
    """Return one row per incident and ``feature``. ``coefficient`` is the change in log odds from keeping the feature.

    ``intercept`` and ``fidelity`` (weighted R squared) describe the incident's surrogate, and ``log_odds`` is its
    unperturbed score. ``means`` are the :func:`slot_means` of the training vectors. Incidents must have a timestamp,
    coordinates and a unique ``id``.
    """
    ship_library(incidents.sparkSession)
    encoder, classifier = model.stages
    slot_to_feature = np.array(
        [INPUTS.index(name) for name, _ in encoder.slots()], np.int32
    )
    encoded = encoder.transform(incidents).select("id", "features")
    layers = _Layers.of(classifier)

    def score_and_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, INCIDENTS_PER_BATCH):
                chunk = batch.slice(start, INCIDENTS_PER_BATCH)
                yield neighbourhood.fit(
                    chunk["id"],
                    layers.score(chunk, slot_to_feature, means, neighbourhood.kept),
                )

    def fit_from_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield neighbourhood.fit(
                batch["id"],
                pc.list_flatten(batch["scores"]).to_numpy().reshape(batch.num_rows, -1),
            )

    if layers:
        surrogates = unpack_sparse_vector(encoded).mapInArrow(
            score_and_fit, _SURROGATE_SCHEMA
        )
    else:
        surrogates = _score_with_spark(
            classifier, encoded, slot_to_feature, means, neighbourhood.kept
        ).mapInArrow(fit_from_scores, _SURROGATE_SCHEMA)
    feature_coefficients = arrays_zip(
        lit(INPUTS).alias("feature"), col("coefficients").alias("coefficient")
    )
    return surrogates.select(
        "id", inline(feature_coefficients), "intercept", "fidelity", "log_odds"
    )
