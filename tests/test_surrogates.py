import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from beatbook.ml import surrogates, training
from beatbook.ml.encoding import INPUTS
from beatbook.ml.surrogates import Neighbourhood
from beatbook.plans import models, scoring
from beatbook.plans.features import read_split
from beatbook.workspace import materialize

CLASSIFIERS = {
    "logistic": lambda num_features: training.logistic_regression(),
    "neural": lambda num_features: training.perceptron(
        num_features, hidden=(6, 3), iterations=15
    ),
    "forest": lambda num_features: training.random_forest(numTrees=3, maxDepth=3),
}


def test_perturbations_are_distinct_full_rank_and_weighted_by_retained_features():
    neighbourhood = Neighbourhood()
    assert (
        len(np.unique(neighbourhood.kept, axis=0))
        == surrogates.NUM_PERTURBATIONS
        >= 200
        and neighbourhood.kept[0].all()
    )
    assert (
        np.linalg.matrix_rank(
            np.column_stack([np.ones(len(neighbourhood.kept)), neighbourhood.kept])
        )
        == len(INPUTS) + 1
    )
    retained_counts = neighbourhood.kept.sum(axis=1)
    assert (
        (retained_counts[:, None] > retained_counts)
        == (neighbourhood.weights[:, None] > neighbourhood.weights)
    ).all()


def test_fit_recovers_linear_model_and_reports_low_fidelity_for_nonlinear_model():
    neighbourhood = Neighbourhood()
    true_coefficients = np.linspace(-2, 3, len(INPUTS))
    scores = [
        neighbourhood.kept @ true_coefficients - 7,
        np.full(len(neighbourhood.kept), 0.1),
        neighbourhood.kept[:, :6].sum(axis=1) % 2,
    ]
    linear, constant, parity = neighbourhood.fit(
        pa.array([1, 2, 3]), np.array(scores)
    ).to_pylist()
    assert [
        linear["intercept"],
        linear["fidelity"],
        *linear["coefficients"],
    ] == pytest.approx([-7, 1, *true_coefficients])
    assert [constant["intercept"], constant["fidelity"], *constant["coefficients"]] == [
        0.1,
        1,
        *[0] * len(INPUTS),
    ]
    assert 0 <= parity["fidelity"] < 0.4


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_explanations_match_weighted_least_squares_on_model_scores(
    spark, odd_dir, kind
):
    train_df, test_df = read_split(spark, odd_dir)
    training_set = training.TrainingSet(train_df)
    neighbourhood = Neighbourhood()
    sample_df = materialize(test_df.orderBy("id").limit(4))
    model = training_set.fit(CLASSIFIERS[kind](len(training_set.encoder.slots())))
    feature_means = np.mean(
        [row.features.toArray() for row in training_set.vectors.collect()], axis=0
    )
    keep_masks = (
        neighbourhood.kept[
            :, [INPUTS.index(name) for name, _ in training_set.encoder.slots()]
        ]
        == 1
    )
    perturbed_rows = [
        (row.id, index, Vectors.dense(vector))
        for row in training_set.encoder.transform(sample_df).collect()
        for index, vector in enumerate(
            np.where(keep_masks, row.features.toArray(), feature_means)
        )
    ]
    scored_df = model.stages[-1].transform(
        spark.createDataFrame(perturbed_rows, ["id", "place", "features"])
    )
    probabilities = np.array(
        [row.probability for row in scored_df.orderBy("id", "place").collect()]
    )

    explanations = surrogates.explain(
        model, sample_df, surrogates.slot_means(training_set.vectors), neighbourhood
    ).toPandas()
    design_matrix = np.column_stack(
        [neighbourhood.kept, np.ones(len(neighbourhood.kept))]
    )
    sqrt_weights = np.sqrt(neighbourhood.weights)
    for (_, explanation), scores in zip(
        explanations.groupby("id"),
        np.diff(np.log(probabilities)).reshape(4, -1),
        strict=True,
    ):
        solution, [residual_sum_squares], *_ = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], scores * sqrt_weights
        )
        fidelity = (
            1
            - residual_sum_squares
            / np.cov(scores, aweights=neighbourhood.weights, ddof=0)
            if np.ptp(scores)
            else 1
        )
        [fit_summary] = set(
            zip(explanation.intercept, explanation.fidelity, explanation.log_odds)
        )
        assert explanation.feature.tolist() == INPUTS
        assert [*explanation.coefficient, *fit_summary] == pytest.approx(
            [*solution, fidelity, scores[0]], abs=1e-7
        )


def test_surrogates_cover_test_set_for_both_models_and_are_exact_for_logistic(
    spark, small_dir
):
    explanations = scoring.local_surrogates(spark, small_dir).toPandas()
    probabilities = (
        models.logistic_baseline(spark, small_dir)
        .toPandas()
        .set_index("id")
        .probability.sort_index()
    )
    assert (
        len(explanations)
        == len(explanations.drop_duplicates(["model", "id", "feature"]))
        == 2 * len(probabilities) * len(INPUTS)
    )
    assert explanations.fidelity.between(0, 1).all() and np.isfinite(
        explanations.iloc[:, 3:]
    ).all(axis=None)

    logistic = explanations[explanations.model == "logistic"]
    per_incident = logistic.groupby("id").agg(
        {"coefficient": "sum", "intercept": "first", "log_odds": "first"}
    )
    assert logistic.fidelity.min() > 1 - 1e-9 and np.ptp(per_incident.intercept) < 1e-9
    assert np.allclose(
        per_incident.coefficient + per_incident.intercept,
        per_incident.log_odds,
        atol=1e-9,
    )
    assert np.allclose(
        1 / (1 + np.exp(-per_incident.log_odds)), probabilities, atol=1e-6
    )
    assert explanations[explanations.model == "neural"].fidelity.min() < 1 - 1e-6
