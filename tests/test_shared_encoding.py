"""Tests that jobs fitting multiple models avoid re-encoding their training rows."""

from functools import partial

import pytest

from beatbook.ml import boosting, compact, training, tuning
from beatbook.ml.encoding import IncidentEncoder
from beatbook.plans import features, models


@pytest.fixture
def short_fits(monkeypatch):
    """Force the large-dataset code path and limit boosted models to one shallow tree."""
    monkeypatch.setattr(compact, "MAX_DENSE_VALUES", 0)
    monkeypatch.setattr(
        training,
        "boosted_trees",
        partial(training.boosted_trees, maxIter=1, maxDepth=2),
    )


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that collects the arguments of each call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_tuning_reuses_materialized_folds_instead_of_rehashing_ids(
    spark, small_dir, short_fits, monkeypatch
):
    fit_calls = record_calls(monkeypatch, boosting, "fit_together")
    materialize_calls = record_calls(monkeypatch, training, "materialize")
    training_set = training.TrainingSet(features.read_split(spark, small_dir).train)
    tuning.tune(
        training_set,
        [
            tuning.SearchGrid(
                "Boosted", "gbt", training.boosted_trees, {"stepSize": (0.1,)}
            )
        ],
    )
    assert not any(
        "md5" in df._jdf.queryExecution().toString() for _, df, _ in fit_calls
    )
    assert (
        sum(df.count() for _, df, _ in fit_calls) == 3 * training_set.rows
        and len(materialize_calls) == 1
    )


def test_ablation_fits_encoder_and_materializes_training_rows_once(
    spark, small_dir, short_fits, monkeypatch
):
    fit_calls = record_calls(monkeypatch, IncidentEncoder, "_fit")
    materialize_calls = record_calls(monkeypatch, training, "materialize")
    assert models.feature_ablation(spark, small_dir).count() == 6
    assert (len(fit_calls), len(materialize_calls)) == (1, 1)


def test_narrowed_training_set_matches_one_built_from_same_inputs(spark, small_dir):
    train_df = features.read_split(spark, small_dir).train
    inputs = ["beat", "iucr", "month", "district"]
    actual = training.TrainingSet(
        train_df, inputs=[*models.INPUTS, *models.RAW_INPUTS]
    ).narrowed(inputs)
    expected = training.TrainingSet(train_df, inputs=inputs)
    assert (actual.encoder.slots(), actual.shape) == (
        expected.encoder.slots(),
        expected.shape,
    )
    assert actual.coded.columns == expected.coded.columns
    assert sorted(actual.coded.collect()) == sorted(expected.coded.collect())
