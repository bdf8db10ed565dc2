"""Tests for training jobs, evaluated on held-out incidents."""

from dataclasses import replace
from functools import partial
from statistics import fmean

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql.functions import count

from beatbook.ml import training, tuning
from beatbook.ml.tuning import BOOSTED_GRID, FOREST_GRID
from beatbook.operators import metrics, sampling
from beatbook.plans import features, models, refresh, refresh_sql, scoring
from beatbook.sources import files, tables
from beatbook.sources.catalog import CatalogDatabase
from tests.builders import make_incident, update
from tests.comparing import assert_matches_sql
from tests.settings import session_settings

pytestmark = pytest.mark.training

# Minimal grids for testing the workflow around tuning, where model size is irrelevant.
TINY_GRIDS = (
    replace(FOREST_GRID, values={"numTrees": (2,), "maxDepth": (1, 3)}),
    replace(BOOSTED_GRID, values={"maxIter": (2,), "maxDepth": (2,)}),
)


@pytest.fixture(scope="module")
def sides(spark, medium_dir):
    return tuple(
        split.count()
        for split in training.split_incidents(tables.read_incidents(spark, medium_dir))
    )


@pytest.fixture
def two_trees(monkeypatch):
    monkeypatch.setattr(
        training,
        "boosted_trees",
        partial(training.boosted_trees, maxIter=2, maxDepth=2),
    )


@pytest.mark.parametrize(
    ("job", "lowest_auc", "mean_shift"),
    [
        (models.logistic_baseline, 0.75, (-0.05, 0.05)),
        (models.forest_predictions, 0.75, (-0.05, 0.05)),
        (models.boosted_predictions, 0.75, (-0.05, 0.05)),
        (models.class_weighted_model, 0.75, (0.05, 0.5)),
        (models.neural_classifier, 0.72, (-0.05, 0.05)),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_held_out_accuracy(spark, medium_dir, sides, job, lowest_auc, mean_shift):
    scores = job(spark, medium_dir)
    rows = scores.collect()
    assert len({row.id for row in rows}) == len(rows) == sides[1]
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )
    assert (
        mean_shift[0]
        < fmean(row.probability - row.label for row in rows)
        < mean_shift[1]
    )
    assert (
        lowest_auc
        < metrics.evaluate(scores.selectExpr("*", "'m' AS model")).first().auc_roc
        < 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    incidents = tables.read_incidents(spark, odd_dir)
    flipped = incidents.selectExpr(
        "* EXCEPT (arrest)", f"arrest = {sampling.is_training()} AS arrest"
    )
    flipped.write.parquet(tables.table_path(tmp_path, "incidents"))
    before, after = (
        models.logistic_baseline(spark, data_dir).orderBy("id").collect()
        for data_dir in (odd_dir, str(tmp_path))
    )
    assert [(row.probability, row.label) for row in before] == [
        (row.probability, 1 - row.label) for row in after
    ]


def test_scoring_works_in_session_with_observed_metrics(spark, odd_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert models.logistic_baseline(session, odd_dir).collect()


def test_forest_handles_single_class(spark, data):
    rows = [make_incident(id, district=id % 3) for id in range(30)]
    assert {
        row.probability
        for row in models.forest_predictions(spark, data(incidents=rows)).collect()
    } == {0.0}


def test_cross_validation_matches_manual_per_fold_fits(spark, small_dir):
    dataset = training.TrainingSet(
        training.split_incidents(tables.read_incidents(spark, small_dir))[0]
    )
    [result] = tuning.tune(dataset, TINY_GRIDS[:1])
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", metricName="areaUnderPR", numBins=0
    )
    for trial in result.trials:
        fold_models = (
            training.random_forest(**trial.setting).fit(
                dataset.vectors.filter(f"fold != {fold}")
            )
            for fold in range(3)
        )
        aucs = (
            evaluator.evaluate(
                model.transform(dataset.vectors.filter(f"fold = {fold}"))
            )
            for fold, model in enumerate(fold_models)
        )
        assert trial.mean_auc_pr == pytest.approx(fmean(aucs), abs=1e-9)
    assert result.best.mean_auc_pr == max(trial.mean_auc_pr for trial in result.trials)
    assert (
        result.model.stages[-1].getOrDefault("maxDepth")
        == result.best.setting["maxDepth"]
    )


@pytest.mark.parametrize(
    ("job", "grid"),
    [(models.forest_tuning, FOREST_GRID), (models.boosted_tuning, BOOSTED_GRID)],
)
def test_tuning_reports_every_param_combination_and_saves_best_model(
    spark, medium_dir, out, job, grid
):
    rows = job(spark, medium_dir, out).collect()
    assert [tuple(row[:2]) for row in rows] == [
        tuple(params.values()) for params in grid.settings()
    ]
    [best] = (row for row in rows if row.is_best)
    assert best == max(rows, key=lambda row: row.mean_auc_pr)
    assert 0.55 < best.mean_auc_pr < 0.95 and 0.55 < best.test_auc_pr < 0.95
    assert sum(row.test_auc_pr is None for row in rows) == 3
    assert (
        training.load_model(models.model_folder(out, grid.short_name))
        .stages[-1]
        .getMaxDepth()
        == best.max_depth
    )


def test_training_publishes_models_vectors_predictions_and_metrics(
    spark, medium_dir, small_dir, sides, out
):
    models.arrest_model_training(spark, small_dir, out, grids=TINY_GRIDS)
    report = (
        models.arrest_model_training(spark, medium_dir, out).orderBy("auc_pr").collect()
    )
    assert [row.is_best for row in report] == [False, True]
    assert all(
        (row.train_rows, row.test_rows) == sides
        and 0.72 < row.auc_roc < 0.95
        and row.auc_pr > 0.55
        for row in report
    )
    assert {row.model for row in report if row.step_size is None} == {
        training.FOREST_NAME
    }

    catalog = CatalogDatabase(spark, files.qualify_path(spark, out))
    assert (
        tuple(
            features.read_vectors(spark, out, split).count()
            for split in features.SPLIT_NAMES
        )
        == sides
    )
    assert [catalog.read(table).count() for table in catalog.table_names("ml_*")] == [
        sides[1],
        sides[1],
        2,
    ]

    test = features.read_split(spark, medium_dir).test
    for grid in tuning.GRIDS:
        [row] = (row for row in report if row.model == grid.name)
        saved_model = training.load_model(models.model_folder(out, grid.short_name))
        [actual] = metrics.evaluate_models(
            [training.score_with_labels(saved_model, test)]
        )
        assert (
            actual.auc_roc,
            actual.auc_pr,
            actual.accuracy,
            actual.f1,
        ) == pytest.approx(row[6:10], abs=1e-12)


def test_select_best_model_returns_first_on_tie():
    first, second, worse = (
        metrics.Evaluation(auc_pr=auc) for auc in (0.7, 0.7 + 1e-15, 0.6)
    )
    assert metrics.select_best_model([worse, first, second]) is first


def test_max_train_rows_does_not_limit_scored_test_rows(spark, medium_dir, sides, out):
    [row] = models.arrest_model_training(
        spark, medium_dir, out, grids=TINY_GRIDS[1:], max_train_rows=500
    ).collect()
    assert (row.train_rows, row.test_rows) == (500, sides[1])


def test_partition_count_depends_only_on_row_count_and_large_fits_run_sequentially(
    spark,
):
    def get_num_partitions(num_rows):
        return training.repartition_for_training(
            spark.range(10), num_rows
        ).rdd.getNumPartitions()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert [
            get_num_partitions(num_rows) for num_rows in (0, 30_000, 500_000, 10**8)
        ] == [1, 3, 8, 1000]
    assert [
        tuning.parallel_fits(spark, num_rows, 1000) for num_rows in (10, 10**9)
    ] == [tuning.MAX_PARALLEL_FITS, 1]


def test_ablating_categorical_features_causes_largest_auc_pr_loss(
    spark, medium_dir, sides
):
    report = {
        row.feature_set: row
        for row in models.feature_ablation(spark, medium_dir).collect()
    }
    assert [row.input_count for row in report.values()] == [18, 14, 13, 12, 15, 14]
    assert all((row.train_rows, row.test_rows) == sides for row in report.values())
    assert (
        report["all"].slot_count - report["no_geospatial"].slot_count == 3
        and report["all"].auc_pr_loss == 0
    )
    no_categorical = report.pop("no_categorical")
    assert no_categorical.slot_count == 14 and no_categorical.auc_pr_loss >= 0.2
    assert all(
        0.75 < row.auc_roc < 0.95 and row.auc_pr_loss < no_categorical.auc_pr_loss
        for row in report.values()
    )


def test_pilot_tree_models_outperform_linear_model(spark, medium_dir, out):
    aucs = {
        row.model: row.auc_roc
        for row in models.pilot_model_comparison(spark, medium_dir, out).collect()
    }
    assert (
        0.5
        < aucs.pop(training.LOGISTIC_NAME)
        < 0.72
        <= min(aucs.values())
        <= max(aucs.values())
        < 0.95
    )
    assert [
        spark.read.csv(f"{out}/{report}", header=True).count()
        for report in ("class_counts", "top_features")
    ] == [2, 10]


def test_offence_type_and_code_have_high_feature_importance(spark, medium_dir):
    rows = scoring.feature_importance(spark, medium_dir).collect()
    for model in (training.FOREST_NAME, training.BOOSTED_NAME):
        importances = {
            row.feature: row.importance
            for row in sorted(rows, key=lambda row: row.importance_rank)
            if row.model == model
        }
        assert len(importances) == 18 and sum(importances.values()) == pytest.approx(1)
        assert list(importances.values()) == sorted(importances.values(), reverse=True)
        assert importances["primary_type"] + importances["iucr"] >= 0.3


def test_full_refresh_resumes_after_failure_without_catalog(
    spark, small_dir, out, monkeypatch
):
    run = partial(refresh.full_refresh_run, spark, small_dir, out, grids=TINY_GRIDS)
    with pytest.raises(RuntimeError, match="has not finished"):
        run(stages=[3])
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(features, "export_vectors", lambda *_: 1 / 0)
        run()
    with pytest.raises(RuntimeError, match="training step has not finished"):
        run(stages=[4])

    assert run(database="after_restart", stages=[3]).count() == 5
    monkeypatch.setattr(models, "train_and_publish", None)
    assert_matches_sql(
        run(database="after_another_restart"), small_dir, refresh_sql.ARTIFACT_COUNTS
    )
