"""Hyperparameter tuning by cross-validated AUC-PR.

MLlib's ``CrossValidator`` processes folds sequentially, and tree training leaves most cores idle between
levels. Here the fits for all folds, parameter combinations and model families share one pool, and their
scores are evaluated together with the same exact metric used in every other report.
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import SparkSession

from beatbook.ml import compact, training
from beatbook.ml.training import TrainingSet
from beatbook.operators import metrics
from beatbook.operators.sampling import NUM_FOLDS
from beatbook.workspace import (
    checkpoint,
    run_concurrently,
    materialize,
    scratch_folder,
    scratch_scope,
)

MAX_PARALLEL_FITS = 12
# Concurrent fits need fewer tasks each, and every task builds a set of histograms per tree level.
SHARED_FIT_PARTITIONS = 2
BYTES_PER_BINNED_SLOT = 4
# Boosting holds two generations of its blocks at a time.
BYTES_PER_COMPACT_ROW = 128
CACHE_BYTES_PER_CORE = 600 * 2**20


@dataclass(frozen=True)
class SearchGrid:
    """A model family and the candidate values for each hyperparameter. Ties go to the earlier value."""

    name: str
    short_name: str
    classifier: Callable[..., Estimator]
    values: dict[str, tuple]

    def settings(self) -> list[dict]:
        return [
            dict(zip(self.values, combination))
            for combination in itertools.product(*self.values.values())
        ]

    def __repr__(self) -> str:
        return f"Grid({self.name!r}, {self.values!r})"


FOREST_GRID = SearchGrid(
    training.FOREST_NAME,
    "rf",
    training.random_forest,
    {"numTrees": (20, 50), "maxDepth": (5, 10)},
)
BOOSTED_GRID = SearchGrid(
    training.BOOSTED_NAME,
    "gbt",
    training.boosted_trees,
    {"maxDepth": (3, 6), "stepSize": (0.05, 0.1)},
)
GRIDS = (FOREST_GRID, BOOSTED_GRID)


@dataclass(frozen=True)
class Trial:
    """A parameter combination and its mean AUC-PR over the folds containing both classes (None if there are none)."""

    setting: dict
    mean_auc_pr: float | None


@dataclass(frozen=True)
class TuningResult:
    grid: SearchGrid
    trials: list[Trial]
    best: Trial
    model: PipelineModel


def parallel_fits(spark: SparkSession, rows: int, slots: int) -> int:
    """Return how many concurrent fits cluster memory allows, at least one. Each caches a binned copy of its rows."""
    cache_bytes = spark.sparkContext.defaultParallelism * CACHE_BYTES_PER_CORE
    row_bytes = (
        BYTES_PER_COMPACT_ROW
        if compact.is_large(rows, slots)
        else BYTES_PER_BINNED_SLOT * slots
    )
    return min(max(cache_bytes // max(row_bytes * rows, 1), 1), MAX_PARALLEL_FITS)


def _build_individual_scoring_tasks(
    data: TrainingSet, classifiers: Sequence[Estimator], folder: str
) -> list[Callable]:
    vectors = checkpoint(
        training.repartition_for_training(
            data.vectors, data.rows, SHARED_FIT_PARTITIONS
        )
    )

    def score_fold(index: int, fold: int) -> None:
        model = training.fit_classifier(
            classifiers[index].copy(), vectors.filter(f"fold != {fold}"), data.shape
        )
        scores = training.with_probability(
            model.transform(vectors.filter(f"fold = {fold}"))
        )
        scores.select("label", "probability").write.parquet(
            f"{folder}/candidate={index}/fold={fold}"
        )

    # Grids list their most expensive combinations last; schedule those first to avoid stragglers.
    task_order = itertools.product(reversed(range(len(classifiers))), range(NUM_FOLDS))
    return [partial(score_fold, index, fold) for index, fold in task_order]


def _build_joint_scoring_tasks(
    data: TrainingSet, classifiers: Sequence[Estimator], folder: str
) -> list[Callable]:
    """Build tasks in which compatible candidates share each fold's training passes and its validation pass."""
    train_dfs = [
        data.coded_with_folds.filter(f"fold != {fold}") for fold in range(NUM_FOLDS)
    ]
    validation_dfs = [data.fold_vectors(fold) for fold in range(NUM_FOLDS)]

    def score_fold(fit_group: Callable, indices: list[int], fold: int) -> None:
        models = fit_group(
            [classifiers[index] for index in indices], train_dfs[fold], data.shape
        )
        scores = validation_dfs[fold]
        for index, model in zip(indices, models):
            scored = training.with_probability(model.transform(scores))
            scores = scored.selectExpr(*scores.columns, f"probability AS score_{index}")
        with scratch_scope():
            scores = materialize(scores.drop("features"))
            for index in indices:
                candidate_scores = scores.selectExpr(
                    "label", f"score_{index} AS probability"
                )
                candidate_scores.write.parquet(
                    f"{folder}/candidate={index}/fold={fold}"
                )

    task_order = itertools.product(
        reversed(training.group_joint_fits(classifiers)), range(NUM_FOLDS)
    )
    return [partial(score_fold, *group, fold) for group, fold in task_order]


def _cross_validate(
    data: TrainingSet, candidates: Sequence[tuple[SearchGrid, dict]], workers: int
) -> list[float | None]:
    spark = data.spark
    classifiers = [grid.classifier(**params) for grid, params in candidates]
    folder = scratch_folder(spark)
    build_tasks = (
        _build_joint_scoring_tasks
        if all(map(data.takes_codes, classifiers))
        else _build_individual_scoring_tasks
    )
    run_concurrently(spark, build_tasks(data, classifiers, folder), workers)

    scores = spark.read.schema(
        "label DOUBLE, probability DOUBLE, candidate INT, fold INT"
    ).parquet(folder)
    fold_metrics = (
        metrics.evaluate(scores, ["candidate", "fold"])
        .filter("auc_pr IS NOT NULL")
        .collect()
    )
    candidate_aucs = [
        [row.auc_pr for row in fold_metrics if row.candidate == index]
        for index in range(len(candidates))
    ]
    return [fmean(aucs) if aucs else None for aucs in candidate_aucs]


def tune(
    data: TrainingSet, grids: Sequence[SearchGrid], workers: int | None = None
) -> list[TuningResult]:
    """Cross-validate each grid, then refit with its best parameters on the full training set."""
    candidates = [(grid, params) for grid in grids for params in grid.settings()]
    spark = data.spark
    workers = workers or parallel_fits(spark, data.rows, len(data.encoder.slots()))
    mean_aucs = iter(_cross_validate(data, candidates, workers))
    trials = [
        [Trial(params, next(mean_aucs)) for params in grid.settings()] for grid in grids
    ]
    best_trials = [
        max(grid_trials, key=lambda trial: trial.mean_auc_pr or 0.0)
        for grid_trials in trials
    ]
    refit_tasks = [
        partial(data.fit, grid.classifier(**best.setting))
        for grid, best in zip(grids, best_trials)
    ]
    models = run_concurrently(spark, refit_tasks, workers)
    return [TuningResult(*fields) for fields in zip(grids, trials, best_trials, models)]


def build_grid_manifest(grids: Sequence[SearchGrid]) -> list[tuple[str, str, str]]:
    """Return a (model name, parameter name, candidate values) row for each hyperparameter."""
    return [
        (grid.name, name, ", ".join(map(str, values)))
        for grid in grids
        for name, values in grid.values.items()
    ]
