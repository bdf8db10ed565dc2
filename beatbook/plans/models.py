"""Training, tuning and model selection jobs for arrest prediction.

``max_train_rows`` caps the number of labelled rows used for training. There is no cap by default, and the full test
set is always scored.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.ml import pilot, training, tuning
from beatbook.ml.compact import Shape
from beatbook.ml.encoding import INPUT_GROUPS, INPUTS
from beatbook.ml.training import TrainingSet
from beatbook.ml.tuning import BOOSTED_GRID, FOREST_GRID, GRIDS, SearchGrid
from beatbook.operators import metrics, sampling
from beatbook.plans import features, warehouse
from beatbook.plans.features import read_split
from beatbook.sources import formats, tables
from beatbook.sources.catalog import CatalogDatabase
from beatbook.workspace import (
    run_concurrently,
    create_local_df,
    materialize,
    output_folder,
)

PREDICTIONS_SCHEMA = "id BIGINT, label DOUBLE, probability DOUBLE, prediction DOUBLE"
EVALUATION_SCHEMA = (
    "model STRING, auc_roc DOUBLE, auc_pr DOUBLE, accuracy DOUBLE, f1 DOUBLE"
)
EVALUATION_TABLE = "ml_test_evaluation"
GRID_MANIFEST_SCHEMA = "model STRING, param STRING, values_tested STRING"
PILOT_TOP_FEATURES = 10
RAW_INPUTS = ["hour_of_day", "day_of_week", "month", "latitude", "longitude"]
FEATURE_SETS = {
    "all": INPUTS,
    **{
        f"no_{group}": [name for name in INPUTS if name not in excluded]
        for group, excluded in INPUT_GROUPS.items()
    },
    "raw": [*INPUT_GROUPS["categorical"], *INPUT_GROUPS["numerical"], *RAW_INPUTS],
}

# Maps MLlib parameter names to report column definitions.
_HYPERPARAM_COLUMNS = {
    "numTrees": "num_trees INT",
    "maxDepth": "max_depth INT",
    "stepSize": "step_size DOUBLE",
}
_TRAINING_REPORT_SCHEMA = f"""
    model STRING, train_rows BIGINT, test_rows BIGINT, {", ".join(_HYPERPARAM_COLUMNS.values())},
    auc_roc DOUBLE, auc_pr DOUBLE, accuracy DOUBLE, f1 DOUBLE, is_best BOOLEAN
"""
_ABLATION_REPORT_SCHEMA = """
    feature_set STRING, input_count INT, slot_count INT, train_rows BIGINT, test_rows BIGINT,
    auc_roc DOUBLE, auc_pr DOUBLE, auc_pr_loss DOUBLE
"""
_PILOT_REPORT_SCHEMA = "model STRING, train_rows BIGINT, test_rows BIGINT, auc_roc DOUBLE, auc_pr DOUBLE, accuracy DOUBLE"


def model_folder(root: str, short_name: str) -> str:
    return f"{root}/models/{short_name}"


def predictions_folder(root: str, short_name: str) -> str:
    return f"{root}/predictions/{short_name}"


def predictions_table(grid: SearchGrid) -> str:
    return f"ml_predictions_{grid.short_name}"


def publish_model(
    model: PipelineModel, test: DataFrame, root: str, short_name: str
) -> DataFrame:
    """Save a model, write its test labels and predictions as CSV, and return a DataFrame over the written files."""
    spark = test.sparkSession
    path = predictions_folder(root, short_name)
    save_task = partial(training.save_model, model, model_folder(root, short_name))
    run_concurrently(
        spark,
        [
            save_task,
            lambda: formats.write_csv(training.score_with_labels(model, test), path),
        ],
    )
    return formats.read_csv(spark, path, PREDICTIONS_SCHEMA)


def _fit_and_publish(
    split: training.Split, root: str, grid: SearchGrid, max_train_rows: int | None
) -> DataFrame:
    model = TrainingSet(split.train, max_train_rows).fit(grid.classifier())
    return publish_model(model, split.test, root, grid.short_name)


def logistic_baseline(
    spark: SparkSession, data_dir: str, max_train_rows: int | None = None
) -> DataFrame:
    """Score the test set with the logistic regression baseline."""
    train_df, test_df = read_split(spark, data_dir)
    return training.score_with_labels(
        TrainingSet(train_df, max_train_rows).fit(training.logistic_regression()),
        test_df,
    )


def forest_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Fit and save the random forest with its tuned hyperparameters, and score the test set."""
    root = output_folder(spark, output_dir, "forest_predictions")
    return _fit_and_publish(
        read_split(spark, data_dir), root, FOREST_GRID, max_train_rows
    )


def boosted_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Fit and save the boosted trees with their tuned hyperparameters, and score the test set."""
    root = output_folder(spark, output_dir, "boosted_predictions")
    return _fit_and_publish(
        read_split(spark, data_dir), root, BOOSTED_GRID, max_train_rows
    )


def class_weighted_model(
    spark: SparkSession, data_dir: str, max_train_rows: int | None = None
) -> DataFrame:
    """Score the test set with boosted trees trained with balanced class weights, which improves recall on arrests."""
    train_df, test_df = read_split(spark, data_dir)
    return training.score_with_labels(
        TrainingSet(train_df, max_train_rows).fit_balanced(training.boosted_trees()),
        test_df,
    )


def oversampled_model(
    spark: SparkSession, data_dir: str, max_train_rows: int | None = None
) -> DataFrame:
    """Score the test set with boosted trees fitted on a training set balanced by SMOTE oversampling."""
    train_df, test_df = read_split(spark, data_dir)
    return training.score_with_labels(
        TrainingSet(train_df, max_train_rows).fit_oversampled(training.boosted_trees()),
        test_df,
    )


def neural_classifier(
    spark: SparkSession, data_dir: str, max_train_rows: int | None = None
) -> DataFrame:
    """Score the test set with a multilayer perceptron, for comparison with the tree models."""
    train_df, test_df = read_split(spark, data_dir)
    training_set = TrainingSet(train_df, max_train_rows)
    return training.score_with_labels(
        training_set.fit(training.perceptron(len(training_set.encoder.slots()))),
        test_df,
    )


def feature_ablation(
    spark: SparkSession, data_dir: str, max_train_rows: int | None = None
) -> DataFrame:
    """Measure each feature group's contribution to the boosted trees, and compare encoded features with raw values."""
    train_df, test_df = read_split(spark, data_dir)
    full_set = TrainingSet(train_df, max_train_rows, [*INPUTS, *RAW_INPUTS])

    def fit_and_score(input_cols: list[str]) -> tuple[int, DataFrame]:
        training_set = full_set.narrowed(input_cols)
        scores_df = training.score_with_labels(
            training_set.fit(training.boosted_trees()), test_df
        )
        return len(training_set.encoder.slots()), materialize(scores_df)

    parallelism = tuning.parallel_fits(
        spark, full_set.rows, len(full_set.encoder.slots())
    )
    slot_counts, score_dfs = zip(
        *run_concurrently(
            spark,
            [partial(fit_and_score, cols) for cols in FEATURE_SETS.values()],
            parallelism,
        )
    )
    results = metrics.evaluate_models(score_dfs)
    rows = [
        (
            name,
            len(input_cols),
            slot_count,
            full_set.rows,
            result.row_count,
            result.auc_roc,
            result.auc_pr,
        )
        + (None if result.auc_pr is None else results[0].auc_pr - result.auc_pr,)
        for (name, input_cols), slot_count, result in zip(
            FEATURE_SETS.items(), slot_counts, results
        )
    ]
    return create_local_df(spark, rows, _ABLATION_REPORT_SCHEMA)


def _run_grid_search(
    spark: SparkSession,
    data_dir: str,
    root: str,
    grid: SearchGrid,
    max_train_rows: int | None,
) -> DataFrame:
    """Return metrics for each hyperparameter combination in ``grid``, and save the best model and the grid manifest."""
    train_df, test_df = read_split(spark, data_dir)
    [tuned] = tuning.tune(TrainingSet(train_df, max_train_rows), [grid])
    formats.write_report(
        create_local_df(
            spark, tuning.build_grid_manifest([grid]), GRID_MANIFEST_SCHEMA
        ),
        f"{root}/grid",
    )
    [test_metrics] = metrics.evaluate_models(
        [publish_model(tuned.model, test_df, root, grid.short_name)]
    )

    rows = []
    for trial in tuned.trials:
        is_best = trial is tuned.best
        rows.append(
            (
                *trial.setting.values(),
                trial.mean_auc_pr,
                is_best,
                test_metrics.auc_pr if is_best else None,
            )
        )
    hyperparam_ddl = ", ".join(_HYPERPARAM_COLUMNS[name] for name in grid.values)
    return create_local_df(
        spark,
        rows,
        f"{hyperparam_ddl}, mean_auc_pr DOUBLE, is_best BOOLEAN, test_auc_pr DOUBLE",
    )


def forest_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Cross-validate the random forest's tree count and depth, then refit, save and evaluate the best model."""
    return _run_grid_search(
        spark,
        data_dir,
        output_folder(spark, output_dir, "forest_tuning"),
        FOREST_GRID,
        max_train_rows,
    )


def boosted_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Cross-validate the boosted trees' depth and step size, then refit, save and evaluate the best model."""
    return _run_grid_search(
        spark,
        data_dir,
        output_folder(spark, output_dir, "boosted_tuning"),
        BOOSTED_GRID,
        max_train_rows,
    )


def _get_hyperparams(tree_model: Transformer) -> tuple[int, int, float | None]:
    step_size = (
        tree_model.getOrDefault("stepSize") if tree_model.hasParam("stepSize") else None
    )
    return tree_model.getNumTrees, tree_model.getOrDefault("maxDepth"), step_size


def train_and_publish(
    incidents: DataFrame,
    root: str,
    grids: Sequence[SearchGrid] = GRIDS,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Tune each model family and overwrite the feature vectors, models, predictions and evaluation under ``root``."""
    spark = incidents.sparkSession
    split = training.split_incidents(incidents)
    training_set = TrainingSet(split.train, max_train_rows)
    # The export does not depend on a model, so run it concurrently on the cores that tuning leaves idle.
    export_task = partial(features.export_vectors, training_set.encoder, split, root)
    tuned_models, _ = run_concurrently(
        spark, [partial(tuning.tune, training_set, grids), export_task]
    )

    publish_tasks = [
        partial(publish_model, tuned.model, split.test, root, tuned.grid.short_name)
        for tuned in tuned_models
    ]
    results = metrics.evaluate_models(run_concurrently(spark, publish_tasks))
    best_result = metrics.select_best_model(results)
    rows = [
        (
            tuned.grid.name,
            training_set.rows,
            result.row_count,
            *_get_hyperparams(tuned.model.stages[-1]),
        )
        + (
            result.auc_roc,
            result.auc_pr,
            result.accuracy,
            result.f1,
            result is best_result,
        )
        for tuned, result in zip(tuned_models, results)
    ]
    report_df = create_local_df(spark, rows, _TRAINING_REPORT_SCHEMA)
    formats.write_report(
        report_df.select(*StructType.fromDDL(EVALUATION_SCHEMA).names),
        f"{root}/evaluation",
    )
    return report_df


def register_result_tables(
    database: CatalogDatabase, root: str, grids: Sequence[SearchGrid] = GRIDS
) -> None:
    """Register external tables over the CSV files written by :func:`train_and_publish`."""
    database.declare_csv(
        EVALUATION_TABLE, f"{root}/evaluation", StructType.fromDDL(EVALUATION_SCHEMA)
    )
    for grid in grids:
        path = predictions_folder(root, grid.short_name)
        database.declare_csv(
            predictions_table(grid), path, StructType.fromDDL(PREDICTIONS_SCHEMA)
        )


def arrest_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    grids: Sequence[SearchGrid] = GRIDS,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Tune and evaluate a random forest and boosted trees, and publish the models, predictions and metrics."""
    root = output_folder(spark, output_dir, "arrest_model_training")
    catalog = CatalogDatabase(spark, root, database)
    incidents = warehouse.declare_incidents(
        catalog, tables.table_path(data_dir, warehouse.INCIDENTS)
    )
    report_df = train_and_publish(incidents, root, grids, max_train_rows)
    register_result_tables(catalog, root, grids)
    return report_df


def pilot_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Compare three untuned models on the compact feature set to decide which model families to tune.

    The class counts and the random forest's top feature importances are written as CSV reports.
    """
    root = output_folder(spark, output_dir, "pilot_model_comparison")
    features_df = pilot.build_feature_table(tables.read_incidents(spark, data_dir))
    split_expr = f"{sampling.is_training()} AS is_training"
    labelled_df = materialize(
        features_df.selectExpr("*", "CAST(arrest_flag AS DOUBLE) AS label", split_expr)
    )
    formats.write_report(
        labelled_df.groupBy("arrest_flag").count(),
        f"{root}/class_counts",
        order_by=["arrest_flag"],
    )

    train_df, test_df = sampling.train_test_split(labelled_df, flag="is_training")
    if max_train_rows is not None:
        train_df = sampling.exact_sample(train_df, str(max_train_rows))
    train_count = train_df.count()
    classifiers = pilot.untuned_classifiers()
    train_by_model = pilot.training_rows(train_df, train_count)

    def fit_and_score(name: str) -> tuple[Transformer, DataFrame]:
        model = training.fit_classifier(
            classifiers[name],
            train_by_model[name],
            Shape(train_count, (), len(pilot.FEATURES)),
        )
        scores_df = training.with_probability(
            model.transform(pilot.assemble_features(test_df))
        )
        return model, materialize(scores_df.select("label", "probability"))

    parallelism = tuning.parallel_fits(spark, train_count, len(pilot.FEATURES))
    models, score_dfs = zip(
        *run_concurrently(
            spark, [partial(fit_and_score, name) for name in classifiers], parallelism
        )
    )

    forest = dict(zip(classifiers, models))[training.FOREST_NAME]
    importances = sorted(
        zip(pilot.FEATURES, forest.featureImportances.toArray().tolist()),
        key=lambda item: -item[1],
    )
    top_features_df = create_local_df(
        spark, importances[:PILOT_TOP_FEATURES], "feature STRING, importance DOUBLE"
    )
    formats.write_report(top_features_df, f"{root}/top_features")

    rows = [
        (
            name,
            train_count,
            result.row_count,
            result.auc_roc,
            result.auc_pr,
            result.accuracy,
        )
        for name, result in zip(classifiers, metrics.evaluate_models(score_dfs))
    ]
    return create_local_df(spark, rows, _PILOT_REPORT_SCHEMA)
