"""Scoring, monitoring and explainability jobs for the gradient-boosted tree model.

Jobs that accept ``model_dir`` load a saved model, such as the one written by ``boosted_predictions``. If it is
omitted, they train and save the model first, using at most ``max_train_rows`` rows when that is set.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.functions import times
from beatbook.ml import (
    cold_start,
    compact,
    shapley,
    surrogates,
    training,
    trees,
    tuning,
)
from beatbook.ml.training import TrainingSet
from beatbook.ml.tuning import BOOSTED_GRID
from beatbook.operators import drift, metrics, revisions
from beatbook.operators.preparation import IS_COMPLETE, SOURCE_COLUMNS
from beatbook.plans.features import read_split
from beatbook.plans.models import model_folder
from beatbook.sources import formats, tables
from beatbook.sources.catalog import CatalogDatabase
from beatbook.sources.published import StepCheckpoint
from beatbook.sources.serving import ServingDatabase
from beatbook.workspace import (
    run_concurrently,
    create_local_df,
    materialize,
    output_folder,
)

PATROL_WINDOW_HOURS = 4


def get_or_train_boosted_model(
    spark: SparkSession,
    data_dir: str,
    root: str,
    model_dir: str | None,
    max_train_rows: int | None,
) -> str:
    """Return ``model_dir`` if set, otherwise the path of a model trained under ``root``.

    Training is skipped if that model was already trained on the same incidents.
    """
    if model_dir:
        return model_dir
    model_path = model_folder(root, BOOSTED_GRID.short_name)
    source_path = tables.table_path(data_dir, "incidents")

    def train_and_save() -> None:
        training_set = TrainingSet(read_split(spark, data_dir).train, max_train_rows)
        training.save_model(training_set.fit(training.boosted_trees()), model_path)

    StepCheckpoint(spark, f"{root}/progress").once(
        "boosted_model", source_path, train_and_save, max_train_rows
    )
    return model_path


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Load the saved model and score every feed update that has a timestamp and coordinates."""
    root = output_folder(spark, output_dir, "batch_scoring")
    model = training.load_model(
        get_or_train_boosted_model(spark, data_dir, root, model_dir, max_train_rows)
    )
    updates_df = revisions.deduplicate_updates(
        tables.read_updates(spark, data_dir), ["id", *SOURCE_COLUMNS]
    )
    scores_df = training.score(model, updates_df).selectExpr(
        "update_id", "id", f"{IS_COMPLETE} AS scored", "probability", "prediction"
    )
    return formats.store(scores_df, f"{root}/scores")


def cold_start_fallback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Score updates with an offence code unseen in training by falling back to codes in the same family."""
    root = output_folder(spark, output_dir, "cold_start_fallback")
    model = training.load_model(
        get_or_train_boosted_model(spark, data_dir, root, model_dir, max_train_rows)
    )
    updates_df = revisions.deduplicate_updates(
        tables.read_updates(spark, data_dir), ["id", "fbi_code", *SOURCE_COLUMNS]
    )
    return cold_start.score_unseen_codes(
        model, read_split(spark, data_dir).train, updates_df, "update_id"
    )


def prediction_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    database: str | None = None,
    serving: ServingDatabase | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Report weekly score drift and model performance for new incidents, using the test set as the drift baseline.

    Each incident is scored on its first reported version and evaluated against the label of its latest version.
    """
    root = output_folder(spark, output_dir, "prediction_drift_monitor")
    model = training.load_model(
        get_or_train_boosted_model(spark, data_dir, root, model_dir, max_train_rows)
    )
    first_report_expr = (
        f"min(struct(published_at, update_id, {', '.join(SOURCE_COLUMNS)})) AS first"
    )
    new_incidents_df = (
        tables.read_updates(spark, data_dir)
        .filter(f"id IS NOT NULL AND {IS_COMPLETE}")
        .groupBy("id")
        .agg(
            expr(first_report_expr),
            expr(
                f"{revisions.latest_version_expr(['arrest'])}.arrest AS latest_arrest"
            ),
        )
        .join(tables.read_incidents(spark, data_dir), "id", "anti")
        .selectExpr("first.*", "CAST(latest_arrest AS DOUBLE) AS label")
    )
    week_expr = "trunc(CAST(published_at AS DATE), 'WEEK') AS feed_week"
    scores_df = materialize(
        training.score(model, new_incidents_df).selectExpr(
            week_expr, "label", "probability"
        )
    )
    baseline_df = training.score(model, read_split(spark, data_dir).test)

    outcomes_df = scores_df.groupBy("feed_week").agg(
        expr("count_if(label = 1) AS arrests"),
        expr("avg(probability) AS mean_probability"),
    )
    auc_df = metrics.evaluate(
        scores_df.filter("label IS NOT NULL"), ["feed_week"]
    ).select("feed_week", "auc_roc")
    weekly_metrics_df = (
        drift.drift_by_period(baseline_df, scores_df, "probability", "feed_week")
        .join(outcomes_df, "feed_week")
        .join(auc_df, "feed_week", "left")
        .selectExpr(
            *(
                "feed_week",
                "baseline_rows",
                "current_rows AS incident_count",
                "arrests",
                "mean_probability",
            ),
            *("ks_statistic", "critical_value", "drifted", "auc_roc"),
        )
    )
    return (serving or CatalogDatabase(spark, root, database)).replace(
        "weekly_model_monitor", weekly_metrics_df
    )


def patrol_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Rank each district's four-hour windows of the week by expected arrests in the test set."""
    root = output_folder(spark, output_dir, "patrol_windows")
    model = training.load_model(
        get_or_train_boosted_model(spark, data_dir, root, model_dir, max_train_rows)
    )
    rank_expr = "row_number() OVER (PARTITION BY district ORDER BY expected_arrests DESC, day_of_week, start_hour)"
    return (
        training.score(
            model, read_split(spark, data_dir).test.filter("district IS NOT NULL")
        )
        .groupBy(
            "district",
            expr(f"{times.day_of_week('date')} AS day_of_week"),
            expr(
                f"{times.floor_to(times.hour_of_day('date'), PATROL_WINDOW_HOURS)} AS start_hour"
            ),
        )
        .agg(
            expr("count(*) AS incident_count"),
            expr("count_if(arrest) AS arrests"),
            expr("sum(probability) AS expected_arrests"),
        )
        .selectExpr("*", f"{rank_expr} AS window_rank")
    )


def tree_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """List every split and leaf with feature names. An incident's leaf values sum to its log odds."""
    root = output_folder(spark, output_dir, "tree_rules")
    model_path = get_or_train_boosted_model(
        spark, data_dir, root, model_dir, max_train_rows
    )
    model = training.load_model(model_path)
    return trees.to_decision_rules(
        trees.read_boosted_nodes(spark, model, model_path), model
    )


def prediction_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Decompose each test incident's log odds into Shapley values for the model's 18 input features."""
    root = output_folder(spark, output_dir, "prediction_explanations")
    model_path = get_or_train_boosted_model(
        spark, data_dir, root, model_dir, max_train_rows
    )
    model = training.load_model(model_path)
    return shapley.explain(
        model,
        trees.read_boosted_nodes(spark, model, model_path),
        read_split(spark, data_dir).test,
    )


def local_surrogates(
    spark: SparkSession,
    data_dir: str,
    variations: int = surrogates.NUM_PERTURBATIONS,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Explain the logistic and neural models with a local linear surrogate per test incident, reporting fidelity."""
    train_df, test_df = read_split(spark, data_dir)
    training_set = TrainingSet(train_df, max_train_rows)
    neighbourhood = surrogates.Neighbourhood(variations=variations)
    classifiers = {
        "logistic": training.logistic_regression(),
        "neural": training.perceptron(len(training_set.encoder.slots())),
    }
    fit_tasks = [
        partial(training_set.fit, classifier) for classifier in classifiers.values()
    ]
    # Each fit caches a copy of the training data, so run them sequentially for large datasets.
    workers = (
        1
        if compact.is_large(training_set.rows, training_set.shape.slots)
        else 1 + len(fit_tasks)
    )
    means, *models = run_concurrently(
        spark,
        [partial(surrogates.slot_means, training_set.vectors), *fit_tasks],
        workers,
    )
    logistic_df, neural_df = (
        surrogates.explain(model, test_df, means, neighbourhood).selectExpr(
            f"'{name}' AS model", "*"
        )
        for name, model in zip(classifiers, models)
    )
    return logistic_df.union(neural_df)


def feature_importance(
    spark: SparkSession, data_dir: str, max_train_rows: int | None = None
) -> DataFrame:
    """Fit the random forest and boosted tree models, and rank the 18 input features by importance for each."""
    training_set = TrainingSet(read_split(spark, data_dir).train, max_train_rows)
    classifiers = {
        training.FOREST_NAME: training.random_forest(),
        training.BOOSTED_NAME: training.boosted_trees(),
    }
    workers = tuning.parallel_fits(
        spark, training_set.rows, len(training_set.encoder.slots())
    )
    models = run_concurrently(
        spark,
        [partial(training_set.fit, classifier) for classifier in classifiers.values()],
        workers,
    )
    rows = [
        (name, feature, importance, rank)
        for name, model in zip(classifiers, models)
        for rank, (feature, importance) in enumerate(
            trees.get_feature_importances(model), start=1
        )
    ]
    return create_local_df(
        spark,
        rows,
        "model STRING, feature STRING, importance DOUBLE, importance_rank INT",
    )
