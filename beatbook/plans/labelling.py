"""Select incidents with new offence codes for labelling, and simulate active learning against a random baseline."""

import logging
import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.functions.values import fill_null_category
from beatbook.ml import active, training
from beatbook.ml.encoding import IncidentEncoder, IncidentEncoderModel
from beatbook.operators import metrics, revisions, sampling
from beatbook.operators.joins import skew_aware_join, broadcast_if_small
from beatbook.operators.preparation import LABEL, SOURCE_COLUMNS, filter_complete_rows
from beatbook.sources import formats, tables
from beatbook.workspace import run_concurrently, create_local_df, output_folder, store

log = logging.getLogger(__name__)

STRATEGIES = {"active": active.by_disagreement, "random": active.at_random}
LEARNING_CURVES_SCHEMA = "strategy STRING, round INT, labelled_rows BIGINT, test_rows BIGINT, brier DOUBLE, auc_roc DOUBLE"
ANNOTATIONS_SCHEMA = "id BIGINT, arrest BOOLEAN"
QUEUE_SCHEMA = (
    "queue_no BIGINT, id BIGINT, code STRING, probability DOUBLE, priority DOUBLE"
)
_OFFENCE_CODE_EXPR = f"{fill_null_category('iucr')} AS code"
_OUTCOMES_SCHEMA = """
    strategy STRING, id BIGINT, split STRING, label DOUBLE, picked_round INT, start_probability DOUBLE,
    probability DOUBLE
"""


def _with_new_code_flag(incidents: DataFrame, new_from: int) -> DataFrame:
    """Return model-ready incidents with their offence ``code``, flagged ``is_new`` if unseen before ``new_from``."""
    is_new_expr = f"count_if(year < {new_from}) = 0 AS is_new"
    prepared_df = filter_complete_rows(incidents).selectExpr(
        "id", *SOURCE_COLUMNS, "year", LABEL, _OFFENCE_CODE_EXPR
    )
    code_stats_df = prepared_df.groupBy("code").agg(
        expr(is_new_expr), expr("count(*) AS weight")
    )
    return skew_aware_join(
        prepared_df, code_stats_df, ["code"], "inner", spread_by="id"
    )


def _build_learner(
    encoder: IncidentEncoderModel, labelled_df: DataFrame, max_train_rows: int | None
) -> active.Learner:
    labelled_df = (
        labelled_df
        if max_train_rows is None
        else sampling.exact_sample(labelled_df, str(max_train_rows))
    )
    row_count = labelled_df.count()
    encoded_df = encoder.transform(
        training.repartition_for_training(labelled_df, row_count)
    )
    return active.Learner(training.labelled_vectors(encoded_df), row_count)


def _read_annotations(spark: SparkSession, path: str | None) -> DataFrame:
    """Return one ``label`` per ``id``, dropping IDs whose annotations conflict or are all null."""
    raw_df = (
        formats.read_csv(spark, path, ANNOTATIONS_SCHEMA)
        if path
        else create_local_df(spark, [], ANNOTATIONS_SCHEMA)
    )
    return (
        raw_df.groupBy("id")
        .agg(expr("avg(double(arrest)) AS label"))
        .filter("label IN (0, 1)")
    )


def next_labelling_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    answers: str | None = None,
    one_in: int = 20,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Build a labelling queue of the most informative incidents with unseen offence codes in the update feed.

    The candidate pool holds the latest version of each such incident, provided it has a timestamp and coordinates.
    One in every ``one_in`` candidates is queued and written as CSV under ``queue``. The feed's arrest flags are
    provisional and never read. ``answers`` is a CSV file or directory of existing annotations (``id``, ``arrest``).
    Annotated incidents are used for training and not queued again. Null and conflicting annotations are ignored.
    """
    history_df = filter_complete_rows(
        tables.read_incidents(spark, data_dir)
    ).selectExpr("id", *SOURCE_COLUMNS, _OFFENCE_CODE_EXPR, LABEL)
    updates_df = filter_complete_rows(
        revisions.get_latest_versions(
            tables.read_updates(spark, data_dir), SOURCE_COLUMNS
        )
    )
    known_codes_df = broadcast_if_small(history_df.select("code").distinct())
    pool = store(
        updates_df.selectExpr("id", *SOURCE_COLUMNS, _OFFENCE_CODE_EXPR).join(
            known_codes_df, "code", "anti"
        )
    )
    if queue_size := math.ceil(pool.measures["count"] / one_in):
        encoder = IncidentEncoder().fit(history_df.drop("label").unionByName(pool.rows))
        encoded_df = encoder.transform(pool.rows).select("id", "code", "features")
        annotated_pool = store(
            encoded_df.join(_read_annotations(spark, answers), "id", "left"),
            answered="count(label)",
        )
        scores_df = _build_learner(encoder, history_df, max_train_rows).score(
            annotated_pool.rows.selectExpr(
                *encoded_df.columns, "IF(label IS NULL, NULL, 1) AS picked_round"
            ),
            annotated_pool.rows.filter("label IS NOT NULL"),
            annotated_pool.measures["answered"],
        )
        queue_df = active.build_labelling_queue(
            scores_df, active.by_disagreement, queue_size
        )
    else:
        queue_df = create_local_df(spark, [], QUEUE_SCHEMA)
    formats.write_csv(
        queue_df, f"{output_folder(spark, output_dir, 'next_labelling_queue')}/queue"
    )
    return queue_df


def _log_learning_curves(
    spark: SparkSession, stages: list[DataFrame], path: str
) -> None:
    predictions_df = reduce(DataFrame.union, stages)
    keys = ["strategy", "round", "labelled_rows"]
    brier_expr = expr("avg(pow(probability - label, 2)) AS brier")
    brier_df = predictions_df.groupBy(*keys).agg(
        expr("count(*) AS test_rows"), brier_expr
    )
    formats.write_report(
        brier_df.join(
            metrics.evaluate(predictions_df, keys).select(*keys, "auc_roc"), keys
        ),
        path,
        keys,
    )
    for row in formats.read_csv(spark, path, LEARNING_CURVES_SCHEMA).collect():
        log.info("%s", row)


def active_learning_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: int = 2005,
    rounds: int = 5,
    one_in: int = 20,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Simulate active and random labelling of new offence codes, returning each incident's initial and final scores.

    The initial model is trained only on codes seen before the year ``new_from``. In each round, a strategy selects
    one in every ``one_in`` training incidents with new codes, adds their labels and refits the model. Queues are
    written as CSV under ``queues``, and per-round test metrics for the new codes under ``learning_curves``.
    """
    output_root = output_folder(spark, output_dir, "active_learning_run")
    incidents = _with_new_code_flag(tables.read_incidents(spark, data_dir), new_from)
    if incidents.filter("is_new").isEmpty():
        return create_local_df(spark, [], _OUTCOMES_SCHEMA)

    # Fit the encoder on the pool too (it reads no labels) so new codes get feature slots, weighted 0 until labelled.
    train_df = incidents.filter(sampling.is_training())
    encoder = IncidentEncoder().fit(train_df)
    learner = _build_learner(encoder, train_df.filter("NOT is_new"), max_train_rows)
    encoded_df = encoder.transform(incidents.filter("is_new")).selectExpr(
        "*", f"{sampling.is_training()} AS in_pool"
    )
    new_code_incidents = store(
        encoded_df.select("id", "code", "features", "in_pool", "label"),
        pool="count_if(in_pool)",
    )

    unlabelled_df = new_code_incidents.rows.drop("label")
    labels_df = new_code_incidents.rows.select("id", "label")
    initial_scores_df = learner.score(unlabelled_df)
    pool_size = new_code_incidents.measures["pool"]
    batch_size = math.ceil(pool_size / one_in)
    batch_sizes = [
        min(batch_size, max(pool_size - round_index * batch_size, 0))
        for round_index in range(rounds)
    ]

    def get_test_predictions(
        scores_df: DataFrame, strategy: str, round_number: int, labelled_count: int
    ) -> DataFrame:
        stage_exprs = (
            f"'{strategy}' AS strategy",
            f"{round_number} AS round",
            f"{labelled_count}L AS labelled_rows",
        )
        return (
            scores_df.filter("NOT in_pool")
            .join(labels_df, "id")
            .selectExpr(*stage_exprs, "label", "probability")
        )

    def run_strategy(strategy: str) -> tuple[DataFrame, list[DataFrame]]:
        latest_scores_df = initial_scores_df.selectExpr(
            "*", "int(NULL) AS picked_round"
        )
        stages = [get_test_predictions(initial_scores_df, strategy, 0, 0)]
        for result in active.simulate_active_learning(
            learner,
            unlabelled_df,
            initial_scores_df,
            labels_df,
            STRATEGIES[strategy],
            batch_sizes,
        ):
            formats.write_csv(
                result.queue,
                f"{output_root}/queues/strategy={strategy}/round={result.number}",
            )
            stages.append(
                get_test_predictions(
                    latest_scores_df := result.scores,
                    strategy,
                    result.number,
                    result.labelled,
                )
            )
        return (
            latest_scores_df.selectExpr(
                f"'{strategy}' AS strategy", "id", "picked_round", "probability"
            ),
            stages,
        )

    outcome_dfs, curves = zip(
        *run_concurrently(
            spark, [partial(run_strategy, strategy) for strategy in STRATEGIES]
        )
    )
    _log_learning_curves(
        spark,
        [stage for curve in curves for stage in curve],
        f"{output_root}/learning_curves",
    )
    baseline_df = initial_scores_df.selectExpr(
        "id",
        "IF(in_pool, 'train', 'test') AS split",
        "probability AS start_probability",
    )
    return (
        reduce(DataFrame.union, outcome_dfs)
        .join(baseline_df.join(labels_df, "id"), "id")
        .select(
            "strategy",
            "id",
            "split",
            "label",
            "picked_round",
            "start_probability",
            "probability",
        )
    )
