"""Tests for scoring and explaining predictions with a saved gradient-boosted model."""

import itertools
import math
import random
from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pytest

from beatbook.ml import cold_start, training, trees
from beatbook.ml.encoding import INPUTS
from beatbook.operators import metrics, revisions
from beatbook.plans import models, scoring
from beatbook.sources import tables
from beatbook.streaming import feed
from beatbook.streaming.running import Pace
from tests.builders import (
    make_incident,
    append_stream_file,
    make_edge_case_tables,
    update,
)
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.training


@dataclass(frozen=True)
class SavedModel:
    folder: str
    predictions: dict[int, float]


@pytest.fixture(scope="module")
def saved(spark, medium_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("boosted"))
    predictions = (
        models.boosted_predictions(spark, medium_dir, output_dir)
        .select("id", "probability")
        .collect()
    )
    return SavedModel(models.model_folder(output_dir, "gbt"), dict(predictions))


@pytest.fixture(scope="module")
def held_out(spark, medium_dir, saved):
    """Return test incidents with feature vectors and probabilities from the loaded model."""
    test_df = training.split_incidents(tables.read_incidents(spark, medium_dir))[1]
    return training.with_probability(
        training.load_model(saved.folder).transform(test_df)
    ).collect()


def log_odds(probability):
    return math.log(probability / (1 - probability))


def test_loaded_model_reproduces_original_predictions(saved, held_out):
    assert {row.id: row.probability for row in held_out} == pytest.approx(
        saved.predictions, abs=1e-12
    )


def test_training_is_independent_of_partitioning(spark, medium_dir, saved, tmp_path):
    tables.read_incidents(spark, medium_dir).repartition(5).write.parquet(
        tables.table_path(tmp_path, "incidents")
    )
    retrained_predictions = (
        models.boosted_predictions(spark, str(tmp_path))
        .select("id", "probability")
        .collect()
    )
    assert dict(retrained_predictions) == pytest.approx(saved.predictions, abs=1e-9)


def test_batch_scoring_auc_is_within_expected_range(spark, medium_dir, saved):
    labels_df = revisions.deduplicate_updates(
        tables.read_updates(spark, medium_dir), ["arrest"]
    ).filter("arrest IS NOT NULL")
    scores_df = scoring.batch_scoring(spark, medium_dir, model_dir=saved.folder).join(
        labels_df, "update_id"
    )
    metrics_df = metrics.evaluate(
        scores_df.selectExpr(
            "'feed' AS model", "CAST(arrest AS DOUBLE) AS label", "probability"
        )
    )
    assert 0.65 < metrics_df.first().auc_roc < 0.95


def test_edge_case_updates_are_deduplicated_and_scored_without_label_leakage(
    spark, saved, data
):
    updates = [
        update(
            1, None, arrest=True, iucr="never seen", primary_type=None, district=None
        ),
        update(2, 5, arrest=None, iucr="never seen", primary_type=None, district=None),
        *[update(3, 6, longitude=None)] * 2,
    ]
    scores_df = scoring.batch_scoring(
        spark, data(incident_updates=updates), model_dir=saved.folder
    )
    first, second, missing_longitude = scores_df.orderBy("update_id").collect()
    assert first.scored and 0 < first.probability == second.probability < 1
    assert tuple(missing_longitude) == (3, 6, False, None, None)


def test_stream_scores_match_batch_scores_for_latest_versions(
    spark, odd_dir, saved, tmp_path, out
):
    updates = make_edge_case_tables()["incident_updates"]
    for part in range(2):
        data_dir = append_stream_file(
            tmp_path, "incident_updates", str(part), updates[part::2]
        )
        actual_df = feed.stream_scoring(
            spark, data_dir, out, saved.folder, pace=Pace(files_per_batch=1)
        )

    scores_df = (
        scoring.batch_scoring(spark, odd_dir, model_dir=saved.folder)
        .filter("scored")
        .drop("id")
    )
    versions_df = tables.read_updates(spark, odd_dir).join(scores_df, "update_id")
    expected_df = revisions.get_latest_versions(
        versions_df, ["district", "probability", "prediction"]
    )
    assert_same_rows(
        actual_df.collect(), expected_df.select(*actual_df.columns).collect()
    )


def test_stream_rescores_feed_after_retraining(spark, data, out, monkeypatch):
    boosted_trees = training.boosted_trees
    monkeypatch.setattr(training, "boosted_trees", lambda: boosted_trees(maxIter=2))
    data(incident_updates=[update(1, 1, domestic=True)])
    for arrested in (True, False):
        data_dir = data(
            incidents=[
                make_incident(id, domestic=id % 2 == 1, arrest=id % 2 == arrested)
                for id in range(60)
            ]
        )
        [stream_row] = feed.stream_scoring(
            spark, data_dir, out, max_train_rows=30
        ).collect()
        [batch_row] = scoring.batch_scoring(
            spark, data_dir, out, max_train_rows=30
        ).collect()
        assert (
            stream_row.probability == batch_row.probability
            and stream_row.prediction == arrested
        )
    assert (
        training.load_model(models.model_folder(out, "gbt")).stages[0].training_rows
        == 30
    )


def test_weekly_drift_report_matches_batch_scores(spark, medium_dir, saved):
    scores_df = (
        scoring.batch_scoring(spark, medium_dir, model_dir=saved.folder)
        .filter("scored")
        .drop("id")
    )
    new_df = tables.read_updates(spark, medium_dir).join(
        tables.read_incidents(spark, medium_dir), "id", "anti"
    )
    versions_by_id = defaultdict(list)
    scores_by_week = defaultdict(list)
    for row in new_df.filter("id IS NOT NULL").join(scores_df, "update_id").collect():
        versions_by_id[row.id].append(row)
    for versions in versions_by_id.values():
        first = min(versions, key=lambda row: (row.published_at, row.update_id))
        latest = max(
            versions,
            key=lambda row: (row.updated_on is not None, row.updated_on, row.update_id),
        )
        day = first.published_at.date()
        scores_by_week[day - timedelta(day.weekday())].append(
            (first.probability, latest.arrest)
        )

    baseline = np.sort(list(saved.predictions.values()))
    report = scoring.prediction_drift_monitor(
        spark, medium_dir, model_dir=saved.folder
    ).collect()
    assert {row.feed_week for row in report} == scores_by_week.keys()
    for row in report:
        scores = np.sort([score for score, _ in scores_by_week[row.feed_week]])
        cdfs = (
            np.searchsorted(sample, np.append(scores, baseline), "right") / len(sample)
            for sample in (scores, baseline)
        )
        positives, negatives = (
            [score for score, label in scores_by_week[row.feed_week] if label is target]
            for target in (True, False)
        )
        assert row[1:4] == (
            len(baseline),
            len(scores),
            len(positives),
        ) and row.mean_probability == pytest.approx(scores.mean())
        assert row.ks_statistic == pytest.approx(np.abs(np.subtract(*cdfs)).max())
        assert row.drifted == (
            row.ks_statistic > 1.358 * math.sqrt(1 / len(scores) + 1 / len(baseline))
        )
        concordance = [
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        ]
        assert row.auc_roc == (
            pytest.approx(np.mean(concordance)) if concordance else None
        )


def test_tree_rules_reproduce_model_scores(spark, medium_dir, saved, held_out):
    rules = scoring.tree_rules(spark, medium_dir, model_dir=saved.folder).collect()
    slot_by_name = {
        name: slot
        for slot, (_, name) in enumerate(
            training.load_model(saved.folder).stages[0].slots()
        )
    }
    child_rules = {(rule.tree_no, rule.parent_no, rule.branch): rule for rule in rules}
    assert len(child_rules) == len(rules)

    def predict_tree(tree, values):
        rule = child_rules[tree, None, None]
        while rule.leaf_value is None:
            branch = (
                "at_most"
                if values[slot_by_name[rule.feature_name]] <= rule.threshold
                else "above"
            )
            rule = child_rules[tree, rule.node_no, branch]
        return rule.leaf_value

    for row in held_out:
        values = row.features.toArray()
        assert sum(predict_tree(tree, values) for tree in range(20)) == pytest.approx(
            log_odds(row.probability), abs=1e-9
        )


def test_contributions_sum_to_log_odds(spark, medium_dir, saved):
    explanations_by_id = defaultdict(list)
    for row in scoring.prediction_explanations(
        spark, medium_dir, model_dir=saved.folder
    ).collect():
        explanations_by_id[row.id].append(row)
    assert explanations_by_id.keys() == saved.predictions.keys()
    for id, rows in explanations_by_id.items():
        assert [row.feature for row in rows] == INPUTS
        total = rows[0].base_log_odds + sum(row.contribution for row in rows)
        assert total == pytest.approx(log_odds(saved.predictions[id]), abs=1e-9)
        magnitudes = [
            abs(row.contribution)
            for row in sorted(rows, key=lambda row: row.contribution_rank)
        ]
        assert magnitudes == sorted(magnitudes, reverse=True)


def test_contributions_match_brute_force_shapley_values(spark, data, out):
    rng = random.Random(9)
    domains = {
        "iucr": "abcd",
        "beat": "xyz",
        "district": (None, 1, 2, 3),
        "domestic": (True, False),
    }
    rows = [
        make_incident(
            id, **{name: rng.choice(values) for name, values in domains.items()}
        )
        for id in range(400)
    ]
    for row in rows:
        row["arrest"] = rng.random() < 0.1 + 0.6 * (
            (row["iucr"] < "c") != row["domestic"]
        ) + 0.2 * (row["beat"] == "x")
    data_dir = data(incidents=rows)
    train_df, test_df = training.split_incidents(tables.read_incidents(spark, data_dir))
    model = training.TrainingSet(train_df).fit(
        training.boosted_trees(maxIter=3, maxDepth=5)
    )
    training.save_model(model, out)
    nodes = {
        (node.tree_no, node.node_no): node
        for node in trees.read_boosted_nodes(spark, model, out).collect()
    }
    input_by_slot = [name for name, _ in model.stages[0].slots()]

    def compute_expectation(tree, node_no, values, subset):
        node = nodes[tree, node_no]
        if node.slot is None:
            return node.leaf_value
        if input_by_slot[node.slot] in subset:
            return compute_expectation(
                tree,
                node.at_most if values[node.slot] <= node.threshold else node.above,
                values,
                subset,
            )
        children = (node.at_most, node.above)
        return (
            sum(
                nodes[tree, child].cover
                * compute_expectation(tree, child, values, subset)
                for child in children
            )
            / node.cover
        )

    def compute_shapley_value(name, values):
        marginal_contributions = []
        for order in itertools.permutations(domains):
            subset = set(order[: order.index(name)])
            marginal_contributions.append(
                sum(
                    compute_expectation(t, 0, values, subset | {name})
                    - compute_expectation(t, 0, values, subset)
                    for t in range(3)
                )
            )
        return sum(marginal_contributions) / len(marginal_contributions)

    features_by_id = {
        row.id: row.features.toArray() for row in model.transform(test_df).collect()
    }
    for row in scoring.prediction_explanations(
        spark, data_dir, model_dir=out
    ).collect():
        expected = (
            compute_shapley_value(row.feature, features_by_id[row.id])
            if row.feature in domains
            else 0
        )
        assert row.contribution == pytest.approx(expected, abs=1e-12)


def test_patrol_windows_match_totals_and_rank_by_expected_arrests(
    spark, medium_dir, saved, held_out
):
    windows = (
        scoring.patrol_windows(spark, medium_dir, model_dir=saved.folder)
        .orderBy("window_rank")
        .collect()
    )
    with_district = [row for row in held_out if row.district is not None]
    assert sum(window.incident_count for window in windows) == len(with_district)
    assert sum(window.expected_arrests for window in windows) == pytest.approx(
        sum(row.probability for row in with_district)
    )
    assert abs(
        sum(window.expected_arrests - window.arrests for window in windows)
    ) <= 0.05 * len(with_district)
    assert {window.start_hour for window in windows} == set(range(0, 24, 4))
    expected_arrests = [
        window.expected_arrests for window in windows if window.district == 1
    ]
    assert expected_arrests == sorted(expected_arrests, reverse=True)


def test_cold_start_fallback_beats_baseline_when_codes_and_types_are_renamed(
    spark, medium_dir, saved
):
    train_df, test_df = training.split_incidents(
        tables.read_incidents(spark, medium_dir)
    )
    renamed_df = test_df.selectExpr(
        "* EXCEPT (iucr, primary_type)",
        "concat('new ', iucr) AS iucr",
        "concat('new ', primary_type) AS primary_type",
    )
    scores_df = cold_start.score_unseen_codes(
        training.load_model(saved.folder), train_df, renamed_df, "id"
    )
    mse_exprs = [
        f"avg(pow({column} - CAST(arrest AS INT), 2))"
        for column in ("probability", "plain_probability")
    ]
    fallback_mse, baseline_mse = (
        scores_df.join(test_df.select("id", "arrest"), "id")
        .selectExpr(*mse_exprs)
        .first()
    )
    assert fallback_mse < 0.9 * baseline_mse


def test_cold_start_falls_back_to_most_specific_known_group(
    spark, medium_dir, saved, data
):
    incidents_df = tables.read_incidents(spark, medium_dir)
    top_code = (
        incidents_df.groupBy("iucr", "primary_type", "fbi_code")
        .count()
        .orderBy("count", ascending=False)
        .first()
    )
    known_type = {"primary_type": top_code.primary_type}
    known_fbi_code = {"fbi_code": top_code.fbi_code}
    unseen = {"iucr": "new", "primary_type": "new", "fbi_code": None}
    overrides = [
        known_type | known_fbi_code,
        known_type,
        known_fbi_code,
        {},
        known_type | {"date": None},
    ]
    updates = [
        update(update_id, 1, **unseen | override)
        for update_id, override in enumerate(overrides)
    ]
    data_dir = data(
        incident_updates=[
            *updates,
            updates[0],
            update(8, 1, iucr=top_code.iucr),
            update(9, 1, iucr=None),
        ]
    )
    incidents_df.write.parquet(tables.table_path(data_dir, "incidents"))

    rows = (
        scoring.cold_start_fallback(spark, data_dir, model_dir=saved.folder)
        .orderBy("update_id")
        .collect()
    )
    assert [row.borrowed_by for row in rows] == [
        "type_and_fbi_code",
        "type",
        "fbi_code",
        "none",
        "type",
    ]
    assert (
        rows[3].probability == rows[3].plain_probability and rows[4].probability is None
    )
