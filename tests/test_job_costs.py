"""Tests that model jobs run expensive steps only once and distribute them across the cluster."""

import threading
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id, udf

from beatbook.ml import bagging, compact, histograms, pilot, shapley, training, tuning
from beatbook.ml.bundles import UnbundledCodes, bundle_features
from beatbook.ml.histograms import InvertedIndex, Node, Splits
from beatbook.plans import features, models, scoring
from beatbook.sources import tables
from beatbook.streaming import feed
from tests.builders import make_incident, update
from tests.test_shared_encoding import record_calls


@pytest.fixture(autouse=True)
def short_fits(monkeypatch):
    """Force the large-dataset code path and shrink the tree models to keep training fast."""
    monkeypatch.setattr(compact, "MAX_DENSE_VALUES", 0)
    monkeypatch.setattr(
        training,
        "boosted_trees",
        partial(training.boosted_trees, maxIter=1, maxDepth=2),
    )
    monkeypatch.setattr(
        training,
        "random_forest",
        partial(training.random_forest, numTrees=2, maxDepth=2),
    )


@pytest.fixture
def data_dir(data):
    """Create incidents with three offence codes, plus updates with an unseen fourth code."""
    incidents = [
        make_incident(id, iucr=f"011{id % 3}", domestic=id % 2 == 0, arrest=id % 6 < 2)
        for id in range(120)
    ]
    return data(
        incidents=incidents,
        incident_updates=[update(id, 200 + id, iucr="0999") for id in range(20)],
    )


@pytest.fixture
def reads(spark, monkeypatch):
    """Return an accumulator that counts training rows read from the source table."""
    counter = spark.sparkContext.accumulator(0)
    original_split = training.split_incidents
    count_read_udf = udf(
        lambda _: counter.add(1) or True, "boolean"
    ).asNondeterministic()

    def split_with_read_counter(incidents):
        train, test = original_split(incidents)
        return training.Split(train.filter(count_read_udf("id")), test)

    monkeypatch.setattr(training, "split_incidents", split_with_read_counter)
    return counter


def require_concurrent_calls(monkeypatch, *targets):
    """Patch each (owner, name) target with a barrier that times out unless all are called concurrently."""
    barrier = threading.Barrier(len(targets), timeout=60)

    def call_after_barrier(function, *args):
        barrier.wait()
        return function(*args)

    for owner, name in targets:
        monkeypatch.setattr(
            owner, name, partial(call_after_barrier, getattr(owner, name))
        )


def test_weighted_fit_reads_each_training_incident_once(spark, data_dir, reads):
    training_set = training.TrainingSet(features.read_split(spark, data_dir).train)
    training_set.fit_balanced(training.boosted_trees())
    assert reads.value == training_set.rows > 0


def test_donor_codes_are_scored_across_multiple_partitions(
    spark, data_dir, out, monkeypatch
):
    score_calls = record_calls(monkeypatch, training, "score")
    assert {
        row.donor_codes
        for row in scoring.cold_start_fallback(spark, data_dir, out).collect()
    } == {3}
    [donor_df] = [df for _, df in score_calls if "donor_code" in df.columns]
    assert len(set(donor_df.select(spark_partition_id()).collect())) > 1


def test_forest_and_boosted_trees_bin_their_rows_once(spark, data_dir, monkeypatch):
    block_calls = record_calls(monkeypatch, compact, "blocks")
    assert scoring.feature_importance(spark, data_dir).count() == 36
    assert len(block_calls) == 1


def test_large_surrogate_models_are_fitted_sequentially(spark, data_dir, monkeypatch):
    events, original_fit = [], training.fit_classifier

    def fit_spy(*args):
        events.append("start")
        model = original_fit(*args)
        events.append("end")
        return model

    monkeypatch.setattr(training, "fit_classifier", fit_spy)
    monkeypatch.setattr(
        training, "perceptron", partial(training.perceptron, iterations=2)
    )
    scoring.local_surrogates(spark, data_dir)
    assert events == ["start", "end"] * 2


def test_patrol_windows_read_each_training_incident_once(spark, data_dir, out, reads):
    windows = scoring.patrol_windows(spark, data_dir, out).collect()
    assert reads.value + sum(window.incident_count for window in windows) == 120


def test_drift_monitor_reads_each_training_incident_once(spark, data_dir, out, reads):
    [week] = scoring.prediction_drift_monitor(spark, data_dir, out).collect()
    assert (week.incident_count, reads.value + week.baseline_rows) == (20, 120)


@pytest.mark.parametrize("players", [3, 8, 9])
def test_shapley_reuses_condition_results_across_leaves(players):
    rng, accessed_slots = np.random.default_rng(0), []
    values = rng.random((players, 50))
    lookup_table = rng.normal(size=(players, 2**players))
    conditions = [[(slot, 0.9, True), (slot, 0.2, False)] for slot in range(players)]
    leaves = [(list(range(players)), conditions, lookup_table)] * 2
    actual = shapley._compute_contributions(
        leaves, lambda slot: accessed_slots.append(slot) or values[slot], 50
    )
    bitmasks = 2 ** np.arange(players) @ ((values <= 0.9) & (values > 0.2))
    assert (
        np.array_equal(actual[:players], 2 * lookup_table[:, bitmasks])
        and not actual[players:].any()
    )
    assert len(accessed_slots) == 2 * players


def test_stream_scoring_reads_each_training_incident_once(
    spark, data_dir, out, reads, monkeypatch
):
    save_calls = record_calls(monkeypatch, training, "save_model")
    assert feed.stream_scoring(spark, data_dir, out).count() == 20
    [(model, _)] = save_calls
    assert reads.value == model.stages[0].training_rows


def make_small_grids():
    forest_grid = tuning.SearchGrid(
        "Forest", "rf", training.random_forest, {"numTrees": (2,)}
    )
    return [
        forest_grid,
        tuning.SearchGrid(
            "Boosted", "gbt", training.boosted_trees, {"stepSize": (0.1,)}
        ),
    ]


def test_tuning_bins_each_fold_once_for_all_model_families(
    spark, data_dir, reads, monkeypatch
):
    block_calls = record_calls(monkeypatch, compact, "blocks")
    training_set = training.TrainingSet(features.read_split(spark, data_dir).train)
    tuning.tune(training_set, make_small_grids())
    assert (len(block_calls), reads.value) == (tuning.NUM_FOLDS + 1, training_set.rows)


def test_vector_export_runs_concurrently_with_tuning(spark, data_dir, out, monkeypatch):
    require_concurrent_calls(
        monkeypatch, (tuning, "tune"), (features, "export_vectors")
    )
    [report] = models.train_and_publish(
        tables.read_incidents(spark, data_dir), out, make_small_grids()[1:]
    ).collect()
    exported_counts = [
        features.read_vectors(spark, out, split).count()
        for split in features.SPLIT_NAMES
    ]
    assert exported_counts == [report.train_rows, report.test_rows]


def test_rare_branch_unbundles_only_matching_rows():
    row_ids = np.arange(50_000)
    codes = UnbundledCodes(bundle_features([row_ids % 100, row_ids % 3]))
    rare_branch = Node(column=1, code=0, children=(Node(), Node()))
    root = Node(column=0, code=7, is_flag=True, children=(Node(), rare_branch))
    _, (_, left_rows), (_, right_rows) = root.reach(codes, np.ones(len(row_ids), bool))
    assert (
        np.array_equal(left_rows, row_ids[row_ids % 300 == 207])
        and len(left_rows) + len(right_rows) == 500
    )
    assert list(codes) == [0]


def test_inverted_index_scans_fewer_rows_and_grows_identical_trees(monkeypatch):
    monkeypatch.setattr(compact, "summed", lambda block, aggregate: aggregate(block))
    rng = np.random.default_rng(0)
    num_rows = 20_000
    scans = record_calls(monkeypatch, histograms, "_sums")
    # The first feature's last categories have no rows, and some rows have no category for the second feature.
    codes = [
        rng.integers(size, size=num_rows, dtype=np.uint16) for size in (280, 21, 10)
    ]
    splits = Splits(compact.Shape(num_rows, (300, 20), 1), [np.arange(9.0)])
    keys = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    labels = rng.random(num_rows) < codes[2] / 10

    def grow_forest(bins):
        feature_rng = np.random.default_rng(1)
        sampler = partial(bagging._bootstrap, keys[:3] | np.uint64(1))
        scans.clear()
        roots = histograms.grow_trees(
            (bins, labels, keys),
            sampler,
            splits,
            [6] * 3,
            lambda: sorted(feature_rng.permutation(321)[:60].tolist()),
        )
        nodes = [
            (node.column, node.code, node.weight, node.total)
            for root in roots
            for node in root.walk()
        ]
        return nodes, sum(len(rows) * len(columns) for _, rows, columns, *_ in scans)

    (expected, full_scan_cost), (nodes, indexed_cost) = grow_forest(codes), grow_forest(
        InvertedIndex(codes)
    )
    assert nodes == expected and {0, 1, 2} <= {node[0] for node in nodes}
    assert indexed_cost < full_scan_cost / 3


def test_large_pilot_reports_same_metrics_without_materializing_vectors(
    spark, data_dir, out, monkeypatch
):
    estimators = [
        training.logistic_regression(maxIter=2),
        training.random_forest(),
        training.boosted_trees(),
    ]
    classifiers = dict(zip(pilot.untuned_classifiers(), estimators))
    monkeypatch.setattr(pilot, "untuned_classifiers", lambda: classifiers)

    def build_training_vectors(train, _):
        return dict.fromkeys(
            classifiers, training.labelled_vectors(pilot.assemble_features(train))
        )

    with monkeypatch.context() as patched:
        patched.setattr(pilot, "training_rows", build_training_vectors)
        expected = models.pilot_model_comparison(spark, data_dir, out).collect()
    monkeypatch.setattr(training, "labelled_vectors", None)
    for row, expected_row in zip(
        models.pilot_model_comparison(spark, data_dir, out).collect(),
        expected,
        strict=True,
    ):
        assert row.asDict() == pytest.approx(expected_row.asDict(), abs=1e-9)
