"""Tests for nearest-neighbour search and SMOTE oversampling against a brute-force reference."""

from collections import Counter

import numpy as np
import pytest

from beatbook.ml import oversampling
from beatbook.ml.encoding import INPUTS, NUMERIC_INPUTS
from beatbook.operators import metrics, neighbours
from beatbook.operators.cells import DistanceMetric, find_nearest_in_block
from beatbook.operators.neighbours import find_nearest_neighbours
from beatbook.operators.sampling import is_training
from beatbook.plans import features, models
from beatbook.schema import CATEGORICAL_COLUMNS
from beatbook.sources import tables
from beatbook.sources.published import PublishedFolder
from beatbook.workspace import create_local_df


def squared_distances(numeric, categorical):
    distances = sum(np.square(column[:, None] - column) for column in numeric.T)
    distances = distances + sum(
        2 * (column[:, None] != column) for column in categorical.T
    )
    return distances + np.diag(np.full(len(numeric), np.inf))


@pytest.mark.parametrize("cell_rows", [60, 50_000])
def test_neighbours_match_brute_force_with_skew_ties_and_outlier(spark, cell_rows):
    rng = np.random.default_rng(0)
    numeric = (rng.normal(size=(900, 3)) * 4).round() / 2
    categorical = rng.choice(np.array([None, "", "a", "A", "a "], object), (900, 2))
    numeric[:300], categorical[:300], numeric[-1] = numeric[0], categorical[0], 2.0**20
    ids = rng.permutation(900) - 50
    rows = [
        (id, *values, *categories)
        for id, values, categories in zip(ids.tolist(), numeric.tolist(), categorical)
    ]
    df = create_local_df(
        spark, rows, "id BIGINT, x DOUBLE, y DOUBLE, z DOUBLE, c STRING, d STRING"
    ).repartition(3)

    actual = find_nearest_neighbours(
        df, ["x", "y", "z"], ["c", "d"], cell_rows=cell_rows
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (id, ids[neighbour], distances[neighbour], rank)
        for id, distances in zip(ids, squared_distances(numeric, categorical))
        for rank, neighbour in enumerate(np.lexsort((ids, distances))[:5], start=1)
    )


def test_search_prunes_most_pairs_on_dense_data(monkeypatch):
    rng = np.random.default_rng(1)
    pair_counts = []
    estimates = DistanceMetric.estimates
    points = np.column_stack([rng.normal(size=(40_000, 3)), rng.integers(0, 6, 40_000)])
    ids = np.arange(40_000)
    monkeypatch.setattr(
        DistanceMetric,
        "estimates",
        lambda m, a, b: pair_counts.append(len(a) * len(b)) or estimates(m, a, b),
    )
    _, neighbour_ids = find_nearest_in_block(
        DistanceMetric(3, 2.0), 5, ids, points, ids, points, np.full(40_000, np.inf)
    )
    assert sum(pair_counts) < 0.02 * 40_000**2
    for row in range(0, 40_000, 400):
        assert (
            neighbour_ids[row].tolist()
            == np.argsort(DistanceMetric(3, 2.0).squared(points - points[row]))[
                1:6
            ].tolist()
        )


@pytest.mark.parametrize("kinds", [(), (3,), (2, 5, 30, 400), (2, 2, 2, 2, 3, 3)])
@pytest.mark.parametrize("spread", [0, 4])
def test_block_search_matches_brute_force_across_cardinalities_and_radii(kinds, spread):
    rng, num_rows = np.random.default_rng(2), 1400
    numeric = (rng.normal(size=(num_rows, 2)) * spread).round() / 2
    categorical = (rng.random((num_rows, len(kinds))) ** 3 * kinds).astype(int)
    points = np.hstack([numeric, categorical])
    ids = rng.permutation(num_rows)
    radii = rng.choice([0, 2, 4, np.inf], num_rows)
    distances, neighbour_ids = find_nearest_in_block(
        DistanceMetric(2, 2.0), 5, ids, points, ids, points, radii
    )
    for row, expected in enumerate(squared_distances(numeric, categorical)):
        nearest = [
            neighbour
            for neighbour in np.lexsort((ids, expected))[:5]
            if expected[neighbour] <= radii[row]
        ]
        in_radius = np.isfinite(distances[row])
        assert neighbour_ids[row, in_radius].tolist() == ids[nearest].tolist()
        assert distances[row, in_radius].tolist() == expected[nearest].tolist()


def test_search_prunes_most_pairs_with_high_cardinality_categories(monkeypatch):
    rng = np.random.default_rng(3)
    pair_counts = []
    estimates = DistanceMetric.estimates
    points = np.hstack([rng.normal(size=(20_000, 3)), rng.integers(0, 30, (20_000, 4))])
    ids = np.arange(20_000)
    monkeypatch.setattr(
        DistanceMetric,
        "estimates",
        lambda m, a, b: pair_counts.append(len(a) * len(b)) or estimates(m, a, b),
    )
    _, neighbour_ids = find_nearest_in_block(
        DistanceMetric(3, 2.0), 5, ids, points, ids, points, np.full(20_000, np.inf)
    )
    assert sum(pair_counts) < 0.07 * 20_000**2
    for row in range(0, 20_000, 400):
        assert (
            neighbour_ids[row].tolist()
            == np.argsort(DistanceMetric(3, 2.0).squared(points - points[row]))[
                1:6
            ].tolist()
        )


def test_rows_are_not_replicated_to_cells_without_matching_categories(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    row_counts = []
    search = neighbours._search
    numeric = rng.normal(size=(4000, 6))
    codes = rng.integers(0, 16, 4000)
    rows = [
        (id, *values, f"type {code}", f"code {code}")
        for id, (values, code) in enumerate(zip(numeric.tolist(), codes))
    ]
    df = create_local_df(
        spark,
        rows,
        f"id BIGINT, {', '.join(f'{x} DOUBLE' for x in 'uvwxyz')}, c STRING, d STRING",
    )
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda df, *args: row_counts.append(df.count()) or search(df, *args),
    )

    actual_df = find_nearest_neighbours(
        df, list("uvwxyz"), ["c", "d"], cell_rows=250
    ).orderBy("id", "neighbour_no")
    expected = np.argsort(
        squared_distances(numeric, np.column_stack([codes, codes])), axis=1
    )[:, :5]
    assert [
        row.neighbour_id for row in actual_df.collect()
    ] == expected.ravel().tolist()
    same_cell_count, cross_cell_count = row_counts
    assert cross_cell_count < 6 * same_cell_count


def test_smote_interpolates_between_training_neighbours_and_balances_classes(
    spark, medium_dir, tmp_path, out
):
    synthetic = (
        features.smote_training_set(spark, medium_dir, out)
        .orderBy("synthetic_no")
        .toPandas()
    )
    balanced = spark.read.parquet(
        PublishedFolder(spark, f"{out}/balanced").require()
    ).toPandas()
    train = balanced[~balanced.is_synthetic].set_index("id")
    assert set(train.index) == {
        row.id
        for row in features.read_split(spark, medium_dir).train.select("id").collect()
    }
    assert balanced.label.mean() == 0.5 and synthetic.synthetic_no.tolist() == list(
        range(1, len(balanced) - len(train) + 1)
    )
    assert synthetic.columns.tolist() == [
        "synthetic_no",
        "base_id",
        "neighbour_id",
        "gap",
        "label",
        *INPUTS,
    ]

    minority = train[train.label == 1]
    scaled = (minority[NUMERIC_INPUTS] / train[NUMERIC_INPUTS].std()).to_numpy()
    distances = squared_distances(scaled, minority[CATEGORICAL_COLUMNS].to_numpy())
    base_idx, neighbour_idx = (
        minority.index.get_indexer(ids)
        for ids in (synthetic.base_id, synthetic.neighbour_id)
    )
    neighbour_ranks = (
        distances[base_idx] < distances[base_idx, neighbour_idx][:, None] - 1e-9
    ).sum(axis=1)
    assert (
        min(base_idx.min(), neighbour_idx.min()) >= 0
        and np.ptp(np.bincount(base_idx, minlength=len(minority))) <= 1
    )
    assert np.bincount(neighbour_ranks) / len(synthetic) == pytest.approx(
        [0.2] * 5, abs=0.03
    )
    assert np.histogram(synthetic.gap, 4, (0, 1))[0] / len(synthetic) == pytest.approx(
        [0.25] * 4, abs=0.03
    )

    gap = synthetic[["gap"]].to_numpy()
    start, end = (
        minority.iloc[idx][NUMERIC_INPUTS].to_numpy()
        for idx in (base_idx, neighbour_idx)
    )
    assert (
        np.abs(
            synthetic[NUMERIC_INPUTS].to_numpy() - (start + gap * (end - start))
        ).max()
        < 1e-6
    )
    categories = (
        minority.iloc[idx][CATEGORICAL_COLUMNS].to_numpy()
        for idx in (base_idx, neighbour_idx)
    )
    assert (
        synthetic[CATEGORICAL_COLUMNS].to_numpy() == np.where(gap < 0.5, *categories)
    ).all()

    repartitioned_df = (
        tables.read_incidents(spark, medium_dir).where(is_training()).repartition(5)
    )
    repartitioned_df.write.parquet(f"{tmp_path}/incidents.parquet")
    assert (
        features.smote_training_set(spark, str(tmp_path))
        .orderBy("synthetic_no")
        .toPandas()
        .equals(synthetic)
    )


def test_smote_handles_tiny_minority_class_of_either_label_with_constant_features(
    spark,
):
    def count_synthetic_rows(*labels):
        rows = [(id, float(label), 7.0, "same") for id, label in enumerate(labels)]
        train_df = create_local_df(
            spark, rows, "id BIGINT, label DOUBLE, x DOUBLE, c STRING"
        )
        synthetic_df = oversampling.generate_synthetic_rows(train_df, ["x"], ["c"])
        return Counter(
            map(
                tuple,
                synthetic_df.select(
                    "base_id", "neighbour_id", "label", "x", "c"
                ).collect(),
            )
        )

    assert count_synthetic_rows(0, 0, *[1] * 8) == {
        (0, 1, 0, 7, "same"): 3,
        (1, 0, 0, 7, "same"): 3,
    }
    assert not count_synthetic_rows(1, 0, 0, 0) and not count_synthetic_rows(0, 0, 1, 1)


def test_empty_table_produces_no_synthetic_rows(spark, empty_dir):
    assert features.smote_training_set(spark, empty_dir).collect() == []


@pytest.mark.training
def test_oversampled_model_scores_real_test_incidents_and_overpredicts_arrests(
    spark, medium_dir
):
    scores_df = models.oversampled_model(spark, medium_dir)
    [result] = metrics.evaluate_models([scores_df])
    assert (
        result.row_count == features.read_split(spark, medium_dir).test.count()
        and result.auc_roc > 0.75
    )
    assert scores_df.selectExpr("avg(probability - label)").first()[0] > 0.05
