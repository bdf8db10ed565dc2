"""Tests comparing sketch estimates with exact results."""

import bisect
import random
from collections import Counter

import pytest

from beatbook.operators import metrics, sketches
from beatbook.plans import evaluation, profiling
from beatbook.sources import tables
from beatbook.workspace import create_local_df

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "folder", ["medium_dir", "odd_dir", "empty_dir"]
)


@PARAMETRIZE_DATASETS
def test_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_period = {}
    for row in tables.read_incidents(spark, data_dir).collect():
        for period in ("all", "null" if row.year is None else str(row.year)):
            rows_by_period.setdefault(period, []).append(row)

    estimates = {
        row.period: row
        for row in profiling.approx_distinct_counts(spark, data_dir).collect()
    }
    assert estimates.keys() == rows_by_period.keys() | {"all"}
    for period, estimate in estimates.items():
        rows = rows_by_period.get(period, [])
        assert estimate.row_count == len(rows)
        for name, columns in {
            "cases": ["case_number"],
            "blocks": ["block"],
            "points": ["latitude", "longitude"],
        }.items():
            exact = len(
                {
                    value
                    for value in (tuple(row[c] for c in columns) for row in rows)
                    if None not in value
                }
            )
            assert abs(estimate[name] - exact) <= (max(2, 0.05 * exact) if exact else 0)


@PARAMETRIZE_DATASETS
def test_percentiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values_by_group = {}
    for row in tables.read_incidents(spark, data_dir).collect():
        for feature in ("latitude", "longitude", "x_coordinate", "y_coordinate"):
            if row[feature] is not None:
                values_by_group.setdefault((feature, row.arrest), []).append(
                    row[feature]
                )
    values_by_group = {key: sorted(values) for key, values in values_by_group.items()}

    estimates = profiling.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 99 * len(values_by_group)
    for row in estimates:
        values = values_by_group[row.feature, row.arrest]
        rank = row.percentile * len(values) / 100
        error = 0.001 * len(values) + 1
        lower = bisect.bisect_left(values, row.estimate)
        upper = bisect.bisect_right(values, row.estimate)
        assert (
            row.value_count == len(values)
            and lower < upper
            and lower <= rank + error
            and upper >= rank - error
        )


def test_percentiles_are_accurate_across_many_skewed_partitions(spark):
    df = (
        spark.range(0, 200_000, numPartitions=40)
        .filter("id < 20000 OR id % 10 = 0")
        .selectExpr("id", "0 AS all")
    )
    values = sorted(row.id for row in df.collect())
    estimates = sketches.approx_percentiles(df, ["id"], "all").collect()
    assert sorted(row.percentile for row in estimates) == list(range(1, 100))
    for row in estimates:
        assert row.value_count == len(values)
        assert abs(
            values.index(row.estimate) + 1 - row.percentile * len(values) / 100
        ) <= 0.0005 * len(values)


def assert_heavy_hitters(estimates, blocks):
    counts = Counter(block for block in blocks if block is not None)
    total = sum(counts.values())
    assert {block for block, count in counts.items() if count >= 0.001 * total} <= {
        row.block for row in estimates
    }
    for row in estimates:
        assert counts[row.block] >= 0.0005 * total and row.total_rows == total
        assert abs(row.estimated_count - counts[row.block]) <= 0.0005 * total


@PARAMETRIZE_DATASETS
def test_top_blocks_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    blocks = [row.block for row in tables.read_incidents(spark, data_dir).collect()]
    assert_heavy_hitters(profiling.approx_top_blocks(spark, data_dir).collect(), blocks)


def test_top_blocks_are_within_error_bounds_when_sketch_overflows(spark):
    block_expr = "CASE WHEN id < 100000 THEN -1 - floor(sqrt(id)) WHEN id % 3 = 0 THEN 0 ELSE id END"
    df = spark.range(500_000, numPartitions=3).selectExpr(
        f"CAST({block_expr} AS STRING) AS block"
    )
    assert_heavy_hitters(
        sketches.heavy_hitters(df, "block").collect(), df.toArrow()["block"].to_pylist()
    )


def assert_auc_close(estimates_df, scores_df):
    exact = {row.model: row for row in metrics.evaluate(scores_df).collect()}
    estimates = estimates_df.collect()
    assert sorted(row.model for row in estimates) == sorted(exact)
    for row in estimates:
        assert (row.row_count, row.positives) == (
            exact[row.model].row_count,
            exact[row.model].positives,
        )
        for metric in ("auc_roc", "auc_pr"):
            assert row[metric] == pytest.approx(exact[row.model][metric], abs=0.002)


@PARAMETRIZE_DATASETS
def test_auc_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_auc_close(
        evaluation.approx_auc(spark, data_dir), tables.holdout_scores(spark, data_dir)
    )


def test_auc_is_within_tolerance_for_clustered_and_tied_scores(spark):
    rng = random.Random(3)
    transforms = {
        "spread": lambda p: p,
        "tied": lambda p: round(p, 1),
        "narrow": lambda p: 0.5 + p * 1e-3,
        "needle": lambda p: 0.5 + p * 1e-12,
        "tiny": lambda p: p**200,
    }
    samples = [
        (p, float(rng.random() < p**3)) for p in (rng.random() for _ in range(3000))
    ]
    rows = [
        (name, label, transform(p))
        for name, transform in transforms.items()
        for p, label in samples
    ]
    scores_df = create_local_df(
        spark, rows, "model STRING, label DOUBLE, probability DOUBLE"
    )
    assert_auc_close(sketches.bounded_auc(scores_df), scores_df)
