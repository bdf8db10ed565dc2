"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from beatbook.plans import (
    evaluation,
    features,
    ingest,
    insights,
    maps,
    profiling,
    samples,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        features.feature_view,
        features.model_input,
        features.cyclical_time_features,
        features.ecef_coordinates,
        features.pilot_feature_vectors,
        ingest.extract_rejects,
        maps.area_polygon_join,
        samples.random_rows,
        samples.map_point_sample,
        samples.stratified_sample,
        samples.train_test_split,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_shuffle_python_udf_or_cross_join(spark, small_dir, job):
    assert not re.search(
        r"\bExchange|Python|Cartesian|NestedLoop",
        get_executed_plan(job(spark, small_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(insights.rate_by_year(spark, small_dir))
    assert (
        "GreaterThanOrEqual(year,2001)" in plan
        and "ReadSchema: struct<arrest:boolean,year:int>" in plan
    )


def test_review_queue_applies_partial_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(evaluation.review_queue(spark, small_dir)),
    )


def test_roc_pr_curves_avoid_sorting_all_model_scores_in_one_task(spark, small_dir):
    windows = re.findall(
        r"windowspecdefinition\(([^()]*)",
        get_executed_plan(evaluation.roc_pr_curves(spark, small_dir)),
    )
    assert windows and all(
        "_slice" in window for window in windows if "probability" in window
    )


def test_each_line_is_parsed_only_once(spark, small_dir):
    assert (
        get_executed_plan(ingest.extract_rejects(spark, small_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        profiling.approx_distinct_counts,
        profiling.approx_feature_quantiles,
        profiling.approx_top_blocks,
    ],
)
def test_sketches_preserve_scan_partitions_and_merge_by_lane_key(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert "Coalesce" not in plan and re.search(
        r"Exchange hashpartitioning\(.*lane", plan
    )


def test_merged_pages_are_not_reshuffled_after_sorting(spark, small_dir):
    assert not re.search(
        r"\bExchange|Sort",
        get_executed_plan(ingest.extract_pages_merge(spark, small_dir)),
    )


def test_category_ordering_avoids_window_functions(spark, small_dir):
    for job in (features.category_index, features.variance_selection):
        assert "Window" not in get_executed_plan(job(spark, small_dir))


def test_clustering_cleans_up_intermediate_tables(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("beatbook.workspace.shared_folder", lambda spark: str(tmp_path))
    maps.hotspot_clusters(spark, medium_dir)
    assert 0 < len(list(tmp_path.glob("beatbook/scratch-*"))) <= 12
