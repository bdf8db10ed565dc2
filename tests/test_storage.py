"""Tests for file I/O, the catalog and the workspace."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from beatbook import schema, workspace
from beatbook.plans import dashboard, insights, profiling
from beatbook.sources import files, formats, tables
from beatbook.sources.catalog import CatalogDatabase, TableLayout
from beatbook.sources.published import StepCheckpoint, PublishedFolder
from tests.builders import EDGE_CASE_TEXTS, update, write_tables
from tests.comparing import assert_same_rows
from tests.settings import session_settings


def get_catalog(spark, out):
    return CatalogDatabase(spark, files.qualify_path(spark, out))


def get_data_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path, single_file):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*EDGE_CASE_TEXTS, "\r", "'", "﻿"], k=rng.randint(1, 4)))
        for _ in range(3000)
    ]
    rows = [(text, index, texts[-index]) for index, text in enumerate(texts)]
    df = workspace.create_local_df(
        spark, rows, "first STRING, id INT, last STRING"
    ).repartition(3)
    (formats.write_report if single_file else formats.write_csv)(
        df, str(tmp_path / "csv")
    )
    assert len(list((tmp_path / "csv").glob("*.csv"))) == (1 if single_file else 3)
    actual_rows = formats.read_csv(spark, str(tmp_path / "csv"), df.schema).collect()
    assert_same_rows(
        actual_rows, [(first or None, id, last or None) for first, id, last in rows]
    )


def test_replace_preserves_table_on_failure_and_does_not_drop_it_on_success(
    spark, out, monkeypatch
):
    catalog = get_catalog(spark, out)
    catalog.replace("served", spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        catalog.replace(
            "served",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('disk full')) AS id"),
        )
    assert catalog.read("served").count() == 3

    with monkeypatch.context() as patched:
        patched.setattr(catalog, "drop", None)
        assert (
            catalog.replace(
                "served", catalog.read("served").union(spark.range(2))
            ).count()
            == 5
        )
    assert catalog.replace(
        "served", spark.range(1).selectExpr("'other' AS name")
    ).columns == ["name"]


def test_replace_bucketed_preserves_table_on_failure_and_supports_self_overwrite(
    spark, out
):
    catalog = get_catalog(spark, out)
    layout = TableLayout(partition_by="part", bucket_by="id", buckets=2)
    source_df = spark.range(6).selectExpr("id", "id % 3 AS part")
    catalog.replace_bucketed("served", source_df, layout)
    with pytest.raises(Exception, match="disk full"):
        catalog.replace_bucketed(
            "served",
            source_df.filter("IF(id < 5, true, raise_error('disk full'))"),
            layout,
        )
    assert_same_rows(catalog.read("served").collect(), source_df.collect())

    for num_partitions in (2, 1):
        result_df = catalog.replace_bucketed(
            "served", catalog.read("served").filter(f"part < {num_partitions}"), layout
        )
        assert_same_rows(
            result_df.collect(), source_df.filter(f"part < {num_partitions}").collect()
        )
    assert catalog.table_names() == ["served"] and catalog.layout_of("served") == (1, 2)


def test_replace_rejects_managed_table(spark, out):
    catalog = get_catalog(spark, out)
    spark.range(3).write.saveAsTable(catalog.identifier("precious"))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.replace("precious", spark.range(1))
    assert catalog.read("precious").count() == 3


def test_quality_snapshot_overwrites_previous_row(spark, small_dir, out):
    first = profiling.quality_snapshot(spark, small_dir, out).first()
    [second] = profiling.quality_snapshot(spark, small_dir, out).collect()
    assert second.check_date > first.check_date


def test_summaries_are_written_as_single_ordered_files(spark, small_dir, out):
    insights.insight_tables_publish(spark, small_dir, out)
    for insight in insights.INSIGHTS:
        expected_df = insight.compute(tables.read_incidents(spark, small_dir))
        [part_file] = Path(out, "summaries", insight.name).glob("*.csv")
        assert (
            formats.read_csv(spark, str(part_file), expected_df.schema).collect()
            == expected_df.collect()
        )
        assert get_catalog(spark, out).read(insight.table).dtypes == expected_df.dtypes


def test_dashboard_publish_reports_row_and_column_counts(spark, odd_dir, out):
    table_stats = dashboard.dashboard_tables_publish(spark, odd_dir, out).collect()
    assert {
        row.table_name: (row.record_count, row.column_count) for row in table_stats
    } == {
        "incidents": (tables.read_incidents(spark, odd_dir).count(), 22),
        "holdout_scores": (tables.holdout_scores(spark, odd_dir).count(), 7),
        "ml_evaluation": (4, 5),
        "schema_info": (22, 2),
        "ml_features": (4, 3),
        "ml_gridsearch": (4, 3),
    }
    catalog = get_catalog(spark, out)
    assert sorted(
        row.feature_count for row in catalog.read("ml_features_text").collect()
    ) == [3, 4, 5, 6]
    assert_same_rows(
        catalog.read("ml_gridsearch_text").collect(),
        catalog.read("ml_gridsearch").collect(),
    )


def test_dashboard_publish_raises_when_serving_database_loses_rows(spark, small_dir):
    lossy_db = SimpleNamespace(replace=lambda table, df: df.limit(1))
    with pytest.raises(RuntimeError, match="does not read back"):
        dashboard.dashboard_tables_publish(spark, small_dir, serving=lossy_db)


def test_truncated_commit_marker_falls_back_to_previous_version(spark, out):
    published = PublishedFolder(spark, out)
    first_version = published.publish(
        lambda folder: files.write_text(spark, f"{folder}/note", "first")
    )
    second_version = published.publish(
        lambda folder: files.write_text(spark, f"{folder}/note", "second")
    )
    assert published.current() == second_version != first_version
    files.write_text(spark, f"{second_version}.json", '{"edi')
    assert published.current() == first_version


def test_step_reruns_after_failure_or_settings_change(spark, small_dir, out):
    checkpoint = StepCheckpoint(spark, out)
    source_path = tables.table_path(small_dir, "incidents")
    assert checkpoint.once("step", source_path, list) and not checkpoint.once(
        "step", source_path, list
    )
    with pytest.raises(ZeroDivisionError):
        checkpoint.once("step", source_path, lambda: 1 / 0, settings="other")
    with pytest.raises(RuntimeError):
        checkpoint.require("step")
    assert checkpoint.once("step", source_path, list)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        scoped_dir = Path(urlparse(workspace.scratch_folder(spark)).path)
        assert scoped_dir.exists()
    assert not scoped_dir.exists() and outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialized_table_is_broadcast_only_below_threshold(spark):
    def get_join_plan(num_rows):
        return get_executed_plan(
            spark.range(10**9).join(workspace.materialize(spark.range(num_rows)), "id")
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        assert "BroadcastHashJoin" in get_join_plan(
            10
        ) and "Broadcast" not in get_join_plan(1_000_000)
