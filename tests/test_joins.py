"""Tests for joins whose smaller side is too large to broadcast."""

import pytest

from beatbook.operators import joins
from beatbook.plans import (
    samples,
)
from tests.comparing import assert_same_rows
from tests.settings import session_settings


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def test_stratified_sample_is_unchanged_without_broadcast_joins(
    spark, odd_dir, request
):
    expected = samples.stratified_sample(spark, odd_dir).collect()
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(samples.stratified_sample(spark, odd_dir).collect(), expected)


def test_skew_aware_join_distributes_hot_and_null_keys_across_partitions(
    spark, nothing_is_small
):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    key_counts = (
        skewed_df.where("key IS NOT NULL")
        .groupBy("key")
        .count()
        .selectExpr("*", "count AS weight")
    )
    joined = joins.skew_aware_join(
        skewed_df, key_counts, ["key"], "left", spread_by="id"
    )
    assert dict(joined.groupBy("count").count().collect()) == {
        10_000: 10_000,
        1: 10_000,
        None: 10_000,
    }
    partition_counts = (
        joined.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < 7_000


def test_salting_distributes_hot_key_without_losing_or_duplicating_matches(
    spark, nothing_is_small
):
    left_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    right_df = (
        left_df.select("key")
        .distinct()
        .selectExpr("key", "explode(array('a', 'b')) AS partner")
    )
    salted, replicated = joins.salt_hot_keys(left_df, right_df, ["key"], spread_by="id")
    assert replicated.where("key != -1").count() == 2 * 20_000
    joined = (
        salted.join(replicated, ["key", "salt"])
        .selectExpr("id", "partner", "spark_partition_id() AS task")
        .toPandas()
    )
    assert len(joined) == len(joined.drop_duplicates(["id", "partner"])) == 2 * 30_000
    assert joined["task"].value_counts().max() < 2 * 7_000


def test_broadcasts_only_below_size_threshold(spark):
    def is_broadcast(num_rows):
        right_df = joins.broadcast_if_small(
            spark.range(num_rows).selectExpr("xxhash64(id) AS id")
        )
        return (
            "Broadcast"
            in spark.range(10**9)
            .join(right_df, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast(10) and not is_broadcast(joins.BROADCAST_BYTES // 4)
