"""Tests for replacing tables during concurrent reads. The relational database is embedded in the test process."""

import threading
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from beatbook.sources import files, tables
from beatbook.sources.catalog import CatalogDatabase, TableLayout
from tests.builders import update

LAYOUT = TableLayout(partition_by="part", bucket_by="id", buckets=4)


@pytest.fixture
def catalog(spark, out):
    return CatalogDatabase(spark, files.qualify_path(spark, out))


def edition(spark, version):
    return spark.range(100 * version).selectExpr(
        "id % 2 AS part", "id", f"{version} AS edition"
    )


def count_rows_by_version(df):
    return tuple(Counter(row.edition for row in df.collect()).items())


def collect_concurrent_reads(replace_table, read_table):
    """Return the distinct per-version row counts two readers see polling during ``replace_table``. Read errors propagate."""
    stop_event = threading.Event()

    def poll_table():
        observed = set()
        while not stop_event.is_set():
            observed.add(count_rows_by_version(read_table()))
        return observed | {count_rows_by_version(read_table())}

    with ThreadPoolExecutor(2) as pool:
        futures = [pool.submit(poll_table) for _ in range(2)]
        try:
            replace_table()
        finally:
            stop_event.set()
    return set.union(*(future.result() for future in futures))


def test_bucketed_table_replacement_is_atomic_across_sessions_and_preserves_pruning(
    spark, catalog
):
    catalog.replace_bucketed("served", edition(spark, 1), LAYOUT)
    reader_session = spark.newSession()
    observed = collect_concurrent_reads(
        lambda: catalog.replace_bucketed("served", edition(spark, 2), LAYOUT),
        lambda: reader_session.table(catalog.identifier("served")),
    )
    assert observed == {((1, 100),), ((2, 200),)}

    previous_df = catalog.read("served")
    df = catalog.replace_bucketed("served", edition(spark, 3), LAYOUT)
    assert count_rows_by_version(previous_df) == ((2, 200),) and df.columns == [
        "part",
        "id",
        "edition",
    ]
    plan = (
        df.filter("part = 1 AND id = 7")
        .groupBy("id")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "SelectedBucketsCount: 1 out of 4" in plan
        and "PartitionFilters: [isnotnull(part" in plan
    )
    assert (
        spark.sql(f"SHOW TABLES IN {catalog.name}").filter("NOT isTemporary").count()
        == 3
    )


def test_table_stays_readable_after_interrupted_swap_or_failed_validation(
    spark, catalog, out, monkeypatch
):
    def simulate_failure(*args):
        raise OSError("stopped")

    catalog.replace_bucketed("served", edition(spark, 1), LAYOUT)
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(catalog, "_create_view", simulate_failure)
        catalog.replace_bucketed("served", edition(spark, 2), LAYOUT)
    assert count_rows_by_version(catalog.read("served")) == ((1, 100),)

    with pytest.raises(OSError):
        catalog.replace_bucketed(
            "served", edition(spark, 3), LAYOUT, check=simulate_failure
        )
    for database in (catalog, CatalogDatabase.reopen(spark, out, "after_a_stop")):
        assert (
            count_rows_by_version(database.read("served")) == ((2, 200),)
            and database.kind("served") == "table"
        )
