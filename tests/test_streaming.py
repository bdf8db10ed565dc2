"""Compare streaming results with SQL over the full input.

Covers single-batch runs and out-of-order input across multiple micro-batches with crash recovery.
"""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from beatbook.plans import ingest
from beatbook.sources import files
from beatbook.sources.catalog import CatalogDatabase
from beatbook.streaming import (
    bursts,
    bursts_sql,
    extract,
    extract_sql,
    feed,
    feed_sql,
    running,
    state,
)
from beatbook.streaming.running import Pace
from beatbook.streaming.tables import BatchLog
from beatbook.streaming.state import pre_aggregate
from tests.builders import (
    DAY_MILLIS,
    HEADER,
    csv_line,
    append_stream_file,
    epoch_millis,
    make_edge_case_tables,
    make_extract_lines,
    update,
)
from tests.comparing import assert_matches_sql, assert_same_rows

STREAMS = {
    extract.stream_extract_ingest: ("extract_lines", extract_sql.LINES_PER_FILE),
    feed.stream_incident_state: ("incident_updates", feed_sql.INCIDENT_STATES),
    feed.stream_district_rates: ("incident_updates", feed_sql.DISTRICT_RATES),
    feed.stream_hourly_volume: ("incident_updates", feed_sql.HOURLY_VOLUME),
    feed.stream_quality_monitor: ("incident_updates", feed_sql.DAILY_QUALITY),
    bursts.stream_block_bursts: ("incident_updates", bursts_sql.BLOCK_BURSTS),
}
PARAMETRIZE_STREAMS = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@PARAMETRIZE_STREAMS
@pytest.mark.parametrize("folder", ["small_dir", "empty_dir"])
def test_single_batch_matches_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, STREAMS[job][1])


@pytest.mark.parametrize(
    "job",
    [extract.stream_extract_ingest, bursts.stream_block_bursts],
    ids=["extract", "bursts"],
)
def test_bucketing_bounds_state_rows_and_keeps_keys_isolated(
    spark, tmp_path, out, monkeypatch, job
):
    table, reference_sql = STREAMS[job]
    rows = make_edge_case_tables()[table]
    original_start = running._start
    queries = []
    random.Random(5).shuffle(rows)
    monkeypatch.setattr(state, "STATE_BUCKETS", 2)
    monkeypatch.setattr(
        running,
        "_start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    for part in range(2):
        data_dir = append_stream_file(tmp_path, table, f"part{part}", rows[part::2])
        result_df = job(spark, data_dir, out)
    assert_matches_sql(result_df, data_dir, reference_sql)
    state_row_counts = [
        op.numRowsTotal
        for query in queries
        for progress in query.recentProgress
        for op in progress.stateOperators
    ]
    assert max(state_row_counts) == 2


@PARAMETRIZE_STREAMS
def test_out_of_order_stream_recovers_from_crash_after_batch_write(
    spark, tmp_path, out, monkeypatch, job
):
    table, reference_sql = STREAMS[job]
    rows = make_edge_case_tables()[table]
    random.Random(4).shuffle(rows)
    for part in range(3):
        data_dir = append_stream_file(tmp_path, table, f"part{part}", rows[part::4])
    original_wrapper = running._in_own_scratch

    def crash_after_second_batch(write_batch):
        def write_and_crash(batch_df, batch_id):
            original_wrapper(write_batch)(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("crashed")

        return write_and_crash

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patched.setattr(running, "_in_own_scratch", crash_after_second_batch)
        job(spark, data_dir, out, pace=Pace(files_per_batch=1))

    append_stream_file(tmp_path, table, "part3", rows[3::4])
    assert_matches_sql(
        job(spark, data_dir, out, pace=Pace(files_per_batch=1)), data_dir, reference_sql
    )
    assert not spark.streams.active
    if job is extract.stream_extract_ingest:
        staging = extract.StreamingStagingTable(spark, out)
        batch_load_df = ingest.extract_load(spark, data_dir, f"{out}-batch")
        assert_same_rows(
            spark.sql(staging.accepted_query()).collect(), batch_load_df.collect()
        )
        assert_same_rows(
            staging.rejected().collect(),
            ingest.StagingTables(spark, f"{out}-batch").rejected().collect(),
        )


def test_late_report_merges_two_bursts(spark, tmp_path, out):
    def make_reports(*days):
        return [
            update(day, day, date=epoch_millis(2020, 1, 1) + day * DAY_MILLIS)
            for day in days
        ]

    initial_df = bursts.stream_block_bursts(
        spark,
        append_stream_file(
            tmp_path, "incident_updates", "a", make_reports(0, 1, 3, 4, 9)
        ),
        out,
    )
    assert [row.incident_count for row in initial_df.collect()] == [2, 2]
    merged_df = bursts.stream_block_bursts(
        spark,
        append_stream_file(tmp_path, "incident_updates", "b", make_reports(2)),
        out,
    )
    assert_same_rows(
        merged_df.collect(),
        [("001XX N FIRST ST", datetime(2020, 1, 1), datetime(2020, 1, 5), 5)],
    )


def test_burst_counts_distinct_ids_regardless_of_arrival_order(spark, tmp_path, out):
    for part, id_day_pairs in enumerate(
        [[(1, 0), (1, 4), (2, 4)], [(1, 2), (3, 0), (1, 0)], [(1, 1), (4, 3)]]
    ):
        reports = [
            update(10 * part + index, id, date=day * DAY_MILLIS)
            for index, (id, day) in enumerate(id_day_pairs)
        ]
        data_dir = append_stream_file(tmp_path, "incident_updates", str(part), reports)
        assert_matches_sql(
            bursts.stream_block_bursts(spark, data_dir, out),
            data_dir,
            bursts_sql.BLOCK_BURSTS,
        )


def test_deduplication_keeps_lowest_line_id_even_when_it_arrives_late(
    spark, tmp_path, out
):
    lines = make_extract_lines(
        first=[HEADER, csv_line(1)], second=[HEADER, csv_line(1, arrest="true"), "?"]
    )
    extract.stream_extract_ingest(
        spark, append_stream_file(tmp_path, "extract_lines", "early", lines[2:]), out
    )
    counts_df = extract.stream_extract_ingest(
        spark, append_stream_file(tmp_path, "extract_lines", "late", lines[:2]), out
    )
    assert_same_rows(
        counts_df.collect(),
        [("first.csv", 1, 1, 0, 0, 0), ("second.csv", 2, 0, 1, 1, 0)],
    )

    staging = extract.StreamingStagingTable(spark, files.qualify_path(spark, out))
    staged_df = CatalogDatabase(spark, files.qualify_path(spark, out)).read(
        extract.STAGING_VIEW
    )
    assert [(row.id, row.arrest) for row in staged_df.collect()] == [(1, False)]
    assert_same_rows(
        staging.rejected().select("line_id", "line", "problems").collect(),
        [
            (40, csv_line(1, arrest="true"), "id:duplicate_id"),
            (50, "?", "line:malformed"),
        ],
    )


def test_accepted_lines_are_staged_without_shuffle(
    spark, tmp_path, out, monkeypatch, capsys
):
    original_write = BatchLog.write

    def explain_and_write(log, rows, batch):
        if log.path.endswith("/staged") and batch >= 0:
            rows.explain()
        original_write(log, rows, batch)

    monkeypatch.setattr(BatchLog, "write", explain_and_write)
    lines = make_extract_lines(
        first=[
            HEADER,
            csv_line(1),
            csv_line(2),
            csv_line(1),
            csv_line(3, arrest="true"),
        ]
    )
    extract.stream_extract_ingest(
        spark,
        append_stream_file(tmp_path, "extract_lines", "all", [*lines, lines[2]]),
        out,
    )
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Exchange hashpartitioning" not in plan

    staging = extract.StreamingStagingTable(spark, files.qualify_path(spark, out))
    assert sorted(row.id for row in spark.sql(staging.accepted_query()).collect()) == [
        1,
        2,
        3,
    ]
    assert_same_rows(
        staging.rejected().select("line_id", "problems").collect(),
        [(40, "id:duplicate_id")],
    )


@pytest.mark.parametrize("order", [("a.csv", "z.csv"), ("z.csv", "a.csv")])
def test_raw_csv_ingest_matches_batch_load_in_either_file_order(
    spark, tmp_path, out, order
):
    multiline_record = csv_line(2, description='"two\nlines"')
    lines_by_file = {
        "z.csv": [HEADER, csv_line(1, arrest="true"), ""],
        "a.csv": [HEADER, csv_line(1), multiline_record],
    }
    (tmp_path / "extract").mkdir()
    for file_name in order:
        (tmp_path / "extract" / file_name).write_text(
            "\n".join(lines_by_file[file_name]) + "\n"
        )
        counts_df = extract.stream_extract_ingest(spark, str(tmp_path), out)
    assert_same_rows(
        counts_df.collect(), [("z.csv", 2, 0, 1, 1, 0), ("a.csv", 2, 2, 0, 0, 0)]
    )
    staged_df = CatalogDatabase(spark, files.qualify_path(spark, out)).read(
        extract.STAGING_VIEW
    )
    assert_same_rows(
        staged_df.collect(), ingest.extract_load(spark, str(tmp_path)).collect()
    )


def test_state_view_has_one_row_per_id_and_can_be_reopened(spark, tmp_path, out):
    for version in range(2):
        updates = [
            update(version, 1, district=version),
            update(10 + version, 10 + version),
        ]
        state_df = feed.stream_incident_state(
            spark,
            append_stream_file(tmp_path, "incident_updates", str(version), updates),
            out,
        )
    for catalog in (
        CatalogDatabase(spark, files.qualify_path(spark, out)),
        CatalogDatabase.reopen(spark, out, "live"),
    ):
        assert_same_rows(catalog.read("incident_state").collect(), state_df.collect())
    assert state_df.count() == 3


@pytest.mark.parametrize(
    "job",
    [
        feed.stream_district_rates,
        extract.stream_extract_ingest,
        bursts.stream_block_bursts,
    ],
)
def test_batch_with_scattered_ids_does_not_read_earlier_batch_output(
    spark, tmp_path, out, monkeypatch, job
):
    table, reference_sql = STREAMS[job]
    ids = [*range(5000), *range(0, 6000, 6)]
    if table == "extract_lines":
        rows = make_extract_lines(all=[HEADER, *map(csv_line, reversed(ids))])[::-1]
    else:
        step_millis = DAY_MILLIS // 41
        rows = [
            update(
                n, id, block=str(id % 40), district=n % 7, date=n % 5003 * step_millis
            )
            for n, id in enumerate(ids)
        ]
    job(spark, append_stream_file(tmp_path, table, "history", rows[:5000]), out)
    history_files = {
        path: path.read_bytes()
        for path in Path(out).rglob("*.parquet")
        if "batch=-1" not in str(path)
    }

    def run_with_corrupted_history(*args):
        for path, content in history_files.items():
            path.write_bytes(bytes(len(content)))
        running.run_flows(*args)
        for path, content in history_files.items():
            path.write_bytes(content)

    monkeypatch.setattr(f"{job.__module__}.run_flows", run_with_corrupted_history)
    data_dir = append_stream_file(tmp_path, table, "latest", rows[5000:])
    assert_matches_sql(job(spark, data_dir, out), data_dir, reference_sql)
    assert history_files


def test_pre_aggregate_reduces_hot_key_to_few_rows_per_partition(spark):
    aggregated_df = pre_aggregate(
        spark.range(0, 90_000, 1, 3).selectExpr("'hot' AS key", "id", "1L AS n"),
        id="max",
        n="sum",
    )
    assert aggregated_df.selectExpr("count(*) <= 9", "max(id)", "sum(n)").first() == (
        True,
        89_999,
        90_000,
    )


def test_version_ordering_covers_full_int64_range(spark, tmp_path, out):
    sort_keys = [
        (None, 2**63 - 1),
        (-(2**63), -5),
        (-1, 0),
        (2**62, 2**62),
        (2**62, 2**62 + 1),
        (2**62 + 1, -(2**63)),
    ]
    for part in range(2):
        updates = [
            update(update_id, id, updated_on=updated_on, district=id + (id + part) % 2)
            for id in range(5)
            for updated_on, update_id in [sort_keys[id + (id + part) % 2]]
        ]
        rates_df = feed.stream_district_rates(
            spark,
            append_stream_file(tmp_path, "incident_updates", str(part), updates),
            out,
        )
    assert sorted(row[:2] for row in rates_df.collect()) == [
        (district, 1) for district in range(1, 6)
    ]


def test_chained_queries_propagate_rows_with_processing_time_trigger(
    spark, tmp_path, out
):
    data_dir = append_stream_file(
        tmp_path, "incident_updates", "a", [update(1, 1), update(2, 2)]
    )
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            bursts.stream_block_bursts,
            spark,
            data_dir,
            out,
            Pace(every="100 milliseconds"),
        )
        while not (len(spark.streams.active) == 2 or job_future.done()):
            time.sleep(0.1)
        for query in spark.streams.active * 3:
            query.processAllAvailable()
        for query in spark.streams.active:
            query.stop()
        assert [row.incident_count for row in job_future.result().collect()] == [2]


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path, out):
    data_dir = append_stream_file(tmp_path, "incident_updates", "a", [update(1, 1)])
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            feed.stream_quality_monitor,
            spark,
            data_dir,
            out,
            Pace(every="100 milliseconds"),
        )
        while not (spark.streams.active or job_future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        query.processAllAvailable()
        append_stream_file(
            tmp_path, "incident_updates", "b", [update(1, 1), update(2, 1)]
        )
        query.processAllAvailable()
        query.stop()
        assert [row.total_rows for row in job_future.result().collect()] == [2]


def test_late_reports_are_quarantined_without_duplicates(spark, tmp_path, out):
    late_report = update(2, 2, published_at=datetime(2020, 1, 12, 13, 30, 0, 1000))
    append_stream_file(
        tmp_path,
        "incident_updates",
        "a",
        [update(1, 1, published_at=datetime(2020, 1, 12, 13, 30)), late_report],
    )
    hourly_df = feed.stream_hourly_volume(
        spark,
        append_stream_file(tmp_path, "incident_updates", "b", [late_report]),
        out,
        Pace(files_per_batch=1),
    )
    assert_same_rows(hourly_df.collect(), [(datetime(2020, 1, 5, 13), 1, 1, 0)])
    assert [row.update_id for row in feed.late_reports(spark, out).collect()] == [2]


def test_serving_table_updates_when_incident_changes_district(spark, tmp_path, out):
    for version, district in enumerate((1, 2)):
        updates = [update(version, 1, district=district, arrest=True)]
        feed.stream_district_rates(
            spark,
            append_stream_file(tmp_path, "incident_updates", str(version), updates),
            out,
        )
        serving_df = CatalogDatabase(spark, files.qualify_path(spark, out)).read(
            "district_rates"
        )
        assert_same_rows(serving_df.collect(), [(district, 1, 1, 100.0)])
