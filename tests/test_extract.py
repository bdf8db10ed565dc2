"""Tests for raw CSV ingestion. All input lines are synthetic, and some are intentionally invalid."""

import csv
import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest

from beatbook.operators import extract
from beatbook.plans import ingest
from beatbook.sources import formats, tables
from beatbook.sources.pages import read_pages
from tests.builders import HEADER, csv_line, make_extract_lines
from tests.settings import session_settings


def problems(spark, data_dir):
    return {
        (row.line_id, row.column_name, row.reason)
        for row in ingest.extract_rejects(spark, data_dir).collect()
    }


def test_values_are_cast_without_trimming(spark, data):
    line = csv_line(
        "007",
        iucr="0486",
        description='" a,""b""\\"',
        block='""',
        date="01/02/2020 12:30:00 AM",
        arrest="TrUe",
    )
    [row] = ingest.extract_load(
        spark, data(extract_lines=make_extract_lines(a=[HEADER, line]))
    ).collect()
    assert (row.id, row.iucr, row.description, row.block, row.arrest) == (
        7,
        "0486",
        ' a,"b"\\',
        None,
        True,
    )
    assert (row.date, row.updated_on) == (
        datetime(2020, 1, 2, 0, 30),
        datetime(2020, 2, 1),
    )


def test_each_validation_failure_is_reported(spark, data):
    lines = [
        HEADER,
        csv_line(
            1,
            case_number="x" * 21,
            district="40000",
            date="02/30/2020 01:00:00 AM",
            arrest="",
        ),
        csv_line(1),
        csv_line("01"),
        csv_line(2, description='stray"quote'),
        "",
    ]
    assert problems(spark, data(extract_lines=make_extract_lines(a=lines))) == {
        (20, "case_number", "too_long"),
        (20, "district", "bad_value"),
        (20, "date", "bad_value"),
        (20, "arrest", "missing"),
        (40, "id", "duplicate_id"),
        (50, "line", "malformed"),
        (60, "line", "malformed"),
    }


def test_every_data_line_is_staged_or_quarantined_with_raw_text(spark, odd_dir, out):
    accepted_count = ingest.extract_load(spark, odd_dir, out).count()
    rejected_rows = ingest.StagingTables(spark, out).rejected().collect()
    lines_by_id = {
        row.line_id: row.line
        for row in extract.drop_headers(tables.extract_lines(spark, odd_dir)).collect()
    }
    assert accepted_count + len(rejected_rows) == len(lines_by_id)
    assert all(
        row.problems and row.line == lines_by_id[row.line_id] for row in rejected_rows
    )


def test_failed_load_preserves_previously_published_table(spark, data, out):
    ingest.extract_load(
        spark, data(extract_lines=make_extract_lines(a=[HEADER, csv_line(1)])), out
    )
    invalid_dir = data(
        extract_lines=make_extract_lines(
            a=[HEADER, csv_line(2), csv_line(3, arrest="")]
        )
    )
    with pytest.raises(ValueError, match="Line 3 of a.csv is rejected: arrest:missing"):
        ingest.extract_load(spark, invalid_dir, out, strict=True)
    assert [
        row.id for row in ingest.StagingTables(spark, out).accepted().collect()
    ] == [1]

    for _ in range(2):
        assert [
            row.id for row in ingest.extract_load(spark, invalid_dir, out).collect()
        ] == [2]


def test_failed_initial_load_publishes_nothing(spark, data, out):
    with pytest.raises(ValueError):
        ingest.extract_load(
            spark,
            data(extract_lines=make_extract_lines(a=[HEADER, csv_line(1), "?"])),
            out,
            strict=True,
        )
    with pytest.raises(FileNotFoundError):
        ingest.StagingTables(spark, out).accepted()


def test_missing_extract_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.extract_verification(spark, str(tmp_path))


def test_verification_report_includes_checks_preview_and_checksums(spark, data, out):
    lines = [HEADER, *(csv_line(id, description="市場") for id in range(5))]
    ingest.extract_verification(
        spark,
        data(extract_lines=make_extract_lines(a=lines)),
        out,
        extract.ExtractExpectations(min_rows=5),
    )

    [report_dir] = Path(out).glob("verification-*")
    report = (report_dir / "report.txt").read_text()
    assert report.count("PASS") == 6 and report.endswith("\n".join(lines[1:4]) + "\n")
    content = "".join(f"{line}\n" for line in lines).encode()
    [page] = (
        row
        for part in (report_dir / "pages").glob("*.csv")
        for row in csv.DictReader(part.open())
    )
    assert (page["size_bytes"], page["md5"]) == (
        str(len(content)),
        hashlib.md5(content).hexdigest(),
    )


def read_recorded_checksums(spark, data_dir, output_dir):
    ingest.extract_verification(spark, data_dir, output_dir)
    [report_dir] = Path(output_dir).glob("verification-*")
    rows = (
        row
        for part in (report_dir / "pages").glob("*.csv")
        for row in csv.DictReader(part.open())
    )
    return {row["file_name"]: (int(row["size_bytes"]), row["md5"]) for row in rows}


def test_large_lines_table_checksum_matches_whole_file_md5(spark, data, out):
    lines = [str(number) for number in range(100_001)]
    content = "".join(f"{line}\n" for line in lines).encode()
    assert read_recorded_checksums(
        spark, data(extract_lines=make_extract_lines(a=lines, b=[""])), out
    ) == {
        "a.csv": (len(content), hashlib.md5(content).hexdigest()),
        "b.csv": (1, hashlib.md5(b"\n").hexdigest()),
    }


def test_landed_file_sizes_and_checksums_match_raw_bytes(spark, tmp_path, out):
    contents = {
        "long.csv": "".join(f"{number}\n" for number in range(100_001)).encode(),
        "windows.csv": b"a,b\r\n1,2\r\n\r\n",
        "unfinished.csv": b"a,b\n1,\r2",
        "marked.csv": b"\xef\xbb\xbfa,b\n\xff\xfe\n\n",
        "marked and unfinished.csv": b"\xef\xbb\xbfa",
        "compressed.csv.gz": gzip.compress(b"a,b\n1,2\n"),
    }
    (tmp_path / "extract").mkdir()
    for name, content in contents.items():
        (tmp_path / "extract" / name).write_bytes(content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        checksums = read_recorded_checksums(spark, str(tmp_path), out)
    assert checksums == {
        name: (len(content), hashlib.md5(content).hexdigest())
        for name, content in contents.items()
    }


def test_merged_part_files_preserve_line_order(spark, small_dir, out):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        merged_rows = (
            ingest.extract_pages_merge(spark, small_dir, out)
            .orderBy("merged_no")
            .collect()
        )
    part_files = sorted(Path(out, "merged").glob("part-*"))
    assert len(part_files) > 1
    assert "".join(part.read_text() for part in part_files) == "".join(
        f"{row.line}\n" for row in merged_rows
    )


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    files = {
        "page 2+.csv": [HEADER, "", *map(csv_line, range(300))],
        "page 1.csv": [HEADER, csv_line(7)],
    }
    (tmp_path / "extract").mkdir()
    for name, lines in files.items():
        (tmp_path / "extract" / name).write_text("\r\n".join(lines))

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = (
            read_pages(spark, str(tmp_path / "extract")).orderBy("line_id").collect()
        )
    expected = [
        (name, line_number, line)
        for name in sorted(files)
        for line_number, line in enumerate(files[name], start=1)
    ]
    assert [tuple(row) for row in actual] == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]
    assert ingest.extract_load(spark, str(tmp_path)).count() == 300


def test_restart_skips_completed_load_unless_extract_changes(
    spark, data, out, monkeypatch
):
    data_dir = data(
        extract_lines=make_extract_lines(
            a=[HEADER, csv_line(1), csv_line(1), csv_line(2, latitude="")]
        )
    )
    original_write_folder = formats.write_folder

    def fail_warehouse_write(df, path, *options):
        if "/warehouse/" in path:
            raise OSError("disk full")
        original_write_folder(df, path, *options)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(formats, "write_folder", fail_warehouse_write)
        ingest.ingest_stage_run(spark, data_dir, out)

    counts = {
        row.stage: row.row_count
        for row in ingest.ingest_stage_run(spark, data_dir, out).collect()
    }
    assert counts == {
        "landed": 3,
        "rejected": 1,
        "staging": 2,
        "warehouse": 2,
        "catalog": 2,
        "features": 1,
    }
    assert ingest.StagingTables(spark, out).published.edition() == 1

    reload_counts_df = ingest.ingest_stage_run(
        spark, data(extract_lines=make_extract_lines(a=[HEADER, csv_line(9)])), out
    )
    assert reload_counts_df.filter("stage = 'catalog'").first().row_count == 1
