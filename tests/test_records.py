"""Tests for CSV records with multiline quoted fields. The files are synthetic, and some are deliberately malformed."""

import random

import pytest

from beatbook import cli
from beatbook.operators import joins, records
from beatbook.plans import ingest
from beatbook.sources.pages import read_pages
from tests.builders import EDGE_CASE_TEXTS, HEADER, csv_line
from tests.settings import session_settings

# Strict CSV parser transitions: state -> next state on (quote, comma, any other character).
STATE_TRANSITIONS = {
    "start": ("inside", "start", "bare"),
    "bare": ("broken", "start", "bare"),
    "inside": ("closed", "inside", "inside"),
    "closed": ("inside", "start", "broken"),
    "broken": ("broken",) * 3,
}


def parse_records_sequentially(content):
    """Return (line number, record) pairs in order, emitting a line on its own if no well-formed record starts there."""
    lines = content.removesuffix("\n").split("\n")
    parsed = []
    start = 0
    while start < len(lines):
        state = "start"
        for end in range(start, len(lines)):
            for character in lines[end].removesuffix("\r"):
                state = STATE_TRANSITIONS[state]['",'.find(character)]
            if state != "inside":
                break
        end = start if state in ("inside", "broken") else end
        parsed.append((start + 1, "\n".join(lines[start : end + 1]).removesuffix("\r")))
        start = end + 1
    return parsed


def quote_csv_field(text):
    return '"' + text.replace('"', '""') + '"'


def with_split_size(spark, size):
    return session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": size,
            "spark.sql.files.openCostInBytes": "1",
        },
    )


def bulk_file(directory, *lines):
    path = directory / "bulk.csv"
    path.write_bytes("".join(f"{line}\n" for line in (HEADER, *lines)).encode())
    return str(path)


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_bytes"), [("701", 0), ("1m", joins.BROADCAST_BYTES)]
)
def test_record_boundaries_match_sequential_parser_on_random_quotes(
    spark, tmp_path, monkeypatch, split_bytes, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(records, "_LINES_PER_TASK", 2)
    rng = random.Random(1)
    contents = {
        f"{n}.csv": "".join(
            rng.choices(['"', '"', ",", "a", "\n", "\n", "\r\n"], k=4000)
        )
        for n in range(3)
    }
    contents |= {
        "chain.csv": '"\n' * 301,
        "open.csv": 'a,"b\nc',
        "opened elsewhere.csv": 'd",e\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    with with_split_size(spark, split_bytes):
        actual = read_pages(spark, str(tmp_path)).orderBy("line_id").collect()
    expected = [
        (name, *record)
        for name in sorted(contents)
        for record in parse_records_sequentially(contents[name])
    ]
    assert [row[1:] for row in actual] == expected and sum(
        "\n" in row.line for row in actual
    ) > 300


def test_quoted_fields_are_preserved_across_file_splits(spark, tmp_path, out):
    embedded_record = f"see\n{csv_line(999, location='')}\nabove"
    texts = [text for text in EDGE_CASE_TEXTS if text] + [
        embedded_record,
        "\n" * 300,
        '\n"\n',
        ",\n,",
        "\r",
    ]
    lines = [
        csv_line(id, description=quote_csv_field(text), location=quote_csv_field(text))
        for id, text in enumerate(texts)
    ]
    rejected = {
        csv_line(100, description='"a\nb"', primary_type=""): "primary_type:missing",
        csv_line(101, description=quote_csv_field("\n" * 301)): "description:too_long",
        csv_line(0, description='"again\n"'): "id:duplicate_id",
        csv_line(102) + ',"\n"': "line:malformed",
    }
    with with_split_size(spark, "333"):
        loaded_df = ingest.load_bulk_file(
            spark, bulk_file(tmp_path, *lines, *rejected), out
        )

    line_counts = [line.count("\n") + 1 for line in lines]
    actual = (
        loaded_df.select("id", "description", "location", "first_line", "line_count")
        .orderBy("id")
        .collect()
    )
    assert actual == [
        (id, text, text, 2 + sum(line_counts[:id]), line_counts[id])
        for id, text in enumerate(texts)
    ]
    assert (
        dict(
            ingest.StagingTables(spark, out)
            .rejected()
            .select("line", "problems")
            .collect()
        )
        == rejected
    )


def test_truncated_line_does_not_affect_other_records(spark, tmp_path, out):
    lines = [
        csv_line(1)[:-3],
        csv_line(2),
        csv_line(3, description='"\nx"'),
        csv_line(4, block='a"b'),
        csv_line(5),
    ]
    loaded_df = ingest.load_bulk_file(spark, bulk_file(tmp_path, *lines), out)
    assert sorted(loaded_df.select("id", "first_line").collect()) == [
        (2, 3),
        (3, 4),
        (5, 7),
    ]


def test_non_utf8_records_are_quarantined_with_raw_bytes(spark, tmp_path, out):
    latin1_lines = [
        csv_line(1, block="CAFÉ ST"),
        csv_line(2, description='"é\né"'),
        csv_line(3, location="café"),
    ]
    utf8_line = csv_line(4, block="CAFÉ \ufffd")
    lines = [
        HEADER.encode(),
        *(line.encode("latin-1") for line in latin1_lines),
        utf8_line.encode(),
    ]
    (tmp_path / "bulk.csv").write_bytes(b"".join(line + b"\r\n" for line in lines))
    loaded_df = ingest.load_bulk_file(spark, f"{tmp_path}/bulk.csv", out)
    assert loaded_df.select("id", "block", "first_line").collect() == [
        (4, "CAFÉ \ufffd", 6)
    ]
    rejected_df = (
        ingest.StagingTables(spark, out)
        .rejected()
        .orderBy("line_no")
        .selectExpr("binary(line)", "problems")
    )
    assert rejected_df.collect() == [(line, "line:malformed") for line in lines[1:4]]


def test_record_exceeding_line_limit_is_quarantined_in_chunks(spark, tmp_path, out):
    description = "\n".join(
        ["", *[csv_line(7, location="")] * (2 * records.MAX_LINES_PER_RECORD - 1), ""]
    )
    oversized_record = csv_line(1, description=quote_csv_field(description))
    loaded_df = ingest.load_bulk_file(
        spark, bulk_file(tmp_path, oversized_record, csv_line(2)), out
    )
    chunks = ingest.StagingTables(spark, out).rejected().orderBy("line_no").collect()
    assert [row.id for row in loaded_df.collect()] == [2]
    assert (
        len(chunks) == 3
        and "\n".join(chunk.line for chunk in chunks) == oversized_record
    )


def test_failed_load_preserves_previous_table(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["load_bulk_file", bulk_file(tmp_path, csv_line(1)), "--output-dir", out])
    with pytest.raises(ValueError, match="Line 3 of bulk.csv is rejected"):
        ingest.load_bulk_file(
            spark, bulk_file(tmp_path, csv_line(2), '"never closed'), out, strict=True
        )
    assert [
        row.id for row in ingest.StagingTables(spark, out).accepted().collect()
    ] == [1]
