"""Tests for landing zone audits, using synthetic files, some deliberately corrupted."""

import bz2
import gzip
import hashlib
import io
import random
import tracemalloc

import pyarrow as pa
import pytest

from beatbook.plans import landing
from beatbook.sources import landed

PAGE = "".join(f"{number},é\n" for number in range(300_000)).encode()
RANDOM_BYTES = random.Random(0).randbytes(3 * landed.CHUNK_BYTES + 5)


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def size_and_md5(content):
    return len(content), hashlib.md5(content).hexdigest()


@pytest.mark.parametrize("streamed", [True, False])
def test_file_stats_cover_stored_and_decompressed_bytes(
    spark, tmp_path, monkeypatch, streamed
):
    stored_and_content = {
        "page.csv": (PAGE, PAGE),
        "empty.csv": (b"", b""),
        "noise 100%+é#?.bin": (RANDOM_BYTES, RANDOM_BYTES),
        "marked.csv": (b"\xef\xbb\xbfa\r\n\x00\xff",) * 2,
        "only looks compressed.csv": (gzip.compress(b"x", mtime=0),) * 2,
        "deep/er/page.csv.gz": (gzip.compress(PAGE), PAGE),
        "two members.gz": (
            gzip.compress(RANDOM_BYTES) + gzip.compress(b"\n"),
            RANDOM_BYTES + b"\n",
        ),
        "page.csv.bz2": (bz2.compress(PAGE), PAGE),
        "page.csv.zst": (pa.compress(PAGE, "zstd", asbytes=True), PAGE),
    }
    contents = {name: stored for name, (stored, _) in stored_and_content.items()}
    folder = write_files(
        tmp_path / "a landing", contents | {"_SUCCESS": b"", ".partial/page.csv": b"x"}
    )
    if not streamed:
        monkeypatch.setattr(landed, "_can_stream", lambda uri: False)
    stats_df = landed.compute_file_stats(spark, folder)
    assert (
        "FileScan" not in stats_df._jdf.queryExecution().executedPlan().toString()
    ) == streamed
    assert sorted(stats_df.collect()) == [
        (
            name,
            *size_and_md5(stored),
            *size_and_md5(content),
            content.count(b"\n"),
            True,
        )
        for name, (stored, content) in sorted(stored_and_content.items())
    ]


def test_large_file_stats_use_bounded_memory():
    compressed = gzip.compress(b"\n" * 2**24) * 8
    tracemalloc.start()
    [row] = landed._compute_stream_stats("large.gz", io.BytesIO(compressed)).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert row["line_count"] == 2**27 and peak_bytes < 2**25


def test_io_error_propagates_instead_of_being_reported_as_corruption():
    class FailingStream:
        def read(self, size):
            raise OSError("disk lost")

    with pytest.raises(OSError, match="disk lost"):
        landed._compute_stream_stats("page.csv.gz", FailingStream())


def test_audit_validates_copies_against_download_without_modifying_files(
    spark, tmp_path, out
):
    compressed = gzip.compress(PAGE)
    contents = {
        "first/a.csv": PAGE,
        "archive/a.csv.gz": compressed,
        "cut/a.csv.gz": compressed[:-1],
        "flipped/a.csv.gz": compressed[:-8]
        + bytes([compressed[-8] ^ 1])
        + compressed[-7:],
        "edited/a.csv": PAGE.replace(b"7", b"8", 1),
        "edited/b.csv": PAGE,
    }
    folder = write_files(tmp_path / "landing", contents)
    rows = landing.audit_landing(spark, folder, out, download="first").collect()
    audit = {(row.copy_kind, row.file_name): row for row in rows}
    assert {key: (row.status, row.intact) for key, row in audit.items()} == {
        **dict.fromkeys([("first", "a.csv"), ("archive", "a.csv")], ("intact", True)),
        **dict.fromkeys(
            [("cut", "a.csv"), ("flipped", "a.csv")], ("unreadable", False)
        ),
        **{
            ("edited", "a.csv"): ("changed", False),
            ("edited", "b.csv"): ("unrecorded", False),
        },
    }
    assert audit["cut", "a.csv"][2:4] == size_and_md5(compressed[:-1])
    manifest = {
        row.name: (row.stored_bytes, row.stored_md5)
        for row in landing.read_manifest(spark, out).collect()
    }
    assert manifest == {
        name: size_and_md5(content) for name, content in contents.items()
    }
    paths = {
        str(path.relative_to(folder)): path
        for path in (tmp_path / "landing").rglob("*")
        if path.is_file()
    }
    assert {name: path.read_bytes() for name, path in paths.items()} == contents


def test_audit_detects_changes_since_manifest_was_recorded(spark, tmp_path, out):
    def get_statuses(folder):
        return dict(
            landing.audit_landing(spark, folder, out)
            .select("file_name", "status")
            .collect()
        )

    first_dir = write_files(
        tmp_path / "first", {"a.csv": b"1\n", "2020/b.csv": b"2\n", "c.csv": b"3\n"}
    )
    assert set(get_statuses(first_dir).values()) == {"intact"}
    later_dir = write_files(
        tmp_path / "later", {"a.csv": b"1\n", "2020/b.csv": b"", "d.csv": b"4\n"}
    )
    assert get_statuses(later_dir) == {
        "a.csv": "intact",
        "2020/b.csv": "changed",
        "c.csv": "missing",
        "d.csv": "unrecorded",
    }
    assert landing.record_manifest(spark, later_dir, out).count() == 3 and set(
        get_statuses(later_dir).values()
    ) == {"intact"}


@pytest.mark.parametrize("streamed", [True, False])
def test_incremental_manifest_update_does_not_mask_corrupted_files(
    spark, tmp_path, out, monkeypatch, streamed
):
    monkeypatch.setattr(landed, "_can_stream", lambda uri: streamed)
    valid_gzip = gzip.compress(b"2\n")
    folder = write_files(
        tmp_path / "landing", {"a.csv": b"1\n", "b.csv.gz": valid_gzip[:-3]}
    )
    landing.record_manifest(spark, folder, out, only_new=True)
    write_files(
        tmp_path / "landing", {"a.csv": b"?\n", "b.csv.gz": valid_gzip, "c.csv": b"3\n"}
    )
    manifest = landing.record_manifest(spark, folder, out, only_new=True).select(
        "name", "stored_bytes", "stored_md5"
    )
    expected = {"a.csv": b"1\n", "b.csv.gz": valid_gzip, "c.csv": b"3\n"}
    assert sorted(manifest.collect()) == [
        (name, *size_and_md5(content)) for name, content in expected.items()
    ]
    audit = landing.audit_landing(spark, folder, out).select("file_name", "status")
    assert dict(audit.collect()) == {
        "a.csv": "changed",
        "b.csv": "intact",
        "c.csv": "intact",
    }


def test_audit_returns_no_rows_for_empty_directory_and_raises_if_missing(
    spark, tmp_path
):
    assert landing.audit_landing(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileNotFoundError):
        landing.audit_landing(spark, str(tmp_path / "absent"))
