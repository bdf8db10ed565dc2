"""Compute the size and MD5 checksum of landed files, both as stored and after decompression.

MD5 is sequential, so the unit of work is a file. Only file names are distributed to tasks, balanced by file size.
Each task computes both digests in a single streaming pass, holding one chunk in memory at a time.
"""

import hashlib
import io
from collections.abc import Iterator, Set
from functools import partial
from itertools import accumulate
from pathlib import PurePosixPath
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from beatbook.sources import files
from beatbook.workspace import get_cluster_parallelism, create_local_df, ship_library

CHUNK_BYTES = 2**20
TASK_BYTES = 128 * 2**20
# Opening a file costs about as much as reading this many bytes.
OPEN_COST_BYTES = 2**20
# As in Spark's readers, the compression codec is inferred from the file extension.
CODECS = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".deflate": "gzip",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
}

_FILE_STATS_ARROW_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "stored_bytes": pa.int64(),
        "stored_md5": pa.string(),
        "content_bytes": pa.int64(),
        "content_md5": pa.string(),
        "line_count": pa.int64(),
        "readable": pa.bool_(),
    }
)
FILE_STATS_SCHEMA = from_arrow_schema(_FILE_STATS_ARROW_SCHEMA)


class _Meter(io.RawIOBase):
    """A stream wrapper that tracks the MD5, byte count and line feed count of the data read."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self.md5 = hashlib.md5(usedforsecurity=False)
        self.size = self.line_feeds = 0
        self.failure: Exception | None = None

    def readable(self) -> bool:
        return True

    def read(self, size: int = CHUNK_BYTES) -> bytes:
        """Read up to ``size`` bytes. A read error is treated as EOF and saved in ``failure`` for the caller."""
        try:
            chunk = b"" if self.failure else self._source.read(size)
        except (OSError, pa.ArrowInvalid) as exc:
            chunk, self.failure = b"", exc
        self.md5.update(chunk)
        self.size += len(chunk)
        self.line_feeds += chunk.count(b"\n")
        return chunk

    def drain(self) -> "_Meter":
        while self.read():
            continue
        return self


def _compute_stream_stats(name: str, stream: BinaryIO) -> pa.RecordBatch:
    """Compute one file's stats. Decompression errors mark it unreadable; I/O errors raise so the task is retried."""
    stored = content = _Meter(stream)
    if codec := CODECS.get(PurePosixPath(name).suffix):
        content = _Meter(
            pa.CompressedInputStream(pa.PythonFile(stored, "r"), codec)
        ).drain()
    if stored.drain().failure:
        raise stored.failure
    stats = (stored.size, stored.md5.hexdigest(), content.size, content.md5.hexdigest())
    row = (name, *stats, content.line_feeds, content.failure is None)
    return pa.record_batch([[value] for value in row], _FILE_STATS_ARROW_SCHEMA)


def _compute_stats_from_paths(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for name in batch["name"].to_pylist():
            with fs.open_input_stream(f"{folder}/{name}", compression=None) as stream:
                yield _compute_stream_stats(name, stream)


def _compute_stats_from_contents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            yield _compute_stream_stats(name, pa.BufferReader(content.as_buffer()))


def _can_stream(uri: str) -> bool:
    try:
        fs, folder = FileSystem.from_uri(uri)
        return fs.get_file_info(folder).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def compute_file_stats(
    spark: SparkSession, folder: str, skipped: Set[str] = frozenset()
) -> DataFrame:
    """Return one row per data file under ``folder``, regardless of size or content. ``name`` is its relative path.

    ``stored_bytes`` and ``stored_md5`` describe the raw file. ``content_bytes``, ``content_md5`` and ``line_count``
    (the number of line feeds) describe the decompressed content. If decompression fails, ``readable`` is false and
    those three cover only the content read before the failure. Files named in ``skipped`` are excluded.

    Files on local disk, HDFS and common object stores are streamed. File systems that only Spark can access fall back
    to the ``binaryFile`` reader, which requires each file to fit in task memory and rejects files over 2 GB.
    """
    ship_library(spark)
    sizes = {
        name: size
        for name, size in files.get_data_file_sizes(spark, folder).items()
        if name not in skipped
    }
    uri = files.to_uri(spark, folder)
    if not _can_stream(uri):
        root = files.qualify_path(spark, folder)
        non_empty_files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .where("length > 0")
        )
        empty_files_df = create_local_df(
            spark,
            [(name, b"") for name in sizes if not sizes[name]],
            "name STRING, content BINARY",
        )
        contents_df = non_empty_files_df.selectExpr(
            f"substr(path, {len(root) + 2}) AS name", "content"
        ).union(empty_files_df)
        included_names_df = create_local_df(spark, zip(sizes), "name STRING")
        return contents_df.mapInArrow(
            _compute_stats_from_contents, FILE_STATS_SCHEMA
        ).join(included_names_df, "name", "semi")

    *offsets, total_bytes = accumulate(
        (size + OPEN_COST_BYTES for size in sizes.values()), initial=0
    )
    bytes_per_task = min(TASK_BYTES, total_bytes // get_cluster_parallelism(spark) + 1)
    task_ids = {
        bin_id: task_id
        for task_id, bin_id in enumerate(
            dict.fromkeys(offset // bytes_per_task for offset in offsets)
        )
    }
    assignments_df = create_local_df(
        spark,
        zip(sizes, (task_ids[offset // bytes_per_task] for offset in offsets)),
        "name STRING, task INT",
    )
    return assignments_df.repartitionById(max(len(task_ids), 1), "task").mapInArrow(
        partial(_compute_stats_from_paths, uri), FILE_STATS_SCHEMA
    )
