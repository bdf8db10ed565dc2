"""Compute the size and MD5 checksum of files stored only as a table of lines.

MD5 is sequential, so each file is hashed in line order by a single task, which holds one batch in memory at a time.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from beatbook.workspace import ship_library


def _iter_file_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        ends = runs.run_ends.to_pylist()
        for file_name, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield file_name, batch.slice(start, end - start)


def _digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_name, runs in groupby(_iter_file_runs(batches), key=itemgetter(0)):
        digest = hashlib.md5(usedforsecurity=False)
        line_count = 0
        size = 0
        for _, run in runs:
            chunk = b"\n".join(run["line"].to_numpy(zero_copy_only=False)) + b"\n"
            digest.update(chunk)
            line_count = line_count + run.num_rows
            size = size + len(chunk)
        yield pa.record_batch(
            {
                "file_name": [file_name],
                "line_count": [line_count],
                "size_bytes": [size],
                "md5": [digest.hexdigest()],
            }
        )


def compute_file_checksums(lines: DataFrame) -> DataFrame:
    """Return ``line_count``, ``size_bytes`` and ``md5`` per ``file_name``, treating every line as LF-terminated."""
    ship_library(lines.sparkSession)
    return (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .selectExpr("file_name", "CAST(line AS BINARY) AS line")
        .mapInArrow(
            _digest_files,
            "file_name STRING, line_count BIGINT, size_bytes BIGINT, md5 STRING",
        )
    )
