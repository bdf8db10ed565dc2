"""Utilities for any file system that Spark can access, such as HDFS or an object store."""

import json
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so that readers and the catalog resolve it identically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but percent-encoded as non-Hadoop libraries expect."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def get_data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size of each file under ``folder``, including empty files, keyed and sorted by relative path.

    As in Spark's readers, names starting with a dot or an underscore are treated as hidden.
    """
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no folder {folder}")
    prefix = f"{qualify_path(spark, folder)}/"
    statuses = fs.listFiles(hadoop_path, True)
    sizes = {}
    while statuses.hasNext():
        status = statuses.next()
        relative_path = status.getPath().toString().removeprefix(prefix)
        if not any(part.startswith((".", "_")) for part in relative_path.split("/")):
            sizes[relative_path] = status.getLen()
    return dict(sorted(sizes.items()))


def count_data_files(spark: SparkSession, path: str) -> int:
    """Count the files visible to a Spark reader under ``path``, or return 0 if it does not exist."""
    if not exists(spark, path):
        return 0
    return len(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .inputFiles()
    )


class TemporaryFolder:
    """A uniquely named directory under ``parent``, deleted by :meth:`remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    """Parse a small JSON file, or return None if it is missing or malformed, e.g. after a partial write."""
    try:
        return json.loads(read_text(spark, path) or "null")
    except ValueError:
        return None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


@dataclass(frozen=True)
class FileListing:
    """Summary of the data files under a path. ``fingerprint`` changes when a file is added, removed or rewritten."""

    file_count: int
    size_bytes: int
    fingerprint: str


def read_file_metadata(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of the files at ``uris`` without opening them."""
    return (
        spark.read.format("binaryFile")
        .load([unquote(uri) for uri in uris])
        .drop("content")
    )


def get_file_listing(spark: SparkSession, path: str) -> FileListing:
    """Summarize the data files under ``path`` without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    file_count, total_bytes, digest = files_df.selectExpr(
        "count(*)",
        "coalesce(sum(length), 0)",
        "bit_xor(xxhash64(path, length, modificationTime))",
    ).first()
    return FileListing(file_count, total_bytes, f"{file_count}:{total_bytes}:{digest}")
