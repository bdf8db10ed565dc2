"""Job output folders and materialization of intermediate results.

Everything is stored under the cluster's ``spark.checkpoint.dir``, so results that later steps need
survive the loss of an executor.
"""

import io
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.sources import files

_scoped_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("scoped_folders")
_ship_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="beatbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return the cluster's target parallelism, even if some executors have not started yet."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` as a fully qualified URI, defaulting to a unique path under the shared folder."""
    return files.qualify_path(
        spark,
        output_dir or f"{shared_folder(spark)}/beatbook/{job_name}-{uuid.uuid4().hex}",
    )


def _create_scratch_folder(spark: SparkSession) -> files.TemporaryFolder:
    folder = files.TemporaryFolder(spark, f"{shared_folder(spark)}/beatbook")
    _scoped_folders.get([]).append(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate results, kept until the enclosing scratch scope or the application ends."""
    return _create_scratch_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Use for work that returns no DataFrame."""
    created_folders: list[files.TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _write_scratch(df: DataFrame) -> str:
    path = f"{scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return path


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back using ``spark``, which defaults to the session of ``df``.

    This truncates the lineage and lets Spark plan joins using the table's actual size.
    """
    return (spark or df.sparkSession).read.schema(df.schema).parquet(_write_scratch(df))


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the table's size in bytes."""
    path = _write_scratch(df)
    return df.sparkSession.read.schema(df.schema).parquet(path), files.size_bytes(
        df.sparkSession, path
    )


@dataclass(frozen=True)
class ScratchTable:
    """A materialized DataFrame whose scratch files can be deleted on demand."""

    rows: DataFrame
    aggregates: dict[str, str]
    folder: files.TemporaryFolder

    @cached_property
    def measures(self) -> dict:
        """The aggregate values, computed from the stored columns in a single job on first access.

        An ``Observation`` would avoid that job, but a session that has run one can no longer apply MLlib models
        that keep a training summary.
        """
        return (
            self.rows.agg(
                *(expr(sql).alias(name) for name, sql in self.aggregates.items())
            )
            .first()
            .asDict()
        )

    def free(self) -> None:
        self.folder.remove()


def store(df: DataFrame, **aggregates: str) -> ScratchTable:
    """Like :func:`materialize`, but return a deletable table that exposes ``count`` and the given SQL aggregates."""
    folder = _create_scratch_folder(df.sparkSession)
    df.write.parquet(f"{folder.path}/rows")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{folder.path}/rows"
    )
    return ScratchTable(materialized_df, {"count": "count(*)", **aggregates}, folder)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to Python workers. No-op if it was already distributed or imported from an archive."""
    package_dir = Path(__file__).parent
    zip_name = f"{package_dir.name}.zip"
    with _ship_lock:
        if not package_dir.is_dir() or any(
            path.endswith(f"/{zip_name}") for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = files.TemporaryFolder(spark, f"{shared_folder(spark)}/beatbook")
        files.write_bytes(spark, f"{folder.path}/{zip_name}", buffer.getvalue())
        spark.sparkContext.addPyFile(
            files.qualify_path(spark, f"{folder.path}/{zip_name}")
        )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder, preserving its partitions and their row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a report or a manifest, from local rows without using a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable], max_workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    The first failure is raised, and any actions that have not started by then are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
