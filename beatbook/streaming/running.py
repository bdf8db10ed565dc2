"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from beatbook.sources import files
from beatbook.workspace import get_cluster_parallelism, scratch_scope

STATE_STORE_SETTINGS = {
    # State grows with the feed, so keep it on disk in RocksDB and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects some chained stateful operators because a watermark could drop rows between them.
    # These jobs do not use watermarks, so the check can be disabled.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming job.

    ``every`` is a processing-time interval, such as '1 minute', that keeps the job running. Without it, the job
    processes all available data and stops.
    """

    every: str | None = None
    files_per_batch: int = 1000


@dataclass(frozen=True)
class StreamSpec:
    """A streaming DataFrame with its sink and output ``mode``.

    ``store`` is either a ``foreachBatch`` function, which must be idempotent, or a folder for Spark's Parquet sink.
    """

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, int], object] | str
    mode: str = "append"


def read_upstream_output(
    spark: SparkSession, folder: str, schema: StructType, pace: Pace
) -> DataFrame:
    """Stream the rows that an upstream query appends to ``folder``."""
    files.make_folder(spark, folder)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", pace.files_per_batch * get_cluster_parallelism(spark)
    )
    return reader.parquet(folder)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _in_own_scratch(
    store: Callable[[DataFrame, int], object],
) -> Callable[[DataFrame, int], None]:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            store(batch_df, batch_id)

    return write_batch


def _start(flow: StreamSpec, root: str, pace: Pace) -> StreamingQuery:
    writer = flow.rows.writeStream.outputMode(flow.mode).option(
        "checkpointLocation", f"{root}/checkpoints/{flow.name}"
    )
    writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    with _apply_default_settings(flow.rows.sparkSession, STATE_STORE_SETTINGS):
        if isinstance(flow.store, str):
            return writer.start(flow.store, "parquet")
        return writer.foreachBatch(_in_own_scratch(flow.store)).start()


def run_flows(root: str, specs: Iterable[StreamSpec], pace: Pace) -> None:
    """Run streaming queries from their checkpoints under ``root``. If one fails, stop them all.

    With a processing-time trigger, the queries run concurrently. Otherwise they run to completion in order, so each
    sees the full output of its upstream queries.
    """
    queries = []
    try:
        for spec in specs:
            queries.append(_start(spec, root, pace))
            if not pace.every:
                queries[-1].awaitTermination()
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
