"""Shuffle a corpus into training shards with a two-pass external shuffle.

The first pass partitions the records by seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation of the corpus, which is
split into shards whose row counts differ by at most one. The same rows and seed produce the same shards on any
cluster, so failed tasks can be retried safely.

Edge cases: every row is preserved unchanged, including nulls. Duplicate rows are assigned to buckets independently.
Null text is treated as empty. A very long text is never split, so it increases the size of its bucket. Existing
``shard`` and ``slot`` columns are overwritten. Empty input produces no shards.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import IntegerType, LongType, StructType

from beatbook.llm import rows
from beatbook.llm.batches import slices, to_utf8_bytes
from beatbook.workspace import ship_library, store

ID_BYTES = 8
# Per-record memory overhead excluding the text, so that buckets of tiny records stay bounded too.
OVERHEAD_BYTES = 100
BUCKET_BYTES = 32 * 2**20


def record_size(text: str = "text") -> Column:
    """Return the record size in bytes: the UTF-8 length of the text plus eight for the id."""
    return octet_length(to_utf8_bytes(text)).cast("long") + ID_BYTES


def fisher_yates(count: int, seed: int, bucket: int) -> list[int]:
    """Return a uniform random permutation of ``range(count)``."""
    order = list(range(count))
    random_values = np.random.PCG64([seed % 2**64, bucket]).random_raw(count).tolist()
    for i in range(count - 1, 0, -1):
        j = random_values[i] % (i + 1)
        order[i], order[j] = order[j], order[i]
    return order


def _shuffle_bucket(
    seed: int, shards: int, bucket_bounds: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_batches = [batch for batch in batches if batch.num_rows]
    if not buffered_batches:
        return
    records = pa.concat_batches(buffered_batches)
    buffered_batches.clear()
    bucket = records["bucket"][0].as_py()
    # Input order is nondeterministic, so sort by content first to make the shuffle reproducible.
    sorted_indices = np.lexsort(
        [records["copy"], records["key"].field("low"), records["key"].field("high")]
    )
    order = sorted_indices[fisher_yates(len(sorted_indices), seed, bucket)]

    shard_starts = np.arange(shards) * bucket_bounds.value[-1] // shards
    positions = bucket_bounds.value[bucket] + np.arange(len(order))
    shard = np.searchsorted(shard_starts, positions, side="right") - 1
    assignments = pa.record_batch(
        {
            "row": order,
            "shard": shard.astype(np.int32),
            "slot": positions - shard_starts[shard],
        }
    )
    for chunk in slices(assignments, records["size"].take(order)):
        yield chunk.set_column(0, "row", records["row"].take(chunk["row"]))


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 42,
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add a zero-based ``shard`` number and ``slot``, the row's consecutive index within that shard.

    The texts are shuffled once. Each task holds one bucket of about ``bucket_bytes`` in memory, and one offset per
    bucket is broadcast. Changing ``bucket_bytes`` changes the permutation.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    spark = docs.sparkSession
    ship_library(spark)
    records = rows.wrap_row(docs, key=rows.row_digest(docs), size=record_size(text))
    key_stats = store(
        records.groupBy("key").agg(
            expr("count(*) AS copies"), expr("sum(size) AS size")
        ),
        memory=f"coalesce(sum(size + copies * {OVERHEAD_BYTES}), 0)",
    )
    num_buckets = max(math.ceil(key_stats.measures["memory"] / bucket_bytes), shards)
    bucket = pmod(xxhash64(lit(seed), "key", "copy"), lit(num_buckets)).cast("int")

    duplicate_keys = key_stats.rows.filter("copies > 1")
    unique_keys = key_stats.rows.filter("copies = 1").selectExpr("key", "0L AS copy")
    row_keys = unique_keys.union(rows.explode_copies(duplicate_keys.drop("size")))
    counts = np.zeros(num_buckets + 1, np.int64)
    for bucket_id, count in row_keys.groupBy(bucket).count().collect():
        counts[bucket_id + 1] = count
    bucket_bounds = spark.sparkContext.broadcast(np.cumsum(counts))

    partitioned = (
        rows.with_copy_index(records, duplicate_keys)
        .withColumn("bucket", bucket)
        .repartitionById(num_buckets, "bucket")
    )
    schema = (
        StructType([records.schema["row"]])
        .add("shard", IntegerType())
        .add("slot", LongType())
    )
    shuffled = partitioned.mapInArrow(
        partial(_shuffle_bucket, seed, shards, bucket_bounds), schema
    )
    return rows.unwrap_row(shuffled, ["shard", "slot"])


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 42, text: str = "text"
) -> DataFrame:
    """Write the shards as ``shard=N`` Parquet partitions under the new directory ``path``, and read them back.

    Reading a shard's files in filename order yields its rows in ``slot`` order.
    """
    sharded = shuffle_into_shards(docs, shards, seed, text)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
