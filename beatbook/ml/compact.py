"""Compact training blocks that store one value per feature, for datasets too large to store one per vector slot.

MLlib's trees and networks cache every slot of every row, though a one-hot feature sets only one of its hundreds.
The learners that use these blocks take the same params and return standard MLlib models. Each training step is one
Spark job that sums small arrays over the cached blocks.

Blocks are built from a ``features`` column or, more cheaply, from index-encoded rows that skip vector assembly. Those
have a ``place_<input>`` column per categorical feature and a ``number_<input>`` column per numeric one, in slot order.
"""

import gc
import json
import math
import pickle
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from beatbook.ml.encoding import NUMBER, PLACE, unpack_sparse_vector
from beatbook.sources import files
from beatbook.workspace import scratch_folder, scratch_scope, ship_library

# Up to this many values (rows * slots), MLlib's dense copy is small and its tasks start faster than Python tasks.
MAX_DENSE_VALUES = 100_000_000
BATCHES_PER_BLOCK = 12
MIN_ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 1_000_000
SMALL_DATA_TASKS = 12
# Above this many partitions, use treeReduce to merge partial sums on the executors first.
MAX_DIRECT_SUMS = 64


@dataclass(frozen=True)
class Shape:
    """The approximate row count, the size of each one-hot group, and the number of numeric features after them."""

    rows: int
    groups: tuple[int, ...]
    numerics: int

    @property
    def flags(self) -> int:
        return sum(self.groups)

    @property
    def slots(self) -> int:
        return self.flags + self.numerics


class Rows(NamedTuple):
    """A columnar block of training rows. ``places`` and ``numbers`` have shape (features, rows).

    ``places`` holds the index of the active slot in each one-hot group, or the group's size if none is active.
    """

    keys: np.ndarray
    places: np.ndarray
    numbers: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def is_large(rows: int, slots: int) -> bool:
    return rows * slots > MAX_DENSE_VALUES


def get_explicit_params(estimator: Estimator) -> dict:
    return {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isSet(param)
    }


def _columns_with_prefix(prefix: str, columns: list[str]) -> list[str]:
    return [column for column in columns if column.startswith(prefix)]


def extract_numeric_features(df: DataFrame, shape: Shape) -> Column:
    """Return the numeric features as an array column."""
    if "features" in df.columns:
        return F.slice(vector_to_array("features"), shape.flags + 1, shape.numerics)
    return array(*_columns_with_prefix(NUMBER, df.columns)).cast("array<double>")


def _features_from_slots(
    batch: pa.RecordBatch, shape: Shape
) -> tuple[np.ndarray, np.ndarray]:
    slots, values = (
        batch[name].flatten().to_numpy() for name in ("slots", "slot_values")
    )
    _require_finite(values)
    row_indices = np.repeat(np.arange(batch.num_rows), batch["slots"].value_lengths())
    group_sizes = np.array(shape.groups, np.int32)
    group_offsets = group_sizes.cumsum() - group_sizes
    is_numeric = slots >= shape.flags

    numeric_values = np.zeros((shape.numerics, batch.num_rows))
    numeric_values[slots[is_numeric] - shape.flags, row_indices[is_numeric]] = values[
        is_numeric
    ]
    category_indices = np.repeat(group_sizes[:, None], batch.num_rows, axis=1)
    is_active = ~is_numeric & (values != 0)
    group_indices = np.searchsorted(group_offsets, slots[is_active], side="right") - 1
    category_indices[group_indices, row_indices[is_active]] = (
        slots[is_active] - group_offsets[group_indices]
    )
    return category_indices, numeric_values


def _features_from_columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    def stack_columns(prefix: str, kind: type) -> np.ndarray:
        columns = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in _columns_with_prefix(prefix, batch.schema.names)
        ]
        return np.array(columns, kind).reshape(len(columns), batch.num_rows)

    numeric_values = stack_columns(NUMBER, float)
    _require_finite(numeric_values)
    return stack_columns(PLACE, np.int32), numeric_values


def _require_finite(values: np.ndarray) -> None:
    if not np.isfinite(values).all():
        raise ValueError("Training vectors must not hold NaN or infinity")


def _to_compact_rows(batch: pa.RecordBatch, shape: Shape) -> Rows:
    category_indices, numeric_values = (
        _features_from_slots(batch, shape)
        if "slots" in batch.schema.names
        else _features_from_columns(batch)
    )
    keys, labels, weights = (
        batch[name].to_numpy() for name in ("key", "label", "weight")
    )
    return Rows(
        keys.view(np.uint64), category_indices, numeric_values, labels == 1, weights
    )


def blocks(
    df: DataFrame,
    shape: Shape,
    transform: Callable[[Rows], object],
    weight_expr: str = "1D",
) -> RDD:
    """Pack ``df`` into an RDD of blocks, applying ``transform`` to each.

    ``df`` must have ``id``, ``label``, and either ``features`` or index-encoded columns.
    """
    ship_library(df.sparkSession)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_groups = batched(
            (_to_compact_rows(batch, shape) for batch in batches), BATCHES_PER_BLOCK
        )
        for block_no, batch_group in enumerate(
            batch_groups, TaskContext.get().partitionId()
        ):
            block = pickle.dumps(
                transform(
                    Rows(
                        *(
                            np.concatenate(arrays, axis=-1)
                            for arrays in zip(*batch_group)
                        )
                    )
                )
            )
            yield pa.record_batch(
                {
                    "task": pa.array([block_no % num_partitions], pa.int32()),
                    "block": pa.array([block]),
                }
            )

    min_partitions = min(math.ceil(shape.rows / MIN_ROWS_PER_TASK), SMALL_DATA_TASKS)
    num_partitions = max(min_partitions, math.ceil(shape.rows / MAX_ROWS_PER_TASK), 1)
    common_exprs = ["xxhash64(id) AS key", "label", f"double({weight_expr}) AS weight"]
    schema = "task INT, block BINARY"
    if "features" in df.columns:
        packed_df = (
            unpack_sparse_vector(df.selectExpr(*common_exprs, "features"))
            .coalesce(num_partitions)
            .mapInArrow(pack_blocks, schema)
        )
    else:
        # Index-encoded rows inherit the skew of their source files. Repartition after packing to minimise the shuffle.
        encoded_df = df.selectExpr(
            *common_exprs,
            *_columns_with_prefix(PLACE, df.columns),
            *_columns_with_prefix(NUMBER, df.columns),
        )
        packed_df = encoded_df.mapInArrow(pack_blocks, schema).repartitionById(
            num_partitions, col("task")
        )
    return packed_df.rdd.map(lambda row: pickle.loads(row.block))


def cache_rdd(data: RDD) -> RDD:
    """Persist the RDD deserialised. Python rows are already bytes, so serialising them would only add a copy per pass."""
    return data.persist(StorageLevel.MEMORY_AND_DISK_DESER)


@cache
def _freeze_imports() -> None:
    """Exclude existing objects from garbage collection.

    Workers run the collector after every task, and scanning all imported modules takes longer than a short task.
    """
    gc.collect()
    gc.freeze()


def summed(data: RDD, measure: Callable[[object], np.ndarray]) -> np.ndarray:
    """Apply ``measure`` to each block and return the element-wise sum of the results."""

    def measure_partition(partition: Iterator) -> Iterator[np.ndarray]:
        _freeze_imports()
        return map(measure, partition)

    partial_sums = data.mapPartitions(measure_partition)
    return (
        partial_sums.reduce(np.add)
        if data.getNumPartitions() <= MAX_DIRECT_SUMS
        else partial_sums.treeReduce(np.add)
    )


def build_model_metadata(
    spark: SparkSession, name: str, uid: str, settings: dict, **facts: int
) -> str:
    """Build the metadata JSON that MLlib saves with a model of class ``name``."""
    base_metadata = {
        "class": f"org.apache.spark.ml.{name}",
        "timestamp": int(time.time() * 1000),
        "uid": uid,
    }
    return json.dumps(
        {
            **base_metadata,
            "sparkVersion": spark.version,
            "paramMap": settings,
            "defaultParamMap": {},
            **facts,
        }
    )


def load_model_from_tables(
    kind: type[Model], estimator: Estimator, tables: dict[str, DataFrame], **facts: int
) -> Model:
    """Write ``tables`` in MLlib's persistence format and load them as a model.

    Loading is the only public API for constructing a model from its components.
    """
    spark = tables["data"].sparkSession
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = build_model_metadata(
        spark, f"classification.{kind.__name__}", estimator.uid, params, **facts
    )
    with scratch_scope():
        model_dir = scratch_folder(spark)
        files.write_text(spark, f"{model_dir}/metadata/part-00000", metadata)
        for table_name, df in tables.items():
            df.coalesce(1).write.parquet(f"{model_dir}/{table_name}")
        return kind.load(model_dir)
