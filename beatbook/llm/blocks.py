"""Exact brute-force comparison of query vectors against all candidate vectors, in size-bounded blocks.

Both sides are quantised and partitioned into blocks with about the same number of components. A tile pairs one
query block with one candidate block, and each task processes its tiles sequentially. Components are
arbitrary-precision integers, so no finite vector is dropped because of its magnitude.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from beatbook.llm.batches import prepare_workers
from beatbook.llm.vectors import is_finite, to_matrix
from beatbook.workspace import get_cluster_parallelism, run_concurrently, materialize

BLOCK_VALUES = 2**20
MOST_TASKS = 100_000
INT64_MAX = 2**63 - 1


def filter_valid_vectors(
    df: DataFrame, id: str, vector_col: str, **required: Column
) -> DataFrame:
    """Select ``id``, ``values`` and the ``required`` columns, dropping rows with nulls or non-finite components."""
    selected_df = df.select(
        col(id).cast("long"), col(vector_col), *required.values()
    ).toDF("id", "values", *required)
    return selected_df.dropna(subset=["id", *required]).filter(is_finite(col("values")))


def quantise(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    """Return ``floor(scale * x)`` in the narrowest dtype that fits, or as Python ints if products might overflow."""
    scaled = np.floor(to_matrix(vectors, width) * scale)
    max_abs = int(np.abs(scaled).max())
    if 4 * width * max_abs**2 > INT64_MAX:
        return np.frompyfunc(int, 1, 1)(scaled)
    return scaled.astype(np.min_scalar_type(-max_abs - 1))


def upcast(values: np.ndarray) -> np.ndarray:
    """Upcast quantised values to int64 for arithmetic, leaving object arrays unchanged."""
    return values if values.dtype == object else values.astype(np.int64)


def clip_to_int64(scores: np.ndarray) -> np.ndarray:
    """Clip scores to the int64 range. Out-of-range scores saturate at the limits and can still be ranked."""
    return np.clip(scores, -INT64_MAX, INT64_MAX).astype(np.int64)


def exact(score: str) -> Column:
    """Return the score column for output, failing the query if :func:`clip_to_int64` saturated a value."""
    overflow_error = raise_error(
        "An inner product does not fit in 64 bits; use a smaller scale"
    )
    return (
        when(F.abs(score) < INT64_MAX, col(score))
        .otherwise(overflow_error)
        .alias(score)
    )


@dataclass(frozen=True)
class Tiling:
    """The maximum vector dimension (``width``) and the number of query and candidate blocks."""

    width: int
    query_blocks: int
    candidate_blocks: int

    @classmethod
    def plan(
        cls, queries: DataFrame, candidates: DataFrame, block_values: int
    ) -> "Tiling":
        """Limit blocks to about ``block_values`` components, using smaller query blocks if cores would be idle."""
        spark = queries.sparkSession
        prepare_workers(spark)
        actions = [
            df.selectExpr("count(*)", "greatest(max(size(values)), 1)").first
            for df in (queries, candidates)
        ]
        (num_queries, query_width), (num_candidates, candidate_width) = (
            run_concurrently(spark, actions)
        )
        width = max(query_width, candidate_width)
        candidate_blocks = max(math.ceil(num_candidates * width / block_values), 1)
        min_query_blocks = min(
            math.ceil(get_cluster_parallelism(spark) / candidate_blocks), num_queries
        )
        return cls(
            width,
            max(math.ceil(num_queries * width / block_values), min_query_blocks, 1),
            candidate_blocks,
        )

    def compare(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        kernel: Callable[..., Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to every pair of query and candidate blocks from :func:`build_blocks`.

        The kernel receives both blocks, plus the query block's ``number`` and any extra columns as keyword arguments.
        """
        num_tasks = min(self.query_blocks * self.candidate_blocks, MOST_TASKS)
        num_salts = math.ceil(num_tasks / self.query_blocks)
        # Salt the join key: replicate each query block across several keys and spread the candidate blocks over them.
        query_keys = (
            f"sequence(number * {num_salts}, number * {num_salts} + {num_salts - 1})"
        )
        candidate_keys = f"sequence(number % {num_salts}, {self.query_blocks * num_salts - 1}L, {num_salts}L)"
        salted_dfs = (
            candidates.selectExpr(
                "block AS candidates", f"explode({candidate_keys}) AS lane"
            ),
            queries.selectExpr("*", f"explode({query_keys}) AS lane"),
        )
        task_id = (col("lane") % num_tasks).cast("int")
        candidate_df, query_df = (
            df.withColumn("task", task_id).repartitionById(num_tasks, "task")
            for df in salted_dfs
        )
        extra_cols = [name for name in queries.columns if name != "block"]

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(batch.num_rows):
                    blocks = (
                        pickle.loads(batch[name][row_idx].as_buffer())
                        for name in ("block", "candidates")
                    )
                    yield from kernel(
                        *blocks, **{name: batch[name][row_idx] for name in extra_cols}
                    )

        return candidate_df.join(query_df.hint("merge"), ["task", "lane"]).mapInArrow(
            process_tiles, schema
        )


def build_blocks(
    rows: DataFrame, blocks: int, build_block: Callable[[pa.RecordBatch], object]
) -> DataFrame:
    """Repartition ``rows`` evenly into ``blocks`` and materialise each one's ``number`` and ``build_block`` result."""

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(build_block(pa.concat_batches(non_empty_batches)))
                    ]
                }
            )

    blocks_df = rows.repartition(blocks).mapInArrow(serialise_partition, "block BINARY")
    return materialize(
        blocks_df.withColumn("number", spark_partition_id().cast("long"))
    )
