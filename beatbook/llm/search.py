"""Exact top-k search by integer inner product, using a bit-sliced index.

Vectors are indexed in blocks of bounded size, and queries are packed into blocks of the same size. Each task searches
one index block for one query block and emits k rows per query. These partial results are merged into the global top k.

Edge cases: a row is skipped if its id or vector is null, or if any component is null or non-finite. Vectors of any
magnitude are supported because bit slices are added as needed, but a returned score that overflows 64 bits raises an
error. Vectors with fewer components are zero-padded. Ties are broken by the smaller id. Duplicate rows are treated as
separate candidates and as separate queries, each with its own results. A query never matches a row with its own id.
Other columns are ignored regardless of their names. The result is empty if there are no queries or no candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beatbook.llm import blocks
from beatbook.llm.bit_slices import BitSlicedIndex, to_bitmaps

_HIT_SCHEMA = "number BIGINT, place BIGINT, query_id BIGINT, id BIGINT, score BIGINT"


def _build_query_block(
    scale: int, width: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), blocks.quantise(rows["values"], scale, width)


def _build_index_block(
    scale: int, width: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, BitSlicedIndex]:
    ids, values = _build_query_block(scale, width, rows.sort_by("id"))
    return ids, BitSlicedIndex.build(blocks.upcast(values))


def _search(
    k: int, queries: tuple, candidates: tuple, number: pa.Scalar
) -> Iterator[pa.RecordBatch]:
    (query_ids, weights), (ids, index) = queries, candidates
    results = (
        index.best(row, to_bitmaps(ids != query_id), k)
        for query_id, row in zip(query_ids, blocks.upcast(weights))
    )
    hit_indices, scores = zip(*results)
    query_indices = np.repeat(
        np.arange(len(hit_indices)), [len(indices) for indices in hit_indices]
    )
    query_cols = {
        "number": pa.repeat(number, len(query_indices)),
        "place": query_indices,
        "query_id": query_ids[query_indices],
    }
    hit_cols = {
        "id": ids[np.concatenate(hit_indices)],
        "score": blocks.clip_to_int64(np.concatenate(scores)),
    }
    yield pa.record_batch(query_cols | hit_cols)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    id: str = "vec_id",
    vector: str = "embedding",
    block_values: int = blocks.BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, one-based ``rank``, the vector's id and ``score``.

    Each component x is quantised to ``floor(scale * x)``. Both inputs must have the integer column ``id`` and the
    column ``vector``. ``block_values`` limits the number of components per block and does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries, candidates = (
        blocks.filter_valid_vectors(df, id, vector) for df in (queries, vectors)
    )
    tiling = blocks.Tiling.plan(valid_queries, candidates, block_values)
    query_blocks = blocks.build_blocks(
        valid_queries,
        tiling.query_blocks,
        partial(_build_query_block, scale, tiling.width),
    )
    index_blocks = blocks.build_blocks(
        candidates,
        tiling.candidate_blocks,
        partial(_build_index_block, scale, tiling.width),
    )
    return (
        tiling.compare(query_blocks, index_blocks, partial(_search, k), _HIT_SCHEMA)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY number, place ORDER BY score DESC, id) AS rank",
        )
        .filter(col("rank") <= k)
        .select("query_id", "rank", col("id").alias(id), blocks.exact("score"))
    )
