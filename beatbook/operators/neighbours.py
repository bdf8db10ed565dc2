"""Exact k-nearest-neighbour search over numeric and categorical columns.

The feature space is partitioned into cells using a bounded sample, which affects only load balance. Each row first
searches its own cell, giving an upper bound on the distance to its true neighbours. It then searches only the other
cells whose numeric ranges and categories fall within that bound. The denser the data, the more cells are pruned.

A cell with many candidates or queries is split into tiles, so each task holds a bounded number of both. Among
duplicate points, only the k + 1 with the smallest ids can be neighbours, so only those are kept as candidates.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, expr, lit

from beatbook.functions.hashing import UNIFORM_HASH_BITS, uniform_hash
from beatbook.operators.cells import (
    CATEGORY_SLOTS,
    DistanceMetric,
    SpatialPartitioner,
    find_nearest_in_block,
)
from beatbook.workspace import (
    get_cluster_parallelism,
    create_local_df,
    materialize,
    ship_library,
    store,
)

# Rows near a cell boundary are replicated, so cells are as large as task memory comfortably allows.
TARGET_CELL_ROWS = 200_000
MIN_CELL_ROWS = 2000
MAX_CELLS = 16_384
SAMPLES_PER_CELL = 32
_NEIGHBOUR_SCHEMA = "id BIGINT, neighbour_id BIGINT, distance DOUBLE"


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def _build_partitioner(
    points: DataFrame, rows: int, metric: DistanceMetric, cell_rows: int
) -> SpatialPartitioner:
    min_cells = min(
        get_cluster_parallelism(points.sparkSession), math.ceil(rows / MIN_CELL_ROWS)
    )
    sample_size = SAMPLES_PER_CELL * min(
        max(math.ceil(rows / cell_rows), min_cells), MAX_CELLS
    )
    sample_hash = uniform_hash("id", 0, "cells")
    sample = points.filter(
        f"{sample_hash} / {2**UNIFORM_HASH_BITS}D * {rows} < {2 * sample_size}"
    ).limit(2 * sample_size)
    return SpatialPartitioner(
        metric,
        _to_matrix(sample.select("point").toArrow()[0]),
        most=2 * SAMPLES_PER_CELL,
    )


def _assign_cells(points: DataFrame, partitioner: SpatialPartitioner) -> DataFrame:
    """Add the ``cell`` that contains each point."""
    broadcast_partitioner = points.sparkSession.sparkContext.broadcast(partitioner)

    def find_cell(batch: pa.Array) -> pa.Array:
        return pa.array(broadcast_partitioner.value.homes(_to_matrix(batch)))

    return points.withColumn("cell", arrow_udf(find_cell, "INT")("point"))


def _with_candidate_cells(
    askers: DataFrame, partitioner: SpatialPartitioner
) -> DataFrame:
    """Add ``visits``: the cells within each query point's distance bound (``reach``), excluding its own."""
    broadcast_partitioner = askers.sparkSession.sparkContext.broadcast(partitioner)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_by_cell = dict(
                broadcast_partitioner.value.within(
                    _to_matrix(batch["point"]), batch["reach"].to_numpy()
                )
            )
            rows = np.concatenate(list(rows_by_cell.values()))
            cell_ids = np.repeat(
                list(rows_by_cell), list(map(len, rows_by_cell.values()))
            )
            cross_cell = np.flatnonzero(cell_ids != batch["cell"].to_numpy()[rows])
            cross_cell = cross_cell[np.argsort(rows[cross_cell], kind="stable")]
            offsets = np.searchsorted(
                rows[cross_cell], np.arange(batch.num_rows + 1)
            ).astype(np.int32)
            yield batch.append_column(
                "visits",
                pa.ListArray.from_arrays(
                    offsets, cell_ids[cross_cell].astype(np.int32)
                ),
            )

    return askers.mapInArrow(
        route_queries,
        askers.selectExpr("*", "CAST(NULL AS ARRAY<INT>) AS visits").schema,
    )


def _search_tile(
    metric: DistanceMetric, k: int, askers: pa.Table, offered: pa.Table
) -> pa.Table:
    if not (askers.num_rows and offered.num_rows):
        return pa.schema(
            {"id": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.float64()}
        ).empty_table()
    query_ids = askers["id"].to_numpy()
    max_distances = askers["reach"].to_numpy()
    block = (offered["id"].to_numpy(), _to_matrix(offered["point"]))
    distances, neighbour_ids = find_nearest_in_block(
        metric, k, *block, query_ids, _to_matrix(askers["point"]), max_distances
    )
    row, col = np.nonzero(np.isfinite(distances))
    return pa.table(
        {
            "id": query_ids[row],
            "neighbour_id": neighbour_ids[row, col],
            "distance": distances[row, col],
        }
    )


def _search(
    askers: DataFrame,
    offered: DataFrame,
    sizes: dict[int, int],
    kernel: partial,
    cell_rows: int,
) -> DataFrame:
    """Find neighbours for the queries (``askers``) among the candidates (``offered``) with the same ``cell``.

    ``sizes`` maps each cell to its candidate count.
    """
    spark = askers.sparkSession
    query_counts = dict(askers.groupBy("cell").count().collect())
    tile_counts = [
        (
            cell,
            math.ceil(sizes[cell] / (2 * cell_rows)),
            math.ceil(count / (2 * cell_rows)),
        )
        for cell, count in query_counts.items()
    ]
    # Safe to broadcast: there is one row per cell, and the sample size bounds the number of cells.
    tiles = broadcast(
        create_local_df(spark, tile_counts, "cell INT, parts INT, lanes INT")
    )
    num_tasks = max(
        sum(
            candidate_splits * query_splits
            for _, candidate_splits, query_splits in tile_counts
        ),
        1,
    )

    def group_by_tile(
        rows: DataFrame, hashed_key: str, replicated_key: str
    ) -> DataFrame:
        tile_exprs = (
            f"pmod(hash(id, cell), {hashed_key}s) AS {hashed_key}",
            f"explode(sequence(0, {replicated_key}s - 1)) AS {replicated_key}",
        )
        tiled = rows.join(tiles, "cell").selectExpr(*rows.columns, *tile_exprs)
        return tiled.repartition(num_tasks, "cell", "part", "lane").groupBy(
            "cell", "part", "lane"
        )

    cogrouped = group_by_tile(askers, "lane", "part").cogroup(
        group_by_tile(offered, "part", "lane")
    )
    return cogrouped.applyInArrow(
        lambda queries, candidates: kernel(queries, candidates), _NEIGHBOUR_SCHEMA
    )


def _keep_k_nearest(matches: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) AS neighbour_no"
    return matches.selectExpr("*", rank_expr).filter(f"neighbour_no <= {k}")


def find_nearest_neighbours(
    df: DataFrame,
    numerics: Sequence[str],
    categories: Sequence[str],
    k: int = 5,
    mismatch_penalty: float = 2.0,
    cell_rows: int = TARGET_CELL_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest other rows for each ``id``: ``neighbour_id``, squared ``distance`` and ``neighbour_no``.

    ``numerics`` are finite-valued SQL expressions whose squared differences are summed. Each of the ``categories``
    adds ``mismatch_penalty`` when two rows differ, with null treated as its own category. ``id`` must be a unique
    integer. Ties go to the smaller id, so the result is independent of row order and of ``cell_rows``, which only
    controls task size.
    """
    ship_library(df.sparkSession)
    metric = DistanceMetric(len(numerics), mismatch_penalty)
    coordinates = [
        *numerics,
        *(uniform_hash(category, 0, "category") for category in categories),
    ]
    point = array(*(expr(coordinate).cast("double") for coordinate in coordinates))
    points = store(df.select(F.col("id").cast("long"), point.alias("point")))
    if points.measures["count"] < 2:
        return _keep_k_nearest(
            create_local_df(df.sparkSession, [], _NEIGHBOUR_SCHEMA), k
        )

    partitioner = _build_partitioner(
        points.rows, points.measures["count"], metric, cell_rows
    )
    assigned = store(_assign_cells(points.rows, partitioner))
    ranked_duplicates = assigned.rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY point ORDER BY id) AS copy"
    )
    candidates = store(ranked_duplicates.filter(f"copy <= {k + 1}").drop("copy"))
    bounds = (
        array(*(agg(F.col("point")[axis]) for axis in range(len(coordinates))))
        for agg in (F.min, F.max)
    )
    category_axes = range(len(numerics), len(coordinates))
    slot_exprs = (
        expr(f"collect_set(bigint(point[{axis}]) % {CATEGORY_SLOTS})")
        for axis in category_axes
    )
    cell_stats = (
        candidates.rows.groupBy("cell")
        .agg(F.count("*"), *bounds, *slot_exprs)
        .collect()
    )
    partitioner.enclose({cell: (low, high) for cell, _, low, high, *_ in cell_stats})
    partitioner.hold({cell: slots for cell, _, _, _, *slots in cell_stats})
    sizes = {cell: size for cell, size, *_ in cell_stats}
    kernel = partial(_search_tile, metric, k)

    unbounded_queries = assigned.rows.withColumn("reach", lit(math.inf))
    local_matches = store(
        _search(unbounded_queries, candidates.rows, sizes, kernel, cell_rows)
    )
    max_distances = (
        _keep_k_nearest(local_matches.rows, k)
        .filter(f"neighbour_no = {k}")
        .selectExpr("id", "distance AS reach")
    )
    routed = store(
        _with_candidate_cells(
            assigned.rows.join(max_distances, "id", "left").fillna({"reach": math.inf}),
            partitioner,
        )
    )
    cross_cell_queries = routed.rows.selectExpr(
        "id", "point", "reach", "explode(visits) AS cell"
    )
    nearest = materialize(
        _keep_k_nearest(
            local_matches.rows.union(
                _search(cross_cell_queries, candidates.rows, sizes, kernel, cell_rows)
            ),
            k,
        )
    )
    for table in (points, assigned, candidates, local_matches, routed):
        table.free()
    return nearest
