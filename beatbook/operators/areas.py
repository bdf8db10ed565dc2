"""Point-in-polygon spatial join for assigning points to areas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.operators.joins import broadcast_if_small

# Narrow grid rows leave few edges to test per polygon; columns only need to prune the candidate polygons.
GRID_ROWS = 256
GRID_COLUMNS = 16

_CROSS_PRODUCT = (
    "(e.x2 - e.x1) * (latitude - e.y1) - (e.y2 - e.y1) * (longitude - e.x1)"
)
# Ray casting over a polygon's edges (even-odd rule). The running state is 0 outside, 1 inside and 2 on an edge.
_CONTAINS = f"""
    aggregate(outline.edges, 0, (state, e) -> CASE
        WHEN state = 2 OR latitude < e.y1 OR latitude > e.y2 THEN state
        WHEN {_CROSS_PRODUCT} = 0 AND longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) THEN 2
        WHEN latitude < e.y2 AND {_CROSS_PRODUCT} > 0 THEN 1 - state
        ELSE state END) > 0
"""


def _grid_index_expr(
    coordinate: str,
    lower_bound: float | None,
    upper_bound: float | None,
    num_cells: int,
) -> str:
    lower_bound = lower_bound or 0.0
    cell_size = ((upper_bound or 0.0) - lower_bound) / num_cells or 1.0
    return f"floor(({coordinate} - {lower_bound!r}D) / {cell_size!r}D)"


def assign_area(
    points: DataFrame, boundaries: DataFrame, area_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the minimum ``area_col`` whose ``ring`` contains the point (boundary included), or null.

    Polygons are stored in a grid index. Each cell lists its candidate polygons with only their edges in that
    grid row, since a horizontal ray can cross no others. Each point joins to a single cell, so the join never
    duplicates points, and does not shuffle them as long as the index is small enough to broadcast.
    """
    south, north, west, east = (
        boundaries.selectExpr("inline(ring)")
        .selectExpr(
            "min(latitude)", "max(latitude)", "min(longitude)", "max(longitude)"
        )
        .first()
    )

    def row_expr(latitude: str) -> str:
        return _grid_index_expr(latitude, south, north, GRID_ROWS)

    def column_expr(longitude: str) -> str:
        return _grid_index_expr(longitude, west, east, GRID_COLUMNS)

    # Orient all edges northward so adjacent polygons evaluate a shared edge identically, regardless of winding order.
    edges = (
        boundaries.selectExpr(
            f"{area_col} AS area",
            "inline(arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))) AS (a, b)",
        )
        .selectExpr("area", "least(a, b) AS low", "greatest(a, b) AS high")
        .selectExpr(
            "area",
            "low.latitude AS y1",
            "low.longitude AS x1",
            "high.latitude AS y2",
            "high.longitude AS x2",
        )
    )
    grid_index = (
        edges.selectExpr(
            "*", f"explode(sequence({row_expr('y1')}, {row_expr('y2')})) AS _row"
        )
        .groupBy("area", "_row")
        .agg(
            expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
            expr("min(least(x1, x2)) AS west"),
            expr("max(greatest(x1, x2)) AS east"),
        )
        .selectExpr(
            "area",
            "edges",
            "_row",
            f"explode(sequence({column_expr('west')}, {column_expr('east')})) AS _column",
        )
        .groupBy("_row", "_column")
        .agg(expr("collect_list(struct(area, edges)) AS _outlines"))
    )
    return (
        points.selectExpr(
            "*",
            f"{row_expr('latitude')} AS _row",
            f"{column_expr('longitude')} AS _column",
        )
        .join(broadcast_if_small(grid_index), ["_row", "_column"], "left")
        .selectExpr(
            *points.columns,
            f"array_min(transform(_outlines, outline -> IF({_CONTAINS}, outline.area, NULL))) AS {output_col}",
        )
    )
