"""Connected components of an undirected graph with integer node ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull

from beatbook.workspace import ScratchTable, store

HOPS_PER_STEP = 2


def _deduplicate_edges(edges: DataFrame) -> ScratchTable:
    return store(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one, and flag the replaced rows in ``moved``."""
    joined = df.join(
        roots.selectExpr(f"node AS {column}", "root AS _root"), column, "left"
    )
    return joined.withColumns(
        {column: coalesce("_root", column), "moved": isnotnull("_root")}
    ).drop("_root")


def _compress_paths(roots: DataFrame) -> ScratchTable:
    compressed = roots
    for _ in range(HOPS_PER_STEP):
        compressed = _relabel(compressed, "root", roots)
    return store(compressed, moving="count_if(moved)")


def _hook_and_compress(edges: DataFrame) -> ScratchTable:
    """Hook each node to its smallest lower-numbered neighbour, then compress the paths by pointer jumping."""
    roots = _compress_paths(
        edges.groupBy(expr("a AS node")).agg(expr("min(b) AS root"))
    )
    while roots.measures["moving"]:
        previous = roots
        roots = _compress_paths(roots.rows)
        previous.free()
    return roots


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. ``edges`` has columns ``a`` and ``b``.

    Nodes that are their own root are omitted. Each iteration contracts trees of neighbours into single nodes, so
    even a long chain converges in a few iterations. Only the last iteration's scratch table is kept.
    """
    remaining_edges = _deduplicate_edges(edges)
    roots = None
    while remaining_edges.measures["count"]:
        new_roots = _hook_and_compress(remaining_edges.rows)
        stale_tables = [remaining_edges]
        remaining_edges = _deduplicate_edges(
            _relabel(
                _relabel(remaining_edges.rows, "a", new_roots.rows), "b", new_roots.rows
            )
        )
        if roots:
            stale_tables += [roots, new_roots]
            new_roots = store(
                _relabel(roots.rows, "root", new_roots.rows).unionByName(new_roots.rows)
            )
        roots = new_roots
        for table in stale_tables:
            table.free()
    if not roots:
        return remaining_edges.rows.selectExpr("a AS node", "b AS root")
    remaining_edges.free()
    return roots.rows.select("node", "root")


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes``: the smallest id in each node's connected component, including its own."""
    labelled = _relabel(
        nodes.withColumn("component", col(node_col)),
        "component",
        find_component_roots(edges),
    )
    return labelled.select(*nodes.columns, "component")
