"""Near-duplicate detection for embeddings, using multi-pass random projection LSH and a sliding window.

Each pass gives a vector a signature with one sign bit for each of 64 random hyperplanes. Sorting by signature tends
to put similar vectors close together, so each is compared with the preceding ``window`` rows. Pairs that meet the
threshold are linked, and the links from all passes are merged into connected components.

Vectors that share a signature prefix form a bucket. Hot buckets, which exceed the window, are also compared in
bounded tiles, so a matching pair that collides in any pass is connected regardless of how many rows sort between
them. The collision probability depends only on the pair's angle. The number of passes is chosen so that a pair
exactly at the threshold reaches the target recall; closer pairs are far more likely to collide. Dense datasets get
longer prefixes, and thus more passes.

A window cannot cover a large cluster, so links are then counted exactly within each component. Its members are sorted
by their angle to its centroid and partitioned into shells (angle ranges). By the triangle inequality, two members
link if their angles sum to at most the threshold angle, and cannot link if they differ by more than it. These bounds
resolve entire pairs of shells, and only the remaining pairs are compared.

Edge cases: a vector has no links if it is null or zero, or has a null or non-finite element. Shorter vectors are
zero-padded. Identical vectors, including duplicate rows, link with each other and are deduplicated before the search.
Rows with a null id are linked as usual, but never supply a component id and are never kept. Other columns are
ignored, and empty input produces empty output.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    expr,
    monotonically_increasing_id,
    posexplode,
    when,
)

from beatbook.llm import rows
from beatbook.llm.links import LINK_SCHEMA, Forest
from beatbook.llm.vectors import is_finite, to_matrix
from beatbook.operators.components import with_component
from beatbook.operators.joins import skew_aware_join
from beatbook.operators.ordering import with_row_numbers
from beatbook.workspace import (
    ScratchTable,
    get_cluster_parallelism,
    materialize,
    ship_library,
    store,
)

SIGNATURE_BITS = 64
PASSES_PER_SHUFFLE = 16
CHUNK_ROWS = 4096
# Maximum vector elements on each side of a tile, and the number of rows compared against the other side at a time.
TILE_VALUES = 2**20
ROWS_PER_BATCH = 128
# Shuffling a vector costs about as much as this many comparisons.
COMPARISONS_PER_SHUFFLED_ROW = 1024
SKEW_SAMPLE_SIZE = 512
# Safety margin on the angle bounds, so that floating-point error never misclassifies a pair.
ANGLE_MARGIN = 1e-6


def passes_needed(prefix_bits: int, threshold: float, recall: float) -> int:
    """Return the number of passes needed for a pair at the threshold to share a prefix with probability ``recall``."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Scale vectors to near unit length by a power of two, preserving cosines and avoiding overflow or underflow."""
    matrix = to_matrix(vectors, width)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _choose_prefix_bits(
    nodes: ScratchTable, threshold: float, window: int, recall: float
) -> int:
    """Return the cheapest prefix length, estimating bucket sizes from a sample. Any length meets the target recall.

    The minimum is the length that splits uniformly distributed vectors into window-sized buckets. Each pass costs
    one shuffle per vector, plus comparisons with the non-matching vectors in its bucket.
    """
    count = nodes.measures["count"]
    sample = nodes.rows.filter(
        f"pmod(xxhash64(key), {max(count // SKEW_SAMPLE_SIZE, 1)}L) = 0"
    ).select("vector")
    sample_vectors = _rescale_vectors(sample.toArrow()["vector"])
    cosines = _cosine_similarities(sample_vectors, sample_vectors)[
        np.triu_indices(len(sample_vectors), 1)
    ]
    bit_collision_probs = (
        1 - np.arccos(cosines[cosines < threshold].clip(-1, 1)) / math.pi
    )

    def estimate_cost(bits: int) -> float:
        comparisons = count * (bit_collision_probs**bits).sum() / max(len(cosines), 1)
        return passes_needed(bits, threshold, recall) * (
            1 + comparisons / COMPARISONS_PER_SHUFFLED_ROW
        )

    return min(
        range(math.ceil(math.log2(max(count / window, 1))), SIGNATURE_BITS + 1),
        key=estimate_cost,
    )


def _compute_signatures(
    seed: int, passes: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _rescale_vectors(batch["vector"])
        for pass_id in passes:
            hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                (vectors.shape[1], SIGNATURE_BITS)
            )
            signature = (
                np.packbits(vectors @ hyperplanes > 0, axis=1)
                .view(">i8")
                .ravel()
                .astype(np.int64)
            )
            sort_keys = {
                "pass": np.full(len(vectors), pass_id),
                "signature": signature,
                "tie": batch["tie"],
            }
            yield pa.record_batch({**sort_keys, "node": batch["node"]})


def _build_signature_table(nodes: DataFrame, passes: range, seed: int) -> DataFrame:
    return nodes.selectExpr("node", "xxhash64(key) AS tie", "vector").mapInArrow(
        partial(_compute_signatures, seed, passes),
        "pass BIGINT, signature BIGINT, tie BIGINT, node BIGINT",
    )


def _link_windows(threshold: float, window: int, chunk: pa.Table) -> pa.Table:
    chunk = chunk.sort_by("place")
    vectors = _rescale_vectors(chunk["vector"])
    forest = Forest(chunk["node"].to_numpy())
    pairs = []
    for start in range(0, len(vectors), window):
        lookback_start = max(start - window, 0)
        cosines = _cosine_similarities(
            vectors[start : start + window], vectors[lookback_start : start + window]
        )
        row_idx, neighbour_idx = np.nonzero(cosines >= threshold)
        row_idx = row_idx + start
        neighbour_idx = neighbour_idx + lookback_start
        in_window = (neighbour_idx < row_idx) & (row_idx - neighbour_idx <= window)
        pairs.append((row_idx[in_window], neighbour_idx[in_window]))
    forest.unite(*map(np.concatenate, zip(*pairs)))
    return pa.Table.from_batches([forest.links()])


def _find_window_links(
    nodes: DataFrame, passes: range, threshold: float, window: int, seed: int
) -> DataFrame:
    """Return verified links for the given passes. Only signatures are sorted; vectors are joined in afterwards."""
    signatures = store(_build_signature_table(nodes, passes, seed))
    ranked = with_row_numbers(
        signatures.rows, ["pass", "signature", "tie"], "place", first=0
    )
    signatures.free()
    # Replicate each chunk's last rows into the next chunk, so that no window is truncated at a boundary.
    chunks_expr = f"array_distinct(array(place div {CHUNK_ROWS}, (place + {window}) div {CHUNK_ROWS}))"

    def link_chunk(chunk: pa.Table) -> pa.Table:
        return _link_windows(threshold, window, chunk)

    return materialize(
        nodes.join(
            ranked.groupBy("node").agg(expr("collect_list(place) AS places")), "node"
        )
        .selectExpr("node", "vector", "explode(places) AS place")
        .selectExpr("*", f"explode({chunks_expr}) AS chunk")
        .groupBy("chunk")
        .applyInArrow(link_chunk, LINK_SCHEMA)
    )


def _link_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the cross-component links within one partition of a hot bucket, or between two of its partitions."""
    vectors = _rescale_vectors(tile["vector"])
    component = tile["component"].to_numpy()
    part = tile["part"].to_numpy()
    left, right = (
        np.flatnonzero(part == tile[side][0].as_py())
        for side in ("left_part", "right_part")
    )
    forest = Forest(component)
    right_vectors = vectors[right]
    for batch in np.split(left, range(ROWS_PER_BATCH, len(left), ROWS_PER_BATCH)):
        is_linked = (
            _cosine_similarities(vectors[batch], right_vectors) >= threshold
        ) & (component[batch, None] != component[right])
        left_idx, right_idx = np.nonzero(is_linked)
        forest.unite(batch[left_idx], right[right_idx])
    return pa.Table.from_batches([forest.links()])


def _find_hot_bucket_links(
    nodes: DataFrame,
    passes: range,
    prefix_bits: int,
    threshold: float,
    window: int,
    seed: int,
    tile_rows: int,
) -> DataFrame:
    """Return the cross-component links that the given passes find in buckets larger than the window.

    Each hot bucket is hash-partitioned, and each pair of partitions forms a tile. If the bucket's largest component
    exceeds a size threshold, it gets dedicated partitions that are paired only with the remaining (open) ones.
    This avoids comparing a large cluster of near-duplicates with itself.
    """
    prefix_expr = (
        f"shiftrightunsigned(signature, {SIGNATURE_BITS - prefix_bits})"
        if prefix_bits
        else "0L"
    )
    size_threshold = min(tile_rows, COMPARISONS_PER_SHUFFLED_ROW)
    bucketed = store(
        _build_signature_table(nodes, passes, seed)
        .selectExpr("node", "pass", f"{prefix_expr} AS prefix")
        .join(nodes.select("node", "component"), "node")
    )
    hot_buckets = (
        bucketed.rows.groupBy("pass", "prefix", "component")
        .agg(expr("count(*) AS members"))
        .groupBy("pass", "prefix")
        .agg(
            expr("sum(members) AS weight"),
            expr("max(members) AS most"),
            expr(
                f"max(IF(members > {size_threshold}, struct(members, component), NULL)) AS united"
            ),
        )
        .filter(f"weight > {window + 1} AND weight > most")
        .selectExpr(
            *("pass", "prefix", "weight", "united.component AS united"),
            f"ceil((weight - coalesce(united.members, 0)) / {tile_rows}) AS open_parts",
            f"ceil(coalesce(united.members, 0) / {tile_rows}) AS united_parts",
        )
    )
    part_expr = "IF(component = united, open_parts + pmod(xxhash64(node), united_parts), pmod(xxhash64(node), open_parts))"
    assignments = (
        skew_aware_join(
            bucketed.rows, hot_buckets, ["pass", "prefix"], "inner", spread_by="node"
        )
        .selectExpr(
            "*",
            f"{part_expr} AS part",
            "open_parts + IF(component = united, 0, united_parts) AS partners",
        )
        .groupBy("node")
        .agg(expr("collect_list(struct(pass, prefix, part, partners)) AS seats"))
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(threshold, tile)

    links = materialize(
        nodes.join(assignments, "node")
        .selectExpr("component", "vector", "inline(seats)")
        .selectExpr("*", "explode(sequence(0L, partners - 1)) AS partner")
        .selectExpr(
            "*",
            "least(part, partner) AS left_part",
            "greatest(part, partner) AS right_part",
        )
        .drop("partner", "partners")
        .groupBy("pass", "prefix", "left_part", "right_part")
        .applyInArrow(link_tile, LINK_SCHEMA)
    )
    bucketed.free()
    return links


def _normalise_vectors(vectors: pa.Array) -> pa.Array:
    matrix = _rescale_vectors(vectors)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).ravel()
    )


def _angles_to_centroids(vectors: pa.Array, centres: pa.Array) -> pa.Array:
    """Return the angle between each vector and its centroid.

    A centroid has at least as many dimensions as its members. If they sum to zero, an arbitrary direction is used.
    """
    right = _rescale_vectors(centres)
    left = _rescale_vectors(vectors, right.shape[1])
    right[:, 0] += ~right.any(axis=1)
    cosines = (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
    return pa.array(np.arccos(cosines.clip(-1, 1)))


def _assign_shells(nodes: DataFrame, tile_rows: int) -> DataFrame:
    """Return the members of multi-node components with their ``angle``, ``shell`` and ``leader`` (the smallest id)."""
    sizes = (
        nodes.groupBy("component").agg(expr("count(*) AS weight")).filter("weight > 1")
    )
    members = store(
        skew_aware_join(
            nodes.drop("key"), sizes, ["component"], "inner", spread_by="node"
        )
    )
    centroids = (
        members.rows.select(
            "component",
            posexplode(arrow_udf(_normalise_vectors, "ARRAY<DOUBLE>")("vector")),
        )
        .groupBy("component", "pos")
        .agg(expr("sum(col) AS total"), expr("count(*) AS rows"))
        .groupBy("component")
        .agg(
            expr("sort_array(collect_list(struct(pos, total))).total AS centre"),
            expr("max(rows) AS weight"),
        )
    )
    joined = skew_aware_join(
        members.rows, centroids, ["component"], "inner", spread_by="node"
    )
    with_angles = joined.withColumn(
        "angle", arrow_udf(_angles_to_centroids, "DOUBLE")("vector", "centre")
    ).drop("centre")
    ranked = with_row_numbers(with_angles, ["component", "angle", "node"], "place")
    members.free()
    component_stats = ranked.groupBy("component").agg(
        expr("count(*) AS weight"),
        expr("min(place) AS start"),
        expr("min(least_id) AS leader"),
    )
    shell_expr = f"(place - start) div {tile_rows} AS shell"
    return skew_aware_join(
        ranked, component_stats, ["component"], "inner", spread_by="node"
    ).selectExpr("*", shell_expr)


def _count_tile_links(threshold: float, tile: pa.Table) -> pa.Table:
    """Count each row's links, including duplicates, to the tile's other shell, or its own in a single-shell tile."""
    tile = tile.sort_by("angle")
    vectors = _rescale_vectors(tile["vector"])
    max_angle = math.acos(threshold)
    angle, copies, shell = (
        tile[name].to_numpy() for name in ("angle", "copies", "shell")
    )
    left = np.flatnonzero(shell == shell.min())
    right = np.flatnonzero(shell == shell.max())
    link_counts = np.zeros(len(shell), np.int64)
    for batch in np.split(left, range(ROWS_PER_BATCH, len(left), ROWS_PER_BATCH)):
        known_matches, candidates = np.split(
            right,
            [
                np.searchsorted(
                    angle[right], max_angle - ANGLE_MARGIN - angle[batch[-1]]
                )
            ],
        )
        is_linked = (
            _cosine_similarities(vectors[batch], vectors[candidates]) >= threshold
        ) | (batch[:, None] == candidates)
        link_counts[batch] += (
            copies[known_matches].sum() + is_linked @ copies[candidates]
        )
        if shell.min() != shell.max():
            link_counts[known_matches] += copies[batch].sum()
            link_counts[candidates] += copies[batch] @ is_linked
    return pa.table({"node": tile["node"], "links": link_counts})


def _count_links(nodes: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return ``node``, ``n_links`` and ``leader`` (the smallest id) for the members of multi-node components."""
    members = _assign_shells(nodes, tile_rows)
    max_angle = math.acos(threshold)
    all_match_expr = f"high + other.high <= {max_angle - ANGLE_MARGIN!r}D"
    no_match_expr = (
        f"greatest(low - other.high, other.low - high) > {max_angle + ANGLE_MARGIN!r}D"
    )
    shells = (
        members.groupBy("component", "shell")
        .agg(
            *map(
                expr,
                (
                    "min(angle) AS low",
                    "max(angle) AS high",
                    "sum(copies) AS held",
                    "count(*) AS weight",
                ),
            )
        )
        .selectExpr(
            "*",
            "collect_list(struct(shell, low, high, held)) OVER (PARTITION BY component) AS others",
        )
        .selectExpr(
            *("component", "shell", "weight"),
            f"aggregate(others, 0L, (total, other) -> total + IF({all_match_expr}, other.held, 0)) AS settled",
            f"filter(others, other -> NOT ({all_match_expr} OR {no_match_expr})).shell AS partners",
        )
    )
    members = skew_aware_join(
        members, shells, ["component", "shell"], "inner", spread_by="node"
    )

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return _count_tile_links(threshold, tile)

    tile_link_counts = (
        members.selectExpr(
            "component",
            "shell",
            "node",
            "vector",
            "angle",
            "copies",
            "explode(partners) AS partner",
        )
        .selectExpr(
            "*",
            "least(shell, partner) AS inner_shell",
            "greatest(shell, partner) AS outer_shell",
        )
        .groupBy("component", "inner_shell", "outer_shell")
        .applyInArrow(count_tile_links, "node BIGINT, links BIGINT")
    )
    # Subtract 1 to exclude each row's self-link.
    return (
        members.selectExpr("node", "settled - 1 AS links", "leader")
        .unionByName(tile_link_counts, allowMissingColumns=True)
        .groupBy("node")
        .agg(expr("sum(links) AS n_links"), expr("min(leader) AS leader"))
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    id: str = "vec_id",
    vector: str = "embedding",
    window: int = 128,
    recall: float = 0.98,
    seed: int = 42,
    tile_rows: int | None = None,
) -> DataFrame:
    """Cluster near-duplicates and return one row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their double-precision cosine similarity is at least ``threshold``. ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id in the connected component, and the row with that id is
    kept. ``recall`` is the minimum probability of finding an otherwise unconnected pair exactly at the threshold,
    regardless of local density. ``tile_rows`` controls task size and does not affect the result; by default it is
    derived from the vector dimension, and reduced if cores would otherwise be idle.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < window <= CHUNK_ROWS):
        raise ValueError(
            f"Needs a threshold in (0, 1], a recall in (0, 1) and a window of 1 to {CHUNK_ROWS} rows"
        )
    ship_library(embeddings.sparkSession)
    input_df = embeddings.select(col(id).alias("id"), col(vector).alias("vector"))
    is_valid = is_finite(col("vector")) & exists("vector", lambda x: x != 0)
    keyed = input_df.withColumn("key", when(is_valid, rows.digest(col("vector"))))
    distinct = store(
        keyed.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            expr("first(vector) AS vector"),
            expr("count(*) AS copies"),
            expr("min(id) AS least_id"),
        )
        .withColumn("node", monotonically_increasing_id()),
        width="coalesce(max(size(vector)), 1)",
    )
    rows_per_core = distinct.measures["count"] // get_cluster_parallelism(
        embeddings.sparkSession
    )
    tile_rows = tile_rows or max(
        min(TILE_VALUES // distinct.measures["width"], rows_per_core), window
    )

    bits = _choose_prefix_bits(distinct, threshold, window, recall)
    passes = range(passes_needed(bits, threshold, recall))
    pass_batches = [
        passes[start : start + PASSES_PER_SHUFFLE]
        for start in passes[::PASSES_PER_SHUFFLE]
    ]
    links = (
        _find_window_links(distinct.rows, batch, threshold, window, seed)
        for batch in pass_batches
    )
    window_components = store(
        with_component(distinct.rows, "node", reduce(DataFrame.union, links))
    )
    distinct.free()

    links = (
        _find_hot_bucket_links(
            window_components.rows, batch, bits, threshold, window, seed, tile_rows
        )
        for batch in pass_batches
    )
    groups = window_components.rows.withColumnRenamed("component", "group")
    nodes = materialize(
        with_component(groups, "group", reduce(DataFrame.union, links)).drop("group")
    )
    window_components.free()

    vector_stats = nodes.join(
        _count_links(nodes, threshold, tile_rows), "node", "left"
    ).selectExpr(
        "key",
        "copies AS weight",
        "coalesce(n_links, copies - 1) AS n_links",
        "coalesce(leader, least_id) AS leader",
    )
    return (
        skew_aware_join(
            keyed.drop("vector"), vector_stats, ["key"], "left", spread_by="id"
        )
        .selectExpr(
            "id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, id) AS component_id",
        )
        .selectExpr("*", "coalesce(id = component_id, false) AS kept")
        .withColumnRenamed("id", id)
    )
