"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

When split into blocks of bits, two fingerprints within Hamming distance r differ in at most r blocks. Each combination
of all but r blocks is therefore used as a key to shard the distinct fingerprints, and a fingerprint only needs to
probe the trees in its own shards. Larger corpora use more blocks, and thus longer keys, to keep shards small. A shard
that is still oversized is split into several trees, which are probed by the whole shard, so no link is missed.

Edge cases: null text or text with no words has fingerprint 0 and is matched normally. Identical rows are duplicates of
each other. Rows with a null id are grouped normally but never supply the group's id. Texts of any length are processed
in full, one window at a time. Other columns may have any names. Empty input produces empty output.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from beatbook.llm import rows
from beatbook.llm.batches import map_texts
from beatbook.llm.bk_tree import BKTree
from beatbook.llm.links import LINK_SCHEMA, Forest
from beatbook.operators.components import with_component
from beatbook.operators.joins import skew_aware_join, broadcast_if_small
from beatbook.workspace import materialize, store

HASH_SEED = 42
TREE_SIZE = 2048
PROBES_PER_BATCH = 256
WINDOW_BYTES = 2**19
_SPACE = re.compile(rb"\s")


def _windows(text: bytes) -> Iterator[bytes]:
    """Split the text at word boundaries into windows of about ``WINDOW_BYTES``."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + WINDOW_BYTES)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    words, num_words = [], 0
    for window in _windows(text):
        new_words = window.lower().split()
        words, num_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, num_words + len(new_words)
        shingles = zip(*(words[shift:] for shift in range(shingle_words)))
        yield np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
    if 0 < num_words < shingle_words:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits set in more than half of the XXH64 hashes of the text's shingles, including duplicates.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle is hashed as one.
    """
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for hashes in _shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2).tobytes(), "little", signed=True
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [compute_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> Column:
    """Return each document's SimHash fingerprint as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    return map_texts(
        docs.sparkSession, text, partial(_compute_fingerprints, shingle_words), "BIGINT"
    )


def block_count(max_distance: int, shards_per_key: int) -> int:
    """Return the number of blocks that minimises probe cost with ``shards_per_key`` shards for each key.

    More blocks mean more keys per fingerprint, but low-cardinality keys produce oversized shards.
    """

    def estimate_probe_cost(blocks: int) -> float:
        key_bits = 64 * (blocks - max_distance) / blocks
        return math.comb(blocks, max_distance) * max(shards_per_key / 2**key_bits, 1)

    return min(range(max_distance + 1, 65), key=estimate_probe_cost)


def key_masks(max_distance: int, blocks: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` bits match under at least one."""
    bounds = [64 * block // blocks for block in range(blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(bounds)]
    masks = map(sum, combinations(block_masks, blocks - max_distance))
    return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


def _assign_shards(max_distance: int, shards_per_key: int) -> Column:
    """Return an array of the fingerprint's shard ids, one per key."""
    masks = key_masks(max_distance, block_count(max_distance, shards_per_key))
    keys = (col("fingerprint").bitwiseAND(mask) for mask in masks)
    return F.array(
        *(
            pmod(xxhash64(key), lit(shards_per_key)) + i * shards_per_key
            for i, key in enumerate(keys)
        )
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [
            BKTree.build(np.sort(members.values.to_numpy()))
            for members in batch["members"]
        ]
        batch = batch.drop_columns("members")
        batch = batch.append_column(
            "nodes", pa.array([tree.nodes for tree in trees], pa.list_(pa.int64()))
        )
        yield batch.append_column(
            "edges", pa.array([tree.edges for tree in trees], pa.list_(pa.int64()))
        )


def _probe_trees(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for arrays in zip(batch["nodes"], batch["edges"], batch["probes"]):
            nodes, edges, probes = (array.values.to_numpy() for array in arrays)
            tree = BKTree(nodes, edges)
            members, member_indices = np.unique(
                np.append(nodes, probes), return_inverse=True
            )
            forest = Forest(members)
            for start in range(0, len(probes), PROBES_PER_BATCH):
                probe_indices, node_indices = tree.within(
                    probes[start : start + PROBES_PER_BATCH], max_distance
                )
                forest.unite(
                    member_indices[len(nodes) + start + probe_indices],
                    member_indices[node_indices],
                )
            yield forest.links()


def _find_links(
    fingerprints: DataFrame, count: int, max_distance: int, tree_size: int
) -> DataFrame:
    """Return links that connect all pairs within ``max_distance`` bits among the ``count`` distinct fingerprints."""
    shards_per_key = max(math.ceil(2 * count / tree_size), 1)
    sharded = fingerprints.select(
        "fingerprint",
        explode(_assign_shards(max_distance, shards_per_key)).alias("shard"),
    )
    oversized_shards = (
        sharded.groupBy("shard")
        .agg(expr("count(*) AS weight"), expr(f"ceil(count(*) / {tree_size}) AS parts"))
        .filter("parts > 1")
    )
    trees = materialize(
        skew_aware_join(
            sharded, oversized_shards, ["shard"], "left", spread_by="fingerprint"
        )
        .withColumn("parts", expr("coalesce(parts, 1)"))
        .groupBy("shard", "parts", expr("pmod(xxhash64(fingerprint), parts) AS part"))
        .agg(expr("collect_list(fingerprint) AS members"))
        .mapInArrow(
            _build_trees,
            "shard BIGINT, parts BIGINT, part BIGINT, nodes ARRAY<BIGINT>, edges ARRAY<BIGINT>",
        )
    )
    # Links are symmetric, so replicate each tree only to its own part of the shard and later parts.
    replicated_trees = broadcast_if_small(
        trees.selectExpr(
            "shard", "explode(sequence(part, parts - 1)) AS part", "nodes", "edges"
        )
    )
    probes = trees.selectExpr("shard", "part", "nodes AS probes")
    return probes.join(replicated_trees, ["shard", "part"]).mapInArrow(
        partial(_probe_trees, max_distance), LINK_SCHEMA
    )


def _with_component_leader(
    signed: DataFrame, rank_expr: str, max_distance: int, tree_size: int
) -> DataFrame:
    """Add ``leader``, the component's minimum ``rank_expr``, to materialized rows with ``id`` and ``fingerprint``."""
    if not 0 <= max_distance < 64:
        raise ValueError("Fingerprints can link at 0 to 63 differing bits")
    fingerprints = store(
        signed.groupBy("fingerprint").agg(
            expr(f"min({rank_expr}) AS least"), expr("count(*) AS copies")
        )
    )
    links = _find_links(
        fingerprints.rows, fingerprints.measures["count"], max_distance, tree_size
    )
    nodes = materialize(with_component(fingerprints.rows, "fingerprint", links))
    leaders = nodes.groupBy("component").agg(
        expr("min(least) AS leader"), expr("count(*) AS weight")
    )
    nodes_with_leader = skew_aware_join(
        nodes, leaders, ["component"], "inner", spread_by="fingerprint"
    )
    fingerprint_leaders = nodes_with_leader.selectExpr(
        "fingerprint", "leader", "copies AS weight"
    )
    return skew_aware_join(
        signed, fingerprint_leaders, ["fingerprint"], "inner", spread_by="id"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id`` is null only if
    every id in the component is null. ``tree_size`` limits memory per task and does not affect the result.
    """
    fingerprints = materialize(
        docs.select(col(id), fingerprint(docs, text, shingle_words)).toDF(
            "id", "fingerprint"
        )
    )
    docs_with_leader = _with_component_leader(
        fingerprints, "id", max_distance, tree_size
    )
    return docs_with_leader.select(
        col("id").alias(id), "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the entire row.
    """
    keyed = rows.wrap_row(docs, key=rows.row_digest(docs))
    fingerprints = docs.select(
        col(id), rows.row_digest(docs), fingerprint(docs, text, shingle_words)
    )
    fingerprints = materialize(fingerprints.toDF("id", "key", "fingerprint"))
    duplicates = store(
        _with_component_leader(
            fingerprints,
            "struct(isnull(id) AS unnamed, id, key)",
            max_distance,
            TREE_SIZE,
        )
        .groupBy("key", expr("key = leader.key AS leads"))
        .count()
        .filter("NOT leads OR count > 1"),
        repeated_leaders="count_if(leads)",
    )
    deduplicated = keyed.join(
        broadcast_if_small(duplicates.rows.select("key")), "key", "anti"
    )
    if duplicates.measures["repeated_leaders"]:
        duplicate_leaders = broadcast_if_small(
            duplicates.rows.filter("leads").select("key")
        )
        deduplicated = deduplicated.unionByName(
            keyed.join(duplicate_leaders, "key", "semi").dropDuplicates(["key"])
        )
    return rows.unwrap_row(deduplicated)
