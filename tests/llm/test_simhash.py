import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from beatbook.llm import bk_tree, jobs, simhash
from beatbook.llm.bk_tree import BKTree
from beatbook.operators import joins
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    make_documents_df,
    generate_prose,
    find_connected_components,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, radius):
    pairs = combinations(range(len(fingerprints)), 2)
    return find_connected_components(
        len(fingerprints),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ],
    )


def make_near_duplicates(seed, count):
    words = generate_prose(seed, 400).split()
    return [
        " ".join([*words[:index], "changed", *words[index + 1 :]])
        for index in range(0, 3 * count, 3)
    ]


def test_bk_tree_matches_linear_scan_and_prunes_most_nodes(monkeypatch):
    rng = np.random.default_rng(0)
    random_hashes = rng.integers(-(2**63), 2**63, 1500)
    fingerprints = np.unique(
        np.concatenate(
            [
                random_hashes,
                ~random_hashes[:5],
                random_hashes[:300] ^ 1,
                random_hashes[:200] ^ 6,
                random_hashes[0] ^ np.arange(200),
            ]
        )
    )
    tree = BKTree.build(fingerprints)
    distances = bk_tree.hamming(fingerprints[:, None], tree.nodes[None, :])
    comparison_counts = []
    original_hamming = bk_tree.hamming
    monkeypatch.setattr(
        bk_tree,
        "hamming",
        lambda left, right: comparison_counts.append(len(left))
        or original_hamming(left, right),
    )
    for radius in (5, 0, 2):
        comparison_counts.clear()
        assert sorted(zip(*tree.within(fingerprints, radius))) == sorted(
            zip(*np.nonzero(distances <= radius))
        )
    assert sum(comparison_counts) < distances.size / 5


@pytest.mark.parametrize(
    "radius, blocks", [(0, 1), (2, 3), (2, 4), (2, 5), (3, 4), (3, 6)]
)
def test_fingerprints_within_radius_share_a_blocking_key(radius, blocks):
    masks = simhash.key_masks(radius, blocks)
    assert all(-(2**63) <= mask < 2**63 for mask in masks)
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        assert any(mask & difference == 0 for mask in masks)


@pytest.mark.parametrize("radius", [2, 3])
@pytest.mark.parametrize("count", [10**3, 10**6, 10**9, 10**11, 10**12])
def test_shard_size_is_bounded_for_uniform_fingerprints(radius, count):
    num_blocks = simhash.block_count(radius, 2 * count // simhash.TREE_SIZE)
    masks = simhash.key_masks(radius, num_blocks)
    key_cardinality = 2 ** min((mask % 2**64).bit_count() for mask in masks)
    assert len(masks) <= 20 and count / key_cardinality <= 2 * simhash.TREE_SIZE
    assert count > 10**6 or num_blocks == radius + 1


@pytest.mark.parametrize(
    "radius, tree_size, broadcast_bytes, blocks",
    [(2, 2048, 2**22, None), (3, 8, 0, None), (2, 8, 2**22, 5)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, radius, tree_size, broadcast_bytes, blocks
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    if blocks:
        monkeypatch.setattr(simhash, "block_count", lambda *_: blocks)
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicates(1, 120),
        *make_near_duplicates(2, 5),
        *[generate_prose(3)] * 60,
        generate_prose(4, 30_000),
    ]
    random.Random(0).shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = reference_components(fingerprints, radius)
    assert len(set(expected)) < len(set(fingerprints)) - 20
    docs = with_conflicting_columns(make_documents_df(spark, list(enumerate(texts))))
    groups_df = simhash.find_near_duplicate_groups(
        docs, max_distance=radius, tree_size=tree_size
    )
    assert sorted(
        (id, fingerprint % 2**64, component_id)
        for id, fingerprint, component_id in groups_df.collect()
    ) == [(id, fingerprints[id], expected[id]) for id in range(len(texts))]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (generate_prose(seed) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
        (9, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (3, text_d, "aa"), (3, text_d, "bb")])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert count_rows_by(deduplicated_df, "doc_id", "text") == {
        (5, text_a): 1,
        (None, text_b): 1,
        (5, text_c): 1,
        (8, ""): 1,
        (3, text_d): 1,
    }
    groups_df = simhash.find_near_duplicate_groups(docs)
    assert count_rows_by(groups_df.filter("doc_id IS NULL"), "component_id") == {
        (5,): 1,
        (None,): 2,
    }


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_simhash_job_returns_hex_fingerprints(spark, small_dir):
    texts = [
        row.text
        for row in jobs.read(spark, small_dir, "documents").orderBy("doc_id").collect()
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    actual = jobs.simhash_groups(spark, small_dir).orderBy(col("doc_id")).collect()
    assert [row.fingerprint for row in actual] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert [row.component_id for row in actual] == reference_components(fingerprints, 2)


def test_windowed_hashing_bounds_memory_and_preserves_fingerprints(monkeypatch):
    texts = [
        (text or "").encode() for text in [*EDGE_CASE_TEXTS, generate_prose(1, 200)]
    ]
    expected = [simhash.compute_simhash(text, n) for text in texts for n in (1, 3, 5)]
    large_text = (b"x" * 99 + b" ") * 500_000
    tracemalloc.start()
    simhash.compute_simhash(large_text, 3)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(large_text) / 10
    monkeypatch.setattr(simhash, "WINDOW_BYTES", 2)
    assert [
        simhash.compute_simhash(text, n) for text in texts for n in (1, 3, 5)
    ] == expected
