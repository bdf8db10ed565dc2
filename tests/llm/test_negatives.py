import math
from collections import Counter

import numpy as np
import pytest

from beatbook.llm import blocks, jobs, negatives
from beatbook.llm.kronecker import PackedVectors
from beatbook.workspace import create_local_df
from tests.llm.samples import count_rows_by, with_conflicting_columns


def labelled(spark, rows):
    df = create_local_df(
        spark, rows, "vec_id BIGINT, label STRING, embedding ARRAY<DOUBLE>"
    ).repartition(3)
    return with_conflicting_columns(df).selectExpr("*", "1 AS number", "2 AS block")


def reference_triples(rows, is_anchor, scale=256):
    valid_rows = [
        (id, label, [math.floor(scale * x) for x in vector])
        for id, label, vector in rows
        if None not in (id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = Counter()
    for anchor_id, anchor_label, anchor_vector in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        scored = [
            (sum(map(int.__mul__, anchor_vector, vector)), id, label)
            for id, label, vector in valid_rows
            if id != anchor_id
        ]
        scored.sort(key=lambda hit: (-hit[0], hit[1]))
        for pos_score, pos_id, _ in [hit for hit in scored if hit[2] == anchor_label][
            :5
        ]:
            candidates = [
                hit
                for hit in scored
                if hit[2] != anchor_label
                and 50 * pos_score <= 100 * hit[0] <= 95 * pos_score
            ]
            triples.update(
                (anchor_id, pos_id, rank, id, pos_score, neg_score)
                for rank, (neg_score, id, _) in enumerate(candidates[:3], 1)
            )
    return triples


@pytest.mark.parametrize(
    "width, limit, fields", [(1, 1, 31), (64, 128, 3), (5, 2**13, 2), (3, 2**28, 1)]
)
def test_packed_dot_products_are_exact_at_field_limits(width, limit, fields):
    rng = np.random.default_rng(width)
    extremes = [[limit] * width, [-limit] * width, [0] * width]
    vectors = np.vstack([extremes, rng.integers(-limit, limit, (47, width))])
    queries = np.clip(vectors[:20], -limit + (limit > 1), limit - (limit > 1))
    packed = PackedVectors.build(vectors, queries)
    assert packed.fields == fields
    for start, end in ((0, 50), (1, 2), (7, 38), (9, 9), (50, 50)):
        assert np.array_equal(
            packed.products(queries, start, end), queries @ vectors[start:end].T
        )


def test_dot_products_exceeding_64_bits_are_exact():
    small = np.random.default_rng(0).integers(-9, 9, (40, 4))
    huge = small.astype(object) * 10**30 + 1
    for vectors, queries in ((huge, small), (small, huge), (huge, huge)):
        assert np.array_equal(
            PackedVectors.build(vectors, queries).products(queries, 3, 40),
            queries @ vectors[3:].T,
        )


@pytest.mark.parametrize("most_tasks", [blocks.MOST_TASKS, 5])
def test_tiled_mining_matches_brute_force_with_ties_and_edge_cases(
    spark, monkeypatch, most_tasks
):
    monkeypatch.setattr(blocks, "MOST_TASKS", most_tasks)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 5)).round(0) / 4
    labels = rng.choice(["hot", "hot", "hot", "a", "b", ""], 300)
    rows = list(zip(range(-20, 280), labels.tolist(), vectors.tolist()))
    rows += [
        (400, "a", None),
        (404, "a", [1.0, None]),
        (408, "a", [math.nan]),
        (412, "b", [math.inf]),
    ]
    rows += [
        (416, None, [1.0]),
        (None, "a", [1.0]),
        (420, "a", []),
        (424, "b", [0.5]),
        (428, "alone", [1.0] * 5),
    ]
    rows += [
        (432, "pair", [1.0, 1.0]),
        (433, "pair", [-1.0, -1.0]),
        (436, "a", [3e6, 1.0]),
        *rows[:9],
    ]
    embeddings_df = labelled(spark, rows)
    triples_df = negatives.mine_hard_negatives(
        embeddings_df, embeddings_df.filter("vec_id % 4 = 0"), block_values=250
    )
    assert count_rows_by(triples_df, "*") == reference_triples(
        rows, lambda id: id % 4 == 0
    )


def test_negative_score_bounds_are_inclusive(spark):
    rows = [
        (0, "a", [1.0]),
        (1, "a", [200.0]),
        *((id, "b", [float(id)]) for id in (99, 100, 190, 191)),
    ]
    embeddings_df = labelled(spark, rows)
    triples_df = negatives.mine_hard_negatives(
        embeddings_df, embeddings_df.filter("vec_id = 0"), scale=1
    )
    assert sorted(triples_df.collect()) == [
        (0, 1, 1, 190, 200, 190),
        (0, 1, 2, 100, 200, 100),
    ]


def test_overflow_raises_only_for_required_scores(spark):
    rows = [
        (0, "a", [1.0]),
        (1, "a", [1.0]),
        (2, "b", [0.75]),
        (3, "b", [1e30]),
        (4, "b", [-1e30]),
    ]
    embeddings_df = labelled(spark, rows)
    assert count_rows_by(jobs.build_training_triples(embeddings_df), "*") == {
        (0, 1, 1, 2, 65536, 49152): 1
    }
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        negatives.mine_hard_negatives(
            embeddings_df, embeddings_df.filter("vec_id = 2")
        ).collect()


def test_mining_returns_no_rows_without_negatives_or_anchors(spark):
    embeddings_df = labelled(spark, [(0, "a", [1.0]), (1, "a", [1.0])])
    for vectors, anchors in (
        (embeddings_df, embeddings_df),
        (embeddings_df.limit(0), embeddings_df),
        (embeddings_df, embeddings_df.limit(0)),
    ):
        assert negatives.mine_hard_negatives(vectors, anchors).collect() == []


def test_training_triples_job_matches_brute_force(spark, medium_dir):
    embeddings_df = jobs.read(spark, medium_dir, "embeddings")
    expected = reference_triples(
        embeddings_df.select("vec_id", "label", "embedding").collect(),
        lambda id: id % 50 == 0,
    )
    assert (
        expected
        and count_rows_by(jobs.build_training_triples(embeddings_df), "*") == expected
    )
