import random
from collections import Counter

import pytest

from beatbook.llm import jobs, mixing
from beatbook.workspace import create_local_df
from tests.llm.samples import (
    count_rows_by,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def make_sizes_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "doc_id BIGINT, source STRING, size BIGINT"
        ).repartition(3)
    )


def make_weights_df(spark, weights):
    return create_local_df(spark, weights, "source STRING, weight DOUBLE")


def reference_targets(sizes, weights, budget):
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped_sources = {
            source
            for source in remaining_sources
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= {
            source: min(budget_per_weight * weights[source], 3 * sizes[source])
            for source in capped_sources or remaining_sources
        }
        remaining_sources -= targets.keys()
    return targets


def test_schedule_uses_weighted_fair_queueing_and_output_matches_it(spark):
    rng = random.Random(0)
    weights = {"hot": 1, "plain": 2, "tiny": 3, "small": 2, None: 1}
    counts = {"hot": 900, "plain": 300, "tiny": 5, "small": 130, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(id, source, rng.randint(1, 40)) for id, source in enumerate(sources)]
    sizes = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in weights
    }
    docs = make_sizes_df(spark, rows)
    budget = sum(sizes.values())
    mixture = mixing.plan_mixture(docs, make_weights_df(spark, weights.items()))

    schedule = mixture.schedule.orderBy("served").collect()
    served = Counter()
    for row in schedule:
        served[row.source] += row.size
        assert (
            row.finish == served[row.source] / weights[row.source]
            and row.served == served.total()
        )
    assert [row.finish for row in schedule] == sorted(row.finish for row in schedule)
    assert budget - 40 < served.total() <= budget

    targets = reference_targets(sizes, weights, budget)
    assert targets["tiny"] == 3 * sizes["tiny"] == served["tiny"]
    assert all(abs(served[source] - targets[source]) <= 80 for source in weights)
    sample_counts = Counter(row.key for row in schedule)
    for row in mixture.annotate(docs).collect():
        assert (row.times, row.source_size) == (
            sample_counts[row.doc_id],
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
    assert count_rows_by(mixture.take(docs), "doc_id", "epoch") == Counter(
        (row.key, row.epoch) for row in schedule
    )
    repartitioned_mixture = mixing.plan_mixture(
        docs.repartition(7), make_weights_df(spark, weights.items())
    )
    assert repartitioned_mixture.schedule.orderBy("served").collect() == schedule


def test_mixture_matches_serial_fair_queue_with_ties_and_oversized_document(spark):
    weights = {"a": 1, "b": 2, "giant": 1, None: 2}
    rows = [(id, ("a", "b", None)[id % 3], 2 + 2 * (id % 2)) for id in range(60)] + [
        (60, "giant", 200)
    ]
    docs = make_sizes_df(spark, rows)
    shuffle_keys = dict(
        docs.selectExpr(
            "doc_id", "transform(array(0, 1, 2), epoch -> xxhash64(42, epoch, doc_id))"
        ).collect()
    )
    shuffled = sorted(
        (epoch, shuffle_keys[id][epoch], id, source, size)
        for id, source, size in rows
        for epoch in range(3)
    )
    queues = {
        source: [entry for entry in shuffled if entry[3] == source]
        for source in weights
    }

    served, expected = Counter(), []
    while served.total() <= 400:
        source = min(
            filter(queues.get, queues),
            key=lambda candidate: (served[candidate] + queues[candidate][0][-1])
            / weights[candidate],
        )
        epoch, _, id, _, size = queues[source].pop(0)
        served[source] += size
        expected.append((id, epoch, served.total()))
    mixed_df = mixing.plan_mixture(
        docs, make_weights_df(spark, weights.items()), budget=400
    ).in_order(docs)
    assert (
        mixed_df.select("doc_id", "epoch", "served").collect() == expected[:-1]
        and not served["giant"]
    )


def test_handles_edge_case_rows_and_budget_exceeding_max_epochs(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 2),
        (2, "a", 0),
        (3, "a", None),
        (4, "unweighted", 9),
        (5, "zero", 9),
    ]
    docs = make_sizes_df(spark, [*rows, (6, "wordless", 0)])
    weights_df = make_weights_df(
        spark,
        [
            ("a", 1),
            ("a", 1),
            ("zero", 0),
            ("absent", 5),
            ("wordless", 1),
            ("unweighted", None),
        ],
    )
    annotated_df = mixing.plan_mixture(
        docs, weights_df, budget=1000, max_epochs=2
    ).annotate(docs)
    assert count_rows_by(annotated_df, "doc_id", "times", "target") == {
        **{(1, 2, 24): 2, (None, 2, 24): 1, (2, 0, 24): 1, (3, 0, 24): 1},
        **{(4, 0, 0): 1, (5, 0, 0): 1, (6, 0, 0): 1},
    }


def test_empty_input_produces_empty_mixture(spark):
    docs = make_sizes_df(spark, [])
    assert (
        mixing.plan_mixture(docs, jobs.assign_cyclic_weights(docs)).take(docs).isEmpty()
    )


def test_mixture_job_assigns_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sources = ["B", "a", "é", "～", "\U0001f642", None]
    rows = [(id, generate_prose(id, 10), None, sources[id % 6]) for id in range(300)]
    rows += [
        (300, None, None, "a"),
        (301, "", None, "a"),
        (302, " one\x0btwo still\n" * 2, None, "a"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    mixed_rows = jobs.source_mixture(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.size for row in mixed_rows] == [10] * 300 + [0, 0, 4]
    assert [row.target for row in mixed_rows[:6]] == pytest.approx(
        [3004 / 12 * weight for weight in (1, 2, 3) * 2]
    )
    for row in mixed_rows[:6]:
        assert (
            abs(
                sum(other.taken for other in mixed_rows if other.source == row.source)
                - row.target
            )
            <= 20
        )
    assert all(
        row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in mixed_rows
    )
