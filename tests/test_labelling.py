import math
import random
from collections import Counter

import pytest

from beatbook.ml import active
from beatbook.plans import labelling
from beatbook.sources import formats
from beatbook.workspace import create_local_df
from tests.builders import make_incident, update
from tests.comparing import assert_same_rows, connect

POOL_SCHEMA = "id BIGINT, code STRING, probability DOUBLE, picked_round INT"


def read_learning_curves(spark, out):
    points = formats.read_csv(
        spark, f"{out}/learning_curves", labelling.LEARNING_CURVES_SCHEMA
    ).collect()
    return {point[:2]: point for point in points}


def test_batch_favours_uncertainty_and_code_diversity_and_skips_well_labelled_codes(
    spark,
):
    specs = (
        [("hot", 0.5, None)] * 300
        + [("small", 0.45, None)] * 30
        + [("small", 0.02, None)] * 30
    )
    specs += [("settled", 0.5, None)] * 30 + [("settled", 0.5, 1)] * 400
    pool = create_local_df(
        spark, [(id, *spec) for id, spec in enumerate(specs)], POOL_SCHEMA
    ).repartition(3)
    queue = active.build_labelling_queue(pool, active.by_disagreement, 30).collect()
    counts = Counter((row.code, row.probability) for row in queue)
    assert sorted(row.queue_no for row in queue) == list(range(1, 31))
    assert (
        counts.keys() == {("hot", 0.5), ("small", 0.45)}
        and counts["hot", 0.5] > counts["small", 0.45] > 2
    )
    assert {
        row.id
        for row in active.build_labelling_queue(pool, active.at_random, 999).collect()
    } == set(range(390))


@pytest.mark.training
def test_active_learning_respects_label_budget_and_learns_new_codes(
    spark, medium_dir, out
):
    result = labelling.active_learning_run(spark, medium_dir, out).toPandas()
    with connect(medium_dir) as connection:
        new_code_rows = connection.sql("""
            SELECT id, arrest::DOUBLE FROM incidents WHERE date + latitude + longitude IS NOT NULL
            QUALIFY count(*) FILTER (WHERE year < 2005) OVER (PARTITION BY coalesce(iucr, 'Unknown')) = 0
        """).fetchall()
    queued = (
        spark.read.csv(f"{out}/queues", header=True)
        .selectExpr("strategy", "bigint(id)", "round")
        .collect()
    )
    assert sorted(queued) == sorted(
        result[["strategy", "id", "picked_round"]].dropna().itertuples(index=False)
    )

    for strategy, rows in result.groupby("strategy"):
        pool = rows[rows.split == "train"]
        test = rows[rows.split == "test"]
        assert (
            sorted(zip(rows.id, rows.label)) == sorted(new_code_rows)
            and test.picked_round.isna().all()
        )
        assert Counter(pool.picked_round.dropna()) == dict.fromkeys(
            range(1, 6), math.ceil(len(pool) / 20)
        )
        assert read_learning_curves(spark, out)[strategy, 5].brier == pytest.approx(
            ((test.probability - test.label) ** 2).mean()
        )

    active_df = result[result.strategy == "active"]
    confidence = (active_df.start_probability - 0.5).abs()
    assert (
        confidence[active_df.picked_round == 1].mean()
        < 0.7 * confidence[active_df.split == "train"].mean()
    )
    assert ((active_df.probability - active_df.label) ** 2).sum() < (
        (active_df.start_probability - active_df.label) ** 2
    ).sum()
    assert (
        len(read_learning_curves(spark, out)) == 12
        and read_learning_curves(spark, out)["active", 5].auc_roc > 0.75
    )


@pytest.mark.training
def test_active_learning_outperforms_random_sampling_without_label_leakage(
    spark, data, out
):
    # Most new incidents have an offence type that never leads to an arrest. For the rest, the code sets the label.
    rng, rows = random.Random(0), []
    for id in range(2400):
        is_new = id >= 400
        is_no_arrest_type = rng.random() < 0.8
        code = rng.randrange(12)
        arrest = not is_no_arrest_type and (
            code % 2 == 0 if is_new else rng.random() < 0.5
        )
        offence = {
            "primary_type": str(is_no_arrest_type),
            "iucr": f"{is_new}{is_no_arrest_type}{code if is_new and not is_no_arrest_type else ''}",
        }
        rows.append(
            make_incident(id, year=2020 if is_new else 2001, arrest=arrest, **offence)
        )
    first = (
        labelling.active_learning_run(spark, data(incidents=rows), out, rounds=2)
        .drop("label")
        .collect()
    )
    assert (
        read_learning_curves(spark, out)["active", 2].brier
        < 0.5 * read_learning_curves(spark, out)["random", 2].brier
    )

    unselected_ids = {row.id for row in first} - {
        row.id for row in first if row.picked_round
    }
    flipped = [
        row | {"arrest": row["arrest"] != (row["id"] in unselected_ids)} for row in rows
    ]
    second = (
        labelling.active_learning_run(spark, data(incidents=flipped), rounds=2)
        .drop("label")
        .collect()
    )
    assert_same_rows([row[:4] for row in second], [row[:4] for row in first])
    assert [row.probability for row in sorted(second)] == pytest.approx(
        [row.probability for row in sorted(first)]
    )


def test_next_queue_selects_new_codes_from_feed_and_updates_as_labels_arrive(
    spark, data, tmp_path, out
):
    incidents = [make_incident(id, iucr="old", arrest=id % 2 == 0) for id in range(40)]
    feed = [
        update(id, id, iucr="common" if id < 160 else "rare") for id in range(100, 180)
    ]
    ineligible = [
        update(1, 1, iucr="old"),
        update(2, None, iucr="rare"),
        update(3, 3, iucr="rare", latitude=None),
    ]
    data_dir = data(
        incidents=incidents,
        incident_updates=feed + feed[:9] + ineligible + [update(200, 179, iucr="old")],
    )
    first = (
        labelling.next_labelling_queue(spark, data_dir, out, one_in=1)
        .orderBy("queue_no")
        .collect()
    )
    assert (
        sorted(row.id for row in first) == list(range(100, 179))
        and first[0].code == "common"
    )
    assert [row.queue_no for row in first] == list(range(1, 80))

    labels = [f"{id},true" for id in range(100, 140)]
    (tmp_path / "answers.csv").write_text(
        "\n".join(["id,arrest", *labels, "140,", "141,true", "141,false", "7,true"])
    )
    second = labelling.next_labelling_queue(
        spark, data_dir, out, f"{tmp_path}/answers.csv", one_in=1
    ).collect()
    assert (
        sorted(row.id for row in second) == list(range(140, 179))
        and min(second).code == "rare"
    )
    assert all(row.probability > 0.8 for row in second if row.code == "common")
    assert sorted(
        formats.read_csv(spark, f"{out}/queue", labelling.QUEUE_SCHEMA).collect()
    ) == sorted(second)


def test_empty_feed_produces_empty_queue(spark, empty_dir):
    assert labelling.next_labelling_queue(spark, empty_dir).collect() == []


def test_active_learning_handles_exhausted_pool_no_known_codes_and_empty_input(
    spark, data, empty_dir
):
    rows = [make_incident(id, iucr=str(id % 2), arrest=id % 2 == 0) for id in range(40)]
    result = labelling.active_learning_run(
        spark, data(incidents=rows), rounds=2, one_in=1
    ).collect()
    assert len(result) == 80 and all(
        row.picked_round == {"train": 1, "test": None}[row.split] for row in result
    )
    assert all(
        row.start_probability == 0.5 and (row.probability > 0.5) == row.label
        for row in result
    )
    assert labelling.active_learning_run(spark, empty_dir).collect() == []
