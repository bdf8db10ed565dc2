import itertools

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from beatbook.functions.values import percent
from beatbook.operators import metrics, ordering
from beatbook.plans import evaluation
from beatbook.sources import formats, tables
from tests.builders import score


def test_model_comparison_matches_known_values(spark, data, out):
    pairs = [
        (0.9, 1),
        (0.8, 1),
        (0.8, 0),
        (0.6, 0),
        (0.4, 1),
        (0.3, 0),
        (0.2, 0),
        (0.1, 0),
    ]
    data_dir = data(
        holdout_scores=[
            score(id, label, probability)
            for id, (probability, label) in enumerate(pairs)
        ]
    )
    comparison = evaluation.model_comparison(spark, data_dir, out)
    [row] = comparison.collect()
    assert (row.auc_roc, row.auc_pr, row.accuracy, row.f1) == pytest.approx(
        (0.833333, 0.794444, 0.625, 0.630952), abs=1e-6
    )
    assert formats.read_csv(
        spark, f"{out}/model_comparison", comparison.schema
    ).collect() == [row]


def test_metrics_match_mllib(spark, medium_dir):
    scores = metrics.scored(tables.holdout_scores(spark, medium_dir)).selectExpr(
        "*", f"{metrics.prediction()} AS prediction"
    )
    for row in metrics.evaluate(scores).collect():
        model_df = scores.filter(scores.model == row.model)
        aucs = (
            BinaryClassificationEvaluator(
                rawPredictionCol="probability", metricName=name, numBins=0
            ).evaluate(model_df)
            for name in ("areaUnderROC", "areaUnderPR")
        )
        threshold_metrics = (
            MulticlassClassificationEvaluator(metricName=name).evaluate(
                model_df.drop("probability")
            )
            for name in ("accuracy", "f1")
        )
        assert (row.auc_roc, row.auc_pr, row.accuracy, row.f1) == pytest.approx(
            (*aucs, *threshold_metrics), abs=1e-12
        )


def test_percent_rounds_half_up_exactly(spark):
    percentages = spark.range(1).selectExpr(
        percent("23", "160"), percent("201", "20000"), percent("0", "0")
    )
    assert tuple(percentages.first()) == (14.38, 1.01, None)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("cuts", [[0.0], [-1e9, 3.0, 3.5, 40.0, 1e9]])
def test_cumulative_sums_are_independent_of_range_bounds(spark, cuts, descending):
    df = spark.range(-20, 60).selectExpr(
        "nullif(pmod(id, 3), 0) AS part", "id", "id * id AS amount"
    )
    rows = ordering.with_cumulative_sums(
        df, ["part"], "id", ["amount"], cuts, descending
    ).collect()
    assert len(rows) == 80
    for partition_key in (None, 1, 2):
        group = sorted(
            (row for row in rows if row.part == partition_key),
            key=lambda row: row.id,
            reverse=descending,
        )
        assert [row.amount_so_far for row in group] == list(
            itertools.accumulate(row.amount for row in group)
        )
        assert {row.amount_total for row in group} == {group[-1].amount_so_far}


def test_range_bounds_split_tightly_clustered_values_into_many_partitions(spark):
    df = spark.range(100_000).selectExpr("0.5D + id * 1e-15 AS value")
    offsets = [
        0,
        *(
            (bound - 0.5) / 1e-15
            for bound in ordering.estimate_range_bounds(df, "value")
        ),
        100_000,
    ]
    assert max(end - start for start, end in itertools.pairwise(offsets)) < 100_000 / 32
