import math
from collections import Counter

import pytest

from beatbook.operators import sampling
from beatbook.operators.preparation import filter_complete_rows
from beatbook.plans import samples
from beatbook.sources import tables


def ids(df):
    return sorted(row.id for row in df.select("id").collect())


def assert_proportional(population, sample, column, fraction):
    sample_counts = Counter(row[column] for row in sample)
    for value, count in Counter(row[column] for row in population).items():
        assert (
            abs(sample_counts[value] - fraction * count)
            <= 5 * math.sqrt(fraction * count) + 3
        )


@pytest.fixture(scope="module")
def population(spark, medium_dir):
    return filter_complete_rows(tables.read_incidents(spark, medium_dir)).collect()


@pytest.mark.parametrize(
    "sample",
    [
        lambda df, seed: sampling.random_rows(df, 5, seed),
        lambda df, seed: sampling.bernoulli_sample(df, 0.1, seed),
        lambda df, seed: sampling.capped_sample(df, 100, seed),
        lambda df, seed: sampling.stratified_sample(df, "arrest", 10, seed),
    ],
)
def test_samples_depend_on_seed_but_not_partitioning(spark, odd_dir, sample):
    incidents_df = tables.read_incidents(spark, odd_dir)
    assert (
        ids(sample(incidents_df, 1))
        == ids(sample(incidents_df.repartition(5), 1))
        != ids(sample(incidents_df, 2))
    )


def test_random_rows_returns_unmodified_incidents_up_to_table_size(
    spark, odd_dir, empty_dir
):
    sample_df = samples.random_rows(spark, odd_dir)
    assert (
        len(set(ids(sample_df))) == 5
        and sample_df.exceptAll(tables.read_incidents(spark, odd_dir)).isEmpty()
    )
    assert (
        samples.random_rows(spark, odd_dir, count=10_000).count()
        == tables.read_incidents(spark, odd_dir).count()
    )
    assert samples.random_rows(spark, empty_dir).isEmpty()


def test_map_sample_is_proportional_by_primary_type(spark, medium_dir, population):
    assert_proportional(
        population,
        samples.map_point_sample(spark, medium_dir).collect(),
        "primary_type",
        0.01,
    )


def test_capped_sample_downsamples_only_above_cap(
    spark, medium_dir, empty_dir, population
):
    assert samples.capped_sample(spark, medium_dir).count() == len(population)
    assert samples.capped_sample(spark, empty_dir).isEmpty()
    sample = samples.capped_sample(spark, medium_dir, target=3000).collect()
    for column in ("arrest", "year"):
        assert_proportional(population, sample, column, 3000 / len(population))


def test_stratified_sample_has_exact_class_sizes(
    spark, medium_dir, empty_dir, population
):
    sample = samples.stratified_sample(spark, medium_dir).collect()
    class_counts = Counter(row.arrest for row in population)
    assert Counter(row.arrest for row in sample) == {
        label: math.ceil(n / 10) for label, n in class_counts.items()
    }
    assert len({row.id for row in sample}) == len(sample)
    assert_proportional(population, sample, "year", 0.1)
    assert samples.stratified_sample(spark, empty_dir).isEmpty()


def test_exact_sample_handles_null_and_tiny_strata(spark):
    df = spark.range(300_000).selectExpr(
        "id", "CASE WHEN id = 0 THEN 'one' WHEN id % 3 = 0 THEN 'third' END AS stratum"
    )
    counts_df = (
        sampling.exact_sample(df, "12345", ["stratum"]).groupBy("stratum").count()
    )
    assert dict(counts_df.collect()) == {"one": 1, "third": 12345, None: 12345}


@pytest.mark.parametrize(
    ("size", "expected"), [("0", 0), ("1", 1), ("n - 1", 999), ("5000", 1000)]
)
def test_exact_sample_size_without_strata(spark, size, expected):
    assert sampling.exact_sample(spark.range(1000), size).count() == expected
