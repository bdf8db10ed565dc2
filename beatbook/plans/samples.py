"""Incident sampling and the train/test split. Results are deterministic for the same seed and ids."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import sampling
from beatbook.operators.preparation import LABEL, filter_complete_rows
from beatbook.operators.sampling import SEED
from beatbook.sources import tables


def _read_complete_incidents(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return filter_complete_rows(tables.read_incidents(spark, data_dir)).selectExpr(
        "id", *columns
    )


def random_rows(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = SEED
) -> DataFrame:
    """Sample ``count`` incidents, with all columns, for a spot check."""
    return sampling.random_rows(tables.read_incidents(spark, data_dir), count, seed)


def map_point_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = SEED
) -> DataFrame:
    """Sample a fraction of incident coordinates for plotting on a map."""
    return sampling.bernoulli_sample(
        _read_complete_incidents(
            spark, data_dir, "latitude", "longitude", "primary_type"
        ),
        fraction,
        seed,
    )


def capped_sample(
    spark: SparkSession, data_dir: str, target: int = 1_000_000, seed: int = SEED
) -> DataFrame:
    """Downsample the complete incidents to about ``target`` rows for quick experiments."""
    return sampling.capped_sample(
        _read_complete_incidents(spark, data_dir, "year", "arrest"), target, seed
    )


def stratified_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = SEED
) -> DataFrame:
    """Sample exactly one in ``one_in`` of the complete incidents, stratified by ``arrest``."""
    return sampling.stratified_sample(
        _read_complete_incidents(spark, data_dir, "year", "arrest"),
        "arrest",
        one_in,
        seed,
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete incident's train/test split and cross-validation fold, as used by every model job."""
    return sampling.with_split(_read_complete_incidents(spark, data_dir, LABEL)).select(
        "id", "split", "fold", "label"
    )
