"""Data quality checks and profiling jobs for the incidents table."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import quality, sketches
from beatbook.sources import formats, tables
from beatbook.workspace import output_folder


def staging_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals, class balance, null rates, the latest years, the top offence types and the coordinate bounds."""
    return quality.validation_report(tables.read_incidents(spark, data_dir))


def quality_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the single-row snapshot of totals, null counts and year coverage."""
    path = f"{output_folder(spark, output_dir, 'quality_snapshot')}/quality_snapshot"
    return formats.store(quality.snapshot(tables.read_incidents(spark, data_dir)), path)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's data type, null count, empty string count and exact distinct count."""
    return quality.profile_columns(tables.read_incidents(spark, data_dir))


def bounding_box_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents inside and outside the city's bounding box per year, to detect geocoding failures."""
    return quality.position_check(tables.read_incidents(spark, data_dir), ["year"])


def table_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-year checksum that other systems can reproduce, to verify that two copies of the table match."""
    return quality.checksum(tables.read_incidents(spark, data_dir), ["year"])


def repeated_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case numbers duplicated across several ids, and flag those with conflicting arrest labels."""
    return quality.repeated_cases(tables.read_incidents(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cases, blocks and coordinate pairs, per year and overall."""
    cols_by_metric = {
        "cases": ["case_number"],
        "blocks": ["block"],
        "points": ["latitude", "longitude"],
    }
    return sketches.distinct_counts(
        tables.read_incidents(spark, data_dir), "year", cols_by_metric
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of the four coordinate columns, for incidents with and without an arrest."""
    feature_cols = ["latitude", "longitude", "x_coordinate", "y_coordinate"]
    return sketches.approx_percentiles(
        tables.read_incidents(spark, data_dir), feature_cols, by="arrest"
    )


def approx_top_blocks(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the blocks that account for at least ``share`` of all incidents, without counting every block."""
    return sketches.heavy_hitters(
        tables.read_incidents(spark, data_dir), "block", share
    )
