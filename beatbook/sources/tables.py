"""Readers for the input tables in a data folder, each using its declared schema.

A table is stored at ``<data_dir>/<name>.parquet`` as a single Parquet file or a folder of them. The raw extract
may instead be stored as CSV pages in ``<data_dir>/extract``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook import schema
from beatbook.sources import files, pages

SCHEMAS: dict[str, StructType] = {
    "incidents": schema.INCIDENTS,
    "incident_updates": schema.INCIDENT_UPDATES,
    "extract_lines": schema.EXTRACT_LINES,
    "holdout_scores": schema.HOLDOUT_SCORES,
    "area_boundaries": schema.AREA_BOUNDARIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read the table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a plain path to a single file, but accepts a glob matching a file or a folder.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_updates")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def find_pages_folder(spark: SparkSession, data_dir: str) -> str | None:
    """Return the folder of the extract's CSV pages, or None if the ``extract_lines`` table exists."""
    if files.exists(spark, table_path(data_dir, "extract_lines")):
        return None
    folder = f"{str(data_dir).rstrip('/')}/extract"
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"No extract has landed in {data_dir}")
    return folder


def extract_path(spark: SparkSession, data_dir: str) -> str:
    return find_pages_folder(spark, data_dir) or table_path(data_dir, "extract_lines")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = find_pages_folder(spark, data_dir)
    return (
        pages.read_pages(spark, folder)
        if folder
        else read_table(spark, data_dir, "extract_lines")
    )
