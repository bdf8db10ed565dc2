"""Readers and writers for directories of CSV, JSON Lines, Parquet and Avro files."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV dialect for all exports. Values may contain quotes, backslashes, line breaks and leading or trailing whitespace.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": "\\",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task to read.
CSV_ROWS_PER_FILE = 2_000_000


def _write_csv(df: DataFrame, path: str, rows_per_file: int) -> None:
    df.write.mode("overwrite").options(
        **CSV_DIALECT, quoteAll="true", maxRecordsPerFile=rows_per_file
    ).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, each with a header."""
    _write_csv(df, path, CSV_ROWS_PER_FILE)


def write_report(df: DataFrame, path: str, order_by: Sequence = ()) -> None:
    """Overwrite ``path`` with a single CSV file. The write runs in one task, so use it only for small results."""
    report_df = df.repartition(1)
    _write_csv(
        report_df.sortWithinPartitions(*order_by) if order_by else report_df,
        path,
        rows_per_file=0,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files in ``CSV_DIALECT``. Empty strings are read as null; malformed values raise an error."""
    return spark.read.schema(schema).options(**CSV_DIALECT, mode="FAILFAST").csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def _resolve_provider(spark: SparkSession, file_format: str) -> str:
    """Return the data source name for a format. Some Spark builds include Avro without registering its short name."""
    if file_format == "avro":
        try:
            spark.read.format("avro").schema("id INT").load([])
        except AnalysisException:
            return "org.apache.spark.sql.avro.AvroFileFormat"
    return file_format


def write_folder(
    df: DataFrame, path: str, file_format: str = "parquet", codec: str = "snappy"
) -> None:
    """Overwrite ``path`` with Parquet or Avro files."""
    df.write.mode("overwrite").format(
        _resolve_provider(df.sparkSession, file_format)
    ).option("compression", codec).save(path)


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    return (
        spark.read.format(_resolve_provider(spark, file_format))
        .schema(schema)
        .load(path)
    )


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Snappy-compressed Parquet and return a DataFrame that reads it back."""
    write_folder(df, path)
    return read_folder(df.sparkSession, path, df.schema)
