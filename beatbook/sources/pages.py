"""Read downloaded CSV pages as a table of numbered records, each of which may span multiple lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from beatbook.operators.records import assemble_records
from beatbook.workspace import materialize

_TEXT_WITH_POSITION_EXPRS = (
    "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
    "_metadata.file_block_start AS split_start",
    "value AS line",
)


def number_lines(text_df: DataFrame, first_line_id: int = 1) -> DataFrame:
    """Assign freshly read lines a per-file ``line_no`` and a global ``line_id``, ordering files by name.

    Large files are still read in parallel splits. Spark assigns consecutive IDs within each split, and the
    line counts of the preceding splits convert those IDs to positions. The lines are materialized first
    because ``monotonically_increasing_id`` is non-deterministic.
    """
    lines_df = materialize(text_df.withColumn("read_no", monotonically_increasing_id()))
    global_running_total = "sum(size) OVER (ORDER BY file_name, split_start)"
    file_running_total = "sum(size) OVER (PARTITION BY file_name ORDER BY split_start)"
    split_offsets_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(expr("min(read_no) AS first_read_no"), expr("count(*) AS size"))
        .selectExpr(
            "file_name",
            "split_start",
            f"{global_running_total} - size - first_read_no + {first_line_id}L AS to_line_id",
            f"{file_running_total} - size - first_read_no + 1 AS to_line_no",
        )
    )
    return lines_df.join(
        materialize(split_offsets_df), ["file_name", "split_start"]
    ).selectExpr(
        "read_no + to_line_id AS line_id",
        "file_name",
        "read_no + to_line_no AS line_no",
        "line",
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a directory of pages or a single file. Only line feeds are treated as line separators."""
    return assemble_records(
        number_lines(
            spark.read.text(path, lineSep="\n").selectExpr(*_TEXT_WITH_POSITION_EXPRS)
        )
    )


def stream_pages(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the lines of pages that land in ``folder``. Apply :func:`number_lines` to each micro-batch."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder, lineSep="\n").selectExpr(*_TEXT_WITH_POSITION_EXPRS)
