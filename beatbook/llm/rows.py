"""Helpers for identifying rows and adding columns without column name collisions."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct, to_json, xxhash64
from pyspark.sql.types import BinaryType, BooleanType, DateType, NumericType, StringType

from beatbook.functions.values import quoted
from beatbook.operators.joins import broadcast_if_small
from beatbook.workspace import materialize

COPIES_PER_TASK = 1000
_HASHABLE_TYPES = (StringType, BinaryType, NumericType, BooleanType, DateType)


def columns(df: DataFrame) -> list[Column]:
    return [col(quoted(name)) for name in df.columns]


def digest(*values: Column) -> Column:
    """Return a 128-bit hash of ``values``. Spark's hash skips nulls, so each value's null flag is hashed too."""
    hash_inputs = [part for value in values for part in (value, value.isNull())]
    return struct(
        xxhash64(lit(1), *hash_inputs).alias("high"),
        xxhash64(lit(2), *hash_inputs).alias("low"),
    )


def row_digest(df: DataFrame) -> Column:
    """Return the :func:`digest` of all columns. Types that Spark cannot hash, such as maps, are hashed as JSON."""
    return digest(
        *(
            (
                column
                if isinstance(field.dataType, _HASHABLE_TYPES)
                else to_json(struct(column))
            )
            for column, field in zip(columns(df), df.schema)
        )
    )


def wrap_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct so that ``extra_cols`` can be added without name collisions."""
    return df.select(
        struct(*columns(df)).alias("row"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unwrap_row(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace any fields with the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in names), *extra_cols
    )


def with_position(df: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` in the row order of the source Parquet files, which a scan does not preserve.

    If ``df`` is not a file scan, it is materialized first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return with_position(materialize(df))
    indexed = wrap_row(df, file=metadata.file_path, index=metadata.row_index)
    # The unpartitioned window has only one row per file, the same size as the driver's file listing.
    offsets = (
        indexed.groupBy("file")
        .count()
        .selectExpr("file", "sum(count) OVER (ORDER BY file) - count AS start")
    )
    numbered = indexed.join(broadcast_if_small(offsets), "file").selectExpr(
        "row", "start + index AS position"
    )
    return unwrap_row(numbered, ["position"])


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a zero-based ``copy`` index. Large counts are split across tasks."""
    chunks = df.withColumn(
        "first", explode(expr(f"sequence(0L, copies - 1, {COPIES_PER_TASK}L)"))
    )
    copy_indices = expr(
        f"sequence(first, least(first + {COPIES_PER_TASK}, copies) - 1)"
    )
    return (
        chunks.repartition("key", "first")
        .withColumn("copy", explode(copy_indices))
        .drop("first", "copies")
    )


def with_copy_index(df: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index to distinguish rows with the same ``key``, which must be identical.

    ``duplicate_counts`` holds each duplicated ``key`` and its number of ``copies``. Only those rows are shuffled,
    and they are deduplicated map-side, so even a row that makes up a third of the table causes no skew.
    """
    indexed = df.withColumn("copy", lit(0).cast("long"))
    if duplicate_counts.isEmpty():
        return indexed
    duplicate_counts = broadcast_if_small(duplicate_counts.select("key", "copies"))
    duplicates = explode_copies(
        df.join(duplicate_counts, "key").dropDuplicates(["key"])
    )
    return indexed.join(duplicate_counts, "key", "anti").unionByName(duplicates)
