"""Count and index several categorical columns at once by unpivoting them to ``column_name`` and ``category``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from beatbook.functions.values import literal
from beatbook.operators.joins import skew_aware_join
from beatbook.operators.ordering import with_row_numbers
from beatbook.workspace import create_local_df


def unpivot_categories(
    df: DataFrame, columns: dict[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``df`` to one row per input row and entry of ``columns``, which maps names to SQL string expressions."""
    stack_args = ", ".join(f"{literal(name)}, {expr}" for name, expr in columns.items())
    return df.selectExpr(
        *keep, f"stack({len(columns)}, {stack_args}) AS (column_name, category)"
    )


def count_categories(
    df: DataFrame, columns: dict[str, str], by: Sequence[str] = ()
) -> DataFrame:
    return (
        unpivot_categories(df, columns, by)
        .groupBy("column_name", "category", *by)
        .agg(F.expr("count(*) AS row_count"))
    )


def index_categories(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Index each column's non-null categories from 0 by descending frequency, breaking ties by code point.

    The sort is range-partitioned, so it scales to high-cardinality columns.
    """
    counts = count_categories(df, columns).filter("category IS NOT NULL")
    ranked = with_row_numbers(
        counts, ["column_name", desc("row_count"), "category"], "place"
    )
    # Safe to broadcast: there is only one row per column.
    offsets = create_local_df(
        df.sparkSession,
        ranked.groupBy("column_name").min("place").collect(),
        "column_name STRING, first_place BIGINT",
    )
    return ranked.join(broadcast(offsets), "column_name").selectExpr(
        *counts.columns, "CAST(place - first_place AS INT) AS category_no"
    )


def get_cardinalities(index: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the number of categories in ``index`` for each column."""
    return dict.fromkeys(columns, 0) | dict(
        index.groupBy("column_name").count().collect()
    )


def with_category_indices(
    df: DataFrame, index: DataFrame, columns: Sequence[str], spread_by: str
) -> DataFrame:
    """Add ``<column>_no`` for each string column by joining to ``index``. Unseen categories map to null."""
    for column in columns:
        column_index = index.filter(col("column_name") == column)
        lookup = column_index.selectExpr(
            f"category AS {column}",
            f"category_no AS {column}_no",
            "row_count AS weight",
        )
        df = skew_aware_join(df, lookup, [column], "left", spread_by)
    return df
