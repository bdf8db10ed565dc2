"""Running totals computed in parallel, regardless of group size.

An ordered window processes each group in a single task. To avoid that, the ordering column is split into
quantile buckets. Each bucket of a group is summed by its own task, offset by the total of the preceding
buckets.
"""

import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, monotonically_increasing_id, shiftright

from beatbook.workspace import get_cluster_parallelism, create_local_df, materialize

BUCKETS_PER_CORE = 8
SAMPLES_PER_BUCKET = 30
# monotonically_increasing_id stores the row index in this many low bits, and the partition id in the upper bits.
ROW_BITS = 33


def estimate_range_bounds(df: DataFrame, column: str) -> list[float]:
    """Estimate the boundaries that split ``column`` into buckets of roughly equal size.

    As in range partitioning, they come from a few samples per bucket and affect only load balance.
    """
    num_buckets = BUCKETS_PER_CORE * get_cluster_parallelism(df.sparkSession)
    fraction = min(num_buckets * SAMPLES_PER_BUCKET / max(df.count(), 1), 1.0)
    sample = (
        df.selectExpr(f"CAST({column} AS DOUBLE) + 0D")
        .sample(fraction, seed=0)
        .toArrow()[0]
        .to_pylist()
    )
    values = sorted(value for value in sample if math.isfinite(value))
    return sorted(set(values[:: max(len(values) // num_buckets, 1)])) or [0.0]


def with_cumulative_sums(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    amounts: Sequence[str],
    bounds: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add ``<amount>_so_far`` and ``<amount>_total`` for each amount, partitioned by ``groups`` and ordered by ``order``.

    ``order`` must be numeric, non-null and unique within a group. ``so_far`` includes the current row.
    """
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf],
        inputCol="_at",
        outputCol="_cut",
        handleInvalid="keep",
    )
    bucketed = bucketizer.transform(
        df.selectExpr("*", f"CAST({order} AS DOUBLE) + 0D AS _at")
    )
    bucketed = bucketed.selectExpr(
        *df.columns, "CAST(_cut AS INT) AS _slice", "false AS _carried"
    )

    direction = "DESC" if descending else "ASC"
    partition_clause = f"PARTITION BY {', '.join(groups)}" if groups else ""
    preceding_window = f"{partition_clause} ORDER BY _slice {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucket_offsets = (
        bucketed.groupBy(*groups, "_slice")
        .agg(*(F.expr(f"sum({amount}) AS _{amount}") for amount in amounts))
        .selectExpr(
            *groups,
            "_slice",
            "true AS _carried",
            *(
                f"coalesce(sum(_{amount}) OVER ({preceding_window}), 0) AS {amount}"
                for amount in amounts
            ),
            *(
                f"sum(_{amount}) OVER ({partition_clause}) AS _{amount}_total"
                for amount in amounts
            ),
        )
    )

    # Union each bucket's offset in as its first row, which avoids a join and treats null group keys like any other.
    running_window = (
        f"PARTITION BY {', '.join([*groups, '_slice'])} ORDER BY _carried DESC, {order} {direction}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    return (
        bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
        .selectExpr(
            *df.columns,
            "_carried",
            *(
                f"sum({amount}) OVER ({running_window}) AS {amount}_so_far"
                for amount in amounts
            ),
            *(
                f"first(_{amount}_total) OVER ({running_window}) AS {amount}_total"
                for amount in amounts
            ),
        )
        .filter("NOT _carried")
        .drop("_carried")
    )


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    amounts: dict[str, str],
    descending: bool = False,
) -> DataFrame:
    """Return one row per group and distinct ``order`` value, with running totals of the aggregates in ``amounts``.

    ``df`` is scanned once. Ties are pre-aggregated before the shuffle, so a heavily skewed value costs no
    more than any other.
    """
    agg_exprs = (F.expr(f"{expr} AS {name}") for name, expr in amounts.items())
    aggregated = materialize(df.groupBy(*groups, order).agg(*agg_exprs))
    return with_cumulative_sums(
        aggregated,
        groups,
        order,
        list(amounts),
        estimate_range_bounds(aggregated, order),
        descending,
    )


def with_offsets(
    df: DataFrame, partition_column: str, totals: dict[int, int], output_column: str
) -> DataFrame:
    """Add ``output_column``: the sum of ``totals`` over all preceding partitions. There is one partition per task."""
    partition_ids = sorted(totals)
    offsets = zip(
        partition_ids,
        itertools.accumulate(
            (totals[partition_id] for partition_id in partition_ids), initial=0
        ),
    )
    return df.join(
        broadcast(
            create_local_df(
                df.sparkSession,
                offsets,
                f"{partition_column} BIGINT, {output_column} BIGINT",
            )
        ),
        partition_column,
    )


def range_sort(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort ``df`` globally using range partitioning, letting Spark choose the number of partitions."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def with_row_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    output_column: str,
    first: int = 1,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order``, using a single shuffle.

    Sorted rows are numbered within each partition, and the sizes of preceding partitions are added on read.
    ``keep`` materializes the sorted rows; with a checkpoint, the result also preserves the sort order.
    """
    indexed = keep(
        range_sort(df, order).withColumn("_place", monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_part", shiftright("_place", ROW_BITS))
    partition_sizes = dict(indexed.groupBy("_part").count().collect())
    row_number_expr = (
        f"_offset + (_place & {2**ROW_BITS - 1}L) + {first} AS {output_column}"
    )
    return with_offsets(indexed, "_part", partition_sizes, "_offset").selectExpr(
        row_number_expr, *df.columns
    )
