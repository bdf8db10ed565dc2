"""Approximate aggregates with error bounds, for tables too large to profile exactly on every run.

Each scans every row in its input partition and shuffles only summaries. These are merged in two stages, within
shards and then across shards, so no task receives a summary from every partition and task retries stay cheap.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.functions.values import all_not_null, literal
from beatbook.operators import metrics
from beatbook.workspace import materialize

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# A frequent-items sketch with M counters is off by at most 3.5 / M of all rows.
FREQUENT_ITEMS_ERROR_FACTOR = 3.5
AUC_BIN_COUNTS = (2**13, 2**20)
NUM_SHARDS = 32


def _assign_shards(df: DataFrame) -> DataFrame:
    """Add a shard id as ``lane``. Shard assignment does not affect a merged sketch's error bound."""
    return df.selectExpr("*", f"spark_partition_id() % {NUM_SHARDS} AS lane")


def distinct_counts(
    df: DataFrame, period: str, column_sets: dict[str, Sequence[str]]
) -> DataFrame:
    """Estimate distinct counts per period and for 'all'; ``column_sets`` maps output names to the columns to count.

    Values are hashed first because the sketch ignores empty strings and does not support composite values.
    """
    hash_exprs = {
        name: f"IF({all_not_null(columns)}, xxhash64({', '.join(columns)}), NULL)"
        for name, columns in column_sets.items()
    }
    sketches = (
        _assign_shards(
            df.select(
                period,
                *{column for columns in column_sets.values() for column in columns}
                - {period},
            )
        )
        .groupBy(period, "lane")
        .agg(
            expr("count(*) AS row_count"),
            *(
                expr(f"hll_sketch_agg({hash_expr}, {HLL_BITS}) AS {name}")
                for name, hash_expr in hash_exprs.items()
            ),
        )
    )
    default_total = df.sparkSession.sql("SELECT 'all' AS period, 0L AS row_count")
    return (
        sketches.selectExpr(
            "*",
            f"explode(array(coalesce(CAST({period} AS STRING), 'null'), 'all')) AS period",
        )
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            expr("sum(row_count) AS row_count"),
            *(
                expr(f"hll_sketch_estimate(hll_union_agg({name}, true)) AS {name}")
                for name in column_sets
            ),
        )
    )


def approx_percentiles(
    df: DataFrame, features: Sequence[str], by: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature per group, with relative rank error at most ``rank_error``.

    Each shard is summarized by evenly spaced, equally weighted quantiles. Half of the error budget goes to
    estimating those quantiles and half to their spacing.
    """
    num_quantiles = math.ceil(2 / rank_error)
    levels_expr = f"array({', '.join(f'{i / num_quantiles!r}D' for i in range(1, num_quantiles + 1))})"
    feature_structs = ", ".join(
        f"named_struct('feature', {literal(feature)}, 'lane_count', count({feature}), 'points',"
        f" percentile_approx(CAST({feature} AS DOUBLE), {levels_expr}, {num_quantiles}))"
        for feature in features
    )
    return (
        _assign_shards(df.select(by, *features))
        .groupBy(by, "lane")
        .agg(expr(f"array({feature_structs}) AS features"))
        .selectExpr(by, "inline(features)")
        .selectExpr(by, "feature", "lane_count", "explode(points) AS point")
        .groupBy("feature", by, "point")
        .agg(expr("sum(lane_count) AS weight"))
        .selectExpr(
            "*",
            f"sum(weight) OVER (PARTITION BY feature, {by} ORDER BY point) AS so_far",
        )
        .selectExpr("*", f"sum(weight) OVER (PARTITION BY feature, {by}) AS total")
        .selectExpr(
            "*",
            "(so_far - weight) * 100 div total + 1 AS first",
            "least(so_far * 100 div total, 99) AS last",
        )
        .filter("first <= last")
        .selectExpr(
            *("feature", by, "explode(sequence(int(first), int(last))) AS percentile"),
            *(f"total div {num_quantiles} AS value_count", "point AS estimate"),
        )
    )


def heavy_hitters(df: DataFrame, column: str, min_support: float = 0.001) -> DataFrame:
    """Find every value in at least a ``min_support`` fraction of the non-null rows, and none below half of that.

    The sketch's error is bounded by ``min_support / 8``, and the reporting threshold is ``0.75 * min_support``.
    """
    num_counters = math.ceil(8 * FREQUENT_ITEMS_ERROR_FACTOR / min_support)
    agg_exprs = expr(
        f"approx_top_k_accumulate({column}, {num_counters}) AS sketch"
    ), expr("count(*) AS rows")
    shard_sketches = (
        _assign_shards(df.select(column).filter(f"{column} IS NOT NULL"))
        .groupBy("lane")
        .agg(*agg_exprs)
        .drop("lane")
    )
    # approx_top_k_combine requires at least one sketch, so always include an empty one.
    return (
        shard_sketches.union(df.limit(0).agg(*agg_exprs))
        .selectExpr(
            f"approx_top_k_combine(sketch, {num_counters}) AS sketch",
            "sum(rows) AS total_rows",
        )
        .selectExpr(
            f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}) AS top",
            "total_rows",
        )
        .selectExpr(f"inline(top) AS ({column}, estimated_count)", "total_rows")
        .filter(f"estimated_count >= {0.75 * min_support!r}D * total_rows")
    )


def _compute_binned_auc(scores: DataFrame, num_bins: int) -> DataFrame:
    """Compute AUC-ROC and AUC-PR with each bin treated as a tie, and bound the error from ordering within bins."""
    cumulative_window = "PARTITION BY model ORDER BY bin DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    best_precision = "try_divide(pos_so_far, pos_so_far + neg_so_far - neg)"
    worst_precision = "try_divide(pos_so_far - pos, pos_so_far - pos + neg_so_far)"
    roc_error_bound = "try_divide(sum(IF(mixed, pos / 2D * neg, 0D)), CAST(max(pos_total) AS DOUBLE) * max(neg_total))"
    pr_error_bound = f"try_divide(sum(IF(mixed, pos * ({best_precision} - {worst_precision}), 0D)), max(pos_total))"
    return (
        scores.groupBy("model", expr(f"floor(probability * {num_bins}) AS bin"))
        .agg(
            *(
                expr(f"{count_expr} AS {name}")
                for name, count_expr in metrics.CLASS_COUNTS.items()
            ),
            expr("min(probability) < max(probability) AS mixed"),
        )
        .selectExpr(
            "*",
            *(
                f"sum({name}) OVER ({cumulative_window}) AS {name}_so_far"
                for name in metrics.CLASS_COUNTS
            ),
            *(
                f"sum({name}) OVER (PARTITION BY model) AS {name}_total"
                for name in metrics.CLASS_COUNTS
            ),
        )
        .groupBy("model")
        .agg(
            expr("sum(pos + neg) AS row_count"),
            expr("sum(pos) AS positives"),
            expr(f"{metrics.AUC_ROC_EXPR} AS auc_roc"),
            expr(
                f"IF({metrics.HAS_BOTH_CLASSES}, {metrics.auc_pr_expr()}, NULL) AS auc_pr"
            ),
            expr(
                f"IF({metrics.HAS_BOTH_CLASSES}, greatest({roc_error_bound}, {pr_error_bound}), 0D) AS slack"
            ),
        )
    )


def bounded_auc(scores: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Estimate AUC-ROC and AUC-PR per model from a score histogram, guaranteed to be within ``tolerance``.

    One pass is usually enough. Models whose scores are concentrated in a few bins are retried with a finer
    histogram, then fall back to the exact computation if the error bound still exceeds the tolerance.
    """
    columns = ["model", "row_count", "positives", "auc_roc", "auc_pr"]
    exceeds_tolerance = f"slack > {tolerance!r}D"
    pending_scores = metrics.scored(scores)
    results = []
    for num_bins in AUC_BIN_COUNTS:
        estimates = materialize(_compute_binned_auc(pending_scores, num_bins))
        results.append(estimates.filter(f"NOT {exceeds_tolerance}").select(*columns))
        models_to_refine = estimates.filter(exceeds_tolerance)
        if models_to_refine.isEmpty():
            break
        pending_scores = pending_scores.join(models_to_refine, "model", "semi")
    else:
        results.append(metrics.evaluate(pending_scores).select(*columns))
    return reduce(DataFrame.union, results)
