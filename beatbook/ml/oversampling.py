"""Balance two classes with SMOTE, interpolating between minority-class rows and their nearest neighbours.

Every random draw is a hash of the seed and the synthetic row number, and every sum is exact. The result is
therefore deterministic regardless of row order, cluster configuration or task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, struct

from beatbook.functions.hashing import UNIFORM_HASH_BITS, uniform_hash
from beatbook.operators.joins import broadcast_if_small, salt_hot_keys
from beatbook.operators.neighbours import find_nearest_neighbours
from beatbook.operators.ordering import with_row_numbers
from beatbook.workspace import materialize

NUM_NEIGHBOURS = 5
# Rows with different categories differ in two slots of their one-hot vectors.
MISMATCH_PENALTY = 2.0
_FIXED_POINT_SCALE = 2**62


def z_score_exprs(df: DataFrame, numeric_cols: Sequence[str]) -> list[str]:
    """Return a SQL z-score expression for each non-constant column, using the sample standard deviation.

    Floating-point sums are order-dependent, which could change how ties between neighbours are broken. To avoid
    this, columns are scaled to [0, 1] and summed in fixed point.
    """
    bounds_df = df.select(
        count("*"),
        *(
            array(F.min(name), F.max(name)).cast("array<double>")
            for name in numeric_cols
        ),
    )
    num_rows, *bounds = bounds_df.first()
    ranges = {
        name: (low, high - low)
        for name, (low, high) in zip(numeric_cols, bounds)
        if low != high
    }

    def power_sum(name: str, power: int) -> str:
        scaled_expr = "(({} - {!r}D) / {!r}D)".format(name, *ranges[name])
        return f"sum(CAST(bigint({' * '.join([scaled_expr] * power)} * {_FIXED_POINT_SCALE}D) AS DECIMAL(20)))"

    sums = df.selectExpr(
        "count(*)",
        *(f"array({power_sum(name, 1)}, {power_sum(name, 2)})" for name in ranges),
    ).first()
    expressions = []
    for (name, (low, width)), totals in zip(ranges.items(), sums[1:]):
        sum_values, sum_squares = (
            Fraction(int(total), _FIXED_POINT_SCALE) for total in totals
        )
        stddev = width * math.sqrt(
            (sum_squares - sum_values**2 / num_rows) / (num_rows - 1)
        )
        expressions.append(
            f"({name} - {low + width * float(sum_values / num_rows)!r}D) / {stddev!r}D"
        )
    return expressions


def generate_synthetic_rows(
    train_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    num_neighbours: int = NUM_NEIGHBOURS,
    seed: int = 42,
) -> DataFrame:
    """Generate enough minority-class rows to balance the 0/1 ``label``; none if that class has fewer than two rows.

    ``train_df`` must have a unique integer ``id`` and no nulls in ``numeric_cols``. Each synthetic row has a 1-based
    ``synthetic_no``, a ``base_id`` and a ``neighbour_id`` drawn from the base row's nearest same-class neighbours.
    All base rows are used equally often, to within one. Numeric values are interpolated towards the neighbour by the
    fraction ``gap``. All categorical values come from the closer row, so their combination always matches a real row.
    """
    num_positives, num_negatives = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    minority_label = float(num_positives < num_negatives)
    num_minority = min(num_positives, num_negatives)
    num_synthetic = abs(num_positives - num_negatives) if num_minority > 1 else 0
    minority_df = train_df.filter(
        (col("label") == minority_label) & lit(num_synthetic > 0)
    )
    feature_struct = struct(*categorical_cols, *numeric_cols)

    neighbours_df = (
        find_nearest_neighbours(
            minority_df,
            z_score_exprs(train_df, numeric_cols) or ["0"],
            categorical_cols,
            num_neighbours,
            MISMATCH_PENALTY,
        )
        .groupBy("id")
        .agg(expr("sort_array(collect_list(neighbour_id)) AS nearest"))
    )
    hashed_df = minority_df.select(
        "id",
        feature_struct.alias("base"),
        expr(uniform_hash("id", seed, "bases")).alias("luck"),
    )
    base_df = with_row_numbers(
        hashed_df.join(neighbours_df, "id"), ["luck", "id"], "base_no", first=0
    )
    pairs_df = materialize(
        train_df.sparkSession.range(num_synthetic)
        .selectExpr(
            "id + 1 AS synthetic_no", f"id % {max(num_minority, 1)}L AS base_no"
        )
        .join(broadcast_if_small(base_df), "base_no")
        .selectExpr(
            *("synthetic_no", "id AS base_id", "base"),
            f"nearest[int({uniform_hash('synthetic_no', seed, 'neighbour')} % size(nearest))] AS neighbour_id",
            f"{uniform_hash('synthetic_no', seed, 'gap')} / {2**UNIFORM_HASH_BITS}D AS gap",
        )
    )
    # Salt the join key to avoid skew: in a large group of duplicates, the first few are neighbours of all the rest.
    neighbour_features_df = minority_df.select(
        col("id").cast("long").alias("neighbour_id"), feature_struct.alias("other")
    )
    salted_pairs_df, salted_neighbours_df = salt_hot_keys(
        pairs_df, neighbour_features_df, ["neighbour_id"], spread_by="synthetic_no"
    )
    return salted_pairs_df.join(
        salted_neighbours_df, ["neighbour_id", "salt"]
    ).selectExpr(
        *(
            "synthetic_no",
            "base_id",
            "neighbour_id",
            "gap",
            f"{minority_label}D AS label",
        ),
        *(
            f"IF(gap < 0.5, base.{name}, other.{name}) AS {name}"
            for name in categorical_cols
        ),
        *(
            f"base.{name} + gap * (other.{name} - base.{name}) AS {name}"
            for name in numeric_cols
        ),
    )
