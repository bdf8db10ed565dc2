"""Broadcast and salting helpers for many-to-one joins with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from beatbook.functions.values import all_not_null
from beatbook.workspace import (
    get_cluster_parallelism,
    create_local_df,
    materialize_with_size,
)

BROADCAST_BYTES = 4 * 2**20
SALTS_PER_CORE = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input that is expected to be small, and broadcast it if it fits in ``BROADCAST_BYTES``."""
    materialized, size_bytes = materialize_with_size(df)
    return broadcast(materialized) if size_bytes <= BROADCAST_BYTES else materialized


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per key and that key's row count in ``weight``.

    ``lookup`` is broadcast if it is small enough. Otherwise rows with hot or null keys are salted by the
    ``spread_by`` column, and each hot key's lookup row is replicated per salt. Adaptive query execution alone
    is not enough: it does not split a hot key when the next step groups by that key.
    """
    materialized, size_bytes = materialize_with_size(lookup)
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(materialized.drop("weight")), list(on), how)

    num_salts = SALTS_PER_CORE * get_cluster_parallelism(rows.sparkSession)
    # Fewer than ``num_salts`` keys can each hold over ``1 / num_salts`` of the rows, which bounds the broadcast size.
    is_hot = f"weight > {materialized.selectExpr('coalesce(sum(weight), 0)').first()[0] // num_salts}L"
    hot_keys = broadcast(materialized.filter(is_hot).selectExpr(*on, "true AS _is_hot"))
    salt_expr = f"IF(_is_hot OR NOT {all_not_null(on)}, pmod(hash({spread_by}), {num_salts}), 0) AS _salt"
    salted_rows = rows.join(hot_keys, list(on), "left").selectExpr(
        *rows.columns, salt_expr
    )
    salted_lookup = materialized.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS _salt"
    ).drop("weight")
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides for an inner join on ``on`` and ``salt``, where ``lookup`` has few rows per key.

    ``rows`` with a hot key are salted by the ``spread_by`` column, and that key's ``lookup`` rows are replicated
    per salt. ``rows`` is scanned to count its keys, so it should be materialized.
    """
    num_salts = SALTS_PER_CORE * get_cluster_parallelism(rows.sparkSession)
    # As in skew_aware_join, there are fewer hot keys than salts, so they are safe to collect.
    hot_key_flags = (
        rows.groupBy(*on)
        .count()
        .filter(f"count > {rows.count() // num_salts}L")
        .selectExpr(*on, "true AS _is_hot")
    )
    hot_keys = broadcast(
        create_local_df(
            rows.sparkSession, hot_key_flags.collect(), hot_key_flags.schema
        )
    )
    salt_expr = f"IF(_is_hot, pmod(hash({spread_by}), {num_salts}), 0) AS salt"
    all_salts_expr = f"explode(sequence(0, IF(_is_hot, {num_salts - 1}, 0))) AS salt"
    return (
        rows.join(hot_keys, list(on), "left").selectExpr(*rows.columns, salt_expr),
        lookup.join(hot_keys, list(on), "left").selectExpr(
            *lookup.columns, all_salts_expr
        ),
    )
