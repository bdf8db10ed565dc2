"""Deterministic sampling and splitting by key hash, independent of row order, file layout and task retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from beatbook.functions.hashing import UNIFORM_HASH_BITS, uniform_hash, salted_hash
from beatbook.operators.joins import skew_aware_join

SEED = 42
TRAIN_PERCENT = 80
NUM_FOLDS = 3
_HISTOGRAM_BITS = 16


def random_rows(
    df: DataFrame, count: int, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Sample exactly ``count`` rows. Intended for small previews."""
    return df.orderBy(expr(uniform_hash(key, seed, "rows")), key).limit(count)


def bernoulli_sample(
    df: DataFrame, fraction: float, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Sample each row independently with probability ``fraction``."""
    return df.filter(
        f"{uniform_hash(key, seed, 'fraction')} < {int(fraction * 2**UNIFORM_HASH_BITS)}L"
    )


def capped_sample(
    df: DataFrame, target: int, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Sample approximately ``target`` rows, or return all rows if there are at most ``target``."""
    row_count = df.count()
    return (
        df
        if row_count <= target
        else bernoulli_sample(df, target / row_count, seed, key)
    )


def _join_stratum_stats(df: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """Add the columns of ``stats``, which has one row per stratum with its row count as ``weight``."""
    if "_stratum" in df.columns:
        return skew_aware_join(df, stats, ["_stratum"], "inner", spread_by=key)
    stats_row = stats.drop("weight").first()
    return df.withColumns(
        {
            name: lit(stats_row and stats_row[name]).cast(dtype)
            for name, dtype in stats.drop("weight").dtypes
        }
    )


def exact_sample(
    df: DataFrame,
    size_expr: str,
    strata: Sequence[str] = (),
    seed: int = SEED,
    key: str = "id",
) -> DataFrame:
    """Sample exactly ``size_expr`` rows per stratum. The SQL expression can use the stratum's row count, ``n``.

    Selects the rows with the lowest hashes. To avoid sorting a whole stratum, a histogram of the hashes
    locates the bin containing the cutoff. Only that bin, about 1/65,536 of the stratum, is ranked, and its
    last selected row gives the threshold for filtering the table.
    """
    hashed = df.selectExpr("*", f"{uniform_hash(key, seed, 'exact')} AS _draw")
    group_keys, partition_by = [], ""
    if strata:
        # Wrap the strata in a struct to make the join key null-safe.
        hashed = hashed.withColumn("_stratum", struct(*strata))
        group_keys = ["_stratum"]
        partition_by = "PARTITION BY _stratum"

    binned = hashed.selectExpr(
        *group_keys,
        key,
        "_draw",
        f"shiftright(_draw, {UNIFORM_HASH_BITS - _HISTOGRAM_BITS}) AS _bin",
    )
    cutoff_bins = (
        binned.groupBy(*group_keys, "_bin")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_by} ORDER BY _bin) AS so_far",
            f"sum(count) OVER ({partition_by}) AS n",
        )
        .selectExpr("*", f"least({size_expr}, n) - so_far + count AS _wanted")
        .filter("_wanted BETWEEN 1 AND count")
        .selectExpr(
            *group_keys, "n AS weight", "n AS _size", "_bin AS _last_bin", "_wanted"
        )
    )
    cutoff_rows = (
        _join_stratum_stats(binned, cutoff_bins, key)
        .filter("_bin = _last_bin")
        .selectExpr(
            "*", f"row_number() OVER ({partition_by} ORDER BY _draw, {key}) AS _place"
        )
        .filter("_place = _wanted")
        .selectExpr(
            *group_keys, "_size AS weight", "_draw AS _last_draw", f"{key} AS _last_key"
        )
    )
    in_sample = f"_draw < _last_draw OR (_draw = _last_draw AND {key} <= _last_key)"
    return (
        _join_stratum_stats(hashed, cutoff_rows, key)
        .filter(in_sample)
        .select(*df.columns)
    )


def stratified_sample(
    df: DataFrame, stratum: str, divisor: int = 10, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Sample ``ceil(n / divisor)`` rows from each stratum of ``n`` rows."""
    return exact_sample(df, f"(n + {divisor - 1}) div {divisor}", [stratum], seed, key)


def is_training(key: str = "id") -> str:
    """Return a SQL predicate that is true for rows in the training set."""
    return f"({salted_hash('split', key)} % 100 < {TRAIN_PERCENT})"


def fold_expr(key: str = "id") -> str:
    """Return a SQL expression for a training row's cross-validation fold."""
    return f"CAST({salted_hash('fold', key)} % {NUM_FOLDS} AS INT)"


def with_split(df: DataFrame, key: str = "id") -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``fold`` (null for test rows)."""
    return df.selectExpr(
        "*", f"IF({is_training(key)}, 'train', 'test') AS split"
    ).selectExpr("*", f"IF(split = 'train', {fold_expr(key)}, NULL) AS fold")


def train_test_split(
    df: DataFrame, key: str = "id", flag: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets. Frequently read tables can precompute :func:`is_training` in column ``flag``."""
    train_predicate = flag or is_training(key)
    return df.filter(train_predicate), df.filter(f"NOT {train_predicate}")
