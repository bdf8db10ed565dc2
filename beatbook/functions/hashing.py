"""Hash expressions for deterministic sampling and row fingerprinting."""

from pyspark.sql.types import DoubleType, StructField

from beatbook.functions.values import literal, quoted

UNIFORM_HASH_BITS = 53


def _md5_to_bigint(expr: str, hex_digits: int) -> str:
    return f"CAST(conv(substr(md5({expr}), 1, {hex_digits}), 16, 10) AS BIGINT)"


def salted_hash(salt: str, key: str) -> str:
    """Return the first 32 bits of the MD5 of 'salt:key' as an integer that other systems can reproduce."""
    return _md5_to_bigint(f"concat({literal(salt + ':')}, CAST({key} AS STRING))", 8)


def uniform_hash(key: str, seed: int, namespace: str) -> str:
    """Hash a key to a deterministic, uniformly distributed integer in ``[0, 2 ** UNIFORM_HASH_BITS)``.

    Unlike ``rand``, the result is stable across repartitioning and task retries. Hashes in different
    namespaces are independent of each other.
    """
    return f"shiftrightunsigned(xxhash64({literal(namespace)}, {seed}L, {key}), {64 - UNIFORM_HASH_BITS})"


def to_canonical_string(field: StructField) -> str:
    """Cast a column to a string that other databases can reproduce. Doubles are scaled by 1e9 and rounded."""
    column = quoted(field.name)
    if isinstance(field.dataType, DoubleType):
        column = f"CAST({column} * 1e9 AS DECIMAL(38, 0))"
    return f"CAST({column} AS STRING)"


def portable_row_hash(string_exprs: list[str]) -> str:
    """Return the first 60 bits of the MD5 of a row's string values, joined with '|'.

    Each value is encoded as 'length:value', or as '~' if it is null.
    """
    parts = ", ".join(
        f"coalesce(concat(length({expr}), ':', {expr}), '~')" for expr in string_exprs
    )
    return _md5_to_bigint(f"concat_ws('|', {parts})", 15)


def row_fingerprint(columns: list[str]) -> tuple[str, str]:
    """Fingerprint a row with two 64-bit hashes. Spark's hash skips nulls, so null flags are hashed too."""
    hash_args = ", ".join(
        f"{quoted(column)}, isnull({quoted(column)})" for column in columns
    )
    return f"xxhash64(1, {hash_args})", f"xxhash64(2, {hash_args})"
