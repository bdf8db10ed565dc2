"""SQL helpers for quoting, binary flags, null filling and percentages."""

from collections.abc import Iterable

UNKNOWN_CATEGORY = "Unknown"
UNKNOWN_NUMBER = -1


def quoted(name: str) -> str:
    """Quote a column, table or database name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_not_null(columns: Iterable[str]) -> str:
    """Check that all of the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def to_binary_flag(value: str, data_type: str = "DOUBLE") -> str:
    """Return 1 if the value casts to boolean true, and 0 for anything else, including null."""
    return f"CAST(IF(try_cast({value} AS BOOLEAN), 1, 0) AS {data_type})"


def fill_null_category(value: str) -> str:
    return f"coalesce(CAST({value} AS STRING), {literal(UNKNOWN_CATEGORY)})"


def fill_null_number(value: str) -> str:
    return f"CAST(coalesce({value}, {UNKNOWN_NUMBER}) AS DOUBLE)"


def basis_points(numerator: str, denominator: str) -> str:
    """Return the ratio in basis points, rounded half up; null if ``denominator`` is 0.

    Integer arithmetic keeps the rounding exact: with doubles, 23 / 160 would give 14.37% instead of 14.38%.
    """
    return f"((20000L * ({numerator}) + ({denominator})) div (2L * nullif({denominator}, 0)))"


def percent(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, rounded half up to 2 decimal places; null if ``denominator`` is 0."""
    return f"({basis_points(numerator, denominator)} / 100D)"
