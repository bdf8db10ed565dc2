"""Counts and arrest rates by group.

Partial aggregation runs before every shuffle, so even a heavily skewed group shuffles only one row per task.
Windows run only over aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from beatbook.functions.geo import WORLD_BOUNDS
from beatbook.functions.values import basis_points, literal, percent

ARREST_RATE = f"{percent('arrests', 'total_crimes')} AS arrest_rate"


def count_outcomes_by(df: DataFrame, *keys: str, outcome: str = "arrest") -> DataFrame:
    """Count rows and arrests per group. A null outcome counts in the total only."""
    return df.groupBy(*keys).agg(
        expr("count(*) AS total_crimes"), expr(f"count_if({outcome}) AS arrests")
    )


def merge_counts(
    partial_counts: DataFrame,
    keys: Sequence[str],
    count_columns: Sequence[str] = ("total_crimes", "arrests"),
) -> DataFrame:
    """Sum partial counts, which may be negative, per group."""
    return partial_counts.groupBy(*keys).agg(
        *(expr(f"sum({column}) AS {column}") for column in count_columns)
    )


def rate_by(df: DataFrame, *keys: str, outcome: str = "arrest") -> DataFrame:
    """Compute the row count, arrest count and arrest percentage per group."""
    return count_outcomes_by(df, *keys, outcome=outcome).selectExpr("*", ARREST_RATE)


def count_by(df: DataFrame, *keys: str, name: str = "crime_count") -> DataFrame:
    return df.groupBy(*keys).agg(expr(f"count(*) AS {name}"))


def top_values(df: DataFrame, key: str, k: int = 15) -> DataFrame:
    """Return the ``k`` most frequent values, breaking ties by ascending value."""
    return count_by(df, key).orderBy(desc("crime_count"), key).limit(k)


def class_balance_query(table: str, label: str = "arrest") -> str:
    """Build a SQL query for each class's row count and percentage of all rows."""
    percent_expr = percent("count(*)", "sum(count(*)) OVER ()")
    return f"SELECT {label}, count(*) AS record_count, {percent_expr} AS pct_of_total FROM {table} GROUP BY {label}"


def class_balance(df: DataFrame, label: str = "arrest") -> DataFrame:
    return df.sparkSession.sql(
        class_balance_query("{rows}", label), rows=df.select(label)
    )


def compute_breakdowns(
    df: DataFrame, sections: dict[str, str], outcome: str = "arrest"
) -> DataFrame:
    """Aggregate by several columns independently in one scan, using grouping sets.

    ``sections`` maps a section name to a grouping column. Each row has its ``section``, the group key (in that
    section's column and as a string in ``group_value``), ``total_crimes`` and ``arrests``.
    """
    columns = list(sections.values())
    section_cases = " ".join(
        f"WHEN grouping({column}) = 0 THEN {literal(name)}"
        for name, column in sections.items()
    )
    return (
        df.selectExpr(*columns, f"{outcome} AS _outcome")
        .groupingSets([[column] for column in columns], *columns)
        .agg(
            expr(f"CASE {section_cases} END AS section"),
            expr("count(*) AS total_crimes"),
            expr("count_if(_outcome) AS arrests"),
        )
        .selectExpr(
            "*",
            f"coalesce({', '.join(f'CAST({column} AS STRING)' for column in columns)}) AS group_value",
        )
    )


def top_n_per_section(
    breakdowns: DataFrame, top_n_specs: dict[str, tuple[str, int]]
) -> DataFrame:
    """Limit sections of :func:`compute_breakdowns`; ``top_n_specs`` maps a section to its SQL ordering and limit.

    Adds each row's rank as ``place``. Every task keeps only its local top N before the shuffle, so a
    section may have any number of groups.
    """
    has_limit = f"section IN ({', '.join(map(literal, top_n_specs))})"
    order_by = ", ".join(sort_expr for sort_expr, _ in top_n_specs.values())
    limit_cases = " ".join(
        f"WHEN {literal(section)} THEN {limit}"
        for section, (_, limit) in top_n_specs.items()
    )
    window = (
        f"PARTITION BY section, IF({has_limit}, NULL, group_value) ORDER BY {order_by}"
    )
    return (
        breakdowns.selectExpr("*", f"row_number() OVER ({window}) AS place")
        .filter(f"place <= {max(limit for _, limit in top_n_specs.values())}")
        .filter(f"place <= CASE section {limit_cases} ELSE 1 END")
    )


def rate_cube(df: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Compute a cube of arrest rates; ``dimensions`` maps each column to a flag that is true when grouped by it.

    The cube multiplies rows, so it runs on pre-aggregated counts instead of raw incidents.
    """
    return (
        count_outcomes_by(df, *dimensions)
        .cube(*dimensions)
        .agg(
            *(
                expr(f"grouping({column}) = 0 AS {flag_column}")
                for column, flag_column in dimensions.items()
            ),
            expr("sum(total_crimes) AS total_crimes"),
            expr("sum(arrests) AS arrests"),
        )
        .selectExpr(
            *dimensions.values(), *dimensions, "total_crimes", "arrests", ARREST_RATE
        )
    )


def rate_history(df: DataFrame, key: str, period: str = "year") -> DataFrame:
    """Compute each group's arrest rate per period, its period-over-period change and its rank in the period."""
    window = f"PARTITION BY {key} ORDER BY {period}"
    return (
        count_outcomes_by(df, key, period)
        .selectExpr("*", f"{basis_points('arrests', 'total_crimes')} AS points")
        .selectExpr(
            key,
            period,
            "total_crimes",
            "arrests",
            "points / 100D AS arrest_rate",
            f"IF(lag({period}) OVER ({window}) = {period} - 1, (points - lag(points) OVER ({window})) / 100D, NULL)"
            " AS rate_change",
            f"rank() OVER (PARTITION BY {period} ORDER BY points DESC) AS {key}_rank",
        )
    )


def standardized_ratios(df: DataFrame, key: str, strata: Sequence[str]) -> DataFrame:
    """Compute each group's ratio of observed to expected arrests, based on each stratum's overall rate."""
    stratum_window = f"PARTITION BY {', '.join(strata)}"
    stratum_rate = f"sum(arrests) OVER ({stratum_window}) / sum(total_crimes) OVER ({stratum_window})"
    return (
        count_outcomes_by(df, key, *strata)
        .selectExpr(
            key,
            "total_crimes",
            "arrests",
            f"total_crimes * ({stratum_rate}) AS expected",
        )
        .groupBy(key)
        .agg(
            expr("sum(total_crimes) AS total_crimes"),
            expr("sum(arrests) AS arrests"),
            expr("sum(expected) AS expected_arrests"),
        )
        .selectExpr("*", "try_divide(arrests, expected_arrests) AS arrest_ratio")
    )


def map_grid(
    df: DataFrame, cells_per_degree: int = 200, category: str = "primary_type"
) -> DataFrame:
    """Compute the arrest rate and most frequent category per cell of a latitude/longitude grid."""
    cells = df.filter(WORLD_BOUNDS.contains()).selectExpr(
        f"CAST(floor({cells_per_degree} * latitude) AS INT) AS lat_cell",
        f"CAST(floor({cells_per_degree} * longitude) AS INT) AS lon_cell",
        category,
        "arrest",
    )
    return (
        count_outcomes_by(cells, "lat_cell", "lon_cell", category)
        .groupBy("lat_cell", "lon_cell")
        .agg(
            expr("sum(total_crimes) AS total_crimes"),
            expr("sum(arrests) AS arrests"),
            expr(
                f"min(struct(-total_crimes AS negated_count, {category} AS name)) AS top"
            ),
        )
        .selectExpr(
            "lat_cell",
            "lon_cell",
            "total_crimes",
            "arrests",
            ARREST_RATE,
            "top.name AS top_type",
            "-top.negated_count AS top_type_count",
        )
    )
