"""Detect data drift between current incidents and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.values import fill_null_category, literal
from beatbook.operators.categories import count_categories, unpivot_categories
from beatbook.operators.joins import skew_aware_join
from beatbook.operators.ordering import running_totals
from beatbook.workspace import create_local_df

# The Kolmogorov-Smirnov coefficient for a significance level of 5%.
KS_COEFFICIENT = 1.358
_KS_SCALE = "sqrt(try_divide(baseline_rows + current_rows, CAST(baseline_rows AS DOUBLE) * current_rows))"


def _with_drift_flag(tests: DataFrame) -> DataFrame:
    with_critical_value = tests.selectExpr(
        "*", f"{KS_COEFFICIENT}D * {_KS_SCALE} AS critical_value"
    )
    return with_critical_value.selectExpr(
        "*", "ks_statistic > critical_value AS drifted"
    )


def kolmogorov_smirnov(
    baseline: DataFrame, current: DataFrame, features: dict[str, str]
) -> DataFrame:
    """Test each feature for drift with the exact two-sample KS statistic. ``features`` maps names to SQL expressions."""
    stack_args = ", ".join(
        f"{literal(name)}, CAST({expr} AS DOUBLE)" for name, expr in features.items()
    )
    stack_expr = f"stack({len(features)}, {stack_args}) AS (feature, value)"
    values = baseline.selectExpr(stack_expr, "true AS is_baseline").union(
        current.selectExpr(stack_expr, "false")
    )
    count_exprs = {"old": "count_if(is_baseline)", "new": "count_if(NOT is_baseline)"}
    cdf_diffs = running_totals(
        values.filter("value IS NOT NULL"), ["feature"], "value", count_exprs
    ).selectExpr(
        "feature",
        "old_total",
        "new_total",
        "abs(try_divide(old_so_far, old_total) - try_divide(new_so_far, new_total)) AS gap",
    )
    feature_defaults = create_local_df(
        baseline.sparkSession,
        [(name, 0, 0, None) for name in features],
        cdf_diffs.schema.toNullable(),
    )
    return (
        cdf_diffs.union(feature_defaults)
        .groupBy("feature")
        .agg(
            F.expr("max(old_total) AS baseline_rows"),
            F.expr("max(new_total) AS current_rows"),
            F.expr("max(gap) AS ks_statistic"),
        )
        .transform(_with_drift_flag)
    )


def drift_by_period(
    baseline: DataFrame, current: DataFrame, value_col: str, period_col: str
) -> DataFrame:
    """Run the KS test for each period of ``current`` against a shared baseline, which is sorted only once.

    Empirical CDFs are step functions, so their largest difference is at or just before one of the period's values.
    """
    combined = baseline.selectExpr(value_col, "true AS is_baseline").union(
        current.selectExpr(value_col, "false")
    )
    baseline_totals = running_totals(
        combined, [], value_col, {"old": "count_if(is_baseline)"}
    )
    period_totals = running_totals(
        current, [period_col], value_col, {"new": "count(*)"}
    )
    diff_at_value = "abs(try_divide(old_so_far, old_total) - new_so_far / new_total)"
    diff_before_value = (
        "abs(try_divide(old_so_far - old, old_total) - (new_so_far - new) / new_total)"
    )
    return (
        period_totals.join(baseline_totals, value_col)
        .groupBy(period_col)
        .agg(
            F.expr("max(old_total) AS baseline_rows"),
            F.expr("max(new_total) AS current_rows"),
            F.expr(
                f"max(greatest({diff_at_value}, {diff_before_value})) AS ks_statistic"
            ),
        )
        .transform(_with_drift_flag)
    )


def yearly_mix_change(incidents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct and new category counts and the year-over-year total variation distance, per column and year.

    The distance is 1 minus the overlap of the two years' distributions, so categories that disappear need no rows.
    The overlap is summed in integer arithmetic, so an unchanged distribution has a distance of exactly 0.
    """
    category_exprs = {column: fill_null_category(column) for column in columns}

    def lag_one_year(value_col: str, *keys: str) -> str:
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY year"
        return f"IF(lag(year) OVER ({window_spec}) = year - 1, lag({value_col}) OVER ({window_spec}), NULL)"

    prev_count, prev_size = (
        lag_one_year(value_col, "column_name", "category")
        for value_col in ("row_count", "size")
    )
    return (
        count_categories(
            incidents.filter("year IS NOT NULL"), category_exprs, by=["year"]
        )
        .selectExpr(
            "*",
            "CAST(sum(row_count) OVER (PARTITION BY column_name, year) AS DECIMAL(18, 0)) AS size",
        )
        .selectExpr(
            "*",
            "year = min(year) OVER (PARTITION BY column_name, category) AS is_new",
            f"least(row_count * {prev_size}, {prev_count} * size) AS shared",
        )
        .groupBy("column_name", "year", "size")
        .agg(
            F.expr("count(*) AS categories"),
            F.expr("count_if(is_new) AS new_categories"),
            F.expr("coalesce(sum(shared), 0) AS overlap"),
        )
        .selectExpr("*", f"size * {lag_one_year('size', 'column_name')} AS whole")
        .selectExpr(
            "column_name",
            "year",
            "categories",
            "new_categories",
            "CAST(whole - overlap AS DOUBLE) / CAST(whole AS DOUBLE) AS mix_distance",
        )
    )


def find_unseen_categories(
    existing: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return categories found only in ``updates``, with update and incident counts and first publication time."""
    category_exprs = {column: column for column in columns}
    join_keys = ["column_name", "category"]
    incoming = unpivot_categories(
        updates, category_exprs, keep=["update_id", "id", "published_at"]
    ).filter("category IS NOT NULL")
    unseen = (
        unpivot_categories(existing, category_exprs)
        .selectExpr(*join_keys, "true AS is_stored")
        .union(incoming.selectExpr(*join_keys, "false"))
        .groupBy(*join_keys)
        .agg(F.expr("max(is_stored) AS is_stored"), F.expr("count(*) AS weight"))
        .filter("NOT is_stored")
    )
    return (
        skew_aware_join(incoming, unseen, join_keys, "semi", spread_by="update_id")
        .groupBy(*join_keys)
        .agg(
            F.expr("count(DISTINCT update_id) AS updates"),
            F.expr("count(DISTINCT id) AS incident_count"),
            F.expr("min(published_at) AS first_published_at"),
        )
    )
