"""Forecast monthly incident volume per group.

The model multiplies a seasonal profile, shared by all groups, by each group's level on a shared yearly trend.
Seasonality and trend are pooled because a single district has too few incidents per month to estimate either.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.functions.times import millis_to_date
from beatbook.workspace import materialize

MONTHS_PER_YEAR = 12


def monthly_counts(incidents: DataFrame, group_col: str) -> DataFrame:
    date_expr = millis_to_date("date")
    return (
        incidents.filter(f"{group_col} IS NOT NULL AND date IS NOT NULL")
        .groupBy(
            group_col,
            expr(f"year({date_expr}) AS year"),
            expr(f"month({date_expr}) AS month_num"),
        )
        .count()
    )


def _estimate_yearly_growth(
    totals: dict[int, int], last_year: int, decay: float
) -> float:
    """Estimate the year-over-year growth factor as a ratio of sums, with exponentially less weight on older years."""
    pairs = [
        (decay ** (last_year - year), totals.get(year - 1, 0), total)
        for year, total in totals.items()
    ]
    prev_sum = sum(weight * prev_total for weight, prev_total, _ in pairs)
    current_sum = sum(
        weight * total for weight, prev_total, total in pairs if prev_total
    )
    return current_sum / prev_sum if prev_sum else 1.0


def forecast_year(
    counts: DataFrame, group_col: str, first_year: int, year: int, decay: float = 0.7
) -> DataFrame:
    """Forecast each group's monthly counts for ``year``, using history from ``first_year`` through ``year - 1``.

    ``counts`` is the output of :func:`monthly_counts`, and ``decay`` is the weight of a year relative to the next. The
    result also includes the actual count and the previous year's count, which is the seasonal naive baseline.
    """
    counts = materialize(counts.filter(f"year BETWEEN {first_year} AND {year}"))
    pooled_counts = (
        counts.filter(f"year < {year}")
        .groupBy("year", "month_num")
        .sum("count")
        .collect()
    )

    yearly_totals = {}
    monthly_totals = [0] * MONTHS_PER_YEAR
    for past_year, month, count in pooled_counts:
        yearly_totals[past_year] = yearly_totals.get(past_year, 0) + count
        monthly_totals[month - 1] += count
    growth = _estimate_yearly_growth(yearly_totals, year - 1, decay)
    train_years = range(min(yearly_totals, default=year - 1), year)
    # A past year's expected volume is the forecast year's volume divided by the compound growth between them.
    exposure = sum(
        decay ** (year - 1 - past_year) / growth ** (year - past_year)
        for past_year in train_years
    )

    month_structs = ", ".join(
        f"named_struct('month_num', {month}, 'forecast_count', level * {count / max(sum(monthly_totals), 1)!r}D,"
        f" 'actual_count', actual_{month}, 'last_year_count', last_year_{month})"
        for month, count in enumerate(monthly_totals, start=1)
    )
    return (
        counts.groupBy(group_col)
        .agg(
            expr(
                f"sum(IF(year < {year}, count * pow({decay!r}D, {year - 1} - year), NULL)) / {exposure!r}D AS level"
            ),
            *(
                expr(
                    f"sum(IF(year = {source_year} AND month_num = {month}, count, 0)) AS {prefix}_{month}"
                )
                for prefix, source_year in (("actual", year), ("last_year", year - 1))
                for month in range(1, MONTHS_PER_YEAR + 1)
            ),
        )
        .filter("level IS NOT NULL")
        .selectExpr(group_col, f"inline(array({month_structs}))")
    )
