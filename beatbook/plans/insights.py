"""Incident counts and arrest rates by location, offence type and time."""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from beatbook.functions import times
from beatbook.functions.values import basis_points, percent
from beatbook.operators import arima, forecast, summaries
from beatbook.plans import warehouse
from beatbook.schema import FIRST_YEAR
from beatbook.sources import formats, tables
from beatbook.sources.catalog import CatalogDatabase
from beatbook.sources.serving import ServingDatabase
from beatbook.workspace import run_concurrently, materialize, output_folder

TOP_TYPES = 15
_BY_FREQUENCY = ("total_crimes DESC, primary_type", TOP_TYPES)


@dataclass(frozen=True)
class Insight:
    """A dashboard summary that groups incidents by the expression ``value``, aliased as ``key``, excluding nulls."""

    name: str
    key: str
    value: str
    with_rate: bool = True
    most_frequent: bool = False

    @property
    def table(self) -> str:
        return f"{self.name}_results"

    def order(self) -> list:
        return [desc("crime_count"), self.key] if self.most_frequent else [self.key]

    def compute(self, incidents: DataFrame) -> DataFrame:
        keyed_df = incidents.selectExpr(f"{self.value} AS {self.key}", "arrest").filter(
            f"{self.key} IS NOT NULL"
        )
        if self.most_frequent:
            return summaries.top_values(keyed_df, self.key, TOP_TYPES)
        return (summaries.rate_by if self.with_rate else summaries.count_by)(
            keyed_df, self.key
        ).orderBy(self.key)


BY_DISTRICT = Insight("q1", "district", "district")
BY_TYPE = Insight(
    "q2", "primary_type", "primary_type", with_rate=False, most_frequent=True
)
BY_HOUR = Insight("q3", "hour_of_day", times.hour_of_day("date"), with_rate=False)
BY_YEAR = Insight("q4", "year", f"IF(year >= {FIRST_YEAR}, year, NULL)")
BY_MONTH = Insight("q5", "month_num", times.month_of_year("date"), with_rate=False)
BY_AREA = Insight("q6", "community_area", "community_area")
BY_DOMESTIC = Insight("q7", "domestic", "domestic")
INSIGHTS = (BY_DISTRICT, BY_TYPE, BY_HOUR, BY_YEAR, BY_MONTH, BY_AREA, BY_DOMESTIC)


def rate_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrest rate by police district."""
    return BY_DISTRICT.compute(tables.read_incidents(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent offence types."""
    return BY_TYPE.compute(tables.read_incidents(spark, data_dir))


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by hour of day."""
    return BY_HOUR.compute(tables.read_incidents(spark, data_dir))


def rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrest rate by year, starting from ``FIRST_YEAR``."""
    return BY_YEAR.compute(
        tables.read_incidents(spark, data_dir).filter(f"year >= {FIRST_YEAR}")
    )


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by calendar month, across all years."""
    return BY_MONTH.compute(tables.read_incidents(spark, data_dir))


def rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrest rate by community area."""
    return BY_AREA.compute(tables.read_incidents(spark, data_dir))


def rate_by_domestic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrest rate for domestic and non-domestic incidents."""
    return BY_DOMESTIC.compute(tables.read_incidents(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of incidents with and without an arrest."""
    return summaries.class_balance(tables.read_incidents(spark, data_dir))


def compute_insights(incidents: DataFrame) -> dict[Insight, DataFrame]:
    """Compute all dashboard summaries in a single scan."""
    keyed_df = incidents.selectExpr(
        *(f"{insight.value} AS {insight.key}" for insight in INSIGHTS), "arrest"
    )
    breakdowns_df = summaries.compute_breakdowns(
        keyed_df, {insight.name: insight.key for insight in INSIGHTS}
    )
    breakdowns_df = materialize(
        summaries.top_n_per_section(
            breakdowns_df.filter("group_value IS NOT NULL"),
            {BY_TYPE.name: _BY_FREQUENCY},
        )
    )
    measures = {
        True: ["total_crimes", "arrests", summaries.ARREST_RATE],
        False: ["total_crimes AS crime_count"],
    }
    return {
        insight: breakdowns_df.filter(f"section = '{insight.name}'").selectExpr(
            insight.key, *measures[insight.with_rate]
        )
        for insight in INSIGHTS
    }


def publish_insights(
    incidents: DataFrame, root: str, serving: ServingDatabase
) -> dict[Insight, DataFrame]:
    """Write each summary as a CSV file and a serving table, and return those tables."""

    def publish(insight: Insight, summary_df: DataFrame) -> DataFrame:
        formats.write_report(
            summary_df, f"{root}/summaries/{insight.name}", order_by=insight.order()
        )
        return serving.replace(insight.table, summary_df)

    publish_tasks = [
        partial(publish, *item) for item in compute_insights(incidents).items()
    ]
    return dict(zip(INSIGHTS, run_concurrently(incidents.sparkSession, publish_tasks)))


def insight_tables_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    serving: ServingDatabase | None = None,
) -> DataFrame:
    """Publish the seven dashboard summaries, then read them back and return their union."""
    root = output_folder(spark, output_dir, "insight_tables_publish")
    published_tables = publish_insights(
        tables.read_incidents(spark, data_dir),
        root,
        serving or CatalogDatabase(spark, root, database),
    )
    count_only_exprs = [
        "crime_count AS total_crimes",
        "CAST(NULL AS BIGINT) AS arrests",
        "CAST(NULL AS DOUBLE) AS arrest_rate",
    ]
    return reduce(
        DataFrame.union,
        (
            table.selectExpr(
                f"'{insight.name}' AS insight",
                f"CAST({insight.key} AS STRING) AS group_value",
                *(
                    ["total_crimes", "arrests", "arrest_rate"]
                    if insight.with_rate
                    else count_only_exprs
                ),
            )
            for insight, table in published_tables.items()
        ),
    )


def feature_view_exploration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Aggregate the feature view by class, year, hour, top offence type and district in a single scan."""
    catalog = CatalogDatabase(
        spark, output_folder(spark, output_dir, "feature_view_exploration"), database
    )
    warehouse.register(catalog, tables.table_path(data_dir, warehouse.INCIDENTS))
    sections = {
        "arrest": "arrest",
        "year": "year",
        "hour": "hour_of_day",
        "top_types": "primary_type",
        "district": "district",
    }
    breakdowns_df = summaries.compute_breakdowns(
        catalog.read(warehouse.FEATURES), sections
    )
    rate_window = f"PARTITION BY section ORDER BY {basis_points('arrests', 'total_crimes')} DESC, district NULLS LAST"
    return summaries.top_n_per_section(
        breakdowns_df, {"top_types": _BY_FREQUENCY}
    ).selectExpr(
        "section",
        "coalesce(group_value, 'null') AS group_value",
        "total_crimes AS total",
        "arrests",
        f"{percent('arrests', 'total_crimes')} AS arrest_rate",
        f"CASE section WHEN 'top_types' THEN place WHEN 'district' THEN row_number() OVER ({rate_window}) END AS list_rank",
    )


def dashboard_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    serving: ServingDatabase | None = None,
) -> DataFrame:
    """Publish a cube of incident counts and arrest rates for the year, district and offence type filters."""
    serving = serving or CatalogDatabase(
        spark, output_folder(spark, output_dir, "dashboard_rollup"), database
    )
    dimensions = {
        "year": "by_year",
        "district": "by_district",
        "primary_type": "by_type",
    }
    return serving.replace(
        "dashboard_rollup",
        summaries.rate_cube(tables.read_incidents(spark, data_dir), dimensions),
    )


def yearly_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's annual arrest rate, its year-over-year change and its rank within the year."""
    incidents = tables.read_incidents(spark, data_dir).filter(
        f"district IS NOT NULL AND year >= {FIRST_YEAR}"
    )
    return summaries.rate_history(incidents, "district")


def mix_adjusted_district_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's observed-to-expected arrest ratio, standardized by offence type and year."""
    incidents = tables.read_incidents(spark, data_dir).filter("district IS NOT NULL")
    return summaries.standardized_ratios(
        incidents, "district", ["primary_type", "year"]
    )


def _district_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.monthly_counts(tables.read_incidents(spark, data_dir), "district")


def volume_forecast(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Forecast each district's monthly incident counts for ``year`` from prior years, alongside the actuals."""
    return forecast.forecast_year(
        _district_monthly_counts(spark, data_dir), "district", FIRST_YEAR, year
    )


def volume_shift_alerts(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2025-01",
    last_month: str = "2026-04",
) -> DataFrame:
    """Flag months in which a district's incident count falls outside its seasonal ARIMA 95% prediction interval.

    The model is fitted on the months before ``first_month``, then makes one-step-ahead predictions for each month.
    """
    monitoring_range = (
        date.fromisoformat(f"{month}-01") for month in (first_month, last_month)
    )
    predictions_df = arima.seasonal_arima(
        _district_monthly_counts(spark, data_dir),
        "district",
        date(FIRST_YEAR, 1, 1),
        *monitoring_range,
    )
    return predictions_df.drop("forecast_count", "forecast_sigma")


def volume_forecast_backtest(
    spark: SparkSession, data_dir: str, first_year: int = 2023, last_year: int = 2025
) -> DataFrame:
    """Backtest the seasonal ARIMA, pooled trend and seasonal naive methods, forecasting each year from prior years.

    Error metrics are aggregated over all districts and months. ``coverage`` is the fraction of actual counts within
    ARIMA's 95% prediction intervals.
    """
    monthly_counts_df = materialize(_district_monthly_counts(spark, data_dir))

    def backtest_year(year: int) -> DataFrame:
        baselines_df = forecast.forecast_year(
            monthly_counts_df, "district", FIRST_YEAR, year
        ).selectExpr(
            "stack(2, 'pooled_trend', forecast_count, 'last_year', double(last_year_count)) AS (method, forecast)",
            *("actual_count", "boolean(NULL) AS covered"),
        )
        arima_df = arima.seasonal_arima(
            monthly_counts_df,
            "district",
            date(FIRST_YEAR, 1, 1),
            date(year, 1, 1),
            date(year, 12, 1),
        )
        within_interval = (
            f"abs(actual_count - forecast_count) <= {arima.Z_SCORE_95} * forecast_sigma"
        )
        forecasts_df = baselines_df.union(
            arima_df.selectExpr(
                "'seasonal_arima'", "forecast_count", "actual_count", within_interval
            )
        )
        return forecasts_df.withColumn("test_year", lit(year))

    yearly_forecasts = run_concurrently(
        spark,
        [partial(backtest_year, year) for year in range(first_year, last_year + 1)],
    )
    return (
        reduce(DataFrame.union, yearly_forecasts)
        .groupBy("test_year", "method")
        .agg(
            expr("count(*) AS forecasts"),
            expr("avg(forecast - actual_count) AS mean_error"),
            expr("avg(abs(forecast - actual_count)) AS mean_absolute_error"),
            expr(
                "sqrt(avg(pow(forecast - actual_count, 2))) AS root_mean_squared_error"
            ),
            expr("avg(int(covered)) AS coverage"),
        )
    )
