"""Transform stored incidents into analytics views and model inputs."""

from pyspark.sql import DataFrame

from beatbook import schema
from beatbook.functions import times
from beatbook.functions.values import (
    all_not_null,
    fill_null_category,
    fill_null_number,
    to_binary_flag,
)

IS_COMPLETE = all_not_null(["date", "latitude", "longitude"])
LABEL = f"{to_binary_flag('arrest')} AS label"

CALENDAR_PARTS = {
    "hour_of_day": times.hour_of_day("date"),
    "day_of_week": times.day_of_week("date"),
    "month": times.month_of_year("date"),
}

# All features available to a model, as SQL expressions keyed by name.
MODEL_INPUTS = {
    **{column: fill_null_category(column) for column in schema.CATEGORICAL_COLUMNS},
    **{
        column: fill_null_number(column)
        for column in ("district", "community_area", "x_coordinate", "y_coordinate")
    },
    "latitude": "latitude",
    "longitude": "longitude",
    "domestic": to_binary_flag("domestic"),
    **CALENDAR_PARTS,
}
# The stored columns that the features are derived from.
SOURCE_COLUMNS = [
    "date",
    *(name for name in MODEL_INPUTS if name not in CALENDAR_PARTS),
]


def alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def filter_complete_rows(incidents: DataFrame) -> DataFrame:
    """Keep incidents with a non-null date, latitude and longitude."""
    return incidents.filter(IS_COMPLETE)


def to_warehouse(staged: DataFrame) -> DataFrame:
    """Convert the timestamp columns of staged incidents to epoch milliseconds."""
    return staged.selectExpr(
        *(
            f"{times.to_epoch_millis(c)} AS {c}" if c in schema.TIME_COLUMNS else c
            for c in schema.COLUMNS
        )
    )


def to_staging(incidents: DataFrame) -> DataFrame:
    """Convert epoch milliseconds back to timestamps; the inverse of :func:`to_warehouse`."""
    return incidents.selectExpr(
        *(
            (
                f"{times.epoch_to_timestamp_ntz(c)} AS {c}"
                if c in schema.TIME_COLUMNS
                else c
            )
            for c in schema.COLUMNS
        )
    )


def _feature_view_columns() -> list[str]:
    hour = CALENDAR_PARTS["hour_of_day"]
    day = CALENDAR_PARTS["day_of_week"]
    derived_columns = {
        "hour_of_day": hour,
        "day_of_week": day,
        "month_of_year": CALENDAR_PARTS["month"],
        "quarter_of_year": times.quarter_of_year("date"),
        **dict(zip(("hour_sin", "hour_cos"), times.cyclical_encode(hour, 24))),
        **dict(zip(("day_sin", "day_cos"), times.cyclical_encode(day, 7))),
        "arrest_flag": to_binary_flag("arrest", "INT"),
    }
    base_columns = [column for column in schema.COLUMNS if column != "updated_on"]
    return [
        f"{times.epoch_to_timestamp_ntz('date')} AS crime_date" if c == "date" else c
        for c in base_columns
    ] + alias_expressions(derived_columns)


def feature_view(incidents: DataFrame) -> DataFrame:
    """Return complete incidents with calendar features, cyclical encodings and a numeric arrest flag."""
    return filter_complete_rows(incidents).selectExpr(*_feature_view_columns())


def feature_view_query(table: str) -> str:
    """Return the SQL that defines :func:`feature_view` as a catalog view."""
    return (
        f"SELECT {', '.join(_feature_view_columns())} FROM {table} WHERE {IS_COMPLETE}"
    )


def prepare_model_input(incidents: DataFrame) -> DataFrame:
    """Return the features and label of complete incidents, with nulls filled and flags cast to numbers."""
    return filter_complete_rows(incidents).selectExpr(
        "id", *alias_expressions(MODEL_INPUTS), LABEL
    )
