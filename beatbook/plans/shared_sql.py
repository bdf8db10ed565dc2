"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each input table is exposed as a view of the same name."""

from beatbook.schema import CATEGORICAL_COLUMNS, COLUMNS

ALL_COLUMNS = ", ".join(COLUMNS)
IS_COMPLETE = "date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
IS_VALID = "id IS NOT NULL AND primary_type IS NOT NULL AND arrest IS NOT NULL AND domestic IS NOT NULL"
NEWEST_FIRST = "updated_on DESC NULLS LAST, update_id DESC NULLS LAST"
IN_CITY = "latitude BETWEEN 41.6::DOUBLE AND 42.1::DOUBLE AND longitude BETWEEN -87.9::DOUBLE AND -87.5::DOUBLE"

HOUR = "hour(epoch_ms(date))::INT"
WEEKDAY = "(dayofweek(epoch_ms(date)) + 1)::INT"
MONTH = "month(epoch_ms(date))::INT"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


ARREST_COUNT = count_where("arrest")


def percent(numerator: str, denominator: str) -> str:
    return f"(((20000 * ({numerator}) + ({denominator})) // (2 * nullif({denominator}, 0))) / 100)::DOUBLE"


RATE_AGGREGATES = f"count(*) AS total_crimes, {ARREST_COUNT} AS arrests, {percent(ARREST_COUNT, 'count(*)')} AS arrest_rate"


def salted_id_hash(salt: str) -> str:
    return f"('0x' || substr(md5('{salt}:' || id), 1, 8))::BIGINT"


IS_TRAINING = f"{salted_id_hash('split')} % 100 < 80"


def unpivot_categoricals(table: str, value_template: str = "{}") -> str:
    """Build a query that unpivots the four categorical columns of ``table``, applying ``value_template`` to each."""
    return " UNION ALL ".join(
        f"SELECT *, '{column}' AS column_name, {value_template.format(column)} AS category FROM {table}"
        for column in CATEGORICAL_COLUMNS
    )


FILL_UNKNOWN_TEMPLATE = "coalesce({}, 'Unknown')"

# The latest version of each id across the stored incidents and the valid updates.
CURRENT_VERSIONS = f"""
    SELECT * FROM (
        SELECT {ALL_COLUMNS}, NULL::BIGINT AS update_id FROM incidents
        UNION ALL SELECT {ALL_COLUMNS}, update_id FROM incident_updates WHERE {IS_VALID}
    ) QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
"""

LATEST_UPDATES = f"""
    SELECT * FROM incident_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}) = 1
"""
