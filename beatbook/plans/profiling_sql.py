"""DuckDB reference queries for the profiling jobs with exact results."""

from beatbook.plans.shared_sql import IN_CITY, count_where, percent
from beatbook.schema import COLUMNS, INCIDENTS

_HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"
_NULL_PERCENTS = ", ".join(
    percent(count_where(f"{column} IS NULL"), "count(*)")
    for column in ("date", "latitude", "longitude", "primary_type")
)

VALIDATION_REPORT = f"""
    SELECT 'summary' AS section, unnest(['row_count', 'unique_ids', 'min_year', 'max_year']) AS item,
        unnest([count(*), count(DISTINCT id), min(year), max(year)])::DOUBLE AS metric_value
    FROM incidents
    UNION ALL SELECT 'arrest_count', arrest::VARCHAR, count(*) FROM incidents GROUP BY arrest
    UNION ALL SELECT 'arrest_pct', arrest::VARCHAR, {percent("count(*)", "(SELECT count(*) FROM incidents)")}
    FROM incidents GROUP BY arrest
    UNION ALL SELECT 'null_pct', unnest(['date', 'latitude', 'longitude', 'primary_type']), unnest([{_NULL_PERCENTS}])
    FROM incidents
    UNION ALL (
        SELECT 'latest_years', coalesce(year::VARCHAR, 'null'), count(*) FROM incidents
        GROUP BY year ORDER BY year DESC NULLS FIRST LIMIT 10
    )
    UNION ALL (
        SELECT 'top_types', primary_type, count(*) FROM incidents
        GROUP BY primary_type ORDER BY count(*) DESC, primary_type LIMIT 15
    )
    UNION ALL SELECT 'bounds', unnest(['min_lat', 'max_lat', 'min_lon', 'max_lon']),
        unnest([min(latitude), max(latitude), min(longitude), max(longitude)])
    FROM incidents WHERE {_HAS_COORDINATES}
"""

# Omits the snapshot timestamp, which a query cannot reproduce.
SNAPSHOT_COUNTS = f"""
    SELECT count(*) AS total_rows, count(*) - count(date) AS null_date_count,
        count(*) - count(latitude) AS null_lat_count,
        count(*) - count(longitude) AS null_lon_count, count(*) - count(arrest) AS null_arrest_count,
        {count_where("arrest")} AS arrest_true_count, {count_where("NOT arrest")} AS arrest_false_count,
        min(year) AS year_min, max(year) AS year_max, count(DISTINCT year) AS year_count
    FROM incidents
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {ordinal} AS ordinal, '{INCIDENTS[column].dataType.simpleString()}' AS data_type,
        count(*) - count({column}) AS null_count, {percent(f"count(*) - count({column})", "count(*)")} AS null_pct,
        {count_where(f"length({column}::VARCHAR) = 0")} AS empty_count, count(DISTINCT {column}) AS distinct_count
    FROM incidents
    """ for ordinal, column in enumerate(COLUMNS, start=1))

POSITIONS_BY_YEAR = f"""
    SELECT year, {count_where(IN_CITY)} AS inside_rows,
        {count_where(f"{_HAS_COORDINATES} AND NOT ({IN_CITY})")} AS outside_rows,
        {count_where("latitude IS NULL OR longitude IS NULL")} AS missing_rows,
        min(latitude) FILTER (WHERE {_HAS_COORDINATES}) AS min_lat, max(latitude) FILTER (WHERE {_HAS_COORDINATES}) AS max_lat,
        min(longitude) FILTER (WHERE {_HAS_COORDINATES}) AS min_lon, max(longitude) FILTER (WHERE {_HAS_COORDINATES}) AS max_lon,
        outside_rows = 0 AS passed
    FROM incidents GROUP BY year
"""

_COLUMNS_AS_STRINGS = ", ".join(
    (
        f"round({column} * 1e9)::HUGEINT::VARCHAR"
        if column in ("latitude", "longitude")
        else f"{column}::VARCHAR"
    )
    for column in COLUMNS
)
_SERIALIZED_ROW = f"array_to_string(list_transform([{_COLUMNS_AS_STRINGS}], lambda t: coalesce(length(t) || ':' || t, '~')), '|')"

CHECKSUMS_BY_YEAR = f"""
    SELECT year, count(*) AS row_count, sum(('0x' || substr(md5({_SERIALIZED_ROW}), 1, 15))::BIGINT)::VARCHAR AS digest
    FROM incidents GROUP BY year
"""

_CONTENT_COLUMNS = ", ".join(
    column for column in COLUMNS if column not in ("id", "updated_on")
)

DUPLICATE_CASES = f"""
    SELECT case_number, count(*) AS record_count, min(id) AS first_id,
        first(id ORDER BY updated_on DESC NULLS LAST, id DESC) AS latest_id,
        count(DISTINCT row({_CONTENT_COLUMNS})) AS versions,
        count(DISTINCT arrest) = 2 AS label_conflict
    FROM incidents WHERE case_number != '' GROUP BY case_number HAVING count(*) > 1
"""
