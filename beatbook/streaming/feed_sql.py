"""DuckDB SQL equivalents of the change feed jobs that have exact final results."""

from beatbook.plans.shared_sql import (
    ARREST_COUNT,
    IN_CITY,
    LATEST_UPDATES,
    RATE_AGGREGATES,
    IS_VALID,
    count_where,
)

INCIDENT_STATES = f"""
    SELECT id, update_id, updated_on, primary_type, district, arrest, versions, first_arrest_at
    FROM ({LATEST_UPDATES}) JOIN (
        SELECT id, count(DISTINCT update_id) AS versions, min(published_at) FILTER (WHERE arrest) AS first_arrest_at
        FROM incident_updates GROUP BY id
    ) USING (id)
"""

DISTRICT_RATES = f"SELECT district, {RATE_AGGREGATES} FROM ({LATEST_UPDATES}) WHERE district IS NOT NULL GROUP BY district"

HOURLY_VOLUME = """
    SELECT date_trunc('hour', epoch_ms(date)) AS window_start, district, count(DISTINCT id) AS incident_count,
        count(DISTINCT id) FILTER (WHERE arrest) AS arrests
    FROM incident_updates WHERE id IS NOT NULL AND published_at <= epoch_ms(date) + INTERVAL 7 DAY GROUP BY 1, 2
"""

DAILY_QUALITY = f"""
    SELECT published_at::DATE AS feed_day, count(*) AS total_rows, {count_where(f"NOT ({IS_VALID})")} AS invalid_rows,
        count(*) - count(date) AS null_date_rows, count(*) - count(latitude + longitude) AS no_position_rows,
        count(latitude + longitude) - {count_where(IN_CITY)} AS outside_rows, {ARREST_COUNT} AS arrests
    FROM (SELECT DISTINCT * FROM incident_updates) GROUP BY 1
"""
