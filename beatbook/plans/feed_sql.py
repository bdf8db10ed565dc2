"""DuckDB SQL equivalents of the change feed jobs."""

from beatbook.plans.shared_sql import (
    ALL_COLUMNS,
    ARREST_COUNT,
    CURRENT_VERSIONS,
    FILL_UNKNOWN_TEMPLATE,
    HOUR,
    WEEKDAY,
    count_where,
    percent,
    unpivot_categoricals,
)
from beatbook.schema import COLUMNS

MERGED_INCIDENTS = f"""
    SELECT {ALL_COLUMNS},
        CASE WHEN update_id IS NULL THEN 'unchanged' WHEN id IN (SELECT id FROM incidents) THEN 'updated'
            ELSE 'inserted' END
            AS change_kind
    FROM ({CURRENT_VERSIONS})
"""

_CURRENT_COUNT = count_where("NOT is_before")
_CURRENT_ARRESTS = count_where("arrest AND NOT is_before")

RECOMPUTED_SUMMARY = f"""
    SELECT year, district, {count_where("is_before")} AS total_before, {_CURRENT_COUNT} AS total_crimes,
        {_CURRENT_ARRESTS} AS arrests,
        {percent(_CURRENT_ARRESTS, _CURRENT_COUNT)} AS arrest_rate
    FROM (
        SELECT year, district, arrest, true AS is_before FROM incidents
        UNION ALL SELECT year, district, arrest, false FROM ({CURRENT_VERSIONS})
    ) GROUP BY year, district
"""

LABEL_CHANGES = f"""
    SELECT year, count(*) AS total, count(update_id) AS revised, {ARREST_COUNT} AS stored_arrests,
        {count_where("now_arrest AND NOT arrest")} AS gained, {count_where("arrest AND NOT now_arrest")} AS withdrawn,
        {percent(ARREST_COUNT, "count(*)")} AS stored_rate, {percent(count_where("now_arrest"), "count(*)")} AS current_rate
    FROM incidents JOIN (SELECT id, update_id, arrest AS now_arrest FROM ({CURRENT_VERSIONS})) USING (id)
    GROUP BY year
"""

UNSEEN_CATEGORIES = f"""
    SELECT column_name, category, count(DISTINCT update_id) AS updates, count(DISTINCT id) AS incident_count,
        min(published_at) AS first_published_at
    FROM ({unpivot_categoricals("incident_updates")}) ANTI JOIN ({unpivot_categoricals("incidents")}) USING (column_name, category)
    WHERE category IS NOT NULL GROUP BY 1, 2
"""

_FEATURES = f"""
    unnest(['latitude', 'longitude', 'x_coordinate', 'y_coordinate', 'hour_of_day', 'day_of_week']) AS feature,
    unnest([latitude, longitude, x_coordinate, y_coordinate, {HOUR}, {WEEKDAY}]::DOUBLE[]) AS value
"""

KOLMOGOROV_SMIRNOV = f"""
    WITH samples AS (
        SELECT {_FEATURES}, 1 AS old FROM incidents
        UNION ALL SELECT {_FEATURES}, 0 FROM (SELECT DISTINCT * FROM incident_updates)
    ),
    shares AS (
        SELECT feature, sum(old) OVER whole AS n, sum(1 - old) OVER whole AS m,
            abs(sum(old) OVER up / nullif(n, 0) - sum(1 - old) OVER up / nullif(m, 0)) AS gap
        FROM samples WHERE value IS NOT NULL
        WINDOW whole AS (PARTITION BY feature), up AS (PARTITION BY feature ORDER BY value)
    )
    SELECT feature, coalesce(max(n), 0)::BIGINT AS baseline_rows, coalesce(max(m), 0)::BIGINT AS current_rows,
        max(gap) AS ks_statistic, 1.358 * sqrt(max((n + m) / nullif(n * m, 0))) AS critical_value,
        ks_statistic > critical_value AS drifted
    FROM (
        SELECT unnest(['latitude', 'longitude', 'x_coordinate', 'y_coordinate', 'hour_of_day', 'day_of_week'])
            AS feature
    ) LEFT JOIN shares USING (feature) GROUP BY feature
"""

YEARLY_MIX_CHANGE = f"""
    WITH shares AS (
        SELECT column_name, year, category, count(*) / sum(count(*)) OVER (PARTITION BY column_name, year) AS share,
            year = min(year) OVER (PARTITION BY column_name, category) AS is_new
        FROM ({unpivot_categoricals("incidents", FILL_UNKNOWN_TEMPLATE)}) WHERE year IS NOT NULL GROUP BY 1, 2, 3
    ),
    earlier AS (SELECT column_name, year + 1 AS year, category, share AS earlier_share FROM shares)
    SELECT column_name, year, count(share) AS categories, {count_where("is_new")} AS new_categories,
        CASE WHEN count(earlier_share) > 0 THEN sum(abs(coalesce(share, 0) - coalesce(earlier_share, 0))) / 2 END
            AS mix_distance
    FROM shares FULL JOIN earlier USING (column_name, year, category)
    GROUP BY 1, 2 HAVING count(share) > 0
"""

_COMPARED_COLUMNS = [column for column in COLUMNS if column not in ("id", "updated_on")]
_VERSION_WINDOW = "WINDOW own AS (PARTITION BY id ORDER BY updated_on NULLS FIRST, update_id NULLS FIRST)"
_CHANGED_COLUMNS = ", ".join(
    f"IF({column} IS DISTINCT FROM lag({column}) OVER own, '{column}', NULL)"
    for column in _COMPARED_COLUMNS
)

VERSION_HISTORY = f"""
    WITH versions AS (
        SELECT NULL::BIGINT AS update_id, {ALL_COLUMNS} FROM incidents
        UNION SELECT update_id, {ALL_COLUMNS} FROM incident_updates
        WHERE id IS NOT NULL AND primary_type IS NOT NULL AND arrest IS NOT NULL AND domestic IS NOT NULL
    ), compared AS (
        SELECT *, IF(row_number() OVER own = 1, NULL, concat_ws(',', {_CHANGED_COLUMNS})) AS changed_columns
        FROM versions {_VERSION_WINDOW}
    )
    SELECT id, (row_number() OVER own)::INT AS version_no, * EXCLUDE (id, changed_columns),
        lead(updated_on) OVER own AS valid_until, lead(id) OVER own IS NULL AS is_current, changed_columns
    FROM compared WHERE changed_columns IS DISTINCT FROM '' {_VERSION_WINDOW}
"""
