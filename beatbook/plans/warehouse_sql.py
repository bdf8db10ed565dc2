"""DuckDB SQL equivalents of the warehouse jobs."""

from beatbook.plans.shared_sql import ARREST_COUNT, IS_COMPLETE, LATEST_UPDATES

CATALOG_OBJECTS = f"""
    SELECT 'incidents' AS object_name, 'external' AS object_kind, count(*) AS row_count, 22 AS column_count,
        {ARREST_COUNT} AS arrests
    FROM incidents
    UNION ALL SELECT 'incident_features', 'view', count(*), 30, {ARREST_COUNT} FROM incidents WHERE {IS_COMPLETE}
    UNION ALL SELECT 'incident_sample', 'table', least(count(*), 850000), 30, NULL FROM incidents WHERE {IS_COMPLETE}
    UNION ALL SELECT 'arrest_balance', 'view', count(DISTINCT arrest), 3, {ARREST_COUNT} FROM incidents
"""

YEAR_DISTRICT_CONTENTS = f"""
    SELECT year, district, count(*) AS row_count, {ARREST_COUNT} AS arrests, min(id) AS min_id, max(id) AS max_id
    FROM incidents GROUP BY year, district
"""

EXPORTED_ROWS = """
    SELECT id, nullif(primary_type, '') AS primary_type, nullif(description, '') AS description,
        nullif(location_description, '') AS location_description, arrest, district, latitude,
        nullif(location, '') AS location
    FROM incidents
"""

YEARS_AFTER_OVERWRITE = f"""
    WITH batch AS ({LATEST_UPDATES})
    SELECT year, count(*) AS row_count, {ARREST_COUNT} AS arrests, true AS replaced FROM batch GROUP BY year
    UNION ALL
    SELECT year, count(*), {ARREST_COUNT}, false FROM incidents
    WHERE NOT EXISTS (SELECT 1 FROM batch WHERE batch.year IS NOT DISTINCT FROM incidents.year)
    GROUP BY year
"""

REOPENED_OBJECTS = f"""
    SELECT object_name, row_count, column_count, NULL::INT AS partition_count, NULL::INT AS bucket_count,
        0::BIGINT AS differing_rows, 0::BIGINT AS rewritten_files
    FROM ({CATALOG_OBJECTS})
    UNION ALL SELECT 'incidents_optimized', count(*), 22, count(DISTINCT [year])::INT, 22, 0, 0 FROM incidents
"""
