"""DuckDB reference query for the full refresh."""

from beatbook.plans.ingest_sql import VALIDATED_LINES_CTES
from beatbook.plans.shared_sql import IS_COMPLETE, IS_TRAINING

ARTIFACT_COUNTS = f"""
    WITH {VALIDATED_LINES_CTES}
    SELECT unnest(['staging', 'warehouse']) AS artifact, 1 AS stage, count(*) AS row_count FROM accepted
    UNION ALL SELECT 'optimized', 2, count(*) FROM accepted
    UNION ALL SELECT 'q1', 2, count(DISTINCT district) FROM accepted
    UNION ALL SELECT 'q2', 2, least(15, count(DISTINCT primary_type)) FROM accepted
    UNION ALL SELECT 'q3', 2, count(DISTINCT hour(date)) FROM accepted
    UNION ALL SELECT 'q4', 2, count(DISTINCT year) FROM accepted WHERE year >= 2001
    UNION ALL SELECT 'q5', 2, count(DISTINCT month(date)) FROM accepted
    UNION ALL SELECT 'q6', 2, count(DISTINCT community_area) FROM accepted
    UNION ALL SELECT 'q7', 2, count(DISTINCT domestic) FROM accepted
    UNION ALL SELECT 'train', 3, count(*) FROM accepted WHERE {IS_COMPLETE} AND {IS_TRAINING}
    UNION ALL SELECT unnest(['test', 'predictions_rf', 'predictions_gbt']), 3, count(*)
    FROM accepted WHERE {IS_COMPLETE} AND NOT {IS_TRAINING}
    UNION ALL VALUES ('evaluation', 3, 2), ('schema_info', 4, 22), ('ml_features', 4, 4), ('ml_gridsearch', 4, 4)
"""
