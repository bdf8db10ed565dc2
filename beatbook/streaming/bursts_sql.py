"""DuckDB SQL equivalent of the burst detection job's final result."""

BLOCK_BURSTS = """
    WITH gaps AS (
        SELECT block, id, date, date - lag(date) OVER (PARTITION BY block ORDER BY date) AS gap
        FROM incident_updates WHERE id IS NOT NULL AND block IS NOT NULL AND date IS NOT NULL
    ),
    runs AS (SELECT *, count(*) FILTER (WHERE gap > 86400000) OVER (PARTITION BY block ORDER BY date) AS run FROM gaps)
    SELECT block, epoch_ms(min(date)) AS first_time, epoch_ms(max(date)) AS last_time,
        count(DISTINCT id) AS incident_count
    FROM runs GROUP BY block, run HAVING count(DISTINCT id) > 1
"""
