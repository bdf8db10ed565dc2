"""DuckDB SQL equivalent of the streaming ingestion job's final result."""

from beatbook.plans.ingest_sql import VALIDATED_LINES_CTES
from beatbook.plans.shared_sql import count_where

LINES_PER_FILE = f"""
    WITH {VALIDATED_LINES_CTES}
    SELECT e.file_name, {count_where("line_no != 1")} AS data_lines, count(a.line_id) AS accepted_lines,
        count(v.line_id) - count(a.line_id) AS duplicate_lines, data_lines - count(v.line_id) AS invalid_lines,
        {count_where("a.arrest")} AS arrests
    FROM extract_lines e LEFT JOIN valid v ON v.line_id = e.line_id LEFT JOIN accepted a ON a.line_id = e.line_id
    GROUP BY e.file_name
"""
