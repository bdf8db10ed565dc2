"""DuckDB SQL equivalents of the ingest jobs."""

from beatbook.plans.shared_sql import (
    ALL_COLUMNS,
    ARREST_COUNT,
    IS_COMPLETE,
    count_where,
)
from beatbook.schema import FIELDS, Field

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"]*'

_SPLIT_CTE = f"""
    split AS (
        SELECT *, CASE WHEN regexp_full_match(line, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN list_transform(
            regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1),
            lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) END AS fields
        FROM extract_lines
    )
"""


def _parse_field_sql(field: Field, raw_expr: str) -> str:
    if field.kind == "text":
        return f"CASE WHEN length({raw_expr}) <= {field.limit} THEN {raw_expr} END"
    if field.kind == "whole":
        cast_expr = f"try_cast({raw_expr} AS INT{field.limit // 8})::INT{max(field.limit, 32) // 8}"
        return (
            f"CASE WHEN regexp_full_match({raw_expr}, '-?[0-9]+') THEN {cast_expr} END"
        )
    if field.kind == "double":
        cast_expr = f"try_cast({raw_expr} AS DOUBLE)"
        return f"CASE WHEN regexp_full_match({raw_expr}, '-?[0-9]+([.][0-9]+)?') AND isfinite({cast_expr}) THEN {cast_expr} END"
    if field.kind == "boolean":
        return f"CASE WHEN lower({raw_expr}) IN ('true', 'false') THEN lower({raw_expr}) = 'true' END"
    return f"""
        CASE WHEN {raw_expr} LIKE '0000-%' OR {raw_expr} LIKE '__/__/0000 %' THEN NULL
             WHEN regexp_full_match({raw_expr}, '\\d\\d/\\d\\d/\\d{{4}} (0[1-9]|1[0-2]):[0-5]\\d:[0-5]\\d [AP]M')
             THEN try_strptime({raw_expr}, '%m/%d/%Y %I:%M:%S %p')
             WHEN regexp_full_match({raw_expr}, '\\d{{4}}-\\d\\d-\\d\\dT([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d([.]\\d{{3}})?')
             THEN try_cast({raw_expr} AS TIMESTAMP) END
    """


def _field_violation_sql(position: int, field: Field) -> str:
    invalid_reason = "too_long" if field.kind == "text" else "bad_value"
    condition = f"{field.name} IS NULL" + (
        "" if field.required else f" AND fields[{position}] IS NOT NULL"
    )
    reason_expr = f"CASE WHEN fields[{position}] IS NULL THEN 'missing' ELSE '{invalid_reason}' END"
    return f"SELECT line_id, '{field.name}', file_name, {reason_expr} FROM records WHERE {condition}"


# CTEs for validation errors (failures), lines without errors (valid) and valid lines deduplicated by id (accepted).
VALIDATED_LINES_CTES = f"""
    {_SPLIT_CTE},
    records AS MATERIALIZED (
        SELECT line_id, file_name, fields,
            {", ".join(f"{_parse_field_sql(field, f'fields[{n}]')} AS {field.name}" for n, field in enumerate(FIELDS, start=1))}
        FROM split WHERE line_no != 1 AND len(fields) = 22
    ),
    failures AS MATERIALIZED (
        SELECT line_id, 'line' AS column_name, file_name, 'malformed' AS reason
        FROM split WHERE line_no != 1 AND len(fields) IS DISTINCT FROM 22
        UNION ALL {" UNION ALL ".join(_field_violation_sql(n, field) for n, field in enumerate(FIELDS, start=1))}
    ),
    valid AS (SELECT * FROM records ANTI JOIN failures USING (line_id)),
    accepted AS MATERIALIZED (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1)
"""

ACCEPTED_RECORDS = f"WITH {VALIDATED_LINES_CTES} SELECT {ALL_COLUMNS} FROM accepted"

LINE_VIOLATIONS = f"""
    WITH {VALIDATED_LINES_CTES}
    SELECT * FROM failures
    UNION ALL SELECT line_id, 'id', file_name, 'duplicate_id' FROM valid ANTI JOIN accepted USING (line_id)
"""

EXTRACT_CHECKS = f"""
    WITH {_SPLIT_CTE},
    records AS (
        SELECT fields, {_parse_field_sql(FIELDS[17], "fields[18]")} AS year FROM split WHERE line_no != 1 AND len(fields) = 22
    ),
    checks(check_name, observed, expected, is_minimum) AS (
        SELECT 'data_rows', count(*), 8500000, true FROM split WHERE line_no != 1
        UNION ALL SELECT 'header_fields', min(len(fields)), 22, true FROM split WHERE line_no = 1
        UNION ALL SELECT 'empty_arrest', {count_where("fields[9] IS NULL")}, 0, false FROM records
        UNION ALL SELECT 'min_year', min(year), 2001, true FROM records
        UNION ALL SELECT 'max_year', max(year), 2026, false FROM records
        UNION ALL SELECT 'duplicate_ids', count(fields[1]) - count(DISTINCT fields[1]), 0, false FROM records
    )
    SELECT check_name, observed::BIGINT AS observed, expected::BIGINT AS expected,
        coalesce(CASE WHEN is_minimum THEN observed >= expected ELSE observed <= expected END, false) AS passed
    FROM checks
"""

MERGED_PAGES = """
    SELECT 1::BIGINT AS merged_no, line_id, line FROM extract_lines
    WHERE line_id = (SELECT min(line_id) FROM extract_lines WHERE line_no = 1)
    UNION ALL SELECT 1 + row_number() OVER (ORDER BY line_id), line_id, line FROM extract_lines WHERE line_no != 1
"""

INGEST_RECONCILIATION = f"""
    WITH {VALIDATED_LINES_CTES}
    SELECT 'landed' AS stage, count(*) AS row_count, NULL::BIGINT AS arrests, NULL::BOOLEAN AS reconciled
    FROM extract_lines WHERE line_no != 1
    UNION ALL SELECT 'rejected', count(*), NULL, NULL FROM extract_lines ANTI JOIN accepted USING (line_id)
    WHERE line_no != 1
    UNION ALL SELECT unnest(['staging', 'warehouse', 'catalog']), count(*), {ARREST_COUNT}, true FROM accepted
    UNION ALL SELECT 'features', count(*), {ARREST_COUNT}, NULL FROM accepted WHERE {IS_COMPLETE}
"""
