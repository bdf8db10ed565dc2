"""Parse and validate the lines of a raw CSV extract.

Input rows have ``line_id``, ``file_name``, ``line_no`` and ``line``; line 1 of each file is its header. A record
with multiline quoted fields arrives as a single row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook import schema
from beatbook.functions import csv_fields
from beatbook.operators.joins import skew_aware_join
from beatbook.operators.ordering import with_row_numbers
from beatbook.schema import Field
from beatbook.workspace import checkpoint

POSITION_COLUMNS = ["line_id", "file_name", "line_no"]
MALFORMED = "line:malformed"
DUPLICATE = "id:duplicate_id"


def drop_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no != 1")


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", f"{csv_fields.split_fields('line')} AS fields")


def _is_record(field_count: str, expected_count: int) -> str:
    """Build a SQL check for well-formed lines. Invalid UTF-8 fails, as splitting would silently turn it into U+FFFD."""
    return f"{field_count} <=> {expected_count} AND is_valid_utf8(line)"


def check_lines(lines: DataFrame, fields: Sequence[Field] = schema.FIELDS) -> DataFrame:
    """Add typed columns and ``problems``, a comma-separated list of 'column:reason' that is empty for valid lines.

    Materialize the result before filtering it. Otherwise predicate pushdown inlines the line-splitting expression
    into the filter once per field.
    """
    raw_exprs = {
        field: f"get(fields, {position})" for position, field in enumerate(fields)
    }
    cast_exprs = (
        f"{csv_fields.cast_field(field, expr)} AS {field.name}"
        for field, expr in raw_exprs.items()
    )
    error_exprs = ", ".join(
        csv_fields.validation_error(field, expr, field.name)
        for field, expr in raw_exprs.items()
    )
    return (
        _with_fields(lines)
        .selectExpr(
            "*",
            f"{_is_record(csv_fields.field_count('fields'), len(fields))} AS is_record",
            *cast_exprs,
        )
        .selectExpr(
            *lines.columns,
            *(field.name for field in fields),
            f"IF(is_record, array_join(array_compact(array({error_exprs})), ','), '{MALFORMED}') AS problems",
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate the data lines, flagging every valid line after the first with the same id as a duplicate.

    Duplicate ids are detected from each line's prefix, so only those lines are validated twice. The lines themselves
    are shuffled only if there are too many duplicate ids to broadcast.
    """
    keyed_lines = drop_headers(lines).selectExpr(
        "*", f"{csv_fields.parse_leading_integer('line')} AS claimed_id"
    )
    duplicate_ids = (
        keyed_lines.groupBy("claimed_id")
        .agg(F.expr("count(claimed_id) AS weight"))
        .filter("weight > 1")
    )
    first_valid = (
        check_lines(
            skew_aware_join(
                keyed_lines, duplicate_ids, ["claimed_id"], "semi", spread_by="line_id"
            )
        )
        .groupBy("claimed_id")
        .agg(
            F.expr("min(IF(problems = '', line_id, NULL)) AS first_line_id"),
            F.expr("count(*) AS weight"),
        )
    )
    return check_lines(
        skew_aware_join(
            keyed_lines, first_valid, ["claimed_id"], "left", spread_by="line_id"
        )
    ).selectExpr(
        *POSITION_COLUMNS,
        "line",
        *schema.COLUMNS,
        f"IF(problems = '' AND line_id > first_line_id, '{DUPLICATE}', problems) AS problems",
    )


def explode_violations(validated: DataFrame) -> DataFrame:
    """Return one row per rejected line and failing column."""
    return validated.selectExpr(
        "line_id", "file_name", "explode(split(nullif(problems, ''), ',')) AS problem"
    ).selectExpr(
        "line_id",
        "substring_index(problem, ':', 1) AS column_name",
        "file_name",
        "substring_index(problem, ':', -1) AS reason",
    )


def merge_pages(lines: DataFrame) -> DataFrame:
    """Return the first header as row 1, followed by all data lines in download order. Partitions follow that order."""
    header = lines.filter("line_no = 1").orderBy("line_id").limit(1)
    merged = header.union(drop_headers(lines)).selectExpr(
        "line_id", "line", "line_no != 1 AS is_data"
    )
    return with_row_numbers(
        merged, ["is_data", "line_id"], "merged_no", keep=checkpoint
    ).drop("is_data")


@dataclass(frozen=True)
class ExtractExpectations:
    """Data quality thresholds that a complete extract must meet."""

    min_rows: int = 8_500_000
    min_fields: int = len(schema.FIELDS)
    first_year: int = schema.FIRST_YEAR
    last_year: int = schema.LAST_YEAR


def verify_lines(
    lines: DataFrame, expectations: ExtractExpectations = ExtractExpectations()
) -> DataFrame:
    """Check an extract against ``expectations`` in a single pass. A check fails if its observed value is null."""

    def get_field_expr(column: str) -> str:
        return f"IF(is_record, nullif(get(fields, {schema.COLUMNS.index(column)}), ''), NULL)"

    year_expr = csv_fields.cast_field(
        schema.FIELDS[schema.COLUMNS.index("year")], "year"
    )
    checks = [
        ("data_rows", "count_if(line_no != 1)", ">=", expectations.min_rows),
        (
            "header_fields",
            "min(IF(line_no = 1, field_count, NULL))",
            ">=",
            expectations.min_fields,
        ),
        ("empty_arrest", "count_if(is_record AND arrest IS NULL)", "<=", 0),
        ("min_year", f"min({year_expr})", ">=", expectations.first_year),
        ("max_year", f"max({year_expr})", "<=", expectations.last_year),
        ("duplicate_ids", "count(id) - count(DISTINCT id)", "<=", 0),
    ]
    result_structs = ", ".join(
        f"named_struct('check_name', '{name}', 'observed', {name}, 'expected', {threshold}L,"
        f" 'passed', coalesce({name} {comparison} {threshold}, false))"
        for name, _, comparison, threshold in checks
    )
    return (
        _with_fields(lines)
        .selectExpr("*", f"{csv_fields.field_count('fields')} AS field_count")
        .selectExpr(
            "*",
            f"line_no != 1 AND {_is_record('field_count', len(schema.FIELDS))} AS is_record",
        )
        .selectExpr(
            "line_no",
            "field_count",
            "is_record",
            *(f"{get_field_expr(c)} AS {c}" for c in ("id", "arrest", "year")),
        )
        .selectExpr(
            *(
                f"CAST({metric_expr} AS BIGINT) AS {name}"
                for name, metric_expr, _, _ in checks
            )
        )
        .selectExpr(f"inline(array({result_structs}))")
    )
