"""Strict parsing of a single CSV record.

Spark's CSV reader silently repairs stray quotes and trims or coerces values. A load that has to
account for every line needs to know exactly which field failed which rule, so fields are split and
cast here with built-in expressions instead.
"""

from beatbook.schema import Field

_ESCAPED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_CONTENT = rf'(?<="){_ESCAPED_TEXT}(?=")'
_BARE_CONTENT = r'(?<!")[^,"]*+(?=,)'
# No valid field contains an unescaped quote, so this sentinel matches only if all preceding fields are well formed.
_END_SENTINEL = '-"'
_NEXT_FIELD = (
    rf'\G"?+({_QUOTED_CONTENT}|{_BARE_CONTENT}|(?<=,){_END_SENTINEL}\z)(?:"?+,|\z)'
)

_FIELD = rf'(?:"{_ESCAPED_TEXT}"|[^,"]*+)'
_UNCLOSED_RECORD = rf'(?:{_FIELD},)*+"{_ESCAPED_TEXT}'

_LEADING_INTEGER = r'\A"?(-?[0-9]++)'
_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_YEAR = r"(?!0000)[0-9]{4}"
_MINUTE_AND_SECOND = r":[0-5][0-9]:[0-5][0-9]"
_MONTH_FIRST_TIME = (
    rf"\A[0-9][0-9]/[0-9][0-9]/{_YEAR} (?:0[1-9]|1[0-2]){_MINUTE_AND_SECOND} [AP]M\z"
)
_ISO_TIME = rf"\A{_YEAR}-[0-9][0-9]-[0-9][0-9]T(?:[01][0-9]|2[0-3]){_MINUTE_AND_SECOND}(?:\.[0-9]{{3}})?\z"
_INTEGER_TYPES = {16: "SMALLINT", 32: "INT", 64: "BIGINT"}


def has_odd_quotes(line: str) -> str:
    return (
        f"""((octet_length({line}) - octet_length(replace({line}, '"', ''))) % 2 = 1)"""
    )


def opens_quoted_field(line: str) -> str:
    """Check whether the line is a valid start of a multiline record, ending inside a quoted field."""
    return rf"({line} RLIKE r'\A{_UNCLOSED_RECORD}\z')"


def continues_quoted_field(line: str) -> str:
    """Check whether the line is a valid continuation line, both starting and ending inside a quoted field."""
    return rf"""({line} RLIKE r'\A{_ESCAPED_TEXT}(?:",{_UNCLOSED_RECORD})?\z')"""


def closes_quoted_field(line: str) -> str:
    """Check whether the line is a valid end of a multiline record, closing its open quoted field."""
    return rf"""({line} RLIKE r'\A{_ESCAPED_TEXT}"(?:,{_FIELD})*+\r?\z')"""


def split_fields(line: str) -> str:
    """Split a record into fields without their enclosing quotes, stopping at the first malformed field."""
    return (
        f"regexp_extract_all(concat({line}, ',{_END_SENTINEL}'), r'{_NEXT_FIELD}', 1)"
    )


def field_count(fields: str) -> str:
    """Return the number of fields found by :func:`split_fields`, or null if the line is malformed CSV.

    The lambda excludes the enclosing projection from whole-stage code generation. Otherwise, casting a full
    record generates a method too large for the JVM to JIT-compile, which is over twice as slow.
    """
    return f"IF(exists(slice({fields}, -1, 1), last -> last = '{_END_SENTINEL}'), size({fields}) - 1, NULL)"


def parse_leading_integer(line: str) -> str:
    """Parse the leading integer without splitting the line; null if it is missing or does not fit in a BIGINT."""
    return f"try_cast(nullif(regexp_extract({line}, r'{_LEADING_INTEGER}', 1), '') AS BIGINT)"


def _parse_timestamp(raw: str) -> str:
    hour = f"CAST(substr({raw}, 12, 2) AS INT) % 12 + IF(endswith({raw}, 'PM'), 12, 0)"
    iso_string = (
        f"concat(substr({raw}, 7, 4), '-', substr({raw}, 1, 2), '-', substr({raw}, 4, 2),"
        f" 'T', {hour}, substr({raw}, 14, 6))"
    )
    return (
        f"try_cast(CASE WHEN {raw} RLIKE r'{_MONTH_FIRST_TIME}' THEN {iso_string}"
        f" WHEN {raw} RLIKE r'{_ISO_TIME}' THEN {raw} END AS TIMESTAMP_NTZ)"
    )


def cast_field(field: Field, raw: str) -> str:
    """Cast a value from :func:`split_fields` to the field's type; null if empty, malformed or over the limit."""
    if field.kind == "text":
        unescaped = f"""replace({raw}, '""', '"')"""
        return f"IF({raw} != '' AND length({unescaped}) <= {field.limit}, {unescaped}, NULL)"
    if field.kind == "whole":
        number = f"try_cast(IF({raw} RLIKE r'{_INTEGER}', {raw}, NULL) AS {_INTEGER_TYPES[field.limit]})"
        return f"CAST({number} AS {_INTEGER_TYPES[max(field.limit, 32)]})"
    if field.kind == "double":
        number = f"CAST({raw} AS DOUBLE)"
        is_finite = f"(length({raw}) < 300 OR abs({number}) < double('inf'))"
        return f"IF({raw} RLIKE r'{_DECIMAL}' AND {is_finite}, {number}, NULL)"
    if field.kind == "boolean":
        return f"CASE lower({raw}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return _parse_timestamp(raw)


def validation_error(field: Field, raw: str, parsed: str) -> str:
    """Return 'column:reason' if the field fails validation, otherwise null."""
    missing_error = f"'{field.name}:missing'" if field.required else "NULL"
    reason = "too_long" if field.kind == "text" else "bad_value"
    return f"CASE WHEN {parsed} IS NULL THEN IF({raw} = '', {missing_error}, '{field.name}:{reason}') END"
