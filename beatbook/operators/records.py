"""Reassemble multi-line CSV records without reading each file sequentially.

A line feed ends a record only outside quotes, and only a line with an odd number of quotes toggles the quote
state. These toggle lines are numbered across all splits. A multi-line record is the line range from one toggle to
the next, and in a well-formed file every second range is a record.

With parity alone, a single stray quote would invert the quote state for the rest of the file. A range is therefore
accepted only if it is well-formed CSV, and parity resets after a malformed one. This matches a sequential reader
that rejects a malformed line and resumes at the next. Only the lines of multi-line records are aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from beatbook.functions import csv_fields
from beatbook.operators import joins
from beatbook.operators.ordering import with_row_numbers
from beatbook.workspace import materialize, materialize_with_size, store

# Far more line feeds than the field length limits allow, so no chunk of a longer record can pass validation.
MAX_LINES_PER_RECORD = 10_000
_LINES_PER_TASK = 1_000_000
_STRIP_CARRIAGE_RETURN = r"IF(endswith(line, '\r'), string(left(binary(line), octet_length(line) - 1)), line) AS line"
_TOGGLES = csv_fields.has_odd_quotes("line")
_STAYS_INSIDE = csv_fields.continues_quoted_field("line")


def _explode_line_ranges(ranges: DataFrame, first: str, last: str) -> DataFrame:
    """Explode each range into one row per ``line_id`` from ``first`` to ``last``, splitting long ranges across tasks."""
    chunks = ranges.filter(f"{first} <= {last}").selectExpr(
        "*", f"explode(sequence({first}, {last}, {_LINES_PER_TASK}L)) AS run"
    )
    line_ids = (
        f"explode(sequence(run, least(run + {_LINES_PER_TASK - 1}, {last}))) AS line_id"
    )
    return chunks.repartition("run").selectExpr(*ranges.columns, line_ids)


def _find_record_ranges(lines: DataFrame, toggles: DataFrame) -> DataFrame:
    """Return the ``first`` line, ``last`` line and starting ``toggle_no`` of each range that parses as one record."""
    toggles = with_row_numbers(toggles, ["line_id"], "toggle_no")
    starts = toggles.filter("opens").selectExpr(
        "file_name", "toggle_no", "line_id AS first"
    )
    ends = toggles.filter("closes").selectExpr(
        "file_name", "toggle_no - 1 AS toggle_no", "line_id AS last"
    )
    ranges = materialize(
        starts.join(ends, ["toggle_no", "file_name"]).drop("file_name")
    )
    inner_lines = joins.broadcast_if_small(
        _explode_line_ranges(ranges, "first + 1", "last - 1").select(
            "line_id", "toggle_no"
        )
    )
    malformed = (
        lines.filter(f"NOT {_STAYS_INSIDE}")
        .join(inner_lines, "line_id")
        .select("toggle_no")
        .distinct()
    )
    return materialize(ranges.join(malformed, "toggle_no", "anti"))


def _drop_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Keep alternate ranges (first, third, ...) in each chain where a range starts on the previous one's last line."""
    chained = with_row_numbers(ranges, ["toggle_no"], "stretch_no").selectExpr(
        "*", "toggle_no - stretch_no AS chain"
    )
    chains = chained.groupBy("chain").agg(
        expr("min(toggle_no) AS chain_start"), expr("count(*) AS weight")
    )
    with_chain_start = joins.skew_aware_join(
        chained, chains.filter("weight > 1"), ["chain"], "left", spread_by="toggle_no"
    )
    return with_chain_start.filter(
        "chain_start IS NULL OR (toggle_no - chain_start) % 2 = 0"
    ).select("first", "last")


def _merge_record_lines(lines: DataFrame, record_ranges: DataFrame) -> DataFrame:
    """Merge the lines of each range in ``record_ranges`` into one row, leaving other lines unchanged."""
    chunk_expr = f"line_id - (line_id - first) % {MAX_LINES_PER_RECORD} AS part"
    record_line_ids, size_bytes = materialize_with_size(
        _explode_line_ranges(record_ranges, "first", "last").selectExpr(
            "line_id", chunk_expr
        )
    )
    is_candidate = f"({_TOGGLES} OR {_STAYS_INSIDE})"
    if size_bytes <= joins.BROADCAST_BYTES:
        record_line_ids = broadcast(record_line_ids)
        single_lines = lines.join(record_line_ids, "line_id", "anti")
    else:
        unmatched = materialize(
            lines.filter(is_candidate).join(record_line_ids, "line_id", "anti")
        )
        single_lines = lines.filter(f"NOT {is_candidate}").unionByName(unmatched)
        lines = lines.filter(is_candidate)
    merged = (
        lines.join(record_line_ids, "line_id")
        .groupBy("part", "file_name")
        .agg(
            expr("min(line_no) AS line_no"),
            expr(
                r"array_join(sort_array(collect_list(struct(line_id, line))).line, '\n') AS line"
            ),
        )
    )
    return single_lines.unionByName(
        materialize(merged.withColumnRenamed("part", "line_id"))
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble CSV records from lines split on line feeds. ``line_id`` must be consecutive within each file.

    Each record keeps the ``line_id`` and ``line_no`` of its first line, and ``line`` holds its full text without
    the trailing carriage return. A record longer than ``MAX_LINES_PER_RECORD`` lines cannot be valid and is
    returned in chunks of that size. ``lines`` is scanned several times, so it should be materialized.
    """
    quote_flags = (
        f"{csv_fields.opens_quoted_field('line')} AS opens",
        f"{csv_fields.closes_quoted_field('line')} AS closes",
    )
    toggles = store(
        lines.filter(_TOGGLES).selectExpr("line_id", "file_name", *quote_flags),
        paired="bool_or(opens) AND bool_or(closes)",
    )
    if toggles.measures["paired"]:
        lines = _merge_record_lines(
            lines, _drop_overlapping_ranges(_find_record_ranges(lines, toggles.rows))
        )
    toggles.free()
    return lines.selectExpr("line_id", "file_name", "line_no", _STRIP_CARRIAGE_RETURN)
