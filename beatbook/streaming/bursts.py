"""Burst detection: sessionize the incidents on each block, with a maximum gap of one day.

A session window would keep all ids of a high-volume block under one key. Instead, two streaming queries each keep
state bounded by the number of calendar days. Reports from the same day always belong to the same session, so a
session's distinct id count is its number of distinct (id, day) pairs, minus one for each pair of successive report
days of an id that both fall within the session.

The first query tracks the report days of each (block, id) and converts reports to markers. A marker covers a range
of days and adds its ``ids`` delta to the session that contains the whole range. The second query tracks each block's
sessions and the pending markers that no session contains yet. A pending marker is applied once a late report merges
the sessions it spans.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions import times
from beatbook.streaming.feed import read_feed
from beatbook.streaming.running import StreamSpec, Pace, read_upstream_output, run_flows
from beatbook.streaming.state import pre_aggregate, with_keyed_state
from beatbook.streaming.tables import BatchLog
from beatbook.workspace import output_folder

MAX_GAP_MILLIS = times.DAY_MILLIS

# first_date and last_date are only meaningful for single-day markers.
_MARKERS_SCHEMA = "block STRING, from_day BIGINT, to_day BIGINT, first_date BIGINT, last_date BIGINT, ids BIGINT"
_SESSION_STATE_SCHEMA = "runs ARRAY<ARRAY<BIGINT>>, open_marks ARRAY<ARRAY<BIGINT>>"
_CHANGES_SCHEMA = "block STRING, first_date BIGINT, last_date BIGINT, incident_count BIGINT, change BIGINT"


def _emit_report_markers(
    key: tuple, reports: Iterator[list], state: tuple | None
) -> tuple[tuple, list[tuple]]:
    previous_days = state[0] if state else []
    days, markers = set(previous_days), []
    for day, first_date, last_date in reports:
        markers.append((day, day, first_date, last_date, int(day not in days)))
        days.add(day)
    old_pairs = set(pairwise(previous_days))
    new_pairs = set(pairwise(sorted(days)))
    markers += [
        (*day_pair, 0, 0, 1 if day_pair in old_pairs else -1)
        for day_pair in old_pairs ^ new_pairs
    ]
    return (sorted(days),), [(key[0], *marker) for marker in markers]


def _merge_spans(spans: list[list[int]]) -> list[list[int]]:
    """Merge ``[first_date, last_date, id_count]`` spans at most ``MAX_GAP_MILLIS`` apart into sessions."""
    sessions = []
    for first_date, last_date, id_count in sorted(spans):
        if sessions and first_date - sessions[-1][1] <= MAX_GAP_MILLIS:
            sessions[-1][1:] = (
                max(sessions[-1][1], last_date),
                sessions[-1][2] + id_count,
            )
        else:
            sessions.append([first_date, last_date, id_count])
    return sessions


def _update_sessions(
    key: tuple, marks: Iterator[list], state: tuple | None
) -> tuple[tuple, list[tuple]]:
    previous_sessions, pending = state or ([], [])
    spans = list(previous_sessions)
    deltas = Counter({(from_day, to_day): delta for from_day, to_day, delta in pending})
    for from_day, to_day, *span in marks:
        if from_day == to_day:
            spans.append(span)
        else:
            deltas[from_day, to_day] += span[-1]

    sessions, pending = _merge_spans(spans), []
    for (from_day, to_day), delta in deltas.items():
        index = (
            bisect_right(
                sessions, from_day, key=lambda session: session[0] // MAX_GAP_MILLIS
            )
            - 1
        )
        if index >= 0 and to_day <= sessions[index][1] // MAX_GAP_MILLIS:
            sessions[index][2] += delta
        elif delta:
            pending.append([from_day, to_day, delta])
    old, new = (
        {tuple(session) for session in snapshot if session[2] > 1}
        for snapshot in (previous_sessions, sessions)
    )
    return (sessions, pending), [
        (*key, *burst, 1 if burst in new else -1) for burst in old ^ new
    ]


def stream_block_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Detect bursts of two or more incidents on a block, each at most 24 hours after the previous one.

    Each batch writes a changelog under ``bursts``: ``change`` is 1 for new bursts and -1 for the ones they replace.
    """
    root = output_folder(spark, output_dir, "stream_block_bursts")
    day_expr = f"{times.floor_to('date', MAX_GAP_MILLIS)} div {MAX_GAP_MILLIS} AS day"
    reports = read_feed(spark, data_dir, pace).selectExpr(
        "block", "id", day_expr, "date AS first_date", "date AS last_date"
    )
    daily_reports = pre_aggregate(reports.dropna(), first_date="min", last_date="max")
    markers = with_keyed_state(
        daily_reports,
        ["block", "id"],
        _emit_report_markers,
        "days ARRAY<BIGINT>",
        _MARKERS_SCHEMA,
    )

    upstream_markers = read_upstream_output(
        spark, f"{root}/marks", markers.schema, pace
    )
    aggregated = pre_aggregate(
        upstream_markers, first_date="min", last_date="max", ids="sum"
    )
    changes = with_keyed_state(
        aggregated, ["block"], _update_sessions, _SESSION_STATE_SCHEMA, _CHANGES_SCHEMA
    ).selectExpr(
        "block",
        *(
            f"{times.epoch_to_timestamp_ntz(f'{bound}_date')} AS {bound}_time"
            for bound in ("first", "last")
        ),
        *("incident_count", "change"),
    )
    burst_log = BatchLog(spark, f"{root}/bursts", changes.schema)
    run_flows(
        root,
        [
            StreamSpec("marks", markers, f"{root}/marks"),
            StreamSpec("bursts", changes, burst_log.write),
        ],
        pace,
    )
    columns = changes.drop("change").columns
    return (
        burst_log.read()
        .groupBy(*columns)
        .sum("change")
        .filter("`sum(change)` > 0")
        .select(*columns)
    )
