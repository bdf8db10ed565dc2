"""Merge stored incidents with a change feed that contains duplicate and out-of-order updates.

Versions of an incident are ordered by ``updated_on`` and then ``update_id``, nulls first. A row that did not
come from the feed has no ``update_id``, so an update with the same ``updated_on`` takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook import schema
from beatbook.functions.values import all_not_null, percent
from beatbook.operators.joins import skew_aware_join
from beatbook.operators.ordering import range_sort
from beatbook.workspace import materialize

VERSION_ORDER = ["updated_on", "update_id"]
# An update that violates the incident table's not-null constraints is never applied.
IS_VALID = all_not_null(schema.REQUIRED_COLUMNS)
MAX_VERSIONS_PER_TASK = 100

_CONTENT_COLUMNS = [
    column for column in schema.COLUMNS if column not in ("id", "updated_on")
]
_VERSION_STRUCT = f"struct({', '.join([*VERSION_ORDER, *_CONTENT_COLUMNS])}) AS version"


def deduplicate_updates(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``update_id`` and ``columns``, dropping redeliveries. Duplicates are identical, so any can be kept."""
    return updates.select("update_id", *columns).distinct()


def latest_version_expr(columns: Sequence[str]) -> str:
    """Return a SQL aggregate for the latest version, as a struct of the ordering columns and ``columns``."""
    return f"max(struct({', '.join(dict.fromkeys([*VERSION_ORDER, *columns]))}))"


def get_latest_versions(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest version per id. Partial aggregation keeps one row per id per task, even for hot keys."""
    payload_columns = [column for column in columns if column != "id"]
    return (
        versions.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(expr(f"{latest_version_expr(payload_columns)} AS version"))
        .select("id", "version.*")
    )


def as_versions(incidents: DataFrame) -> DataFrame:
    """Add a null ``update_id`` if the column is missing, so stored incidents can be ordered against updates."""
    return (
        incidents
        if "update_id" in incidents.columns
        else incidents.selectExpr("*", "CAST(NULL AS BIGINT) AS update_id")
    )


def get_latest_valid_updates(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest valid update per id, materialized so Spark knows its size and can broadcast it if small."""
    return materialize(get_latest_versions(updates.filter(IS_VALID), columns))


def select_upserts(
    stored: DataFrame, latest_updates: DataFrame, stored_columns: Sequence[str] = ()
) -> DataFrame:
    """Filter the updates, one per id, to those that insert a new id or supersede the stored version.

    ``is_new`` marks inserts; otherwise ``stored_<column>`` holds the previous value of each of ``stored_columns``.
    Stored rows without an update are filtered out first to avoid shuffling them.
    """
    version_expr = f"struct({', '.join(VERSION_ORDER)})"
    stored_versions = (
        as_versions(stored)
        .join(latest_updates, "id", "semi")
        .selectExpr(
            "id",
            f"{version_expr} AS stored_version",
            *(f"{column} AS stored_{column}" for column in stored_columns),
        )
    )
    return (
        latest_updates.join(stored_versions, "id", "left")
        .filter(f"stored_version IS NULL OR {version_expr} > stored_version")
        .selectExpr("*", "stored_version IS NULL AS is_new")
        .drop("stored_version")
    )


def upsert_rows(stored: DataFrame, upserts: DataFrame) -> DataFrame:
    """Merge ``upserts`` into ``stored`` by id, replacing matching rows and inserting the rest."""
    return stored.join(upserts, "id", "anti").unionByName(
        upserts.select(*stored.columns)
    )


def get_current_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest version of each incident across the stored rows and the valid updates."""
    return upsert_rows(
        stored,
        materialize(
            select_upserts(stored, get_latest_valid_updates(updates, schema.COLUMNS))
        ),
    )


def label_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize how revisions changed the arrest labels of stored incidents, grouped by stored year."""
    revised_labels = get_latest_valid_updates(updates, ["arrest"]).selectExpr(
        "id", "updated_on AS revised_on", "arrest AS revised_arrest"
    )
    is_revised = "revised_arrest IS NOT NULL AND (updated_on IS NULL OR revised_on >= updated_on)"
    return (
        stored.join(revised_labels, "id", "left")
        .groupBy("year")
        .agg(
            expr("count(*) AS total"),
            expr(f"count_if({is_revised}) AS revised"),
            expr("count_if(arrest) AS stored_arrests"),
            expr(f"count_if({is_revised} AND revised_arrest AND NOT arrest) AS gained"),
            expr(
                f"count_if({is_revised} AND arrest AND NOT revised_arrest) AS withdrawn"
            ),
        )
        .selectExpr(
            "*",
            f"{percent('stored_arrests', 'total')} AS stored_rate",
            f"{percent('stored_arrests + gained - withdrawn', 'total')} AS current_rate",
        )
    )


def compute_count_deltas(upserts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the output of :func:`select_upserts` into signed deltas to each group's counts."""
    additions = f"{', '.join(keys)}, 1L, IF(arrest, 1L, 0L)"
    retractions = f"{', '.join(f'stored_{key}' for key in keys)}, IF(is_new, 0L, -1L), IF(stored_arrest, -1L, 0L)"
    aliases = ", ".join([*keys, "total_crimes", "arrests"])
    return upserts.selectExpr(
        f"stack(2, {additions}, {retractions}) AS ({aliases})"
    ).filter("total_crimes != 0")


def _filter_changed_versions(versions: DataFrame, previous_expr: str) -> DataFrame:
    """Add ``changed_columns`` and drop versions whose content matches the previous version."""
    change_exprs = ", ".join(
        f"IF(version.{column} <=> before.{column}, NULL, '{column}')"
        for column in _CONTENT_COLUMNS
    )
    return (
        versions.selectExpr("*", f"{previous_expr} AS before")
        .selectExpr(
            "*",
            f"IF(before IS NULL, NULL, concat_ws(',', {change_exprs})) AS changed_columns",
        )
        .filter("changed_columns IS NULL OR changed_columns != ''")
    )


def _as_history(changes: DataFrame, version_no_expr: str, next_expr: str) -> DataFrame:
    return changes.selectExpr(
        "*", f"CAST({version_no_expr} AS INT) AS version_no", f"{next_expr} AS after"
    ).selectExpr(
        *("id", "version_no", "version.update_id"),
        *(f"version.{column}" for column in schema.COLUMNS if column != "id"),
        *(
            "after.updated_on AS valid_until",
            "after IS NULL AS is_current",
            "changed_columns",
        ),
    )


def _build_short_histories(versions: DataFrame) -> DataFrame:
    """Build histories for ids with few versions. Both windows share one shuffle and one sort."""
    id_window = "OVER (PARTITION BY id ORDER BY version)"
    changes = _filter_changed_versions(
        versions.selectExpr("id", _VERSION_STRUCT), f"lag(version) {id_window}"
    )
    return _as_history(
        changes, f"row_number() {id_window}", f"lead(version) {id_window}"
    )


def _build_long_histories(versions: DataFrame) -> DataFrame:
    """Build histories for hot keys within range partitions. Only partition boundaries are combined in one task."""
    partitioned = materialize(
        range_sort(versions, ["id", *VERSION_ORDER]).selectExpr(
            "id", "spark_partition_id() AS piece", _VERSION_STRUCT
        )
    )
    local_window = "OVER (PARTITION BY id, piece ORDER BY version)"
    boundary_window = "OVER (PARTITION BY id ORDER BY piece)"
    keys = ["id", "piece"]

    def with_boundary_values(
        df: DataFrame, agg_exprs: list[str], boundary_exprs: list[str]
    ) -> DataFrame:
        """Aggregate per id and partition, evaluate ``boundary_exprs`` across partitions, and join the result back."""
        partition_stats = df.groupBy(*keys).agg(
            expr("count(*) AS weight"), *map(expr, agg_exprs)
        )
        boundaries = partition_stats.selectExpr(
            *keys,
            "weight",
            *boundary_exprs,
            "count(*) OVER (PARTITION BY id) > 1 AS is_cut",
        )
        return skew_aware_join(
            df,
            boundaries.filter("is_cut").drop("is_cut"),
            keys,
            "left",
            spread_by="version.update_id",
        )

    with_previous = with_boundary_values(
        partitioned,
        ["max(version) AS last"],
        [f"lag(last) {boundary_window} AS carried"],
    )
    changes = _filter_changed_versions(
        with_previous, f"coalesce(lag(version) {local_window}, carried)"
    )
    materialized_changes = materialize(
        changes.select(*keys, "version", "changed_columns")
    )
    boundary_exprs = [
        f"sum(weight) {boundary_window} - weight AS earlier",
        f"lead(first) {boundary_window} AS carried",
    ]
    return _as_history(
        with_boundary_values(
            materialized_changes, ["min(version) AS first"], boundary_exprs
        ),
        f"coalesce(earlier, 0) + row_number() {local_window}",
        f"coalesce(lead(version) {local_window}, carried)",
    )


def build_version_history(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each id's version history (SCD Type 2), skipping versions that change only ``updated_on``.

    Adds ``version_no``, ``valid_until``, ``is_current`` and ``changed_columns``. Most ids have few versions and
    need one shuffle. Hot keys are detected first, from the id column alone, and spread over several tasks.
    """
    valid_updates = updates.filter(IS_VALID)
    versions = as_versions(stored).unionByName(
        deduplicate_updates(valid_updates, schema.COLUMNS)
    )
    version_counts = (
        stored.select("id").union(valid_updates.select("id")).groupBy("id").count()
    )
    hot_keys = materialize(
        version_counts.filter(f"count > {MAX_VERSIONS_PER_TASK}").selectExpr(
            "id AS busy_id"
        )
    )
    if hot_keys.isEmpty():
        return _build_short_histories(versions)
    regular_versions, hot_versions = (
        versions.join(hot_keys, expr("id <=> busy_id"), how) for how in ("anti", "semi")
    )
    return _build_short_histories(regular_versions).union(
        _build_long_histories(hot_versions)
    )
