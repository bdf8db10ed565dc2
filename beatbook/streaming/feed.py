"""Streaming views of the change feed. Versions and aggregates are kept in Spark's keyed state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook import schema
from beatbook.functions import times
from beatbook.functions.geo import CITY_BOUNDS
from beatbook.ml import training
from beatbook.operators import revisions, summaries
from beatbook.operators.preparation import IS_COMPLETE, SOURCE_COLUMNS
from beatbook.operators.revisions import VERSION_ORDER
from beatbook.plans.scoring import get_or_train_boosted_model
from beatbook.sources import formats, tables
from beatbook.sources.catalog import CatalogDatabase
from beatbook.sources.published import PublishedFolder
from beatbook.sources.serving import ServingDatabase
from beatbook.streaming.running import StreamSpec, Pace, run_flows
from beatbook.streaming.state import emit_top_row_changes, deduplicate_stream
from beatbook.streaming.tables import BatchLog
from beatbook.workspace import create_local_df, output_folder

LATE_AFTER_DAYS = 7

_STATE_COLUMNS = ["update_id", "updated_on", "primary_type", "district", "arrest"]
_QUALITY_FLAGS = {
    "total_rows": "true",
    "invalid_rows": f"NOT {revisions.IS_VALID}",
    "null_date_rows": "date IS NULL",
    "no_position_rows": "latitude IS NULL OR longitude IS NULL",
    "outside_rows": CITY_BOUNDS.excludes(),
    "arrests": "arrest",
}


def read_feed(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return tables.stream_table(
        spark, data_dir, "incident_updates", pace.files_per_batch
    )


def _upsert_by_id(
    view: str, rows: DataFrame, catalog: CatalogDatabase, folder: str, pace: Pace
) -> DataFrame:
    """Write each batch's updated rows to an upsert log and expose the latest row per id as a view."""
    upsert_log = BatchLog(catalog.spark, f"{folder}/{view}", rows.schema)
    catalog.replace_view(view, upsert_log.latest(["id"]))
    run_flows(folder, [StreamSpec(view, rows, upsert_log.write, "update")], pace)
    return catalog.read(view)


def _overwrite_serving_table(
    table: str, rows: DataFrame, serving: ServingDatabase, root: str, pace: Pace
) -> DataFrame:
    """Overwrite a small serving table after each batch.

    If no batch runs, the table is still written from the latest snapshot, so that a new process has it too.
    """
    spark = rows.sparkSession
    snapshots = PublishedFolder(rows.sparkSession, f"{root}/{table}")

    def read_latest_snapshot() -> DataFrame:
        folder = snapshots.current()
        return (
            formats.read_folder(spark, folder, rows.schema)
            if folder
            else create_local_df(spark, [], rows.schema)
        )

    def publish_snapshot(snapshot_df: DataFrame, _: int) -> None:
        snapshots.publish(lambda folder: formats.write_folder(snapshot_df, folder))
        serving.replace(table, read_latest_snapshot())

    initial_version = snapshots.edition()
    run_flows(root, [StreamSpec(table, rows, publish_snapshot, "complete")], pace)
    if snapshots.edition() == initial_version:
        serving.replace(table, read_latest_snapshot())
    return read_latest_snapshot()


def stream_incident_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track each incident's latest version, its version count, and when an arrest was first reported.

    The ``incident_state`` view has one row per id.
    """
    root = output_folder(spark, output_dir, "stream_incident_state")
    versions = (
        read_feed(spark, data_dir, pace)
        .filter("id IS NOT NULL")
        .select("id", "published_at", *_STATE_COLUMNS)
    )
    states = (
        deduplicate_stream(versions, ["update_id"])
        .groupBy("id")
        .agg(
            expr(f"{revisions.latest_version_expr(_STATE_COLUMNS)} AS newest"),
            expr("count(*) AS versions"),
            expr("min(IF(arrest, published_at, NULL)) AS first_arrest_at"),
        )
        .select(
            "id",
            *(f"newest.{column}" for column in _STATE_COLUMNS),
            "versions",
            "first_arrest_at",
        )
    )
    return _upsert_by_id(
        "incident_state", states, CatalogDatabase(spark, root, database), root, pace
    )


def stream_district_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    serving: ServingDatabase | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Serve live arrest rates per district. A newer version of an incident retracts the previous version's counts."""
    root = output_folder(spark, output_dir, "stream_district_rates")
    updates = read_feed(spark, data_dir, pace).select(
        "id", *VERSION_ORDER, "district", "arrest"
    )
    changes = emit_top_row_changes(
        updates.filter("id IS NOT NULL"), VERSION_ORDER
    ).selectExpr(
        "district", "change AS total_crimes", "IF(arrest, change, 0) AS arrests"
    )
    district_counts = summaries.merge_counts(changes, ["district"]).filter(
        "district IS NOT NULL AND total_crimes > 0"
    )
    rates = district_counts.selectExpr("*", summaries.ARREST_RATE)
    return _overwrite_serving_table(
        "district_rates",
        rates,
        serving or CatalogDatabase(spark, root, database),
        root,
        pace,
    )


def _late_reports_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, f"{root}/late_reports", schema.INCIDENT_UPDATES)


def late_reports(spark: SparkSession, root: str) -> DataFrame:
    """Return the deduplicated late reports that :func:`stream_hourly_volume` logged under ``root``."""
    return _late_reports_log(spark, root).read().distinct()


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count incidents per district and event-time hour, routing late reports to a separate log.

    A report is late if it was published over a week after the incident, regardless of when this job processes it.
    """
    root = output_folder(spark, output_dir, "stream_hourly_volume")
    reports = read_feed(spark, data_dir, pace).filter(
        "id IS NOT NULL AND date IS NOT NULL"
    )
    is_late = f"published_at > {times.epoch_to_timestamp_ntz('date')} + INTERVAL {LATE_AFTER_DAYS} DAYS"
    # Each (hour, district, id) yields up to two events, each counted once: the incident (0) and an arrest (1).
    events = reports.filter(f"NOT {is_late}").selectExpr(
        f"{times.floor_to('date', times.HOUR_MILLIS)} AS hour",
        *("district", "id", "explode(IF(arrest, array(0L, 1L), array(0L))) AS arrests"),
    )
    keys = ["window_start", "district"]
    window_start = f"{times.epoch_to_timestamp_ntz('hour')} AS window_start"
    increments = deduplicate_stream(events).selectExpr(
        window_start, "district", "1 - arrests AS incident_count", "arrests"
    )
    volume = summaries.merge_counts(increments, keys, ["incident_count", "arrests"])
    hourly_log = BatchLog(spark, f"{root}/hours", volume.schema)
    late_spec = StreamSpec(
        "late", reports.filter(is_late), _late_reports_log(spark, root).write
    )
    run_flows(
        root, [StreamSpec("hours", volume, hourly_log.write, "update"), late_spec], pace
    )
    return spark.sql(hourly_log.latest(keys))


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    database: str | None = None,
    serving: ServingDatabase | None = None,
) -> DataFrame:
    """Serve daily update counts, including constraint violations, missing values and out-of-bounds coordinates."""
    root = output_folder(spark, output_dir, "stream_quality_monitor")
    flagged = read_feed(spark, data_dir, pace).selectExpr(
        "update_id",
        "CAST(published_at AS DATE) AS feed_day",
        *(
            f"IF({condition}, 1, 0) AS {name}"
            for name, condition in _QUALITY_FLAGS.items()
        ),
    )
    daily_counts = summaries.merge_counts(
        deduplicate_stream(flagged, ["update_id"]), ["feed_day"], list(_QUALITY_FLAGS)
    )
    return _overwrite_serving_table(
        "daily_quality",
        daily_counts,
        serving or CatalogDatabase(spark, root, database),
        root,
        pace,
    )


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    database: str | None = None,
    pace: Pace = Pace(),
    max_train_rows: int | None = None,
) -> DataFrame:
    """Score updates as they arrive and keep the arrest probability for each incident's latest version.

    Without a ``model_dir``, the first run trains the boosted tree model, and restarts reuse it as long as the
    stored incidents are unchanged. Each model has its own checkpoint and scores, so switching to a new model
    rescores the whole feed. The ``current_scores`` view has one row per id.
    """
    root = output_folder(spark, output_dir, "stream_scoring")
    model = training.load_model(
        get_or_train_boosted_model(spark, data_dir, root, model_dir, max_train_rows)
    )
    updates = (
        read_feed(spark, data_dir, pace)
        .filter(IS_COMPLETE)
        .select("id", *VERSION_ORDER, *SOURCE_COLUMNS)
    )
    scores = revisions.get_latest_versions(
        training.score(model, updates), ["district", "probability", "prediction"]
    )
    catalog = CatalogDatabase(spark, root, database)
    return _upsert_by_id(
        "current_scores", scores, catalog, f"{root}/by_model/{model.uid}", pace
    ).drop("updated_on")
