"""Ingest jobs that load a landed CSV extract into the staging table, the warehouse and the catalog."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from beatbook import schema
from beatbook.operators import checksums, extract, preparation, quality
from beatbook.plans import warehouse
from beatbook.sources import files, formats, landed, pages, tables
from beatbook.sources.catalog import CatalogDatabase
from beatbook.sources.published import StepCheckpoint, PublishedFolder
from beatbook.workspace import (
    run_concurrently,
    create_local_df,
    output_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

PREVIEW_LINES = 3
QUARANTINE_SCHEMA = StructType([*schema.EXTRACT_LINES.fields]).add("problems", "string")


class StagingTables:
    """The typed staging table and its quarantine table, which are always published together."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.published = PublishedFolder(spark, f"{output_dir}/staging")

    def load(self, lines_df: DataFrame, strict: bool = False) -> None:
        """Validate ``lines_df`` and overwrite both tables. With ``strict``, any rejected line fails the load."""
        validated_df = extract.validate_lines(lines_df).selectExpr(
            *schema.COLUMNS,
            *extract.POSITION_COLUMNS,
            r"octet_length(line) - octet_length(replace(line, '\n', '')) + 1 AS line_count",
            "IF(problems = '', NULL, line) AS line",
            "problems",
            "IF(problems = '', 'accepted', 'rejected') AS outcome",
        )

        def write_tables(folder: str) -> None:
            writer = validated_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("outcome").parquet(folder)
            if strict and (
                rejected_row := self._read(
                    folder, "rejected", QUARANTINE_SCHEMA
                ).first()
            ):
                raise ValueError(
                    f"Line {rejected_row.line_no} of {rejected_row.file_name} is rejected: {rejected_row.problems}"
                )

        self.published.publish(write_tables)

    def _read(self, folder: str, outcome: str, columns: StructType) -> DataFrame:
        stored_df = self.spark.read.schema(
            StructType([*columns.fields]).add("outcome", "string")
        ).parquet(folder)
        return stored_df.filter(col("outcome") == outcome).drop("outcome")

    def accepted(self) -> DataFrame:
        return self._read(self.published.require(), "accepted", schema.STAGING)

    def accepted_with_places(self) -> DataFrame:
        """Return the accepted records with their source file positions (``first_line`` and ``line_count``)."""
        columns = (
            StructType([*schema.STAGING.fields])
            .add("line_no", "long")
            .add("line_count", "integer")
        )
        return self._read(
            self.published.require(), "accepted", columns
        ).withColumnRenamed("line_no", "first_line")

    def rejected(self) -> DataFrame:
        """Return the raw rejected lines, with their validation errors in ``problems``."""
        return self._read(self.published.require(), "rejected", QUARANTINE_SCHEMA)


def extract_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the extract into the staging table, quarantining lines with a constraint violation or duplicate id."""
    staging = StagingTables(spark, output_folder(spark, output_dir, "extract_load"))
    staging.load(tables.extract_lines(spark, data_dir), strict)
    return staging.accepted()


def load_bulk_file(
    spark: SparkSession, path: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load a single CSV file of any size into the staging table in parallel, supporting multiline quoted fields.

    Records are validated as in ``extract_load``, and rejected records are quarantined in full. Each accepted record
    includes its starting line number and line count. The result does not depend on input split boundaries.
    """
    staging = StagingTables(spark, output_folder(spark, output_dir, "load_bulk_file"))
    with scratch_scope():
        staging.load(pages.read_pages(spark, path), strict)
    return staging.accepted_with_places()


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation errors for each line that a load would reject, so that the source can be fixed."""
    return extract.explode_violations(
        extract.validate_lines(tables.extract_lines(spark, data_dir))
    )


def extract_verification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    expected: extract.ExtractExpectations = extract.ExtractExpectations(),
) -> DataFrame:
    """Check an extract's row count, header, labels, year range and id uniqueness before loading it.

    Failed checks are reported, not raised. Each run writes a timestamped report folder, with the check results
    and a data preview in ``report.txt`` and every page's size and checksum in ``pages``.
    """
    lines_df = tables.extract_lines(spark, data_dir)
    if pages_folder := tables.find_pages_folder(spark, data_dir):
        checksums_df = landed.compute_file_stats(spark, pages_folder).selectExpr(
            "name AS file_name",
            "line_count",
            "stored_bytes AS size_bytes",
            "stored_md5 AS md5",
        )
    else:
        checksums_df = checksums.compute_file_checksums(lines_df)
    started_at = datetime.now(UTC)
    folder = f"{output_folder(spark, output_dir, 'extract_verification')}/verification-{started_at:%Y%m%dT%H%M%S.%fZ}"
    checks_df, preview_rows, _ = run_concurrently(
        spark,
        [
            lambda: formats.store(
                extract.verify_lines(lines_df, expected), f"{folder}/checks"
            ),
            extract.drop_headers(lines_df)
            .orderBy("line_id")
            .limit(PREVIEW_LINES)
            .collect,
            lambda: formats.write_csv(checksums_df, f"{folder}/pages"),
        ],
    )
    report = [
        f"Extract in {data_dir}, verified at {started_at:%Y-%m-%d %H:%M:%S} UTC",
        "",
    ]
    for name, observed, limit, passed in checks_df.collect():
        report.append(
            f"{'PASS' if passed else 'FAIL'}  {name}: {observed} (limit {limit})"
        )
    report += ["", "First data lines:", *(row.line for row in preview_rows)]
    files.write_text(spark, f"{folder}/report.txt", "\n".join(report) + "\n")
    return checks_df


def extract_pages_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the pages into one extract with a single header.

    The output is written as part files; concatenate them in filename order to get the merged file.
    """
    merged_df = extract.merge_pages(tables.extract_lines(spark, data_dir))
    path = f"{output_folder(spark, output_dir, 'extract_pages_merge')}/merged"
    merged_df.select("line").write.mode("overwrite").text(path)
    log.info("Merged %d lines into %s", merged_df.count(), path)
    return merged_df


def run_ingest(
    spark: SparkSession, data_dir: str, root: str, database: CatalogDatabase
) -> DataFrame:
    """Load, export and register the extract under ``root``, and reconcile row counts across stages.

    The load and export steps are skipped if they already completed for the same input. The other steps are cheap and
    always rerun, which also restores the catalog if it did not persist after the previous run.
    """
    checkpoint = StepCheckpoint(spark, f"{root}/progress")
    staging = StagingTables(spark, root)
    lines_df = tables.extract_lines(spark, data_dir)
    export_path = warehouse.incidents_folder(root)

    checkpoint.once(
        "load", tables.extract_path(spark, data_dir), lambda: staging.load(lines_df)
    )
    staged_df = staging.accepted()
    database.replace("quality_snapshot", quality.snapshot(staged_df))
    export = partial(
        formats.write_folder, preparation.to_warehouse(staged_df), export_path
    )
    checkpoint.once("export", staging.published.require(), export)
    warehouse.register(database, export_path)

    stages = {
        "landed": extract.drop_headers(lines_df),
        "rejected": staging.rejected(),
        "staging": staged_df,
        "warehouse": formats.read_folder(spark, export_path, schema.INCIDENTS),
        "catalog": database.read(warehouse.INCIDENTS),
        "features": database.read(warehouse.FEATURES),
    }
    stage_stats = quality.measure_tables(stages)
    row_counts = {stage: stats.row_count for stage, stats in stage_stats.items()}
    reconciled = {
        "staging": row_counts["staging"] + row_counts["rejected"]
        == row_counts["landed"],
        "warehouse": row_counts["warehouse"] == row_counts["staging"],
        "catalog": row_counts["catalog"] == row_counts["staging"],
    }
    file_counts = {"warehouse": files.get_file_listing(spark, export_path).file_count}
    report = [
        (
            stage,
            stats.row_count,
            stats.arrests,
            reconciled.get(stage),
            file_counts.get(stage),
        )
        for stage, stats in stage_stats.items()
    ]
    report_schema = "stage STRING, row_count BIGINT, arrests BIGINT, reconciled BOOLEAN, file_count INT"
    return database.replace(
        "ingest_reconciliation", create_local_df(spark, report, report_schema)
    )


def ingest_stage_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the full ingest pipeline, from landed pages to catalog views, and reconcile row counts across stages."""
    root = output_folder(spark, output_dir, "ingest_stage_run")
    return run_ingest(
        spark, data_dir, root, CatalogDatabase(spark, root, database)
    ).drop("file_count")
