"""Streaming ingestion of records from CSV pages.

One query validates the records and passes the valid ones downstream as candidates. A second query deduplicates them
by id, tracking the accepted line in Spark's keyed state, and routes each candidate to staging or quarantine. Neither
query rereads the output of earlier batches.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from beatbook import schema
from beatbook.operators import extract
from beatbook.operators.joins import broadcast_if_small
from beatbook.operators.records import assemble_records
from beatbook.operators.summaries import merge_counts
from beatbook.plans.ingest import QUARANTINE_SCHEMA
from beatbook.sources import pages, tables
from beatbook.sources.catalog import CatalogDatabase
from beatbook.streaming.running import StreamSpec, Pace, read_upstream_output, run_flows
from beatbook.streaming.state import emit_top_row_changes
from beatbook.streaming.tables import BatchLog
from beatbook.workspace import run_concurrently, materialize, output_folder

STAGING_VIEW = "staging"
# Lines from raw pages are numbered in batch order. Each batch reserves a range of this many ids.
LINE_IDS_PER_BATCH = 10**12

_CANDIDATES_SCHEMA = StructType(
    [*schema.STAGING.fields, *schema.EXTRACT_LINES.fields]
).add("download_no", "long")
# Sort order for deduplicating by id. Raw pages have no download order beyond their file names, so download_no is 0.
_PRECEDENCE_COLUMNS = ["download_no", "file_name", "line_no"]
_LOG_SCHEMAS = {
    "arrivals": "file_name STRING, data_lines BIGINT, invalid_lines BIGINT",
    "holdings": "file_name STRING, accepted_lines BIGINT, arrests BIGINT",
    "staged": _CANDIDATES_SCHEMA,
    "withdrawn": "line_id BIGINT",
    "invalid": QUARANTINE_SCHEMA,
    "duplicates": QUARANTINE_SCHEMA,
}


class StreamingStagingTable:
    """A staging table deduplicated by id, with a quarantine and per-file counts for both.

    An accepted line is superseded when an earlier valid line with the same id arrives: one with a lower ``line_id``
    or, for raw pages, one that sorts first by file name and line number. The superseded line is then retracted and
    quarantined, and its file's counts are corrected.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._claims = f"{root}/claims"
        log_factories = [
            partial(BatchLog, spark, f"{root}/{name}", log_schema)
            for name, log_schema in _LOG_SCHEMAS.items()
        ]
        self._logs = dict(zip(_LOG_SCHEMAS, run_concurrently(spark, log_factories)))

    def _write(self, batch_id: int, **rows: DataFrame) -> None:
        run_concurrently(
            self.spark,
            [
                partial(self._logs[name].write, df, batch_id)
                for name, df in rows.items()
            ],
        )

    def accepted_query(self) -> str:
        staged, retracted = (
            self._logs[name].relation for name in ("staged", "withdrawn")
        )
        return f"SELECT {', '.join(schema.COLUMNS)} FROM {staged} LEFT ANTI JOIN {retracted} USING (line_id)"

    def rejected(self) -> DataFrame:
        """Return the raw rejected lines with their rejection reasons in ``problems``."""
        retracted = (
            self._logs["staged"]
            .read()
            .join(self._logs["withdrawn"].read(), "line_id", "semi")
        )
        duplicates = (
            self._logs["duplicates"]
            .read()
            .union(_mark_as_duplicates(retracted))
            .distinct()
        )
        return self._logs["invalid"].read().union(duplicates)

    def counts(self) -> DataFrame:
        batch_counts = (
            self._logs["arrivals"]
            .read()
            .unionByName(self._logs["holdings"].read(), allowMissingColumns=True)
        )
        return merge_counts(
            batch_counts.fillna(0), ["file_name"], batch_counts.columns[1:]
        ).selectExpr(
            *("file_name", "data_lines", "accepted_lines"),
            *(
                "data_lines - invalid_lines - accepted_lines AS duplicate_lines",
                "invalid_lines",
                "arrests",
            ),
        )

    def check_lines(
        self, lines: DataFrame, batch_id: int, download_no_expr: str = "line_id"
    ) -> None:
        """Validate a batch of lines, quarantine the invalid ones and append the valid ones as candidates.

        A retried batch appends its candidates again. This is safe because a line cannot supersede itself.
        """
        validated = materialize(
            extract.check_lines(
                lines.selectExpr("*", f"{download_no_expr} AS download_no")
            ),
            self.spark,
        )
        data_lines = extract.drop_headers(validated)
        flags = {
            "data_lines": "line_no != 1",
            "invalid_lines": "line_no != 1 AND problems != ''",
        }
        flagged = validated.selectExpr(
            "file_name",
            *(f"int({condition}) AS {name}" for name, condition in flags.items()),
        )
        self._write(
            batch_id,
            arrivals=merge_counts(flagged, ["file_name"], flags),
            invalid=data_lines.filter("problems != ''"),
        )
        data_lines.filter("problems = ''").select(*_CANDIDATES_SCHEMA.names).write.mode(
            "append"
        ).parquet(self._claims)

    def check_pages(self, text: DataFrame, batch_id: int) -> None:
        lines = pages.number_lines(
            text, first_line_id=batch_id * LINE_IDS_PER_BATCH + 1
        )
        self.check_lines(assemble_records(lines), batch_id, "0L")

    def settling(self, pace: Pace) -> StreamSpec:
        """Build the deduplication stream: the union of the candidates and the changes to each id's accepted line.

        ``change`` is null on candidate rows.
        """
        candidates = read_upstream_output(
            self.spark, self._claims, _CANDIDATES_SCHEMA, pace
        )
        changes = emit_top_row_changes(
            candidates.select("id", *_PRECEDENCE_COLUMNS, "line_id", "arrest"),
            _PRECEDENCE_COLUMNS,
            min,
        )
        return StreamSpec(
            "claims",
            candidates.unionByName(changes, allowMissingColumns=True),
            self._settle,
        )

    def _settle(self, rows: DataFrame, batch_id: int) -> None:
        rows = materialize(rows, self.spark)
        changes = rows.filter("change IS NOT NULL")
        candidates = rows.filter("change IS NULL")
        # Most candidates appear once and are accepted. They are written directly, and only conflicts are shuffled.
        conflict_ids = _find_conflicting_candidates(rows)
        join_condition = candidates.line_id.eqNullSafe(conflict_ids.claim_id)
        conflicts = materialize(
            candidates.join(conflict_ids, join_condition).dropDuplicates(["line_id"])
        )
        count_deltas = changes.selectExpr(
            "file_name", "change AS accepted_lines", "IF(arrest, change, 0) AS arrests"
        )
        # Write retractions first so readers never see a duplicate id.
        self._write(batch_id, withdrawn=changes.filter("change < 0"))
        self._write(
            batch_id,
            staged=candidates.join(conflict_ids, join_condition, "anti").union(
                conflicts.filter("outcome > 0").select(*candidates.columns)
            ),
            duplicates=_mark_as_duplicates(conflicts.filter("outcome IS NULL")),
            holdings=merge_counts(
                count_deltas, ["file_name"], count_deltas.columns[1:]
            ),
        )


def _find_conflicting_candidates(rows: DataFrame) -> DataFrame:
    """Return line ids of candidates that are repeated or not newly accepted, with max ``change`` as ``outcome``."""
    return broadcast_if_small(
        rows.groupBy(col("line_id").alias("claim_id"))
        .agg(
            expr("count_if(change IS NULL) AS copies"),
            expr("max(IF(line_id IS NULL, NULL, change)) AS outcome"),
        )
        .filter("copies > 1 OR copies = 1 AND NOT outcome <=> 1")
        .drop("copies")
    )


def _mark_as_duplicates(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        *schema.EXTRACT_LINES.names, lit(extract.DUPLICATE).alias("problems")
    )


def stream_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest lines incrementally using the ``extract_load`` rules and return per-file reconciliation counts.

    The ``staging`` view contains the accepted records, one per id.
    """
    root = output_folder(spark, output_dir, "stream_extract_ingest")
    staging = StreamingStagingTable(spark, root)
    CatalogDatabase(spark, root, database).replace_view(
        STAGING_VIEW, staging.accepted_query()
    )
    if folder := tables.find_pages_folder(spark, data_dir):
        validation_spec = StreamSpec(
            "pages",
            pages.stream_pages(spark, folder, pace.files_per_batch),
            staging.check_pages,
        )
    else:
        lines = tables.stream_table(
            spark, data_dir, "extract_lines", pace.files_per_batch
        )
        validation_spec = StreamSpec("lines", lines, staging.check_lines)
    run_flows(root, [validation_spec, staging.settling(pace)], pace)
    return staging.counts()
