"""A Spark catalog database that uses only external tables, so dropping a table never deletes data.

Spark's catalog is in-memory unless the session has a metastore. Each definition is therefore also persisted
alongside the tables, so that a later run can restore them all from the output directory alone.

A partitioned table's location cannot be changed atomically. Each version of a bucketed table is therefore a separate
table, and readers query a view over the live version. Altering a view is atomic, and filters on the partition and
bucket columns are pushed down through it.
"""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from beatbook.functions.values import literal, quoted
from beatbook.sources import files, formats
from beatbook.sources.published import PublishedFolder

log = logging.getLogger(__name__)

# Replaces the database name in persisted view definitions, so they can be restored under any database name.
_DATABASE_PLACEHOLDER = "`${database}`."
# The name suffix of a versioned table, and the definition file stored with its data.
_VERSION_SUFFIX_PATTERN = "__version_[0-9a-f]{12}"
_DEFINITION_FILE = "_definition.json"


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: partitioned by one column and hash-bucketed by another."""

    partition_by: str
    bucket_by: str
    buckets: int

    @property
    def storage(self) -> str:
        return (
            f"parquet PARTITIONED BY ({quoted(self.partition_by)})"
            f" CLUSTERED BY ({quoted(self.bucket_by)}) INTO {self.buckets} BUCKETS"
        )


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )


class CatalogDatabase:
    """A catalog database, created if it does not exist. All methods are idempotent."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str | None = None):
        """If ``name`` is omitted, derive it from ``output_dir`` so that runs in different directories never collide."""
        self.spark = spark
        self.location = f"{output_dir}/tables"
        self._notes = f"{output_dir}/definitions"
        self.name = (
            name or f"beatbook_{hashlib.sha256(output_dir.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {literal(self.location)}"
        )
        if name and spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            log.warning(
                "The database %s ends with this process; CatalogDatabase.reopen restores it",
                name,
            )

    @classmethod
    def reopen(
        cls, spark: SparkSession, output_dir: str, name: str | None = None
    ) -> "CatalogDatabase":
        """Re-register everything published under ``output_dir`` without modifying data. Raise if files are missing."""
        database = cls(spark, files.qualify_path(spark, output_dir), name)
        definitions = {
            table: files.read_json(spark, path)
            for table, path in database._note_paths().items()
        }
        if not definitions:
            raise FileNotFoundError(f"Nothing has been published in {output_dir}")
        for table, definition in definitions.items():
            if "path" in definition:
                database._require_files(table, definition["path"], definition["files"])
                database._create_table(
                    table,
                    definition["path"],
                    definition["columns"],
                    definition["storage"],
                )
            elif "versioned" in definition:
                database.declare_bucketed(table)
        for view, definition in definitions.items():
            if "query" in definition:
                database._create_view(
                    view,
                    definition["query"].replace(
                        _DATABASE_PLACEHOLDER, f"{quoted(database.name)}."
                    ),
                )
        return database

    def _require_files(self, table: str, path: str, expected_count: int) -> None:
        if files.count_data_files(self.spark, path) < expected_count:
            raise FileNotFoundError(
                f"Files of the table {table} are missing from {path}"
            )

    def _note_paths(self) -> dict[str, str]:
        return {
            name.removesuffix(".json"): f"{self._notes}/{name}"
            for name in files.list_names(self.spark, self._notes)
        }

    def _note(self, table: str, **definition: object) -> None:
        path = f"{self._notes}/{table}.json"
        if files.read_json(self.spark, path) != definition:
            files.write_text(self.spark, path, json.dumps(definition))

    def identifier(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def folder(self, table: str) -> str:
        """Return the storage directory for a table written by this database."""
        return f"{self.location}/{table}"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.identifier(table))

    def table_names(self, pattern: str = "*") -> list[str]:
        """List the tables and views whose names match a pattern such as ``ml_*``."""
        rows = self.spark.sql(
            f"SHOW TABLES IN {quoted(self.name)} LIKE {literal(pattern)}"
        ).collect()
        return sorted(
            name
            for _, name, is_temporary in rows
            if not is_temporary and not re.search(f"{_VERSION_SUFFIX_PATTERN}$", name)
        )

    def _details(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in rows}

    def _live(self, table: str) -> str:
        """Resolve a bucketed table's name to its live version. Any other name is returned unchanged."""
        exists = self.spark.catalog.tableExists(self.identifier(table))
        query = self._details(table).get("View Text", "") if exists else ""
        version_match = re.search(
            f"`({re.escape(table)}{_VERSION_SUFFIX_PATTERN})`$", query
        )
        return version_match[1] if version_match else table

    def kind(self, table: str) -> str:
        """Return 'view' for a view, 'table' for data stored in this database, or 'external' for data elsewhere."""
        details = self._details(self._live(table))
        if details["Type"] == "VIEW":
            return "view"
        return (
            "table" if f"/tables/{table}/" in f"{details['Location']}/" else "external"
        )

    def layout_of(self, table: str) -> tuple[int | None, int | None]:
        """Return a table's partition and bucket counts from the catalog, with None where not applicable."""
        table = self._live(table)
        details = self._details(table)
        partitions_query = f"SHOW PARTITIONS {self.identifier(table)}"
        return (
            (
                self.spark.sql(partitions_query).count()
                if "# Partition Information" in details
                else None
            ),
            int(details["Num Buckets"]) if "Num Buckets" in details else None,
        )

    def _exists(self, table: str) -> bool:
        """Check whether a table exists. Raise if it is not external, as replacing a managed table deletes its files."""
        exists = self.spark.catalog.tableExists(self.identifier(table))
        if exists and self._details(table)["Type"] != "EXTERNAL":
            raise ValueError(
                f"{self.name}.{table} is not an external table, so it is not replaced"
            )
        return exists

    def drop(self, table: str) -> None:
        """Drop a table from the catalog, keeping its data files and its persisted definition for :meth:`reopen`."""
        if (live_version := self._live(table)) != table:
            self.spark.sql(f"DROP VIEW {self.identifier(table)}")
        if self._exists(live_version):
            self.spark.sql(f"DROP TABLE {self.identifier(live_version)}")

    def _create_table(
        self, table: str, path: str, columns_ddl: str, storage: str
    ) -> None:
        self.drop(table)
        self.spark.sql(
            f"CREATE TABLE {self.identifier(table)} ({columns_ddl}) USING {storage} LOCATION {literal(path)}"
        )
        if "PARTITIONED BY" in storage:
            self.spark.catalog.recoverPartitions(self.identifier(table))

    def _declare(
        self, table: str, path: str, schema: StructType, storage: str
    ) -> DataFrame:
        """Register a table. If its schema and format are unchanged, only update its location so it stays available."""
        columns_ddl = _schema_to_ddl(schema)
        saved_definition = (
            files.read_json(self.spark, f"{self._notes}/{table}.json") or {}
        )
        is_unchanged = (
            saved_definition.get("columns"),
            saved_definition.get("storage"),
        ) == (columns_ddl, storage)
        if (
            is_unchanged
            and self._exists(table)
            and self.read(table).columns == schema.names
        ):
            self.spark.sql(
                f"ALTER TABLE {self.identifier(table)} SET LOCATION {literal(path)}"
            )
            self.spark.catalog.refreshTable(self.identifier(table))
        else:
            self._create_table(table, path, columns_ddl, storage)
        self._note(
            table,
            path=path,
            columns=columns_ddl,
            storage=storage,
            files=files.count_data_files(self.spark, path),
        )
        return self.read(table)

    def declare_parquet(self, table: str, path: str, schema: StructType) -> DataFrame:
        return self._declare(table, path, schema, "parquet")

    def declare_csv(self, table: str, path: str, schema: StructType) -> DataFrame:
        options = {**formats.CSV_DIALECT, "mode": "FAILFAST"}
        options_sql = ", ".join(
            f"{name} {literal(value)}" for name, value in options.items()
        )
        return self._declare(table, path, schema, f"csv OPTIONS ({options_sql})")

    def _published(self, table: str) -> tuple[str, dict]:
        """Return the path and definition of the latest fully written version."""
        path = PublishedFolder(self.spark, self.folder(table)).require()
        return path, files.read_json(self.spark, f"{path}/{_DEFINITION_FILE}")

    def _serve_published(self, table: str) -> None:
        """Point the ``table`` view at the latest published version."""
        path, definition = self._published(table)
        published_version = definition["version"]
        live_version = self._live(table)
        if live_version != published_version:
            self._create_table(
                published_version, path, definition["columns"], definition["storage"]
            )
            if live_version == table:
                self.drop(table)
            columns = ", ".join(
                map(quoted, StructType.fromDDL(definition["columns"]).names)
            )
            self._create_view(
                table, f"SELECT {columns} FROM {self.identifier(published_version)}"
            )
        self._note(table, versioned=True)

    def declare_bucketed(self, table: str) -> DataFrame:
        """Register the output of an earlier :meth:`replace_bucketed` in a catalog that has no entry for it."""
        path, definition = self._published(table)
        self._require_files(table, path, definition["files"])
        self._serve_published(table)
        return self.read(table)

    def _write_aside(self, table: str, write_fn: Callable[[str], None]) -> str:
        """Write a new version alongside the live one, which stays readable even if the write fails."""
        self._exists(table)
        return PublishedFolder(self.spark, self.folder(table)).publish(write_fn)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a Snappy-compressed Parquet table from ``df``."""
        return self.declare_parquet(
            table,
            self._write_aside(table, partial(formats.write_folder, df)),
            df.schema,
        )

    def replace_delimited(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a CSV table from ``df``."""
        return self.declare_csv(
            table, self._write_aside(table, partial(formats.write_csv, df)), df.schema
        )

    def _write_buckets(self, df: DataFrame, layout: TableLayout, path: str) -> None:
        """Write bucketed files to ``path`` via a temporary staging table, as Spark only supports bucketing for tables.

        Rows are rebalanced by partition and bucket, producing one file per combination. A skewed bucket
        that is too large for one task is split across several.
        """
        staging_table = f"staged_{uuid.uuid4().hex}"
        bucket_id = expr(f"pmod(hash({quoted(layout.bucket_by)}), {layout.buckets})")
        try:
            (
                df.withColumn("_bucket", bucket_id)
                .hint("rebalance", layout.partition_by, "_bucket")
                .drop("_bucket")
                .write.mode("overwrite")
                .format("parquet")
                .options(
                    path=path, compression="snappy", partitionOverwriteMode="static"
                )
                .partitionBy(layout.partition_by)
                .bucketBy(layout.buckets, layout.bucket_by)
                .saveAsTable(self.identifier(staging_table))
            )
        finally:
            self.drop(staging_table)

    def replace_bucketed(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Atomically replace a partitioned, bucketed table, so readers never see it missing or partially written.

        ``check`` validates the new data before it is published and may raise to reject it. In-flight reads of
        the previous version can finish, as its files are retained until the next replacement.
        """
        published_dir = PublishedFolder(self.spark, self.folder(table))
        if published_dir.current() and files.exists(
            self.spark, f"{published_dir.current()}/{_DEFINITION_FILE}"
        ):
            # A run interrupted just before the view swap leaves readers on files that are about to be overwritten.
            self._serve_published(table)
        self._exists(self._live(table))

        def write_version(path: str) -> None:
            if stale_definition := files.read_json(
                self.spark, f"{path}/{_DEFINITION_FILE}"
            ):
                self.drop(stale_definition["version"])
            self._write_buckets(df, layout, path)
            if check:
                check(formats.read_folder(self.spark, path, df.schema))
            definition = {
                "version": f"{table}__version_{uuid.uuid4().hex[:12]}",
                "columns": _schema_to_ddl(df.schema),
                "storage": layout.storage,
                "files": files.count_data_files(self.spark, path),
            }
            files.write_text(
                self.spark, f"{path}/{_DEFINITION_FILE}", json.dumps(definition)
            )

        published_dir.publish(write_version)
        self._serve_published(table)
        return self.read(table)

    def _create_view(self, view: str, query: str) -> None:
        """Create or alter a view. ``CREATE OR REPLACE`` would drop it first, racing with concurrent readers."""
        command = (
            "ALTER"
            if self.spark.catalog.tableExists(self.identifier(view))
            else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {self.identifier(view)} AS {query}")

    def replace_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view. ``query`` may reference files and this database's tables, but not other views."""
        self._create_view(view, query)
        self._note(
            view, query=query.replace(f"{quoted(self.name)}.", _DATABASE_PLACEHOLDER)
        )
        return self.read(view)
