"""Record a manifest of downloaded files and audit the landing folder against its checksums."""

import logging
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, regexp_extract, regexp_replace

from beatbook.sources import formats, landed
from beatbook.sources.published import PublishedFolder
from beatbook.workspace import materialize, output_folder

log = logging.getLogger(__name__)

_CODEC_SUFFIX_PATTERN = rf"(?:{'|'.join(map(re.escape, landed.CODECS))})\z"


def _manifest_folder(spark: SparkSession, root: str) -> PublishedFolder:
    return PublishedFolder(spark, f"{root}/manifest")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Read the file statistics from the latest manifest under ``root``."""
    return formats.read_csv(
        spark, _manifest_folder(spark, root).require(), landed.FILE_STATS_SCHEMA
    )


def record_manifest(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    only_new: bool = False,
) -> DataFrame:
    """Write a CSV manifest with the size and MD5 of every file in a landing folder, replacing any previous manifest.

    With ``only_new``, existing entries are kept, so each file is read only once and the next audit can still detect
    corruption in older files. Files that were unreadable, such as in-progress downloads, are treated as new.
    """
    root = output_folder(spark, output_dir, "record_manifest")
    if only_new and _manifest_folder(spark, root).current():
        existing_df = read_manifest(spark, root).filter("readable")
        # Safe to collect: one name per file, like the folder listing the driver already holds.
        recorded_names = {row.name for row in existing_df.select("name").collect()}
        stats_df = existing_df.unionByName(
            landed.compute_file_stats(spark, path, skipped=recorded_names)
        )
    else:
        stats_df = landed.compute_file_stats(spark, path)
    _manifest_folder(spark, root).publish(partial(formats.write_csv, stats_df))
    return read_manifest(spark, root)


def _with_copy_columns(stats_df: DataFrame, in_subfolders: bool) -> DataFrame:
    """Add ``copy_kind`` (the copy's subfolder) and ``file_name`` (the path within it, without the codec suffix)."""
    subfolder_pattern = r"\A([^/]+)/" if in_subfolders else r"\A()"
    return stats_df.withColumns(
        {
            "copy_kind": regexp_extract("name", subfolder_pattern, 1),
            "file_name": regexp_replace(
                regexp_replace("name", subfolder_pattern, ""), _CODEC_SUFFIX_PATTERN, ""
            ),
        }
    )


def audit_landing(
    spark: SparkSession, path: str, output_dir: str | None = None, download: str = ""
) -> DataFrame:
    """Validate the files in a landing folder against its manifest, creating the manifest if none exists.

    If set, ``download`` names the subfolder with the original files, and every other subfolder holds a copy of it,
    compressed or not. A file is ``intact`` if its content checksum matches the one recorded for the original.
    Otherwise its ``status`` is 'changed', 'unreadable', 'unrecorded' or 'missing' (with null file statistics).
    Mismatches are reported rather than raised, and landed files are never modified.
    """
    root = output_folder(spark, output_dir, "audit_landing")
    stats_df = materialize(landed.compute_file_stats(spark, path))
    if not _manifest_folder(spark, root).current():
        _manifest_folder(spark, root).publish(partial(formats.write_csv, stats_df))
        log.info("Recorded the files of %s as they are now", path)

    current_df, manifest_df = (
        _with_copy_columns(df, bool(download))
        for df in (stats_df, read_manifest(spark, root))
    )
    # If the download has both a compressed and an uncompressed version of a file, accept either checksum.
    expected_checksums_df = (
        manifest_df.filter(col("readable") & (col("copy_kind") == download))
        .groupBy("file_name")
        .agg(collect_set("content_md5").alias("recorded_md5s"))
    )
    missing_df = manifest_df.join(current_df, "name", "anti").select(
        "file_name", "copy_kind"
    )
    status_expr = """
        CASE WHEN name IS NULL THEN 'missing' WHEN NOT readable THEN 'unreadable'
            WHEN recorded_md5s IS NULL THEN 'unrecorded'
            WHEN array_contains(recorded_md5s, content_md5) THEN 'intact' ELSE 'changed' END
    """
    return (
        current_df.unionByName(missing_df, allowMissingColumns=True)
        .join(expected_checksums_df, "file_name", "left")
        .selectExpr(
            *(
                "file_name",
                "copy_kind",
                "stored_bytes",
                "stored_md5",
                "content_bytes",
                "content_md5",
                "line_count",
            ),
            *(f"{status_expr} = 'intact' AS intact", f"{status_expr} AS status"),
        )
    )
