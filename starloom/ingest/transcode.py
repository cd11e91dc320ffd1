"""Transcode a folder of CSV files to UTF-8."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.ingest.audits import audit_encodings
from starloom.ingest.detection import detect_encodings, resolve_read_encoding
from starloom.ingest.file_access import convert_files
from starloom.ingest.lines import CsvFolder
from starloom.operators.ordering import repartition_by_weight
from starloom.sources.database import Database
from starloom.sources.filesystem import Folder
from starloom.sources.scratch import ScratchDir

log = logging.getLogger(__name__)

_WRITE_RESULT_SCHEMA = (
    "byte_count bigint, char_count bigint, sha256 string, problem string"
)

# Fixed overhead of creating and renaming a file, expressed in bytes converted.
_FILE_BYTES = 1 << 20


def transcode_utf8(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write each CSV file as UTF-8 to the same relative path under `target` and return a report.

    Only the encoding changes, and the BOM is stripped from UTF-8 files. As during ingestion, a
    distributed scan of all bytes chooses between UTF-8 and ISO-8859-1. A failed file has nulls in
    the result and does not abort the job; its error is recorded in `conversion_report`.
    """
    source = CsvFolder(spark, folder)
    files = audit_encodings(source).select(
        "file_path", F.col("encoding").alias("source_encoding")
    )
    return _transcode_files(source, files, target, database).drop("problem")


def convert_detected_encoding(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Detect the encoding of each CSV file and transcode the file to UTF-8.

    Like `transcode_utf8`, but also handles UTF-16, Cyrillic and other encodings. Detection uses a
    distributed byte count over the whole file, so text that first appears late in the file is
    still decoded correctly. Undecodable bytes are replaced with U+FFFD.
    """
    source = CsvFolder(spark, folder)
    with ScratchDir(spark) as scratch:
        files = detect_encodings(source, scratch).select(
            "file_path",
            resolve_read_encoding(F.col("encoding")).alias("source_encoding"),
            "confidence",
        )
        return _transcode_files(source, scratch.hold(files), target, database).drop(
            "byte_count", "problem"
        )


def _transcode_files(
    source: CsvFolder, files: DataFrame, target: str | None, database: str | None
) -> DataFrame:
    """Transcode each `file_path` from its `source_encoding` and save the conversion report.

    Each input produces one output file and one checksum, so a single task streams it in chunks.
    Partitions are balanced by file size, so a large file gets its own task; `standardize_exports`
    splits large files instead.
    """
    spark = source.spark
    target_dir = Folder(spark, target or ScratchDir(spark).new_path())
    if source.root.contains(target_dir) or target_dir.contains(source.root):
        raise ValueError("the converted files need a folder apart from the exports")
    convert = partial(
        convert_files, source_uri=source.root.uri, target_uri=target_dir.uri
    )
    schema = ", ".join(
        [*(" ".join(column) for column in files.dtypes), _WRITE_RESULT_SCHEMA]
    )
    files_with_size = files.join(
        source.listing().select("file_path", "size"), "file_path"
    )
    with ScratchDir(spark) as scratch:
        weight = F.coalesce("size", F.lit(0)) + _FILE_BYTES
        balanced_files = repartition_by_weight(
            files_with_size, "file_path", weight, scratch
        ).select(*files.columns)
        reports = Database.open(spark, database).reports
        report = reports.replace(
            "conversion_report", balanced_files.mapInArrow(convert, schema)
        )
    if failure_count := report.where(F.isnotnull("problem")).count():
        log.error("%d files were not converted; see conversion_report", failure_count)
    return report
