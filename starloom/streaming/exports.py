"""Streaming ingestion of sales CSV files as they arrive in a directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import real_date
from starloom.ingest.exports import CsvDataset
from starloom.ingest.lines import CsvFolder
from starloom.ingest.listing import find_files
from starloom.ingest.load import SALES_EXPORTS, log_outcomes
from starloom.ingest.names import FILE_PREFIX, table_name
from starloom.operators.relational import union_shards
from starloom.session import using_settings
from starloom.sources.database import Database
from starloom.sources.filesystem import escape_glob
from starloom.sources.raw import MAX_FILE_AGE, empty_table
from starloom.sources.schemas import SALES_COLUMNS
from starloom.sources.scratch import ScratchDir
from starloom.streaming.runner import Pace, run_stream

BATCH_COLUMN = "batch"
ARRIVED_FILES_TABLE = "arrived_files"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Spark re-lists each batch's files, by default with one task per file. This caps the task count.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_csv_ingest(
    spark: SparkSession,
    folder: str,
    database: str | None = None,
    pace: Pace = Pace(),
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Append each new yearly sales file under `folder` to its raw table, exactly once.

    Returns the stored row count, units and first order date per file. Each file's load status is
    recorded in the `arrived_files` report. Files must appear atomically: write to a name that does
    not end in `.csv`, then rename. Spark's file source skips empty files and paths with a component
    starting with `_` or `.`, so those are discovered by listing the directory between batches.
    """
    db = Database.open(spark, database)
    csv_folder = CsvFolder(spark, folder, prefix)
    columns = {"file_path": "string", **SALES_COLUMNS, BATCH_COLUMN: "bigint"}

    def ensure_table(table: str) -> None:
        if not db.has(table):
            db.replace(table, empty_table(spark, columns), partition=BATCH_COLUMN)
        elif db.layout(table).partition != BATCH_COLUMN:
            raise ValueError(
                f"{table} comes from a full load; give the stream its own database"
            )

    def process_batch(paths_df: DataFrame, _: int = 0) -> None:
        is_sales = table_name(F.col("file_path"), prefix).isin(*SALES_EXPORTS)
        _append_new_files(csv_folder, paths_df.where(is_sales), db)

    def ingest_skipped_files() -> None:
        with ScratchDir(spark) as scratch:
            process_batch(find_files(spark, csv_folder.root.uri, scratch))

    run_concurrently(spark, *[partial(ensure_table, table) for table in SALES_EXPORTS])
    parallelism = spark.sparkContext.defaultParallelism
    with using_settings(spark, {_LISTING_PARALLELISM_KEY: str(parallelism)}):
        files_df = (
            spark.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
            .options(maxFilesPerTrigger=pace.max_files, maxFileAge=MAX_FILE_AGE)
            .load(escape_glob(csv_folder.root.path))
        )
        # Only paths are read, but Spark partitions the scan as if every file had to be opened.
        paths_df = files_df.select(
            csv_folder.relative_path(F.col("path")).alias("file_path")
        )
        paths_df = paths_df.coalesce(parallelism)
        run_stream(
            paths_df,
            db,
            "sales_exports",
            process_batch,
            pace,
            between=ingest_skipped_files,
        )

    sales_df = union_shards(
        {table: db.read(table) for table in SALES_EXPORTS}, "table_name"
    )
    return sales_df.groupBy("file_path", "table_name").agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum("order_quantity"), F.lit(0)).alias("units"),
        F.min(real_date(F.col("order_date"))).alias("first_order_date"),
    )


def _append_new_files(
    folder: CsvFolder, paths_df: DataFrame, database: Database
) -> None:
    """Load files not yet in the report into a new partition, then record them in the report.

    Retries are idempotent: until the files are recorded, each call overwrites the same partition.
    """
    spark, reports, batch_number = folder.spark, database.reports, 0
    if reports.has(ARRIVED_FILES_TABLE):
        processed_df = reports.read(ARRIVED_FILES_TABLE)
        paths_df = paths_df.join(processed_df, "file_path", "left_anti")
        batch_number = processed_df.agg(
            F.coalesce(F.max(BATCH_COLUMN) + 1, F.lit(0))
        ).first()[0]
    with ScratchDir(spark) as scratch:
        if (paths_df := scratch.hold(paths_df)).isEmpty():
            return
        dataset = CsvDataset.read(
            CsvFolder(spark, folder.root.path, folder.prefix, only=paths_df), scratch
        )

        def write_partition(table: str) -> None:
            database.replace_partition(
                table,
                batch_number,
                dataset.of_tables([table]).declared_rows(SALES_COLUMNS),
            )

        run_concurrently(
            spark, *[partial(write_partition, table) for table in SALES_EXPORTS]
        )
        # A single file is committed atomically, so a failure cannot leave a batch partly recorded.
        report_df = (
            dataset.report()
            .withColumn(BATCH_COLUMN, F.lit(batch_number).cast("bigint"))
            .repartition(1)
        )
        log_outcomes(report_df)
        (reports.append if reports.has(ARRIVED_FILES_TABLE) else reports.replace)(
            ARRIVED_FILES_TABLE, report_df
        )
