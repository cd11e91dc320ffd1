"""Read records from a folder of CSV exports and track each file's load status."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import parse_as
from starloom.ingest import file_access
from starloom.ingest.detection import (
    add_up,
    resolve_read_encoding,
    with_detected_encoding,
    needs_byte_counts,
)
from starloom.ingest.lines import LATIN_1, UTF_8, CsvFolder, bom_size
from starloom.ingest.listing import repartition_by_path
from starloom.ingest.names import clean_header, has_duplicate_names, normalize_nulls
from starloom.ingest.packing import SplitPlan
from starloom.ingest.records import (
    describe_blocks,
    describe_files,
    get_file_splits,
    split_fields,
)
from starloom.sources.schemas import Columns, camel_case
from starloom.sources.scratch import ScratchDir

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"

_COUNT_COLUMNS = ("kept_rows", "padded_rows", "dropped_rows")


@dataclass(frozen=True)
class CsvDataset:
    """A set of CSV files with a known layout. Records are read lazily from the files.

    `files` has one row per file: `file_id`, `file_path`, `table_name`, `encoding`, the `header`
    and its cleaned `columns`, and a `problem` if the file failed. After `read`, it also has
    `kept_rows`, `padded_rows`, `dropped_rows`, `undecodable_bytes` and a `status`.
    """

    folder: CsvFolder
    packing: SplitPlan
    files: DataFrame

    @classmethod
    def read(
        cls,
        folder: CsvFolder,
        scratch: ScratchDir,
        tables: Sequence[str] | None = None,
        detect: bool = False,
    ) -> CsvDataset:
        """Determine the layout of all files, or only those of `tables`, and count their records."""
        dataset = cls.locate(folder, scratch, tables, detect)
        counts_df = dataset.records().groupBy("file_id").agg(*record_count_aggregates())
        return dataset.with_counts(counts_df, scratch)

    @classmethod
    def locate(
        cls,
        folder: CsvFolder,
        scratch: ScratchDir,
        tables: Sequence[str] | None = None,
        detect: bool = False,
    ) -> CsvDataset:
        """Determine each file's encoding, header and splits in one pass, without retaining lines.

        The encoding is UTF-8, with ISO-8859-1 as the fallback. With `detect`, it is detected from
        all of the file's bytes and has a `confidence`.
        """
        split_plan = SplitPlan.of(folder.listing(tables))
        files_df = (
            _scan_with_encoding_detection(folder, split_plan, scratch)
            if detect
            else _scan_files(folder, split_plan)
        )
        return cls(folder, split_plan, scratch.hold(_with_headers(folder, files_df)))

    def with_counts(self, counts_df: DataFrame, scratch: ScratchDir) -> CsvDataset:
        """Join the `record_count_aggregates` results on `file_id` and derive each file's status."""
        status = (
            F.when(F.isnotnull("problem"), FAILED)
            .when(F.col("kept_rows") == 0, SKIPPED)
            .otherwise(LOADED)
        )
        file_counts_df = self.files.join(counts_df, "file_id", "left").fillna(
            0, [*_COUNT_COLUMNS, "undecodable"]
        )
        derived_columns = {
            "status": status,
            "undecodable_bytes": F.expr("undecodable_bytes + undecodable"),
        }
        return replace(
            self,
            files=scratch.hold(
                file_counts_df.withColumns(derived_columns).drop("undecodable")
            ),
        )

    def where(self, condition: Column) -> CsvDataset:
        """Filter to the files that match the condition; the others are not opened."""
        return replace(self, files=self.files.where(condition))

    def of_tables(self, tables: Sequence[str]) -> CsvDataset:
        return self.where(F.col("table_name").isin(*tables))

    def usable(self) -> CsvDataset:
        return self.where(F.isnull("problem"))

    def records(self, *extra_columns: Column | str) -> DataFrame:
        """Return all data records, with `extra_columns` evaluated against their row in `files`.

        Each record has `fields`, `field_count`, the header's `width`, `file_id`, `file_path`, the
        `start` and `undecodable` byte count of its split, and its zero-based `number` in that split.
        Only split metadata is shuffled.
        """
        file_metadata_df = self.files.where(F.isnotnull("header")).select(
            *("file_id", "file_path", "encoding", "offset", "cuts", "body"),
            F.size("header").alias("width"),
            *extra_columns,
        )
        splits_df = self.packing.deal(get_file_splits(file_metadata_df))
        added_schema = "undecodable bigint, skipped bigint, records array<binary>"
        batches_df = self.folder.read(splits_df, file_access.read_records, added_schema)
        return (
            batches_df.select("*", F.posexplode("records").alias("number", "record"))
            .withColumn("number", F.col("skipped") + F.col("number"))
            .withColumn("fields", split_fields(F.col("record").cast("string")))
            .withColumn("field_count", F.size("fields"))
            .drop("skipped", "records", "record", "end", "is_tangled")
        )

    def kept_records(self, *extra_columns: Column | str) -> DataFrame:
        """Return the records of usable files that have no more fields than their header."""
        # Filter with a generator to prevent predicate pushdown, which would parse the fields twice.
        width_filter = F.expr(
            "explode(if(field_count <= width, array(1), NULL)) AS _once"
        )
        return (
            self.usable()
            .records(*extra_columns)
            .select("*", width_filter)
            .drop("_once")
        )

    def declared_rows(self, schema: Columns) -> DataFrame:
        """Apply the declared schema to `kept_records`; values that fail to parse become null.

        Each column is matched to a field by its CamelCase name, regardless of position.
        """

        def parse_field(index: int, data_type: str) -> Column:
            # Null markers never parse as numbers, so only string columns are checked for them.
            field = field_for_column(index)
            return (
                normalize_nulls(field)
                if data_type == "string"
                else parse_as(field, data_type)
            )

        positions = column_positions([[camel_case(name)] for name in schema])
        typed_columns = [
            parse_field(index, data_type).alias(name)
            for index, (name, data_type) in enumerate(schema.items())
        ]
        return self.kept_records(positions).select("file_path", *typed_columns)

    def report(self) -> DataFrame:
        return get_file_outcomes(self.files)


def get_file_outcomes(files_df: DataFrame) -> DataFrame:
    """Return each file's load status and row counts, plus encoding detection metrics if present."""
    detection_columns = (
        ("confidence", "undecodable_bytes") if "confidence" in files_df.columns else ()
    )
    return files_df.select(
        *("file_path", "table_name", "status", "encoding", *detection_columns),
        F.when(F.col("status") == LOADED, F.col("kept_rows"))
        .otherwise(0)
        .alias("row_count"),
        *("padded_rows", "dropped_rows", "problem"),
    )


def column_positions(column_aliases: Sequence[Sequence[str]]) -> Column:
    """Return the `places` array: each column's index in a file's `columns`, or -1 if missing."""
    # A usable file has at most one alias of each column; the others contribute 0 to the sum.
    positions = [
        sum((F.array_position("columns", name) for name in aliases), -1)
        for aliases in column_aliases
    ]
    return F.array(*positions).cast("array<int>").alias("places")


def field_for_column(index: int) -> Column:
    """Return a record's field for the column at `index` in `places`, or null if it is missing."""
    return F.expr(f"get(fields, places[{index}])")


def record_count_aggregates() -> list[Column]:
    """Return aggregates that count kept, padded and dropped records, and undecodable bytes."""
    conditions = ("field_count <= width", "field_count < width", "field_count > width")
    row_counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in zip(_COUNT_COLUMNS, conditions)
    ]
    return [*row_counts, F.expr("sum(if(number = 0, undecodable, 0)) AS undecodable")]


def read_file_headers(folder: CsvFolder, scratch: ScratchDir) -> DataFrame:
    """Return each file's `table_name`, `header` and `columns`.

    A file is read past its header only if the header is non-ASCII and so depends on the encoding.
    """
    split_plan = SplitPlan.of(folder.listing())
    raw_headers_df = _with_raw_header(
        folder, split_plan.files.withColumn("encoding", F.lit(LATIN_1))
    )
    non_ascii_df = raw_headers_df.where(
        F.col("raw_header").rlike(r"[^\x00-\x7f]")
    ).select(split_plan.files.columns)
    files_df = _with_headers(folder, _scan_files(folder, split_plan, non_ascii_df))
    return scratch.hold(files_df.select("file_path", "table_name", "header", "columns"))


def _scan_files(
    folder: CsvFolder, split_plan: SplitPlan, files_df: DataFrame | None = None
) -> DataFrame:
    """Return the plan's files with metadata from scanning all of them, or only those in `files_df`."""
    file_metadata_df = describe_files(
        describe_blocks(folder.lines(split_plan, files_df))
    )
    return split_plan.files.join(file_metadata_df, "file_id", "left").fillna(
        {"encoding": UTF_8}
    )


def _scan_with_encoding_detection(
    folder: CsvFolder, split_plan: SplitPlan, scratch: ScratchDir
) -> DataFrame:
    """Scan like `_scan_files`, counting bytes in the same pass to detect encodings.

    A UTF-16 or UTF-32 file can only be split into lines once its encoding is known.
    """
    lines_df = folder.lines(
        split_plan, split_plan.files.where(needs_byte_counts()), count_bytes=True
    )
    blocks_df = scratch.hold(describe_blocks(lines_df))
    detected_df = with_detected_encoding(split_plan.files, add_up(blocks_df, scratch))
    files_df = scratch.hold(
        detected_df.withColumn("encoding", resolve_read_encoding(F.col("encoding")))
    )
    wide_files_df = files_df.where(
        F.col("encoding").isin(*file_access.WIDE_ENCODING_DTYPES)
    )
    narrow_blocks_df = blocks_df.join(wide_files_df, "file_id", "left_anti")
    all_blocks_df = narrow_blocks_df.unionByName(
        describe_blocks(folder.lines(split_plan, wide_files_df))
    )
    return files_df.join(
        describe_files(all_blocks_df).drop("encoding"), "file_id", "left"
    )


def _with_raw_header(folder: CsvFolder, files_df: DataFrame) -> DataFrame:
    repartitioned_df = repartition_by_path(files_df.withColumn("origin", bom_size()))
    added_schema = "raw_header string, undecodable_bytes bigint, body bigint"
    return folder.read(repartitioned_df, file_access.read_headers, added_schema)


def _with_headers(folder: CsvFolder, files_df: DataFrame) -> DataFrame:
    quote_error = F.when(F.col("is_unclosed"), "a quote is never closed")
    header_error = F.when(F.isnull("header"), "no header").when(
        has_duplicate_names(F.col("columns")), "column names clash"
    )
    return (
        _with_raw_header(
            folder, files_df.withColumn("problem", F.coalesce("problem", quote_error))
        )
        .withColumn("header", split_fields(F.col("raw_header")))
        .withColumn("columns", clean_header(F.col("header")))
        .withColumn("problem", F.coalesce("problem", header_error))
        .drop("raw_header", "origin", "is_unclosed", "mark")
    )
