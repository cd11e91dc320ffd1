"""List the CSV files under a folder and read their raw lines.

Spark's CSV reader cannot split files with multiline quoted fields, assumes one encoding and one
header for all files, does not expose a record's field count, and skips file names starting with
`_` or `.`. Files are therefore listed and read by byte range inside tasks, with Spark
distributing the ranges.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.ingest import file_access
from starloom.ingest.byte_counts import BYTE_COUNTS_TYPE
from starloom.ingest.listing import find_files, read_file_metadata
from starloom.ingest.names import FILE_PREFIX, table_name
from starloom.ingest.packing import SplitPlan
from starloom.sources.filesystem import Folder
from starloom.sources.scratch import ScratchDir

UTF_8 = "utf-8"
LATIN_1 = "iso-8859-1"

# Byte-order marks. UTF-32 must be checked first, as the UTF-32LE BOM starts with the UTF-16LE BOM.
BOMS = {
    UTF_8: codecs.BOM_UTF8,
    "utf-32le": codecs.BOM_UTF32_LE,
    "utf-32be": codecs.BOM_UTF32_BE,
    "utf-16le": codecs.BOM_UTF16_LE,
    "utf-16be": codecs.BOM_UTF16_BE,
}

_LINE_SCHEMA = (
    "file_id bigint, start bigint, position bigint, number bigint, line binary"
)


class CsvFolder:
    """The `.csv` files found recursively under `folder`, or just the `file_path`s in `only`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prefix: str = FILE_PREFIX,
        only: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, folder)
        self.prefix = prefix
        self._only = only
        if not self.root.exists():
            raise FileNotFoundError(f"there is no folder {self.root.path}")

    def relative_path(self, path: Column) -> Column:
        """Convert a full path from Spark's file source to a path relative to the folder."""
        normalized_path = F.regexp_replace(path, r"\A([^:/]+):///", "$1:/")
        return F.substr(normalized_path, F.lit(len(self.root.path.rstrip("/")) + 2))

    def paths(self) -> DataFrame:
        """Return the `file_path`s in `only` if given, otherwise list the folder's current files."""
        if self._only is not None:
            return self._only.select("file_path")
        return find_files(self.spark, self.root.uri, self._scratch)

    def listing(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Return metadata for all files, including empty ones, optionally filtered to `tables`.

        The columns are `file_id`, `file_path`, `table_name`, `size`, `modified_ns`, `mark` (the
        encoding indicated by the BOM) and `problem` (set if the file cannot be opened).
        """
        files_df = self._files
        return (
            files_df
            if tables is None
            else files_df.where(F.col("table_name").isin(*tables))
        )

    def lines(
        self,
        split_plan: SplitPlan,
        files_df: DataFrame | None = None,
        count_bytes: bool = False,
    ) -> DataFrame:
        """Read the lines that need inspection from the plan's files, or the subset in `files_df`.

        Returns lines containing a quote or a non-ASCII byte, plus the last line of each block. Each
        `line` includes its LF but no BOM, and comes with the `file_id`, the `start` of the block it
        begins in, its 1-based `number` in that block, and the byte offset after it (`position`).
        With `count_bytes`, the last line also carries the `byte_counts` of all lines in its block.

        Files whose `encoding` has multi-byte code units are read as one byte per unit. A task
        reads at most one block plus one line of a file at a time.
        """
        files_df = split_plan.files if files_df is None else files_df
        if "encoding" not in files_df.columns:
            files_df = files_df.withColumn("encoding", F.lit(UTF_8))
        metadata_df = files_df.select(
            "file_id",
            "file_path",
            "size",
            "offset",
            "encoding",
            bom_size().alias("origin"),
        )
        reader = partial(
            file_access.read_lines, folder_uri=self.root.uri, count=count_bytes
        )
        lines_df = split_plan.blocks(metadata_df).mapInArrow(
            reader, f"{_LINE_SCHEMA}, byte_counts {BYTE_COUNTS_TYPE}"
        )
        return lines_df.withColumn("line", F.col("line").cast("string"))

    def read(self, df: DataFrame, reader: Callable, added_schema: str) -> DataFrame:
        """Apply a `file_access` reader that appends the columns in `added_schema` to each row."""
        input_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        return df.mapInArrow(
            partial(reader, folder_uri=self.root.uri), f"{input_schema}, {added_schema}"
        )

    @cached_property
    def _scratch(self) -> ScratchDir:
        return ScratchDir(self.spark)

    @cached_property
    def _files(self) -> DataFrame:
        bom_cases = (
            f"WHEN startswith(head, X'{bom.hex()}') THEN '{name}'"
            for name, bom in BOMS.items()
        )
        derived_cols = {
            "file_id": F.monotonically_increasing_id(),
            "table_name": table_name(F.col("file_path"), self.prefix),
            "mark": F.expr(f"CASE {' '.join(bom_cases)} END"),
        }
        metadata_df = read_file_metadata(self.paths(), self.root.uri)
        return self._scratch.hold(metadata_df.withColumns(derived_cols).drop("head"))


def bom_size() -> Column:
    """Return the BOM length in bytes. A BOM that does not match `encoding` is treated as text."""
    size_cases = " ".join(
        f"WHEN '{name}' THEN {len(bom)}L" for name, bom in BOMS.items()
    )
    return F.expr(f"if(mark = encoding, CASE mark {size_cases} END, 0L)")


def line_statistics() -> list[Column]:
    """Return aggregates for a block's line count and its number of invalid UTF-8 lines."""
    return [
        F.max("number").alias("line_count"),
        F.count_if(~F.is_valid_utf8("line")).alias("invalid_lines"),
    ]


def utf8_or_fallback_encoding(invalid_lines: Column) -> Column:
    """Choose UTF-8 if all lines are valid, otherwise ISO-8859-1, which can decode any byte."""
    return F.when(invalid_lines > 0, LATIN_1).otherwise(UTF_8)
