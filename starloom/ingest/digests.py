"""Content digests for change detection on files of any size."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.ingest.file_access import digest_ranges
from starloom.ingest.lines import CsvFolder
from starloom.ingest.packing import SplitPlan

# Digests are compared across runs, so the block size must not depend on the cluster or the folder.
_BLOCK_BYTES = 4 << 20


def file_digests(folder: CsvFolder, listing_df: DataFrame) -> DataFrame:
    """Compute a `digest` for each non-empty `file_path` in the listing.

    Each block is hashed independently with SHA-256, together with its offset. The digest is the
    XOR of 120 bits from each block hash, so many tasks can read a large file in parallel.
    """
    split_plan = replace(SplitPlan.of(listing_df), block_bytes=_BLOCK_BYTES)
    files_df = split_plan.files.select(
        "file_path", "size", "offset", F.lit(0).cast("long").alias("origin")
    )
    blocks_df = folder.read(split_plan.blocks(files_df), digest_ranges, "digest binary")
    block_hash = F.sha2(F.concat(F.hex("digest"), F.col("start").cast("string")), 256)
    digest_halves = [
        F.bit_xor(F.conv(block_hash.substr(pos, 15), 16, 10).cast("long"))
        for pos in (1, 16)
    ]
    return blocks_df.groupBy("file_path").agg(
        F.format_string("%015x%015x", *digest_halves).alias("digest")
    )
