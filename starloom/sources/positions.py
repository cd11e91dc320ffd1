"""Positional deletes: filter rows by file position to avoid shuffling the remaining rows."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.key_filter import having_keys
from starloom.session import using_settings

# The broadcast bitmaps use one bit per row, which stays under 200 MB at this limit.
MAX_ROWS = 1 << 30

_POSITION_EXPRS = (
    "_metadata.file_path AS _file",
    "shiftright(_metadata.row_index, 12) AS _block",
    "int(shiftright(_metadata.row_index, 6) & 63) AS _word",
    "shiftleft(1L, int(_metadata.row_index & 63)) AS _bit",
)


def anti_join_by_position(scan_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a Parquet scan that have no match in `keys_df`, without shuffling them.

    Only key columns are joined. Matches are encoded as one bitmap per block of rows in each file.
    """
    positioned_df = scan_df.selectExpr("*", *_POSITION_EXPRS)
    bitmaps_df = (
        having_keys(positioned_df, keys_df)
        .groupBy("_file", "_block", "_word")
        .agg(F.bit_or("_bit").alias("bits"))
        .groupBy("_file", "_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_word", "bits"))).alias("words")
        )
        .selectExpr(
            "_file AS _marked_file",
            "_block AS _marked_block",
            "transform(sequence(0, 63), word -> coalesce(words[word], 0L)) AS _marks",
        )
    )
    join_condition = "_file = _marked_file AND _block = _marked_block AND (_marks[_word] & _bit) != 0"
    retained_df = positioned_df.join(
        F.broadcast(bitmaps_df), F.expr(join_condition), "left_anti"
    )
    return retained_df.drop("_file", "_block", "_word", "_bit")


def one_file_per_task(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which each task reads at most one file, keeping sorted ranges separate."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return using_settings(
        spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    )
