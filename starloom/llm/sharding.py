"""Split a corpus into contiguous, size-balanced shards using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.rows import unwrap_rows, wrap_rows
from starloom.operators.ordering import partition_by_range
from starloom.sources.scratch import ScratchDir

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def assign_shards(
    docs: DataFrame, num_shards: int, order_by: str = "doc_id"
) -> DataFrame:
    """Add each document's `size`, zero-based `shard`, and zero-based gapless `slot` in that shard.

    The size is the UTF-8 byte length of `text` plus 1 for a separator. Documents are sorted by
    `order_by`, their cumulative size is split into equal byte ranges, and each document goes to the
    shard containing its midpoint. Shards are therefore contiguous, and no shard's size differs from
    the mean by more than the size of the largest document.

    Texts are shuffled once, into sorted range partitions. A document's prefix sum is the total of
    the preceding partitions plus a running sum within its own, so no task has to process a whole
    shard.

    A null or empty text has size 1. A text larger than a shard can leave neighbouring shards empty.
    Nulls in `order_by` sort first; ties and duplicate rows get distinct slots. Identical texts are
    not co-located, since one group of duplicates could overfill a shard. Empty input gives empty
    output. Other columns are preserved unless they share a name with an output column.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    keyed = wrap_rows(docs, key=F.col(order_by), size=size)
    sorted_docs = ScratchDir(docs.sparkSession).hold(
        partition_by_range(keyed, ["key", "size"])
        .sortWithinPartitions("key", "size")
        .select(
            "row",
            "size",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("place"),
        )
    )
    # Each range ends at a partition or shard boundary, so at most partitions + shards rows are
    # broadcast.
    ranges = F.broadcast(
        _shard_ranges(sorted_docs.select("part", "place", "size"), num_shards)
    )
    assigned = sorted_docs.join(ranges, "part").where(
        F.col("place").between(F.col("first"), F.col("last"))
    )
    slot = F.col("first_slot") + F.col("place") - F.col("first")
    return unwrap_rows(assigned, size=F.col("size"), shard=F.col("shard"), slot=slot)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, order_by: str = "doc_id"
) -> None:
    """Write the output of `assign_shards` as Parquet to `path`/shard=N. `path` must not exist."""
    assign_shards(docs, num_shards, order_by).write.partitionBy("shard").parquet(path)


def _shard_ranges(sizes: DataFrame, num_shards: int) -> DataFrame:
    """Return the `first` and `last` row index and the `first_slot` per (partition, shard) pair."""
    partition_sizes = sizes.groupBy("part").agg(F.sum("size").alias("bytes"))
    # There is only one row per partition, so a single-task sort and a broadcast are safe.
    running_window = Window.orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = partition_sizes.select(
        "part",
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("base"),
        F.sum("bytes").over(full_window).alias("total"),
    )
    end_offset = F.col("base") + F.sum("size").over(
        Window.partitionBy("part").orderBy("place")
    )
    twice_midpoint = (2 * end_offset - F.col("size")).cast("decimal(20,0)")
    shard = F.call_function(
        "div", twice_midpoint * num_shards, 2 * F.col("total")
    ).cast("int")
    ranges = (
        sizes.join(F.broadcast(partition_offsets), "part")
        .withColumn("shard", shard)
        .groupBy("part", "shard")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
    )
    row_count = F.col("last") - F.col("first") + 1
    cumulative_count = F.sum(row_count).over(
        Window.partitionBy("shard").orderBy("part")
    )
    return ranges.withColumn("first_slot", cumulative_count - row_count)
