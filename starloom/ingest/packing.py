"""Pack file byte ranges into evenly sized tasks.

A prefix sum of file sizes gives each file a global offset, and the total span is divided equally
among tasks. Each range is assigned to the task that contains its start offset. Small files thus
share a task, large files are split across many, and no task reads twice the mean unless a single
record requires it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A task's Python worker uses roughly ten times the block size in memory.
_MAX_BLOCK_BYTES = 4 << 20
# Bounds on the session's split size. Spark sorts the lines of a task with over 128 blocks.
_LEAST_SHARE_BYTES = 32 << 20
_MOST_SHARE_BYTES = 64 * _MAX_BLOCK_BYTES
# Smaller tasks are not worth the startup overhead.
_MIN_TASK_BYTES = 1 << 20
# Estimated cost of opening a file, expressed as bytes read.
_OPEN_COST_BYTES = 64 << 10
# Blocks are aligned to a code unit boundary in any encoding.
_MAX_CODE_UNIT_BYTES = 4
# Number of low bits in a generated ID that hold the row number within its partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class SplitPlan:
    """A file listing with a global `offset` per file, and its division into tasks and blocks."""

    files: DataFrame
    tasks: int
    task_bytes: int
    block_bytes: int

    @classmethod
    def of(cls, listing: DataFrame) -> SplitPlan:
        """Build a plan for the listed files, collecting one row per listing task to the driver."""
        spark = listing.sparkSession
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        partition_id = F.shiftright("file_id", _ROW_BITS).cast("int")
        size = F.coalesce("size", F.lit(0))
        partition_stats = (
            listing.groupBy(partition_id).agg(F.count("*"), F.sum(size)).collect()
        )
        file_count, total_bytes = (
            sum(row[index] for row in partition_stats) for index in (1, 2)
        )

        cost_bytes = total_bytes + file_count * _OPEN_COST_BYTES
        parallelism = min(
            spark.sparkContext.defaultParallelism, cost_bytes // _MIN_TASK_BYTES
        )
        target_task_bytes = min(
            max(max_partition_bytes, _LEAST_SHARE_BYTES), _MOST_SHARE_BYTES
        )
        num_tasks = max(1, parallelism, math.ceil(cost_bytes / target_task_bytes))
        # Padding keeps many tiny files from landing in one task, but adds at most 25% to the task size.
        padding = max(1, min(_OPEN_COST_BYTES, total_bytes // (4 * max(file_count, 1))))
        padded_sizes = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
        for partition_index, num_files, num_bytes in partition_stats:
            padded_sizes[partition_index] = num_bytes + padding * num_files
        *partition_offsets, total_padded_bytes = accumulate(padded_sizes, initial=0)
        task_bytes = total_padded_bytes // num_tasks + 1
        block_bytes = min(max_partition_bytes, _MAX_BLOCK_BYTES, task_bytes // 2)

        # Use a single string literal, since a list would create one expression per element.
        offsets_array = F.split(F.lit(",".join(map(str, partition_offsets))), ",").cast(
            "array<bigint>"
        )
        local_offset = (
            F.sum(size + padding).over(
                Window.partitionBy(partition_id).orderBy("file_id")
            )
            - size
            - padding
        )
        files = listing.withColumn(
            "offset", F.get(offsets_array, partition_id) + local_offset
        )
        return cls(
            files,
            num_tasks,
            task_bytes,
            _MAX_CODE_UNIT_BYTES * max(1, block_bytes // _MAX_CODE_UNIT_BYTES),
        )

    def blocks(self, files: DataFrame) -> DataFrame:
        """Split the given files from `origin` into `[start, end)` ranges, partitioned by task."""
        size = F.col("size")
        origin = F.col("origin")
        step = F.lit(self.block_bytes)
        starts = F.explode(F.sequence(origin, size - 1, step))
        with_starts = files.where(size > origin).withColumn("start", starts)
        return self.deal(
            with_starts.withColumn("end", F.least(F.col("start") + step, size))
        )

    def deal(self, ranges: DataFrame) -> DataFrame:
        """Repartition ranges into tasks by their file's `offset` plus their own `start`."""
        task_id = F.expr(f"int((offset + start) DIV {self.task_bytes})")
        return ranges.repartitionById(self.tasks, task_id).drop("offset")
