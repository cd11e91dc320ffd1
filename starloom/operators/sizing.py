"""Scale partition counts with the input size so that the data per task stays bounded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from starloom.session import shuffle_partitions

# Target bytes per sort task, based on the planner's row width. Memory use is 2-3x higher.
_SORTED_BYTES = 192 << 20
# Inputs up to this many file bytes per partition fit in memory, so the row count is skipped.
_UNCOUNTED_BYTES = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is good for a scan but far too high after a join."""
    return _plan_size_bytes(df._jdf.queryExecution().optimizedPlan())


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of `df`. A table scanned twice counts once."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        {
            _plan_size_bytes(leaf)
            for leaf in leaf_nodes
            if leaf.nodeName() == "LogicalRelation"
        }
    )


def partitions_for_scan(df: DataFrame, bytes_per_partition: int) -> int:
    """Return a partition count based on source file size, with a minimum to keep all cores busy."""
    spark = df.sparkSession
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(scanned_bytes(df) / bytes_per_partition))


def partitions_for_sort(df: DataFrame) -> int | None:
    """Return the partition count to sort without spilling, or None if the session's is enough."""
    default_partitions = shuffle_partitions(df.sparkSession)
    if scanned_bytes(df) <= default_partitions * _UNCOUNTED_BYTES:
        return None
    required_partitions = math.ceil(
        df.count() * df._jdf.schema().defaultSize() / _SORTED_BYTES
    )
    return required_partitions if required_partitions > default_partitions else None


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
