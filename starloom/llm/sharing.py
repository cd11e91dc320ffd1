"""Helpers for sending objects and texts to Python workers that may not have this package."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


class _PickledByValue:
    """Wrapper that serialises with cloudpickle and unpickles as the wrapped object.

    Broadcasts use plain pickle, which serialises classes by reference only.
    """

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size value with its code. Read it only in tasks, not on the driver."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless the user has already configured a size.

    Each task keeps several batch-sized buffers off-heap, as does each Python worker, even when
    idle. With Spark's default of 64 MB, that adds up to hundreds of megabytes per core.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def make_arrow_task(
    func: Callable[..., Iterator], *args: Any
) -> Callable[[Iterator], Iterator]:
    """Bind the leading arguments of `func` for `mapInArrow` and release unused memory afterwards.

    Workers are reused across tasks, and allocators retain freed memory. That would count against
    the executor's memory in later stages, when the JVM needs its whole heap.
    """

    def run(batches: Iterator) -> Iterator:
        yield from func(*args, batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return run
