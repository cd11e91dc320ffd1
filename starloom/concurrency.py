"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")

_MAX_WORKERS = 8


def run_all_settled(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Any]]
) -> dict[Key, Future]:
    """Run all actions concurrently, even if some fail, and return their completed futures."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        return {
            key: pool.submit(inherit_job_group(action))
            for key, action in actions.items()
        }


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Wait for all actions, then return their results in order or raise the first error."""
    return [
        future.result()
        for future in run_all_settled(spark, dict(enumerate(actions))).values()
    ]


def summarize_error(error: BaseException) -> str:
    """Return the first line of an error message, omitting the stack trace that Spark appends."""
    return str(error).partition("\n")[0]
