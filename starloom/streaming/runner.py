"""Run a streaming query that writes to a database."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.sources.database import Database

_MAINTENANCE_INTERVAL_SECONDS = 300


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit options for a streaming query.

    Without `every`, the query processes all available files and stops, which suits scheduled jobs.
    With a trigger interval such as '5 minutes', it runs until stopped. Each micro-batch reads at
    most `max_files` files, leaving the rest for later batches.
    """

    every: str | None = None
    max_files: int = 10_000


def run_stream(
    stream_df: DataFrame,
    database: Database,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    options: Pace,
    between: Callable[[], None] = lambda: None,
) -> None:
    """Call `process_batch` with each micro-batch and its ID. Incomplete batches are replayed.

    The `between` callback runs every few minutes and at the end, never during a batch.
    """
    batch_lock = threading.Lock()

    def persist_and_process(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with batch_lock:
                process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(persist_and_process)
        .option("checkpointLocation", database.folder / f"_progress/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        while not query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS):
            with batch_lock:
                between()
        between()
    finally:
        query.stop()
