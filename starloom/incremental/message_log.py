"""Append-only tables of deduplicated feed messages.

Each table serves as its own deduplication state, so a redelivery is detected however late it
arrives, and retrying an interrupted append completes it. A redelivery has the same `received_at`,
which the table is partitioned and sorted by, so lookups scan only the new messages' date ranges.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_key_from_date
from starloom.models.facts import rejected_lines
from starloom.sources.database import Database

RECEIVED_MONTH_COLUMN = "received_month"


def append_unseen(
    database: Database,
    table: str,
    messages: DataFrame,
    key: Sequence[str] = ("feed_id",),
) -> None:
    """Deduplicate messages by `key` and append those not already in the table."""
    deduplicated_df = messages.dropDuplicates(list(key)).withColumn(
        RECEIVED_MONTH_COLUMN, month_key_from_date("received_at")
    )
    if not database.has(table):
        database.replace(table, deduplicated_df, ["received_at"], RECEIVED_MONTH_COLUMN)
    elif (date_filter := build_date_range_filter(messages)) is not None:
        existing_df = database.read(table).where(date_filter)
        database.append(
            table, deduplicated_df.join(existing_df, list(key), "left_anti")
        )


def build_date_range_filter(messages: DataFrame) -> Column | None:
    """Build a message log filter on whole days covering the messages, or None if there are none."""
    received_at = F.col("received_at")
    received_date = received_at.cast("date")
    date_ranges_df = messages.groupBy(month_key_from_date(received_at)).agg(
        F.min(received_date).cast("string"),
        F.date_add(F.max(received_date), 1).cast("string"),
    )

    def build_month_filter(month: int, start: str, end: str) -> Column:
        start_ts, end_ts = (
            F.lit(bound).cast("timestamp_ntz") for bound in (start, end)
        )
        return (
            (F.col(RECEIVED_MONTH_COLUMN) == month)
            & (received_at >= start_ts)
            & (received_at < end_ts)
        )

    month_filters = [
        build_month_filter(*date_range) for date_range in date_ranges_df.collect()
    ]
    return reduce(operator.or_, month_filters) if month_filters else None


def quarantine(
    database: Database,
    table: str,
    messages: DataFrame,
    required: Sequence[str],
    date_forms: Sequence[str],
) -> None:
    """Append messages lacking a valid date or a `required` key to `table`, with reject reasons."""
    append_unseen(database, table, rejected_lines(messages, required, date_forms))
