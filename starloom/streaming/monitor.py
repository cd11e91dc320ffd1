"""Streaming data quality checks on the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import month_key_from_date, real_date
from starloom.incremental.merge import collect_partition_values, upsert_rows
from starloom.incremental.message_log import (
    RECEIVED_MONTH_COLUMN,
    append_unseen,
    build_date_range_filter,
)
from starloom.models.facts import is_valid_line
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchDir
from starloom.streaming.feed import FEED_TABLE
from starloom.streaming.runner import Pace, run_stream
from starloom.warehouse import Warehouse

COUNTS, FINDINGS = "feed_monitor", "feed_findings"

# An order line is late if it is received more than this many days after its order date.
LATE_AFTER_DAYS = 3

_ISSUE_COLUMNS = ("rejected", "unknown_products", "late_messages")


def stream_feed_monitor(
    spark: SparkSession, source: str, database: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Compute feed volume and data quality metrics by hour of receipt.

    `delivered_rows` includes redeliveries. `messages`, `rejected`, `unknown_products` and
    `late_messages` count each message once. Metrics are stored in `feed_monitor`. Per-message
    results are stored in `feed_findings`, from which each batch recomputes the affected days.
    """
    warehouse = Warehouse(spark, source, database)
    db, raw = warehouse.database, warehouse.raw

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        date_filter = build_date_range_filter(batch_df)
        if date_filter is None:
            return
        normalized_df = warehouse.date_forms.apply(batch_df)
        findings_df = validate_messages(normalized_df, raw.read("products")).withColumn(
            "batch", F.lit(batch_id)
        )
        append_unseen(db, FINDINGS, findings_df, key=["feed_id", "batch"])
        with ScratchDir(spark) as scratch:
            counts_df = scratch.hold(
                hourly_counts(db.read(FINDINGS).where(date_filter))
            )
            hours_df = counts_df.select("hour_start")
            months = collect_partition_values(counts_df, RECEIVED_MONTH_COLUMN)
            upsert_rows(db, COUNTS, db.resume(COUNTS), hours_df, counts_df, months)

    if not db.has(COUNTS):
        empty_counts_df = hourly_counts(
            validate_messages(raw.empty(FEED_TABLE), raw.empty("products"))
        )
        db.replace(COUNTS, empty_counts_df, partition=RECEIVED_MONTH_COLUMN)
    run_stream(raw.stream(FEED_TABLE, pace.max_files), db, COUNTS, process_batch, pace)
    return db.read(COUNTS).drop(RECEIVED_MONTH_COLUMN)


def validate_messages(feed_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return one row per message with its delivery count and data quality flags."""
    known_products_df = products_df.select(
        "product_key", F.lit(True).alias("is_known")
    ).distinct()
    delay_days = F.date_diff(
        F.col("received_at").cast("date"), real_date(F.col("order_date"))
    )
    issue_flags = {
        "rejected": ~is_valid_line(),
        "unknown_products": F.isnotnull("product_key") & F.isnull("is_known"),
        "late_messages": delay_days > LATE_AFTER_DAYS,
    }
    return (
        lookup_join(feed_df, known_products_df, "product_key", "left")
        .withColumns(issue_flags)
        .groupBy("feed_id", "received_at", *_ISSUE_COLUMNS)
        .agg(F.count("*").alias("deliveries"))
    )


def hourly_counts(findings_df: DataFrame) -> DataFrame:
    """Aggregate findings by hour. The input has one row per message and batch that delivered it."""
    messages_df = findings_df.groupBy("feed_id", "received_at").agg(
        F.sum("deliveries").alias("deliveries"),
        *[F.bool_or(name).alias(name) for name in _ISSUE_COLUMNS],
    )
    received_at = F.col("received_at")
    # Build the timestamp from its fields, as truncating would convert via the session time zone.
    hour_start = F.make_timestamp_ntz(
        F.year(received_at),
        F.month(received_at),
        F.day(received_at),
        F.hour(received_at),
        F.lit(0),
        F.lit(0),
    )
    counts_df = messages_df.groupBy(hour_start.alias("hour_start")).agg(
        F.sum("deliveries").alias("delivered_rows"),
        F.count("*").alias("messages"),
        *[F.count_if(name).alias(name) for name in _ISSUE_COLUMNS],
    )
    return counts_df.withColumn(
        RECEIVED_MONTH_COLUMN, month_key_from_date("hour_start")
    )
