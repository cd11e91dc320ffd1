"""Coordinated updates to the fact table, its two quarantine tables and its monthly summary.

These invariants hold after every operation, regardless of the order of operations:

- each order line of a yearly table is in the fact table, quarantined, or superseded by a correction;
- all order lines were validated against the same date formats;
- the summary, if it exists, matches a full recomputation.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.functions.dates import iso_day, timestamp_literal
from starloom.incremental.merge import collect_partition_values
from starloom.incremental.message_log import quarantine
from starloom.incremental.monthly import (
    MONTHLY_PRODUCTS_TABLE,
    open_fact_table,
    order_month_key,
)
from starloom.incremental.order_lines import MERGE_KEYS, MONTH_COLUMN
from starloom.models.date_forms import DateFormats
from starloom.models.facts import REQUIRED_KEYS, rejected_lines
from starloom.models.jobs import REJECTS_TABLE, rebuild_rejects, store_rejects
from starloom.operators.relational import drop_null_keys, union_all
from starloom.sources.raw import empty_table, lot_name
from starloom.sources.schemas import SALES_COLUMNS, SALES_TABLES, yearly_table
from starloom.warehouse import FACT_TABLE, SOURCE_COLUMN, Warehouse

FEED_REJECTS_TABLE = "feed_rejects"

# Lines released from quarantine get their own partition to avoid rewriting that year's facts.
RELEASED_PREFIX = "_released_"


class SalesTables:
    """Write operations on a warehouse's sales tables. Each refreshes the summary if it exists."""

    def __init__(self, warehouse: Warehouse, with_summary: bool = False):
        self.warehouse = warehouse
        self.database = warehouse.database
        audit_columns = {
            "load_date": timestamp_literal(warehouse.run_time),
            SOURCE_COLUMN: F.lit("sales_feed"),
        }
        self.lines = open_fact_table(self.database, with_summary, audit_columns)

    def start(self, tables: Sequence[str] = SALES_TABLES) -> None:
        """Build any missing sales tables from the given yearly tables."""
        warehouse = self.warehouse
        if not self.database.has(FACT_TABLE):
            run_concurrently(
                warehouse.spark,
                *[partial(warehouse.raw.validate, table) for table in tables],
            )
            builders = (warehouse.store_facts_of, partial(store_rejects, warehouse))
            run_concurrently(
                warehouse.spark, *[partial(build, tables) for build in builders]
            )
        elif not self.database.has(REJECTS_TABLE):
            rebuild_rejects(warehouse, tables)
        self.database.resume(FACT_TABLE)
        self.lines.prepare_summary()

    def deliver(self, lots_by_table: Mapping[str, Collection[int] | None]) -> None:
        """Overwrite the facts and rejects of each yearly table for the given lots (all if None)."""
        if not lots_by_table:
            return
        self.release()
        database = self.database
        warehouse = self.warehouse
        raw = self.warehouse.raw
        run_concurrently(
            warehouse.spark, *[partial(raw.validate, table) for table in lots_by_table]
        )
        lines_df = union_all(
            (raw.sales_by_origin([t], lots) for t, lots in lots_by_table.items()),
            pad=True,
        )
        full_reload_tables = {
            table for table, lots in lots_by_table.items() if lots is None
        }
        sources = {
            lot_name(t, lot)
            for t, lots in lots_by_table.items()
            for lot in lots or raw.lots(t)
        }

        def get_partitions_to_overwrite(target_table: str) -> set[str]:
            partitions = database.partitions(target_table)
            released = {
                name
                for name in partitions
                if name.partition(RELEASED_PREFIX)[0] in sources
            }
            return (
                sources
                | released
                | {
                    name
                    for name in partitions
                    if yearly_table(name) in full_reload_tables
                }
            )

        writes = [
            partial(
                self._store_facts, get_partitions_to_overwrite(FACT_TABLE), lines_df
            )
        ]
        if database.has(REJECTS_TABLE):
            rejects_df = rejected_lines(lines_df, date_forms=warehouse.date_forms)
            writes.append(
                partial(
                    database.rewrite_partitions,
                    REJECTS_TABLE,
                    get_partitions_to_overwrite(REJECTS_TABLE),
                    rejects_df,
                )
            )
        run_concurrently(warehouse.spark, *writes)

    def merge(self, feed_df: DataFrame) -> None:
        """Merge the feed's valid messages into the fact table and quarantine the rest."""
        self.release()
        warehouse = self.warehouse
        date_formats = self.warehouse.date_forms

        def merge_valid() -> None:
            if not self.database.has(FACT_TABLE):
                warehouse.store(FACT_TABLE)
            self.lines.merge(date_formats.apply(feed_df))

        quarantine_invalid = partial(
            quarantine,
            self.database,
            FEED_REJECTS_TABLE,
            feed_df,
            MERGE_KEYS,
            date_formats,
        )
        run_concurrently(warehouse.spark, merge_valid, quarantine_invalid)

    def release(self) -> DataFrame:
        """Reprocess quarantined lines and messages that parse with newly declared date formats.

        Returns the released lines of the yearly tables with their original values. Rows are written
        to the fact table before they are removed from quarantine, and each table records its date
        formats along with its rows, so an interrupted run loses no data and no line is released
        twice. No table is read if there are no new formats.
        """
        database = self.database
        date_formats = self.warehouse.date_forms
        released_df = empty_table(
            database.spark, {SOURCE_COLUMN: "string", **SALES_COLUMNS}
        )
        if not date_formats or not database.has(FACT_TABLE):
            return released_df
        if (
            previous_formats := date_formats.used_for(database, FACT_TABLE)
        ) != date_formats:
            released_df = self._release_lines(previous_formats)
        if self._is_behind(REJECTS_TABLE):
            self._judge_again(REJECTS_TABLE, REQUIRED_KEYS)
        if self._is_behind(FEED_REJECTS_TABLE):
            self.lines.merge(date_formats.apply(database.resume(FEED_REJECTS_TABLE)))
            self._judge_again(FEED_REJECTS_TABLE, MERGE_KEYS)
        return released_df

    def balance(self) -> DataFrame:
        """Return monthly line counts and sales of the facts and summary, and the quarantine row count."""
        database = self.database
        line_count = F.count("*").alias("line_count")
        quarantine_dfs = [
            database.read(t).select("reasons")
            for t in (REJECTS_TABLE, FEED_REJECTS_TABLE)
            if database.has(t)
        ]
        summary_aggs = [
            F.sum(name).alias(name) for name in ("line_count", "total_sales")
        ]
        total_sales = F.sum("sales_amount").alias("total_sales")
        totals = {
            "facts": database.read(FACT_TABLE)
            .groupBy(order_month_key())
            .agg(line_count, total_sales),
            "summary": database.read(MONTHLY_PRODUCTS_TABLE)
            .groupBy(MONTH_COLUMN)
            .agg(*summary_aggs),
            "quarantine": union_all(quarantine_dfs).agg(line_count),
        }
        labeled_dfs = (
            df.select(F.lit(name).alias("store"), "*") for name, df in totals.items()
        )
        return union_all(labeled_dfs, pad=True)

    def _store_facts(self, partitions: Collection[str], lines_df: DataFrame) -> None:
        with self.lines.rewriting(partitions):
            facts_df = self.warehouse.facts_of(self.lines.uncorrected(lines_df))
            format_metadata = self.warehouse.date_forms.note
            self.database.rewrite_partitions(
                FACT_TABLE, partitions, facts_df, ranged=True, notes=format_metadata
            )

    def _release_lines(self, previous_formats: DateFormats) -> DataFrame:
        if not self.database.has(REJECTS_TABLE):
            rebuild_rejects(self.warehouse)
        parse_order_date = partial(iso_day, F.col("order_date"))
        is_newly_parseable = (
            parse_order_date(self.warehouse.date_forms).isNotNull()
            & parse_order_date(previous_formats).isNull()
        )
        parseable_df = drop_null_keys(
            self.database.resume(REJECTS_TABLE), REQUIRED_KEYS
        ).where(is_newly_parseable)
        released_df = self.warehouse.scratch.hold(parseable_df.drop("reasons"))
        relabeled_df = released_df.withColumn(
            SOURCE_COLUMN,
            F.concat(SOURCE_COLUMN, F.lit(f"{RELEASED_PREFIX}{len(previous_formats)}")),
        )
        self._store_facts(
            collect_partition_values(relabeled_df, SOURCE_COLUMN), relabeled_df
        )
        return released_df

    def _is_behind(self, table: str) -> bool:
        date_formats = self.warehouse.date_forms
        return (
            self.database.has(table)
            and date_formats.used_for(self.database, table) != date_formats
        )

    def _judge_again(self, table: str, required_keys: Sequence[str]) -> None:
        """Revalidate and rewrite the quarantine partitions with a rejected date that now parses."""
        date_formats = self.warehouse.date_forms
        partition_column = self.database.layout(table).partition
        quarantine_df = self.database.resume(table)
        is_parseable = iso_day(F.col("order_date"), date_formats).isNotNull()
        parseable_df = quarantine_df.where(
            F.array_contains("reasons", "bad_order_date") & is_parseable
        )
        partitions = collect_partition_values(parseable_df, partition_column)
        affected_df = quarantine_df.where(
            F.col(partition_column).isin(partitions)
        ).drop("reasons")
        still_rejected_df = rejected_lines(affected_df, required_keys, date_formats)
        self.database.rewrite_partitions(
            table, partitions, still_rejected_df, notes=date_formats.note
        )
