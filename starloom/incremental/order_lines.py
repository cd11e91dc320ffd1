"""An order line table upserted from feed messages, with incrementally maintained summaries.

Merge cost is proportional to batch size. Corrections are stored as separate change batches
(merge-on-read), so the base table is neither scanned nor rewritten. Summaries are updated with
signed deltas, both on merge and when whole partitions of the table are overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.incremental.merge import (
    get_latest_changes,
    get_compacted_versions,
    filter_newer_than_stored,
    filter_by_keys,
)
from starloom.models.facts import REQUIRED_KEYS, accepted_lines, to_fact_rows
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import partition_by_range
from starloom.operators.relational import latest_per_key, drop_null_keys, union_all
from starloom.sources.changes import DELETED_COLUMN
from starloom.sources.database import Database
from starloom.sources.schemas import LINE_KEY
from starloom.sources.scratch import ScratchDir

MONTH_COLUMN = "month_key"

# A line's latest message is chosen by receive time, with ties broken by the highest feed ID.
VERSION_ORDER_COLUMNS = ("received_at", "feed_id")

# A message also needs the line key, to identify the line that it updates.
MERGE_KEYS = (*REQUIRED_KEYS, *LINE_KEY)

_LINEAGE_FILE = "_made_from.json"


@dataclass(frozen=True)
class SummaryTable:
    """A table that aggregates order lines by the `groups` columns, which must be non-null.

    `summarise` aggregates lines with the `inputs` columns into summary rows: the grouping columns,
    a `line_count` and other sums. If it reads a stored `lookup` table, rebuilding that table
    triggers a full recompute of the summary.
    """

    table: str
    groups: Sequence[str]
    inputs: Sequence[str]
    summarise: Callable[[DataFrame], DataFrame]
    lookup: str | None = None

    @property
    def index(self) -> str:
        """Name of the key-sorted table of each line's `inputs`, used to look up replaced values."""
        return f"{self.table}_index"

    def negated(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumns(
            {
                name: (0 - F.col(name)).cast(dtype)
                for name, dtype in self._sums(totals_df)
            }
        )

    def add_up(self, *dfs: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name) for name, dtype in self._sums(dfs[0])
        ]
        return union_all(dfs).groupBy(*self.groups).agg(*sum_exprs)

    def _sums(self, totals_df: DataFrame) -> list[tuple[str, str]]:
        return [
            (name, dtype) for name, dtype in totals_df.dtypes if name not in self.groups
        ]


@dataclass(frozen=True)
class OrderLineTable:
    """The current version of every order line. `stamps` holds audit columns for merged lines."""

    database: Database
    table: str
    summary: SummaryTable | None = None
    stamps: Mapping[str, Column] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Return the lines with their source message's version columns, or nulls if there is none."""
        lines_df = self.database.read(self.table, extras=True)
        return (
            lines_df
            if VERSION_ORDER_COLUMNS[0] in lines_df.columns
            else with_null_version(lines_df)
        )

    def prepare_summary(self) -> None:
        """Build the summary and its index, unless they are up to date with their source tables."""
        database, summary = self.database, self.summary
        if summary is None:
            return
        if database.note(summary.table, _LINEAGE_FILE) == self._editions():
            return
        totals_df = summary.summarise(database.read(self.table))
        index_df = self._index()
        partition_column = self._partition()
        run_concurrently(
            database.spark,
            partial(
                database.replace,
                summary.index,
                index_df,
                LINE_KEY,
                partition_column,
                ranged=True,
            ),
            partial(database.replace, summary.table, totals_df, summary.groups),
        )
        database.set_note(summary.table, _LINEAGE_FILE, self._editions())

    @contextmanager
    def rewriting(self, partitions: Collection[str]) -> Iterator[None]:
        """Keep the summary in sync while the caller rewrites the given partitions of the table.

        Subtracts the partitions' old totals and adds their new totals; no other partition is read.
        An interruption leaves the summary marked as stale, and the next job recomputes it in full.
        """
        database, summary = self.database, self.summary
        database.resume(self.table)
        if summary is None:
            yield
            return
        self.prepare_summary()
        partition_filter = F.col(self._partition()).isin(*partitions)
        committed_df = database.read(
            summary.table, before=database.changes(self.table).next_number
        )
        with ScratchDir(database.spark) as scratch:
            removed_df = scratch.hold(
                summary.summarise(database.read(self.table).where(partition_filter))
            )
            yield
            added_df = summary.summarise(
                database.read(self.table).where(partition_filter)
            )
            totals_df = summary.add_up(
                committed_df, added_df, summary.negated(removed_df)
            )
            totals_df, index_df = scratch.hold(
                totals_df.where("line_count > 0")
            ), self._index(partition_filter)
            run_concurrently(
                database.spark,
                partial(
                    database.rewrite_partitions,
                    summary.index,
                    partitions,
                    index_df,
                    ranged=True,
                ),
                partial(database.replace, summary.table, totals_df, summary.groups),
            )
        database.set_note(summary.table, _LINEAGE_FILE, self._editions())

    def uncorrected(self, lines_df: DataFrame) -> DataFrame:
        """Drop lines superseded by compacted corrections, which are no longer applied on read."""
        compacted_df = get_compacted_versions(
            self.database, self.table, LINE_KEY, VERSION_ORDER_COLUMNS
        )
        if compacted_df is None:
            return lines_df
        join_key = F.struct(*LINE_KEY).alias("_line")
        uncorrected_df = lookup_join(
            lines_df.select("*", join_key),
            compacted_df.select(join_key),
            "_line",
            "left_anti",
        )
        return uncorrected_df.drop("_line")

    def pending(
        self, messages_df: DataFrame, scratch: ScratchDir
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return each line's latest message as a fact row, if newer than the stored version.

        Also returns the prior changes to the messages' lines, or None if the table has no changes.
        """
        latest_df, prior_changes_df = self._unmerged(messages_df, scratch)
        return to_fact_rows(latest_df, keep=VERSION_ORDER_COLUMNS), prior_changes_df

    def merge(self, messages_df: DataFrame) -> None:
        """Upsert each line's latest message, replacing all stored rows for that line.

        The summary's change batch is written first, with the same batch number as the lines' batch.
        If the job is interrupted between the writes, the retry recomputes it from earlier batches.
        """
        self.database.resume(self.table)
        self.prepare_summary()
        with ScratchDir(self.database.spark) as scratch:
            latest_df, prior_changes_df = self._unmerged(messages_df, scratch)
            if latest_df.isEmpty():
                return
            if self.summary:
                self._adjust_summary(
                    to_fact_rows(latest_df, keep=VERSION_ORDER_COLUMNS),
                    prior_changes_df,
                    scratch,
                )
            # Shuffle before adding the pricing columns, while the rows are half as wide.
            changes_df = to_fact_rows(
                partition_by_range(latest_df, LINE_KEY), keep=VERSION_ORDER_COLUMNS
            )
            audited_df = changes_df.withColumns(dict(self.stamps))
            self.database.upsert(self.table, audited_df, LINE_KEY, ranged=True)

    def _unmerged(
        self, messages_df: DataFrame, scratch: ScratchDir
    ) -> tuple[DataFrame, DataFrame | None]:
        """Like `pending`, but return materialised messages without the pricing columns."""
        valid_df = accepted_lines(messages_df, MERGE_KEYS)
        latest_df = scratch.hold(
            latest_per_key(valid_df, LINE_KEY, VERSION_ORDER_COLUMNS)
        )
        keys_df = latest_df.select(*LINE_KEY)
        stored_versions = []
        if (
            compacted_df := get_compacted_versions(
                self.database, self.table, LINE_KEY, VERSION_ORDER_COLUMNS
            )
        ) is not None:
            stored_versions.append(filter_by_keys(compacted_df, keys_df))
        if (
            prior_changes_df := get_latest_changes(self.database, self.table, keys_df)
        ) is not None:
            prior_changes_df = scratch.hold(prior_changes_df)
            stored_versions.append(
                prior_changes_df.select(*LINE_KEY, *VERSION_ORDER_COLUMNS)
            )
        if stored_versions:
            latest_df = scratch.hold(
                filter_newer_than_stored(
                    latest_df,
                    union_all(stored_versions),
                    LINE_KEY,
                    VERSION_ORDER_COLUMNS,
                )
            )
        return latest_df, prior_changes_df

    def _adjust_summary(
        self,
        changes_df: DataFrame,
        prior_changes_df: DataFrame | None,
        scratch: ScratchDir,
    ) -> None:
        database = self.database
        summary = self.summary
        key = list(LINE_KEY)
        group_columns = list(summary.groups)
        batch_number = database.changes(self.table).next_number
        index_df = database.read(summary.index).select(*key, *summary.inputs)
        replaced_df = filter_by_keys(index_df, changes_df.select(key))
        if prior_changes_df is not None:
            corrected_df = prior_changes_df.join(changes_df, key, "left_semi").select(
                replaced_df.columns
            )
            replaced_df = replaced_df.join(prior_changes_df, key, "left_anti").union(
                corrected_df
            )
        added_df = summary.summarise(changes_df)
        removed_df = summary.summarise(replaced_df)
        deltas_df = scratch.hold(added_df.unionByName(summary.negated(removed_df)))
        old_totals_df = filter_by_keys(
            database.read(summary.table, before=batch_number),
            deltas_df.select(group_columns),
        )
        new_totals_df = summary.add_up(old_totals_df, deltas_df).withColumn(
            DELETED_COLUMN, F.col("line_count") == 0
        )
        database.upsert(
            summary.table, scratch.hold(new_totals_df), group_columns, batch_number
        )

    def _editions(self) -> dict[str, str | None]:
        tables = filter(None, (self.table, self.summary.lookup))
        return {table: self.database.edition(table) for table in tables}

    def _partition(self) -> str | None:
        return self.database.layout(self.table).partition

    def _index(self, predicate: Column | None = None) -> DataFrame:
        """Return the summary's index rows, range-partitioned by table partition and line key."""
        base_df = drop_null_keys(self.database.unchanged(self.table), LINE_KEY)
        sort_columns = [*filter(None, [self._partition()]), *LINE_KEY]
        filtered_df = base_df if predicate is None else base_df.where(predicate)
        return partition_by_range(
            filtered_df.select(*sort_columns, *self.summary.inputs), sort_columns
        )


def with_null_version(facts_df: DataFrame) -> DataFrame:
    """Add null version columns to facts not sourced from the feed, so any message supersedes them."""
    return facts_df.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS received_at",
        "CAST(NULL AS bigint) AS feed_id",
    )
