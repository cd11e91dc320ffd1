"""SCD type 2 customer history with support for out-of-order updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.incremental.merge import filter_by_keys
from starloom.models.dimensions import CUSTOMER_DEFAULTS
from starloom.operators.ordering import (
    assign_range_slices,
    has_hot_key,
    with_lag_and_lead,
)
from starloom.operators.relational import (
    fill_defaults,
    latest_per_key,
    lowest_per_key,
    drop_null_keys,
)
from starloom.sources.database import Database
from starloom.sources.scratch import ScratchDir

KEY_COLUMN = "customer_key"

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = ("city", "marital_status", "occupation")
VERSION_COLUMNS = (
    KEY_COLUMN,
    "version_no",
    *TRACKED_COLUMNS,
    "valid_from",
    "valid_to",
    "is_current",
    "update_id",
)

# Skew threshold: a single task can comfortably sort this many states for one customer.
ROWS_PER_TASK = 1_000_000


class CustomerHistory:
    """An SCD type 2 table, backed by a log of every reported customer state.

    The log is needed because a late-arriving change can turn an earlier no-op update into a new
    version. Both tables are sorted by customer, and a batch of updates reads and writes only the
    rows of the affected customers.
    """

    def __init__(self, database: Database, table: str):
        self.database = database
        self.table = table
        self.log = f"{table}_states"

    def read(self) -> DataFrame:
        return self.database.read(self.table)

    def start_from(self, customers_df: DataFrame) -> None:
        """Write each customer's initial state and version, unless both tables already exist."""
        if self.database.has(self.log) and self.database.has(self.table):
            return
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        initial_state_columns = {
            "valid_from": null_timestamp,
            "update_id": F.lit(None).cast("bigint"),
        }
        initial_states_df = lowest_per_key(
            _select_tracked_columns(customers_df), [KEY_COLUMN], TRACKED_COLUMNS
        ).withColumns(initial_state_columns)
        initial_version_columns = {
            "version_no": F.lit(1),
            "valid_to": null_timestamp,
            "is_current": F.lit(True),
        }
        versions_df = initial_states_df.withColumns(initial_version_columns).select(
            *VERSION_COLUMNS
        )
        run_concurrently(
            self.database.spark,
            partial(self.database.replace, self.log, initial_states_df, [KEY_COLUMN]),
            partial(self.database.replace, self.table, versions_df, [KEY_COLUMN]),
        )

    def apply(self, updates_df: DataFrame) -> None:
        """Recompute versions for customers with new updates, then append the updates to the log.

        The log is written last, so an interrupted run reprocesses the same updates on restart.
        """
        states_df = _select_tracked_columns(updates_df, "update_id", "changed_at")
        states_df = states_df.withColumnRenamed("changed_at", "valid_from")
        with ScratchDir(self.database.spark) as scratch:
            states_df = scratch.hold(states_df)
            logged_states_df = filter_by_keys(
                self.database.read(self.log), states_df.select(KEY_COLUMN)
            )
            new_states_df = scratch.hold(
                states_df.join(logged_states_df, [KEY_COLUMN, "update_id"], "left_anti")
            )
            if new_states_df.isEmpty():
                return
            all_states_df = logged_states_df.join(
                new_states_df, KEY_COLUMN, "left_semi"
            ).unionByName(new_states_df)
            self.database.upsert(
                self.table,
                scratch.hold(build_scd2_versions(all_states_df, scratch)),
                [KEY_COLUMN],
            )
            self.database.append(self.log, new_states_df)


def build_scd2_versions(
    states_df: DataFrame, scratch: ScratchDir, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build one version per state change, valid until the next. A null `valid_from` sorts first.

    States with the same timestamp are deduplicated to the highest `update_id`. A customer with more
    than `rows_per_task` states is split across several tasks to mitigate skew.
    """
    deduplicated_df = latest_per_key(
        states_df, [KEY_COLUMN, "valid_from"], ["update_id"]
    )
    is_skewed = has_hot_key(states_df, KEY_COLUMN, rows_per_task)
    sliced_df = (
        assign_range_slices(deduplicated_df, [KEY_COLUMN, "valid_from"], scratch)
        if is_skewed
        else deduplicated_df
    )
    tracked_values = F.struct(*TRACKED_COLUMNS)
    changes_df = with_lag_and_lead(
        sliced_df, KEY_COLUMN, "valid_from", tracked_values
    ).where(~tracked_values.eqNullSafe(F.col("_previous")))
    version_starts_df = changes_df.select(*sliced_df.columns)
    interval_columns = {
        "version_no": F.col("_number"),
        "valid_to": F.col("_next.valid_from"),
        "is_current": F.isnull("_next"),
    }
    numbered_df = with_lag_and_lead(
        version_starts_df, KEY_COLUMN, "valid_from", F.struct("valid_from")
    )
    return numbered_df.withColumns(interval_columns).select(*VERSION_COLUMNS)


def _select_tracked_columns(customers_df: DataFrame, *extra_columns: str) -> DataFrame:
    cleaned_df = fill_defaults(
        drop_null_keys(customers_df, [KEY_COLUMN]), CUSTOMER_DEFAULTS
    )
    return cleaned_df.select(KEY_COLUMN, *TRACKED_COLUMNS, *extra_columns)
