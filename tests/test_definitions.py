"""Verify that every job with a SQL definition returns the same result as that SQL."""

from __future__ import annotations

from functools import partial

import pytest

from starloom.concurrency import run_all_settled
from starloom.definitions import get_job_sql
from starloom.jobs import JOBS
from tests.support import assert_matches_sql, sample_data_path

JOBS_WITH_DEFINITIONS = [name for name, job in JOBS.items() if get_job_sql(job)]

# Together, these jobs cover every join strategy the library uses for tables of unknown size.
JOBS_WITH_JOINS = [
    "olap_dice",
    "star_join",
    "reconcile_sales",
    "check_list_prices",
    "frequent_product_sets",
    "gold_incremental_refresh",
    "stream_feed_monitor",
]

# These jobs convert between dates and timestamps, or extract date and time fields.
TIMEZONE_SENSITIVE_JOBS = [
    "dim_customer",
    "dim_date",
    "sales_as_of_customer",
    "stream_feed_monitor",
]


def check(spark, name: str, source: str) -> None:
    assert_matches_sql(JOBS[name](spark, source), source, get_job_sql(JOBS[name]))


@pytest.fixture(scope="module", params=["odd", "empty", "sample"])
def checked(request, spark):
    """Return each selected job's check result for one source. Jobs run concurrently to save time."""
    is_sample = request.param == "sample"
    source = (
        sample_data_path("sf0.01")
        if is_sample
        else request.getfixturevalue(request.param)
    )
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "checked" in item.fixturenames
        and item.callspec.params["checked"] == request.param
    ]
    return run_all_settled(
        spark, {name: partial(check, spark, name, source) for name in selected_jobs}
    )


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(checked, name):
    checked[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_JOINS)
def test_job_matches_sql_with_broadcast_joins_disabled(spark, odd, no_broadcasts, name):
    check(spark, name, odd)


@pytest.mark.parametrize("name", TIMEZONE_SENSITIVE_JOBS)
def test_job_matches_sql_in_non_utc_time_zone(spark, odd, configure, name):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    check(spark, name, odd)
