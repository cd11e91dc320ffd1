"""Test how the OLAP cube partitions customers across tasks."""

from __future__ import annotations

from starloom.definitions import get_job_sql
from starloom.olap import reports
from tests.support import assert_matches_sql
from tests.work import max_tasks_per_stage


def test_cube_task_count_scales_with_input_size(spark, odd, database, monkeypatch):
    monkeypatch.setattr(reports, "_CUBE_TASK_BYTES", 400, raising=False)
    assert (
        max_tasks_per_stage(
            spark, lambda: reports.olap_cube(spark, odd, database.address)
        )
        > 30
    )
    assert_matches_sql(database.read("sales_cube"), odd, get_job_sql(reports.olap_cube))
