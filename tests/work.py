"""Helpers for collecting shuffle and task metrics from Spark jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written for a DataFrame that has already been collected."""

    def sum_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def max_tasks_per_stage(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run the job and return the maximum task count across its stages."""
    sc = spark.sparkContext

    def get_next_stage_id() -> int:
        return (
            sc.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .collect()[0]
        )

    first_stage_id = get_next_stage_id()
    job()
    stages = map(
        sc.statusTracker().getStageInfo, range(first_stage_id, get_next_stage_id())
    )
    return max(stage.numTasks for stage in stages if stage)
