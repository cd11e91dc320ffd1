"""Tests that streaming CSV ingestion scales to many files. All data is synthetic."""

from __future__ import annotations

from starloom.streaming.exports import stream_csv_ingest
from tests.support import collect_sorted_rows, write_files
from tests.work import max_tasks_per_stage


def test_micro_batch_does_not_launch_one_task_per_file(
    spark, tmp_path, database, configure
):
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"})
    parallelism = spark.sparkContext.defaultParallelism
    paths = [f"outlet_{n}/Shop_Sales_2016.csv" for n in range(40 + 8 * parallelism)]
    export_dir = write_files(
        tmp_path / "exports", dict.fromkeys(paths, b"OrderQuantity\n2\n")
    )
    results, original_conf = [], spark.conf.getAll

    def ingest() -> None:
        results.append(stream_csv_ingest(spark, export_dir, database.address))

    assert max_tasks_per_stage(spark, ingest) <= 4 * parallelism
    assert collect_sorted_rows(results[0], "file_path", "units") == sorted(
        (path, 2) for path in paths
    )
    assert spark.conf.getAll == original_conf
