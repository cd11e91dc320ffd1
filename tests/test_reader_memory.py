"""Python worker memory bounds when reading export files. All data is synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.ingest.file_access import read_records
from starloom.ingest.packing import SplitPlan
from tests.support import write_files


@pytest.mark.parametrize("split", ["128m", "2g"])
def test_large_file_is_fully_covered_by_few_small_blocks_per_task(
    spark, configure, split
):
    configure({"spark.sql.files.maxPartitionBytes": split})
    file_size = (16 << 30) + 1
    files_df = spark.createDataFrame(
        [(0, file_size, 0)], "file_id long, size long, origin long"
    )
    split_plan = SplitPlan.of(files_df)
    block_size = F.col("end") - F.col("start")
    blocks_by_partition = split_plan.blocks(split_plan.files).groupBy(
        F.spark_partition_id()
    )
    partition_stats = blocks_by_partition.agg(
        F.count("*"), F.max(block_size), F.sum(block_size)
    ).collect()
    _, block_counts, max_sizes, total_sizes = zip(*partition_stats)
    assert (
        sum(total_sizes) == file_size
        and max(max_sizes) <= 4 << 20
        and max(block_counts) < 128
    )


@pytest.mark.parametrize("length, ranges", [(1, 2_000), (100_000, 60)])
def test_read_records_yields_bounded_batches(tmp_path, length, ranges):
    record = b"x" * length
    write_files(tmp_path, {"t.csv": record})
    byte_range = {
        "file_path": "t.csv",
        "start": 0,
        "end": len(record),
        "encoding": "utf-8",
    }
    input_batch = pa.RecordBatch.from_pylist(
        [{**byte_range, "is_tangled": False}] * ranges
    )
    batches = list(read_records(iter([input_batch]), tmp_path.as_uri()))
    assert [records for b in batches for records in b["records"].to_pylist()] == [
        [record]
    ] * ranges
    assert all(batch.num_rows < 500 and batch.nbytes < 2 << 20 for batch in batches)
