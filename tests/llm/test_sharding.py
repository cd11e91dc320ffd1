from __future__ import annotations

import random
from collections import Counter

import pytest

from starloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    preserves_colliding_columns,
    edge_case_texts,
)
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize("shards", [1, 8, 500])
def test_assigns_shards_by_global_prefix_sum(spark, many_partitions, shards):
    rng = random.Random(3)
    rows = [(rng.randint(-50, 150), "é" * rng.randint(0, 9_000)) for _ in range(300)]
    rows += edge_case_texts()
    doc_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    doc_sizes.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    total_size = sum(size for _, size in doc_sizes)
    offset = 0
    shard_counts = Counter()
    expected = []
    for doc_id, size in doc_sizes:
        shard = (2 * offset + size) * shards // (2 * total_size)
        expected.append((shard, shard_counts[shard], doc_id, size))
        offset += size
        shard_counts[shard] += 1
    sharded_df = assign_shards(make_documents(spark, rows), shards)
    assert (
        collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "size") == expected
    )
    assert preserves_colliding_columns(sharded_df) and not any(
        op in get_executed_plan(sharded_df) for op in ("Python", "Arrow")
    )


def test_written_shards_include_document_text(spark, tmp_path):
    write_shards(
        make_documents(spark, [(n, "abc") for n in range(4)]), str(tmp_path / "out"), 2
    )
    written_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "shard", "slot", "doc_id", "text"
    )
    assert written_rows == [(n // 2, n % 2, n, "abc") for n in range(4)]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 8).isEmpty()
