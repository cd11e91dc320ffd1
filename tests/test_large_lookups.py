"""Key lookups when the key set is too large to broadcast."""

from __future__ import annotations

import pytest

from starloom.incremental.merge import filter_by_keys
from tests.work import count_shuffled_rows


@pytest.mark.parametrize("kind, most_shuffled", [("bigint", 10_000), ("int", 60_000)])
def test_sparse_key_lookup_limits_shuffled_rows(
    spark, scratch, configure, kind, most_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    stored_df = scratch.hold(spark.range(50_000).selectExpr("id", "-id AS value"))
    keys_df = scratch.hold(spark.range(0, 51_000, 40).selectExpr(f"{kind}(id) AS id"))
    matched_df = filter_by_keys(stored_df, keys_df)
    assert sorted(map(tuple, matched_df.collect())) == [
        (n, -n) for n in range(0, 50_000, 40)
    ]
    assert count_shuffled_rows(matched_df) < most_shuffled
