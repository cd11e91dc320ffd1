"""Merge-on-read when the change set is too large to broadcast."""

from __future__ import annotations

from tests.support import collect_sorted_rows
from tests.work import count_shuffled_rows


def test_merge_on_read_shuffles_few_unchanged_rows(spark, database, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    keys = [None, None, "0", *map(str, range(20_000))]
    base_df = spark.createDataFrame([(key, 0) for key in keys], "key string, value int")
    database.replace("t", base_df, ["key"])
    upserted = {}
    for value, key_range in enumerate(
        [range(0, 21_000, 100), range(0, 21_000, 300)], 1
    ):
        batch = {str(n): value for n in key_range}
        database.upsert(
            "t", spark.createDataFrame([*batch.items()], base_df.schema), ["key"]
        )
        upserted |= batch
    merged_df = database.read("t")
    assert len(merged_df.collect()) == 20_012 and count_shuffled_rows(merged_df) < 4_000
    expected = [(key, 0) for key in keys if key not in upserted] + [*upserted.items()]
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        spark.createDataFrame(expected, base_df.schema)
    )
