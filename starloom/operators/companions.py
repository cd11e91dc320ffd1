"""Item co-occurrence counts across baskets, with a minimum count threshold per item.

Counting all pairs in a basket is quadratic in its size, so it is done only for regular baskets,
whose size is bounded. Long baskets are handled separately, and the counts remain exact:

- If an item's long baskets can contribute at most half of its threshold, a co-occurring item must
  reach the remainder in regular baskets. Only those few candidates are looked up in long baskets.
- Any other item depends on long baskets and is flagged in the `leans` column. Only the pairs of
  these items are counted by scanning the long baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.pair_counts import PARTIAL_COUNTS_SCHEMA, count_pairs
from starloom.operators.relational import union_all
from starloom.session import shuffle_partitions
from starloom.sources.scratch import ScratchDir

_PAIR_COLUMNS = ("item", "other")


def count_cooccurrences(
    basket_items: DataFrame,
    thresholds: DataFrame,
    scratch: ScratchDir,
    long_threshold: int,
) -> DataFrame:
    """Return the (`item`, `other`) pairs whose shared basket `count` meets the item's threshold.

    `basket_items` has distinct, non-null (`basket`, `item`) rows. `thresholds` has one row per
    `item` to include, with its minimum co-occurrence count (at least 1) in `needed`. A basket with
    more than `long_threshold` items is treated as long; this does not affect the result.
    """
    basket_sizes = basket_items.groupBy("basket").count()
    long_baskets = scratch.hold(
        basket_sizes.where(F.col("count") > long_threshold).select("basket")
    )
    eligible_df = lookup_join(
        basket_items, thresholds.select("item"), "item", "left_semi"
    )
    long_df = scratch.hold(
        lookup_join(eligible_df, long_baskets, "basket", "left_semi")
    )
    long_counts = long_df.groupBy("item").agg(F.count("*").alias("supply"))
    items = scratch.hold(
        thresholds.join(long_counts, "item", "left")
        .fillna({"supply": 0})
        .withColumn("leans", 2 * F.col("supply") > F.col("needed"))
    )

    regular_df = lookup_join(eligible_df, long_baskets, "basket", "left_anti")
    regular_counts = _directed_counts(
        _lists(regular_df.withColumn("is_lead", F.lit(True)))
    )
    candidates = scratch.hold(
        lookup_join(regular_counts, items, "item").where("count + supply >= needed")
    )
    count_dfs = [
        candidates,
        _count_by_lookup(candidates.where("supply > 0 AND NOT leans"), long_df),
    ]
    if not items.where("leans").isEmpty():
        count_dfs.append(_count_by_scan(long_df, items, long_threshold))

    partial_counts = union_all([df.select(*_PAIR_COLUMNS, "count") for df in count_dfs])
    totals = partial_counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("count").alias("count"))
    return (
        lookup_join(totals, items, "item")
        .where("count >= needed")
        .select(*_PAIR_COLUMNS, "count")
    )


def _count_by_lookup(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Emit a row with `count` 1 for each pair and each basket that contains it."""
    candidates = lookup_join(basket_items, pairs.select(*_PAIR_COLUMNS), "item")
    other_items = basket_items.withColumnRenamed("item", "other")
    return candidates.join(other_items, ["basket", "other"], "left_semi").withColumn(
        "count", F.lit(1)
    )


def _count_by_scan(
    basket_items: DataFrame, items: DataFrame, long_threshold: int
) -> DataFrame:
    """Count all pairs whose first item is flagged `leans`, splitting each list across tasks."""
    lead_flags = items.select("item", F.col("leans").alias("is_lead"))
    chunk_size = max(long_threshold, 1)
    chunks = (
        _lists(lookup_join(basket_items, lead_flags, "item"))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), "leads", F.lit(chunk_size)))
        )
        .select(
            "prefix",
            F.slice("items", F.col("start"), F.size("items")).alias("items"),
            F.least(F.col("leads") - F.col("start") + 1, F.lit(chunk_size)).alias(
                "leads"
            ),
            "weight",
        )
        .repartition(shuffle_partitions(basket_items.sparkSession), "items")
    )
    lead_items = items.where("leans").select("item")
    return lookup_join(_directed_counts(chunks), lead_items, "item", "left_semi")


def _lists(basket_items: DataFrame) -> DataFrame:
    """Collect each distinct basket into an `items` array, with its frequency as `weight`.

    Items flagged `is_lead` come first in the array, and `leads` is their count.
    """
    lead_items, other_items = (
        F.sort_array(F.collect_list(F.when(F.col("is_lead") == flag, F.col("item"))))
        for flag in (True, False)
    )
    return (
        basket_items.groupBy("basket")
        .agg(
            F.concat(lead_items, other_items).alias("items"),
            F.size(lead_items).alias("leads"),
        )
        .where("leads > 0 AND size(items) > 1")
        .groupBy("items", "leads")
        .agg(F.count("*").alias("weight"))
        .withColumn("prefix", F.array().cast("array<bigint>"))
    )


def _directed_counts(lists: DataFrame) -> DataFrame:
    """Count every pair that contains a lead item, and emit it in both directions."""
    partial_counts = lists.mapInArrow(count_pairs, PARTIAL_COUNTS_SCHEMA)
    pairs = partial_counts.groupBy("a", "b").agg(F.sum("count").alias("count"))
    return pairs.selectExpr("stack(2, a, b, b, a) AS (item, other)", "count")
