"""Exact frequent itemset mining without self-joining baskets.

Itemsets grow one item at a time, and only frequent ones are extended. Tasks count the extensions
with a sparse matrix product and shuffle the partial sums, so baskets are never exploded into
pairs. Skew is handled in three ways, all of which keep the counts exact:

- Identical baskets are deduplicated into one weighted row.
- The largest baskets, provided they are too few to make an itemset frequent on their own, are
  never collected into arrays or enumerated. Each is one bit in a per-item bitmask, and is added to
  an itemset's count by ANDing the bitmasks of its items.
- Any other long basket is split across tasks.

Spark's FP-growth is not used because it cannot limit itemset size: a few baskets that share
forty items would make it enumerate 2^40 itemsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.joins import lookup_join
from starloom.operators.pair_counts import PARTIAL_COUNTS_SCHEMA, count_pairs
from starloom.operators.relational import union_all
from starloom.session import shuffle_partitions
from starloom.sources.scratch import ScratchDir

# A basket with more items than this is treated as long.
LONG_BASKET_THRESHOLD = 256

_MASK_BITS = 62


class Baskets:
    """The distinct (basket, item) rows of a table. Items are bigints; neither column may be null.

    `contents` holds these rows, `count` is the number of baskets, and `item_counts` holds the
    number of baskets that contain each `item`.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_col: str,
        item_col: str,
        scratch: ScratchDir,
        long_threshold: int = LONG_BASKET_THRESHOLD,
    ):
        self._scratch = scratch
        self._long = long_threshold
        self.contents = basket_items = scratch.hold(
            rows.select(
                F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
            ).distinct()
        )
        basket_sizes = basket_items.groupBy("basket").count()
        long_baskets = basket_sizes.where(F.col("count") > long_threshold).orderBy(
            F.desc("count"), "basket"
        )
        self.count, self.item_counts, self._longest = run_concurrently(
            rows.sparkSession,
            basket_sizes.count,
            lambda: scratch.hold(basket_items.groupBy("item").count()),
            lambda: [row.basket for row in long_baskets.take(_MASK_BITS + 1)],
        )

    def with_item_count(
        self, rows: DataFrame, item_col: str, output_col: str
    ) -> DataFrame:
        """Add `output_col` with the number of baskets that contain the item in `item_col`."""
        return lookup_join(rows, self.item_counts.toDF(item_col, output_col), item_col)

    def frequent_sets(self, min_count: int, max_size: int) -> DataFrame:
        """Return the itemsets of size 2 to `max_size` that occur in at least `min_count` baskets.

        Each row has the sorted `items` and their basket `count`.
        """
        masked_baskets = self._longest[: min(min_count - 1, _MASK_BITS)]
        masks = self._masks(masked_baskets) if masked_baskets else None
        item_lists = self._lists(min_count, masked_baskets)
        if max_size > 2:
            item_lists = self._scratch.hold(item_lists)
        levels = [
            self._frequent_pairs(item_lists, min_count, masks, len(masked_baskets))
        ]
        for size in range(3, max_size + 1):
            levels[-1] = self._scratch.hold(levels[-1])
            if levels[-1].isEmpty():
                break
            item_lists = _extend_prefixes(item_lists, levels[-1])
            levels.append(
                self._frequent_pairs(item_lists, min_count, masks, len(masked_baskets))
            )
        items = F.concat("prefix", F.array("a", "b")).alias("items")
        return union_all(levels).select(items, "count")

    def _lists(self, min_count: int, masked_baskets: list) -> DataFrame:
        """Collect each basket's frequent items into a list bounded by catalogue size, not row count."""
        frequent_items = self.item_counts.where(F.col("count") >= min_count).select(
            "item"
        )
        unmasked_df = self.contents.where(~F.col("basket").isin(masked_baskets))
        item_lists = (
            lookup_join(unmasked_df, frequent_items, "item", "left_semi")
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
        )
        weighted_lists = item_lists.where(F.size("items") > 1).groupBy("items").count()
        return weighted_lists.toDF("items", "weight").withColumn(
            "prefix", F.array().cast("array<bigint>")
        )

    def _masks(self, masked_baskets: list) -> DataFrame:
        bit_index = (
            F.array_position(F.lit(masked_baskets), F.col("basket")).cast("int") - 1
        )
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        masked_df = self.contents.where(F.col("basket").isin(masked_baskets))
        return self._scratch.hold(
            masked_df.groupBy("item").agg(F.bit_or(bit).alias("mask"))
        )

    def _frequent_pairs(
        self,
        item_lists: DataFrame,
        min_count: int,
        masks: DataFrame | None,
        num_masked: int,
    ) -> DataFrame:
        """Return the frequent itemsets that consist of a list's prefix and two of its items."""
        size = F.size("items")
        # Split a long list into several rows, each using the next chunk as its lead items.
        chunk_starts = F.sequence(F.lit(1), size - 1, F.lit(self._long))
        chunks = item_lists.withColumn("start", F.explode(chunk_starts)).select(
            "prefix",
            F.slice("items", F.col("start"), size).alias("items"),
            F.lit(self._long).alias("leads"),
            "weight",
        )
        if len(self._longest) > num_masked:
            chunks = chunks.repartition(
                shuffle_partitions(item_lists.sparkSession), "items"
            )
        candidates = (
            chunks.mapInArrow(count_pairs, PARTIAL_COUNTS_SCHEMA)
            .groupBy("prefix", "a", "b")
            .agg(F.sum("count").alias("count"))
            .where(F.col("count") >= min_count - num_masked)
        )
        if masks is None:
            return candidates
        return self._add_masked(candidates, masks).where(F.col("count") >= min_count)

    def _add_masked(self, itemsets: DataFrame, masks: DataFrame) -> DataFrame:
        exploded_df = itemsets.withColumn(
            "item", F.explode(F.concat("prefix", F.array("a", "b")))
        )
        masked_support = F.bit_count(F.bit_and(F.coalesce("mask", F.lit(0))))
        return (
            lookup_join(exploded_df, masks, "item", "left")
            .groupBy("prefix", "a", "b")
            .agg((F.max("count") + masked_support).alias("count"))
        )


def _extend_prefixes(item_lists: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Extend each list's prefix by each of its items, keeping later items that are frequent with it."""
    extended_prefix = F.concat("prefix", F.array("a"))
    extensions = frequent_itemsets.groupBy(extended_prefix.alias("prefix")).agg(
        F.collect_list("b").alias("partners")
    )
    extended_lists = (
        item_lists.where(F.size("items") > 2)
        .withColumn("a", F.explode(F.slice("items", 1, F.size("items") - 2)))
        .select(extended_prefix.alias("prefix"), "items", "weight")
    )
    return (
        lookup_join(extended_lists, extensions.where(F.size("partners") > 1), "prefix")
        .select(
            "prefix", F.array_intersect("items", "partners").alias("items"), "weight"
        )
        .where(F.size("items") > 1)
    )
