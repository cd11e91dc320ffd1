"""Product recommendations from co-purchase association rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.concurrency import run_concurrently
from starloom.operators.companions import count_cooccurrences
from starloom.operators.itemsets import Baskets
from starloom.operators.joins import lookup_join
from starloom.operators.ordering import running_totals
from starloom.operators.relational import top_k_per_group, union_all
from starloom.session import shuffle_partitions
from starloom.sources.scratch import ScratchDir
from starloom.warehouse import Warehouse

CUSTOMER, PRODUCT = "customer_key", "product_key"

# Pseudo-count added to the confidence denominator to down-weight rules from rare products.
_DAMPING = 10


def product_recommendations(
    spark: SparkSession,
    source: str,
    database: str | None = None,
    cutoff: date = date(2017, 7, 1),
    offers: int = 5,
    min_buyers: int = 3,
    min_gain: float = 0.1,
    long_history: int = 250,
) -> DataFrame:
    """Return the top `offers` unpurchased products per customer, with a `bought_later` flag.

    Association rules are mined from facts before `cutoff`. A rule's gain is its confidence minus
    the consequent's overall purchase rate, and a product's score is the total gain of the rules
    that lead to it from the customer's history. Popularity breaks ties and fills remaining slots.
    A rule requires at least `min_buyers` buyers of both products and a gain of at least `min_gain`.
    To handle skew, customers with more than `long_history` products are split across tasks and
    searched only for pairs that can still form a rule; this threshold does not affect the results.
    """
    warehouse = Warehouse(spark, source, database)
    scratch = warehouse.scratch
    is_before_cutoff = F.col("order_date") < cutoff.isoformat()
    purchases = scratch.hold(
        warehouse.facts()
        .groupBy(CUSTOMER, PRODUCT)
        .agg(
            F.bool_or(is_before_cutoff).alias("owned"),
            F.bool_or(~is_before_cutoff).alias("bought_later"),
        )
    )
    baskets = Baskets(purchases.where("owned"), CUSTOMER, PRODUCT, scratch)
    rules, ranking, purchase_splits = run_concurrently(
        spark,
        lambda: scratch.hold(
            mine_association_rules(baskets, min_buyers, min_gain, long_history, scratch)
        ),
        lambda: _rank_by_popularity(baskets, scratch),
        lambda: repartition_purchases(purchases, long_history, scratch),
    )
    sort_order = [F.desc_nulls_last("score"), F.asc_nulls_last("rank"), PRODUCT]
    top_candidates = [
        top_k_per_group(
            _generate_candidates(split, rules, ranking, offers),
            [CUSTOMER],
            sort_order,
            offers,
        )
        for split in purchase_splits
    ]
    return union_all(top_candidates).select(
        CUSTOMER, "position", PRODUCT, "bought_later"
    )


def repartition_purchases(
    purchases: DataFrame, long_history: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Split purchases into regular and long-history customers, and repartition each set.

    The join with the rules fans out rows. Regular customers are partitioned by customer so the
    aggregation needs no further shuffle. Long histories, such as the walk-in account's, match most
    rules, so they are partitioned by customer and product to avoid skew.
    """
    num_partitions = shuffle_partitions(purchases.sparkSession)
    product_counts = purchases.where("owned").groupBy(CUSTOMER).count()
    skewed_keys = scratch.hold(
        product_counts.where(F.col("count") > long_history).select(CUSTOMER)
    )
    return (
        lookup_join(purchases, skewed_keys, CUSTOMER, "left_anti").repartition(
            num_partitions, CUSTOMER
        ),
        lookup_join(purchases, skewed_keys, CUSTOMER, "left_semi").repartition(
            num_partitions, CUSTOMER, PRODUCT
        ),
    )


def _generate_candidates(
    purchases: DataFrame, rules: DataFrame, ranking: DataFrame, offers: int
) -> DataFrame:
    """Return each customer's unpurchased rule-based and popular products, with `score` and `rank`.

    `purchases` has one row per customer and product, regardless of the number of fact rows.
    """
    history = purchases.where("owned").select(CUSTOMER, PRODUCT)
    rule_candidates = lookup_join(history, rules, PRODUCT).select(
        CUSTOMER, F.col("suggested").alias(PRODUCT), "gain"
    )
    # Take the top (owned + offers) popular products so enough remain after excluding owned ones.
    max_ranks = history.groupBy(CUSTOMER).agg((F.count("*") + offers).alias("depth"))
    customer_ranks = max_ranks.select(
        CUSTOMER, F.explode(F.sequence(F.lit(1), "depth")).alias("rank")
    )
    popular_candidates = lookup_join(customer_ranks, ranking, "rank").select(
        CUSTOMER, PRODUCT, "rank"
    )
    scored = (
        union_all([rule_candidates, popular_candidates, purchases], pad=True)
        .groupBy(CUSTOMER, PRODUCT)
        .agg(
            F.sum("gain").alias("score"),
            F.min("rank").alias("rank"),
            (F.count_if("owned") > 0).alias("owned"),
            (F.count_if("bought_later") > 0).alias("bought_later"),
        )
    )
    # Rows that come only from a post-cutoff purchase are not candidates.
    return scored.where(~F.col("owned") & (F.isnotnull("score") | F.isnotnull("rank")))


def mine_association_rules(
    baskets: Baskets,
    min_buyers: int,
    min_gain: float,
    long_history: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Mine `product_key` -> `suggested` rules; `gain` is an integer scaled by 1e9 for exact sums."""
    thresholds = _compute_support_thresholds(baskets, min_buyers, min_gain)
    rules = count_cooccurrences(
        baskets.contents, thresholds, scratch, long_history
    ).toDF(PRODUCT, "suggested", "count")
    rules = baskets.with_item_count(rules, PRODUCT, "buyers")
    rules = baskets.with_item_count(rules, "suggested", "suggested_buyers")
    confidence = F.col("count") / (F.col("buyers") + _DAMPING)
    gain = confidence - F.col("suggested_buyers") / max(baskets.count, 1)
    return rules.where(gain >= min_gain).select(
        PRODUCT, "suggested", (gain * 1e9).cast("bigint").alias("gain")
    )


def _compute_support_thresholds(
    baskets: Baskets, min_buyers: int, min_gain: float
) -> DataFrame:
    """Return each `item` eligible for a rule and the minimum support `needed` as an antecedent.

    Items are pruned by an upper bound on gain: on either side of a rule, a product's gain is
    highest when the other product has exactly the same buyers.
    """
    buyers = F.col("count")
    max_gain = buyers / (buyers + _DAMPING) - buyers / max(baskets.count, 1)
    is_eligible = (buyers >= min_buyers) & (F.greatest(max_gain, F.lit(0)) >= min_gain)
    min_support = F.greatest(
        F.floor((buyers + _DAMPING) * min_gain), F.lit(max(min_buyers, 1))
    )
    return baskets.item_counts.where(is_eligible).select(
        "item", min_support.alias("needed")
    )


def _rank_by_popularity(baskets: Baskets, scratch: ScratchDir) -> DataFrame:
    sort_order = [F.desc("count"), "item"]
    ranked, _ = running_totals(
        baskets.item_counts, sort_order, {"rank": F.lit(1)}, scratch
    )
    return ranked.select(F.col("item").alias(PRODUCT), "rank")
