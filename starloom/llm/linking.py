"""Cluster near-duplicate documents with any `LshIndex`, without enumerating a large cluster's pairs.

1. Documents with identical shingle sets are deduplicated.
2. Each document is compared with the pivot (minimum `doc_id`) of each of its buckets. This takes
   linear time and links nearly all members of a near-duplicate cluster.
3. Buckets that still span several components are split into tiles, where the remaining pairs are
   compared. Pairs within a bucket's largest component are never generated.

Together, steps 2 and 3 check every candidate pair that could change a component, with no cap.
Signatures only generate candidates: each edge is verified against the full shingle sets.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import tiles
from starloom.llm.bloom import build_bloom_filter, build_bloom_predicate
from starloom.llm.minhash import LshIndex
from starloom.llm.sharing import share, make_arrow_task, use_small_batches
from starloom.operators.components import connected_components
from starloom.operators.joins import is_hot_key, salted_join
from starloom.session import shuffle_partitions
from starloom.sources.scratch import ScratchDir

_SHINGLE_SET_COLUMNS = ["n_shingles", "digest", "signature"]
_TILE_KEYS = ["bucket", "low", "high"]

# Target number of shingles per block. Each document counts as at least `_MIN_SHINGLES`.
_BLOCK_SHINGLES = 1 << 17
_MIN_SHINGLES = 1 << 9


def cluster_near_duplicates(docs: DataFrame, index: LshIndex) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id)."""
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    schema = "doc_id long, n_shingles long, digest long, signature binary"
    is_linkable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    with ScratchDir(spark) as scratch:
        signatures = scratch.hold(
            texts.mapInArrow(make_arrow_task(tiles.sign, index), schema)
        )
        min_doc_id = F.min("doc_id").alias("doc_id")
        shingle_sets = scratch.hold(
            signatures.where(is_linkable).groupBy(*_SHINGLE_SET_COLUMNS).agg(min_doc_id)
        )
        members = _get_bucket_members(shingle_sets, index, scratch)

        pivot_edges = _verify_candidate_pairs(
            _build_pivot_tiles(members, shingle_sets, index), texts, index, scratch
        )
        pivot_components = connected_components(pivot_edges, scratch).toDF(
            "doc_id", "label"
        )
        non_pivot_edges = _verify_candidate_pairs(
            _build_non_pivot_tiles(members, pivot_components, shingle_sets, index),
            texts,
            index,
            scratch,
        )
        merged_components = connected_components(non_pivot_edges, scratch).toDF(
            "label", "root"
        )

        set_key = F.struct("digest", F.xxhash64("signature").alias("check"))
        set_components = (
            _with_component_labels(
                shingle_sets.select("doc_id", set_key.alias("set")), pivot_components
            )
            .join(merged_components, "label", "left")
            .select("set", F.coalesce("root", "label").alias("root"))
        )
        keyed_docs = signatures.select(
            "doc_id", "n_shingles", set_key.alias("set"), is_linkable.alias("linked")
        )
        component_id = F.when(F.col("linked"), F.col("root")).otherwise(F.col("doc_id"))
        result = salted_join(keyed_docs, set_components, "set", "left").withColumn(
            "component_id", component_id
        )
        return ScratchDir(spark).hold(
            result.select("doc_id", "n_shingles", "component_id")
        )


def _get_bucket_members(
    shingle_sets: DataFrame, index: LshIndex, scratch: ScratchDir
) -> DataFrame:
    """Return each bucket's non-pivot documents, with the bucket's `pivot` and document `count`."""

    def assign_buckets(bucket_filter: Broadcast | None) -> DataFrame:
        return shingle_sets.select("doc_id", "n_shingles", "signature").mapInArrow(
            make_arrow_task(tiles.deal, index, bucket_filter),
            "doc_id long, n_shingles long, bucket long",
        )

    pivot = F.min("doc_id").alias("pivot")
    count = F.count("*").alias("count")
    shared_buckets = scratch.hold(
        assign_buckets(None).groupBy("bucket").agg(pivot, count).where("count > 1")
    )
    bucket_filter = share(
        shingle_sets.sparkSession,
        build_bloom_filter(shared_buckets.select("bucket"), 0.02),
    )
    members = salted_join(
        assign_buckets(bucket_filter),
        shared_buckets,
        "bucket",
        hot=_is_hot_key(shared_buckets, "bucket"),
    )
    return scratch.hold(members.where(F.col("doc_id") != F.col("pivot")))


def _is_hot_key(counts: DataFrame, key: str) -> Column:
    """Return a predicate for the few keys whose `count` exceeds the average partition size."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    hot_keys = counts.where(
        F.col("count") > total / shuffle_partitions(counts.sparkSession)
    )
    return F.col(key).isin([row[0] for row in hot_keys.select(key).collect()])


def _build_pivot_tiles(
    members: DataFrame, shingle_sets: DataFrame, index: LshIndex
) -> DataFrame:
    """Build tile members for the candidate pairs between a document and a pivot."""

    @F.arrow_udf("boolean")
    def is_candidate(
        signature: pa.Array,
        pivot_signature: pa.Array,
        size: pa.Array,
        pivot_size: pa.Array,
    ) -> pa.Array:
        mismatches = index.unpack(signature) != index.unpack(pivot_signature)
        return pa.array(
            index.may_link(mismatches, size.to_numpy(), pivot_size.to_numpy())
        )

    signatures = shingle_sets.select("doc_id", "n_shingles", "signature")
    doc_pivots = members.groupBy("doc_id", "pivot").agg(F.max("count").alias("count"))
    pivot_signatures = signatures.toDF("pivot", "pivot_size", "pivot_signature")
    pairs = salted_join(
        doc_pivots.join(signatures, "doc_id"),
        pivot_signatures,
        "pivot",
        hot=is_hot_key(members, "pivot"),
    ).where(is_candidate("signature", "pivot_signature", "n_shingles", "pivot_size"))
    block = F.pmod(F.xxhash64("doc_id"), _block_count(F.col("count") * _weight()))
    doc_member = F.struct(F.col("doc_id"), F.array("pivot").alias("partners"))
    pivot_member = F.struct(F.col("pivot").alias("doc_id"), F.array().alias("partners"))
    tile_keys = F.col("pivot").alias("bucket"), block.alias("low"), block.alias("high")
    tile_members = pairs.select(*tile_keys, F.inline(F.array(doc_member, pivot_member)))
    return tile_members.distinct().withColumn("label", F.col("doc_id"))


def _build_non_pivot_tiles(
    members: DataFrame, components: DataFrame, shingle_sets: DataFrame, index: LshIndex
) -> DataFrame:
    """Build tile members for the cross-component candidate pairs that involve no pivot.

    Within a bucket, the largest component's (major) blocks are numbered after the other (minor)
    blocks. A tile is a pair of blocks whose `low` block is a minor one.
    """
    labelled_members = _with_component_labels(
        members.where(F.col("count") > 2), components
    )
    mixed_buckets = (
        labelled_members.groupBy("bucket", "label")
        .agg(F.sum(_weight()).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.sum("weight").alias("total"),
            F.max(F.struct("weight", "label")).alias("largest"),
        )
        .where(F.col("total") > F.col("largest.weight"))
    )
    is_small = F.col("total") <= _BLOCK_SHINGLES
    major_weight = F.when(is_small, 0).otherwise(F.col("largest.weight"))
    n_minor_blocks = _block_count(F.col("total") - major_weight)
    n_major_blocks = _block_count(major_weight)
    is_minor = is_small | (F.col("label") != F.col("largest.label"))
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_minor, F.pmod(doc_hash, n_minor_blocks)).otherwise(
        n_minor_blocks + F.pmod(doc_hash, n_major_blocks)
    )
    last_paired_block = (
        F.when(is_minor, n_minor_blocks + n_major_blocks).otherwise(n_minor_blocks) - 1
    )
    member = F.struct("doc_id", "label", "block", "n_shingles", "signature")
    schema = "bucket long, low long, high long, doc_id long, label long, partners array<long>"
    return (
        labelled_members.join(mixed_buckets, "bucket")
        .withColumns({"block": block, "last_met": last_paired_block})
        .join(shingle_sets.select("doc_id", "signature"), "doc_id")
        .withColumn("met", F.explode(F.sequence(F.lit(0), "last_met")))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .groupBy(*_TILE_KEYS)
        .agg(F.collect_list(member).alias("members"))
        .mapInArrow(make_arrow_task(tiles.find_partners, index), schema)
    )


def _verify_candidate_pairs(
    members: DataFrame, texts: DataFrame, index: LshIndex, scratch: ScratchDir
) -> DataFrame:
    """Return the verified edges between tile members, shuffling only those members' texts."""
    members = scratch.hold(members)
    member_texts = texts.where(
        build_bloom_predicate(members.select("doc_id"))("doc_id")
    )
    # Sort so that a duplicate id resolves to the same text regardless of row order.
    sorted_members = F.sort_array(
        F.collect_list(F.struct("doc_id", "label", "partners", "text"))
    )
    grouped_tiles = (
        members.join(member_texts, "doc_id")
        .groupBy(*_TILE_KEYS)
        .agg(sorted_members.alias("members"))
        .select("members")
    )
    return grouped_tiles.mapInArrow(
        make_arrow_task(tiles.confirm, index), "one long, other long"
    )


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )


def _weight() -> Column:
    return F.greatest("n_shingles", F.lit(_MIN_SHINGLES))


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / _BLOCK_SHINGLES)
