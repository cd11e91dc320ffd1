"""Near-duplicate removal using a multi-index Hamming join on b-bit MinHash signatures.

See Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi et al., "Fast Search in Hamming Space
with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.linking import cluster_near_duplicates
from starloom.llm.minhash import LshIndex, as_fraction, hamming_distance_bound
from starloom.llm.rows import transform_matching_rows
from starloom.sources.scratch import ScratchDir


def build_hamming_index(
    width: int = 5,
    similarity: float = 0.8,
    permutations: int = 96,
    bits: int = 16,
    chunk_errors: int = 1,
    miss_rate: float = 1e-5,
) -> LshIndex:
    """Build an index in which any two signatures within a Hamming distance bound share a key.

    A pair at exactly `similarity` exceeds the bound with probability `miss_rate`, and more similar
    pairs do so far less often. The signature is split into enough chunks that, by the pigeonhole
    principle, a pair within the bound has at most `chunk_errors` mismatches in some chunk.
    Each chunk yields one key for every way of omitting that many symbols.
    """
    max_distance = hamming_distance_bound(permutations, similarity, miss_rate)
    n_chunks = max_distance // (chunk_errors + 1) + 1
    chunks = (range(start, permutations, n_chunks) for start in range(n_chunks))
    keys = (
        key
        for chunk in chunks
        for key in combinations(chunk, max(len(chunk) - chunk_errors, 0))
    )
    return LshIndex(
        width, as_fraction(similarity), permutations, bits, max_distance, tuple(keys)
    )


def near_duplicate_classes(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and a `kept` flag.

    Text is split on ASCII whitespace, with A-Z lower-cased. A document's shingles are its distinct
    n-grams of `width` words, stored as 64-bit hashes; a shorter text is a single shingle. Documents
    are linked if the exact Jaccard similarity of their full shingle sets is at least `similarity`.
    Each component is identified by its minimum `doc_id`, and that document is kept.

    Rows with a null text, no words or a null `doc_id` are never linked and are always kept.
    Texts may have any length. Duplicate rows are preserved. If an id has several different texts,
    only one of them is used for comparison. Empty input returns no rows, and other columns
    are ignored.
    """
    clusters = cluster_near_duplicates(docs, build_hamming_index(width, similarity))
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows that `near_duplicate_classes` keeps, one per `doc_id`, with all columns."""
    grouped_by_id = near_duplicate_classes(docs, width, similarity).groupBy(
        F.col("doc_id").alias("key")
    )
    duplicate_ids = ScratchDir(docs.sparkSession).hold(
        grouped_by_id.agg(
            F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
        ).where(~F.col("kept") | (F.col("rows") > 1))
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        retained = df.join(duplicate_ids.where(~F.col("kept")), "key", "left_anti")
        return retained.groupBy("key").agg(
            F.max_by("row", F.struct("row.text")).alias("row")
        )

    return transform_matching_rows(
        docs, F.col("doc_id").cast("long"), duplicate_ids.select("key"), deduplicate
    )
