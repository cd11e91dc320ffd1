"""Detect exact and edited copies of benchmark items in training data using seed-and-extend alignment.

Rare word n-grams from the items are joined with the documents (see `seeds.py`). A passage with
several seed hits on nearby diagonals is aligned against the item using Smith-Waterman, and the score
determines whether it is a match. Passages are deduplicated across documents before alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.alignment import MATCH, Spans, align
from starloom.llm.arrays import flatten_lists, to_uint64
from starloom.llm.rows import transform_matching_rows
from starloom.llm.seeds import (
    NGRAM_WIDTHS,
    choose_seeds,
    extract_passages,
    build_item_ngrams,
    find_candidate_diagonals,
    word_hashes,
)
from starloom.llm.sharing import make_arrow_task, use_small_batches
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchDir

Batches = Iterator[pa.RecordBatch]

_ALIGNMENT_SCHEMA = """
    pair long, perfect int, own_perfect int, own_score int, score int, first_word int, end_word int
"""


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for selecting candidate passages and accepting alignments as matches.

    An n-gram is rare if it occurs in at most `max_items` distinct items. A candidate passage needs
    `min_seeds` rare n-grams, which insertions and deletions may shift by up to `drift` words
    relative to each other.

    Alignment scores +2 per matching word and -1 for any other word. A match must reach `share` of
    the item's maximum score. That threshold is at least the score of `min_words` matching words,
    and is capped at the score of `enough_words` words or of the whole item. Five-word n-grams that
    are not rare are treated as template text, such as a common instruction, and do not count
    towards the threshold. An item consisting only of template text must match in full.

    Items shorter than `min_words` words can match by chance. Such an item, with n words, is treated
    as a common phrase and ignored if it occurs in more than `spread` ** n distinct texts.
    """

    max_items: int = 8
    min_seeds: int = 3
    drift: int = 16
    share: float = 0.5
    min_words: int = 7
    enough_words: int = 13
    spread: float = 3.0

    def required(self, perfect: Column) -> Column:
        """Return the minimum score for a match, given the exact-match score `perfect`."""
        scaled_score = F.least(self.share * perfect, F.lit(MATCH * self.enough_words))
        return F.least(perfect, F.greatest(scaled_score, F.lit(MATCH * self.min_words)))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return each document's `doc_id`, a `contaminated` flag and its best benchmark match.

    `benchmark` has `item_id` and `text` columns and may be of any size. The best match is described
    by `item_id`, `score`, `similarity` (the score divided by the item's maximum score) and the word
    range `[first_word, end_word)`, all of which are null for clean documents. `n_items` is the
    number of matched items. Text is tokenized into lowercase alphanumeric words, so punctuation and
    formatting are ignored.

    Null and empty texts are clean, and items without words never match. Texts and items are never
    truncated. Ties are broken by lowest item ID, then by earliest position. Duplicate documents and
    documents with a null ID are checked like any other, and duplicate items count once. With an
    empty benchmark, all documents are clean. Empty `docs` produces no rows, and extra columns are
    ignored.
    """
    best_match = F.min(
        F.struct(
            -F.col("score"), "item_id", "first_word", "end_word", "score", "perfect"
        )
    )
    matches_by_doc = _copies(docs, benchmark, sensitivity).groupBy("key")
    summary = matches_by_doc.agg(
        best_match.alias("best"), F.count("*").alias("n_items")
    )
    return (
        docs.select("doc_id", _key().alias("key"))
        .join(summary, "key", "left")
        .select(
            "doc_id",
            F.isnotnull("best").alias("contaminated"),
            "best.item_id",
            "best.score",
            (F.col("best.score") / F.col("best.perfect")).alias("similarity"),
            "best.first_word",
            "best.end_word",
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the rows that `find_overlaps` flags as contaminated, preserving all columns."""
    matched_keys = _copies(docs, benchmark, sensitivity).select("key")
    return transform_matching_rows(
        docs, _key(), matched_keys, lambda df: df.join(matched_keys, "key", "left_anti")
    )


def _key() -> Column:
    """Build a join key that distinguishes documents even when their IDs are null or duplicated."""
    return F.xxhash64("doc_id", "text")


def _copies(
    docs: DataFrame, benchmark: DataFrame, sensitivity: MatchThresholds
) -> DataFrame:
    """Return the best alignment that meets the thresholds for each document `key` and item."""
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(_key().alias("key"), F.make_valid_utf8("text").alias("text"))
    with ScratchDir(spark) as scratch:
        sanitized_items = benchmark.select(
            "item_id", F.make_valid_utf8("text").alias("text")
        ).distinct()
        tokenized_items = scratch.hold(
            sanitized_items.withColumn("words", word_hashes("text"))
        )
        tokenized_items = tokenized_items.withColumn("item", F.xxhash64("words"))
        unique_items = tokenized_items.dropDuplicates(["item"])
        ngrams = build_item_ngrams(unique_items, sensitivity.max_items, scratch)
        seeds = scratch.hold(choose_seeds(ngrams, sensitivity.min_seeds))
        items = scratch.hold(_with_templates(unique_items, ngrams))

        diagonals = scratch.hold(
            find_candidate_diagonals(texts, seeds, sensitivity.drift, scratch)
        )
        passages = extract_passages(
            texts, _get_candidate_spans(diagonals, items, sensitivity)
        )
        passages = scratch.hold(
            passages.withColumn("pair", F.xxhash64("item", "passage"))
        )
        alignments = scratch.hold(_passing_alignments(passages, items, sensitivity))
        matches = lookup_join(passages.drop("passage"), alignments, "pair")

        positions = [
            (F.col("first") + F.col(name)).alias(name)
            for name in ("first_word", "end_word")
        ]
        best_match = F.min(F.struct(-F.col("score"), *positions, "score")).alias("best")
        filtered_matches = _drop_common_phrases(matches, sensitivity, scratch)
        best_per_item = filtered_matches.groupBy("key", "item", "perfect").agg(
            best_match
        )
        with_item_ids = lookup_join(
            best_per_item, tokenized_items.select("item", "item_id"), "item"
        )
        result_columns = "best.score", "best.first_word", "best.end_word"
        return ScratchDir(spark).hold(
            with_item_ids.select("key", "item_id", "perfect", *result_columns)
        )


def _with_templates(items: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return each item's `words`, exact-match score (`perfect`) and `template` word positions."""
    common_ngrams = ngrams.where(
        F.isnotnull("holders") & (F.col("width") == NGRAM_WIDTHS[-1])
    )
    positions = F.sequence("item_place", F.col("item_place") + NGRAM_WIDTHS[-1] - 1)
    templates = common_ngrams.groupBy("item").agg(
        F.flatten(F.collect_list(positions)).alias("template")
    )
    return items.join(templates, "item", "left").select(
        "item",
        "words",
        (MATCH * F.size("words")).alias("perfect"),
        F.coalesce(F.array_distinct("template"), F.array()).alias("template"),
    )


def _get_candidate_spans(
    diagonals: DataFrame, items: DataFrame, sensitivity: MatchThresholds
) -> DataFrame:
    """Return the word range each item would span in a document, padded for the allowed gaps."""
    max_score = F.col("perfect")
    margin = F.least(
        max_score - sensitivity.required(max_score), F.lit(sensitivity.drift)
    ).cast("int")
    return lookup_join(diagonals, items.select("item", "perfect"), "item").select(
        "key",
        "item",
        F.greatest(F.col("low") - margin, F.lit(0)).alias("first"),
        (F.col("high") + max_score / MATCH + margin).cast("int").alias("end"),
    )


def _passing_alignments(
    passages: DataFrame, items: DataFrame, sensitivity: MatchThresholds
) -> DataFrame:
    """Align each distinct item-passage `pair` and keep those that meet the score thresholds."""
    pairs = passages.select("pair", "item", "passage").dropDuplicates(["pair"])
    aligned = lookup_join(pairs, items, "item").mapInArrow(
        make_arrow_task(_align_batches), _ALIGNMENT_SCHEMA
    )
    max_score = F.col("perfect")
    max_non_template_score = F.col("own_perfect")
    min_score = F.least(
        max_score, F.when(max_non_template_score > 0, MATCH * sensitivity.min_words)
    )
    meets_non_template_threshold = F.col("own_score") >= sensitivity.required(
        max_non_template_score
    )
    return aligned.where(meets_non_template_threshold & (F.col("score") >= min_score))


def _drop_common_phrases(
    found: DataFrame, sensitivity: MatchThresholds, scratch: ScratchDir
) -> DataFrame:
    short_item_matches = found.where(F.col("perfect") < MATCH * sensitivity.min_words)
    text_counts = short_item_matches.groupBy("item", "perfect").agg(
        F.count_distinct("content").alias("texts")
    )
    common_items = text_counts.where(
        F.col("texts") > F.pow(sensitivity.spread, F.col("perfect") / MATCH)
    )
    return lookup_join(
        found, scratch.hold(common_items.select("item")), "item", "left_anti"
    )


def _align_batches(batches: Batches) -> Batches:
    """Align each `passage` with its item's `words`, then rescore with `template` matches worth 0."""

    def to_spans(word_lists: pa.Array) -> Spans:
        words, offsets = flatten_lists(word_lists)
        return Spans(to_uint64(words), offsets[:-1], np.diff(offsets))

    for batch in batches:
        items = to_spans(batch["words"])
        passages = to_spans(batch["passage"])
        scores, starts, ends = align(items, passages)
        template_positions, offsets = flatten_lists(batch["template"])
        match_weights = np.full(len(items.words), MATCH, np.uint64)
        match_weights[
            np.repeat(items.starts, np.diff(offsets)) + template_positions.to_numpy()
        ] = 0
        results = {
            "perfect": MATCH * items.sizes,
            "own_perfect": MATCH * (items.sizes - np.diff(offsets)),
            "own_score": (
                align(items, passages, match_weights)[0]
                if len(template_positions)
                else scores
            ),
            "score": scores,
            "first_word": starts,
            "end_word": ends,
        }
        columns = {name: values.astype(np.int32) for name, values in results.items()}
        yield pa.record_batch({"pair": batch["pair"], **columns})
