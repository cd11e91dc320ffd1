"""Select rare n-grams of benchmark items as seeds and use them to locate candidate passages.

The seed at each word of an item is the shortest n-gram that occurs in few items. Bigrams tolerate
dense edits, and a bigram shared by many items is replaced by a longer n-gram. This bounds the
number of items each word of a text can match, regardless of benchmark size. See Kielbasa et al.,
"Adaptive Seeds Tame Genomic Sequence Comparison" (2011).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from starloom.llm.bloom import build_bloom_filter, build_bloom_predicate
from starloom.llm.sharing import share, make_arrow_task
from starloom.llm.words import (
    PUNCTUATION_TRANSLATION,
    Words,
    normalise_texts,
    iter_text_chunks,
)
from starloom.operators.joins import lookup_join
from starloom.operators.relational import top_k_per_group
from starloom.sources.scratch import ScratchDir

Batches = Iterator[pa.RecordBatch]

# Seed lengths in words. N-grams still common at the longest width are treated as template text.
NGRAM_WIDTHS = (2, 3, 5)

_NGRAM_SCHEMA = "key long, place int, width int, gram long"

# For passage extraction, a text's spans are grouped into rows that each cover this many words.
_WORDS_PER_ROW = 1 << 16
# Seed matches are counted together only within the same bucket of this many item words.
_BUCKET_WIDTH = 128


def word_hashes(text: Column | str) -> Column:
    """Split a text into lowercase alphanumeric words and return their hashes."""

    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        return to_list_array(words.hashes.view(np.int64), words.offsets)

    return hashes(text)


def build_item_ngrams(
    items: DataFrame, max_items: int, scratch: ScratchDir
) -> DataFrame:
    """Return the n-grams of each `item` with their position (`item_place`) and `width`.

    `holders` is the number of items containing the n-gram, or null if that is at most `max_items`.
    """
    texts = items.select(F.col("item").alias("key"), "text")
    ngrams = texts.mapInArrow(
        make_arrow_task(_extract_ngrams, (1, *NGRAM_WIDTHS), None), _NGRAM_SCHEMA
    )
    ngrams = scratch.hold(ngrams.toDF("item", "item_place", "width", "gram"))
    item_counts = ngrams.groupBy("gram").agg(F.count_distinct("item").alias("holders"))
    common_ngrams = scratch.hold(item_counts.where(F.col("holders") > max_items))
    return lookup_join(ngrams, common_ngrams, "gram", "left")


def choose_seeds(ngrams: DataFrame, min_seeds: int) -> DataFrame:
    """Select each item's seeds and add `needs`, the number of seed matches a passage requires.

    Items with no rare n-gram fall back to their least common ones, which a full copy always has.
    """
    shortest = F.min(F.struct("width", "gram")).alias("seed")
    rare_seeds = (
        ngrams.where(F.isnull("holders")).groupBy("item", "item_place").agg(shortest)
    )
    rare_seeds = rare_seeds.select("item", "item_place", "seed.*")
    rarity_order = [F.asc("holders"), F.desc("width"), F.asc("item_place")]
    unseeded = ngrams.join(rare_seeds, "item", "left_anti")
    fallback_seeds = top_k_per_group(unseeded, ["item"], rarity_order, min_seeds)
    required_matches = F.least(
        F.count("*").over(Window.partitionBy("item")), F.lit(min_seeds)
    ).cast("int")
    return rare_seeds.union(fallback_seeds.select(rare_seeds.columns)).withColumn(
        "needs", required_matches
    )


def find_candidate_diagonals(
    texts: DataFrame, seeds: DataFrame, drift: int, scratch: ScratchDir
) -> DataFrame:
    """Find start offset ranges `[low, high]` where enough seeds align `item` with text `key`."""
    widths = [row.width for row in seeds.select("width").distinct().collect()]
    seed_filter = share(
        texts.sparkSession, build_bloom_filter(seeds.select("gram"), 1e-4)
    )
    hits = scratch.hold(
        texts.mapInArrow(
            make_arrow_task(_extract_ngrams, widths, seed_filter), _NGRAM_SCHEMA
        ).drop("width")
    )
    matches = lookup_join(hits, seeds, "gram").selectExpr(
        "key",
        "item",
        "needs",
        f"item_place DIV {_BUCKET_WIDTH} AS stretch",
        "place - item_place AS low",
    )
    drift_window = (
        Window.partitionBy("key", "item", "stretch")
        .orderBy("low")
        .rangeBetween(0, drift)
    )
    return (
        matches.withColumns(
            {
                "seeds": F.count("*").over(drift_window),
                "high": F.max("low").over(drift_window),
            }
        )
        .where(F.col("seeds") >= F.col("needs"))
        .groupBy("key", "item", F.floor(F.col("low") / (drift + 1)).alias("band"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .drop("band")
    )


def extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each span's word hashes in `[first, end)` as `passage`, with a hash of the full text.

    A Bloom filter drops texts with no span before the shuffle.
    """
    span_bucket = F.floor(F.col("first") / _WORDS_PER_ROW).alias("part")
    grouped_spans = spans.groupBy("key", span_bucket).agg(
        F.collect_list(F.struct("item", "first", "end")).alias("spans")
    )
    candidate_texts = texts.where(build_bloom_predicate(spans.select("key"))("key"))
    joined = candidate_texts.join(grouped_spans, "key").withColumn(
        "content", F.xxhash64("text")
    )
    return joined.mapInArrow(
        make_arrow_task(_slice_passages),
        "key long, content long, item long, first int, passage array<long>",
    )


def _words(texts: pa.Array) -> Words:
    return Words.of(normalise_texts(texts), PUNCTUATION_TRANSLATION)


def _extract_ngrams(
    widths: Sequence[int], wanted: Broadcast | None, batches: Batches
) -> Batches:
    """Yield the n-grams that pass the Bloom filter `wanted`, or all seed candidates without one."""
    for batch in batches:
        for chunk_slice in iter_text_chunks(batch["text"]):
            words = _words(batch["text"][chunk_slice])
            for width in widths:
                ngrams, offsets = words.ngrams(width)
                passes_filter = (
                    wanted.value.contains(ngrams)
                    if wanted
                    else np.ones(len(ngrams), bool)
                )
                ngram_indices = np.flatnonzero(passes_filter)
                text_indices = np.searchsorted(offsets, ngram_indices, "right") - 1
                word_counts = np.diff(words.offsets)[text_indices]
                is_eligible = (
                    word_counts == 1
                    if width == 1 and not wanted
                    else word_counts >= width
                )
                ngram_indices = ngram_indices[is_eligible]
                text_indices = text_indices[is_eligible]
                yield pa.record_batch(
                    {
                        "key": batch["key"][chunk_slice].take(text_indices),
                        "place": (ngram_indices - offsets[text_indices]).astype(
                            np.int32
                        ),
                        "width": np.full(len(ngram_indices), width, np.int32),
                        "gram": ngrams[ngram_indices].view(np.int64),
                    }
                )


def _slice_passages(batches: Batches) -> Batches:
    for batch in batches:
        for chunk_slice in iter_text_chunks(batch["text"]):
            chunk = batch[chunk_slice]
            words, (spans, offsets) = _words(chunk["text"]), flatten_lists(
                chunk["spans"]
            )
            text_indices, starts = segment_ids(offsets), spans.field("first").to_numpy()
            sizes = (
                np.minimum(
                    spans.field("end").to_numpy(), np.diff(words.offsets)[text_indices]
                )
                - starts
            )
            hashes = words.hashes[
                concat_ranges(words.offsets[text_indices] + starts, sizes)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name].take(text_indices)
                        for name in ("key", "content")
                    },
                    **{name: spans.field(name) for name in ("item", "first")},
                    "passage": to_list_array(hashes, sizes_to_offsets(sizes)),
                }
            )
