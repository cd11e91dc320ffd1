"""Pack tokenised documents into fixed-length training sequences with little padding.

Best-fit-decreasing bin packing is planned on the length histogram, whose size is independent of the
corpus. See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021), and
Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    segment_ids,
    iter_batch_slices,
    concat_ranges,
)
from starloom.llm.rows import unwrap_rows, wrap_rows
from starloom.llm.sharing import share, make_arrow_task, use_small_batches
from starloom.llm.tokens import TOKEN_DTYPE, Encoder
from starloom.llm.words import iter_text_chunks
from starloom.session import shuffle_partitions
from starloom.sources.scratch import ScratchDir

# Larger chunks have a higher proportion of repeated words.
_CHUNK_BYTES = 4 << 20
# Batches of this many tokens fit in the buffers that the JVM reuses.
_BATCH_TOKENS = 1 << 17
_PARTS_PER_PARTITION = 4


class SlotRange(NamedTuple):
    """Slots for the pieces of one length whose ranks are in `[first_rank, end_rank)`.

    The pieces fill consecutive sequences starting at `first_sequence`. Every sequence receives
    `each` pieces, placed after the `used` tokens it already holds.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    used: int


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Only documents longer than `capacity` are split, and every piece but the first is full. Returns
    `doc_id`, a zero-based `piece`, `start` (token offset in the document), `length`, and `ids` as
    little-endian uint32 values. The tokenizer file is only needed on the driver.

    A null or empty text yields just `end_id`. Every row produces its own pieces, even if it is a
    duplicate or has a null `doc_id`. Empty input returns no rows, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    use_small_batches(docs.sparkSession)
    encoder = share(docs.sparkSession, Encoder(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                ids, offsets = encoder.value.encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], end_id)
                sizes = np.diff(offsets) + 1
                piece_counts = -(-sizes // capacity)
                doc_index = segment_ids(sizes_to_offsets(piece_counts))
                piece_index = concat_ranges(0, piece_counts)
                end = (sizes - (piece_counts - 1) * capacity)[
                    doc_index
                ] + piece_index * capacity
                length = np.minimum(end, capacity)
                pieces = pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_index),
                        "piece": piece_index.astype(np.int32),
                        "start": end - length,
                        "length": length,
                        "ids": to_binary_array(
                            ids, TOKEN_DTYPE.itemsize * sizes_to_offsets(length)
                        ).cast("binary"),
                    }
                )
                yield from (
                    pieces[batch_slice]
                    for batch_slice in iter_batch_slices(
                        sizes_to_offsets(length), _BATCH_TOKENS
                    )
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(make_arrow_task(tokenize_batches), schema)


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit-decreasing packing from a histogram of piece lengths.

    Adjacent sequences with the same layout are handled as one block. Each length adds at most
    three blocks, and each use of a block more than halves its free space, so the plan has at most
    about `3 * capacity * log2(capacity)` slot ranges.
    """
    slot_ranges: list[SlotRange] = []
    n_sequences = 0
    # Heaps of (free space, first sequence, sequence count). `deferred_blocks` holds the blocks that
    # the current length does not fit into, with free space negated to form a max-heap.
    available_blocks: list[tuple[int, int, int]] = []
    deferred_blocks: list[tuple[int, int, int]] = []
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            while deferred_blocks and -deferred_blocks[0][0] >= length:
                free_space, first_sequence, count = heapq.heappop(deferred_blocks)
                heapq.heappush(available_blocks, (-free_space, first_sequence, count))
            if available_blocks:
                free_space, first_sequence, count = heapq.heappop(available_blocks)
            else:
                free_space = capacity
                first_sequence = n_sequences
                count = -(-remaining // (capacity // length))
                n_sequences += count
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            slot_ranges.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_sequence
            heapq.heappush(
                deferred_blocks,
                (per_sequence * length - free_space, first_sequence, n_filled),
            )
            if n_filled < count:
                heapq.heappush(
                    available_blocks,
                    (free_space, first_sequence + n_filled, count - n_filled),
                )
    return slot_ranges


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, leaving no gaps.

    `pieces` must have `doc_id`, `piece` and `length`. Other columns pass through unless they share
    a name with an output column. The input is materialised once and shuffled once. Pieces map to
    planned slots by their rank within their length. Frequent lengths are salted for ranking.

    Ties and duplicate rows each get their own slot. Empty input returns no rows. A length that is
    null or outside 1 to `capacity` raises `ValueError`; `tokenize_pieces` never produces one.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    keyed = wrap_rows(
        pieces, length=length.cast("long"), tie=F.xxhash64("doc_id", "piece")
    )
    materialized = ScratchDir(spark).hold(keyed)
    valid_length = F.when(length.between(1, capacity), length)
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = plan_best_fit(histogram, capacity)
    plan_table = pa.table(
        {
            name: [getattr(slot_range, name) for slot_range in plan]
            for name in SlotRange._fields
        }
    )
    slots = spark.createDataFrame(
        plan_table, ", ".join(f"{name} long" for name in SlotRange._fields)
    )
    rank, per_sequence = F.col("rank"), F.col("each")
    assigned = (
        _rank_within_length(materialized, histogram, capacity)
        .join(F.broadcast(slots), "length")
        .where((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
    )
    slot_index = rank - F.col("first_rank")
    return unwrap_rows(
        assigned,
        sequence_id=F.col("first_sequence")
        + F.call_function("div", slot_index, per_sequence),
        offset=F.col("used") + slot_index % per_sequence * length,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a consecutive, zero-based `rank` among the pieces of each length."""
    max_parts = _PARTS_PER_PARTITION * shuffle_partitions(pieces.sparkSession)
    counts = np.array(
        [histogram.get(length, 0) for length in range(capacity + 1)], float
    )
    # Row count dominates the cost of short pieces, and token count that of long ones.
    weights = counts, counts * np.arange(capacity + 1)
    load_fractions = sum(weight / max(weight.sum(), 1) for weight in weights)
    part_counts = 1 + (load_fractions * max_parts).astype(int)
    parts_by_length = F.split(F.lit(",".join(map(str, part_counts))), ",").cast(
        "array<int>"
    )
    salted = pieces.withColumn(
        "part", F.pmod("tie", F.get(parts_by_length, F.col("length")))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    # At most `capacity + 2 * max_parts` rows.
    rank_offsets = (
        salted.groupBy("length", "part")
        .count()
        .select("length", "part", (running_count - F.col("count")).alias("base"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("tie")
    )
    return (
        salted.withColumn("number", row_number)
        .join(F.broadcast(rank_offsets), ["length", "part"])
        .withColumn("rank", F.col("base") + F.col("number") - 1)
    )
