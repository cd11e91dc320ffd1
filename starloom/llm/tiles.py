"""Arrow task functions for the near-duplicate join.

A tile is a row with a bounded list of `members`. Documents in an LSH bucket are compared one tile
at a time, so a large bucket is split into many tiles and spread across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from starloom.llm.arrays import (
    to_list_array,
    flatten_lists,
    mix64,
    sizes_to_offsets,
    segment_ids,
    iter_batch_slices,
    segment_sums,
)
from starloom.llm.minhash import LshIndex
from starloom.llm.words import Words, iter_text_chunks

Batches = Iterator[pa.RecordBatch]

_SIGNATURES_PER_CHUNK = 500
_MEMBERS_PER_CHUNK = 20_000
_TEXT_BYTES_PER_CHUNK = 1 << 19


def sign(index: LshIndex, batches: Batches) -> Batches:
    """Compute the size, digest and MinHash signature of each document's shingle set."""
    for batch in batches:
        for chunk_slice in iter_text_chunks(batch["text"]):
            shingles, offsets = Words.of(batch["text"][chunk_slice]).shingle_sets(
                index.width
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk_slice],
                    "n_shingles": np.diff(offsets),
                    "digest": segment_sums(mix64(shingles), offsets).view(np.int64),
                    "signature": index.sign(shingles, offsets),
                }
            )


def deal(index: LshIndex, wanted: Broadcast | None, batches: Batches) -> Batches:
    """Explode each signature into one row per LSH bucket.

    If the Bloom filter `wanted` is given, only buckets that pass it are emitted.
    """
    for batch in batches:
        for start in range(0, len(batch), _SIGNATURES_PER_CHUNK):
            chunk = batch[start : start + _SIGNATURES_PER_CHUNK]
            buckets = index.buckets(index.unpack(chunk["signature"])).ravel()
            bucket_indices = np.arange(len(buckets))
            if wanted:
                bucket_indices = bucket_indices[
                    wanted.value.contains(buckets.view(np.uint64))
                ]
            exploded = chunk.select(["doc_id", "n_shingles"]).take(
                bucket_indices // len(index.keys)
            )
            yield exploded.append_column("bucket", pa.array(buckets[bucket_indices]))


def find_partners(index: LshIndex, batches: Batches) -> Batches:
    """Yield each tile member in a candidate pair, with the later members it pairs with.

    Those members' ids are listed in `partners`. Pairs within one cluster are skipped because they
    are already linked. A tile spanning two blocks produces only cross-block pairs.
    """
    for batch in batches:
        for chunk_slice in iter_batch_slices(
            flatten_lists(batch["members"])[1], _MEMBERS_PER_CHUNK
        ):
            tiles = batch[chunk_slice]
            members, offsets = flatten_lists(tiles["members"])
            left, right = _candidate_pairs(index, tiles, members, offsets)
            paired_indices = np.union1d(left, right)
            partner_counts = np.bincount(left, minlength=len(members))[paired_indices]
            partners = members.field("doc_id").take(
                right[np.argsort(left, kind="stable")]
            )
            candidates = tiles.select(["bucket", "low", "high"]).take(
                segment_ids(offsets)[paired_indices]
            )
            for name in ("doc_id", "label"):
                candidates = candidates.append_column(
                    name, members.field(name).take(paired_indices)
                )
            yield candidates.append_column(
                "partners", to_list_array(partners, sizes_to_offsets(partner_counts))
            )


def _candidate_pairs(
    index: LshIndex, tiles: pa.RecordBatch, members: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    signatures = index.unpack(members.field("signature"))
    labels, blocks, sizes = (
        members.field(n).to_numpy() for n in ("label", "block", "n_shingles")
    )
    tile_indices = segment_ids(offsets)
    buckets = tiles["bucket"].to_numpy()[tile_indices]
    is_single_block = (tiles["low"].to_numpy() == tiles["high"].to_numpy())[
        tile_indices
    ]
    active = np.arange(len(members))
    num_following = offsets[1:][tile_indices] - active - 1
    pairs = [np.empty((2, 0), np.int64)]
    for step in range(1, num_following.max(initial=0) + 1):
        active = active[num_following[active] >= step]
        left, right = active, active + step
        left = left[
            (labels[left] != labels[right])
            & (is_single_block[left] | (blocks[left] != blocks[right]))
        ]
        mismatches = signatures[left] != signatures[left + step]
        is_candidate = index.may_link(mismatches, sizes[left], sizes[left + step])
        left = left[is_candidate][
            index.meet_first(mismatches[is_candidate], buckets[left[is_candidate]])
        ]
        pairs.append(np.stack([left, left + step]))
    return tuple(np.concatenate(pairs, axis=1))


def confirm(index: LshIndex, batches: Batches) -> Batches:
    """Verify candidate pairs on their full shingle sets and yield edges between cluster labels.

    Pairs already connected within the tile are skipped, so each tile yields a spanning forest.
    """
    for batch in batches:
        members, offsets = flatten_lists(batch["members"])
        text_offsets = sizes_to_offsets(
            pc.binary_length(members.field("text")).to_numpy()
        )
        for chunk_slice in iter_batch_slices(
            text_offsets[offsets], _TEXT_BYTES_PER_CHUNK
        ):
            chunk_members, tile_offsets = flatten_lists(batch["members"][chunk_slice])
            shingles, shingle_offsets = Words.of(
                chunk_members.field("text")
            ).shingle_sets(index.width)
            columns = (
                chunk_members.field(name).to_pylist()
                for name in ("doc_id", "label", "partners")
            )
            rows = list(zip(*columns, np.split(shingles, shingle_offsets[1:-1])))
            edges = [
                edge
                for start, end in zip(tile_offsets, tile_offsets[1:])
                for edge in _spanning_forest(index, rows[start:end])
            ]
            left, right = np.array(edges, np.int64).reshape(-1, 2).T.copy()
            yield pa.record_batch({"one": left, "other": right})


def _spanning_forest(
    index: LshIndex, members: list[tuple]
) -> Iterator[tuple[int, int]]:
    members_by_id = {
        doc_id: (label, shingles) for doc_id, label, _, shingles in members
    }
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while label in parents:
            parents[label] = parents.get(parents[label], parents[label])
            label = parents[label]
        return label

    for _, label, partners, shingles in members:
        for partner_label, partner_shingles in map(members_by_id.get, partners):
            min_root, max_root = sorted((find_root(label), find_root(partner_label)))
            if min_root != max_root and _is_similar(index, shingles, partner_shingles):
                parents[max_root] = min_root
                yield min_root, max_root


def _is_similar(index: LshIndex, left: np.ndarray, right: np.ndarray) -> bool:
    if not len(left) or not len(right):
        return False
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return index.reaches(intersection_size, len(left) + len(right) - intersection_size)
