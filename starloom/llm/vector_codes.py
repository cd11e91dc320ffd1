"""Compress vectors to one byte per subvector using product quantisation in exact integers.

One codebook per subspace is trained with Lloyd's algorithm over all rows. See Jégou et al.,
"Product Quantization for Nearest Neighbor Search" (2011). Distances from each subvector to a few
fixed pivots are computed once and stored. Each iteration then needs only the pivot-to-centroid
distances to order and prune the exact distance computations (see `pivots.py`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_byte_buffer,
    segment_sums,
)
from starloom.llm.pivots import NearestResult, choose_pivots, distances, nearest
from starloom.llm.rows import unwrap_rows, wrap_rows
from starloom.llm.sharing import share, make_arrow_task
from starloom.sources.scratch import ScratchDir

Batches = Iterator[pa.RecordBatch]

_INT64_LIMIT = 2**63


@dataclass(frozen=True)
class Codebooks:
    """Fixed-size centroid (`entries`) and pivot arrays, indexed by (subspace, point, component)."""

    entries: np.ndarray
    pivots: np.ndarray

    def split(self, vectors: pa.Array) -> np.ndarray:
        """Reshape vectors to (subspace, row, component), as Python ints if int64 could overflow."""
        parts, _, subvector_dim = self.entries.shape
        values = (
            vectors.flatten()
            .to_numpy()
            .reshape(-1, parts, subvector_dim)
            .transpose(1, 0, 2)
        )
        max_abs = max(
            int(np.abs(array).max(initial=0))
            for array in (values, self.entries, self.pivots)
        )
        return (
            values
            if parts * subvector_dim * (2 * max_abs) ** 2 < _INT64_LIMIT
            else values.astype(object)
        )

    def pivot_distances(self, vectors: pa.Array) -> pa.Array:
        """Return pivot distances rounded to integers, whose low cardinality suits Parquet."""
        dists = np.hstack(
            [distances(*pair) for pair in zip(self.split(vectors), self.pivots)]
        )
        return to_list_array(
            np.rint(dists).ravel(), dists.shape[1] * np.arange(len(dists) + 1)
        )

    def assign(self, values: np.ndarray, pivot_dists: pa.Array) -> list[NearestResult]:
        dists = pivot_dists.flatten().to_numpy().reshape(-1, *self.pivots.shape[:2])
        search = partial(nearest, tolerance=0.5)
        return list(
            map(search, values, dists.transpose(1, 0, 2), self.entries, self.pivots)
        )


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    pivots: int = 4,
    keep_vectors: bool = True,
) -> tuple[DataFrame, np.ndarray]:
    """Add a `code` and `error` for each `embedding`, and return the result with the codebooks.

    The codebooks are indexed by (subspace, centroid, component). Each component x is scaled to
    floor(`scale` * x), and each vector is split into `parts` equal subvectors. The centroids are
    initialised from the `entries` rows with the lowest `vec_id`. Each of the `rounds` assigns every
    subvector to its nearest centroid, then moves each centroid to the floored mean of its cluster.
    Centroids of empty clusters are unchanged. `code` has one byte per subvector, the index of its
    nearest final centroid, and `error` is the sum of the squared distances. Ties go to the lower
    index, and the result does not depend on partitioning or `pivots`.

    Each iteration is a single scan with per-task partial aggregation, so a heavily duplicated
    vector does not become a hot key. Only the codebooks are collected to the driver. If
    `keep_vectors` is false, `embedding` is dropped and need not be stored between iterations.

    Rows whose vector is null or has a null or non-finite component are dropped. The dimension is
    the most common length divisible by `parts`. Vectors of another length, or with a scaled
    component that overflows a long, are excluded from training and get null outputs. An `error`
    that overflows a long is also null. With fewer rows than `entries`, there is one centroid per
    row. Duplicate rows all count, ties on id are broken by vector, and null ids sort last. Empty
    input returns no rows and empty codebooks. Other columns pass through unless their names
    collide with an output column.
    """
    if parts < 1 or pivots < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "need at least one part and one pivot, and from 1 to 256 entries"
        )
    spark = vectors.sparkSession
    embedding = F.col("embedding").cast("array<double>")
    finite_df = vectors.where(F.forall(embedding, lambda x: F.abs(x) < float("inf")))
    length = F.size(embedding).alias("length")
    length_counts = (
        finite_df.groupBy(length).count().where(f"length > 0 AND length % {parts} = 0")
    )
    dimension = length_counts.agg(
        F.max_by("length", F.struct("count", "length"))
    ).first()[0]
    scaled_df = wrap_rows(
        finite_df,
        vec_id=F.col("vec_id"),
        scaled=_scale_to_integers(embedding, scale, dimension),
    )
    if not keep_vectors:
        scaled_df = scaled_df.withColumn("row", F.col("row").dropFields("embedding"))
    seeds_df = scaled_df.where("scaled IS NOT NULL").orderBy(
        F.asc_nulls_last("vec_id"), "scaled"
    )
    seed_vectors = [row.scaled for row in seeds_df.select("scaled").take(entries)]
    if not seed_vectors:
        null_columns = {
            "code": F.lit(None).cast("binary"),
            "error": F.lit(None).cast("long"),
        }
        return unwrap_rows(scaled_df, **null_columns), np.empty((parts, 0, 0), np.int64)

    initial_centroids = (
        np.array(seed_vectors, np.int64)
        .reshape(len(seed_vectors), parts, -1)
        .transpose(1, 0, 2)
    )
    pivot_points = [
        choose_pivots(part.astype(object), pivots) for part in initial_centroids
    ]
    codebooks = Codebooks(initial_centroids, np.array(pivot_points, np.int64))
    initial_broadcast = share(spark, codebooks)

    @F.arrow_udf("array<double>")
    def compute_pivot_distances(scaled: pa.Array) -> pa.Array:
        return _restore_nulls(
            initial_broadcast.value.pivot_distances(scaled.drop_null()), scaled
        )

    distances_df = ScratchDir(spark).hold(
        scaled_df.select(
            "row", "scaled", compute_pivot_distances("scaled").alias("pivots")
        )
    )
    for _ in range(rounds):
        codebooks = _update_codebooks(
            codebooks,
            distances_df.where("scaled IS NOT NULL").select("scaled", "pivots"),
        )
    final_broadcast = share(spark, codebooks)

    @F.arrow_udf("code binary, error long")
    def encode(scaled: pa.Array, pivot_dists: pa.Array) -> pa.Array:
        assignments = final_broadcast.value.assign(
            final_broadcast.value.split(scaled.drop_null()), pivot_dists.drop_null()
        )
        return _restore_nulls(_to_code_structs(assignments), scaled)

    encoded_df = distances_df.withColumn("found", encode("scaled", "pivots"))
    return (
        unwrap_rows(encoded_df, code=F.col("found.code"), error=F.col("found.error")),
        codebooks.entries,
    )


def restore_vectors(
    encoded_df: DataFrame, codebooks: np.ndarray, scale: int = 4096
) -> DataFrame:
    """Decode each `code` into `restored`: its centroids, concatenated and divided by `scale`.

    A code that is null, has the wrong length or has an out-of-range index decodes to null.
    Duplicate rows get equal vectors, and empty input returns no rows. Other columns pass through
    unless named `restored`. There is no shuffle, and only the codebooks are broadcast.
    """
    broadcast, (parts, entries, subvector_dim) = (
        share(encoded_df.sparkSession, codebooks / scale),
        codebooks.shape,
    )

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(codes)
        is_valid = (np.diff(offsets) == parts) & (
            segment_sums(data >= entries, offsets) == 0
        )
        centroid_ids = data[offsets[:-1][is_valid, None] + np.arange(parts)]
        components = broadcast.value[np.arange(parts), centroid_ids].ravel()
        vectors = to_list_array(
            components, parts * subvector_dim * np.arange(len(centroid_ids) + 1)
        )
        return _restore_nulls(vectors, pa.array(is_valid, mask=~is_valid))

    return encoded_df.withColumn("restored", decode("code"))


def _scale_to_integers(embedding: Column, scale: int, dimension: int | None) -> Column:
    """Scale a vector to integers, returning null on a dimension mismatch or int64 overflow."""
    max_abs = scale * F.greatest(F.array_max(embedding), -F.array_min(embedding))
    is_valid = (F.size(embedding) == F.lit(dimension)) & (max_abs < float(_INT64_LIMIT))
    return F.when(is_valid, F.transform(embedding, lambda x: F.floor(x * scale)))


def _update_codebooks(codebooks: Codebooks, distances_df: DataFrame) -> Codebooks:
    """Run one iteration of Lloyd's algorithm."""
    sum_partition = make_arrow_task(
        _partial_centroid_sums, share(distances_df.sparkSession, codebooks)
    )
    partial_sums = distances_df.mapInArrow(
        sum_partition, "cell long, count long, sum decimal(38,0)"
    )
    centroids = codebooks.entries.copy(order="C")
    # The collect is bounded: at most one row per codebook component.
    for flat_index, count, total in (
        partial_sums.groupBy("cell").sum("count", "sum").collect()
    ):
        centroids.flat[flat_index] = int(total) // count
    return replace(codebooks, entries=centroids)


def _partial_centroid_sums(shared: Broadcast, batches: Batches) -> Batches:
    """Yield the row count and sum for each component of each centroid used in this partition."""
    codebooks = shared.value
    counts = np.zeros(codebooks.entries.shape, np.int64)
    totals = np.zeros(codebooks.entries.shape, object)
    for batch in batches:
        values = codebooks.split(batch["scaled"])
        for part, assignment in enumerate(codebooks.assign(values, batch["pivots"])):
            batch_sums = np.zeros(totals[part].shape, values.dtype)
            np.add.at(batch_sums, assignment.entries, values[part])
            totals[part] += batch_sums.astype(object)
            counts[part] += np.bincount(assignment.entries, minlength=len(batch_sums))[
                :, None
            ]
    flat_indices = np.flatnonzero(counts)
    decimal_sums = pa.array(map(Decimal, totals.flat[flat_indices]), pa.decimal128(38))
    yield pa.record_batch(
        {"cell": flat_indices, "count": counts.flat[flat_indices], "sum": decimal_sums}
    )


def _to_code_structs(assignments: list[NearestResult]) -> pa.Array:
    centroid_ids = np.column_stack([part.entries for part in assignments]).astype(
        np.uint8
    )
    codes = to_binary_array(
        centroid_ids.ravel(), len(assignments) * np.arange(len(centroid_ids) + 1)
    ).cast(pa.binary())
    errors = sum(part.squared_distances for part in assignments)
    overflows = errors > _INT64_LIMIT - 1
    int64_errors = pa.array(
        np.where(overflows, 0, errors).astype(np.int64), mask=overflows
    )
    return pa.StructArray.from_arrays([codes, int64_errors], ["code", "error"])


def _restore_nulls(results: pa.Array, inputs: pa.Array) -> pa.Array:
    """Align `results` with `inputs` by inserting a null wherever the input is null."""
    is_valid = inputs.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
