"""MinHash fingerprints and near-duplicate clustering with LSH banding.

See Broder, "On the Resemblance and Containment of Documents" (1997).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.linking import cluster_near_duplicates
from starloom.llm.minhash import (
    LshIndex,
    as_fraction,
    hamming_distance_bound,
    compute_minhashes,
    pack_signatures,
)
from starloom.llm.words import Words, iter_text_chunks

_BYTES_PER_PERMUTATION = 4


def minhash_fingerprint(
    text: Column | str, width: int = 5, permutations: int = 128
) -> Column:
    """Compute a text's MinHash signature as a binary column with four bytes per permutation.

    The signature covers every `width`-word shingle of the text, without truncation. A text with
    fewer words forms a single shingle. Text is split on ASCII whitespace, and only A-Z is
    lowercased. The result is deterministic, so identical texts and duplicate rows get identical
    fingerprints. Null, empty and blank texts all get the same fingerprint, with every bit set.
    """

    @F.arrow_udf("binary")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_chunks = (
            Words.of(texts[chunk]).ngrams(width) for chunk in iter_text_chunks(texts)
        )
        signatures = [
            pack_signatures(compute_minhashes(*shingles, permutations).astype(">u4"))
            for shingles in shingle_chunks
        ]
        return pa.chunked_array(signatures, pa.binary()).combine_chunks()

    return compute_signatures(text)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets from their fingerprints.

    Returns the fraction of permutations with equal MinHash values, or null if either input is null.
    """
    num_bytes = F.octet_length(left)

    def matches_at(start: Column) -> Column:
        return F.substring(left, start, _BYTES_PER_PERMUTATION) == F.substring(
            right, start, _BYTES_PER_PERMUTATION
        )

    matches = F.filter(
        F.sequence(F.lit(1), num_bytes, F.lit(_BYTES_PER_PERMUTATION)), matches_at
    )
    return F.when(
        num_bytes == F.octet_length(right),
        F.size(matches) * _BYTES_PER_PERMUTATION / num_bytes,
    )


def banded_classes(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    bands: int = 32,
    rows: int = 4,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the lowest ID in its cluster).

    Fingerprints are split into `bands` bands of `rows` permutations each and joined on equal bands.
    A pair with similarity s becomes a candidate with probability 1 - (1 - s ** rows) ** bands.
    Candidates are linked if the Jaccard similarity of their full shingle sets is at least
    `similarity`.

    Rows with a null text, no words or a null `doc_id` form singleton clusters. Texts may be of any
    length, and duplicate rows are preserved. Empty input produces no rows, and extra columns are
    ignored.
    """
    permutations = bands * rows
    band_indices = tuple(
        tuple(range(start, start + rows)) for start in range(0, permutations, rows)
    )
    # Prune pairs beyond this Hamming distance to avoid fetching the texts of unlikely matches.
    max_distance = hamming_distance_bound(permutations, similarity, miss_rate=1e-7)
    index = LshIndex(
        width, as_fraction(similarity), permutations, 16, max_distance, band_indices
    )
    return cluster_near_duplicates(docs, index)
