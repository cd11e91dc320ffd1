"""Detect licenses by matching digests of their normalized text.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, copyright notices
and spelling variants are ignored, and all remaining words must match.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import to_byte_buffer, flatten_lists, hash_spans, segment_ids
from starloom.llm.words import NON_ASCII_PUNCTUATION, iter_text_chunks
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchDir

# Match the start of a copyright notice. The word "copyright" must be followed by a symbol, year or
# placeholder, so ordinary sentences that contain it do not match.
_COPYRIGHT_PATTERN = (
    r"(?:\b(?:portions )?copyright[\s:]*(?:©|\(c\)|[0-9]{4})|©|\(c\) *[0-9]{4})"
)
_PLACEHOLDER_NOTICE_PATTERN = (
    r"\bcopyright[\s:]*(?:©|\(c\))?(?:[\s,]*[<\[{][^>\]}]{1,40}[>\]}])+"
)

# A notice runs to the end of the sentence or line, or to the start of the license text. Periods in
# initials, honorifics, URLs and email addresses do not terminate it.
_HOLDER_PATTERN = r"(?:\b(?:[a-z]|dr|mrs?|ms|prof|st)\.|\.\S|[^.;!\n])*?"
_NOTICE_END_PATTERN = (
    r"(?:\b(permission (?:is hereby|to use)|redistribution and use|spdx-licen|licen[cs]ed under)"
    r"|\. and (?:its |other )?(?:affiliates|contributors|others)\b|[.;!]\B|$)"
)
_NOTICE_REPLACEMENTS = (
    (_PLACEHOLDER_NOTICE_PATTERN, ""),
    (f"(?m){_COPYRIGHT_PATTERN}{_HOLDER_PATTERN}{_NOTICE_END_PATTERN}", r"\1"),
    (r"\ball\s+rights\s+reserved\b", ""),
)

# Equivalent spellings and phrases, as (pattern, canonical form) pairs.
_SPELLING_REPLACEMENTS = (
    (r"licenc", "licens"),
    (r"acknowledgement", "acknowledgment"),
    (r"(author|organ|recogn|util|real)is(e|ation|ing)", r"\1iz\2"),
    (r"(fav|lab|behavi)our", r"\1or"),
    (r"\bwhilst\b", "while"),
    (r"\bwilful", "willful"),
    (r"\bprogramme", "program"),
    (r"copyright\W+owner", "copyright holder"),
    (r"https:", "http:"),
    (r"\s&\s", " and "),
    (r"\bv(?:ersion|er)?\.?\s*([0-9])", r"\1"),
    (
        r"^\W*(?:this\W+\w+\W+is\W+)?(?:licensed|released|distributed|published|available)\W+under"
        r"\W+(?:the\W+terms\W+of\W+)?(?:(?:the|an?)\W+)?",
        "licensed under ",
    ),
)
_NORMALIZATION_RULES = (
    *_NOTICE_REPLACEMENTS,
    (NON_ASCII_PUNCTUATION, " "),
    *_SPELLING_REPLACEMENTS,
)
_ANY_RULE_PATTERN = "|".join(f"(?:{pattern})" for pattern, _ in _NORMALIZATION_RULES)

_KEEP_BYTE_MASK = bytes(
    byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
    for byte in range(256)
)


def scan_licenses(docs: DataFrame, reference_licenses: DataFrame) -> DataFrame:
    """Return, per `doc_id`, the `license` matching the full text and all `licenses` found in it.

    `reference_licenses` has `license_id` and `text` columns, covering both full texts and one-line
    notices. A row may provide a precomputed `digest` instead of the text. Each document's full text
    and each of its lines are hashed and joined with the reference digests, which are broadcast if
    small enough. `notice_lines` contains the zero-based numbers of the matching lines. Stripping a
    copyright notice removes only that sentence. Licenses with a changed word or an added condition
    intentionally do not match.

    Texts that are null, empty or contain only punctuation and copyright notices get a null
    `license` and empty arrays. Texts may be of any length. If several IDs share a digest, all are
    listed and `license` is the lowest. Rows with the same `doc_id`, including null, are aggregated
    into one. Reference rows with a null ID, or with neither text nor digest, are ignored. Empty
    `docs` produces no rows, and extra columns are ignored.
    """

    @F.arrow_udf("long")
    def digest_udf(texts: pa.Array) -> pa.Array:
        return compute_digests(texts)

    digest_columns = ["digest"] if "digest" in reference_licenses.columns else []
    reference_digest = F.coalesce(
        *digest_columns, digest_udf(F.make_valid_utf8("text"))
    )
    catalog = reference_licenses.select("license_id", reference_digest.alias("digest"))
    catalog = ScratchDir(docs.sparkSession).hold(catalog.dropna().distinct())
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    doc_digests = texts.mapInArrow(
        _digest_texts_and_lines, "doc_id long, line int, digest long"
    )
    is_full_text = F.isnull("line")
    is_match = F.isnotnull("license_id")
    return (
        lookup_join(doc_digests, catalog, "digest", "left")
        .where(is_full_text | is_match)
        .groupBy("doc_id")
        .agg(
            F.min(F.when(is_full_text, F.col("license_id"))).alias("license"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
            F.sort_array(F.collect_set("line")).alias("notice_lines"),
        )
    )


def compute_digests(texts: pa.Array) -> pa.Array:
    """Compute a 64-bit digest of each normalized text, or null if the normalized text is empty."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    # Few texts match any rule, so prefilter with a single regex scan before applying the rules.
    needs_rewrite = pc.match_substring_regex(lowercased, _ANY_RULE_PATTERN)
    rewritten = lowercased.filter(needs_rewrite)
    for pattern, replacement in _NORMALIZATION_RULES:
        rewritten = pc.replace_substring_regex(rewritten, pattern, replacement)
    data, offsets = to_byte_buffer(
        pc.replace_with_mask(lowercased, needs_rewrite, rewritten)
    )
    keep_mask = np.frombuffer(data.tobytes().translate(_KEEP_BYTE_MASK), bool)
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    sizes = np.diff(offsets)
    return pa.array(
        hash_spans(data[keep_mask], offsets[:-1], sizes).view(np.int64), mask=sizes == 0
    )


def _digest_texts_and_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield digests for each full text (with a null `line`) and for each of its lines."""
    column_names = ["doc_id", "line", "digest"]
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            doc_ids = batch["doc_id"][chunk]
            texts = batch["text"][chunk]
            yield pa.record_batch(
                [doc_ids, pa.nulls(len(doc_ids), pa.int32()), compute_digests(texts)],
                column_names,
            )
            lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
            doc_indices = segment_ids(offsets)
            line_numbers = pa.array(
                np.arange(len(lines)) - offsets[doc_indices], pa.int32()
            )
            yield pa.record_batch(
                [doc_ids.take(doc_indices), line_numbers, compute_digests(lines)],
                column_names,
            ).drop_null()
