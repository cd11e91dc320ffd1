"""Detect file encodings from byte frequency counts.

Byte-order marks (BOMs), pure ASCII and valid UTF-8 are identified directly. Otherwise, each
single-byte charset is scored by the likelihood of the characters it decodes the file's high bytes
to, based on their Unicode category, their neighbours and their frequency in the folder's UTF-8 files.

Per-block counts are additive, so detection can use every byte of a file of any size without
processing the whole file in a single task.
"""

from __future__ import annotations

import math
import unicodedata
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.ingest.byte_counts import (
    APART,
    BESIDE_LATIN,
    BYTE_COUNTS_TYPE,
    CHARACTER,
    INVALID,
    ZERO,
)
from starloom.ingest.file_access import WIDE_ENCODING_DTYPES, count_heads
from starloom.ingest.lines import LATIN_1, UTF_8, CsvFolder
from starloom.ingest.listing import repartition_by_path
from starloom.ingest.packing import SplitPlan
from starloom.sources.scratch import ScratchDir

ASCII = "ascii"

# Candidate single-byte charsets and their prior probabilities in CSV exports.
ENCODING_PRIORS = {
    "windows-1252": 0.8,
    "windows-1250": 0.05,
    "windows-1251": 0.05,
    "windows-1253": 0.03,
    "cp850": 0.03,
    "macintosh": 0.02,
    "koi8-r": 0.02,
}

# Smoothing term for characters that never appear in the folder's UTF-8 files.
_UNSEEN_CHAR_PROBABILITY = 0.01

# Treat a file as corrupted UTF-8 if it has at least this many valid characters per invalid byte.
_CHARS_PER_DECODE_ERROR = 10

# UTF-16 has a zero byte in every comma, digit and line ending, all at offsets of the same parity.
_LEAST_ZERO_SHARE, _LEAST_ZERO_BIAS = 0.03, 4


def detect_file_encoding(
    spark: SparkSession, folder: str, sample_bytes: int = 100_000
) -> DataFrame:
    """Return each file's most likely `encoding` (null if empty) and a `confidence` from 0 to 1.

    Only the first `sample_bytes` are read, so this is fast on files of any size. Jobs that write
    data do not use this result: they detect from the whole file, as `high_byte_profile` does.
    """
    csv_folder = CsvFolder(spark, folder)
    scratch = ScratchDir(spark)
    listing_df = csv_folder.listing()
    size = F.col("size")
    readable_df = repartition_by_path(
        listing_df.where(F.isnull("problem")).select("file_id", "file_path")
    )
    count_sample_bytes = partial(count_heads, limit=sample_bytes)
    counts_df = add_up(
        csv_folder.read(
            readable_df, count_sample_bytes, f"byte_counts {BYTE_COUNTS_TYPE}"
        ),
        scratch,
    )
    sampled_df = listing_df.withColumn(
        "size", F.when(size > sample_bytes, sample_bytes).otherwise(size)
    )
    return with_detected_encoding(sampled_df, counts_df).select(
        "file_path", "encoding", "confidence", size.alias("sampled_bytes")
    )


def high_byte_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile how non-ASCII bytes are decoded in files with a single-byte charset.

    Returns one row per file and `byte_value`, with the `encoding` detected from the whole file, the
    decoded `character`, and how often the byte occurs in total and next to an ASCII letter. Use it
    to inspect the evidence for a detected encoding and catch misdetections before a load.
    """
    csv_folder = CsvFolder(spark, folder)
    scratch = ScratchDir(spark)
    counts_df = _count_bytes_per_file(csv_folder, scratch)
    files_df = with_detected_encoding(csv_folder.listing(), counts_df).select(
        "file_id", "file_path", "encoding"
    )
    charset = F.when(F.col("encoding") == LATIN_1, "windows-1252").otherwise(
        F.col("encoding")
    )
    return (
        counts_df.join(files_df.withColumn("charset", charset), "file_id")
        .join(_build_charset_lookup(spark, {}), ["charset", "kind", "code"])
        .groupBy(
            "file_path", "encoding", F.col("code").alias("byte_value"), "character"
        )
        .agg(
            F.sum("count").alias("byte_count"),
            _sum_byte_counts(BESIDE_LATIN).alias("beside_letters"),
        )
    )


def detect_encodings(folder: CsvFolder, scratch: ScratchDir) -> DataFrame:
    """Return the folder listing with each file's `encoding` and `confidence`, from a full scan."""
    return with_detected_encoding(
        folder.listing(), _count_bytes_per_file(folder, scratch)
    )


def needs_byte_counts() -> Column:
    """Return a predicate for listed files whose encoding cannot be determined from the BOM alone."""
    return F.isnull("mark") | ~F.col("mark").isin(*WIDE_ENCODING_DTYPES)


def resolve_read_encoding(encoding: Column) -> Column:
    """Return the encoding to read a file with: the detected one, or UTF-8 if that is ASCII or null."""
    return F.coalesce(F.nullif(encoding, F.lit(ASCII)), F.lit(UTF_8))


def add_up(blocks_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Aggregate per-block `byte_counts` into one `count` per `file_id`, `kind` and `code`."""
    counts_df = blocks_df.select("file_id", F.inline("byte_counts"))
    return scratch.hold(
        counts_df.groupBy("file_id", "kind", "code").agg(F.sum("count").alias("count"))
    )


def with_detected_encoding(files_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add `encoding` and `confidence` to a listing. Both are null for a file that cannot be opened."""
    aggregates = {
        "characters": _sum_byte_counts(CHARACTER),
        "invalid": _sum_byte_counts(INVALID),
        "even_zeros": _sum_byte_counts(ZERO, code=0),
        "odd_zeros": _sum_byte_counts(ZERO, code=1),
    }
    file_totals_df = counts_df.groupBy("file_id").agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    utf8_counts_df = counts_df.join(
        file_totals_df.where("invalid = 0"), "file_id", "left_semi"
    )
    # Safe to collect: at most one row per code point up to `OTHER_CHARACTERS`.
    char_counts = dict(
        utf8_counts_df.where(F.col("kind") == CHARACTER)
        .groupBy("code")
        .sum("count")
        .collect()
    )
    best_encodings_df = _select_best_single_byte_encodings(
        counts_df, _build_charset_lookup(files_df.sparkSession, char_counts)
    )
    return (
        files_df.join(file_totals_df, "file_id", "left")
        .join(best_encodings_df, "file_id", "left")
        .fillna(0, list(aggregates))
        .withColumn("verdict", F.coalesce(_detect_by_rules(), "best"))
        .select(*files_df.columns, "verdict.*")
    )


def _count_bytes_per_file(folder: CsvFolder, scratch: ScratchDir) -> DataFrame:
    split_plan = SplitPlan.of(folder.listing().where(needs_byte_counts()))
    return add_up(folder.lines(split_plan, count_bytes=True), scratch)


def _sum_byte_counts(kind: str, code: int | None = None) -> Column:
    condition = F.col("kind") == kind
    if code is not None:
        condition &= F.col("code") == code
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def _detection_result(
    encoding: Column | str | None, confidence: Column | float | None
) -> Column:
    encoding_col = F.lit(encoding).cast("string").alias("encoding")
    return F.struct(encoding_col, F.lit(confidence).cast("double").alias("confidence"))


def _detect_by_rules() -> Column:
    """Return the rule-based detection result, or null if the file must use a single-byte charset."""
    size = F.col("size")
    valid_chars = F.col("characters")
    invalid_bytes = F.col("invalid")
    even_zeros = F.col("even_zeros")
    odd_zeros = F.col("odd_zeros")
    has_bom = F.isnotnull("mark")
    max_zeros = F.greatest(even_zeros, odd_zeros)
    has_parity_bias = max_zeros >= _LEAST_ZERO_BIAS * F.greatest(
        F.least(even_zeros, odd_zeros), F.lit(0.5)
    )
    is_utf16 = has_parity_bias & (max_zeros >= _LEAST_ZERO_SHARE * size)
    utf16_encoding = F.when(odd_zeros > even_zeros, "utf-16le").otherwise("utf-16be")
    return (
        F.when(F.isnull(size), _detection_result(None, None))
        .when(size == 0, _detection_result(None, 0.0))
        .when(~needs_byte_counts(), _detection_result(F.col("mark"), 1.0))
        .when(
            is_utf16 & ~has_bom,
            _detection_result(
                utf16_encoding, F.least(2 * max_zeros / size, F.lit(1.0))
            ),
        )
        .when(has_bom & (invalid_bytes == 0), _detection_result(UTF_8, 1.0))
        .when(valid_chars + invalid_bytes == 0, _detection_result(ASCII, 1.0))
        # Other charsets rarely produce a valid UTF-8 sequence by chance, and almost never several.
        .when(invalid_bytes == 0, _detection_result(UTF_8, 1 - F.pow(0.1, valid_chars)))
        .when(
            valid_chars >= _CHARS_PER_DECODE_ERROR * invalid_bytes,
            _detection_result(UTF_8, valid_chars / (valid_chars + invalid_bytes)),
        )
    )


def _select_best_single_byte_encodings(
    counts_df: DataFrame, charset_lookup_df: DataFrame
) -> DataFrame:
    scores_df = (
        counts_df.join(charset_lookup_df, ["kind", "code"])
        .groupBy("file_id", "charset")
        .agg(
            (F.max("log_prior") + F.sum(F.col("count") * F.col("log_weight"))).alias(
                "score"
            ),
            F.bool_or(F.col("code") < 0xA0).alias("has_windows_bytes"),
        )
    )
    # windows-1252 is identical to ISO-8859-1 outside the range 0x80-0x9F.
    is_latin1 = (F.col("charset") == "windows-1252") & ~F.col("has_windows_bytes")
    encoding = F.when(is_latin1, LATIN_1).otherwise(F.col("charset"))
    odds = F.exp(F.col("score") - F.max("score").over(Window.partitionBy("file_id")))
    best_match = _detection_result(
        F.max_by(encoding, F.struct("score", "charset")), 1 / F.sum("odds")
    )
    return (
        scores_df.withColumn("odds", odds)
        .groupBy("file_id")
        .agg(best_match.alias("best"))
    )


def _build_charset_lookup(
    spark: SparkSession, char_counts: dict[int, int]
) -> DataFrame:
    """Build a broadcast lookup of character and weight by high byte and kind: 256 rows per charset."""
    total = sum(char_counts.values()) or 1
    rows = []
    for charset, prior in ENCODING_PRIORS.items():
        for code in range(0x80, 0x100):
            character = bytes([code]).decode(charset, errors="replace")
            frequency = (
                _UNSEEN_CHAR_PROBABILITY + char_counts.get(ord(character), 0) / total
            )
            for kind, likelihood in zip(
                (BESIDE_LATIN, APART), _score_character(character)
            ):
                rows.append(
                    {
                        "charset": charset,
                        "kind": kind,
                        "code": code,
                        "character": character,
                        "log_prior": math.log(prior),
                        "log_weight": math.log(likelihood * frequency),
                    }
                )
    return F.broadcast(spark.createDataFrame(pa.Table.from_pylist(rows)))


def _score_character(character: str) -> tuple[float, float]:
    """Return a character's likelihood scores with and without an adjacent ASCII letter."""
    category = unicodedata.category(character)
    if character == "\ufffd" or category == "Cc":
        return 1e-6, 1e-6
    if category in ("Ll", "Lu"):
        case_weight = 1.0 if category == "Ll" else 0.3
        is_latin = unicodedata.name(character).startswith("LATIN")
        return (
            (case_weight, 0.05 * case_weight)
            if is_latin
            else (0.005 * case_weight, case_weight)
        )
    if category[0] in "PZ" or category == "Sc":
        return 0.3, 0.3
    return 0.02, 0.1
