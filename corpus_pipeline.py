"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns.

Every stage processes texts without truncation, returns an empty result for empty input, and
accepts extra columns with arbitrary names.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.decontamination import drop_contaminated
from starloom.llm.line_dedup import remove_boilerplate
from starloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from starloom.llm.packing import pack_pieces, tokenize_pieces
from starloom.llm.queries import TOKENIZER, read_table, with_quality_scores
from starloom.llm.rows import unwrap_rows, wrap_rows
from starloom.llm.tokens import tokenizer_file
from starloom.sources.scratch import ScratchDir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels.

    Null text is scored as an empty string, long text is not truncated, and a score of exactly 0.5
    passes. Duplicate rows are kept or dropped together. Empty input gives an empty result, and
    extra columns pass through.
    """
    inputs = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    scored = with_quality_scores(inputs, read_table(spark, sf_dir, "labels"))
    return unwrap_rows(scored.where(F.col("predicted") == 1))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur within a source and recompute `n_chars` for modified documents.

    Exact duplicates, near-duplicates and repeated rows within a source count as one page, so a
    frequently duplicated text keeps its lines and the next stage retains one intact copy. A line
    exactly at the threshold ratio is kept. A page containing only boilerplate becomes blank,
    regardless of length. Null and empty texts are unchanged, and a null source forms its own
    group. Empty input gives an empty result, and extra columns pass through.
    """
    inputs = wrap_rows(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    cleaned = remove_boilerplate(
        inputs, F.col("source"), classes=near_duplicate_classes(docs)
    )
    is_stripped = F.col("removed_lines") > 0
    n_chars = F.when(is_stripped, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return unwrap_rows(cleaned.withColumn("row", row))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest `doc_id` per near-duplicate cluster.

    Two documents match if the five-word shingles of their full texts are at least 80% similar.
    Rows with null text, no words or a null ID never match and are kept. Repeated rows are reduced
    to one. Empty input gives an empty result, and extra columns pass through.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited.

    A passage anywhere in the text matches if it scores at or above the threshold. Null and empty
    texts are kept, and duplicate rows are kept or dropped together. Empty input gives an empty
    result, and extra columns pass through.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences.

    Returns one row per document piece, with its token `ids` and position in a sequence. Null or
    empty text yields only the end token, long text is split into several pieces, and duplicate
    rows are packed once per occurrence. Pieces of equal length are placed in a deterministic
    order. Empty input gives an empty result. Input columns other than ID and text are dropped.
    """
    packed = pack_pieces(tokenize_pieces(docs, tokenizer_file(TOKENIZER)))
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_copies),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized in the shared scratch directory and read back, then
    deleted once the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = nullcontext()
    for _, stage in STAGES:
        scratch = ScratchDir(spark)
        with previous_scratch:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs
