"""Queries that run the corpus operators on a folder of tables with production parameters.

The folder holds `documents`, `labels`, `benchmark`, `pages` and `embeddings` as `<table>.parquet`.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bpe import decode_ids, encode_texts
from starloom.llm.decontamination import find_overlaps
from starloom.llm.fingerprints import banded_classes
from starloom.llm.known_licenses import known_licenses
from starloom.llm.licenses import scan_licenses
from starloom.llm.line_dedup import remove_boilerplate
from starloom.llm.near_duplicates import near_duplicate_classes
from starloom.llm.packing import pack_pieces, tokenize_pieces
from starloom.llm.periodic_runs import find_periodic_runs
from starloom.llm.quality import fit_quality_model, score_quality
from starloom.llm.sharding import assign_shards
from starloom.llm.tokens import tokenizer_file
from starloom.llm.url_filter import apply_url_rules
from starloom.llm.vector_codes import compress_vectors
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import ScratchDir

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, the rule applied to it, and whether it is allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "verdict string, host string, path string"
    )
    return apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    ).drop("url")


def document_shards(spark: SparkSession, folder: str, num_shards: int = 8) -> DataFrame:
    """Return a manifest of each document's shard, slot, size and checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return assign_shards(docs, num_shards).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def is_held_out() -> Column:
    """Return a predicate selecting the third of documents held out to test the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the classifier on the labels that are not held out, and score all documents.

    The only metadata feature is the log2 size bucket of the text. Language and source are excluded
    to avoid biasing scores by a document's origin.
    """
    metadata = [F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1))]
    return score_quality(
        docs, fit_quality_model(docs, labels.where(~is_held_out()), metadata), metadata
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_quality_scores(docs, read_table(spark, folder, "labels"))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str, capacity: int = 2048) -> DataFrame:
    """Return each document piece with its token checksum and position in a packed sequence."""
    docs = read_table(spark, folder, "documents")
    pieces = tokenize_pieces(docs, tokenizer_file(TOKENIZER), capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents that share a fingerprint band and 80% of their shingles."""
    return banded_classes(read_table(spark, folder, "documents"))


def document_licenses(
    spark: SparkSession, folder: str, catalogue: str | None = None
) -> DataFrame:
    """Detect the licences whose text each document matches or that it mentions by name.

    `catalogue` optionally names a table of additional licences.
    """
    licenses = known_licenses(spark)
    if catalogue:
        licenses = licenses.unionByName(
            read_table(spark, folder, catalogue), allowMissingColumns=True
        )
    return scan_licenses(read_table(spark, folder, "documents"), licenses)


def duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 85% similarity of three-word shingles."""
    return near_duplicate_classes(
        read_table(spark, folder, "documents"), width=3, similarity=0.85
    )


def boilerplate_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear on more than 1% of the pages from the same source."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, F.col("source"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and return the best match for each."""
    docs, items = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return find_overlaps(docs, items)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    encoded = encode_texts(docs.select("doc_id", "text"), tokenizer_path).drop("text")
    return decode_ids(encoded, tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's code and error, its label's total error, and a codebook digest."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    encoded, codebooks = compress_vectors(vectors, keep_vectors=False)
    # Wrap the label in a struct to make the join key null-safe.
    scratch = ScratchDir(spark)
    label_key = F.struct("label").alias("label")
    codes = scratch.hold(encoded.select("vec_id", "code", "error", label_key))
    label_errors = scratch.hold(
        codes.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(",".join(map(str, codebooks.flat)).encode()).hexdigest()
    return lookup_join(codes, label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text."""
    sortable_runs_sql = (
        "transform(runs, run -> struct(-run.length, run.start, run.period, run AS run))"
    )
    run_lines = F.transform(
        "runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period)
    )
    with_runs = find_periodic_runs(docs.select("doc_id", "text"))
    return with_runs.withColumn(
        "longest", F.array_min(F.expr(sortable_runs_sql))["run"]
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
