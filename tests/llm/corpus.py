"""Small synthetic corpora and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_data_path

# Input column names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = ("row", "key", "count", "part", "rank", "site", "_salt", "a.b")

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiouklmnrsté", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced."""
    edited_words = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(seed, num_edits),
    ):
        edited_words[index] = word + "x"
    return edited_words


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, a duplicate row, and a row with a null ID."""
    duplicate_row = (905, " ".join(random_words(905, 30)))
    long_row = (904, " ".join(random_words(904, 120_000)))
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        long_row,
        duplicate_row,
        duplicate_row,
        (None, "no id 🙂"),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with `doc_id`, `text` and the `COLLIDING_COLUMNS`."""
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_colliding_columns(spark.createDataFrame(table).repartition(2))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("mine").alias(name) for name in COLLIDING_COLUMNS])


def preserves_colliding_columns(df: DataFrame) -> bool:
    return all(
        set(df.toArrow()[name].to_pylist()) <= {"mine"} for name in COLLIDING_COLUMNS
    )


def sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{sample_data_path(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_components(
    texts: Mapping[int, str | None], shingle_size: int, threshold: str
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component.

    Documents are linked if they share a shingle and their exact Jaccard similarity is at least
    `threshold`.
    """
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index, component_ids = defaultdict(list), {
        doc_id: doc_id for doc_id in shingle_sets
    }
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id in {
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        }:
            overlap = len(doc_shingles & shingle_sets[other_id])
            if Fraction(
                overlap, len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ) >= Fraction(threshold):
                min_id, max_id = sorted(
                    (component_ids[doc_id], component_ids[other_id])
                )
                component_ids = {
                    key: min_id if value == max_id else value
                    for key, value in component_ids.items()
                }
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return component_ids
