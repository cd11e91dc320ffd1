"""Compare query results on sample data with SQL definitions or Python reference implementations."""

from __future__ import annotations

import zlib
from importlib.resources import files

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.tokens import tokenizer_file
from tests.llm.corpus import sample_rows
from tests.support import assert_same_rows, collect_sorted_rows, sample_data_path


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.boilerplate_free_texts, queries.embedding_codes],
)
def test_query_matches_sql_definition(spark, query):
    data_dir = sample_data_path("sf0.01")
    reference_sql = (files("starloom.llm") / "sql" / f"{query.__name__}.sql").read_text(
        "utf-8"
    )
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        assert_same_rows(
            collect_sorted_rows(query(spark, data_dir)),
            connection.execute(reference_sql).fetchall(),
        )


def test_shard_manifest_has_size_and_checksum_per_document(spark):
    texts = [
        (doc_id, text.encode())
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    manifest_df = queries.document_shards(spark, sample_data_path("sf0.01")).drop(
        "shard", "slot"
    )
    assert collect_sorted_rows(manifest_df) == sorted(
        (n, len(t) + 1, zlib.crc32(t), "bytes", None) for n, t in texts
    )


def test_packed_piece_checksums_match_token_ids(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    packed_df = queries.packed_pieces(spark, sample_data_path("sf0.01"))
    pieces = collect_sorted_rows(packed_df, "doc_id", "start", "length", "ids_crc32")
    assert all(
        zlib.crc32(token_ids[doc_id][start : start + size]) == crc
        for doc_id, start, size, crc in pieces
    )
    assert sum(size for _, _, size, _ in pieces) == sum(map(len, token_ids.values()))
