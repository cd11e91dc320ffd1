"""Test BPE encoding and decoding against the `tokenizers` library. Edge cases are synthetic."""

from __future__ import annotations

import hashlib
import json
import random
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.bpe import BpeTokenizer, decode_ids, encode_texts
from starloom.llm.merges import MAX_SHORT_WORD_LENGTH, BpeMerges
from starloom.llm.queries import TOKENIZER, WORD_TOKENIZER, token_round_trip
from starloom.llm.tokens import tokenizer_file
from tests.llm.corpus import (
    make_documents,
    preserves_colliding_columns,
    edge_case_texts,
    sample_rows,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    sample_data_path,
)

TOKENIZER_FILES = [WORD_TOKENIZER, TOKENIZER]
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
        "endoftext",
        "</w>",
    ),
    *(
        "'",
        "'s",
        "'LL",
        "t",
        "re",
        "The",
        "a",
        "7",
        "!",
        ".",
        "=",
        "\0",
        "\x1c",
        "\x7f",
    ),
    *(" ", "  ", "\n", "\r\n", "\t", "\x85", "\xa0", "\u2003", "\u3000"),
    *(
        "\u0301",
        "\u0338",
        "é",
        "ΑΣ",
        "İ",
        "ß",
        "\u212a",
        "\u1100",
        "\u1161",
        "上",
        "🙂",
        "²",
    ),
]


@cache
def both(name: str) -> tuple[BpeTokenizer, Tokenizer]:
    return BpeTokenizer(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))


def reference_round_trip(name: str, text: str | None) -> tuple[list[int], str]:
    ids = both(name)[1].encode(text or "", add_special_tokens=False).ids
    return ids, both(name)[1].decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(5))
def test_merges_short_and_long_words_by_lowest_rank_then_leftmost(seed):
    rng = random.Random(seed)
    pairs = dict.fromkeys(
        (rng.randrange(3 + n), rng.randrange(3 + n)) for n in range(30)
    )
    ranks = rng.sample(range(len(pairs)), len(pairs))
    rules = {pair: (rank, 3 + n) for n, (pair, rank) in enumerate(zip(pairs, ranks))}
    sizes = [
        0,
        1,
        2,
        3,
        9,
        9,
        40,
        MAX_SHORT_WORD_LENGTH,
        MAX_SHORT_WORD_LENGTH + 1,
        700,
    ]
    words = [rng.choices(range(3), k=size) for size in sizes]
    tokens, offsets = BpeMerges(rules).apply(
        np.array(sum(words, [])), sizes_to_offsets(sizes)
    )
    for word, actual in zip(words, np.split(tokens, offsets[1:-1])):
        while candidates := [
            (*rules[pair], pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in rules
        ]:
            _, merged, pos = min(candidates)
            word[pos : pos + 2] = [merged]
        assert actual.tolist() == word


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_on_arbitrary_text(name, texts):
    actual = both(name)[0].encode(pa.array(texts)).to_pylist()
    assert actual == [reference_round_trip(name, text)[0] for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_matches_reference_on_latin_through_cyrillic_code_points(name):
    texts = [f"{char}b {char}{char} A{char} " for char in map(chr, range(0x500))]
    actual = both(name)[0].encode(pa.array(texts)).to_pylist()
    assert actual == [reference_round_trip(name, text)[0] for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows_round_trip_without_truncation(spark, name):
    rows = [
        *edge_case_texts(),
        (1, "a" * 100_000),
        (2, "上海" * 5_000),
        (3, "<|endof"),
        (4, "text|>"),
    ]
    path = tokenizer_file(name)
    result_df = decode_ids(encode_texts(make_documents(spark, rows), path), path)
    expected = [(doc_id, *reference_round_trip(name, text)) for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "ids", "decoded"), expected
    )
    assert preserves_colliding_columns(result_df)
    assert decode_ids(encode_texts(make_documents(spark, []), path), path).isEmpty()
    assert (
        name != TOKENIZER or result_df.where("decoded != coalesce(text, '')").isEmpty()
    )


def test_decode_handles_unknown_ids_and_incomplete_utf8(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 99_999, 50256, 127],)], "ids array<int>"
    )
    for skip, text in ((False, "a<|endoftext|>\ufffd"), (True, "a\ufffd")):
        decoded_df = decode_ids(
            ids_df, tokenizer_file(TOKENIZER), skip_special_tokens=skip
        )
        assert collect_sorted_rows(decoded_df, "decoded") == [("",), ("",), (text,)]


def test_supports_prefix_space_and_rejects_non_byte_level_tokenizers(tmp_path):
    with open(tokenizer_file(TOKENIZER), encoding="utf-8") as file:
        config = json.load(file)
        path = tmp_path / "changed.json"
    config["pre_tokenizer"]["add_prefix_space"] = True
    path.write_text(json.dumps(config))
    ids = (
        Tokenizer.from_file(str(path))
        .encode("one,two three", add_special_tokens=False)
        .ids
    )
    assert BpeTokenizer(str(path)).encode(pa.array(["one,two three"])).to_pylist() == [
        ids
    ]
    path.write_text(json.dumps({**config, "pre_tokenizer": {"type": "Whitespace"}}))
    with pytest.raises(ValueError, match="no byte-level BPE"):
        BpeTokenizer(str(path))


def test_round_trip_query_matches_reference_on_sample_data(spark):
    def reference_summary(text: str | None) -> tuple:
        ids, decoded = reference_round_trip(WORD_TOKENIZER, text)
        texts = " ".join(map(str, ids)), decoded
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in texts
        )

    result_df = token_round_trip(spark, sample_data_path("sf0.01"))
    rows = sample_rows("documents", "doc_id", "text")
    assert collect_sorted_rows(result_df) == sorted(
        (doc_id, *reference_summary(text)) for doc_id, text in rows
    )
    assert get_executed_plan(result_df).count(
        "[encode("
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
