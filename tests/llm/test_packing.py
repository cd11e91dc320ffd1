from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_best_fit,
    tokenize_pieces,
)
from starloom.llm.queries import TOKENIZER
from starloom.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpus import (
    make_documents,
    preserves_colliding_columns,
    edge_case_texts,
    sample_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"ab Z1\n\t'.!é|<",
    "\u00a0",
    "\u2003",
    "\x85",
    "語",
    "'s",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return Encoder(path), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_word_lookup_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_plan_matches_best_fit_decreasing(lengths):
    expected_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in expected_loads if load + length <= 24]
        if candidate_loads:
            expected_loads[expected_loads.index(max(candidate_loads))] += length
        else:
            expected_loads.append(length)
    planned_loads = Counter()
    for run in plan_best_fit(Counter(lengths), 24):
        for i in range(run.end_rank - run.first_rank):
            sequence_id = run.first_sequence + i // run.each
            assert planned_loads[sequence_id] == run.used + i % run.each * run.length
            planned_loads[sequence_id] += run.length
    assert sorted(planned_loads.values()) == sorted(expected_loads)


def test_plan_size_does_not_grow_with_corpus_size():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 2049)}, 2048)
        )
        < 20_000
    )


def test_documents_can_be_reconstructed_from_packed_sequences(spark, many_partitions):
    rows = [*sample_rows("documents", "doc_id", "text")[:150], *edge_case_texts()]
    rows += [(1000 + n, "the same") for n in range(200)]
    path = tokenizer_file(TOKENIZER)
    packed_df = pack_pieces(
        with_colliding_columns(tokenize_pieces(make_documents(spark, rows), path, 256)),
        256,
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    pieces_by_doc = defaultdict(dict)
    for doc_id, piece, start, length, sequence_id, offset in placements:
        assert length == 256 or piece == 0
        pieces_by_doc[doc_id][start] = np.frombuffer(sequences[sequence_id], "<u4")[
            offset:
        ][:length].tolist()
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    assert {n: sum(pieces_by_doc[n].values(), []) for n in pieces_by_doc} == {
        n: [*ids, 0] for n, ids in expected
    }
    num_tokens = sum(len(ids) + 1 for _, ids in expected)
    assert sum(map(len, sequences.values())) == 4 * num_tokens
    assert (
        max(map(len, sequences.values())) == 4 * 256
        and len(sequences) < 1.01 * num_tokens / 256
    )
    assert len({placement[-2:] for placement in placements}) == len(
        placements
    ) and preserves_colliding_columns(packed_df)


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert pack_pieces(
        tokenize_pieces(make_documents(spark, []), tokenizer_file(TOKENIZER))
    ).isEmpty()
    with pytest.raises(ValueError):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )
