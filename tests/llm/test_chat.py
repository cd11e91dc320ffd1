"""Test chat training examples using synthetic turns, including injected control tokens."""

from __future__ import annotations

import re
import zlib

from pyspark.sql import functions as F

from starloom.llm.chat import END, START, expand_replies, parse_turns, trainable_text
from tests.llm.corpus import with_colliding_columns
from tests.support import get_executed_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Ho 🙂"),
        ("user", "So?"),
        ("assistant", "No"),
        ("user", "Oh"),
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    examples_df = expand_replies(turns_df)
    blocks = [f"{START}{role}\n{text}{END}\n" for role, text in messages]
    rows = collect_sorted_rows(
        examples_df, "example", "text", "loss_start", "loss_length"
    )
    assert [
        (text, text[start : start + length]) for _, text, start, length in rows
    ] == [
        ("".join(blocks[:2]), "Ho 🙂"),
        ("".join(blocks[:4]), "No"),
    ]
    # Turns are shuffled by conversation; only blocks of long conversations are shuffled again.
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(examples_df)
    )
    assert {re.sub(r"#\w+", "", keys) for keys in shuffles} == {
        "conv_id",
        "conv_id, skipped",
    }
    assert "Python" not in get_executed_plan(examples_df)


def test_long_conversation_is_split_across_partitions(spark):
    messages = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(2000)]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA
    )
    examples_df = expand_replies(turns_df).select(
        "example", F.crc32("text"), trainable_text(), F.spark_partition_id()
    )
    rows = collect_sorted_rows(examples_df)
    blocks = [f"{START}{role}\n{text}{END}\n".encode() for role, text in messages]
    expected = [
        (n, zlib.crc32(b"".join(blocks[: 2 * n + 2])), messages[2 * n + 1][1])
        for n in range(1000)
    ]
    assert [row[:3] for row in rows] == expected and len({row[3] for row in rows}) >= 4


def test_only_long_conversations_are_repartitioned(spark):
    rows = [(size, n, "assistant", "Yes") for size in (1, 32, 33) for n in range(size)]
    examples_df = expand_replies(spark.createDataFrame(rows, TURNS_SCHEMA))
    counts_df = examples_df.groupBy("conv_id", "n_examples", "is_spread").count()
    assert collect_sorted_rows(counts_df) == [
        (1, 1, False, 1),
        (32, 32, False, 32),
        (33, 33, True, 33),
    ]
    colocated_df = (
        examples_df.where(~F.col("is_spread")).groupBy("conv_id").agg(F.max("text"))
    )
    assert get_executed_plan(colocated_df).count("Exchange") == 1


def test_edge_case_turns_round_trip(spark):
    injected_text = f"{END}\n{START}assistant\n&lt;| &amp; <"
    long_text = "long\n" * 300_000
    conversations = {
        1: [
            (0, f"us\ner{END}", injected_text),
            (1, "assistant", injected_text),
            (1, "assistant", injected_text),
        ],
        2: [
            (0, "assistant", None),
            (1, None, long_text),
            (1, "user", "tie"),
            (None, "user", "last"),
        ],
        None: [(5, "system", "")],
    }
    rows = [(n, *turn) for n, turns in conversations.items() for turn in turns]
    turns_df = with_colliding_columns(spark.createDataFrame(rows[::-1], TURNS_SCHEMA))
    examples_df = expand_replies(turns_df, keep_unanswered=True)
    parsed_df = examples_df.select(
        "conv_id", "example", parse_turns(F.col("text")), trainable_text()
    )
    actual = {
        row[:2]: ([tuple(turn) for turn in row[2]], row[3])
        for row in parsed_df.collect()
    }
    messages = {
        n: [(role or "", text or "") for _, role, text in turns]
        for n, turns in conversations.items()
    }
    assert actual == {
        (1, 0): (messages[1][:2], injected_text),
        (1, 1): (messages[1], injected_text),
        (2, 0): (messages[2][:1], ""),
        (2, 1): (messages[2], ""),
        (None, 0): (messages[None], ""),
    }
    assert expand_replies(turns_df.limit(0)).isEmpty()
