"""Turning conversations into training examples, with built-in functions only."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import shuffle_partitions

# The markers of the ChatML template: START, role, line feed, text, END, line feed.
START, END = "<|im_start|>", "<|im_end|>"

# Applied in this order and undone in reverse. No marker can be spelled without "<|".
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))

# A task builds at most this many examples of one conversation in a row.
_REPLIES_PER_BLOCK = 32


def expand_replies(
    turns: DataFrame, reply_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """One example for each reply in `turns` (`conv_id`, `turn`, `role`, `text`).

    An example's `text` is the reply with all earlier turns before it. Only the reply's own text is
    trainable: `loss_length` code points, after the first `loss_start`. Examples are numbered from
    0 in `example`, out of `n_examples`, and `n_turns` counts the turns in each. Control strings
    inside texts and roles are escaped, so no content can forge a turn; `parse_turns` undoes that.

    Turns after the last reply train nothing and are left out. With `keep_unanswered`, they end a
    last example whose `loss_length` is 0, so that the examples hold every turn.

    A null text or role is empty, and a null `conv_id` is one more conversation. Turns are ordered
    by `turn` with null last, then by role and text; a repeated row is a turn of its own. Texts are
    never cut. An example is one value, so a conversation must fit in memory. Its examples grow
    with the square of its turns, so those of a long one are built in blocks by many tasks, and are
    marked `is_spread`. All others stay together: grouping just these by `conv_id` takes no further
    shuffle. No turns give no rows, and other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.struct(
        F.isnull("turn"), F.col("turn"), role.alias("role"), text.alias("text")
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def ends_example(place: Column) -> Column:
        is_last = place == F.size("turns") - 1
        return (F.get("turns", place)["role"] == reply_role) | (
            is_last & F.lit(keep_unanswered)
        )

    rendered = conversations.select(
        "conv_id",
        F.transform("turns", _render_turn).alias("rendered"),
        F.transform("turns", lambda each: each["role"] == reply_role).alias("replies"),
        F.filter(F.sequence(F.lit(0), F.size("turns") - 1), ends_example).alias("ends"),
    ).withColumn("n_examples", F.size("ends"))
    examples = _split_into_blocks(rendered).select(
        "*", F.posexplode("ends").alias("example", "end")
    )
    frame = F.length(
        _render_turn(F.struct(F.lit(reply_role).alias("role"), F.lit("").alias("text")))
    )
    reply_length = F.length(F.get("rendered", "end")) - frame
    return examples.select(
        "conv_id",
        (F.col("skipped") + F.col("example")).alias("example"),
        "n_examples",
        "is_spread",
        (F.col("end") + 1).alias("n_turns"),
        F.array_join(F.slice("rendered", 1, F.col("end") + 1), "").alias("text"),
        F.when(F.get("replies", "end"), reply_length).otherwise(0).alias("loss_length"),
    ).withColumn(
        "loss_start", F.length("text") - F.col("loss_length") - len(END + "\n")
    )


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of their original `role` and `text`."""
    pattern = f"(?s){re.escape(START)}(.*?){re.escape(END)}\n"

    def parse(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(role) + 2)
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(body, _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.regexp_extract_all(text, F.lit(pattern)), parse)


def trainable_text() -> Column:
    """The original text under the loss mask of an example from `expand_replies`."""
    masked = F.substr("text", F.col("loss_start") + 1, "loss_length")
    return _unescape(masked, _TEXT_ESCAPES)


def _split_into_blocks(conversations: DataFrame) -> DataFrame:
    """Rows with at most a block of `ends`, after `skipped` others. Only long conversations move."""
    is_long = F.size("ends") > _REPLIES_PER_BLOCK
    skipped = F.col("skipped")
    starts = F.explode(
        F.sequence(F.lit(0), F.size("ends") - 1, F.lit(_REPLIES_PER_BLOCK))
    )
    blocks = (
        conversations.where(is_long)
        .withColumn("skipped", starts)
        .withColumn("ends", F.slice("ends", skipped + 1, _REPLIES_PER_BLOCK))
        .withColumn("rendered", F.slice("rendered", 1, F.array_max("ends") + 1))
        .repartition(
            shuffle_partitions(conversations.sparkSession), "conv_id", "skipped"
        )
        .withColumn("is_spread", F.lit(True))
    )
    # A constant on each side lets the planner drop the side that a filter on it rules out.
    whole = {"skipped": F.lit(0), "is_spread": F.lit(False)}
    return conversations.where(~is_long).withColumns(whole).unionByName(blocks)


def _render_turn(turn: Column) -> Column:
    role = _escape(turn["role"], _ROLE_ESCAPES)
    text = _escape(turn["text"], _TEXT_ESCAPES)
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(
        text, tuple((escaped, plain) for plain, escaped in reversed(escapes))
    )
