"""Parse lines into CSV records without shuffling lines or funneling a file through one task.

Whether a line starts inside a quoted field depends on all preceding lines. However, the effect of
a line, or of a whole block of lines, on the quote state can be summarized by two flags:

- `opens`: if it starts outside quotes, it ends inside;
- `stays`: if it starts inside quotes, it ends inside.

A first pass keeps only these flags for each block. A prefix scan over each file's few blocks then
gives the quote state at the start of every block, and from that a record boundary within it. The
splits between those boundaries can be read independently by any task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.ingest.lines import utf8_or_fallback_encoding, line_statistics

# A quote opens a field only at the field's start, so the inch mark in `26" wheel` is plain text.
# Possessive quantifiers avoid backtracking and stack growth, however long the field is.
_QUOTED_TAIL_PATTERN = r'[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN}|(?!"))[^,]*+'
_ENDS_UNQUOTED_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_CLOSES_QUOTE_PATTERN = rf"\A{_QUOTED_TAIL_PATTERN}[^,]*+(?:,{_FIELD_PATTERN})*+\z"


def describe_files(blocks: DataFrame) -> DataFrame:
    """Return the `encoding`, `is_unclosed` flag and split boundaries (`cuts`) for each `file_id`.

    Each boundary holds a split's `end` offset, and `is_tangled` if it may contain multiline records.
    """
    file_window = Window.partitionBy("file_id").orderBy("start")
    blocks = _with_start_state(blocks, file_window).withColumns(
        {
            "ends_inside": F.expr("if(starts_inside, stays, opens)"),
            "next_close": F.lead("first_close").over(file_window),
        }
    )
    # A split ends with its block, or with the record that is still open at the end of the block.
    boundary_sql = """
        struct(
            if(ends_inside, next_close, last_end) AS end,
            starts_inside OR has_opening AS is_tangled
        )
    """
    return blocks.groupBy("file_id").agg(
        utf8_or_fallback_encoding(F.sum("invalid_lines")).alias("encoding"),
        F.max_by("ends_inside", "start").alias("is_unclosed"),
        F.expr(
            f"sort_array(filter(collect_list({boundary_sql}), cut -> cut.end IS NOT NULL)) AS cuts"
        ),
    )


def get_file_splits(files: DataFrame) -> DataFrame:
    """Return one row per split of each file's body, with `start`, `end` and `is_tangled`."""
    splits_sql = """
        transform(cuts, (cut, place) -> struct(
            greatest(get(cuts, place - 1).end, body) AS start, cut.end, cut.is_tangled
        ))
    """
    return (
        files.selectExpr("*", f"inline({splits_sql})")
        .drop("cuts", "body")
        .where("start < end")
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. A trailing comma adds an empty field."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).otherwise(
        F.transform(fields, unquote)
    )


def describe_blocks(lines: DataFrame) -> DataFrame:
    """Compute each block's `opens`, `stays`, `byte_counts` and the end offsets of relevant lines.

    A line with equal flags sets the quote state regardless of its previous value; a line with only
    `opens` toggles it. A block's effect is therefore determined by the last line that sets the
    state, if any, and the parity of the toggles after it.
    """
    line = F.col("line")
    has_quote = line.contains('"')
    quote_flags = {
        "opens": has_quote & ~line.rlike(_ENDS_UNQUOTED_PATTERN),
        "stays": ~has_quote | ~line.rlike(_CLOSES_QUOTE_PATTERN),
    }
    agg_exprs = [
        "max(position) AS last_end",
        "min(position) FILTER (WHERE NOT stays) AS first_close",
        "bool_or(opens) AS has_opening",
        "max(position) FILTER (WHERE opens = stays) AS last_setting",
        "max_by(opens, position) FILTER (WHERE opens = stays) AS sets_inside",
        "collect_list(position) FILTER (WHERE opens AND NOT stays) AS flips",
        "any_value(byte_counts, true) AS byte_counts",
    ]
    lines_by_block = lines.withColumns(quote_flags).groupBy("file_id", "start")
    return lines_by_block.agg(*line_statistics(), *map(F.expr, agg_exprs)).selectExpr(
        "* EXCEPT (flips)",
        "size(filter(flips, at -> at > coalesce(last_setting, -1))) % 2 = 1 AS is_flipped",
        "coalesce(sets_inside, false) != is_flipped AS opens",
        "opens = (last_setting IS NOT NULL) AS stays",
    )


def _with_start_state(blocks: DataFrame, file_window: WindowSpec) -> DataFrame:
    """Add `starts_inside`: the most recently set quote state, with later toggles applied."""
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.expr("count_if(opens AND NOT stays)").over(preceding_blocks)
    # Toggles before the state was set are added here and again below, so they cancel out modulo 2.
    last_set_state = F.expr(
        "last(if(opens = stays, int(opens) + flips_before, NULL), true)"
    ).over(preceding_blocks)
    return (
        blocks.withColumn("flips_before", toggle_count)
        .withColumn("setting", last_set_state)
        .withColumn(
            "starts_inside", F.expr("(coalesce(setting, 0) + flips_before) % 2 = 1")
        )
    )
