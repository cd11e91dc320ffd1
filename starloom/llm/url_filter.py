"""Allow or block URLs by host and path, using a Bloom filter cascade instead of a join."""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.cascade import cascade_contains, build_cascade
from starloom.llm.rows import unwrap_rows, wrap_rows

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, lowercasing A-Z. Return an empty string if there is none.

    The host runs from the first `://` to the next `/`, `?` or `#`.
    """
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`. Return an empty string if `url` is null or lacks `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` and its `verdict` for each `url`.

    `rules` has the columns `verdict` ('allow' or 'block'), `host` and `path`, and may contain
    millions of rows. A rule matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule wins; ties go to the longer host, then to 'block'. If no rule
    matches, `rule` is null and the verdict is `default`.

    Every host suffix and path prefix that could match a rule is a lookup key. The cascade is built
    over all such keys in `pages`, so lookups are exact and the pages are never joined or shuffled.

    A URL that is null or lacks `://` has an empty host and path and gets the default verdict. URLs
    may be any length. Duplicate pages get the same verdict, and duplicate rules count once. A rule
    with a null path covers its whole host. Rules with no host, an unknown verdict or a path that
    does not start with `/` are ignored. Empty input returns no rows. Other columns pass through
    unless their names collide with an output column.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    valid_rules = rules.select(
        "verdict",
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).where(
        F.col("verdict").isin(*VERDICTS)
        & F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
    )
    parsed_df = wrap_rows(
        pages, host=extract_host(F.col("url")), path=extract_path(F.col("url"))
    )
    candidates_df = parsed_df.withColumn("candidates", _candidate_rules(valid_rules))
    keys = F.transform("candidates", _rule_key)
    cascade = build_cascade(
        valid_rules.select(
            _rule_key(F.struct("verdict", F.concat("host", "path").alias("rule")))
        ),
        candidates_df.select(F.explode(keys).alias("key")),
    )
    flagged_df = candidates_df.withColumn(
        "listed", cascade_contains(pages.sparkSession, cascade, keys)
    )
    best_match = F.array_max(
        F.filter("candidates", lambda _, index: F.get("listed", index))
    )
    return unwrap_rows(
        flagged_df.withColumn("best", best_match),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=F.coalesce("best.verdict", F.lit(default)),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rule_key(rule: Column) -> Column:
    return F.concat_ws(" ", rule["verdict"], rule["rule"]).alias("key")


def _candidate_rules(rules: DataFrame) -> Column:
    """Build the candidate rules for a row's `host` and `path`, as structs that sort by precedence.

    Only shapes (verdict, host label count, path length) that occur in `rules` are tried. Their
    number is bounded by the label count of the longest host times the length of the longest path,
    regardless of the number of rules.
    """
    label_count = F.size(F.split("host", r"\."))
    shapes_df = rules.select(
        "verdict", label_count.alias("labels"), F.length("path").alias("chars")
    )
    shapes_json = json.dumps(
        [shape.asDict() for shape in shapes_df.distinct().collect()]
    )
    shapes_literal = F.from_json(
        F.lit(shapes_json), f"array<{shapes_df.schema.simpleString()}>"
    )

    def build_candidate(shape: Column) -> Column:
        host = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        rule = F.concat(host, F.left("path", shape["chars"]))
        return F.struct(
            F.length(rule).alias("length"),
            F.length(host).alias("host_length"),
            shape["verdict"].alias("verdict"),
            rule.alias("rule"),
        )

    applicable_shapes = F.filter(
        shapes_literal, lambda shape: shape["chars"] <= F.length("path")
    )
    return F.transform(applicable_shapes, build_candidate)
