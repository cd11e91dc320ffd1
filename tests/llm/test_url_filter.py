"""Compare URL filter verdicts with a brute-force search over all rules. All hosts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.llm.cascade import cascade_contains, build_cascade
from starloom.llm.url_filter import apply_url_rules
from tests.llm.corpus import preserves_colliding_columns, with_colliding_columns
from tests.support import get_executed_plan, collect_sorted_rows

RULES_SCHEMA = "verdict string, host string, path string"


def test_cascade_membership_is_exact_within_universe(spark):
    universe_df = spark.range(60_000).select(F.col("id").cast("string").alias("key"))
    levels = build_cascade(universe_df.where("key LIKE '%77'"), universe_df)
    assert len(levels) > 1 and sum(level.words.nbytes for level in levels) < 4_000
    membership_df = universe_df.select(
        "key", cascade_contains(spark, levels, F.array("key"))[0].alias("listed")
    )
    assert membership_df.where("listed != (key LIKE '%77')").isEmpty()


def test_applies_longest_matching_rule_without_join(spark):
    rng = random.Random(1)

    def make_host_and_path(max_segments: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ba", "cc"], k=rng.randint(1, max_segments)))
        return host, "".join(
            rng.choices(["/x", "/y", "/xy", "/"], k=rng.randint(0, max_segments))
        )

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(3)) for _ in range(40)
    ]
    url_parts = [make_host_and_path(4) for _ in range(1_500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for verdict, rule_host, path_prefix in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        verdict, rule = max(matching_rules)[2:] if matching_rules else ("block", None)
        expected.append((host, path, rule, verdict))
    urls = [(f"http://{host.upper()}{path}?q=/x",) for host, path in url_parts]
    pages_df = spark.createDataFrame(urls, "url string")
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    )
    assert sorted(collect_sorted_rows(verdicts_df.drop("url")), key=repr) == sorted(
        expected, key=repr
    )
    assert "Join" not in get_executed_plan(
        verdicts_df
    ) and "Exchange" not in get_executed_plan(verdicts_df)


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/" + "p" * 1_000_000
    urls = [
        None,
        "",
        "a.org/x",
        "x://A.org",
        "x://A.org",
        f"x://É.a.org{long_path}#://b",
        "x://ba.org/",
    ]
    pages_df = spark.createDataFrame(
        [(url, "old") for url in urls], "url string, host string"
    )
    rules = [
        ("block", "A.org", None),
        ("allow", "a.org", ""),
        ("block", None, "/"),
        (None, "org", "/"),
    ]
    verdicts_df = apply_url_rules(
        with_colliding_columns(pages_df), spark.createDataFrame(rules * 2, RULES_SCHEMA)
    )
    assert preserves_colliding_columns(verdicts_df)
    assert collect_sorted_rows(verdicts_df, "host", "path", "rule", "verdict") == [
        *[("", "", None, "allow")] * 3,
        *[("a.org", "", "a.org", "block")] * 2,
        ("ba.org", "/", None, "allow"),
        ("É.a.org", long_path, "a.org", "block"),
    ]
    empty_rules_df = spark.createDataFrame([], RULES_SCHEMA)
    assert (
        collect_sorted_rows(
            apply_url_rules(pages_df, empty_rules_df), "rule", "verdict"
        )
        == [(None, "allow")] * 7
    )
    assert apply_url_rules(
        pages_df.limit(0), spark.createDataFrame(rules, RULES_SCHEMA)
    ).isEmpty()
