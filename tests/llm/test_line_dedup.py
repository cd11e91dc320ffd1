from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm.line_dedup import remove_boilerplate
from starloom.llm.queries import boilerplate_free_texts
from tests.llm.corpus import (
    make_documents,
    preserves_colliding_columns,
    edge_case_texts,
    sample_rows,
)
from tests.support import get_executed_plan, collect_sorted_rows, sample_data_path


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_removes_line_only_from_sites_where_it_is_frequent(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    # Site 0 has ten pages: four contain "Menu" and exactly 30% contain "note". Site 1 has two pages.
    pages = {n: f"own {n}" for n in range(10)} | {10: "Menu\nrare", 11: "Menu\nrare"}
    pages |= {
        0: "Menu\n\nown 0\n Menu\r\n",
        1: "Menu",
        2: "Menu\nnote",
        3: "note\nMenu\nnote",
    }
    pages |= {4: "note\n\n", 5: "menu\n\n"}
    rows = [
        *pages.items(),
        *edge_case_texts(),
        *[(950, "thrice")] * 3,
        *[(951, "twice")] * 1,
    ]
    site = F.when(F.col("doc_id") < 950, F.floor(F.col("doc_id") / 10))
    cleaned_df = remove_boilerplate(make_documents(spark, rows), site, ratio=0.3)
    expected_changes = {
        0: ("\nown 0\n", 2),
        1: ("", 1),
        2: ("note", 1),
        3: ("note\nnote", 1),
        950: ("", 1),
    }
    expected = [(n, *expected_changes.get(n, (text, 0))) for n, text in rows]
    actual = collect_sorted_rows(cleaned_df, "doc_id", "text", "removed_lines")
    assert sorted(actual, key=repr) == sorted(
        expected, key=repr
    ) and preserves_colliding_columns(cleaned_df)
    assert ("BroadcastHashJoin" in get_executed_plan(cleaned_df)) == (threshold != "-1")


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents(spark, []), F.lit("site")).isEmpty()


def test_boilerplate_query_matches_python_reference(spark):
    rows = sample_rows("documents", "doc_id", "source", "text")
    page_counts = Counter(source for _, source, _ in rows)
    keys_per_doc = [
        {(source, line.strip(" \t\r")) for line in text.split("\n")}
        for _, source, text in rows
    ]
    line_counts = Counter(
        key for doc_keys in keys_per_doc for key in doc_keys if key[1]
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= 3 and count > page_counts[key[0]] / 100
    }
    expected = [
        (
            n,
            "\n".join(
                line
                for line in text.split("\n")
                if (source, line.strip(" \t\r")) not in boilerplate
            ),
        )
        for n, source, text in rows
    ]
    cleaned_df = boilerplate_free_texts(spark, sample_data_path("sf0.01"))
    assert boilerplate and collect_sorted_rows(cleaned_df, "doc_id", "text") == sorted(
        expected
    )
