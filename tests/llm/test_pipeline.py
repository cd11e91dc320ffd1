"""Test the pipeline on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    replace_random_words,
    edge_case_texts,
    random_words,
)
from tests.support import collect_sorted_rows

FOOTER = "Follow us for more."


def write_tables(
    data_dir, texts: list[tuple], labels: list[tuple], items: list[str]
) -> str:
    documents = {
        "doc_id": pa.array([n for n, _ in texts], pa.int64()),
        "text": pa.array([text for _, text in texts], pa.string()),
        "source": pa.array(
            [None if text is None else "web" for _, text in texts], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in texts], pa.int64()
        ),
        **{
            name: pa.array(["mine"] * len(texts), pa.string())
            for name in (*COLLIDING_COLUMNS, "score")
        },
    }
    tables = {
        "documents": documents,
        "labels": {
            "doc_id": pa.array([n for n, _ in labels], pa.int64()),
            "quality": pa.array([quality for _, quality in labels], pa.int32()),
        },
        "benchmark": {
            "item_id": pa.array(range(len(items)), pa.int64()),
            "text": pa.array(items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path, scratch):
    texts = {n: " ".join(random_words(n, 150)) + f".\n{FOOTER}" for n in range(60)}
    low_quality_texts = {
        n: "!! ".join(random_words(n, 150)).upper() for n in range(60, 90)
    }
    benchmark_item = " ".join(random_words(500, 30))
    texts[1] = (
        " ".join(replace_random_words(random_words(0, 150), 1, 1)) + f".\n{FOOTER}"
    )
    texts[2] = f"{benchmark_item} {texts[2]}"
    edge_cases = [row for row in edge_case_texts() if row[0]]
    labels = [
        (n, int(n not in low_quality_texts))
        for n in [*range(10, 85), 901, 902, 903, 904]
    ]
    data_dir = write_tables(
        tmp_path,
        [*texts.items(), *low_quality_texts.items(), *edge_cases],
        labels,
        [benchmark_item],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = scratch.hold(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = [n for n, in collect_sorted_rows(docs_df, "doc_id")]
        if name != "packing":
            assert docs_df.dtypes == input_dtypes
        if name == "line_dedup":
            assert docs_df.where(
                f"text LIKE '%{FOOTER}%' OR length(text) != n_chars"
            ).isEmpty()
    assert (
        ids_by_stage["quality_classifier"]
        == ids_by_stage["line_dedup"]
        == [*range(60), *range(901, 906), 905]
    )
    assert ids_by_stage["near_dedup"] == [0, *range(2, 60), *range(901, 906)]
    assert (
        ids_by_stage["decontamination"]
        == sorted(set(ids_by_stage["packing"]))
        == [0, *range(3, 60), *range(901, 906)]
    )


def test_keeps_one_copy_of_heavily_duplicated_text(spark, tmp_path, scratch):
    duplicated_text = "\n".join(" ".join(random_words(seed, 40)) for seed in (700, 701))
    bodies = {n: " ".join(random_words(n, 60)) for n in range(20)}
    texts = [(n, f"{text}\n{FOOTER}") for n, text in bodies.items()] + [
        (n, duplicated_text) for n in range(20, 30)
    ]
    data_dir = write_tables(tmp_path, texts, [], [])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage in (corpus_pipeline.strip_boilerplate, corpus_pipeline.drop_copies):
        docs_df = scratch.hold(stage(spark, docs_df, data_dir))
    expected = [
        (n, text, len(text)) for n, text in (*bodies.items(), (20, duplicated_text))
    ]
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == expected


def test_keeps_one_of_three_near_duplicates_intact(spark, tmp_path, scratch):
    article = "\n".join(" ".join(random_words(seed, 40)) for seed in range(700, 720))
    bodies = {n: " ".join(random_words(n, 60)) for n in range(200)}
    bodies |= {200 + n: f"copy {n}\n{article}" for n in range(3)}
    data_dir = write_tables(
        tmp_path, [(n, f"{text}\n{FOOTER}") for n, text in bodies.items()], [], []
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for stage in (corpus_pipeline.strip_boilerplate, corpus_pipeline.drop_copies):
        docs_df = scratch.hold(stage(spark, docs_df, data_dir))
    assert collect_sorted_rows(docs_df, "doc_id", "text") == [
        (n, bodies[n]) for n in range(201)
    ]


def test_strips_boilerplate_from_all_pages_and_preserves_duplicate_bodies(
    spark, tmp_path
):
    bodies = {n: " ".join(random_words(n, 60)) for n in range(20)}
    bodies |= dict.fromkeys(range(20, 30), " ".join(random_words(700, 40)))
    texts = [(n, f"Menu\n{text}\n{FOOTER}") for n, text in bodies.items()] + [
        (30, f"Menu\n{FOOTER}")
    ]
    data_dir = write_tables(tmp_path, texts, [], [])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, data_dir)
    expected = [(n, text, len(text)) for n, text in (*bodies.items(), (30, ""))]
    assert collect_sorted_rows(stripped_df, "doc_id", "text", "n_chars") == expected


@pytest.mark.parametrize("texts", [[], [(None, None), (None, "no id")]])
def test_handles_empty_tables_and_null_rows(spark, tmp_path, texts):
    assert corpus_pipeline.run_pipeline(
        spark, write_tables(tmp_path, texts, [], [])
    ).count() == len(texts)
