from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.features import NUM_FEATURES, NUM_STATISTICS, extract_features
from starloom.llm.quality import (
    FactorisationMachine,
    _minibatch_indices,
    fit_quality_model,
    score_quality,
)
from starloom.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    make_documents,
    preserves_colliding_columns,
    edge_case_texts,
    random_words,
)
from tests.support import collect_sorted_rows, sample_data_path

LABELS_SCHEMA = "doc_id long, quality int"


def test_forward_pass_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.1, NUM_FEATURES)
    factors = rng.normal(0, 0.1, (3, NUM_FEATURES))
    model = FactorisationMachine(
        0.2, weights, factors, np.zeros(NUM_STATISTICS), np.ones(NUM_STATISTICS)
    )
    features = extract_features(
        pa.array(["one two two\nThree.", None]), pa.array([[5], [6]])
    )
    for row, score in enumerate(model.forward(features)[0]):
        row_mask = features.rows == row
        entries = list(zip(features.columns[row_mask], features.values[row_mask]))
        logit = 0.2 + sum(weights[column] * value for column, value in entries)
        logit += sum(
            factors[:, i] @ factors[:, j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert np.isclose(score, 1 / (1 + np.exp(-logit)))


@pytest.mark.parametrize("count", [1, 100, 10_000, 100_000])
def test_minibatches_sample_every_row_equally_often(count):
    sample_counts = np.bincount(
        np.concatenate(list(_minibatch_indices(count, np.random.default_rng(0))))
    )
    assert (
        len(sample_counts) == count and sample_counts.min() == sample_counts.max() > 0
    )


def test_held_out_accuracy(spark):
    data_dir = sample_data_path("sf0.01")
    scored_df = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    accuracy_df = (
        scored_df.where("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
    )
    assert [accuracy > 0.95 for _, accuracy in collect_sorted_rows(accuracy_df)] == [
        True,
        True,
    ]


def test_learns_interaction_between_metadata_and_text_structure(spark):
    # Synthetic labels: uppercase text is high quality for even doc IDs and low quality for odd ones.
    texts = [(n, " ".join(random_words(n, 20))) for n in range(400)]
    docs_df = make_documents(
        spark, [(n, text.upper() if n % 4 > 1 else text) for n, text in texts]
    )
    labels = [(n, int(n % 4 in (1, 2))) for n in range(400)]
    metadata = [F.col("doc_id") % 2]
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(labels[:300], LABELS_SCHEMA),
        metadata,
        max_rows=250,
    )
    assert (
        collect_sorted_rows(
            score_quality(docs_df, model, metadata), "doc_id", "predicted"
        )[300:]
        == labels[300:]
    )


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = make_documents(spark, edge_case_texts()).withColumn("score", F.lit("old"))
    labels = [(904, 1), (905, 1), (905, 1), (902, 0), (903, None), (None, 0), (7, 0)]
    scored_df = score_quality(
        docs_df,
        fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
    )
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert (
        len(scores) == 7
        and len(set(scores)) == 6
        and preserves_colliding_columns(scored_df)
    )
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[901] == dict(scores)[902]
    )
    untrained_model = fit_quality_model(
        docs_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert set(
        collect_sorted_rows(
            score_quality(docs_df, untrained_model), "score", "predicted"
        )
    ) == {(0.5, 1)}
    assert score_quality(docs_df.limit(0), untrained_model).isEmpty()
