"""Document quality classifier: a factorisation machine over word, structure and metadata features.

Each feature has a linear weight and a latent vector. Pairwise interactions are modelled as dot
products of those vectors. See Rendle, "Factorization Machines" (2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_list_array,
    flatten_lists,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from starloom.llm.features import (
    NUM_FEATURES,
    NUM_STATISTICS,
    SparseFeatures,
    extract_features,
)
from starloom.llm.sharing import share, make_arrow_task, use_small_batches
from starloom.llm.words import iter_text_chunks

# Training runs full epochs until it reaches either the step count or the epoch count.
_ENOUGH_STEPS = 500
_ENOUGH_PASSES = 60
_BATCH = 64
_LEARNING_RATE = 0.1
# Initial Adagrad accumulator value. Limits how far one text can shift a rare word's parameters.
_DAMPING = 0.02
_WEIGHT_PENALTY, _FACTOR_PENALTY = 1e-3, 2e-2
_MAX_STD_DEVIATIONS = 4


@dataclass
class FactorisationMachine:
    """Model parameters. Their size depends only on the rank and is typically a few megabytes."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    def standardised(self, features: SparseFeatures) -> SparseFeatures:
        """Return the features with each statistic as a clipped z-score against the training set."""
        is_statistic = features.columns < NUM_STATISTICS
        stat_indices = features.columns[is_statistic]
        values = features.values.copy()
        z_scores = (values[is_statistic] - self.means[stat_indices]) / self.deviations[
            stat_indices
        ]
        values[is_statistic] = z_scores.clip(-_MAX_STD_DEVIATIONS, _MAX_STD_DEVIATIONS)
        return features._replace(values=values)

    def forward(self, features: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability of label 1 and its value-weighted sum for each factor.

        The pairwise interaction term equals (square of the sum - sum of the squares) / 2, so the
        cost is linear in the number of features.
        """
        count, rows, columns, values = features
        feature_terms = self.weights[columns] * values
        factor_sums = np.empty((len(self.factors), count))
        for factor_sum, factor in zip(factor_sums, self.factors):
            scaled = factor[columns] * values
            factor_sum[:] = np.bincount(rows, scaled, count)
            feature_terms -= scaled * scaled / 2
        logits = (
            self.bias
            + np.bincount(rows, feature_terms, count)
            + (factor_sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_rows: int = 10_000,
    rank: int = 4,
) -> FactorisationMachine:
    """Train a model to predict `quality` (0 or 1) in `labels` from full texts joined on `doc_id`.

    `metadata` lists categorical expressions over `docs`. At most `max_rows` labelled documents are
    sampled by id hash, and only their sparse features are collected to the driver. Training uses
    the entire sample, and the result does not depend on partitioning.

    Null labels and labels with no matching document are ignored. Multiple labels for one id are
    averaged, and documents are deduplicated by id. With no labels, every text scores 0.5.
    """
    use_small_batches(docs.sparkSession)
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    inputs = F.struct("text", _hash_metadata(metadata).alias("metadata")).alias(
        "inputs"
    )
    examples = (
        docs.select("doc_id", inputs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("inputs").alias("inputs"))
        .select("doc_id", "label", "inputs.*")
        .mapInArrow(
            make_arrow_task(_extract_features),
            "doc_id long, label double, columns array<int>, values array<float>",
        )
    )
    return _train(examples.toArrow().sort_by("doc_id"), rank)


def score_quality(
    docs: DataFrame, model: FactorisationMachine, metadata: Sequence[Column | str] = ()
) -> DataFrame:
    """Add `score`, the probability of good quality, and `predicted`, which is 1 if score >= 0.5.

    `metadata` must match the expressions used for training; null is a separate category. Texts are
    never truncated, and null text is treated as empty. Scoring is deterministic, so duplicate rows
    get the same score. Empty input gives empty output. Other columns are preserved unless they
    share a name with an output column. No shuffle is required.
    """
    use_small_batches(docs.sparkSession)
    broadcast_model = share(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        local_model = broadcast_model.value
        scores = np.empty(len(texts))
        for chunk_slice in iter_text_chunks(texts):
            features = local_model.standardised(
                extract_features(texts[chunk_slice], metadata_hashes[chunk_slice])
            )
            scores[chunk_slice] = local_model.forward(features)[0]
        return pa.array(scores)

    scored = docs.withColumn("score", score("text", _hash_metadata(metadata)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(position), value) for position, value in enumerate(metadata)
    )
    return F.array(*hashes).cast("array<long>")


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_text_chunks(batch["text"]):
            chunk = batch[chunk_slice]
            _, rows, columns, values = extract_features(
                chunk["text"], chunk["metadata"]
            )
            order = np.argsort(rows, kind="stable")
            offsets = sizes_to_offsets(np.bincount(rows))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].cast(pa.int64()),
                    "label": chunk["label"],
                    "columns": to_list_array(columns[order].astype(np.int32), offsets),
                    "values": to_list_array(values[order], offsets),
                }
            )


def _train(examples: pa.Table, rank: int) -> FactorisationMachine:
    """Minimise the logistic loss with Adagrad on shuffled mini-batches."""
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        bias=0.0,
        weights=np.zeros(NUM_FEATURES, np.float32),
        factors=np.zeros((rank, NUM_FEATURES), np.float32),
        means=np.zeros(NUM_STATISTICS),
        deviations=np.ones(NUM_STATISTICS),
    )
    if not len(examples):
        return model
    labels = examples["label"].to_numpy()
    columns, offsets = flatten_lists(examples["columns"].combine_chunks())
    columns = columns.to_numpy()
    values = examples["values"].combine_chunks().flatten().to_numpy()
    statistics = values[columns < NUM_STATISTICS].reshape(-1, NUM_STATISTICS)
    model.means, model.deviations = (
        statistics.mean(axis=0),
        statistics.std(axis=0) + 0.01,
    )
    model.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    # All-zero factors have zero gradient, so initialise the statistics' factors randomly.
    # Word factors start at zero and are learned through their interactions.
    model.factors[:, :NUM_STATISTICS] = rng.normal(0, 0.05, (rank, NUM_STATISTICS))
    accumulators = np.full((rank + 1, NUM_FEATURES), _DAMPING, np.float32)
    for indices in _minibatch_indices(len(labels), rng):
        sizes = offsets[indices + 1] - offsets[indices]
        entries = concat_ranges(offsets[indices], sizes)
        batch = SparseFeatures(
            len(indices),
            segment_ids(sizes_to_offsets(sizes)),
            columns[entries],
            values[entries],
        )
        _adagrad_step(model, model.standardised(batch), labels[indices], accumulators)
    return model


def _minibatch_indices(count: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Yield mini-batches of row indices, reshuffling each epoch so all rows are used equally."""
    steps_per_epoch = math.ceil(count / _BATCH)
    for _ in range(min(math.ceil(_ENOUGH_STEPS / steps_per_epoch), _ENOUGH_PASSES)):
        yield from np.array_split(rng.permutation(count), steps_per_epoch)


def _adagrad_step(
    model: FactorisationMachine,
    batch: SparseFeatures,
    labels: np.ndarray,
    accumulators: np.ndarray,
) -> None:
    """Update the bias and the parameters of the features in `batch` in place.

    `accumulators` holds Adagrad's running sums of squared gradients and is also updated in place.
    """
    count, rows, columns, values = batch
    probabilities, factor_sums = model.forward(batch)
    errors = (probabilities - labels) / count
    model.bias -= _LEARNING_RATE * float(errors.sum())
    active_columns, inverse = np.unique(columns, return_inverse=True)
    factor_slopes = (
        factor_sum[rows] - factor[columns] * values
        for factor_sum, factor in zip(factor_sums, model.factors)
    )
    param_groups = [(model.weights, 1.0, _WEIGHT_PENALTY)]
    param_groups += [
        (factor, slope, _FACTOR_PENALTY)
        for factor, slope in zip(model.factors, factor_slopes)
    ]
    weighted_errors = errors[rows] * values
    for (parameters, slope, penalty), accumulator in zip(param_groups, accumulators):
        gradient = (
            np.bincount(inverse, weighted_errors * slope)
            + penalty * parameters[active_columns]
        )
        accumulator[active_columns] += gradient**2
        parameters[active_columns] -= (
            _LEARNING_RATE * gradient / np.sqrt(accumulator[active_columns])
        )
