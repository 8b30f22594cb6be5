"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010), for many short documents.

Each pass is one Spark job over all rows: tasks infer topic mixtures for a batch of documents at once, and Spark sums
the sufficient statistics per feature and topic. Only those fixed-size statistics are collected to the driver.
Random sampling matches ``pyspark.ml.clustering.LDA``, so a given seed yields the same topics, but faster.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, unwrap_udt

from casemill.session import distribute_package

# Most hash buckets are empty, so the default prior and learning offset would overwhelm the counts of a small topic.
_WORD_PRIOR = 1e-3
_LEARNING_OFFSET = 1e-3
_LEARNING_DECAY = 0.51
_INIT_GAMMA_SHAPE = 100.0
# A document's topic mixture has converged when its mean absolute change is at most this value.
_TOLERANCE = 1e-3

# Lower bound on log weights, so that the product of two weights does not underflow.
_MIN_LOG_WEIGHT = -340.0
# A word whose likelihood is far below this under every topic is effectively ignored.
_MIN_LIKELIHOOD = 1e-100
_WORDS_PER_BATCH = 2**13


def digamma(values: np.ndarray) -> np.ndarray:
    """Compute the derivative of the log-gamma function for positive ``values``."""
    shifted = values + 6
    inv_sq = 1 / (shifted * shifted)
    series = 0.5 / shifted + inv_sq * (
        1 / 12 - inv_sq * (1 / 120 - inv_sq * (1 / 252 - inv_sq / 240))
    )
    return np.log(shifted) - series - sum(1 / (values + step) for step in range(6))


def _trigamma(values: np.ndarray) -> np.ndarray:
    inverse = 1 / (values + 6)
    return (
        inverse
        + inverse**2 / 2
        + inverse**3 / 6
        - inverse**5 / 30
        + sum((values + step) ** -2 for step in range(6))
    )


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Compute a fast approximation of ``exp(digamma(values))``, accurate to about seven digits."""
    shifted = values + 5.5
    product = values * (values + 5)
    exponent = (-2 * values - 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    return np.exp(np.maximum(exponent, _MIN_LOG_WEIGHT)) * (
        shifted + shifted / (24 * shifted * shifted + 3.7)
    )


def _infer_topic_mixtures(
    weights: np.ndarray,
    mask: np.ndarray,
    prior: np.ndarray,
    initial_mixture: np.ndarray,
) -> np.ndarray:
    """Infer each document's topic mixture from ``weights`` (document, word, topic). ``mask`` is false for padding."""
    mixtures = np.tile(initial_mixture, (len(weights), 1))
    result, doc_indices, active = (
        mixtures.copy(),
        np.arange(len(mixtures)),
        np.ones(len(mixtures), bool),
    )
    while len(doc_indices):
        topic_weights = _exp_digamma(mixtures)
        previous = mixtures
        inv_norms = mask / (
            (weights @ topic_weights[:, :, None])[:, :, 0] + _MIN_LIKELIHOOD
        )
        mixtures = prior + topic_weights * (inv_norms[:, None] @ weights)[:, 0]
        converged = active & (
            np.einsum("tk->t", np.abs(mixtures - previous)) <= _TOLERANCE * len(prior)
        )
        result[doc_indices[converged]] = mixtures[converged]
        active &= ~converged
        if 4 * np.count_nonzero(active) <= 3 * len(active):
            doc_indices, mixtures, weights, mask, active = (
                arr[active] for arr in (doc_indices, mixtures, weights, mask, active)
            )
    return result


def _iter_padded_batches(
    docs: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch non-empty ``docs`` by similar length, yielding document indices, padded feature indices and a mask."""
    lengths = docs.value_lengths().to_numpy()
    feature_indices = docs.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    length_buckets = np.frexp(lengths)[1]
    for bucket in np.unique(length_buckets[lengths > 0]):
        bucket_docs = np.flatnonzero(length_buckets == bucket)
        positions = np.arange(lengths[bucket_docs].max())
        batch_size = max(1, _WORDS_PER_BATCH // len(positions))
        for doc_indices in np.split(
            bucket_docs, range(batch_size, len(bucket_docs), batch_size)
        ):
            mask = positions < lengths[doc_indices, None]
            yield doc_indices, feature_indices[
                starts[doc_indices, None] + positions * mask
            ], mask


def _word_weights(counts: np.ndarray) -> np.ndarray:
    return np.exp(
        np.maximum(digamma(counts) - digamma(counts.sum(axis=0)), _MIN_LOG_WEIGHT)
    )


def _feature_indices(features_col: str) -> Column:
    return unwrap_udt(features_col)["indices"]


class TopicModel(NamedTuple):
    """A fitted LDA model: feature-by-topic ``weights``, document-topic ``prior`` and initial mixture ``start``."""

    weights: np.ndarray
    prior: np.ndarray
    start: np.ndarray

    def strongest_topic(self, features_col: str) -> Column:
        """Return each document's dominant topic, or null for an empty document."""

        def predict_topic(docs):
            topics = np.full(len(docs), -1, np.int32)
            for doc_indices, feature_indices, mask in _iter_padded_batches(docs):
                topics[doc_indices] = _infer_topic_mixtures(
                    self.weights[feature_indices], mask, self.prior, self.start
                ).argmax(axis=1)
            return pa.array(topics, mask=topics < 0)

        return arrow_udf(predict_topic, "int")(_feature_indices(features_col))


def _compute_sufficient_stats(
    batches: Iterator[pa.RecordBatch],
    word_weights: np.ndarray,
    prior: np.ndarray,
    starts: list[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield expected topic counts per observed feature. Slot -2 sums log topic proportions; -1 counts documents."""
    (num_features, topics), initial_mixture = (
        word_weights.shape,
        starts[TaskContext.get().partitionId() % len(starts)],
    )
    stats = np.zeros((topics, num_features + 2))
    for _, feature_indices, mask in (
        padded for batch in batches for padded in _iter_padded_batches(batch["slots"])
    ):
        weights = word_weights[feature_indices]
        mixtures = _infer_topic_mixtures(weights, mask, prior, initial_mixture)
        topic_scores = (weights * _exp_digamma(mixtures)[:, None])[mask]
        used_indices = feature_indices[mask].astype(np.intp)
        for topic, probs in enumerate(
            (
                topic_scores
                / (topic_scores.sum(axis=1, keepdims=True) + _MIN_LIKELIHOOD)
            ).T
        ):
            stats[topic, :-2] += np.bincount(used_indices, probs, num_features)
        stats[:, -2] += (
            digamma(mixtures) - digamma(mixtures.sum(axis=1, keepdims=True))
        ).sum(axis=0)
        stats[:, -1] += len(mixtures)
    used_indices = np.flatnonzero(stats.any(axis=0))
    slot_ids = np.where(
        used_indices < num_features, used_indices, used_indices - num_features - 2
    )
    yield pa.record_batch(
        [slot_ids, *stats[:, used_indices]], ["slot", *_topic_column_names(topics)]
    )


def _topic_column_names(topics: int) -> list[str]:
    return [f"topic_{topic}" for topic in range(topics)]


def _update_prior(
    prior: np.ndarray, mean_log_proportions: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Apply a damped Newton step to the document-topic prior, provided the result stays positive."""
    if len(prior) == 1:
        return prior
    gradient = digamma(prior.sum()) - digamma(prior) + mean_log_proportions
    curvature = _trigamma(prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    updated_prior = prior + learning_rate * (gradient - correction) / curvature
    return updated_prior if (updated_prior > 0).all() else prior


def _sample_initial_values(
    spark: SparkSession, seed: int, num_samples: int
) -> np.ndarray:
    """Sample gamma-distributed initial values with the same random generator as Spark ML."""
    distributions = spark._jvm.breeze.stats.distributions
    commons_random = spark._jvm.org.apache.commons.math3.random
    basis = distributions.RandBasis(commons_random.MersenneTwister(seed))
    samples = distributions.Gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, basis
    ).sample(num_samples)
    return np.array(samples.mkString(" ").split(), float)


def fit_topics(
    docs_df: DataFrame, num_features: int, topics: int, passes: int, seed: int
) -> TopicModel:
    """Fit an LDA model to ``docs_df``. Each sparse ``features`` vector must have at least one non-zero entry.

    Every pass scans all documents and samples about the same number with replacement.
    """
    spark = docs_df.sparkSession
    indices_df = docs_df.select(_feature_indices("features").alias("slots"))
    topic_cols = _topic_column_names(topics)
    distribute_package(spark)
    rng = spark._jvm.java.util.Random(seed)
    partitions = range(indices_df.rdd.getNumPartitions())
    schema = ", ".join(["slot long", *(f"{name} double" for name in topic_cols)])
    counts = (
        _sample_initial_values(spark, rng.nextLong(), topics * num_features)
        .reshape(topics, num_features)
        .T.copy()
    )
    prior = np.full(topics, 1 / topics)
    num_updates = 0
    for _ in range(passes):
        sample_df = indices_df.sample(True, 1.0, rng.nextLong())
        if sample_df.isEmpty():
            continue
        base_seed, num_updates = rng.nextLong(), num_updates + 1
        starts = [
            _sample_initial_values(spark, base_seed + partition, topics)
            for partition in partitions
        ]
        compute_stats = partial(
            _compute_sufficient_stats,
            word_weights=_word_weights(counts),
            prior=prior,
            starts=starts,
        )
        stats_table = (
            sample_df.mapInArrow(compute_stats, schema)
            .groupBy("slot")
            .sum(*topic_cols)
            .toArrow()
        )
        slot_ids, *topic_sums = (column.to_numpy() for column in stats_table.columns)
        stats = np.zeros((num_features + 2, topics))
        stats[slot_ids] = np.column_stack(topic_sums)
        learning_rate = (_LEARNING_OFFSET + num_updates) ** -_LEARNING_DECAY
        counts = (1 - learning_rate) * counts + learning_rate * (
            stats[:-2] + _WORD_PRIOR
        )
        prior = _update_prior(prior, stats[-2] / stats[-1], learning_rate)
    return TopicModel(
        _word_weights(counts),
        prior,
        _sample_initial_values(spark, rng.nextLong(), topics),
    )
