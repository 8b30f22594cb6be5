"""A positive-unlabelled (PU) toxicity classifier, trained only on confirmed toxic documents and unlabelled text.

Unlabelled text is toxic at a known rate, the class prior. Its negative-class loss, minus the prior times
the same loss on the positive examples, therefore estimates the loss on clean text. A flexible model can
drive that estimate below zero by overfitting, so it is clamped at zero. See Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator" (NeurIPS 2017).

Features are words and word prefixes, which cover inflected and compound forms in any language. Spark sums
their values over a bounded sample and selects those significantly higher in the toxic examples. Values are
length-normalized, so the many rare words in one long toxic text contribute little. As in the adaptive lasso,
features with weak evidence are penalized more, so they are used only for examples that no stronger feature
explains. Weights are non-negative and a long text is scored by its most toxic passage, so benign words can
neither offset nor dilute toxic ones.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, least, lit, sqrt

from casemill.llm.arrays import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    count_pairs,
    hash_strings,
    splitmix64,
    ranges,
)
from casemill.llm.tasks import slice_batches, map_partitions, apply_text_udf
from casemill.llm.training import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    optimize_with_adam,
    sample_ids,
    sigmoid,
    with_texts,
)
from casemill.session import scratch_tables

TOXIC_ROWS, UNLABELLED_ROWS = 5_000, 15_000

_STEM_LENGTHS_BYTES = range(4, 11)
_SMOOTHING_WORDS, _PASSAGE_WORDS = 100, 400
# Feature selection thresholds: minimum number of positive examples, estimated precision and z-score.
_LEAST_EXAMPLES = 2
_LEAST_PRECISION = 0.5
_LEAST_EVIDENCE = 1.2
# Below this z-score, feature confidence scales with the cube of the z-score.
_SATURATION_THRESHOLD = 4
_STEPS, _STEP_SIZE, _PENALTY = 300, 0.3, 3e-6

_PUNCTUATION_TO_SPACE = np.array(
    [0x20 if chr(byte) in string.punctuation else byte for byte in range(256)], np.uint8
)
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"


def _tokenize_and_hash(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Tokenize ``texts``, returning the words and the vocabulary code and hash key of each word or prefix feature."""
    content, offsets = get_bytes_and_offsets(texts)
    words = Words.of(
        to_binary_array(_PUNCTUATION_TO_SPACE[content], offsets).view(pa.string())
    )
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION))
    content, offsets = get_bytes_and_offsets(normalized)
    codes = [np.arange(len(normalized))]
    keys = [hash_strings(normalized)]
    active_codes = codes[0]
    prefix_hashes = np.zeros(len(normalized), np.uint64)
    for position in range(_STEM_LENGTHS_BYTES[-1]):
        in_bounds = offsets[active_codes] + position < offsets[active_codes + 1]
        active_codes = active_codes[in_bounds]
        prefix_hashes = splitmix64(
            prefix_hashes[in_bounds] + content[offsets[active_codes] + position]
        )
        if position + 1 in _STEM_LENGTHS_BYTES:
            codes.append(active_codes)
            keys.append(prefix_hashes)
    return words, np.concatenate(codes), np.concatenate(keys).view(np.int64)


def _build_feature_matrix(
    words: Words, codes: np.ndarray, columns: np.ndarray, num_features: int
) -> SparseRows:
    """Compute each text's feature frequencies per 100 words, saturating at 1. Word ``codes[i]`` maps to ``columns[i]``."""
    features_per_word = np.bincount(codes, minlength=len(words.vocabulary))
    has_features = features_per_word[words.codes] > 0
    text_ids = words.owners[has_features]
    word_codes = words.codes[has_features]
    entries = ranges(
        lengths_to_offsets(features_per_word)[word_codes], features_per_word[word_codes]
    )
    entry_columns = columns[np.argsort(codes, kind="stable")][entries]
    text_ids, columns, counts = count_pairs(
        np.repeat(text_ids, features_per_word[word_codes]), entry_columns, num_features
    )
    frequencies = 100 * counts / (words.per_text[text_ids] + _SMOOTHING_WORDS)
    return SparseRows(
        np.bincount(text_ids, minlength=len(words.per_text)),
        columns,
        np.tanh(frequencies),
    )


def _split_into_passages(words: Words) -> tuple[Words, np.ndarray]:
    """Split texts into sliding windows with 50% overlap. Return the passages and each text's first passage index."""
    lengths = np.minimum(words.per_text, _PASSAGE_WORDS)
    stride = _PASSAGE_WORDS // 2
    last_starts = words.per_text - lengths
    counts = -(-last_starts // stride) + 1
    text_ids = np.repeat(np.arange(len(counts)), counts)
    window_indices = ranges(np.zeros_like(counts), counts)
    starts = lengths_to_offsets(words.per_text)[text_ids] + np.minimum(
        window_indices * stride, last_starts[text_ids]
    )
    codes = words.codes[ranges(starts, lengths[text_ids])]
    passage_ids = np.repeat(np.arange(len(text_ids)), lengths[text_ids])
    return (
        Words(words.vocabulary, codes, passage_ids, lengths[text_ids]),
        lengths_to_offsets(counts)[:-1],
    )


def _build_known_feature_matrix(
    words: Words, codes: np.ndarray, keys: np.ndarray, known_keys: np.ndarray
) -> SparseRows:
    columns = pc.index_in(keys, value_set=pa.array(known_keys)).fill_null(-1).to_numpy()
    return _build_feature_matrix(
        words, codes[columns >= 0], columns[columns >= 0], len(known_keys)
    )


def features(texts: pa.Array, known_keys: np.ndarray) -> SparseRows:
    """Return a sparse feature matrix with one row per text and one column per key in the sorted ``known_keys``."""
    return _build_known_feature_matrix(*_tokenize_and_hash(texts), known_keys)


def _aggregate_feature_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each feature's positive document frequency and its summed values in positive and unlabelled examples."""
    for batch in slice_batches(batches):
        words, codes, keys = _tokenize_and_hash(batch["text"])
        unique_keys, columns = np.unique(keys, return_inverse=True)
        matrix = _build_feature_matrix(words, codes, columns, len(unique_keys))
        is_positive = batch["confirmed"].to_numpy(zero_copy_only=False)
        doc_freqs = np.bincount(
            matrix.columns[np.repeat(is_positive, matrix.lengths)],
            minlength=len(unique_keys),
        )
        toxic, unlabelled = (
            matrix.weighted_sum(mask, len(unique_keys)).astype(float)
            for mask in (is_positive, ~is_positive)
        )
        yield {
            "key": unique_keys,
            "holders": doc_freqs,
            "toxic": toxic,
            "unlabelled": unlabelled,
        }


def _select_features(
    examples: DataFrame, toxic_rows: int, unlabelled_rows: int, prior: float
) -> pa.Table:
    """Select features overrepresented in positive examples, returning sorted ``key`` and ``trust`` (confidence).

    The sample size bounds the size of the collected result.
    """
    stats = map_partitions(
        examples,
        _aggregate_feature_stats,
        "key long, holders long, toxic double, unlabelled double",
    )
    totals = stats.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in ("holders", "toxic", "unlabelled")]
    )
    toxic_mean = col("toxic") / toxic_rows
    unlabelled_mean = col("unlabelled") / unlabelled_rows
    # Two-proportion z-score after the variance-stabilizing arcsine transform.
    z_score = (
        2
        * (asin(sqrt(toxic_mean)) - asin(sqrt(unlabelled_mean)))
        / (1 / toxic_rows + 1 / unlabelled_rows) ** 0.5
    )
    meets_precision = prior * toxic_mean >= _LEAST_PRECISION * unlabelled_mean
    is_selected = (
        (col("holders") >= _LEAST_EXAMPLES)
        & meets_precision
        & (z_score >= _LEAST_EVIDENCE)
    )
    confidence = least(z_score / _SATURATION_THRESHOLD, lit(1.0)) ** 3
    return (
        totals.where(is_selected)
        .select("key", confidence.alias("trust"))
        .toArrow()
        .sort_by("key")
    )


def compute_risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under sigmoid loss with respect to each example's margin."""
    scores = sigmoid(margins)
    positive_weights = is_positive * prior / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    return (
        (negative_weights * (negative_weights @ scores > 0) - positive_weights)
        * scores
        * (1 - scores)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with one weight for each of the sorted ``keys``."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        keys: np.ndarray,
        confidence: np.ndarray,
        matrix: SparseRows,
        is_positive: np.ndarray,
        prior: float,
    ) -> "ToxicityModel":
        """Minimize the non-negative risk plus an L1 penalty scaled by ``1 / confidence``. Drop zero-weight features."""
        matrix = matrix._replace(values=matrix.values * confidence[matrix.columns])

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            margin_gradients = compute_risk_gradients(
                matrix.times(params[:-1]) + params[-1], is_positive, prior
            )
            return np.append(
                matrix.weighted_sum(margin_gradients, len(keys)) + _PENALTY,
                margin_gradients.sum(),
            )

        initial_params, lower_bounds = (
            np.append(np.zeros(len(keys)), bias)
            for bias in (np.log(prior / (1 - prior)), -np.inf)
        )
        fitted_params = optimize_with_adam(
            initial_params, compute_gradient, _STEPS, _STEP_SIZE, lower_bounds
        )
        nonzero = np.flatnonzero(fitted_params[:-1])
        return cls(
            keys[nonzero],
            fitted_params[nonzero] * confidence[nonzero],
            float(fitted_params[-1]),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each text's passages."""
        words, codes, keys = _tokenize_and_hash(texts)
        passages, passage_offsets = _split_into_passages(words)
        margins = _build_known_feature_matrix(passages, codes, keys, self.keys).times(
            self.weights
        )
        return sigmoid(np.maximum.reduceat(margins, passage_offsets) + self.bias)

    def score(self, text: Column | str) -> Column:
        """Score each full text's toxicity from 0 to 1, without a shuffle. Null or empty text gets the lowest score."""
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double", text
        )


def fit_toxicity_model(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    toxic_rows: int = TOXIC_ROWS,
    unlabelled_rows: int = UNLABELLED_ROWS,
) -> ToxicityModel:
    """Train on up to ``toxic_rows`` documents from ``toxic_ids`` and ``unlabelled_rows`` sampled from all documents.

    ``prior`` is the assumed fraction of all documents that are toxic. Only ``doc_id`` and the full ``text``
    are read. Null and unmatched ids are ignored, and duplicate rows count once. If there are no positive
    examples, or the prior is 0 or 1, the model predicts the prior for every text.
    """
    toxic_sample = sample_ids(toxic_ids.select("doc_id"), toxic_rows).withColumn(
        "confirmed", lit(True)
    )
    unlabelled_sample = sample_ids(
        documents.select("doc_id"), unlabelled_rows
    ).withColumn("confirmed", lit(False))
    with scratch_tables(documents.sparkSession) as materialize:
        examples = materialize(
            with_texts(toxic_sample.union(unlabelled_sample), documents)
        )
        label_counts = dict(examples.groupBy("confirmed").count().collect())
        if len(label_counts) < 2 or not 0 < prior < 1:
            with np.errstate(divide="ignore"):
                return ToxicityModel(
                    np.zeros(0, np.int64),
                    np.zeros(0),
                    float(np.log(prior) - np.log1p(-prior)),
                )
        selected_features = _select_features(
            examples, label_counts[True], label_counts[False], prior
        )
        keys = selected_features["key"].to_numpy()
        confidence = selected_features["trust"].to_numpy()
        features_col = apply_text_udf(
            lambda texts: features(texts, keys).to_arrow(), SPARSE_ROW_SCHEMA, "text"
        )
        table = examples.select(
            "doc_id", "confirmed", features_col.alias("row")
        ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("confirmed", "ascending")])
    matrix = SparseRows.from_arrow(table["row"].combine_chunks())
    return ToxicityModel.fit(
        keys, confidence, matrix, table["confirmed"].to_numpy(), prior
    )
