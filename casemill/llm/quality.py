"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Each feature has a linear weight and a short vector of latent factors; two features interact through the inner
product of their vectors. The sum over all pairs equals half of ``(sum v x)^2 - sum (v x)^2``, so a document is
scored in time linear in its length. See Rendle, "Factorization machines" (ICDM 2010).

Features are computed in Spark tasks. The model is fitted on a bounded sample of labelled documents
and can then score any number of documents without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, lit

from casemill.llm.arrays import Words, count_pairs, hash_strings
from casemill.llm.tables import sanitize_text
from casemill.llm.tasks import apply_arrow_udf, slice_by_bytes
from casemill.llm.training import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    optimize_with_adam,
    sample_ids,
    sigmoid,
    with_texts,
)

MAX_TRAINING_ROWS = 10_000

# Feature matrix column order: structural statistics, hashed metadata, hashed words.
_FIRST_TAG, _FIRST_WORD, _WIDTH = 32, 2**10, 2**14

_RANK = 4
_STEPS, _STEP_ROWS, _STEP_SIZE = 300, 96, 0.1
_PENALTY = np.where(np.arange(_WIDTH) < _FIRST_TAG, 1e-5, 2e-3)

_OUTER_PUNCTUATION = ".,;:'\"()"

# Added to the word count in ratio denominators, because ratios from very short texts are noisy.
_SMOOTHING_WORDS = 5


def _extract_structural_features(
    texts: pa.Array, words: Words, term_counts: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return one row of statistics per text, each roughly in [0, 1]. The first is the constant bias term."""
    rows, codes, counts = term_counts
    smoothed_totals = words.per_text + _SMOOTHING_WORDS

    def smoothed_mean(word_values) -> np.ndarray:
        return (
            np.bincount(rows, counts * np.asarray(word_values)[codes], len(texts))
            / smoothed_totals
        )

    trimmed = pc.utf8_trim(words.vocabulary, _OUTER_PUNCTUATION)
    lengths = pc.utf8_length(trimmed).to_numpy()
    is_upper = pc.utf8_is_upper(trimmed).to_numpy(zero_copy_only=False)
    same_text = words.owners[1:] == words.owners[:-1]
    adjacent_repeats = np.bincount(
        words.owners[1:][same_text & (words.codes[1:] == words.codes[:-1])],
        minlength=len(texts),
    )
    bigrams = (words.codes[:-1].astype(np.int64) * len(trimmed) + words.codes[1:])[
        same_text
    ]
    bigram_rows, _, bigram_counts = count_pairs(
        words.owners[1:][same_text], bigrams, len(trimmed) ** 2
    )
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, rows, counts - 1)
    statistics = [
        np.ones(len(texts)),
        np.log1p(words.per_text) / 10,
        smoothed_mean(np.minimum(lengths, 20) / 10),
        smoothed_mean(lengths <= 3),
        smoothed_mean(is_upper & (lengths > 1)),
        smoothed_mean(pc.utf8_is_title(trimmed)),
        smoothed_mean(pc.invert(pc.utf8_is_alnum(trimmed))),
        smoothed_mean(pc.invert(pc.match_substring_regex(trimmed, r"[\pL\pN]"))),
        smoothed_mean(pc.utf8_is_numeric(trimmed)),
        smoothed_mean(pc.ends_with(words.vocabulary, ".")),
        np.minimum(pc.count_substring(texts, "\n").to_numpy() / smoothed_totals, 1),
        np.bincount(rows, counts - 1, len(texts)) / smoothed_totals,
        np.bincount(bigram_rows, bigram_counts - 1, len(texts)) / smoothed_totals,
        adjacent_repeats / smoothed_totals,
        max_word_repeats / smoothed_totals,
    ]
    return np.column_stack(statistics)


def features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a feature row from each text and its ``metadata`` tags. A row's word features have L2 norm at most 1."""
    words = Words.of(texts)
    term_counts = count_pairs(words.owners, words.codes, len(words.vocabulary))
    statistics = _extract_structural_features(texts, words, term_counts)

    def hash_to_columns(strings: pa.Array, start: int, end: int) -> np.ndarray:
        return start + (hash_strings(strings) % np.uint64(end - start)).astype(np.int64)

    buckets = hash_to_columns(pc.utf8_lower(words.vocabulary), _FIRST_WORD, _WIDTH)
    word_rows, word_columns, word_counts = count_pairs(
        words.owners, buckets[words.codes], _WIDTH
    )
    text_ids = np.repeat(
        np.arange(len(texts)), metadata.value_lengths().fill_null(0).to_numpy()
    )
    tag_rows, tag_columns, _ = count_pairs(
        text_ids, hash_to_columns(metadata.flatten(), _FIRST_TAG, _FIRST_WORD), _WIDTH
    )
    parts = [
        (*np.indices(statistics.shape).reshape(2, -1), statistics.ravel()),
        (tag_rows, tag_columns, np.ones(len(tag_rows))),
        (
            word_rows,
            word_columns,
            np.sqrt(word_counts / (words.per_text[word_rows] + _SMOOTHING_WORDS)),
        ),
    ]
    rows, columns, values = map(np.concatenate, zip(*parts))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.bincount(rows, minlength=len(texts)), columns[order], values[order]
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """Row 0 of ``weights`` holds the linear weights; each remaining row holds one latent factor per feature."""

    weights: np.ndarray

    def _margins_and_sums(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        linear, *sums = (rows.times(weights) for weights in self.weights)
        sum_of_squares = rows._replace(values=rows.values**2).times(
            (self.weights[1:] ** 2).sum(axis=0)
        )
        return linear + (np.square(sums).sum(axis=0) - sum_of_squares) / 2, np.array(
            sums
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self._margins_and_sums(rows)[0])

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to the weights."""
        margins, sums = self._margins_and_sums(rows)
        errors = (sigmoid(margins) - labels) / len(labels)
        num_features = self.weights.shape[1]
        grads = np.array(
            [
                rows.weighted_sum(row_weights, num_features)
                for row_weights in (errors, *(errors * sums))
            ]
        )
        grads[1:] -= self.weights[1:] * rows._replace(
            values=rows.values**2
        ).weighted_sum(errors, num_features)
        return grads

    @classmethod
    def fit(cls, rows: SparseRows, labels: np.ndarray) -> "FactorisationMachine":
        """Minimise the L2-regularised logistic loss on random mini-batches. With no rows, the model predicts 0.5."""
        rng = np.random.default_rng(0)
        weights = np.zeros((1 + _RANK, _WIDTH))
        if not len(labels):
            return cls(weights)
        weights[1:] = rng.normal(0, 0.05, (_RANK, _WIDTH))

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            batch = rng.integers(len(labels), size=_STEP_ROWS)
            return (
                cls(params).gradient(rows.take(batch), labels[batch])
                + _PENALTY * params
            )

        return cls(optimize_with_adam(weights, compute_gradient, _STEPS, _STEP_SIZE))

    def score(self, text: Column | str, metadata: Column | None = None) -> Column:
        """Return the probability that each full text is high quality. Null text is scored as an empty string."""
        return _map_features(
            lambda rows: pa.array(self.probabilities(rows)),
            "double",
            text,
            _compact_tags(metadata),
        )


def _compact_tags(metadata: Column | None) -> Column:
    return (
        lit(None).cast("array<string>") if metadata is None else array_compact(metadata)
    )


def _map_features(
    func, return_type: str, text: Column | str, metadata: Column | str
) -> Column:
    def apply_in_slices(texts: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(features(texts[span], tags[span])) for span in slice_by_bytes(texts)]
        )

    return apply_arrow_udf(apply_in_slices, return_type, sanitize_text(text), metadata)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Column | None = None,
    training_rows: int = MAX_TRAINING_ROWS,
) -> FactorisationMachine:
    """Fit a model of ``labels.quality`` (0 or 1) on the full ``text`` of at most ``training_rows`` labelled documents.

    ``metadata`` is an array of tags such as "type=pdf", computed from a document's columns; pass the same
    expression to :meth:`FactorisationMachine.score`. Null tags, labels other than 0 or 1 and labels with no
    matching document are ignored. Duplicate rows count once. Other columns are not used.
    """
    sample = sample_ids(
        labels.select("doc_id", "quality").where(col("quality").isin(0, 1)),
        training_rows,
    )
    examples = with_texts(sample, documents, metadata=_compact_tags(metadata))
    feature_row = _map_features(
        SparseRows.to_arrow, SPARSE_ROW_SCHEMA, "text", "metadata"
    )
    table = examples.select("doc_id", "quality", feature_row.alias("row")).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    return FactorisationMachine.fit(
        SparseRows.from_arrow(table["row"].combine_chunks()),
        table["quality"].to_numpy(),
    )
