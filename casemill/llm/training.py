"""Shared classifier training utilities: bounded document sampling, sparse matrices and gradient descent."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct, xxhash64

from casemill.llm.arrays import lengths_to_offsets, to_list_array, ranges
from casemill.llm.tables import sanitize_text

SPARSE_ROW_SCHEMA = "struct<columns: array<int>, values: array<float>>"


def sample_ids(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of ``doc_id``."""
    return (
        df.dropna(subset="doc_id")
        .orderBy(xxhash64("doc_id"), *df.columns)
        .limit(max_rows)
    )


def with_texts(
    sample: DataFrame, documents: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Join each distinct row of ``sample`` to its document's ``text`` and ``extra_columns``.

    ``sample`` is broadcast, so its size must be bounded.
    """
    content = struct(
        sanitize_text("text").alias("text"),
        *[column.alias(name) for name, column in extra_columns.items()]
    )
    joined = documents.select("doc_id", content.alias("content")).join(
        broadcast(sample), "doc_id"
    )
    return (
        joined.groupBy(*sample.columns)
        .agg(F.min("content").alias("content"))
        .select(*sample.columns, "content.*")
    )


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: rows are stored contiguously, and row ``i`` has ``lengths[i]`` entries."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> "SparseRows":
        """Build a matrix from an Arrow struct array; the inverse of :meth:`to_arrow`."""
        columns, values = rows.flatten()
        return cls(
            columns.value_lengths().to_numpy(),
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert to an Arrow struct array matching ``SPARSE_ROW_SCHEMA``."""
        offsets = lengths_to_offsets(self.lengths)
        fields = [
            to_list_array(self.columns.astype(np.int32), offsets),
            to_list_array(self.values.astype(np.float32), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["columns", "values"])

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        entry_indices = ranges(
            lengths_to_offsets(self.lengths)[row_indices], self.lengths[row_indices]
        )
        return SparseRows(
            self.lengths[row_indices],
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = np.append(self.values * weights[self.columns], 0)
        return np.add.reduceat(products, lengths_to_offsets(self.lengths)[:-1]) * (
            self.lengths > 0
        )

    def weighted_sum(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the weighted sum of all rows as a dense vector."""
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, self.lengths),
            num_columns,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def optimize_with_adam(
    weights: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    num_steps: int,
    learning_rate: float,
    min_weight=-np.inf,
) -> np.ndarray:
    """Run ``num_steps`` of Adam and return the updated weights.

    The step size decays linearly from ``learning_rate`` towards 0. Weights are clipped to at least
    ``min_weight`` after each step.
    """
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - learning_rate * (1 - step / (num_steps + 1)) * direction,
            min_weight,
        )
    return weights
