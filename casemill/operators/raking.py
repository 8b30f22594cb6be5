"""Raking of sample weights to known margins, using Newton's method with conjugate gradients.

Each log weight is a sum of one effect per label. Cells are never collected to the driver: each step
sends a vector of effects to the executors and collects one sum per label. Unlike Newton's method,
iterative proportional fitting converges slowly when a very large cell, such as a shared account, has
labels that few other cells share.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from casemill.operators.rows import literal_array
from casemill.operators.skew import join_many_to_one
from casemill.session import materialize, scratch_tables

MAX_NEWTON_STEPS = 200
MAX_GRADIENT_STEPS = 200

# The preconditioner inverts a dense block for this many of the largest labels and uses diagonal scaling for the rest.
DEFAULT_BLOCK_LABELS = 512

# Shifting one dimension's effects up and another's down leaves the weights unchanged, so some eigenvalues are 0.
_MIN_EIGENVALUE = 1e-13
# Conjugate gradient stopping criteria: relative error reduction, and the floating-point rounding threshold.
_GRADIENT_PROGRESS, _ROUNDING = 1e-8, 1e-14


class ConvergenceError(RuntimeError):
    """Raised when the weights do not converge within the iteration limit."""


class _Margins:
    """Marginal sums per label over ``cells``, whose ``_labels`` are indexed in descending order of size."""

    def __init__(
        self, cells: DataFrame, dimension_of_label: np.ndarray, block_labels: int
    ):
        self._cells = cells
        self._dimension_of_label = dimension_of_label
        self._dimensions = range(dimension_of_label.max() + 1)
        self._block = min(block_labels, len(dimension_of_label))

    def summed(self, effects: np.ndarray) -> Column:
        """Return a column that sums the ``effects`` of each cell's labels."""
        values = literal_array(effects.tolist(), "double")
        return aggregate("_labels", lit(0.0), lambda acc, label: acc + values[label])

    def largest_change(self, effects: np.ndarray) -> float:
        """Return an upper bound on the absolute value of :meth:`summed` across all cells."""
        by_dimension = [
            effects[self._dimension_of_label == dimension]
            for dimension in self._dimensions
        ]
        return max(sum(map(np.max, by_dimension)), -sum(map(np.min, by_dimension)))

    def solve(self, weight: Column, residual: Column) -> np.ndarray:
        """Solve for effects such that ``weight`` times their sum has the same margins as ``residual``."""
        cg_residual, precondition = self._right_side_and_preconditioner(
            weight, residual
        )
        effects = np.zeros(len(cg_residual))
        direction = preconditioned = precondition(cg_residual)
        norm_sq = initial_norm_sq = cg_residual @ direction
        for _ in range(MAX_GRADIENT_STEPS):
            if (
                norm_sq <= _GRADIENT_PROGRESS * initial_norm_sq
                or np.abs(preconditioned).max() <= _ROUNDING
            ):
                break
            hessian_product = self._per_label(weight * self.summed(direction))
            if (curvature := direction @ hessian_product) <= 0:
                break
            effects = effects + norm_sq / curvature * direction
            cg_residual = cg_residual - norm_sq / curvature * hessian_product
            preconditioned = precondition(cg_residual)
            previous_norm_sq = norm_sq
            norm_sq = cg_residual @ preconditioned
            direction = preconditioned + norm_sq / previous_norm_sq * direction
        return effects

    def _per_label(self, value: Column) -> np.ndarray:
        exploded = self._cells.select(value.alias("value"), "_labels").withColumn(
            "label", explode("_labels")
        )
        labels, sums = exploded.groupBy("label").sum("value").toArrow().columns
        return np.bincount(labels, sums, len(self._dimension_of_label))

    def _right_side_and_preconditioner(
        self, weight: Column, residual: Column
    ) -> tuple[np.ndarray, Callable]:
        labels = col("_labels")
        dimension_pairs = combinations_with_replacement(self._dimensions, 2)
        label_pairs = array(
            *[
                struct(labels[i].alias("a"), labels[j].alias("b"))
                for i, j in dimension_pairs
            ]
        )
        exploded = self._cells.select(
            weight.alias("weight"), residual.alias("residual"), inline(label_pairs)
        )
        matrix_entries = exploded.where(
            (col("a") == col("b")) | (greatest("a", "b") < self._block)
        )
        a, b, weights, residuals = map(
            np.asarray,
            matrix_entries.groupBy("a", "b")
            .sum("weight", "residual")
            .toArrow()
            .columns,
        )

        is_diagonal, block_size = a == b, self._block
        scales = np.bincount(a[is_diagonal], weights[is_diagonal]) ** -0.5
        matrix = np.eye(block_size)
        matrix[a[~is_diagonal], b[~is_diagonal]] = matrix[
            b[~is_diagonal], a[~is_diagonal]
        ] = (weights * scales[a] * scales[b])[~is_diagonal]
        eigenvalues, eigenvectors = np.linalg.eigh(matrix)
        eigenvalues[eigenvalues < _MIN_EIGENVALUE] = np.inf

        def precondition(margins: np.ndarray) -> np.ndarray:
            scaled = margins * scales
            scaled[:block_size] = eigenvectors @ (
                scaled[:block_size] @ eigenvectors / eigenvalues
            )
            return scaled * scales

        return np.bincount(a[is_diagonal], residuals[is_diagonal]), precondition


def _fit_weights(
    margins: _Margins, target: Column, sample: Column, tolerance: float
) -> Column:
    # Initialize with a least-squares fit to the per-cell log ratios, which is near the solution even for large ratios.
    effects = margins.solve(target, target * log(target / sample))
    for _ in range(MAX_NEWTON_STEPS):
        fitted = sample * exp(margins.summed(effects))
        step = margins.solve(fitted, target - fitted)
        max_change = margins.largest_change(step)
        effects = effects + step / max(1.0, max_change)
        if max_change <= tolerance:
            return exp(margins.summed(effects))
    raise ConvergenceError(f"no fit after {MAX_NEWTON_STEPS} steps")


def rake(
    cells: DataFrame,
    dimensions: Sequence[str],
    target: str,
    sample: str,
    tolerance: float = 1e-7,
    block_labels: int = DEFAULT_BLOCK_LABELS,
) -> DataFrame:
    """Add a ``weight`` column so weighted ``sample`` totals match ``target`` for every label of every dimension.

    ``cells`` must have one row per combination of labels, with both counts positive. Each weight is a
    product of one factor per label. Fitting stops once a step's relative change to every weight is within
    ``tolerance``; the remaining error is far smaller. ``block_labels`` affects only the number of Spark jobs.
    """
    spark = cells.sparkSession
    # Serialize labels as JSON so that nulls also get a usable join key.
    keys = {
        f"_key{i}": xxhash64(lit(i), to_json(struct(name)))
        for i, name in enumerate(dimensions)
    }
    with scratch_tables(spark) as save:
        keyed = indexed = save(cells.withColumns(keys))
        exploded = keyed.select(
            col(target).alias("size"),
            posexplode(array(*keys)).alias("dimension", "key"),
        )
        labels = (
            exploded.groupBy("dimension", "key")
            .agg(F.sum("size").alias("size"))
            .toArrow()
        )
        labels = labels.sort_by([("size", "descending"), ("key", "ascending")])
        if not len(labels):
            return cells.limit(0).withColumn("weight", lit(1.0))

        ranks = np.arange(len(labels), dtype=np.int32)
        label_indices = spark.createDataFrame(
            labels.select(["key"]).append_column("number", [ranks])
        )
        for key in keys:
            index_lookup = label_indices.toDF(key, f"{key}_number")
            indexed = join_many_to_one(
                indexed, index_lookup, key, spread_by=list(keys), profile=keyed
            )
        indexed = save(
            indexed.select(
                *cells.columns,
                array(*[f"{key}_number" for key in keys]).alias("_labels"),
            )
        )
        margins = _Margins(indexed, labels["dimension"].to_numpy(), block_labels)
        weight = _fit_weights(
            margins, col(target).cast("double"), col(sample).cast("double"), tolerance
        )
        return materialize(
            indexed.select(*cells.columns, weight.alias("weight")), "raked"
        )
