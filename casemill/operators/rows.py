"""DataFrame helpers for deduplication, ranking, surrogate keys, unions and joins."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn,
    aggregates: dict,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    extra_aggs = [value.alias(name) for name, value in aggregates.items()]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*value_columns), sort_key).alias("_row"), *extra_aggs
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns], *aggregates
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key, including null keys, plus per-key ``aggregates``.

    Partial aggregation means each task shuffles one row per key, regardless of the number of duplicates.
    """
    return _select_one_per_key(df, keys, order_by, min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the row with the highest ``order_by``."""
    return _select_one_per_key(df, keys, order_by, max_by, aggregates)


def top(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    rank_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, overall or ``per`` group, with a 1-based ``rank_col``.

    In both cases Spark limits each task to ``n`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    if per:
        return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, row_number)


def generate_surrogate_keys(above: Column | int = 0) -> Column:
    """Generate unique surrogate keys greater than ``above``.

    Keys are assigned per partition, so there is no shuffle but they have gaps. They are
    non-deterministic: write the result and reference the persisted keys.
    """
    return monotonically_increasing_id() + above + 1


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length, avoiding the per-element expressions that ``lit`` creates."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is not re-evaluated by downstream filters.

    Predicate pushdown inlines a projected expression into a filter once per reference. Wrapping it in
    a generator blocks the pushdown. The trade-off is that the column is computed even when it is
    unused.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
