"""Aggregate expressions shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator)


def mean(column: Column | str) -> Column:
    """Return the mean of a decimal or integer column as a double.

    The sum is exact, so the result doesn't depend on partitioning. Unlike ``avg`` on a decimal
    column, the result is not limited to six decimal places.
    """
    return safe_divide(F.sum(column), count(column))


def share_of_group(count_col: str, *group_keys: str) -> Column:
    """Return ``count_col`` as a fraction of its total over rows with the same ``group_keys``."""
    return safe_divide(
        col(count_col), F.sum(count_col).over(Window.partitionBy(*group_keys))
    )
