"""Operators for count data: gap filling for daily time series and exact medians."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(
    daily: DataFrame,
    key: str,
    count_columns: Sequence[str],
    start_date: date | Column,
    end_date: date | Column,
) -> DataFrame:
    """Return a row per key and ``day`` from ``start_date`` to ``end_date``, zero-filling counts on missing days.

    ``daily`` must have at most one row per key and day, all within the range. Each row is exploded
    across the gap before the next, which avoids a cross join with a calendar table.
    """
    window = Window.partitionBy(key).orderBy("day")
    day = col("day")
    fill_start = when(lag(day).over(window).isNull(), lit(start_date)).otherwise(day)
    fill_end = coalesce(date_sub(lead(day).over(window), 1), lit(end_date))
    exploded = daily.withColumn("_days", sequence(fill_start, fill_end)).withColumn(
        "_day", explode("_days")
    )
    filled_counts = [
        when(col("_day") == day, col(name)).otherwise(0).alias(name)
        for name in count_columns
    ]
    return exploded.select(key, col("_day").alias("day"), *filled_counts)


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each key's non-null values.

    Intended for low-cardinality values, such as those rounded to hundredths. Rows are first aggregated
    into a histogram, so a task sorts only a key's distinct values. Keys with only nulls are omitted.
    """
    histogram = (
        df.where(col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(count("*").alias("_rows"))
    )
    window = Window.partitionBy(key).orderBy(value_col)
    cumulative = histogram.withColumns(
        {
            "_through": F.sum("_rows").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_all": F.sum("_rows").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    # The midpoint falls either within one histogram bin or exactly on the boundary between two.
    median_bins = cumulative.where(
        col("_all").between(2 * (col("_through") - col("_rows")), 2 * col("_through"))
    )
    return median_bins.groupBy(key).agg(
        ((F.min(value_col) + F.max(value_col)).cast("double") / 2).alias("median")
    )
