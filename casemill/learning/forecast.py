"""Forecast daily complaint volume per type as a recent level multiplied by weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    nullif,
    sqrt,
    try_divide,
    weekday,
    when,
)

from casemill.operators.series import fill_missing_days
from casemill.reports.volume import daily_counts

# Exponential decay half-lives, in days, for the per-type level and the weekly seasonality.
LEVEL_HALF_LIFE, PATTERN_HALF_LIFE = 28, 364

# Daily counts this many Poisson standard deviations above the weekday mean are capped as outliers.
_OUTLIER_DEVIATIONS = 3


def forecast_volume(
    complaints_df: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return ``forecast`` and ``actual`` for ``horizon_days`` from ``start_date``, per type seen before that date.

    Weekly seasonality is estimated across all types, and the level per type. The full history is used,
    with recent days weighted most. After aggregating to one count per type and day, all remaining
    work runs on that small table.
    """
    day = col("day")
    is_history = col("day") < start_date
    type_window = Window.partitionBy("type_id")
    weekday_window = Window.partitionBy("weekday")
    end_date = start_date + timedelta(days=horizon_days - 1)

    counts_df = (
        daily_counts(complaints_df)
        .where(day <= end_date)
        .withColumn("since", F.min(day).over(type_window))
    )
    series_df = fill_missing_days(
        counts_df.where(col("since") < start_date),
        "type_id",
        ["complaints"],
        col("since"),
        end_date,
    )

    def exp_weighted_sum(value: Column, half_life: int, window: WindowSpec) -> Column:
        return F.sum(
            when(
                is_history,
                value * F.pow(0.5, datediff(lit(start_date), day) / half_life),
            )
        ).over(window)

    def exp_weighted_mean(value: Column, window: WindowSpec) -> Column:
        is_observed = value.isNotNull().cast("int")
        return try_divide(
            *[
                exp_weighted_sum(term, PATTERN_HALF_LIFE, window)
                for term in (value, is_observed)
            ]
        )

    # Exclude zero-count days from the baseline, or one isolated old date would make every busy day an outlier.
    baseline = exp_weighted_mean(
        nullif("complaints", lit(0)), Window.partitionBy("type_id", "weekday")
    )
    outlier_cap = greatest(
        baseline + _OUTLIER_DEVIATIONS * sqrt(baseline) + 1, 1.5 * baseline
    )
    capped_df = series_df.withColumn("weekday", weekday(day)).withColumn(
        "calm", least("complaints", outlier_cap)
    )
    seasonal_df = capped_df.withColumn(
        "pattern", exp_weighted_mean(col("calm"), weekday_window)
    )

    level = try_divide(
        *[
            exp_weighted_sum(col(name), LEVEL_HALF_LIFE, type_window)
            for name in ("calm", "pattern")
        ]
    )
    forecast = coalesce(level, lit(0.0)) * coalesce(
        "pattern", avg("pattern").over(type_window), lit(0.0)
    )
    forecast_df = seasonal_df.select(
        "type_id", "day", col("complaints").alias("actual"), forecast.alias("forecast")
    )
    return forecast_df.where(~is_history)
