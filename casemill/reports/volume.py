"""Complaint volume reports: dashboard cube, hourly load, spike detection and rolling distinct customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    sequence,
    sqrt,
    trunc,
    unix_date,
    when,
)

from casemill.functions.aggregates import safe_divide, share_of_group
from casemill.functions.complaints import is_high_priority
from casemill.functions.dates import day_name, day_of
from casemill.reports.star import lowercase_columns, with_severity, with_type
from casemill.sources.tables import Warehouse

BASELINE_DAYS = 28
SPIKE_DEVIATIONS = 3
ROLLING_WINDOW_DAYS = 30

# Grouping ID bit added to a cube row's level when the dimension is rolled up.
CUBE_LEVELS = {"month": 8, "region": 4, "category": 2, "severity_name": 1}

# 2**13 HyperLogLog registers give a standard error of 1.1%.
_SKETCH_BITS = 13


def _with_subtotal(df: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice: once unchanged, and once with ``dimension`` set to null for its subtotal."""
    expanded = df.withColumn("_step", explode(lit([0, CUBE_LEVELS[dimension]])))
    dimension_value = when(col("_step") == 0, col(dimension))
    return expanded.withColumns(
        {dimension: dimension_value, "level": col("level") + col("_step")}
    )


def complaint_cube(warehouse: Warehouse) -> DataFrame:
    """Compute complaint counts, exact distinct customers and mean hours for all 16 grouping sets of four dimensions.

    A plain cube would shuffle each complaint 16 times to count distinct customers. Instead, subtotals
    are computed on monthly aggregates already partitioned by customer for the join, avoiding another shuffle.
    Each customer has one region, so customer counts are additive across regions and region is rolled up last.
    """
    month = trunc(day_of("complaint_date"), "month").alias("month")
    monthly = warehouse.complaints.groupBy(
        "customer_id", month, "type_id", "severity_id"
    ).agg(
        F.count("*").alias("complaints"),
        (F.sum("resolution_time_hours") * 100).cast("long").alias("hundredths"),
        F.count("resolution_time_hours").alias("timed"),
    )
    regions = warehouse.customers.select("customer_id", *lowercase_columns("region"))
    monthly_with_region = monthly.repartition("customer_id").join(
        regions, "customer_id"
    )
    df = with_severity(with_type(monthly_with_region, warehouse), warehouse).withColumn(
        "level", lit(0)
    )
    for dimension in ("month", "category", "severity_name"):
        df = _with_subtotal(df, dimension)

    keys = ["level", *CUBE_LEVELS]
    sums = [F.sum(name).alias(name) for name in ("complaints", "hundredths", "timed")]
    per_region = (
        df.groupBy("customer_id", *keys)
        .agg(*sums)
        .groupBy(*keys)
        .agg(*sums, F.count("*").alias("people"))
    )
    cube = (
        _with_subtotal(per_region, "region")
        .groupBy(*keys)
        .agg(*sums, F.sum("people").alias("customers"))
    )
    mean_hours = safe_divide(col("hundredths"), 100 * col("timed")).alias(
        "avg_resolution_hours"
    )
    return cube.select(*keys, "complaints", "customers", mean_hours)


def weekday_hour_load(warehouse: Warehouse) -> DataFrame:
    """Count complaints per channel, weekday and hour, with each time slot's share of the channel total."""
    weekday = day_name(col("complaint_date")).alias("day_of_week")
    return (
        with_severity(warehouse.complaints, warehouse, "left")
        .groupBy(
            *lowercase_columns("channel"), weekday, hour("complaint_date").alias("hour")
        )
        .agg(
            F.count("*").alias("complaints"),
            count_if(is_high_priority(col("severity_name"))).alias("high_priority"),
        )
        .withColumn("share_of_channel", share_of_group("complaints", "channel"))
    )


def daily_counts(complaints: DataFrame) -> DataFrame:
    """Count complaints per ``type_id`` and ``day``; days with no complaints are omitted."""
    return complaints.groupBy("type_id", day_of("complaint_date").alias("day")).agg(
        F.count("*").alias("complaints")
    )


def volume_spikes(complaints: DataFrame) -> DataFrame:
    """Find days when a type's count is more than three standard deviations above its mean for the previous 28 days.

    Days with no complaints add nothing to the sums, so no gap filling is needed. The comparison uses
    integer arithmetic, so rounding errors cannot misclassify a count that is exactly on the threshold.
    """
    count = col("complaints").cast("decimal(15,0)")
    baseline_window = (
        Window.partitionBy("type_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    total, sum_sq = (
        coalesce(F.sum(term).over(baseline_window), lit(0))
        for term in (count, count * count)
    )
    stats = daily_counts(complaints).withColumns(
        {"sum": total, "spread": BASELINE_DAYS * sum_sq - total * total}
    )

    earliest_date = complaints.select(F.min("complaint_date").cast("date")).scalar()
    scaled_deviation = BASELINE_DAYS * count - col("sum")
    is_spike = (scaled_deviation > 0) & (
        scaled_deviation * scaled_deviation > SPIKE_DEVIATIONS**2 * col("spread")
    )
    return stats.where(
        is_spike & (datediff("day", earliest_date) >= BASELINE_DAYS)
    ).select(
        "type_id",
        "day",
        "complaints",
        (col("sum").cast("double") / BASELINE_DAYS).alias("baseline_mean"),
        (sqrt("spread") / BASELINE_DAYS).alias("baseline_sd"),
    )


def rolling_complainants(complaints: DataFrame) -> DataFrame:
    """Count complaints and approximate distinct customers per type and day over a trailing 30-day window.

    Each day's HyperLogLog sketch is built once, then merged into every window that contains that day.
    """
    daily = complaints.groupBy(
        "type_id", day_of("complaint_date").alias("own_day")
    ).agg(
        F.count("*").alias("own"),
        hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
    )
    windows = daily.withColumn(
        "day",
        explode(sequence("own_day", date_add("own_day", ROLLING_WINDOW_DAYS - 1))),
    )
    merged = windows.groupBy("type_id", "day").agg(
        F.sum("own").alias("complaints"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        F.max("own_day").alias("last_active"),
    )
    return merged.where(col("last_active") == col("day")).drop("last_active")
