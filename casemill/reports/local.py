"""Local analytics views and the standard reports built on them. String comparisons are case-sensitive.

The detail view has one row per resolution, so reports on it count detail rows, not distinct complaints.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc

from casemill.functions.aggregates import mean, safe_divide
from casemill.functions.dates import day_of, hours_between, timestamp_ntz_lit
from casemill.operators.rows import top
from casemill.reports.star import (
    join_complaints,
    with_customer,
    with_severity,
    with_type,
)
from casemill.schemas import SHORT_CUSTOMER
from casemill.sources.tables import Warehouse
from casemill.vocabulary import HIGH_PRIORITY

TREND_DAYS = 30


def analytics_view(warehouse: Warehouse) -> DataFrame:
    """Return complaints with customer, type and severity: one row per resolution, or one if there is none."""
    resolution_cols = ("resolution_status", "resolution_date", "resolution_time_hours")
    complaints = warehouse.complaints.select(
        "complaint_id",
        "complaint_uuid",
        "customer_id",
        "type_id",
        "severity_id",
        "complaint_date",
    )
    enriched = with_severity(
        with_type(
            with_customer(complaints, warehouse, *SHORT_CUSTOMER.names), warehouse
        ),
        warehouse,
    )
    resolutions = warehouse.resolutions.select(
        "complaint_id", "resolution_id", *resolution_cols
    )
    return join_complaints(resolutions, enriched, "right").select(
        "complaint_id",
        "resolution_id",
        "complaint_uuid",
        *SHORT_CUSTOMER.names,
        col("type_name").alias("complaint_type"),
        col("category").alias("complaint_category"),
        "severity_name",
        "severity_level",
        "complaint_date",
        *resolution_cols,
        hours_between(col("complaint_date"), col("resolution_date")).alias(
            "actual_resolution_hours"
        ),
    )


def _summary_totals(detail: DataFrame) -> DataFrame:
    day = day_of("complaint_date").alias("complaint_day")
    return detail.groupBy(day, "region", "complaint_category", "severity_name").agg(
        count("*").alias("complaint_count"),
        mean("resolution_time_hours").alias("avg_resolution_hours"),
        F.sum("resolution_time_hours").alias("hours"),
        count("resolution_time_hours").alias("timed_lines"),
    )


def summary_view(detail: DataFrame) -> DataFrame:
    """Return row counts and mean resolution hours by day, region, category and severity, newest day first."""
    return (
        _summary_totals(detail)
        .drop("hours", "timed_lines")
        .orderBy(desc("complaint_day"))
    )


def publish_views(warehouse: Warehouse, prefix: str = "") -> None:
    """Offer ``complaint_analytics`` and ``complaint_summary``, after ``prefix``, to the session's SQL users."""
    detail = analytics_view(warehouse)
    detail.createOrReplaceTempView(f"{prefix}complaint_analytics")
    summary_view(detail).createOrReplaceTempView(f"{prefix}complaint_summary")


def resolved_by_severity_region(detail: DataFrame) -> DataFrame:
    """Return the count and mean hours of Resolved rows by region and severity, highest count first."""
    resolved = detail.where(col("resolution_status") == "Resolved")
    return (
        resolved.groupBy("region", "severity_name")
        .agg(
            count("*").alias("complaint_count"),
            mean("resolution_time_hours").alias("avg_resolution_time"),
        )
        .orderBy(desc("complaint_count"), "region", "severity_name")
    )


def top_types_by_customer_type(detail: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent pairs of customer type and complaint type."""
    pair_counts = detail.groupBy("customer_type", "complaint_type").agg(
        count("*").alias("complaint_count")
    )
    order_by = [
        desc("complaint_count"),
        asc_nulls_last("customer_type"),
        asc_nulls_last("complaint_type"),
    ]
    return top(pair_counts, limit, order_by, "place").select(
        "place", *pair_counts.columns
    )


def daily_trend(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Aggregate the summary by day for the last 30 days, newest first.

    ``total_complaints`` counts summary rows and ``avg_resolution_time`` is a mean of their means, so
    every group has equal weight. The weighted columns give the count and mean over the detail rows.
    """
    window_start = datetime.combine(as_of.date() - timedelta(days=TREND_DAYS), time.min)
    recent = _summary_totals(
        analytics_view(
            warehouse.only_complaints(
                col("complaint_date") >= timestamp_ntz_lit(window_start)
            )
        )
    )
    return (
        recent.groupBy("complaint_day")
        .agg(
            count("*").alias("total_complaints"),
            avg("avg_resolution_hours").alias("avg_resolution_time"),
            F.sum("complaint_count").alias("weighted_complaints"),
            safe_divide(F.sum("hours"), F.sum("timed_lines")).alias(
                "weighted_resolution_time"
            ),
        )
        .orderBy(desc("complaint_day"))
    )


def open_high_priority(detail: DataFrame) -> DataFrame:
    """Return Open or In Progress resolution rows of Critical or High complaints, oldest complaint first."""
    is_open_high_priority = col("severity_name").isin(*HIGH_PRIORITY) & col(
        "resolution_status"
    ).isin("Open", "In Progress")
    complaint_cols = (
        "complaint_uuid",
        "customer_type",
        "region",
        "complaint_type",
        "severity_name",
        "complaint_date",
    )
    filtered = detail.where(is_open_high_priority).select(
        "resolution_id", *complaint_cols, "resolution_status"
    )
    return filtered.orderBy("complaint_date", "resolution_id")
