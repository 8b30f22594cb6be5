"""Cloud views and their standard reports. Name and status comparisons are case-insensitive.

A cloud load persists derived columns such as segment, urgency and sentiment. For other warehouses,
they are computed here using the same rules.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    lit,
    lower,
)

from casemill.functions.aggregates import mean
from casemill.functions.complaints import is_resolved, urgency_score
from casemill.functions.customers import full_name
from casemill.functions.dates import day_of, timestamp_ntz_lit
from casemill.operators.skew import join_many_to_one
from casemill.reports.star import (
    join_complaints,
    lowercase_columns,
    with_complainant,
    with_customer,
    with_severity,
    with_type,
)
from casemill.sources.tables import Warehouse
from casemill.transforms.cloud import calendar_fields, with_segment, with_sentiment
from casemill.vocabulary import SEVERITIES

TREND_DAYS = 30

_CUSTOMER_COLUMNS = "customer_uuid full_name email customer_type customer_segment region age_group gender".split()


def _segmented_customers(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    if "customer_segment" in warehouse.customers.columns:
        return warehouse.customers
    return with_segment(warehouse.customers, as_of).withColumn(
        "full_name", full_name("first_name", "last_name")
    )


def _with_severity_and_urgency(
    complaints: DataFrame, warehouse: Warehouse
) -> DataFrame:
    if "urgency_score" in complaints.columns:
        return complaints
    enriched = with_severity(complaints, warehouse, "left").withColumnRenamed(
        "severity_name", "severity"
    )
    return enriched.withColumn(
        "urgency_score", urgency_score(col("severity_level"), col("priority"))
    )


def _with_type_name(complaints: DataFrame, warehouse: Warehouse) -> DataFrame:
    if "complaint_type" in complaints.columns:
        return complaints
    return with_type(complaints, warehouse, "left").withColumnRenamed(
        "type_name", "complaint_type"
    )


def analytics_view(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Enrich complaints with customer, segment, urgency, sentiment, calendar, resolution and age columns."""
    customers = _segmented_customers(warehouse, as_of).select(
        "customer_id", *_CUSTOMER_COLUMNS
    )
    complaints = warehouse.complaints.drop("customer_uuid")
    enriched = join_many_to_one(
        complaints, customers, "customer_id", spread_by=["complaint_id"]
    )
    enriched = _with_type_name(
        _with_severity_and_urgency(enriched, warehouse), warehouse
    )
    if "sentiment" not in enriched.columns:
        enriched = with_sentiment(enriched).withColumns(calendar_fields())

    resolution_columns = (
        "resolution_status",
        "resolution_date",
        "customer_satisfaction_score",
    )
    resolutions = warehouse.resolutions.select(
        "complaint_id", "resolution_id", *resolution_columns
    )
    day = day_of("complaint_date")
    return join_complaints(resolutions, enriched, "right").select(
        "complaint_id",
        "resolution_id",
        "complaint_uuid",
        "customer_id",
        *_CUSTOMER_COLUMNS,
        "complaint_type",
        "complaint_text",
        "severity",
        "severity_level",
        "priority",
        "urgency_score",
        "status",
        "channel",
        "sentiment",
        day.alias("complaint_date"),
        "complaint_day_of_week",
        "complaint_month",
        "is_weekend",
        "resolution_time_hours",
        *resolution_columns,
        datediff(lit(as_of.date()), day).alias("days_since_complaint"),
    )


def preview(detail_df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of the detail view to spot-check a load."""
    return detail_df.limit(num_rows)


def summary_view(warehouse: Warehouse) -> DataFrame:
    """Return daily severity counts, resolved counts, mean resolution hours and mean urgency, newest first."""
    severity = lower("severity")
    return (
        _with_severity_and_urgency(warehouse.complaints, warehouse)
        .groupBy(day_of("complaint_date").alias("complaint_day"))
        .agg(
            count("*").alias("total_complaints"),
            *[
                count_if(severity == name).alias(f"{name}_complaints")
                for name in map(str.lower, SEVERITIES)
            ],
            count_if(is_resolved("status")).alias("resolved_complaints"),
            mean("resolution_time_hours").alias("avg_resolution_hours"),
            mean("urgency_score").alias("avg_urgency_score"),
        )
        .orderBy(desc("complaint_day"))
    )


def publish_views(warehouse: Warehouse, as_of: datetime, prefix: str = "") -> None:
    """Offer ``complaint_analytics`` and ``complaint_summary``, after ``prefix``, to the session's SQL users."""
    analytics_view(warehouse, as_of).createOrReplaceTempView(
        f"{prefix}complaint_analytics"
    )
    summary_view(warehouse).createOrReplaceTempView(f"{prefix}complaint_summary")


def daily_trend(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the daily summary for days starting at most 30 days before ``as_of``."""
    cutoff = timestamp_ntz_lit(as_of - timedelta(days=TREND_DAYS))
    recent_summary = summary_view(
        warehouse.where(complaints=col("complaint_date") >= cutoff)
    )
    full_days = recent_summary.where(
        col("complaint_day").cast("timestamp_ntz") >= cutoff
    )
    return full_days.drop("medium_complaints", "low_complaints", "avg_urgency_score")


def resolved_types_by_volume(warehouse: Warehouse) -> DataFrame:
    """Count resolved resolution rows per complaint type, descending, with mean complaint-level resolution hours."""
    resolved = warehouse.resolutions.where(is_resolved("resolution_status")).select(
        "complaint_id", "resolution_id"
    )
    complaints = _with_type_name(
        with_customer(warehouse.complaints, warehouse), warehouse
    )
    return (
        join_complaints(
            resolved,
            complaints.select(
                "complaint_id", "complaint_type", "resolution_time_hours"
            ),
        )
        .groupBy("complaint_type")
        .agg(
            count("*").alias("complaint_count"),
            mean("resolution_time_hours").alias("avg_resolution_time"),
        )
        .orderBy(desc("complaint_count"), "complaint_type")
    )


def satisfaction_by_region(warehouse: Warehouse) -> DataFrame:
    """Return the mean satisfaction score and score count per region, highest mean first."""
    scored_resolutions = warehouse.resolutions.where(
        isnotnull("customer_satisfaction_score")
    )
    return (
        with_complainant(scored_resolutions, warehouse, *lowercase_columns("region"))
        .groupBy("region")
        .agg(
            mean("customer_satisfaction_score").alias("avg_satisfaction"),
            count("*").alias("total_complaints"),
        )
        .orderBy(desc("avg_satisfaction"), "region")
    )


def severity_counts(warehouse: Warehouse) -> DataFrame:
    """Count complaints per severity, highest count first. Unknown severities are grouped under null."""
    return (
        with_severity(warehouse.complaints, warehouse, "left")
        .groupBy(col("severity_name").alias("severity"))
        .agg(count("*").alias("complaint_count"))
        .orderBy(desc("complaint_count"), "severity")
    )
