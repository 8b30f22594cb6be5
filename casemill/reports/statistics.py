"""Warehouse statistics for post-load summaries and monitoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, lower

from casemill.functions.aggregates import mean
from casemill.operators.rows import combine_summaries, union_all
from casemill.sources.tables import Warehouse


def _compute_statistics(
    warehouse: Warehouse,
    region: Column,
    customer_type: Column,
    complaint_type: Column,
    severity: Column,
) -> DataFrame:
    return combine_summaries(
        warehouse.customers.agg(
            count("*").alias("total_customers"),
            count_distinct(region).alias("unique_regions"),
            count_distinct(customer_type).alias("unique_customer_types"),
        ),
        warehouse.complaints.agg(
            count("*").alias("total_complaints"),
            count_distinct(complaint_type).alias("unique_types"),
            count_distinct(severity).alias("unique_severities"),
            F.min("complaint_date").alias("earliest_date"),
            F.max("complaint_date").alias("latest_date"),
            mean("resolution_time_hours").alias("avg_complaint_hours"),
        ),
        warehouse.resolutions.agg(
            count("*").alias("total_resolutions"),
            count_if(col("resolution_status") == "Resolved").alias("resolved_count"),
            mean("resolution_time_hours").alias("avg_resolution_hours"),
            mean("customer_satisfaction_score").alias("avg_satisfaction"),
        ),
    )


def store_statistics(warehouse: Warehouse) -> DataFrame:
    """Return one row with row counts, distinct label counts, date range, and mean resolution time and satisfaction."""
    return _compute_statistics(
        warehouse, *map(col, ("region", "customer_type", "type_id", "severity_id"))
    )


def cloud_store_statistics(warehouse: Warehouse) -> DataFrame:
    """Return statistics for a cloud warehouse, ignoring case and including types and severities not in the lookups."""
    return _compute_statistics(
        warehouse,
        *map(lower, ("region", "customer_type", "complaint_type", "severity"))
    )


def freshness_and_volume(warehouse: Warehouse) -> DataFrame:
    """Return the row count and latest ``created_at`` of the customer and complaint tables."""
    return union_all(
        warehouse.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("record_count"),
            F.max("created_at").alias("last_update"),
        )
        for name in ("customers", "complaints")
    )
