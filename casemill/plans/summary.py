"""Materialized local daily summary, refreshed incrementally by recomputing only the days affected by new rows.

A merge that changes customer regions does not mark any day as affected; rebuild the full summary afterwards.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from casemill.functions.dates import day_of, timestamp_ntz_lit
from casemill.operators.skew import restricted_to
from casemill.reports.local import analytics_view, summary_view
from casemill.sources.store import Store
from casemill.sources.tables import Warehouse

SUMMARY_TABLE = "daily_summary"


def _is_new(since: datetime) -> Column:
    return col("created_at") >= timestamp_ntz_lit(since)


def _build_summary(warehouse: Warehouse, refreshed: bool) -> DataFrame:
    summary_df = summary_view(analytics_view(warehouse)).withColumn(
        "refreshed", lit(refreshed)
    )
    return summary_df.repartition(
        summary_df.sparkSession.sparkContext.defaultParallelism, "complaint_day"
    )


def before(warehouse: Warehouse, cutoff: datetime) -> Warehouse:
    """Return the warehouse without the complaints and resolutions created at or after ``cutoff``."""
    is_old = isnull("created_at") | ~_is_new(cutoff)
    return warehouse.where(complaints=is_old, complaint_resolutions=is_old)


def save(store: Store, warehouse: Warehouse) -> None:
    """Write the full summary, partitioned by day."""
    summary_df = _build_summary(warehouse, refreshed=False)
    store.declare(SUMMARY_TABLE, summary_df.schema, partition_by="complaint_day")
    store.replace(SUMMARY_TABLE, summary_df)
    store.publish(action="save summary")


def find_affected_days(warehouse: Warehouse, since: datetime) -> list[date]:
    """Return the dates of complaints that were loaded, or received a resolution row, at or after ``since``."""
    updated_ids = (
        warehouse.resolutions.where(_is_new(since)).select("complaint_id").distinct()
    )
    updated_df = restricted_to(warehouse.complaints, updated_ids, "complaint_id").join(
        updated_ids, "complaint_id", "left_semi"
    )
    affected_df = warehouse.complaints.where(_is_new(since)).unionByName(updated_df)
    return sorted(
        day
        for (day,) in affected_df.select(day_of("complaint_date")).distinct().collect()
    )


def refresh(store: Store, warehouse: Warehouse, since: datetime) -> list[date]:
    """Overwrite the daily partitions affected at or after ``since``, regardless of age, and return their dates."""
    days = find_affected_days(warehouse, since)
    if days:
        # The lower bound lets Parquet skip older files; filtering on the list of days alone would not.
        lower_bound_filter = col("complaint_date") >= timestamp_ntz_lit(
            datetime.combine(days[0], time.min)
        )
        filtered_warehouse = warehouse.only_complaints(
            lower_bound_filter & day_of("complaint_date").isin(days)
        )
        store.replace(
            SUMMARY_TABLE,
            _build_summary(filtered_warehouse, refreshed=True),
            partitions=days,
        )
        store.publish(action="refresh summary", since=since, days=len(days))
    return days
