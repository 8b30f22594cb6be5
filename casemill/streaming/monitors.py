"""Streaming jobs that maintain counts per day, extract or window.

Their state has one entry per period and group, not per record. The running aggregations therefore
need no watermark, and a late record updates its period no matter how old that period is.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
    window,
)

from casemill.functions.aggregates import mean, total
from casemill.functions.complaints import is_finished, is_high_priority, is_resolved
from casemill.functions.dates import day_of, hours, timestamp_ntz_lit, parse_timestamp
from casemill.operators.rows import union_all
from casemill.operators.skew import join_many_to_one, prefilter_by_batch_keys
from casemill.reports.star import lowercase_columns, with_severity
from casemill.session import scratch_tables, run_concurrently
from casemill.sources.store import Store
from casemill.sources.tables import Warehouse
from casemill.streaming.job import StreamJob
from casemill.transforms.local import with_parsed_date

DAILY_SUMMARY = "daily_summary"
EXTRACT_QUALITY = "extract_quality"
PRIORITY_WINDOWS = "high_priority_windows"
CLOSED_DAYS = "closed_days"
OPEN_DAYS = "open_days"
LATE_RECORDS = "late_records"

LATE_AFTER_HOURS = 48

_DAILY_METRICS = ("complaints", "high_priority", "finished")


def daily_summary(complaints: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain complaint counts, resolved counts and mean resolution hours per day and severity."""
    summary_df = (
        with_severity(complaints, warehouse, "left")
        .groupBy(day_of("complaint_date").alias("complaint_day"), "severity_name")
        .agg(
            count("*").alias("complaints"),
            count_if(is_resolved("status")).alias("resolved"),
            mean("resolution_time_hours").alias("avg_resolution_hours"),
        )
    )
    return StreamJob.summarising(summary_df, DAILY_SUMMARY)


def extract_quality(raw_complaints: DataFrame) -> StreamJob:
    """Maintain per-extract counts of missing keys, missing text, invalid dates, future dates and late records."""
    complaint_date = col("complaint_date")
    extracted_at = col("extracted_at")
    checks = {
        "missing_keys": isnull("complaint_uuid") | isnull("customer_uuid"),
        "missing_text": isnull("complaint_text"),
        "bad_dates": complaint_date.isNull(),
        "future_dates": complaint_date > extracted_at,
        "late_records": complaint_date < extracted_at - hours(LATE_AFTER_HOURS),
    }
    counts = [
        count("*").alias("records"),
        *[count_if(failed).alias(name) for name, failed in checks.items()],
    ]
    quality_df = with_parsed_date(raw_complaints).groupBy("extracted_at").agg(*counts)
    return StreamJob.summarising(quality_df, EXTRACT_QUALITY)


def _sum_window_counts(counts_df: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("high_priority", "critical")]
    return counts_df.groupBy("window_start", "window_end", "region").agg(*sums)


def high_priority_windows(complaints: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Count Critical and High complaints per region over 24-hour windows that slide every six hours.

    A stream-static join would shuffle the whole customer table for every batch. Instead, each
    micro-batch is joined and aggregated separately, and its counts are added to the stored totals.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        regions = prefilter_by_batch_keys(
            warehouse.customers.select("customer_id", *lowercase_columns("region")),
            batch_df,
            "customer_id",
        )
        joined_df = join_many_to_one(
            batch_df, regions, "customer_id", spread_by=["complaint_id"]
        )
        windowed_df = joined_df.withColumn(
            "window", window("complaint_date", "24 hours", "6 hours")
        ).select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "region",
            lit(1).alias("high_priority"),
            (col("severity_name") == "Critical").cast("int").alias("critical"),
        )
        existing_counts = (
            [store.read(PRIORITY_WINDOWS)] if PRIORITY_WINDOWS in store else []
        )
        store.replace(
            PRIORITY_WINDOWS,
            _sum_window_counts(union_all([windowed_df, *existing_counts])),
        )

    high_priority_df = with_severity(complaints, warehouse).where(
        is_high_priority(col("severity_name"))
    )
    return StreamJob(
        high_priority_df.select(
            "complaint_id", "customer_id", "complaint_date", "severity_name"
        ),
        process_batch,
    )


def finalize_daily_totals(
    raw_complaints: DataFrame, allowed_lateness_hours: int = LATE_AFTER_HOURS
) -> StreamJob:
    """Write each day's totals once, when the allowed lateness after its end has passed; quarantine late records.

    The watermark is tracked manually as the latest ``extracted_at`` seen. A Spark watermark on the complaint
    date would not work: one mistyped future date would close every day, and late records would be silently dropped.
    Records without a parseable date cannot be assigned to a day and are also quarantined.
    """
    closes_at = col("complaint_day").cast("timestamp_ntz") + hours(
        24 + allowed_lateness_hours
    )

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        watermark = datetime.fromisoformat(
            store.progress.get("clock", datetime.min.isoformat())
        )
        is_on_time = coalesce(
            greatest("extracted_at", timestamp_ntz_lit(watermark)) <= closes_at,
            lit(False),
        )
        batch_totals = batch_df.groupBy("complaint_day").agg(
            count_if(is_on_time).alias("complaints"),
            count_if(is_on_time & is_high_priority(col("severity"))).alias(
                "high_priority"
            ),
            count_if(is_on_time & is_finished("status")).alias("finished"),
            F.max("extracted_at").alias("newest"),
        )
        open_totals = [store.read(OPEN_DAYS)] if OPEN_DAYS in store else []
        with scratch_tables(store.spark) as save_scratch:
            append_late_records = partial(
                store.append, LATE_RECORDS, batch_df.where(~is_on_time)
            )
            batch_totals, _ = run_concurrently(
                store.spark, partial(save_scratch, batch_totals), append_late_records
            )
            watermark = batch_totals.agg(
                greatest(F.max("newest"), timestamp_ntz_lit(watermark))
            ).first()[0]
            by_day = union_all(
                [batch_totals.where(col("complaints") > 0), *open_totals]
            ).groupBy("complaint_day")
            totals = by_day.agg(*[total(name).alias(name) for name in _DAILY_METRICS])
            store.append(
                CLOSED_DAYS, totals.where(closes_at < timestamp_ntz_lit(watermark))
            )
            store.replace(
                OPEN_DAYS, totals.where(closes_at >= timestamp_ntz_lit(watermark))
            )
        store.progress["clock"] = watermark.isoformat()

    return StreamJob(
        raw_complaints.withColumn(
            "complaint_day", parse_timestamp("complaint_date").cast("date")
        ),
        process_batch,
    )


def get_daily_reconciliation(store: Store) -> DataFrame:
    """Return each day's state, totals and late record count from the :func:`finalize_daily_totals` tables."""
    combined_df = union_all(
        [
            store.read(CLOSED_DAYS),
            store.read(OPEN_DAYS).withColumn("is_open", lit(True)),
            store.read(LATE_RECORDS).select(
                "complaint_day", lit(1).alias("late_records")
            ),
        ]
    )
    state = (
        when(isnull("complaint_day"), "undated")
        .when(bool_or("is_open"), "open")
        .otherwise("closed")
    )
    counts = [total(name).alias(name) for name in (*_DAILY_METRICS, "late_records")]
    return combined_df.groupBy("complaint_day").agg(state.alias("state"), *counts)
