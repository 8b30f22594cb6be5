"""Complaint handling reports: work queue, backlog, status transitions, resolver metrics and resolution times."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    max_by,
    percentile_approx,
    product,
    struct,
)

from casemill.functions.aggregates import mean, share_of_group
from casemill.functions.complaints import is_finished, urgency_score
from casemill.functions.dates import (
    day_of,
    hours_between,
    timestamp_ntz_lit,
    whole_days_between,
)
from casemill.operators.ordered import with_previous
from casemill.operators.rows import join_null_safe, top
from casemill.operators.series import exact_median, fill_missing_days
from casemill.reports import star
from casemill.sources.tables import Warehouse

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def urgent_work_queue(warehouse: Warehouse, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most urgent unfinished complaints per region, using the latest resolution status."""
    latest_statuses = warehouse.resolutions.groupBy("complaint_id").agg(
        max_by("resolution_status", "resolution_id").alias("latest_status")
    )
    complaints_with_region = star.with_customer(
        warehouse.complaints, warehouse, *star.lowercase_columns("region")
    )
    enriched = star.with_severity(complaints_with_region, warehouse).join(
        latest_statuses, "complaint_id", "left"
    )
    cases = enriched.select(
        "region",
        "complaint_id",
        lower(coalesce("latest_status", "status", lit("open"))).alias("current_status"),
        urgency_score(col("severity_level"), col("priority")).alias("urgency_score"),
        "complaint_date",
    )
    order_by = [desc_nulls_last("urgency_score"), "complaint_date", "complaint_id"]
    queue = top(
        cases.where(~is_finished("current_status")),
        top_n,
        order_by,
        "place",
        per=["region"],
    )
    return queue.select("region", "place", *cases.columns[1:])


def _with_first_finish(warehouse: Warehouse) -> DataFrame:
    """Return complaints with an ``end`` column holding the date of their earliest finished resolution."""
    finish_dates = (
        star.finished_resolutions(warehouse)
        .groupBy("complaint_id")
        .agg(F.min("resolution_date").alias("end"))
    )
    return warehouse.complaints.join(finish_dates, "complaint_id", "left")


def open_backlog(warehouse: Warehouse, start_date: date, end_date: date) -> DataFrame:
    """Count opened, finished and outstanding complaints per day and severity, using the earliest finish date."""
    lower_bound = start_date - timedelta(days=1)
    upper_bound = end_date + timedelta(days=1)

    def build_event(day: Column, opened: int, finished: int) -> Column:
        # Clamp out-of-range events to the day before or after the reporting period.
        clamped = greatest(least(day, lit(upper_bound)), lit(lower_bound))
        return struct(
            clamped.alias("day"),
            lit(opened).alias("opened"),
            lit(finished).alias("finished"),
        )

    open_date = day_of("complaint_date")
    close_date = greatest(coalesce(day_of("end"), lit(upper_bound)), open_date)
    daily_counts = (
        _with_first_finish(warehouse)
        .select(
            "severity_id",
            inline(array(build_event(open_date, 1, 0), build_event(close_date, 0, 1))),
        )
        .groupBy("severity_id", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("finished").alias("finished"))
    )
    backlog = F.sum(col("opened") - col("finished")).over(
        Window.partitionBy("severity_id").orderBy("day")
    )
    gap_filled = fill_missing_days(
        daily_counts, "severity_id", ["opened", "finished"], lower_bound, upper_bound
    )
    daily_backlog = gap_filled.select(
        "day", "severity_id", "opened", "finished", backlog.alias("backlog")
    )
    return daily_backlog.where(col("day").between(start_date, end_date))


def waiting_curve(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Compute a Kaplan-Meier curve per severity: the share ``still_waiting`` after ``days_waited`` whole days.

    Mean resolution times exclude open complaints, which are the slowest. This estimate counts an
    open complaint as ``at_risk`` up to its age at ``as_of``, at which point it is ``censored``.
    """
    cutoff = timestamp_ntz_lit(as_of)
    complaints = _with_first_finish(warehouse).where(col("complaint_date") <= cutoff)
    days_waited = greatest(
        whole_days_between(col("complaint_date"), least("end", cutoff)), lit(0)
    )
    finished_count = count_if(col("end") <= cutoff)
    daily_counts = complaints.groupBy(
        "severity_id", days_waited.alias("days_waited")
    ).agg(
        finished_count.alias("finished"),
        (count("*") - finished_count).alias("censored"),
    )
    severity_window = Window.partitionBy("severity_id")
    at_risk = F.sum(col("finished") + col("censored")).over(
        severity_window.orderBy(desc("days_waited"))
    )
    survival_probability = product(1 - col("finished") / col("at_risk")).over(
        severity_window.orderBy("days_waited")
    )
    return daily_counts.withColumn("at_risk", at_risk).withColumn(
        "still_waiting", survival_probability
    )


def status_transitions(resolutions: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of each resolution status transition."""
    status_history = resolutions.select(
        "complaint_id",
        "resolution_id",
        *star.lowercase_columns("resolution_status"),
        "created_at"
    )
    transitions = with_previous(
        status_history,
        ["complaint_id"],
        ["resolution_id"],
        ["resolution_status", "created_at"],
    )
    transition_stats = transitions.groupBy(
        col("previous.resolution_status").alias("from_status"),
        col("resolution_status").alias("to_status"),
    ).agg(
        count("*").alias("moves"),
        count_distinct("complaint_id").alias("complaints"),
        avg(hours_between(col("previous.created_at"), col("created_at"))).alias(
            "avg_hours"
        ),
    )
    share = share_of_group("moves", "from_status").alias("share")
    return transition_stats.select(
        "from_status", "to_status", "moves", "complaints", share, "avg_hours"
    )


def resolver_scorecard(resolutions: DataFrame) -> DataFrame:
    """Return finished and reopened counts, median resolution hours and mean satisfaction per resolver."""
    has_finished_status = is_finished("resolution_status")
    finished_resolutions = resolutions.where(has_finished_status).withColumn(
        "resolver", lower("resolver_name")
    )
    latest_open = (
        resolutions.where(~has_finished_status)
        .groupBy("complaint_id")
        .agg(F.max("resolution_id").alias("last_open"))
    )
    resolver_stats = (
        star.join_complaints(finished_resolutions, latest_open, "left")
        .groupBy("resolver")
        .agg(
            count("*").alias("finished_rows"),
            count_distinct("complaint_id").alias("complaints"),
            count_if(col("last_open") > col("resolution_id")).alias("reopened"),
            mean("customer_satisfaction_score").alias("avg_satisfaction"),
        )
    )
    medians = exact_median(finished_resolutions, "resolver", "resolution_time_hours")
    return join_null_safe(resolver_stats, medians, ["resolver"], "left").select(
        "resolver",
        "finished_rows",
        "complaints",
        "reopened",
        col("median").alias("median_hours"),
        "avg_satisfaction",
    )


def resolution_percentiles(warehouse: Warehouse) -> DataFrame:
    """Compute approximate percentiles of resolution hours per type and severity using mergeable sketches."""
    resolutions_with_hours = star.finished_resolutions(warehouse).where(
        isnotnull("resolution_time_hours")
    )
    hours = col("resolution_time_hours").cast("double")
    estimates = percentile_approx(
        hours, list(PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        star.with_complaint(resolutions_with_hours, warehouse, "type_id", "severity_id")
        .groupBy("type_id", "severity_id")
        .agg(
            count("*").alias("resolutions"),
            *[estimates[i].alias(name) for i, name in enumerate(PERCENTILES)]
        )
    )
