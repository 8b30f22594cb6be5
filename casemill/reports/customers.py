"""Customer reports: profiles, repeat complaints, demographics and sign-up cohorts.

Complaints are aggregated per customer before joining to customers, so shared accounts do not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    trunc,
    year,
)

from casemill.functions.aggregates import safe_divide, total
from casemill.functions.complaints import is_high_priority
from casemill.functions.dates import day_of
from casemill.operators.ordered import compute_lookback_stats
from casemill.operators.raking import rake
from casemill.reports.star import (
    finished_resolutions,
    lowercase_columns,
    with_complainant,
    with_severity,
)
from casemill.sources.tables import Warehouse

REPEAT_HOURS = 30 * 24


def complaint_profiles(warehouse: Warehouse) -> DataFrame:
    """Summarize complaint history and satisfaction per customer, including customers with no complaints."""
    score_column = "customer_satisfaction_score"
    score_totals = warehouse.resolutions.groupBy("complaint_id").agg(
        F.sum(score_column).alias("points"), count(score_column).alias("scores")
    )
    complaints = with_severity(warehouse.complaints, warehouse, "left").join(
        score_totals, "complaint_id", "left"
    )
    per_type = complaints.groupBy("customer_id", "type_id").agg(
        count("*").alias("complaints"),
        count_if(is_high_priority(col("severity_name"))).alias("high_priority"),
        count_if(isnull("scores")).alias("unhandled"),
        F.min("complaint_date").alias("first_complaint"),
        F.max("complaint_date").alias("last_complaint"),
        F.sum("points").alias("points"),
        F.sum("scores").alias("scores"),
    )
    count_columns = ["complaints", "high_priority", "unhandled"]
    per_customer = per_type.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.min("first_complaint").alias("first_complaint"),
        F.max("last_complaint").alias("last_complaint"),
        min_by("type_id", struct(-col("complaints"), "type_id")).alias("top_type_id"),
        safe_divide(F.sum("points"), F.sum("scores")).alias("avg_satisfaction"),
    )
    return (
        warehouse.customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .fillna(0, count_columns)
    )


def repeat_complaints(complaints: DataFrame) -> DataFrame:
    """Link each complaint to the previous one for the same customer and type, with a 30-day lookback count."""
    lookback_stats = compute_lookback_stats(
        complaints,
        ["customer_id", "type_id"],
        "complaint_date",
        "complaint_id",
        REPEAT_HOURS,
    )
    renamed = lookback_stats.withColumnsRenamed(
        {"previous_id": "previous_complaint_id", "recent": "prior_30_days"}
    )
    return renamed.withColumn("is_repeat", col("prior_30_days") > 0)


def demographic_rates(warehouse: Warehouse) -> DataFrame:
    """Compute complaints per 1000 customers and the per-account maximum by age group, gender and customer type."""
    per_customer = warehouse.complaints.groupBy("customer_id").agg(
        count("*").alias("own")
    )
    return (
        warehouse.customers.join(per_customer, "customer_id", "left")
        .groupBy(*lowercase_columns("age_group", "gender", "customer_type"))
        .agg(
            count("*").alias("customers"),
            count("own").alias("complainants"),
            total("own").alias("complaints"),
            safe_divide(1000 * total("own"), count("*")).alias("complaints_per_1000"),
            coalesce(F.max("own"), lit(0)).alias("largest_account"),
        )
    )


def signup_cohorts(warehouse: Warehouse) -> DataFrame:
    """Compute the share of each monthly cohort that complained in each month before or after sign-up."""
    registered = warehouse.customers.where(isnotnull("registration_date"))
    cohort_members = registered.select(
        "customer_id", trunc("registration_date", "month").alias("cohort")
    )
    month = trunc(day_of("complaint_date"), "month").alias("month")
    monthly_counts = warehouse.complaints.groupBy("customer_id", month).agg(
        count("*").alias("own")
    )
    months_since = (
        12 * (year("month") - year("cohort")) + F.month("month") - F.month("cohort")
    )
    cohort_activity = (
        monthly_counts.join(cohort_members, "customer_id")
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(count("*").alias("complainants"), F.sum("own").alias("complaints"))
    )
    cohort_sizes = cohort_members.groupBy("cohort").agg(count("*").alias("cohort_size"))
    share = safe_divide(col("complainants"), col("cohort_size")).alias("share")
    cohort_stats = cohort_activity.join(cohort_sizes, "cohort")
    return cohort_stats.select(
        "cohort", "months_since", "cohort_size", "complainants", "complaints", share
    )


def satisfaction_weights(warehouse: Warehouse) -> DataFrame:
    """Compute raking weights so survey responses match the demographic marginals of finished cases."""
    dimensions = ("region", "age_group", "customer_type")
    cell_counts = (
        with_complainant(
            finished_resolutions(warehouse), warehouse, *lowercase_columns(*dimensions)
        )
        .groupBy(*dimensions)
        .agg(
            count("*").alias("finished"),
            count("customer_satisfaction_score").alias("answers"),
        )
    )
    return rake(
        cell_counts.where(col("answers") > 0),
        dimensions,
        target="finished",
        sample="answers",
    )
