"""Reports computed directly from the feed, before it is loaded into the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from casemill.functions.aggregates import safe_divide, share_of_group
from casemill.functions.dates import parse_timestamp
from casemill.operators.rows import first_per_key
from casemill.reports.star import lowercase_columns
from casemill.sources.tables import Feed
from casemill.transforms import cloud, local


def severity_reclassification(raw_complaints: DataFrame) -> DataFrame:
    """Count complaints by reported and assessed severity to show how the keyword rules reclassify them."""
    complaints = raw_complaints.withColumn("reported_severity", col("severity"))
    return (
        local.with_assessed_severity(local.with_clean_text(complaints))
        .groupBy("reported_severity", col("severity").alias("assessed_severity"))
        .agg(count("*").alias("complaints"), count_if("by_keyword").alias("by_keyword"))
        .withColumn("share", share_of_group("complaints", "reported_severity"))
    )


def segment_channel_sentiment(feed: Feed, as_of: datetime) -> DataFrame:
    """Aggregate sentiment and urgency by customer segment and channel using the cloud transform rules."""
    # Score before deduplicating to keep the complaint text out of the shuffle.
    scored_complaints = cloud.with_sentiment(
        cloud.with_urgency(cloud.trim_fields(feed.complaints))
    ).select(
        "complaint_uuid",
        "record_no",
        "customer_uuid",
        *lowercase_columns("channel"),
        "sentiment",
        "urgency_score"
    )
    per_customer = (
        first_per_key(scored_complaints, ["complaint_uuid"], ["record_no"])
        .groupBy("customer_uuid", "channel")
        .agg(
            count("*").alias("own"),
            count_if(col("sentiment") == "Negative").alias("negative"),
            count_if(col("sentiment") == "Positive").alias("positive"),
            F.sum("urgency_score").alias("urgency"),
            count("urgency_score").alias("scored"),
        )
    )
    raw_customers = feed.customers.select(
        "customer_uuid", "record_no", "customer_type", "registration_date"
    )
    deduplicated = first_per_key(raw_customers, ["customer_uuid"], ["record_no"])
    customers = cloud.with_segment(
        deduplicated.withColumn(
            "registration_date", parse_timestamp("registration_date")
        ),
        as_of,
    )
    return (
        per_customer.join(customers, "customer_uuid")
        .groupBy("customer_segment", "channel")
        .agg(
            F.sum("own").alias("complaints"),
            count("*").alias("customers"),
            safe_divide(F.sum("negative"), F.sum("own")).alias("negative_share"),
            safe_divide(F.sum("positive"), F.sum("own")).alias("positive_share"),
            safe_divide(F.sum("urgency"), F.sum("scored")).alias("avg_urgency_score"),
        )
    )
