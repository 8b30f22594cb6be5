"""Named queries that apply a single rule to the raw feed or build a customer view from it."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from casemill.functions.dates import is_unreadable
from casemill.session import materialize, new_folder
from casemill.sources.formats import write_rows
from casemill.sources.tables import Feed, read_repartitioned, read_table
from casemill.transforms import cloud, customers, local
from casemill.vocabulary import AS_OF

logger = logging.getLogger(__name__)


def clean_complaint_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each complaint's text using the local rules and add its length and word count."""
    return local.with_clean_text(
        read_repartitioned(spark, data_dir, "raw_complaints").select(
            "record_no", "complaint_text"
        )
    )


def parse_complaint_dates(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Parse complaint dates and add calendar columns and age. Unparseable dates become null and log a warning."""
    raw_dates = read_table(spark, data_dir, "raw_complaints").select(
        "record_no", "complaint_date"
    )
    path = new_folder(spark, "unreadable-dates")
    if invalid_count := write_rows(
        raw_dates.where(is_unreadable("complaint_date")), path, "parquet"
    )["rows"]:
        logger.warning(
            "%d complaint dates could not be read; they are listed in %s",
            invalid_count,
            path,
        )
    return local.with_calendar(local.with_parsed_date(raw_dates), as_of)


def classify_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify each complaint's severity from keywords in its text."""
    assessed_df = local.with_assessed_severity(
        local.with_clean_text(read_repartitioned(spark, data_dir, "raw_complaints"))
    )
    return assessed_df.select(
        "record_no", "severity", "by_keyword", "severity_numeric", "is_high_priority"
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each complaint Negative, Positive or Neutral using keyword lists."""
    scored_df = cloud.with_sentiment(
        read_repartitioned(spark, data_dir, "raw_complaints")
    )
    return scored_df.select(
        "record_no", "negative_words", "positive_words", "sentiment"
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the SCD Type 2 customer dimension."""
    return materialize(
        customers.history(read_table(spark, data_dir, "raw_customers")),
        "customer-history",
    )


def complaint_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw complaint with its customer's region and type as of the complaint's extract time."""
    feed = Feed.from_folder(spark, data_dir)
    return customers.join_customers_as_of_extract(feed.complaints, feed.customers)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer key to an identity cluster based on shared emails and phone numbers."""
    return customers.build_identity_clusters(
        read_table(spark, data_dir, "raw_customers")
    )
