"""Local rules: normalize demographics, clean text, reclassify severity and drop invalid records.

Duplicates are retained; the load step deduplicates by key.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    hour,
    length,
    lit,
    lower,
    month,
    nullif,
    when,
    year,
)

from casemill import schemas
from casemill.functions.complaints import (
    is_high_priority,
    keyword_severity,
    severity_level,
)
from casemill.functions.customers import normalize_demographics
from casemill.functions.dates import (
    day_name,
    timestamp_ntz_lit,
    parse_timestamp,
    whole_days_between,
)
from casemill.functions.text import clean_text, word_count
from casemill.operators.rows import evaluate_once
from casemill.operators.skew import join_many_to_one


def with_clean_text(complaints: DataFrame) -> DataFrame:
    """Clean ``complaint_text`` and add its length and word count."""
    return complaints.withColumn(
        "complaint_text", clean_text("complaint_text")
    ).withColumns(
        {
            "complaint_text_length": length("complaint_text"),
            "complaint_word_count": word_count("complaint_text"),
        }
    )


def with_assessed_severity(cleaned_df: DataFrame) -> DataFrame:
    """Derive ``severity`` from keywords in the cleaned text, falling back to the source value and then to Medium."""
    keyword_df = cleaned_df.withColumn("_lower", lower("complaint_text"))
    keyword_df = evaluate_once(keyword_df, "_keyword", keyword_severity(col("_lower")))
    assessed_severity = coalesce("_keyword", nullif("severity", lit("")), lit("Medium"))
    severity = col("severity")
    return (
        keyword_df.withColumns(
            {"severity": assessed_severity, "by_keyword": col("_keyword").isNotNull()}
        )
        .withColumns(
            {
                "severity_numeric": severity_level(severity),
                "is_high_priority": is_high_priority(severity),
            }
        )
        .drop("_lower", "_keyword")
    )


def with_parsed_date(complaints: DataFrame) -> DataFrame:
    """Parse ``complaint_date`` as a timestamp. Unparseable values become null."""
    return evaluate_once(
        complaints, "complaint_date", parse_timestamp("complaint_date")
    )


def with_calendar(parsed_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add calendar columns derived from the parsed ``complaint_date``, and the complaint's age at ``as_of``."""
    complaint_date = col("complaint_date")
    return parsed_df.withColumns(
        {
            "complaint_year": year(complaint_date),
            "complaint_month": month(complaint_date),
            "complaint_day_of_week": day_name(complaint_date),
            "complaint_hour": hour(complaint_date),
            "complaint_age_days": whole_days_between(
                complaint_date, timestamp_ntz_lit(as_of)
            ),
        }
    )


def enrich_complaints(complaints: DataFrame, as_of: datetime) -> DataFrame:
    """Apply all row-level rules without dropping any records."""
    return with_assessed_severity(
        with_clean_text(with_calendar(with_parsed_date(complaints), as_of))
    )


def transform_customers(customers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop customers with a null key and normalize demographics, passing through the ``keep`` columns."""
    valid_df = customers.where(col("customer_uuid").isNotNull())
    return valid_df.withColumns(normalize_demographics()).select(
        *keep, *schemas.LOCAL_CUSTOMERS.names
    )


def transform_complaints(
    complaints: DataFrame,
    customers: DataFrame,
    as_of: datetime,
    within: Sequence[str] = (),
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return enriched complaints that have a non-null key, a parseable date and a match in ``customers``.

    ``within`` adds columns to the join key, such as a file name, so the customer must come from the same delivery.
    If the complaints are expensive to scan, pass a narrow projection as ``keys`` for detecting skewed customer keys.
    """
    join_key = col("customer_uuid")
    if within:
        join_key = when(join_key.isNotNull(), array(*within, join_key))
    customer_keys = customers.select(join_key.alias("_customer")).distinct()
    keyed_df, profile_df = (
        df.withColumn("_customer", join_key) for df in (complaints, keys or complaints)
    )
    matched_df = join_many_to_one(
        keyed_df,
        customer_keys,
        "_customer",
        "left_semi",
        spread_by=["record_no"],
        profile=profile_df,
    )
    is_complete = col("complaint_uuid").isNotNull() & col("complaint_date").isNotNull()
    return (
        enrich_complaints(matched_df, as_of)
        .where(is_complete)
        .select(*within, *schemas.LOCAL_COMPLAINTS.names)
    )
