"""Cloud rules: deduplicate to each key's first record, clean it and add segment, urgency and sentiment.

Only duplicates are dropped; the load step quarantines incomplete and orphaned records. Results include
two counts over all records of each key, ``_copies`` and ``_unreadable_dates``, for the run metrics.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, hour, length, lit, lower, when

from casemill import schemas
from casemill import vocabulary as V
from casemill.functions import dates
from casemill.functions.complaints import sentiment, severity_level, urgency_score
from casemill.functions.customers import (
    clean_email,
    clean_name,
    clean_phone,
    customer_segment,
    email_domain,
    full_name,
)
from casemill.functions.text import (
    SEPARATORS,
    count_keyword_matches,
    normalize_whitespace,
    strip,
    word_count,
)
from casemill.operators.rows import first_per_key

DATE_FIELDS = {
    "customers": ("registration_date", "created_at"),
    "complaints": ("complaint_date", "created_at"),
}
QUALITY_COUNT_COLUMNS = ("_copies", "_unreadable_dates")

_TRIMMED_COLUMNS = ("complaint_text", "complaint_type", "severity", "status", "channel")


def with_segment(customers: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``tenure_days`` at ``as_of`` and ``customer_segment``. Requires a parsed ``registration_date``."""
    tenure = dates.whole_days_between(
        col("registration_date").cast("timestamp_ntz"), dates.timestamp_ntz_lit(as_of)
    )
    segment = customer_segment(col("customer_type"), col("tenure_days"))
    return customers.withColumn("tenure_days", tenure).withColumn(
        "customer_segment", segment
    )


def with_sentiment(complaints: DataFrame) -> DataFrame:
    """Add ``negative_words``, ``positive_words`` and the derived ``sentiment``. Missing text is Neutral."""
    text = col("_lower")
    keyword_counts = {
        "negative_words": count_keyword_matches(text, V.NEGATIVE_WORDS),
        "positive_words": count_keyword_matches(text, V.POSITIVE_WORDS),
    }
    return (
        complaints.withColumn("_lower", lower(coalesce("complaint_text", lit(""))))
        .withColumns(keyword_counts)
        .withColumn(
            "sentiment", sentiment(col("negative_words"), col("positive_words"))
        )
        .drop("_lower")
    )


def with_urgency(trimmed_df: DataFrame) -> DataFrame:
    """Add ``severity_score`` (4 for Critical down to 1 for Low, by exact match) and ``urgency_score``."""
    level = severity_level(col("severity"))
    return trimmed_df.withColumns(
        {
            "severity_score": 5 - level,
            "urgency_score": urgency_score(level, col("priority")),
        }
    )


def calendar_fields() -> dict[str, Column]:
    """Return the calendar expressions for a parsed ``complaint_date``, keyed by column name."""
    complaint_date = col("complaint_date")
    return {
        "complaint_day_of_week": dates.day_name(complaint_date),
        "complaint_month": dates.month_name(complaint_date),
        "complaint_hour": hour(complaint_date),
        "is_weekend": dates.is_weekend(complaint_date),
    }


def trim_fields(complaints: DataFrame) -> DataFrame:
    """Trim whitespace from the complaint text and the four categorical columns."""
    return complaints.withColumns(
        {name: strip(name, also=SEPARATORS) for name in _TRIMMED_COLUMNS}
    )


def with_scores(complaints: DataFrame) -> DataFrame:
    """Add text metrics, urgency, sentiment and calendar columns. Requires a parsed ``complaint_date``."""
    text = col("complaint_text")
    text_metrics = {
        "complaint_length": length(text),
        "word_count": word_count(normalize_whitespace(text)),
    }
    return with_sentiment(with_urgency(complaints)).withColumns(
        text_metrics | calendar_fields()
    )


def _deduplicate_and_parse_dates(
    df: DataFrame, keys: Sequence[str], date_cols: Sequence[str]
) -> DataFrame:
    """Return the first record per key with its dates parsed. The invalid date count includes dropped duplicates."""
    non_empty_count = sum(when(col(name) != "", 1).otherwise(0) for name in date_cols)
    parsed_df = df.withColumns(
        {"_given": non_empty_count}
        | {name: dates.parse_timestamp(name) for name in date_cols}
    )
    invalid_count = col("_given") - sum(
        col(name).isNotNull().cast("int") for name in date_cols
    )
    return first_per_key(
        parsed_df,
        keys,
        ["record_no"],
        _copies=count("*"),
        _unreadable_dates=F.sum(invalid_count),
    )


def transform_customers(
    customers: DataFrame, as_of: datetime, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``customer_uuid`` and the ``within`` columns, clean contact details and add a segment."""
    deduped_df = _deduplicate_and_parse_dates(
        customers.drop("extracted_at"),
        [*within, "customer_uuid"],
        DATE_FIELDS["customers"],
    )
    cleaned_df = deduped_df.withColumns(
        {
            "first_name": clean_name("first_name"),
            "last_name": clean_name("last_name"),
            "email": clean_email("email"),
            "phone": clean_phone("phone"),
        }
    ).withColumns(
        {
            "full_name": full_name("first_name", "last_name"),
            "email_domain": email_domain("email"),
        }
    )
    return with_segment(cleaned_df, as_of).select(
        *within, *schemas.CLOUD_CUSTOMERS.names, *QUALITY_COUNT_COLUMNS
    )


def transform_complaints(
    complaints: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on ``complaint_uuid`` and the ``within`` columns, trim strings and add text metrics and scores."""
    deduped_df = _deduplicate_and_parse_dates(
        complaints.drop("extracted_at"),
        [*within, "complaint_uuid"],
        DATE_FIELDS["complaints"],
    )
    return with_scores(trim_fields(deduped_df)).select(
        *within, *schemas.CLOUD_COMPLAINTS.names, *QUALITY_COUNT_COLUMNS
    )


def transform(
    entity: str, raw_df: DataFrame, as_of: datetime, within: Sequence[str] = ()
) -> DataFrame:
    """Dispatch to the ``customers`` or ``complaints`` transform, for jobs that handle both entities generically."""
    return (
        transform_customers(raw_df, as_of, within)
        if entity == "customers"
        else transform_complaints(raw_df, within)
    )
