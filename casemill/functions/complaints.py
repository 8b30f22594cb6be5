"""Rules for complaints: severity, urgency, sentiment and handling status."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from casemill import vocabulary as V
from casemill.functions.text import contains_any, map_label


def keyword_severity(lowercase_text: Column) -> Column:
    """Return the highest severity with a keyword match in the lowercase text, or null if none matches."""
    return coalesce(
        *[
            when(contains_any(lowercase_text, keywords), severity)
            for severity, keywords in V.SEVERITY_KEYWORDS.items()
        ]
    )


def severity_level(severity: Column) -> Column:
    """Map a severity to a level from 1 (Critical) to 4 (Low), or null if there is no exact match."""
    return map_label(
        severity, {name: level for level, name in enumerate(V.SEVERITIES, 1)}
    )


def is_high_priority(severity: Column) -> Column:
    """Return whether the severity is exactly Critical or High. The result is never null."""
    return coalesce(severity.isin(*V.HIGH_PRIORITY), lit(False))


def urgency_score(level: Column, priority: Column) -> Column:
    """Score urgency from 1 to 16 (highest severity and priority). Out-of-range priorities are not clamped."""
    return (5 - level.cast("long")) * (5 - priority.cast("long"))


def sentiment(negative_count: Column, positive_count: Column) -> Column:
    """Classify sentiment as Negative or Positive by the higher keyword count, or Neutral on a tie."""
    return (
        when(negative_count > positive_count, "Negative")
        .when(positive_count > negative_count, "Positive")
        .otherwise("Neutral")
    )


def is_resolved(status: Column | str) -> Column:
    """Return whether the status is Resolved, ignoring case."""
    return lower(status) == "resolved"


def is_finished(status: Column | str) -> Column:
    """Return whether the status is Resolved or Closed, ignoring case."""
    return lower(status).isin("resolved", "closed")
