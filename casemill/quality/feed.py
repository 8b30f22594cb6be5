"""Audits of the raw feed: constraint violations, rejected records, conflicting duplicates and reconciliation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    sha2,
    unhex,
    when,
)

from casemill.functions.dates import hours_between, timestamp_ntz_lit
from casemill.functions.text import strip
from casemill.operators.rows import first_per_key, union_all
from casemill.operators.skew import join_many_to_one
from casemill.quality.metrics import as_violations, compute_metrics, orphaned_customers
from casemill.reports.star import with_customer, with_severity, with_type
from casemill.schemas import NATURAL_KEYS
from casemill.session import Saver
from casemill.sources.tables import Feed, Lookups, Warehouse
from casemill.transforms import local

# Local warehouse constraints: NOT NULL columns and maximum lengths in characters.
REQUIRED_COLUMNS = {
    "customers": ("customer_uuid", "age_group", "region", "customer_type", "gender"),
    "complaints": (
        "complaint_uuid",
        "customer_uuid",
        "complaint_text",
        "complaint_date",
    ),
}
MAX_LENGTHS = {
    "customers": {
        "customer_uuid": 36,
        "age_group": 10,
        "region": 20,
        "customer_type": 20,
        "gender": 30,
    },
    "complaints": {"complaint_uuid": 36, "customer_uuid": 36},
}

COMPARED_FIELDS = (
    "customer_uuid",
    "complaint_type",
    "complaint_text",
    "severity",
    "complaint_date",
    "status",
    "priority",
    "channel",
)


def _with_customer_flag(complaints: DataFrame, feed: Feed) -> DataFrame:
    """Add ``has_customer``: true if the complaint's customer exists in the feed, otherwise null."""
    customer_keys_df = (
        feed.customers.select("customer_uuid")
        .distinct()
        .withColumn("has_customer", lit(True))
    )
    return join_many_to_one(
        complaints,
        customer_keys_df,
        "customer_uuid",
        "left",
        spread_by=["record_no"],
        profile=feed.complaints,
    )


def _apply_load_transforms(complaints: DataFrame, lookups: Lookups) -> DataFrame:
    return lookups.with_ids(
        local.with_assessed_severity(
            local.with_clean_text(local.with_parsed_date(complaints))
        )
    )


def _count_column_violations(table: str, rows: DataFrame) -> DataFrame:
    key = NATURAL_KEYS[table]
    null_checks = {
        f"not_null:{name}": count_if(isnull(name)) for name in REQUIRED_COLUMNS[table]
    }
    length_checks = {
        f"max_length:{name}": count_if(length(name) > limit)
        for name, limit in MAX_LENGTHS[table].items()
    }
    duplicate_count_df = compute_metrics(
        table, rows.where(isnotnull(key)), {}, **{f"unique:{key}": [key]}
    )
    return compute_metrics(table, rows, null_checks | length_checks).unionByName(
        duplicate_count_df
    )


def count_constraint_violations(feed: Feed, lookups: Lookups) -> DataFrame:
    """Count the raw rows violating each warehouse constraint, which Parquet does not enforce."""
    joined_df = lookups.with_ids(_with_customer_flag(feed.complaints, feed))
    lookup_cols = {
        "customer_uuid": "has_customer",
        "complaint_type": "type_id",
        "severity": "severity_id",
    }
    fk_checks = {
        f"reference:{name}": count_if(isnull(lookup_col))
        for name, lookup_col in lookup_cols.items()
    }
    metrics_df = union_all(
        [
            *map(_count_column_violations, Feed._fields, feed),
            compute_metrics("complaints", joined_df, fk_checks),
        ]
    )
    return as_violations(metrics_df)


def rejected_complaints(feed: Feed, lookups: Lookups, materialize: Saver) -> DataFrame:
    """Return the raw complaints a local run into an empty store would reject, with the first applicable ``reason``."""
    # Maps each rejection reason to the column that is null when it applies, in order of precedence.
    reject_rules = {
        "missing_uuid": "complaint_uuid",
        "missing_customer": "customer_uuid",
        "bad_date": "complaint_date",
        "unknown_customer": "has_customer",
        "unknown_severity": "severity_id",
        "unknown_type": "type_id",
    }
    reject_reason = coalesce(
        *[when(isnull(column), reason) for reason, column in reject_rules.items()]
    )
    joined_df = _with_customer_flag(
        _apply_load_transforms(feed.complaints, lookups), feed
    )
    flagged_df = materialize(
        joined_df.select("record_no", "complaint_uuid", reject_reason.alias("reason"))
    )

    # Join on the unique record_no to avoid skew from a heavily duplicated complaint_uuid.
    accepted_df = (
        flagged_df.where(isnull("reason"))
        .groupBy("complaint_uuid")
        .agg(F.min("record_no").alias("record_no"))
    )
    rejected_df = (
        flagged_df.drop("complaint_uuid")
        .join(accepted_df, "record_no", "left_anti")
        .fillna({"reason": "duplicate"})
    )
    return feed.complaints.join(rejected_df, "record_no")


def orphan_customer_uuids(feed: Feed) -> DataFrame:
    """Return the customer keys that a complaint's first record references but that are missing from the feed."""
    complaints = feed.complaints.select(
        "complaint_uuid", "customer_uuid", "record_no", "extracted_at"
    )
    return orphaned_customers(
        first_per_key(complaints, ["complaint_uuid"], ["record_no"]),
        feed.customers,
        F.min("record_no").alias("first_record_no"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def find_early_arriving_complaints(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Return the complaints that daily loads drop only because their customer arrives in a later extract.

    These are the records a retry would insert: the first valid record of each complaint that is
    not already stored and has no valid record extracted at or after its customer's arrival.
    """
    stored_df = warehouse.customers.select(
        "customer_uuid", timestamp_ntz_lit(datetime.min).alias("extracted_at")
    )
    all_customers_df = stored_df.union(feed.customers.select(stored_df.columns))
    arrivals_df = all_customers_df.groupBy("customer_uuid").agg(
        F.min("extracted_at").alias("customer_arrived_at")
    )
    transformed_df = _apply_load_transforms(
        feed.complaints, Lookups(warehouse.severities, warehouse.types)
    )
    valid_df = transformed_df.dropna(
        subset=["complaint_uuid", "complaint_date", "type_id", "severity_id"]
    )
    records_df = valid_df.select(
        "record_no", "complaint_uuid", "customer_uuid", "extracted_at"
    )
    joined_df = join_many_to_one(
        records_df,
        arrivals_df,
        "customer_uuid",
        spread_by=["record_no"],
        profile=feed.complaints,
    )

    flagged_df = joined_df.withColumn(
        "ahead", col("customer_arrived_at") > col("extracted_at")
    )
    deduped_df = first_per_key(
        flagged_df, ["complaint_uuid"], ["ahead", "extracted_at", "record_no"]
    )
    dropped_df = deduped_df.where("ahead").join(
        warehouse.complaints, "complaint_uuid", "left_anti"
    )
    hours_ahead = hours_between(col("extracted_at"), col("customer_arrived_at")).alias(
        "hours_ahead"
    )
    return dropped_df.select(*records_df.columns, "customer_arrived_at", hours_ahead)


def conflicting_duplicates(raw_complaints: DataFrame) -> DataFrame:
    """Return the record count, distinct version count and conflicting fields for each duplicated complaint."""
    non_null_df = raw_complaints.where(col("complaint_uuid").isNotNull())
    hashed_df = non_null_df.withColumn(
        "complaint_text", unhex(sha2("complaint_text", 256))
    )
    versions_df = hashed_df.groupBy("complaint_uuid", *COMPARED_FIELDS).agg(
        count("*").alias("copies"),
        F.min("record_no").alias("first"),
        F.max("record_no").alias("last"),
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    summary_df = versions_df.groupBy("complaint_uuid").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        concat_ws(
            ",", *[when(has_conflict(name), name) for name in COMPARED_FIELDS]
        ).alias("differing_fields"),
        F.min("first").alias("first_record_no"),
        F.max("last").alias("last_record_no"),
    )
    return summary_df.where(col("copies") > 1)


def reconcile(raw_complaints: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compare each complaint's first feed record with the store: same, different, feed_only or store_only."""

    def build_match_key(type_col: str, severity_col: str) -> Column:
        return array(
            "customer_uuid", lower(strip(type_col)), lower(strip(severity_col))
        )

    non_null_df = raw_complaints.where(col("complaint_uuid").isNotNull())
    source_df = non_null_df.select(
        "complaint_uuid",
        "record_no",
        build_match_key("complaint_type", "severity").alias("sent"),
    )
    enriched_df = with_customer(
        warehouse.complaints, warehouse, "customer_uuid", how="left"
    )
    enriched_df = with_severity(
        with_type(enriched_df, warehouse, "left"), warehouse, "left"
    )
    target_df = enriched_df.select(
        "complaint_uuid",
        "complaint_id",
        build_match_key("type_name", "severity_name").alias("kept"),
    )
    state = (
        when(isnull("complaint_id"), "feed_only")
        .when(isnull("record_no"), "store_only")
        .when(col("sent") == col("kept"), "same")
        .otherwise("different")
    )
    joined_df = first_per_key(source_df, ["complaint_uuid"], ["record_no"]).join(
        target_df, "complaint_uuid", "full"
    )
    return joined_df.select(
        "complaint_uuid", state.alias("state"), "record_no", "complaint_id"
    )
