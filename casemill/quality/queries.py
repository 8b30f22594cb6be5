"""Named data quality queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from casemill.files import write_json
from casemill.functions.aggregates import total
from casemill.operators.rows import union_all
from casemill.quality import audits, feed, metrics, profile
from casemill.schemas import NATURAL_KEYS
from casemill.session import materialize, new_folder, scratch_tables, run_concurrently
from casemill.sources.tables import (
    Feed,
    Lookups,
    Warehouse,
    read_repartitioned,
    read_table,
)
from casemill.transforms import cloud, local
from casemill.vocabulary import AS_OF


def local_quality_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count rows, missing values, duplicate keys, invalid labels and future dates after the local transform."""
    raw_feed = Feed.from_folder(spark, data_dir).spread()
    customers = local.transform_customers(raw_feed.customers)
    complaints = local.transform_complaints(
        raw_feed.complaints, raw_feed.customers, as_of
    )
    complaints = metrics.with_listed_type(
        complaints, read_table(spark, data_dir, "complaint_types")
    )
    tables = {
        "customers": (customers, metrics.local_customer_counts(customers)),
        "complaints": (complaints, metrics.local_complaint_counts(complaints, as_of)),
    }
    return union_all(
        metrics.compute_metrics(
            name, df, count_exprs, duplicate_uuids=[NATURAL_KEYS[name]]
        )
        for name, (df, count_exprs) in tables.items()
    )


def cloud_quality_report(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count rows, missing values, duplicate rows and orphaned complaints after the cloud transform.

    Also writes the report as JSON, including column types and a sample of orphaned keys.
    """
    raw_feed = Feed.from_folder(spark, data_dir)
    tables = {
        name: cloud.transform(name, df, as_of)
        for name, df in raw_feed._asdict().items()
    }
    dedup_counts = {"removed_duplicates": total(col("_copies") - 1)}
    metrics_df = union_all(
        metrics.compute_metrics(
            name,
            df,
            metrics.basic_counts(df) | dedup_counts,
            duplicates=metrics.row_fingerprint(df),
        )
        for name, df in tables.items()
    )
    orphans = feed.orphan_customer_uuids(raw_feed)
    metrics_df, orphans = run_concurrently(
        spark,
        partial(materialize, metrics_df, "metrics"),
        partial(materialize, orphans, "orphans"),
    )
    metrics_df = metrics_df.unionByName(
        metrics.compute_metrics(
            "complaints", orphans, {"orphaned_complaints": count("*")}
        )
    )
    report = {
        "metrics": [row.asDict() for row in metrics_df.collect()],
        "data_types": {
            name: metrics.get_column_types(df) for name, df in tables.items()
        },
        "orphaned_customer_uuids": metrics.get_orphan_examples(orphans),
    }
    write_json(spark, f"{new_folder(spark, 'quality')}/quality_report.json", report)
    return metrics_df


def orphan_customer_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer UUIDs referenced by complaints but missing from the customer feed."""
    return feed.orphan_customer_uuids(Feed.from_folder(spark, data_dir))


def rejected_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complaints a local load would reject to a quarantine table and return the rejection reasons."""
    raw_feed = Feed.from_folder(spark, data_dir).spread()
    with scratch_tables(spark) as scratch:
        rejected = materialize(
            feed.rejected_complaints(
                raw_feed, Lookups.from_folder(spark, data_dir), scratch
            ),
            "quarantine",
        )
    return rejected.select("record_no", "complaint_uuid", "customer_uuid", "reason")


def load_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the local warehouse's constraints in the raw feed."""
    return feed.count_constraint_violations(
        Feed.from_folder(spark, data_dir), Lookups.from_folder(spark, data_dir)
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate complaints and their conflicting fields."""
    return feed.conflicting_duplicates(read_table(spark, data_dir, "raw_complaints"))


def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaints that are missing from the feed or the warehouse, or that differ between them."""
    return feed.reconcile(
        read_table(spark, data_dir, "raw_complaints"),
        Warehouse.from_folder(spark, data_dir),
    )


def extract_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extract file against its manifest counts and flag duplicate deliveries."""
    return audits.check_manifests(read_repartitioned(spark, data_dir, "extract_files"))


def resolution_hours_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished resolutions whose recorded hours are missing or inconsistent with their dates."""
    return audits.audit_resolution_hours(Warehouse.from_folder(spark, data_dir))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's string columns: null count, empty count, max length and approximate distinct count."""
    table_names = ("raw_customers", "raw_complaints")
    return union_all(
        profile.profile_string_columns(name, read_repartitioned(spark, data_dir, name))
        for name in table_names
    )


def approx_frequent_complainants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts with the highest complaint volume in the feed (heavy hitters)."""
    return profile.frequent_complainants(read_table(spark, data_dir, "raw_complaints"))


def store_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse for duplicate keys and referential integrity violations."""
    return audits.integrity_violations(Warehouse.from_folder(spark, data_dir))


def complaints_ahead_of_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complaints dropped by daily loads solely because their customer arrives in a later extract."""
    raw_feed = Feed.from_folder(spark, data_dir).spread()
    return feed.find_early_arriving_complaints(
        raw_feed, Warehouse.from_folder(spark, data_dir)
    )


def extract_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift from the baseline distributions of type, severity, status and channel."""
    return profile.label_drift(read_table(spark, data_dir, "raw_complaints"))
