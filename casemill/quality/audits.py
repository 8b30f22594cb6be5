"""Audits of the landed documents and the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    isnull,
    min_by,
    nullif,
    sha2,
    struct,
    when,
)

from casemill.functions.aggregates import total
from casemill.functions.dates import MICROS_PER_HOUR, micros_between
from casemill.operators.rows import union_all
from casemill.operators.skew import join_many_to_one
from casemill.quality.metrics import as_violations, compute_metrics
from casemill.reports.star import finished_resolutions, with_complaint
from casemill.session import materialize
from casemill.sources.documents import ENTITIES, parse_documents
from casemill.sources.tables import Warehouse

TOLERANCE_HOURS = 1

# Unique keys per warehouse table, and foreign keys as (table, column, referenced table).
UNIQUE_COLUMNS = {
    "severity_levels": ("severity_id", "severity_name", "severity_level"),
    "complaint_types": ("type_id", "type_name"),
    "customers": ("customer_id", "customer_uuid"),
    "complaints": ("complaint_id", "complaint_uuid"),
    "complaint_resolutions": ("resolution_id",),
}
FOREIGN_KEYS = (
    ("complaints", "customer_id", "customers"),
    ("complaints", "type_id", "complaint_types"),
    ("complaints", "severity_id", "severity_levels"),
    ("complaint_resolutions", "complaint_id", "complaints"),
)


def check_manifests(landed_df: DataFrame) -> DataFrame:
    """Compare each document's actual and declared record counts, and link duplicate files to their original."""
    declared_cols = [f"declared_{entity}" for entity in ENTITIES]
    sizes = [array_size(entity).cast("long").alias(entity) for entity in ENTITIES]
    digest = when(col("readable"), sha2("body", 256)).alias("digest")
    summary_df = parse_documents(landed_df).select(
        "file_name", "landed_at", "readable", *sizes, *declared_cols, digest
    )
    summary_df = materialize(summary_df, "file-summaries")

    earliest_file = min_by("file_name", struct("landed_at", "file_name")).alias(
        "original"
    )
    originals_df = summary_df.where("readable").groupBy("digest").agg(earliest_file)
    status = (
        when(~col("readable"), "unreadable")
        .when(
            isnull("declared_customers") | isnull("declared_complaints"), "undeclared"
        )
        .when(array(*declared_cols) != array(*ENTITIES), "mismatch")
        .otherwise("ok")
    )
    return join_many_to_one(
        summary_df, originals_df, "digest", "left", spread_by=["file_name"]
    ).select(
        "file_name",
        status.alias("verdict"),
        *ENTITIES,
        *declared_cols,
        nullif("original", "file_name").alias("copy_of"),
    )


def audit_resolution_hours(warehouse: Warehouse) -> DataFrame:
    """Return finished resolutions whose recorded hours or dates are missing or inconsistent."""
    resolutions_df = with_complaint(
        finished_resolutions(warehouse), warehouse, "complaint_date"
    )
    elapsed_us = micros_between(col("complaint_date"), col("resolution_date"))
    recorded_hours = col("resolution_time_hours")
    # Compare in whole microseconds so that a difference exactly equal to the tolerance passes.
    finding = (
        when(isnull("resolution_date"), "no_date")
        .when(elapsed_us < 0, "before_complaint")
        .when(recorded_hours.isNull(), "no_hours")
        .when(
            F.abs(recorded_hours * MICROS_PER_HOUR - elapsed_us)
            > TOLERANCE_HOURS * MICROS_PER_HOUR,
            "hours_differ",
        )
    )
    return resolutions_df.select(
        "resolution_id",
        "complaint_id",
        finding.alias("finding"),
        recorded_hours.alias("noted_hours"),
        (elapsed_us / MICROS_PER_HOUR).alias("actual_hours"),
    ).where(col("finding").isNotNull())


def integrity_violations(warehouse: Warehouse) -> DataFrame:
    """Count the rows violating each unique and foreign key constraint, which Parquet does not enforce."""

    def count_duplicates(table: str, column: str) -> DataFrame:
        return compute_metrics(
            table, warehouse.read(table), {}, **{f"unique:{column}": [column]}
        )

    def count_orphans(table: str, column: str, target: str) -> DataFrame:
        unmatched_df = (
            warehouse.read(table)
            .groupBy(column)
            .count()
            .join(warehouse.read(target), column, "left_anti")
        )
        return compute_metrics(
            table, unmatched_df, {f"foreign_key:{column}": total("count")}
        )

    unique_checks = [
        count_duplicates(table, column)
        for table, columns in UNIQUE_COLUMNS.items()
        for column in columns
    ]
    return as_violations(
        union_all(unique_checks + [count_orphans(*key) for key in FOREIGN_KEYS])
    )
