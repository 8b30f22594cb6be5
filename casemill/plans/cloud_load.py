"""Cloud load: a full refresh of the warehouse that is atomic for readers."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, lower, pmod, when

from casemill import schemas
from casemill.functions.complaints import is_finished
from casemill.functions.dates import day_of, timestamp_ntz_lit
from casemill.operators.rows import first_per_key, generate_surrogate_keys
from casemill.operators.skew import join_many_to_one, broadcast_lookup
from casemill.reports.cloud import publish_views
from casemill.reports.statistics import cloud_store_statistics
from casemill.session import run_concurrently
from casemill.sources.mock import mock_resolution_hours, mock_satisfaction
from casemill.sources.store import Store, WriteResult
from casemill.sources.tables import Feed, Lookups, Warehouse

NUM_AGENTS = 10

# Rows with a null in any of these columns are rejected.
REQUIRED_COLUMNS = {
    "customers": ("customer_uuid", "first_name", "last_name", "email"),
    "complaints": (
        "complaint_uuid",
        "complaint_type",
        "complaint_text",
        "severity",
        "priority",
        "status",
        "complaint_date",
        "customer_id",
    ),
}
_MAX_DUPLICATE_EXAMPLES = 10
_TABLE_SCHEMAS = {
    "customers": schemas.CLOUD_STORED_CUSTOMERS,
    "complaints": schemas.CLOUD_STORED_COMPLAINTS,
}


class DuplicateKeyError(ValueError):
    """Raised when the rows being loaded contain duplicate UUIDs."""


def _require_unique_keys(store: Store, table: str) -> None:
    key = schemas.NATURAL_KEYS[table]
    duplicates = (
        store.read(table)
        .groupBy(key)
        .count()
        .where("count > 1")
        .orderBy(key)
        .take(_MAX_DUPLICATE_EXAMPLES)
    )
    if duplicates:
        raise DuplicateKeyError(
            f"the {table} repeat a {key}, such as {', '.join(repr(row[key]) for row in duplicates)}"
        )


def _load_or_reject(
    store: Store, table: str, rows: DataFrame, *file_order: str
) -> dict[str, int]:
    """Write complete rows to ``table`` with surrogate keys and the rest to ``rejected_<table>``, in one pass."""
    schema = _TABLE_SCHEMAS[table]
    surrogate_key = schemas.SURROGATE_KEYS[table]
    first_null_column = coalesce(
        *[when(isnull(name), name) for name in REQUIRED_COLUMNS[table]]
    )
    staged = rows.withColumns(
        {surrogate_key: generate_surrogate_keys(), "missing_value": first_null_column}
    )
    staged = schemas.conform_to_schema(
        staged, schema, keep=("record_no", "missing_value")
    )
    target_schemas = {
        table: schema,
        f"rejected_{table}": staged.drop(surrogate_key).schema,
    }
    target_table = when(isnull("missing_value"), table).otherwise(f"rejected_{table}")
    return store.append_split(staged, target_table, target_schemas, file_order)


def _with_lookup(
    rows: DataFrame, join_key: str, table: DataFrame, lookup_key: str, *columns: str
) -> DataFrame:
    """Add ``columns`` from a lookup table with a case-insensitive left join. Of multiple matches, use the lowest."""
    lookup = first_per_key(
        table.select(lower(lookup_key).alias("_name"), *columns), ["_name"], columns
    )
    return rows.join(
        broadcast_lookup(lookup, "*"), lower(join_key) == col("_name"), "left"
    ).drop("_name")


def _load_complaints(
    store: Store,
    complaints: DataFrame,
    complaint_keys: DataFrame,
    lookups: Lookups,
    resolution_hours: Column,
) -> dict:
    customer_ids = store.read("customers").select("customer_uuid", "customer_id")
    joined = join_many_to_one(
        complaints,
        customer_ids,
        "customer_uuid",
        "left",
        spread_by=["record_no"],
        profile=complaint_keys,
    )
    joined = _with_lookup(
        joined,
        "severity",
        lookups.severity_levels,
        "severity_name",
        "severity_level",
        "severity_id",
    )
    joined = _with_lookup(
        joined, "complaint_type", lookups.complaint_types, "type_name", "type_id"
    )
    staged = joined.withColumns(
        {
            "complaint_date": day_of("complaint_date"),
            "resolution_time_hours": resolution_hours,
        }
    )
    return _load_or_reject(store, "complaints", staged, "complaint_date")


def write_resolutions(
    store: Store, complaints: DataFrame, as_of: datetime, invent_scores: bool = False
) -> WriteResult:
    """Overwrite the resolutions table with one row per stored complaint that was already finished when loaded."""
    resolved = complaints.where(is_finished("status")).select(
        "complaint_id",
        "complaint_uuid",
        "resolution_time_hours",
        col("status").alias("resolution_status"),
        timestamp_ntz_lit(as_of).alias("resolution_date"),
        timestamp_ntz_lit(as_of).alias("created_at"),
        concat(lit("Agent_"), pmod("complaint_id", lit(NUM_AGENTS)) + 1).alias(
            "resolver_name"
        ),
        lit("Finished before it was loaded.").alias("resolution_notes"),
        (mock_satisfaction() if invent_scores else lit(None)).alias(
            "customer_satisfaction_score"
        ),
    )
    resolutions = resolved.withColumn(
        "resolution_id",
        generate_surrogate_keys(above=store.highest_id("resolution_id")),
    )
    return store.replace(
        "complaint_resolutions",
        schemas.conform_to_schema(resolutions, schemas.CLOUD_STORED_RESOLUTIONS),
    )


def replace_warehouse(
    store: Store,
    feed: Feed,
    complaint_keys: DataFrame,
    lookups: Lookups,
    as_of: datetime,
    mock_outcomes: bool = False,
) -> dict:
    """Replace all five tables with a transformed feed, publish the views and return counts and statistics.

    ``complaint_keys`` is a narrow projection of the complaints, used to detect skew. If the loaded rows
    contain duplicate UUIDs, :class:`DuplicateKeyError` is raised and nothing is published. Resolution hours
    come from the feed and satisfaction scores are null, unless ``mock_outcomes`` generates both for a demo.
    """
    store.clear()
    lookup_jobs = [
        partial(store.append, table, df) for table, df in lookups._asdict().items()
    ]
    counts = run_concurrently(
        store.spark,
        partial(_load_or_reject, store, "customers", feed.customers),
        *lookup_jobs,
    )[0]
    _require_unique_keys(store, "customers")
    resolution_hours = (
        mock_resolution_hours() if mock_outcomes else col("resolution_time_hours")
    )
    counts |= _load_complaints(
        store, feed.complaints, complaint_keys, lookups, resolution_hours
    )
    resolutions_job = partial(
        write_resolutions, store, store.read("complaints"), as_of, mock_outcomes
    )
    counts["resolutions"] = run_concurrently(
        store.spark, resolutions_job, partial(_require_unique_keys, store, "complaints")
    )[0].count
    store.publish(action="replace warehouse", **counts)

    warehouse = Warehouse(store.read)
    statistics, _ = run_concurrently(
        store.spark,
        cloud_store_statistics(warehouse).first,
        partial(publish_views, warehouse, as_of),
    )
    return {
        "counts": counts,
        "statistics": statistics.asDict(),
        "version": store.version,
    }
