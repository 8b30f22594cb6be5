"""Merge the feed into stored tables. Unlike the insert-only loads, merges update existing rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from casemill.functions.dates import timestamp_ntz_lit
from casemill.functions.text import strip
from casemill.operators.rows import last_per_key, generate_surrogate_keys
from casemill.operators.skew import broadcast_lookup
from casemill.schemas import SURROGATE_KEYS
from casemill.sources.store import Store
from casemill.sources.tables import Feed
from casemill.transforms.local import transform_customers

DEMOGRAPHIC_COLUMNS = ("age_group", "region", "customer_type", "gender")
CHANGE_LOGS = {"customers": "customer_changes", "complaints": "status_changes"}


def merged_customers(
    target: DataFrame,
    raw_customers: DataFrame,
    as_of: datetime,
    id_high_water_mark: int = 0,
) -> DataFrame:
    """Upsert each customer's latest demographics into ``target`` and return it with an ``action`` column.

    New customers get surrogate keys greater than all existing keys and ``id_high_water_mark``.
    """
    latest = last_per_key(
        transform_customers(raw_customers), ["customer_uuid"], ["record_no"]
    )
    source = latest.select("customer_uuid", struct(*DEMOGRAPHIC_COLUMNS).alias("sent"))
    max_id = target.select(
        greatest(F.max("customer_id"), lit(id_high_water_mark))
    ).scalar()
    joined = target.join(source, "customer_uuid", "full").withColumn(
        "new_id", generate_surrogate_keys(above=max_id)
    )

    is_new = isnull("customer_id")
    is_changed = col("sent") != struct(*DEMOGRAPHIC_COLUMNS)
    updates = {name: coalesce(f"sent.{name}", name) for name in DEMOGRAPHIC_COLUMNS} | {
        "action": when(is_new, "inserted")
        .when(is_changed, "updated")
        .otherwise("unchanged"),
        "customer_id": coalesce("customer_id", "new_id"),
        "created_at": when(is_new, timestamp_ntz_lit(as_of)).otherwise(
            col("created_at")
        ),
    }
    return joined.withColumns(updates).select(*target.columns, "action")


def merge_statuses(target: DataFrame, raw_complaints: DataFrame) -> DataFrame:
    """Return the complaint table updated with the latest status from the feed, ignoring blank statuses.

    The audit columns ``previous_status``, ``changed`` and ``updated_at`` record the change to each row.
    """
    source = raw_complaints.select(
        "complaint_uuid", "record_no", "extracted_at", strip("status").alias("sent")
    )
    latest = last_per_key(
        source.where(col("sent") != ""), ["complaint_uuid"], ["record_no"]
    )
    is_changed = isnotnull("sent") & ~lower("sent").eqNullSafe(lower("status"))
    audit_columns = {
        "previous_status": col("status"),
        "changed": is_changed,
        "updated_at": when(is_changed, col("extracted_at")),
    }
    status = when(is_changed, col("sent")).otherwise(col("status"))
    merged = target.join(latest, "complaint_uuid", "left").withColumns(
        {**audit_columns, "status": status}
    )
    return merged.select(*target.columns, *audit_columns)


def save_merged(store: Store, table: str, merged: DataFrame) -> DataFrame:
    """Overwrite ``table`` with ``merged``, including its audit columns, then publish and return the written rows."""
    write_result = store.replace(table, merged)
    store.publish(action=f"merge {table}", rows=write_result.count)
    return write_result.rows


def _apply_changes(store: Store, table: str, changed_rows: DataFrame) -> int:
    log_result = store.append(CHANGE_LOGS[table], changed_rows)
    if log_result.count:
        target = store.read(table)
        key = SURROGATE_KEYS[table]
        unchanged_rows = target.join(
            broadcast_lookup(log_result.rows, key), key, "left_anti"
        )
        store.replace(
            table, log_result.rows.select(target.columns).unionByName(unchanged_rows)
        )
    return log_result.count


def merge_feed(store: Store, raw: Feed, as_of: datetime) -> dict[str, int]:
    """Apply the customer and status merges to a live store in one commit and return the changed row counts.

    Changed rows are appended to each table's change log. Tables with no changes are not rewritten.
    """
    customers = merged_customers(
        store.read("customers"), raw.customers, as_of, store.highest_id("customer_id")
    )
    complaints = merge_statuses(store.read("complaints"), raw.complaints)
    counts = {
        "customers": _apply_changes(
            store, "customers", customers.where(col("action") != "unchanged")
        ),
        "complaints": _apply_changes(store, "complaints", complaints.where("changed")),
    }
    store.publish(action="merge feed", **counts)
    return counts
