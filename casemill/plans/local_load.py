"""Insert-only local load: add new records to the warehouse without updating existing rows.

Only missing keys are inserted, so the load is idempotent: it can be rerun, or restarted after an
interruption, without losing or duplicating rows.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, md5, when

from casemill import files, schemas
from casemill.functions.aggregates import total
from casemill.functions.dates import timestamp_ntz_lit
from casemill.operators.rows import (
    first_per_key,
    generate_surrogate_keys,
    top,
    union_all,
)
from casemill.operators.skew import join_many_to_one, prefilter_by_batch_keys
from casemill.plans.archive import ARCHIVE_TABLES
from casemill.plans.runs import timed
from casemill.reports import local as local_reports
from casemill.reports.statistics import store_statistics
from casemill.session import run_concurrently
from casemill.sources.mock import mock_resolution_columns
from casemill.sources.store import Store, WriteResult
from casemill.sources.tables import Feed, Lookups, Warehouse

SAMPLED_COMPLAINTS = 100

TABLE_SCHEMAS = {
    "customers": schemas.STORED_CUSTOMERS,
    "complaints": schemas.STORED_COMPLAINTS,
    "complaint_resolutions": schemas.STORED_RESOLUTIONS,
}

# Columns populated from the feed, with the natural key first.
LOADED_COLUMNS = {
    "customers": tuple(schemas.SHORT_CUSTOMER.names),
    "complaints": (
        "complaint_uuid",
        "customer_id",
        "type_id",
        "severity_id",
        "complaint_text",
        "complaint_date",
    ),
}

Step = Callable[[], dict]


def add_missing_tables(store: Store, lookups: Lookups) -> None:
    """Create any of the five tables missing from the store. Lookup tables are seeded; the others start empty."""
    for table, schema in TABLE_SCHEMAS.items():
        store.declare(table, schema)
    missing_lookups = {
        table: df for table, df in lookups._asdict().items() if table not in store
    }
    run_concurrently(
        store.spark,
        *[partial(store.append, table, df) for table, df in missing_lookups.items()],
    )


def read_stored_lookups(store: Store) -> Lookups:
    """Read the lookup tables from the store."""
    return Lookups(*map(store.read, Lookups._fields))


def append_new(
    store: Store, table: str, df: DataFrame, as_of: datetime, keep: tuple[str, ...] = ()
) -> WriteResult:
    """Append ``df`` with new surrogate keys and a ``created_at`` timestamp.

    Complaints are sorted by date within each partition so that reports on recent days can skip most of each file.
    """
    if table == "complaints":
        df = df.sortWithinPartitions("complaint_date")
    key = schemas.SURROGATE_KEYS[table]
    new_rows = df.withColumns(
        {
            key: generate_surrogate_keys(above=store.highest_id(key)),
            "created_at": timestamp_ntz_lit(as_of),
        }
    )
    return store.append(table, new_rows, keep)


def is_complete(table: str) -> Column:
    """Return a predicate that is true when every column loaded into ``table`` is non-null."""
    return reduce(and_, map(isnotnull, LOADED_COLUMNS[table]))


def read_stored_keys(store: Store, table: str, batch: DataFrame) -> DataFrame:
    """Read the natural keys of ``table`` and its archive, prefiltered for the incoming ``batch``."""
    key = schemas.NATURAL_KEYS[table]
    keys = union_all(
        store.read(name).select(key)
        for name in (table, ARCHIVE_TABLES.get(table))
        if name in store
    )
    return prefilter_by_batch_keys(keys, batch, key)


def _insert_if_absent(
    store: Store, table: str, df: DataFrame, existing_keys: DataFrame, as_of: datetime
) -> dict:
    """Insert the first complete record for each key not in ``existing_keys``, counting all records in the same pass."""
    key, *value_columns = LOADED_COLUMNS[table]
    # Null the key of incomplete records so that deduplication collapses them into one row with their count.
    keyed = df.select(
        when(is_complete(table), col(key)).alias(key), *value_columns, "record_no"
    )
    deduplicated = first_per_key(keyed, [key], ["record_no"], records=count("*"))
    flagged = deduplicated.join(
        existing_keys.withColumn("is_stored", lit(True)), key, "left"
    )

    observation = Observation()
    dropped_count = total(when(isnull(key), col("records")))
    observed = flagged.observe(
        observation, total("records").alias("input"), dropped_count.alias("dropped")
    )
    inserted_count = append_new(
        store, table, observed.where(isnotnull(key) & isnull("is_stored")), as_of
    ).count
    counts = observation.get
    return {
        **counts,
        "inserted": inserted_count,
        "skipped": counts["input"] - counts["dropped"] - inserted_count,
    }


def load_customers(store: Store, customers: DataFrame, as_of: datetime) -> dict:
    """Insert transformed customers with new keys; return the input, dropped, inserted and skipped counts."""
    return _insert_if_absent(
        store,
        "customers",
        customers,
        read_stored_keys(store, "customers", customers),
        as_of,
    )


def load_complaints(
    store: Store, complaints: DataFrame, keys: DataFrame, as_of: datetime
) -> dict:
    """Insert transformed complaints with new keys; drop those with an unknown customer, type or severity.

    ``keys`` holds the UUIDs of the same rows and is cheap to scan.
    """
    customer_ids = store.read("customers").select("customer_uuid", "customer_id")
    joined = join_many_to_one(
        complaints,
        customer_ids,
        "customer_uuid",
        "left",
        spread_by=["record_no"],
        profile=keys,
    )
    enriched = (
        read_stored_lookups(store).with_ids(joined).fillna({"complaint_text": ""})
    )
    return _insert_if_absent(
        store,
        "complaints",
        enriched,
        read_stored_keys(store, "complaints", keys),
        as_of,
    )


def sample_unhandled_complaints(
    complaints: DataFrame, resolutions: DataFrame, sample_size: int = SAMPLED_COMPLAINTS
) -> DataFrame:
    """Return a deterministic hash-based sample of complaints with no resolution row, numbered in ``pick``."""
    handled_ids = resolutions.select("complaint_id").distinct()
    unhandled = complaints.select("complaint_id", "complaint_uuid").join(
        handled_ids, "complaint_id", "left_anti"
    )
    return top(
        unhandled.withColumn("lot", md5("complaint_uuid")),
        sample_size,
        ["lot", "complaint_id"],
        "pick",
    ).drop("lot")


def open_unhandled_complaints(
    store: Store, complaints: DataFrame, as_of: datetime, mock_outcomes: bool = False
) -> WriteResult:
    """Append an Open resolution row for each sampled complaint, or a demo outcome if ``mock_outcomes`` is set."""
    resolution_columns = (
        mock_resolution_columns(as_of)
        if mock_outcomes
        else {"resolution_status": lit("Open")}
    )
    sampled = sample_unhandled_complaints(
        complaints, store.read("complaint_resolutions")
    ).withColumns(resolution_columns)
    return append_new(
        store, "complaint_resolutions", sampled, as_of, keep=("complaint_uuid", "pick")
    )


def build_insert_steps(
    store: Store, feed: Feed, as_of: datetime, keys: DataFrame | None = None
) -> dict[str, Step]:
    """Build the load steps for a transformed feed, customers first.

    ``keys`` is a narrow copy of the complaints, for use when they are expensive to scan.
    """
    return {
        "customers": partial(load_customers, store, feed.customers, as_of),
        "complaints": partial(
            load_complaints, store, feed.complaints, keys or feed.complaints, as_of
        ),
    }


def run_steps(
    store: Store, steps: Mapping[str, Step], publish_each: bool = True
) -> dict:
    """Run load steps in order, publishing after each or only after the last, and return the load summary.

    The summary is saved under ``loads/`` in the store, with store statistics on success or the error on failure.
    """
    summary: dict = {}
    try:
        with timed(summary):
            for step_number, (name, step) in enumerate(steps.items(), 1):
                summary[name] = step()
                if publish_each or step_number == len(steps):
                    store.publish(action=f"load {name}")
            summary["statistics"] = (
                store_statistics(Warehouse(store.read)).first().asDict()
            )
    finally:
        summary["version"] = store.version
        folder = files.make_timestamped_path(
            store.spark, f"{store.root}/loads", summary["started_at"]
        )
        files.write_json(store.spark, f"{folder}/summary.json", summary)
    return summary


def publish_views(store: Store) -> None:
    """Register the store's detail and summary SQL views in the Spark session."""
    local_reports.publish_views(Warehouse(store.read))
