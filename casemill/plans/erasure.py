"""Erase the PII of customers who request it, preserving all rows and totals.

Earlier versions of a store remain readable, so data cannot be erased in place. Instead, the job writes
a successor store that has no history and never contained the erased values; the old store must then be
retired. Tables are redacted based on their columns, so quarantine, log and archive tables are covered too.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, isnotnull, lit, lower, nullif, when

from casemill.operators.rows import union_all
from casemill.operators.skew import join_many_to_one
from casemill.plans.archive import ARCHIVE_TABLES
from casemill.reports.star import join_complaints, with_customer
from casemill.session import Saver, scratch_tables, run_concurrently
from casemill.sources.store import Store
from casemill.sources.tables import Warehouse

QUARANTINE_TABLE = "quarantine"
UNMATCHED_REQUESTS_TABLE = "unmatched_erasure_requests"

CONTACT_COLUMNS = ("first_name", "last_name", "email", "phone")
PII_COLUMNS = (
    *CONTACT_COLUMNS,
    "full_name",
    "email_domain",
    "complaint_text",
    "resolution_notes",
)

# Complaint text is never null in these tables, so erasure replaces it with an empty string.
_COMPLAINT_TABLES = ("complaints", ARCHIVE_TABLES["complaints"])


def _subject() -> Column:
    """Return the join key for erasure requests: the lowercased customer UUID, or null if it is empty."""
    return nullif(lower("customer_uuid"), lit("")).alias("_subject")


def _get_requested_subjects(requests: DataFrame) -> DataFrame:
    return requests.select(_subject()).dropna().distinct()


def _with_erased_flag(df: DataFrame, erased_keys: DataFrame) -> DataFrame:
    """Add an ``erased`` flag that is true for rows whose key is in the single-column ``erased_keys``."""
    (join_key,) = erased_keys.columns
    keyed = df.select("*", _subject()) if join_key == "_subject" else df
    joined = join_many_to_one(
        keyed,
        erased_keys.withColumn("erased", lit(True)),
        join_key,
        "left",
        spread_by=df.columns,
    )
    return joined.select(*df.columns, isnotnull("erased").alias("erased"))


def _find_keys_to_erase(
    store: Store, requests: DataFrame, materialize: Saver
) -> dict[str, DataFrame]:
    """Map each column that links a row to its customer to the keys to erase, with the most direct link first."""
    subjects = materialize(_get_requested_subjects(requests))
    customers = _with_erased_flag(
        store.read("customers").select("customer_id", "customer_uuid"), subjects
    )
    customer_ids = materialize(customers.where("erased").select("customer_id"))
    complaint_keys = union_all(
        store.read(table).select("complaint_id", "customer_id")
        for table in _COMPLAINT_TABLES
        if table in store
    )
    complaint_ids = materialize(
        _with_erased_flag(complaint_keys, customer_ids)
        .where("erased")
        .select("complaint_id")
    )
    return {
        "customer_uuid": subjects,
        "customer_id": customer_ids,
        "complaint_id": complaint_ids,
    }


def _copy_with_erasure(
    store: Store, successor: Store, table: str, erased_keys: dict[str, DataFrame]
) -> int:
    df = store.read(table)
    replacements = {
        name: "" if table in _COMPLAINT_TABLES else None
        for name in PII_COLUMNS
        if name in df.columns
    }
    join_key = next((column for column in erased_keys if column in df.columns), None)
    if not replacements or join_key is None or df.isEmpty():
        successor.replace(table, df)
        return 0
    observation = Observation()
    flagged = _with_erased_flag(df, erased_keys[join_key]).observe(
        observation, count_if("erased").alias("rows")
    )
    redacted_columns = {
        name: when(col("erased"), value).otherwise(col(name))
        for name, value in replacements.items()
    }
    successor.replace(table, flagged.withColumns(redacted_columns).drop("erased"))
    return observation.get["rows"]


def _find_unmatched_requests(
    store: Store, requests: DataFrame, subjects: DataFrame
) -> DataFrame:
    stored_subjects = union_all(
        df.select(_subject())
        for df in map(store.read, store)
        if "customer_uuid" in df.columns
    )
    matched_subjects = stored_subjects.distinct().join(
        subjects, "_subject", "left_semi"
    )
    keyed_requests = requests.select("request_id", "requested_at", _subject())
    return join_many_to_one(
        keyed_requests,
        matched_subjects,
        "_subject",
        "left_anti",
        spread_by=["request_id"],
    ).drop("_subject")


def erase(store: Store, requests: DataFrame, root: str) -> Store:
    """Copy the store to ``root``, redacting the names, contact details and free text of the requested customers.

    The successor's ``note`` records the number of redacted rows per table and the number of unmatched
    requests, whose IDs are written to a separate table. Erasure is idempotent.
    """
    successor = store.successor(root)
    tables = [table for table in store if table != UNMATCHED_REQUESTS_TABLE]
    with scratch_tables(store.spark) as materialize:
        erased_keys = _find_keys_to_erase(store, requests, materialize)
        report_job = partial(
            successor.replace,
            UNMATCHED_REQUESTS_TABLE,
            _find_unmatched_requests(store, requests, erased_keys["customer_uuid"]),
        )
        copy_jobs = [
            partial(_copy_with_erasure, store, successor, table, erased_keys)
            for table in tables
        ]
        unmatched, *erased_counts = run_concurrently(
            store.spark, report_job, *copy_jobs
        )
    successor.publish(
        action="erase",
        erased=dict(zip(tables, erased_counts)),
        unmatched_requests=unmatched.count,
    )
    return successor


def audit_remaining_pii(store: Store, requests: DataFrame) -> DataFrame:
    """Return the customer UUID, erasure flag and PII of every customer, complaint, resolution and quarantined record."""
    customers, complaints, resolutions = map(
        store.read, ("customers", "complaints", "complaint_resolutions")
    )
    complaints = with_customer(
        complaints, Warehouse(store.read), "customer_uuid", how="left"
    )
    resolutions = join_complaints(
        resolutions, complaints.select("complaint_id", "customer_uuid"), "left"
    )

    def select_audit_columns(
        table_name: str, df: DataFrame, id_column: str, *pii_exprs: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"{id_column} AS row_id",
            "customer_uuid",
            *pii_exprs,
        )

    audit_rows = union_all(
        [
            select_audit_columns(
                "customers", customers, "customer_id", *CONTACT_COLUMNS
            ),
            select_audit_columns(
                "complaints", complaints, "complaint_id", "complaint_text AS free_text"
            ),
            select_audit_columns(
                "resolutions",
                resolutions,
                "resolution_id",
                "resolution_notes AS free_text",
            ),
            select_audit_columns(
                QUARANTINE_TABLE,
                store.read(QUARANTINE_TABLE),
                "record_no",
                "complaint_text AS free_text",
            ),
        ]
    )
    flagged = _with_erased_flag(audit_rows, _get_requested_subjects(requests))
    return flagged.select(
        "table_name", "row_id", "customer_uuid", "erased", *CONTACT_COLUMNS, "free_text"
    )
