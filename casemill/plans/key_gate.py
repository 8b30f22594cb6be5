"""Reject uploaded CSV pairs that contain duplicate keys, like a database unique constraint.

All pairs are processed in one job, but each is validated independently, as if loaded into an empty store.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from casemill.functions.aggregates import total
from casemill.functions.csv_text import has_valid_quoting
from casemill.operators.rows import union_all
from casemill.operators.skew import join_many_to_one
from casemill.schemas import NATURAL_KEYS
from casemill.session import Saver, scratch_tables, run_concurrently
from casemill.sources.store import Store
from casemill.sources.uploads import SCHEMAS_BY_ENTITY, upload_records

OUTCOMES = "upload_outcomes"
ERRORS = "upload_errors"

_DUPLICATE_COUNT_COLUMNS = [f"repeated_{entity}" for entity in SCHEMAS_BY_ENTITY]


def _is_readable() -> Column:
    csv_cols = (col(f"{entity}_csv") for entity in SCHEMAS_BY_ENTITY)
    return least(
        *[
            coalesce((csv_col != "") & has_valid_quoting(csv_col), lit(False))
            for csv_col in csv_cols
        ]
    )


def _extract_keyed_records(
    uploads: DataFrame, materialize: Saver
) -> dict[str, DataFrame]:
    """Return each entity's records with the natural key in ``uuid``, which is null for excluded records."""
    customer_key = concat(
        col("upload_id").cast("string"), lit(" "), "customer_uuid"
    ).alias("owner")
    parsed = [
        upload_records(uploads, entity)
        .drop("malformed", "record_text")
        .select("*", customer_key)
        for entity in SCHEMAS_BY_ENTITY
    ]
    customers, complaints = run_concurrently(
        uploads.sparkSession, *[partial(materialize, df) for df in parsed]
    )
    customer_lookup = (
        customers.select("owner").distinct().withColumn("has_customer", lit(True))
    )
    joined = join_many_to_one(
        complaints, customer_lookup, "owner", "left", spread_by=["position"]
    )
    return {
        "customers": customers.withColumn("uuid", col(NATURAL_KEYS["customers"])),
        "complaints": materialize(
            joined.withColumn(
                "uuid", when(col("has_customer"), col(NATURAL_KEYS["complaints"]))
            )
        ),
    }


def _compute_upload_statuses(
    uploads: DataFrame, key_violations: DataFrame
) -> DataFrame:
    def sum_if(condition: Column, value: Column) -> Column:
        return total(when(condition, value))

    record_count = col("records")
    violation_counts = key_violations.groupBy("upload_id").agg(
        sum_if(isnull("uuid"), record_count).alias("set_aside"),
        *[
            sum_if(isnotnull("uuid") & (col("entity") == e), record_count - 1).alias(
                f"repeated_{e}"
            )
            for e in SCHEMAS_BY_ENTITY
        ],
    )
    upload_stats = (
        uploads.select("upload_id", _is_readable().alias("readable"))
        .join(violation_counts, "upload_id", "left")
        .fillna(0)
    )
    status = (
        when(~col("readable"), "unreadable")
        .when(greatest(*_DUPLICATE_COUNT_COLUMNS) > 0, "refused")
        .otherwise("accepted")
    )
    counts = [
        when(col("readable"), col(name)).otherwise(0).alias(name)
        for name in ("set_aside", *_DUPLICATE_COUNT_COLUMNS)
    ]
    return upload_stats.select("upload_id", status.alias("status"), *counts)


def load_pairs_with_unique_keys(store: Store, uploads: DataFrame) -> DataFrame:
    """Append records from pairs without duplicate keys to ``store``; return every pair's status and counts.

    Malformed records, records without a UUID and complaints whose customer is not in the pair are
    excluded first. A pair with an unreadable file gets one error record; a rejected pair gets one per
    duplicate UUID. All writes are published in a single commit after every pair has been validated.
    """
    with scratch_tables(store.spark) as materialize:
        records = _extract_keyed_records(uploads, materialize)
        key_counts = (
            union_all(records.values())
            .groupBy("upload_id", "entity", "uuid")
            .agg(count("*").alias("records"))
        )
        key_violations = materialize(key_counts.where("uuid IS NULL OR records > 1"))
        statuses = materialize(_compute_upload_statuses(uploads, key_violations))

        def filter_by_upload_status(df: DataFrame, status: str) -> DataFrame:
            matching_uploads = statuses.where(col("status") == status).select(
                "upload_id", "status"
            )
            return join_many_to_one(
                df.dropna(subset="uuid"),
                matching_uploads,
                "upload_id",
                spread_by=["uuid"],
            )

        def append_accepted(entity: str) -> DataFrame:
            accepted = filter_by_upload_status(records[entity], "accepted").select(
                "upload_id", *SCHEMAS_BY_ENTITY[entity].names
            )
            return store.append(f"accepted_{entity}", accepted).rows.select(
                "upload_id", lit(1).alias(entity)
            )

        unreadable = statuses.where("status = 'unreadable'").select(
            "upload_id", "status"
        )
        append_errors = partial(
            store.append,
            ERRORS,
            union_all([unreadable, filter_by_upload_status(key_violations, "refused")]),
        )
        _, *accepted_dfs = run_concurrently(
            store.spark,
            append_errors,
            *[partial(append_accepted, entity) for entity in SCHEMAS_BY_ENTITY],
        )
        counts = [
            total(name).alias(name)
            for name in ("set_aside", *_DUPLICATE_COUNT_COLUMNS, *SCHEMAS_BY_ENTITY)
        ]
        outcomes = (
            union_all([statuses, *accepted_dfs])
            .groupBy("upload_id")
            .agg(F.max("status").alias("status"), *counts)
        )
        write_result = store.append(OUTCOMES, outcomes)
    store.publish(action="admit uploads", uploads=write_result.count)
    return write_result.rows
