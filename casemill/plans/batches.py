"""Load multiple batches at once, with the same result as loading them sequentially.

In a sequence of insert-if-absent loads, each key is inserted by the first batch with a loadable
record for it, and a customer exists from that batch onward. Both can be computed as aggregates, so
backfilling many days takes the same few Spark jobs as loading one day.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from casemill.functions.aggregates import total
from casemill.functions.dates import day_of, timestamp_ntz_lit
from casemill.operators.rows import first_per_key, union_all
from casemill.operators.skew import join_many_to_one, broadcast_lookup
from casemill.plans.local_load import (
    LOADED_COLUMNS,
    append_new,
    is_complete,
    run_steps,
    read_stored_keys,
    read_stored_lookups,
)
from casemill.schemas import (
    LONG,
    NATURAL_KEYS,
    RECORD_NO_FIELDS,
    SHORT_COMPLAINT,
    TIMESTAMP,
    record,
)
from casemill.session import scratch_tables, run_concurrently
from casemill.sources.store import Store
from casemill.sources.tables import Feed
from casemill.sources.uploads import upload_records
from casemill.transforms import local

UPLOAD_LOG = "upload_loads"
SCHEDULE_LOG = "scheduled_loads"
DROPPED_COMPLAINTS_TABLE = "dropped_complaints"
RETRY_LOG = "retried_complaints"

OUTCOME_COLUMNS = [
    f"{table}_{outcome}"
    for table in Feed._fields
    for outcome in ("inserted", "skipped", "dropped")
]
RETRY_OUTCOMES = ("invalid", "waiting", "skipped", "inserted")

# A backfill publishes after roughly this many records to limit the work lost if it is interrupted.
DEFAULT_GROUP_RECORDS = 10**9

_DROPPED_RECORDS_SCHEMA = record(
    RECORD_NO_FIELDS,
    SHORT_COMPLAINT[:-1],
    complaint_date=TIMESTAMP,
    extracted_at=TIMESTAMP,
)


def _insert_first_per_key(
    store: Store, table: str, marked: DataFrame, batch: str, as_of: datetime
) -> DataFrame:
    """Insert the earliest loadable record for each new key and return those rows with ``batch`` and ``record_no``."""
    key = NATURAL_KEYS[table]
    order_by = (batch, "record_no")
    loadable = marked.where("loadable").select(*LOADED_COLUMNS[table], *order_by)
    new_rows = first_per_key(loadable, [key], order_by).join(
        read_stored_keys(store, table, marked), key, "left_anti"
    )
    return append_new(store, table, new_rows, as_of, keep=order_by).rows


def _count_outcomes(
    table: str, marked: DataFrame, inserted: DataFrame, batch: str
) -> list[DataFrame]:
    """Return count deltas to sum per batch. Every loadable record counts as skipped, offset by -1 per insert."""
    loadable = col("loadable").cast("int")
    return [
        marked.select(
            batch,
            loadable.alias(f"{table}_skipped"),
            (1 - loadable).alias(f"{table}_dropped"),
        ),
        inserted.select(
            batch, lit(1).alias(f"{table}_inserted"), lit(-1).alias(f"{table}_skipped")
        ),
    ]


def _with_foreign_keys(
    store: Store,
    complaints: DataFrame,
    customers: DataFrame,
    batch: str,
    profile: DataFrame,
) -> DataFrame:
    spread_by = [batch, "record_no"]
    joined = join_many_to_one(
        complaints,
        customers,
        "customer_uuid",
        "left",
        spread_by=spread_by,
        profile=profile,
    )
    return read_stored_lookups(store).with_ids(joined)


def _load_batches(
    store: Store,
    log: str,
    feed: Feed,
    profile: DataFrame,
    batches: DataFrame,
    as_of: datetime,
) -> dict:
    """Load ``feed`` as if batch by batch, and append each batch's counts to the ``log`` table.

    ``batches`` has a single column that defines the batch order and is also present in the feed.
    Records with missing values are dropped, as are complaints with an unknown lookup name or whose
    customer first arrives in a later batch. ``profile`` is used to detect skewed customer keys.
    """
    (batch,) = batches.columns
    customers = feed.customers.withColumn("loadable", is_complete("customers"))
    existing_customers = store.read("customers").select("customer_uuid", "customer_id")
    new_customers = _insert_first_per_key(store, "customers", customers, batch, as_of)
    new_customer_keys = new_customers.select(
        "customer_uuid", "customer_id", col(batch).alias("known_from")
    )

    records = feed.complaints.select(batch, "record_no", *SHORT_COMPLAINT.names)
    joined = _with_foreign_keys(
        store,
        records,
        union_all([existing_customers, new_customer_keys]),
        batch,
        profile,
    )
    is_customer_on_time = isnull("known_from") | (col("known_from") <= col(batch))
    with scratch_tables(store.spark) as materialize:
        # Materialize once: cleaning and the customer join are expensive, and several plans reuse the result.
        complaints = materialize(
            joined.withColumn(
                "loadable", is_complete("complaints") & is_customer_on_time
            )
        )
        write_jobs = [
            partial(
                _insert_first_per_key, store, "complaints", complaints, batch, as_of
            )
        ]
        if log == SCHEDULE_LOG:
            write_jobs.append(
                partial(
                    store.append,
                    DROPPED_COMPLAINTS_TABLE,
                    complaints.where("NOT loadable"),
                )
            )
        new_complaints = run_concurrently(store.spark, *write_jobs)[0]
        count_deltas = _count_outcomes("customers", customers, new_customers, batch)
        count_deltas += _count_outcomes("complaints", complaints, new_complaints, batch)
        sum_exprs = [total(name).alias(name) for name in OUTCOME_COLUMNS]
        log_result = store.append(
            log, union_all([batches, *count_deltas]).groupBy(batch).agg(*sum_exprs)
        )
    return {
        "batches": log_result.count,
        **log_result.rows.agg(*sum_exprs).first().asDict(),
    }


def load_uploads(store: Store, uploads: DataFrame, as_of: datetime) -> DataFrame:
    """Load unprocessed CSV uploads without transforming them and return the full upload log."""
    pending = (
        uploads.join(store.read(UPLOAD_LOG), "upload_id", "left_anti")
        if UPLOAD_LOG in store
        else uploads
    )
    with scratch_tables(store.spark) as materialize:
        parsed = (
            upload_records(pending, entity).withColumnRenamed("position", "record_no")
            for entity in Feed._fields
        )
        customers, complaints = run_concurrently(
            store.spark, *[partial(materialize, df) for df in parsed]
        )
        feed = Feed(
            customers, local.with_parsed_date(complaints).fillna({"complaint_text": ""})
        )
        load = partial(
            _load_batches,
            store,
            UPLOAD_LOG,
            feed,
            complaints,
            pending.select("upload_id"),
            as_of,
        )
        run_steps(store, {UPLOAD_LOG: load})
    return store.read(UPLOAD_LOG)


def _group_runs_by_day(
    runs: DataFrame, group_records: int
) -> Iterator[tuple[datetime, datetime]]:
    """Group whole days into ranges of roughly ``group_records`` records and yield each range's first and last run."""
    daily_stats = runs.groupBy(day_of("extracted_at")).agg(
        F.min("extracted_at"), F.max("extracted_at"), F.sum("count")
    )
    group_start, record_count = None, 0
    for _, earliest, latest, count in sorted(daily_stats.collect()):
        group_start = group_start or earliest
        record_count = record_count + count
        if record_count >= group_records:
            yield group_start, latest
            group_start, record_count = None, 0
    if group_start:
        yield group_start, latest


def catch_up(
    store: Store,
    raw_feed: Feed,
    as_of: datetime,
    until: datetime | None = None,
    group_records: int = DEFAULT_GROUP_RECORDS,
) -> DataFrame:
    """Backfill the daily extracts missing from the load log, oldest first, and return the full log.

    Each group of runs is published atomically with its log entries. Dropped complaints are retained
    for :func:`retry_dropped`.
    """
    store.declare(
        SCHEDULE_LOG,
        record(extracted_at=TIMESTAMP, **dict.fromkeys(OUTCOME_COLUMNS, LONG)),
    )
    store.declare(DROPPED_COMPLAINTS_TABLE, _DROPPED_RECORDS_SCHEMA)
    loaded_runs = broadcast_lookup(store.read(SCHEDULE_LOG), "extracted_at")
    extracted_at = col("extracted_at")

    def load_runs(runs: DataFrame, start: datetime, end: datetime) -> dict:
        # The range filter lets Parquet skip the files of all other extracts.
        in_group = extracted_at.between(
            timestamp_ntz_lit(start), timestamp_ntz_lit(end)
        )
        pending = Feed(
            *(
                df.where(in_group).join(loaded_runs, "extracted_at", "left_anti")
                for df in raw_feed
            )
        )
        customers = local.transform_customers(pending.customers, keep=["extracted_at"])
        feed = Feed(customers, local.enrich_complaints(pending.complaints, as_of))
        return _load_batches(
            store,
            SCHEDULE_LOG,
            feed,
            pending.complaints,
            runs.where(in_group).drop("count"),
            as_of,
        )

    extract_times = union_all(df.select("extracted_at") for df in raw_feed).where(
        extracted_at <= timestamp_ntz_lit(until or datetime.max)
    )
    with scratch_tables(store.spark) as materialize:
        runs = materialize(
            extract_times.groupBy("extracted_at")
            .count()
            .join(loaded_runs, "extracted_at", "left_anti")
        )
        groups = _group_runs_by_day(runs, group_records)
        run_steps(
            store,
            {
                f"runs up to {end}": partial(load_runs, runs, start, end)
                for start, end in groups
            },
        )
    return store.read(SCHEDULE_LOG)


def _retry_dropped_complaints(store: Store, as_of: datetime) -> dict:
    dropped = store.read(DROPPED_COMPLAINTS_TABLE)
    customers = store.read("customers").select("customer_uuid", "customer_id")
    joined = _with_foreign_keys(
        store, dropped, customers, "extracted_at", profile=dropped
    )
    required_columns = (
        "complaint_uuid",
        "customer_uuid",
        "complaint_date",
        "type_id",
        "severity_id",
    )
    reject_reason = when(greatest(*map(isnull, required_columns)), "invalid").when(
        isnull("customer_id"), "waiting"
    )
    with scratch_tables(store.spark) as materialize:
        flagged = materialize(
            joined.withColumns(
                {"obstacle": reject_reason, "loadable": reject_reason.isNull()}
            )
        )
        inserted = _insert_first_per_key(
            store, "complaints", flagged, "extracted_at", as_of
        )
        store.replace(
            DROPPED_COMPLAINTS_TABLE,
            flagged.where("obstacle = 'waiting'").select(dropped.columns),
        )

        detail_columns = (
            "complaint_id",
            "type_id",
            "severity_id",
            "complaint_text",
            "complaint_date",
        )
        records = flagged.select(
            "record_no",
            "complaint_uuid",
            "customer_uuid",
            col("obstacle").alias("outcome"),
        )
        outcome = coalesce(
            "outcome", when(isnull("complaint_id"), "skipped"), lit("inserted")
        )
        retry_outcomes = records.join(
            inserted.select("record_no", *detail_columns), "record_no", "left"
        ).withColumn("outcome", outcome)
        log_result = store.replace(RETRY_LOG, retry_outcomes)
    counts = dict(log_result.rows.groupBy("outcome").count().collect())
    return {"dropped": log_result.count} | {
        name: counts.get(name, 0) for name in RETRY_OUTCOMES
    }


def retry_dropped(store: Store, as_of: datetime) -> DataFrame:
    """Retry complaints dropped by daily loads, loading those whose customer now exists, and return each outcome.

    The outcome is ``invalid`` (permanent), ``waiting`` (customer still missing), ``skipped`` (complaint
    already stored) or ``inserted``. Only ``waiting`` records are retained for the next retry.
    """
    store.declare(DROPPED_COMPLAINTS_TABLE, _DROPPED_RECORDS_SCHEMA)
    run_steps(store, {RETRY_LOG: partial(_retry_dropped_complaints, store, as_of)})
    return store.read(RETRY_LOG)
