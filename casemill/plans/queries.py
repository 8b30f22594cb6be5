"""Named queries that each run one write job and return its output.

Every call works in a new folder under ``spark.checkpoint.dir``, on a copy of the warehouse tables
that it changes. The input tables are never modified.
"""

from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull
from pyspark.sql.types import DoubleType

from casemill import schemas
from casemill.files import temporary_folder
from casemill.plans import (
    archive,
    batches,
    cloud_load,
    cloud_run,
    erasure,
    key_gate,
    landed,
    local_load,
    local_run,
    merges,
    restart,
    runs,
    summary,
)
from casemill.plans.runs import RunOptions
from casemill.quality.feed import rejected_complaints
from casemill.reports import cloud as cloud_reports
from casemill.reports.star import with_customer
from casemill.session import (
    Saver,
    new_folder,
    scratch_tables,
    get_shared_dir,
    create_small_df,
    run_concurrently,
)
from casemill.sources.documents import read_landed_files
from casemill.sources.store import Store
from casemill.sources.tables import (
    Feed,
    Lookups,
    Warehouse,
    read_repartitioned,
    read_table,
)
from casemill.transforms import local
from casemill.vocabulary import AS_OF

REFRESH_DAYS = 7
ARCHIVE_BEFORE = datetime(2025, 1, 1)


def _run_full_pipeline(
    spark: SparkSession, data_dir: str, as_of: datetime, run: runs.Phase
) -> dict:
    output = new_folder(spark, "run")
    return run(
        spark,
        RunOptions(output, store=f"{output}/warehouse", data_dir=data_dir, as_of=as_of),
    )


def _summarize_run(spark: SparkSession, record: dict, **figures: str) -> DataFrame:
    """Return a single-row run summary.

    ``figures`` maps column names to dotted paths into the run's phases. Metrics the run did not produce are null.
    """

    def get_metric(path: str):
        *parents, name = path.split(".")
        node = record["phases"]
        for parent in parents:
            node = node.get(parent, {})
        return node.get(name)

    column_types = {
        name: schemas.TIMESTAMP if name.endswith("_date") else schemas.LONG
        for name in figures
    }
    row = record | {name: get_metric(path) for name, path in figures.items()}
    return create_small_df(
        spark,
        [row],
        schemas.record(
            status=schemas.STRING, **column_types, duration_seconds=DoubleType()
        ),
    )


def _get_statistic_paths(*names: str) -> dict[str, str]:
    return {name: f"load.statistics.{name}" for name in names}


def _copy_store(spark: SparkSession, data_dir: str) -> Store:
    store = Warehouse.from_folder(spark, data_dir).copy(*Feed._fields, *Lookups._fields)
    store.declare("complaint_resolutions", schemas.STORED_RESOLUTIONS)
    store.publish(action="add an empty resolution table")
    return store


def _prepare_store_and_feed(
    spark: SparkSession, data_dir: str, as_of: datetime, saved: Saver
) -> tuple[Store, Feed]:
    raw = Feed.from_folder(spark, data_dir).spread()

    def prepare_complaints() -> DataFrame:
        df = local.transform_complaints(raw.complaints, raw.customers, as_of)
        return saved(df.select("record_no", *schemas.SHORT_COMPLAINT.names))

    store, complaints = run_concurrently(
        spark, partial(_copy_store, spark, data_dir), prepare_complaints
    )
    return store, Feed(local.transform_customers(raw.customers), complaints)


def _build_inserted_flag(store: Store, id_column: str) -> Column:
    return (col(id_column) > store.highest_id(id_column)).alias("inserted")


def local_full_run(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full ETL pipeline with the local rules against an empty store and return a run summary."""
    return _summarize_run(
        spark,
        _run_full_pipeline(spark, data_dir, as_of, local_run.run),
        input_customers="transform.customers.input",
        input_complaints="transform.complaints.input",
        output_customers="transform.customers.output",
        output_complaints="transform.complaints.output",
        customers_inserted="load.customers.inserted",
        complaints_inserted="load.complaints.inserted",
        complaints_skipped="load.complaints.skipped",
        complaints_dropped="load.complaints.dropped",
        **_get_statistic_paths(
            "unique_regions",
            "unique_customer_types",
            "unique_types",
            "unique_severities",
        ),
        **_get_statistic_paths("earliest_date", "latest_date"),
    )


def local_transform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform customers with the local rules, write the CSV and phase record, and return the written rows."""
    raw = read_table(spark, data_dir, "raw_customers")
    folder = runs.new_transform_folder(spark, new_folder(spark, "run"))
    stats = local_run.write_customers(
        local.transform_customers(raw), raw.count(), folder
    )
    record = runs.save_transform_record(spark, folder, customers=stats)
    return local_run.read_transformed(spark, record["customers_path"], "customers")


def local_transform_complaints(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Transform complaints with the local rules, write the CSV and phase record, and return the written rows."""
    raw = Feed.from_folder(spark, data_dir)
    folder = runs.new_transform_folder(spark, new_folder(spark, "run"))
    complaint_types = Lookups.standard(spark).complaint_types
    with scratch_tables(spark) as materialize:
        df = local.transform_complaints(raw.spread().complaints, raw.customers, as_of)
        df, input_count = run_concurrently(
            spark, partial(materialize, df), raw.complaints.count
        )
        stats = local_run.write_complaints(
            df, input_count, folder, complaint_types, as_of
        )
    record = runs.save_transform_record(spark, folder, complaints=stats)
    return local_run.read_transformed(spark, record["complaints_path"], "complaints")


def local_transform_files(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply the local rules to every landed JSON document and report each file's outcome."""
    documents = read_landed_files(spark, f"{data_dir}/extract_files.parquet")
    return landed.transform_local(documents, new_folder(spark, "run"), as_of)


def local_load_customers(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Insert the feed's new customers into a copy of the store and return the customer table."""
    store = Warehouse.from_folder(spark, data_dir).copy("customers")
    inserted_flag = _build_inserted_flag(store, "customer_id")
    customers = local.transform_customers(read_table(spark, data_dir, "raw_customers"))
    store.publish(
        action="load customers", **local_load.load_customers(store, customers, as_of)
    )
    return store.read("customers").select(
        "customer_uuid", "customer_id", *merges.DEMOGRAPHIC_COLUMNS, inserted_flag
    )


def local_load_complaints(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Insert the feed's new customers and complaints into a copy of the store and return the complaint table."""
    with scratch_tables(spark) as materialize:
        store, feed = _prepare_store_and_feed(spark, data_dir, as_of, materialize)
        inserted_flag = _build_inserted_flag(store, "complaint_id")
        local_load.run_steps(store, local_load.build_insert_steps(store, feed, as_of))
    warehouse = Warehouse(store.read)
    fact_columns = ("type_id", "severity_id", "complaint_text", "complaint_date")
    enriched = with_customer(
        warehouse.complaints, warehouse, "customer_uuid", how="left"
    )
    return enriched.select(
        "complaint_uuid", "complaint_id", "customer_uuid", *fact_columns, inserted_flag
    )


def local_load_csv_uploads(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Insert the uploaded CSV pairs into a copy of the store and report load outcomes for all records."""
    return batches.load_uploads(
        _copy_store(spark, data_dir), read_table(spark, data_dir, "csv_uploads"), as_of
    )


def load_unique_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV pairs that have no duplicate keys and report the status of every pair."""
    store = Store(spark, new_folder(spark, "admitted"))
    return key_gate.load_pairs_with_unique_keys(
        store, read_repartitioned(spark, data_dir, "csv_uploads")
    )


def local_load_resume(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Interrupt, restart and rerun a load, and return the committed row counts after each attempt."""
    with scratch_tables(spark) as materialize:
        store, feed = _prepare_store_and_feed(spark, data_dir, as_of, materialize)
        return restart.run_restart_drill(spark, store.root, feed, as_of)


def scheduled_daily_loads(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill all daily extracts in order into a copy of the store and return one load record per run."""
    load_records = batches.catch_up(
        _copy_store(spark, data_dir), Feed.from_folder(spark, data_dir).spread(), as_of
    )
    return load_records.drop("customers_skipped", "customers_dropped")


def retry_dropped_complaints(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily loads, then load dropped complaints with late-arriving customers and report on the rest."""
    store = _copy_store(spark, data_dir)
    batches.catch_up(store, Feed.from_folder(spark, data_dir).spread(), as_of)
    return batches.retry_dropped(store, as_of)


def sample_unresolved(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Sample 100 unhandled complaints and add an Open row for each to a copy of the resolution table."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    store = warehouse.copy("complaint_resolutions")
    write_result = local_load.open_unhandled_complaints(
        store, warehouse.complaints, as_of
    )
    store.publish(action="open unhandled complaints", created=write_result.count)
    return write_result.rows.select("complaint_id", "complaint_uuid", "pick")


def cloud_full_run(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full ETL pipeline with the cloud rules and return a run summary."""
    return _summarize_run(
        spark,
        _run_full_pipeline(spark, data_dir, as_of, cloud_run.run),
        extracted_customers="extract.total_customers",
        extracted_complaints="extract.total_complaints",
        transformed_customers="transform.customers.output",
        transformed_complaints="transform.complaints.output",
        loaded_customers="load.counts.customers",
        loaded_complaints="load.counts.complaints",
        resolutions="load.counts.resolutions",
        **_get_statistic_paths(
            "unique_regions",
            "unique_customer_types",
            "unique_types",
            "unique_severities",
        ),
    )


def _run_cloud_transform(
    spark: SparkSession, data_dir: str, entity: str, as_of: datetime, strict: bool
) -> DataFrame:
    raw = {entity: read_table(spark, data_dir, f"raw_{entity}")}
    record = cloud_run.write_transformed(
        spark, new_folder(spark, "run"), as_of, strict, **raw
    )
    return cloud_run.read_transformed(spark, record[f"{entity}_path"], entity).drop(
        "resolution_time_hours"
    )


def _run_cloud_load(
    spark: SparkSession, data_dir: str, output: str, transformed: dict, as_of: datetime
) -> Warehouse:
    """Run only the load phase on the CSV pair referenced by a transform record and return the new warehouse."""
    csv_paths = {
        name: transformed[name] for name in ("customers_path", "complaints_path")
    }
    options = RunOptions(
        output,
        f"{output}/warehouse",
        runs.MODES["load"],
        data_dir,
        as_of=as_of,
        **csv_paths,
    )
    cloud_run.run(spark, options)
    return Warehouse.from_folder(spark, options.store)


def cloud_transform_customers(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, strict: bool = False
) -> DataFrame:
    """Write the cloud-transformed customers as CSV and return them; ``strict`` fails on an unparseable date."""
    return _run_cloud_transform(spark, data_dir, "customers", as_of, strict)


def cloud_transform_complaints(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, strict: bool = False
) -> DataFrame:
    """Write the cloud-transformed complaints as CSV and return them; ``strict`` fails on an unparseable date."""
    return _run_cloud_transform(spark, data_dir, "complaints", as_of, strict)


def cloud_transform_files(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply the strict cloud transform to every landed JSON document and report each file's outcome."""
    documents = read_landed_files(spark, f"{data_dir}/extract_files.parquet")
    return landed.transform_cloud(documents, new_folder(spark, "run"), as_of)


def cloud_load_refresh(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Fully refresh the store from the cloud-transformed CSV pair and return its complaints from the detail view."""
    output = new_folder(spark, "run")
    raw = Feed.from_folder(spark, data_dir)._asdict()
    transform_record = cloud_run.write_transformed(
        spark, output, as_of, strict=False, compressed=True, **raw
    )
    return cloud_reports.analytics_view(
        _run_cloud_load(spark, data_dir, output, transform_record, as_of), as_of
    ).select(
        "complaint_uuid",
        "complaint_id",
        "customer_id",
        "customer_uuid",
        "full_name",
        "customer_segment",
        "complaint_type",
        "severity",
        "severity_level",
        "status",
        "channel",
        "sentiment",
        "urgency_score",
        "complaint_date",
        isnotnull("resolution_id").alias("has_resolution"),
    )


def cloud_load_from_store(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Load a cloud store from a CSV export of the existing store; return its complaints with resolution times."""
    output = new_folder(spark, "run")
    export_record = cloud_run.write_pair_from_warehouse(
        Warehouse.from_folder(spark, data_dir), output, as_of
    )
    warehouse = _run_cloud_load(spark, data_dir, output, export_record, as_of)
    resolution_hours = col("resolution_time_hours").alias("resolution_hours")
    resolutions = warehouse.resolutions.select(
        "complaint_id", "resolution_status", resolution_hours
    )
    # The summary has one row per calendar day, so it is small enough to broadcast.
    daily_averages = cloud_reports.summary_view(warehouse).select(
        "complaint_day", "avg_resolution_hours"
    )
    daily_averages = broadcast(daily_averages.toDF("complaint_date", "day_avg_hours"))
    complaints = warehouse.complaints.withColumn(
        "complaint_date", col("complaint_date").cast("date")
    )
    detail_columns = (
        "complaint_uuid",
        "customer_uuid",
        "complaint_type",
        "severity",
        "priority",
        "status",
        "complaint_text",
    )
    resolution_columns = (
        "resolution_time_hours",
        "resolution_status",
        "resolution_hours",
        "day_avg_hours",
    )
    joined = complaints.join(resolutions, "complaint_id", "left").join(
        daily_averages, "complaint_date"
    )
    return joined.select(*detail_columns, "complaint_date", *resolution_columns)


def cloud_load_resolutions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Write and return a resolution table for stored complaints that were ingested with a terminal status."""
    store = Store(spark, new_folder(spark, "store"))
    write_result = cloud_load.write_resolutions(
        store, Warehouse.from_folder(spark, data_dir).complaints, as_of
    )
    store.publish(action="write resolutions", resolutions=write_result.count)
    resolution_columns = (
        "resolution_status",
        "resolution_date",
        "resolution_time_hours",
        "resolver_name",
    )
    return write_result.rows.select(
        "complaint_id", "resolution_id", "complaint_uuid", *resolution_columns
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the customer table merged with the feed's latest demographics, and return it."""
    target = Warehouse.from_folder(spark, data_dir).customers
    merged = merges.merged_customers(
        target, read_table(spark, data_dir, "raw_customers"), as_of
    )
    written = merges.save_merged(
        Store(spark, new_folder(spark, "store")), "customers", merged
    )
    return written.select(
        "customer_uuid", "customer_id", *merges.DEMOGRAPHIC_COLUMNS, "action"
    )


def merge_complaint_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complaint table merged with status updates from re-sent complaints, and return it."""
    target = Warehouse.from_folder(spark, data_dir).complaints
    merged = merges.merge_statuses(
        target, read_table(spark, data_dir, "raw_complaints")
    )
    written = merges.save_merged(
        Store(spark, new_folder(spark, "store")), "complaints", merged
    )
    return written.select(
        "complaint_id",
        "complaint_uuid",
        "previous_status",
        "status",
        "changed",
        "updated_at",
    )


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Save the daily summary as of a week ago, incrementally refresh the days changed since, and return it."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    since = datetime.combine(as_of.date() - timedelta(days=REFRESH_DAYS), time.min)
    store = Store(spark, new_folder(spark, "summary"))
    summary.save(store, summary.before(warehouse, since))
    summary.refresh(store, warehouse, since)
    return store.read(summary.SUMMARY_TABLE)


def archive_finished_complaints(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """In a copy of the store, archive complaints finished before ``cutoff`` by month; return each row's archive status."""
    store = Warehouse.from_folder(spark, data_dir).copy(*archive.ARCHIVE_TABLES)
    archive.archive_finished(store, cutoff)
    return archive.get_archive_status(store)


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to copies of the store and quarantine table; return a per-row audit of remaining PII."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    requests = read_table(spark, data_dir, "erasure_requests")
    # Intermediate copies still contain PII; their folders are deleted when this block exits.
    with temporary_folder(spark, get_shared_dir(spark)) as folder, scratch_tables(
        spark
    ) as materialize:
        raw = Feed.from_folder(spark, data_dir).spread()
        lookups = Lookups.from_folder(spark, data_dir)
        tables = {table: warehouse.read(table) for table in local_load.TABLE_SCHEMAS}
        source_store = Store.create(
            spark,
            folder,
            **tables,
            **{
                erasure.QUARANTINE_TABLE: rejected_complaints(raw, lookups, materialize)
            },
        )
        redacted_store = erasure.erase(
            source_store, requests, new_folder(spark, "store")
        )
    return erasure.audit_remaining_pii(redacted_store, requests)
