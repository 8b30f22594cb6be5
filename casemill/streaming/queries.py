"""Named queries that run a streaming job over all available data and return its output table.

Called again with the same ``root``, a query resumes from its checkpoint and reads only new files.
Without a ``root``, it starts from scratch in a new directory under ``spark.checkpoint.dir``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from casemill.session import new_folder
from casemill.sources.store import Store
from casemill.sources.tables import Warehouse, read_table
from casemill.streaming import cases, ingest, monitors
from casemill.streaming.job import StreamJob, stream_table
from casemill.vocabulary import AS_OF


def _process_available(job: StreamJob, root: str | None) -> Store:
    return job.catch_up(root or new_folder(job.stream.sparkSession, "stream"))


def stream_extract_files(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Ingest JSON documents as they land and return file and record counts per landing day."""
    job = ingest.split_documents(stream_table(spark, data_dir, "extract_files"))
    return ingest.landings_per_day(_process_available(job, root))


def stream_transform_complaints(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    root: str | None = None
) -> DataFrame:
    """Apply the local transform to complaints as they arrive."""
    customers = read_table(spark, data_dir, "raw_customers")
    job = ingest.transform_complaints(
        stream_table(spark, data_dir, "raw_complaints"), customers, as_of
    )
    passthrough_cols = (
        "record_no",
        "complaint_uuid",
        "customer_uuid",
        "complaint_type",
    )
    transformed_df = _process_available(job, root).read(ingest.TRANSFORMED)
    return transformed_df.select(
        *passthrough_cols,
        "severity",
        "is_high_priority",
        "complaint_text",
        "complaint_date"
    )


def stream_load_complaints(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Insert each complaint not already in the store exactly once, ignoring redelivered duplicates.

    Files must land in ``record_no`` order; order within a batch does not matter.
    """
    raw_complaints = stream_table(spark, data_dir, "raw_complaints")
    job = ingest.insert_new_complaints(
        raw_complaints, Warehouse.from_folder(spark, data_dir).complaints
    )
    payload_cols = (
        "customer_uuid",
        "complaint_type",
        "severity",
        "status",
        "complaint_date",
    )
    inserted_df = _process_available(job, root).read(ingest.NEW_COMPLAINTS)
    return inserted_df.select(
        "complaint_uuid", "record_no", "extracted_at", *payload_cols
    )


def stream_daily_summary(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Maintain daily complaint counts and mean resolution hours per severity."""
    complaints = stream_table(spark, data_dir, "stored_complaints")
    job = monitors.daily_summary(complaints, Warehouse.from_folder(spark, data_dir))
    return _process_available(job, root).read(monitors.DAILY_SUMMARY)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Monitor each extract for missing keys, invalid dates and late records."""
    job = monitors.extract_quality(stream_table(spark, data_dir, "raw_complaints"))
    return _process_available(job, root).read(monitors.EXTRACT_QUALITY)


def stream_high_priority_windows(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Count Critical and High complaints per region over sliding 24-hour windows."""
    complaints = stream_table(spark, data_dir, "stored_complaints")
    job = monitors.high_priority_windows(
        complaints, Warehouse.from_folder(spark, data_dir)
    )
    return _process_available(job, root).read(monitors.PRIORITY_WINDOWS)


def stream_close_days(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Finalize each day's totals two days after it ends and return every day with its late record count.

    Files must land in ``extracted_at`` order; order within a batch does not matter.
    """
    job = monitors.finalize_daily_totals(
        stream_table(spark, data_dir, "raw_complaints")
    )
    return monitors.get_daily_reconciliation(_process_available(job, root))


def stream_customer_episodes(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Sessionize each customer's complaints into episodes separated by inactivity gaps."""
    job = cases.customer_episodes(stream_table(spark, data_dir, "stored_complaints"))
    return _process_available(job, root).read(cases.EPISODES)


def stream_current_status(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Maintain each complaint's latest status from the stream of resolution records."""
    job = cases.current_status(stream_table(spark, data_dir, "stored_resolutions"))
    return (
        _process_available(job, root)
        .read(cases.CURRENT_STATUS)
        .drop("scored_resolution_id")
    )


def stream_overdue_complaints(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    root: str | None = None
) -> DataFrame:
    """Flag Critical and High complaints that were not finished within a day."""
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("stored_complaints", "stored_resolutions")
    ]
    return cases.overdue(
        _process_available(
            cases.deadlines(*streams, Warehouse.from_folder(spark, data_dir)), root
        ),
        as_of,
    )
