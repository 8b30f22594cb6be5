"""Streaming ingestion jobs: landed documents, the local transform and deduplicated inserts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, count, count_if, isnotnull, when

from casemill.functions.aggregates import total
from casemill.functions.dates import day_of
from casemill.operators.rows import first_per_key, union_all
from casemill.operators.skew import prefilter_by_batch_keys, spread
from casemill.session import scratch_tables, run_concurrently
from casemill.sources import documents
from casemill.sources.store import Store
from casemill.streaming.job import StreamJob
from casemill.transforms import local

FILE_LOG = "landed_files"
TRANSFORMED = "transformed_complaints"
NEW_COMPLAINTS = "new_complaints"


def split_documents(landed_files: DataFrame) -> StreamJob:
    """Split documents into customer and complaint tables, log each file and quarantine unreadable ones."""

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        record_counts = [
            array_size(entity).alias(entity) for entity in documents.ENTITIES
        ]
        with scratch_tables(store.spark) as save_scratch:
            parsed_df = save_scratch(batch_df)
            tables = {
                entity: documents.get_repartitioned_records(parsed_df, entity)
                for entity in documents.ENTITIES
            } | {
                documents.UNREADABLE_FILES: parsed_df.where(~col("readable")).select(
                    "file_name", "landed_at", "body"
                ),
                FILE_LOG: parsed_df.select(
                    "file_name", "landed_at", "readable", *record_counts
                ),
            }
            run_concurrently(
                store.spark,
                *[partial(store.append, table, df) for table, df in tables.items()],
            )

    unreadable_body = when(~col("readable"), col("body"))
    return StreamJob(
        documents.parse_documents(landed_files).withColumn("body", unreadable_body),
        process_batch,
    )


def landings_per_day(store: Store) -> DataFrame:
    """Count files, unreadable files and records per landing day from the :func:`split_documents` file log."""
    return (
        store.read(FILE_LOG)
        .groupBy(day_of("landed_at").alias("landing_day"))
        .agg(
            count("*").alias("files"),
            count_if(~col("readable")).alias("unreadable"),
            *[total(entity).alias(entity) for entity in documents.ENTITIES],
        )
    )


def transform_complaints(
    raw_complaints: DataFrame, customers: DataFrame, as_of: datetime
) -> StreamJob:
    """Apply the batch job's local transform to each micro-batch and append the valid rows."""

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        store.append(
            TRANSFORMED, local.transform_complaints(spread(batch_df), customers, as_of)
        )

    return StreamJob(
        raw_complaints.drop(
            "extracted_at", "status", "priority", "channel", "created_at"
        ),
        process_batch,
    )


def insert_new_complaints(
    raw_complaints: DataFrame, stored_complaints: DataFrame
) -> StreamJob:
    """Insert the first record of each complaint that is not already in the warehouse or an earlier batch.

    A duplicate may arrive months later, so no watermark could safely evict a key. Existing keys are
    read from the target table instead of being held in a state store that would grow without bound.
    """
    key = "complaint_uuid"

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        store.declare(NEW_COMPLAINTS, batch_df.schema)
        existing_keys = union_all(
            df.select(key) for df in (stored_complaints, store.read(NEW_COMPLAINTS))
        )
        deduped_df = first_per_key(batch_df, [key], ["record_no"])
        store.append(
            NEW_COMPLAINTS,
            deduped_df.join(
                prefilter_by_batch_keys(existing_keys, batch_df, key), key, "left_anti"
            ),
        )

    return StreamJob(raw_complaints.where(isnotnull(key)), process_batch)
