"""ETL pipeline using the local rules."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casemill import schemas
from casemill.plans import handover, local_load, runs
from casemill.plans.runs import RunOptions
from casemill.quality import metrics
from casemill.schemas import NATURAL_KEYS
from casemill.session import scratch_tables, run_concurrently
from casemill.sources.extracts import read_extract
from casemill.sources.formats import read_sidecar_keys, read_transformed_csv
from casemill.sources.store import Store
from casemill.sources.tables import Lookups
from casemill.transforms import local

TRANSFORMED_SCHEMAS = {
    "customers": schemas.LOCAL_CUSTOMERS,
    "complaints": schemas.LOCAL_COMPLAINTS,
}


def read_transformed(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read transformed customers or complaints from ``path``."""
    return read_transformed_csv(spark, path, TRANSFORMED_SCHEMAS[entity])


def _write_with_quality_report(
    entity: str, df: DataFrame, counts: metrics.Counts, input_count: int, folder: str
) -> dict:
    write_task = partial(handover.write_half, df, f"{folder}/{entity}", **counts)
    write_metrics, duplicate_count = run_concurrently(
        df.sparkSession,
        write_task,
        partial(metrics.count_repeats, df, [NATURAL_KEYS[entity]]),
    )
    output_count = write_metrics.pop("rows")
    quality_report = metrics.as_report(
        write_metrics | {"duplicate_uuids": duplicate_count}
    )
    return {
        "input": input_count,
        "output": output_count,
        "removed": input_count - output_count,
        "quality": quality_report,
    }


def write_customers(transformed: DataFrame, input_count: int, folder: str) -> dict:
    """Write materialized, transformed customers under ``folder``; return row counts and a quality report."""
    return _write_with_quality_report(
        "customers",
        transformed,
        metrics.local_customer_counts(transformed),
        input_count,
        folder,
    )


def write_complaints(
    transformed: DataFrame,
    input_count: int,
    folder: str,
    complaint_types: DataFrame,
    as_of: datetime,
) -> dict:
    """Write materialized, transformed complaints under ``folder``; return row counts and a quality report.

    The report checks ``complaint_type`` against ``complaint_types``.
    """
    df = metrics.with_listed_type(transformed, complaint_types)
    return _write_with_quality_report(
        "complaints", df, metrics.local_complaint_counts(df, as_of), input_count, folder
    )


def transform(spark: SparkSession, options: RunOptions) -> dict:
    """Run the transform phase: parse the extract once and write a CSV pair with its quality report."""
    feed, input_counts = read_extract(spark, options.extract_path)
    keys = read_sidecar_keys(spark, f"{options.extract_path}/complaints")
    folder = runs.new_transform_folder(spark, options.output)
    complaint_types = Lookups.given_or_standard(spark, options.data_dir).complaint_types
    with scratch_tables(spark) as materialize:
        customers = materialize(local.transform_customers(feed.customers))
        complaints = local.transform_complaints(
            feed.complaints, customers, options.as_of, keys=keys
        )
        customer_stats, complaint_stats = run_concurrently(
            spark,
            lambda: write_customers(customers, input_counts["total_customers"], folder),
            lambda: write_complaints(
                materialize(complaints),
                input_counts["total_complaints"],
                folder,
                complaint_types,
                options.as_of,
            ),
        )
    return runs.save_transform_record(
        spark, folder, customers=customer_stats, complaints=complaint_stats
    )


def load(spark: SparkSession, options: RunOptions) -> dict:
    """Run the load phase: load a transformed CSV pair into the warehouse and publish the warehouse views."""
    store = Store(spark, options.store)
    if not options.keep_store:
        store.clear()
    local_load.add_missing_tables(
        store, Lookups.given_or_standard(spark, options.data_dir)
    )
    with scratch_tables(spark) as materialize:
        feed, keys = handover.read_pair(
            spark,
            options.customers_path,
            options.complaints_path,
            TRANSFORMED_SCHEMAS,
            materialize,
        )
        steps = local_load.build_insert_steps(store, feed, options.as_of, keys)
        steps["resolutions"] = lambda: {
            "created": local_load.open_unhandled_complaints(
                store, store.read("complaints"), options.as_of, options.is_mock
            ).count
        }
        # On a full refresh, readers see the previous warehouse version until the new one is complete.
        summary = local_load.run_steps(store, steps, publish_each=options.keep_store)
    local_load.publish_views(store)
    return summary


def run(spark: SparkSession, options: RunOptions) -> dict:
    """Run the selected phases and return the run record. On error, return a FAILED record instead of raising."""
    phases = {
        "extract": partial(runs.extract, rules="local"),
        "transform": transform,
        "load": load,
    }
    return runs.run_phases(spark, options, phases)
