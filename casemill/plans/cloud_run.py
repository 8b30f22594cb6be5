"""Extract, transform and load under the cloud rules."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from casemill import schemas
from casemill.functions.aggregates import total
from casemill.functions.customers import email_domain, full_name
from casemill.functions.dates import is_unreadable
from casemill.plans import cloud_load, handover, runs
from casemill.plans.runs import RunOptions
from casemill.quality import metrics
from casemill.reports.star import with_customer, with_severity, with_type
from casemill.session import scratch_tables, session_settings, run_concurrently
from casemill.sources.extracts import validate_format, read_extract
from casemill.sources.formats import read_rows, read_transformed_csv, write_rows
from casemill.sources.store import Store
from casemill.sources.tables import Feed, Lookups, Warehouse
from casemill.transforms import cloud

TRANSFORMED_SCHEMAS = {
    "customers": schemas.CLOUD_CUSTOMERS,
    "complaints": schemas.CLOUD_TIMED_COMPLAINTS,
}

# Records consist largely of UUIDs, which the default codec cannot compress.
_COMPRESSION_CONFIG = {"spark.sql.parquet.compression.codec": "zstd"}


class DateParseError(ValueError):
    """Raised when a strict transform encounters an unparseable date."""


class RunFailed(RuntimeError):
    """Raised when a phase fails. ``record`` is the saved error record."""

    def __init__(self, record: dict):
        super().__init__(
            f"the {record['failed_phase']} phase failed, see {record['record_path']}: {record['error']}"
        )
        self.record = record


def read_transformed(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read transformed customers or complaints from ``path``."""
    return read_transformed_csv(spark, path, TRANSFORMED_SCHEMAS[entity])


def require_parseable_dates(entity: str, raw_df: DataFrame) -> None:
    """Raise :class:`DateParseError` if any record, including duplicates, has an unparseable date."""
    date_columns = cloud.DATE_FIELDS[entity]
    if (
        invalid_row := raw_df.where(greatest(*map(is_unreadable, date_columns)))
        .select("record_no", *date_columns)
        .first()
    ):
        raise DateParseError(
            f"unreadable date among the {entity}: {invalid_row.asDict()}"
        )


def _write_entity(
    entity: str, rows: DataFrame, folder: str, compressed: bool, **metric_exprs: Column
) -> dict:
    internal_columns = tuple(name for name in rows.columns if name.startswith("_"))
    conformed = schemas.conform_to_schema(
        rows, TRANSFORMED_SCHEMAS[entity], internal_columns
    )
    return handover.write_half(
        conformed, f"{folder}/{entity}", compressed, **metric_exprs
    )


def _write_with_quality_report(
    entity: str, rows: DataFrame, folder: str, compressed: bool
) -> dict:
    count_exprs = {
        "input": total("_copies"),
        "unreadable_dates": total("_unreadable_dates"),
    }
    stats = _write_entity(
        entity, rows, folder, compressed, **count_exprs, **metrics.basic_counts(rows)
    )
    counts = {"output": stats.pop("rows")} | {
        name: stats.pop(name) for name in count_exprs
    }
    # The rows are already deduplicated by key, so no exact duplicates can remain.
    stats |= {"duplicates": 0, "removed_duplicates": counts["input"] - counts["output"]}
    return {
        **counts,
        "quality": metrics.as_report(stats)
        | {"data_types": metrics.get_column_types(rows)},
    }


def _report_orphans(folder: str, customers: DataFrame, complaints: DataFrame) -> dict:
    """Write the complaints' unmatched customer keys under ``folder`` and return their count and a few examples."""
    orphans = metrics.orphaned_customers(complaints, customers)
    count = write_rows(orphans, f"{folder}/orphans", "parquet")["rows"]
    examples = metrics.get_orphan_examples(
        read_rows(orphans.sparkSession, f"{folder}/orphans", "parquet", orphans.schema)
    )
    return {"orphaned_complaints": count, "orphaned_customer_uuids": examples}


def write_transformed(
    spark: SparkSession,
    output: str,
    as_of: datetime,
    strict: bool,
    compressed: bool = False,
    **raw_tables: DataFrame,
) -> dict:
    """Transform raw ``customers``, ``complaints`` or both into CSV under ``output`` and return the transform record.

    With ``strict``, an unparseable date raises before any output is written. Orphans are reported, not removed.
    With ``compressed``, the files are gzipped, which suits output passed directly to the load phase.
    """
    with session_settings(spark, _COMPRESSION_CONFIG), scratch_tables(
        spark
    ) as materialize:
        transformed = (
            cloud.transform(entity, df, as_of) for entity, df in raw_tables.items()
        )
        tables = dict(
            zip(
                raw_tables,
                run_concurrently(
                    spark, *[partial(materialize, df) for df in transformed]
                ),
            )
        )
        for entity, df in tables.items():
            if strict and not df.where("_unreadable_dates > 0").isEmpty():
                require_parseable_dates(entity, raw_tables[entity])

        folder = runs.new_transform_folder(spark, output)
        jobs = {
            entity: partial(_write_with_quality_report, entity, df, folder, compressed)
            for entity, df in tables.items()
        }
        if len(tables) == len(Feed._fields):
            jobs["orphans"] = partial(_report_orphans, folder, **tables)
        results = dict(zip(jobs, run_concurrently(spark, *jobs.values())))
    if "orphans" in results:
        results["complaints"]["quality"] |= results.pop("orphans")
    return runs.save_transform_record(spark, folder, **results)


def write_pair_from_warehouse(
    warehouse: Warehouse, output: str, as_of: datetime
) -> dict:
    """Export customers and complaints to CSV, uncleaned and with resolution hours, and return the transform record."""
    spark = warehouse.customers.sparkSession
    derived_columns = {
        "full_name": full_name("first_name", "last_name"),
        "email_domain": email_domain("email"),
    }
    customers = cloud.with_segment(warehouse.customers, as_of).withColumns(
        derived_columns
    )
    denormalized = with_customer(
        warehouse.complaints, warehouse, "customer_uuid", how="left"
    )
    denormalized = with_severity(
        with_type(denormalized, warehouse, "left"), warehouse, "left"
    )
    label_columns = {
        "complaint_type": col("type_name"),
        "severity": col("severity_name"),
    }
    complaints = cloud.with_scores(denormalized.withColumns(label_columns))

    folder = runs.new_transform_folder(spark, output)
    with session_settings(spark, _COMPRESSION_CONFIG), scratch_tables(
        spark
    ) as materialize:

        def export_entity(entity: str, rows: DataFrame) -> dict:
            numbered = rows.withColumn("record_no", col(schemas.SURROGATE_KEYS[entity]))
            return {
                "output": _write_entity(
                    entity, materialize(numbered), folder, compressed=True
                )["rows"]
            }

        counts = run_concurrently(
            spark,
            partial(export_entity, "customers", customers),
            partial(export_entity, "complaints", complaints),
        )
    return runs.save_transform_record(spark, folder, **dict(zip(Feed._fields, counts)))


def transform(spark: SparkSession, options: RunOptions) -> dict:
    """Run the transform phase: parse the JSON extract once and write the customer and complaint CSVs."""
    feed, _ = read_extract(spark, options.extract_path)
    compressed = "load" in options.phases
    return write_transformed(
        spark,
        options.output,
        options.as_of,
        options.strict_dates,
        compressed,
        **feed._asdict(),
    )


def load(spark: SparkSession, options: RunOptions) -> dict:
    """Run the load phase: replace the warehouse with the transformed CSVs, failing on duplicate keys."""
    store = Store(spark, options.store)
    lookups = Lookups.given_or_standard(spark, options.data_dir)
    with session_settings(spark, _COMPRESSION_CONFIG), scratch_tables(
        spark
    ) as materialize:
        feed, complaint_keys = handover.read_pair(
            spark,
            options.customers_path,
            options.complaints_path,
            TRANSFORMED_SCHEMAS,
            materialize,
        )
        return cloud_load.replace_warehouse(
            store, feed, complaint_keys, lookups, options.as_of, options.is_mock
        )


def run(spark: SparkSession, options: RunOptions) -> dict:
    """Run the selected phases and return the run record. Failures are recorded, then raised for the scheduler."""
    if validate_format(options.extract_format) != "json":
        raise ValueError("the cloud rules need the full records of a json extract")
    phases = {
        "extract": partial(runs.extract, rules="cloud"),
        "transform": transform,
        "load": load,
    }
    record = runs.run_phases(spark, options, phases)
    if record["status"] == runs.FAILED:
        raise RunFailed(record)
    return record
