"""Transform-only jobs for landed JSON documents. Files are processed independently within a single job.

Each job writes a timestamped run folder containing the CSV pair, one error record per failed file and
the outcomes table that the job returns.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    concat,
    count,
    exists,
    lit,
    when,
)

from casemill.functions.aggregates import total
from casemill.functions.dates import is_unreadable
from casemill.operators.rows import union_all
from casemill.operators.skew import spread
from casemill.plans.runs import new_transform_folder
from casemill.session import scratch_tables, run_concurrently
from casemill.sources.documents import (
    UNREADABLE_MESSAGE,
    get_numbered_records,
    parse_documents,
)
from casemill.sources.formats import read_rows, write_rows
from casemill.sources.tables import Feed
from casemill.transforms import cloud, local

_FILE_KEY_COLUMNS = ("file_name",)


def _is_successful() -> Column:
    return col("status") == "success"


def _parse_with_status(landed: DataFrame, status: Column) -> DataFrame:
    return parse_documents(spread(landed)).select(
        "file_name", status.alias("status"), *Feed._fields
    )


def _extract_records(parsed: DataFrame) -> Feed:
    return Feed(
        *(
            get_numbered_records(parsed.where(_is_successful()), entity)
            for entity in Feed._fields
        )
    )


def _write_and_read(rows: DataFrame, path: str, file_format: str) -> DataFrame:
    write_rows(rows, path, file_format)
    return read_rows(rows.sparkSession, path, file_format, rows.schema)


def _write_pair_and_errors(folder: str, transformed: Feed, parsed: DataFrame) -> Feed:
    message = when(col("status") == "bad_date", "a date cannot be read").otherwise(
        UNREADABLE_MESSAGE
    )
    errors = parsed.where(~_is_successful()).select(
        "file_name", "status", message.alias("error")
    )
    write_tasks = [
        partial(_write_and_read, df, f"{folder}/{name}", "csv")
        for name, df in transformed._asdict().items()
    ]
    *written, _ = run_concurrently(
        parsed.sparkSession,
        *write_tasks,
        partial(write_rows, errors, f"{folder}/errors", "json"),
    )
    return Feed(*written)


def _save_outcomes(
    folder: str, statuses: DataFrame, *count_dfs: DataFrame
) -> DataFrame:
    """Sum the count columns per file, then write and return the outcomes. Failed files get null counts."""
    combined = union_all([statuses, *count_dfs])
    count_columns = combined.drop("file_name", "status").columns
    counts = [
        when(bool_or(_is_successful()), total(name)).alias(name)
        for name in count_columns
    ]
    outcomes = combined.groupBy("file_name").agg(
        F.max("status").alias("status"), *counts
    )
    return _write_and_read(outcomes, f"{folder}/outcomes", "parquet")


def transform_local(landed: DataFrame, output: str, as_of: datetime) -> DataFrame:
    """Apply the local rules to every document; return each file's status and its input and output counts."""
    folder = new_transform_folder(landed.sparkSession, output)
    with scratch_tables(landed.sparkSession) as materialize:
        parsed = materialize(
            _parse_with_status(
                landed, when(col("readable"), "success").otherwise("failed")
            )
        )
        raw = _extract_records(parsed)
        transformed = Feed(
            local.transform_customers(raw.customers, keep=_FILE_KEY_COLUMNS),
            local.transform_complaints(
                raw.complaints, raw.customers, as_of, within=_FILE_KEY_COLUMNS
            ),
        )
        written = _write_pair_and_errors(folder, transformed, parsed)

        input_counts = [
            array_size(entity).alias(f"input_{entity}") for entity in Feed._fields
        ]
        high_priority_flag = col("is_high_priority").cast("int").alias("high_priority")
        return _save_outcomes(
            folder,
            parsed.select("file_name", "status", *input_counts),
            written.customers.select("file_name", lit(1).alias("output_customers")),
            written.complaints.select(
                "file_name", lit(1).alias("output_complaints"), high_priority_flag
            ),
        )


def _strict_status() -> Column:
    dates = concat(
        *[
            f"{entity}.{field}"
            for entity, fields in cloud.DATE_FIELDS.items()
            for field in fields
        ]
    )
    failure_status = when(~col("readable"), "unreadable").when(
        exists(dates, is_unreadable), "bad_date"
    )
    return failure_status.otherwise("success")


def transform_cloud(landed: DataFrame, output: str, as_of: datetime) -> DataFrame:
    """Apply the strict cloud rules to every document. An unparseable date fails only the file that contains it."""
    folder = new_transform_folder(landed.sparkSession, output)
    with scratch_tables(landed.sparkSession) as materialize:
        parsed = materialize(_parse_with_status(landed, _strict_status()))
        raw = _extract_records(parsed)._asdict()
        transformed = [
            cloud.transform(name, df, as_of, _FILE_KEY_COLUMNS).drop(
                *cloud.QUALITY_COUNT_COLUMNS
            )
            for name, df in raw.items()
        ]
        written = _write_pair_and_errors(folder, Feed(*transformed), parsed)._asdict()

        group_keys = ("file_name", "customer_uuid")
        customer_refs = union_all(
            df.select(*group_keys, lit(1).alias(name)) for name, df in written.items()
        )
        per_customer = customer_refs.groupBy(*group_keys).agg(
            *[count(name).alias(name) for name in written]
        )
        counts = per_customer.withColumn(
            "orphaned_customers", (col("customers") == 0).cast("int")
        )
        return _save_outcomes(
            folder, parsed.select("file_name", "status"), counts.drop("customer_uuid")
        )
