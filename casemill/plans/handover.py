"""Read and write the customer and complaint CSV pair staged between the transform and load phases.

Multiline CSV is slow to parse and not splittable, so each phase scans it only once. Operations that
need only the record keys read a narrow Parquet sidecar table stored next to the pair.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemill.session import Saver, run_concurrently
from casemill.sources.formats import (
    read_sidecar_keys,
    read_transformed_csv,
    write_keys_beside,
    write_rows,
)
from casemill.sources.tables import Feed


def write_half(
    rows: DataFrame, path: str, compressed: bool = False, **measures: Column
) -> dict:
    """Write materialized rows as CSV, plus a key sidecar for complaints; return the :func:`write_rows` metrics."""
    write_tasks = [
        partial(
            write_rows,
            rows,
            path,
            "csv",
            compression="gzip" if compressed else None,
            **measures
        )
    ]
    if "complaint_uuid" in rows.columns:
        write_tasks.append(partial(write_keys_beside, rows, path))
    return run_concurrently(rows.sparkSession, *write_tasks)[0]


def read_pair(
    spark: SparkSession,
    customers_path: str,
    complaints_path: str,
    schemas: Mapping[str, StructType],
    materialize: Saver,
) -> tuple[Feed, DataFrame]:
    """Read the CSV pair and its complaint keys. If there is no sidecar, materialize the complaints and use those."""
    customers = read_transformed_csv(spark, customers_path, schemas["customers"])
    complaints = read_transformed_csv(spark, complaints_path, schemas["complaints"])
    keys = read_sidecar_keys(spark, complaints_path)
    if keys is None:
        keys = complaints = materialize(complaints)
    return Feed(customers, complaints), keys
