"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from datetime import datetime
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill import vocabulary as V
from casemill.operators.components import REMAINDER_EDGES_CONF
from casemill.operators.skew import HOT_KEY_ROWS_CONF
from casemill.schemas import INPUT_TABLES
from casemill.session import create_small_df

# Force the large-data code paths on small tables: disable automatic broadcast joins, split hot keys, contract graphs.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_CONF: "1",
    REMAINDER_EDGES_CONF: "0",
}

DAY_ONE = datetime(2025, 6, 1, 2)

LOOKUP_ROWS = {
    "severity_levels": [
        {"severity_id": level, "severity_name": name, "severity_level": level}
        for level, name in enumerate(V.SEVERITIES, 1)
    ],
    "complaint_types": [
        {"type_id": type_id, "type_name": name, "category": category}
        for type_id, (name, category) in enumerate(V.TYPE_CATEGORIES.items(), 1)
    ],
}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted lookup tables get default rows; other omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, (LOOKUP_ROWS | tables).get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def raw_customer(record_no: int, uuid: str | None, **overrides) -> dict:
    """Build a valid synthetic customer record, with optional field overrides."""
    person = {
        "first_name": "Ann",
        "last_name": "Lee",
        "email": "ann@mail.example",
        "registration_date": "2024-01-01",
    }
    segments = {
        "age_group": "26-35",
        "gender": "Female",
        "region": "North",
        "customer_type": "Basic",
    }
    return (
        {"record_no": record_no, "extracted_at": DAY_ONE, "customer_uuid": uuid}
        | person
        | segments
        | overrides
    )


def raw_complaint(
    record_no: int, uuid: str | None, customer: str | None, **overrides
) -> dict:
    """Build a valid synthetic complaint record, with optional field overrides."""
    keys = {
        "record_no": record_no,
        "extracted_at": DAY_ONE,
        "complaint_uuid": uuid,
        "customer_uuid": customer,
    }
    content = {
        "complaint_type": "Service Issues",
        "complaint_text": "No reply.",
        "complaint_date": "2025-05-31",
    }
    return (
        keys
        | content
        | {"severity": "Low", "status": "Open", "priority": 3, "channel": "Web"}
        | overrides
    )


def create_df(spark, ddl: str, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    return create_small_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def dicts(rows) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows(
        tuple(row.values()) for row in dicts(rows.select(*columns) if columns else rows)
    )


def evaluate(spark, expression, values, data_type: str = "string") -> list:
    """Evaluate ``expression`` for each of ``values``, supplied in column ``v``."""
    df = create_df(spark, f"i int, v {data_type}", enumerate(values)).repartition(1)
    return [result for _, result in tuples(df.select("i", expression.alias("result")))]


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with _connect_duckdb(data_dir).cursor() as cursor:
        return pa.table(cursor.sql(statement))


def _sort_rows(rows) -> list[tuple]:
    def floats_last_sort_key(row: tuple):
        ordered = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, 0 if value is None else value) for value in ordered
        ]

    return sorted(rows, key=floats_last_sort_key)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_matches_sql(result_df, data_dir: str, statement: str) -> None:
    """Assert that ``result_df`` matches the DuckDB query's column names, types and rows, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, statement)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sorted_tables = (
        _sort_rows(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"


class JobMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


def measure_job_metrics(spark, action) -> JobMetrics:
    """Run ``action`` and return the input rows, shuffle write rows and shuffle write bytes of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return JobMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def physical_plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
