"""Test that streaming results match batch results across arrival orders, restarts, crashes and replays."""

import os
import random
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from casemill.catalog import get_package_queries
from casemill.schemas import INPUT_TABLES
from casemill.session import session_settings
from casemill.sources.store import Store
from casemill.streaming import cases, monitors, queries
from casemill.streaming.job import SUMMARY_PARTITIONS, stream_table
from tests.support import (
    arrow_table,
    assert_matches_sql,
    raw_complaint,
    read_table_rows,
    tuples,
)
from tests.test_against_sql import STATEMENTS

# Query name -> (streaming source tables, column that defines the required arrival order or None).
STREAMING_QUERIES = {
    "stream_extract_files": (["extract_files"], None),
    "stream_transform_complaints": (["raw_complaints"], None),
    "stream_load_complaints": (["raw_complaints"], "record_no"),
    "stream_daily_summary": (["stored_complaints"], None),
    "stream_quality_monitor": (["raw_complaints"], None),
    "stream_high_priority_windows": (["stored_complaints"], None),
    "stream_close_days": (["raw_complaints"], "extracted_at"),
    "stream_customer_episodes": (["stored_complaints"], None),
    "stream_current_status": (["stored_resolutions"], None),
    "stream_overdue_complaints": (["stored_complaints", "stored_resolutions"], None),
}


def write_input_batch(data_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_failing_publish(crash_point: str):
    """Return a ``Store.publish`` replacement that raises just before or just after the version is written."""
    original_publish = Store.publish

    def failing_publish(store: Store, **kwargs) -> None:
        if crash_point == "after":
            original_publish(store, **kwargs)
        raise OSError("power cut")

    return failing_publish


@pytest.mark.parametrize("name", get_package_queries("streaming"))
def test_incremental_results_match_sql_after_crash_recovery(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    data_dir, (streaming_tables, order_col) = tmp_path / "in", STREAMING_QUERIES[name]
    tables = {table: read_table_rows(awkward_dir, table) for table in INPUT_TABLES}
    for table, rows in tables.items():
        if table not in streaming_tables:
            write_input_batch(data_dir, table, rows)
        elif order_col:
            rows.sort(key=lambda row: row[order_col])
        else:
            random.Random(1).shuffle(rows)

    def run_query():
        return get_package_queries("streaming")[name](
            spark, str(data_dir), root=str(tmp_path / "job")
        )

    for batch, crash_point in enumerate([None, "before", "after"]):
        for table in streaming_tables:
            size = len(tables[table])
            write_input_batch(
                data_dir,
                table,
                tables[table][size * batch // 3 : size * (batch + 1) // 3],
            )
        if crash_point is None:
            run_query()
            continue
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Store, "publish", make_failing_publish(crash_point))
            run_query()

    assert_matches_sql(run_query(), awkward_dir, STATEMENTS[name])
    assert Store(spark, str(tmp_path / "job")).version == 3


def test_rejects_store_with_missing_checkpoint(spark, awkward_dir, tmp_path):
    queries.stream_current_status(spark, awkward_dir, root=str(tmp_path / "job"))
    shutil.copytree(
        tmp_path / "job", tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="not the one"):
        queries.stream_current_status(spark, awkward_dir, root=str(tmp_path / "copy"))


def test_extract_files_populate_customers_and_complaints(spark, awkward_dir, tmp_path):
    unreadable_df = (
        queries.stream_extract_files(spark, awkward_dir, root=str(tmp_path))
        .groupBy()
        .sum("unreadable")
    )
    store = Store(spark, str(tmp_path))
    assert_matches_sql(
        store.read("customers"), awkward_dir, STATEMENTS["read_extract_customers"]
    )
    assert_matches_sql(
        store.read("complaints"), awkward_dir, STATEMENTS["read_extract_complaints"]
    )
    assert store.read("unreadable_files").count() == unreadable_df.first()[0] == 14


def test_late_complaint_merges_two_episodes(spark, tmp_path):
    def process_batch(*days: int) -> list[tuple]:
        rows = [
            {"customer_id": 1, "complaint_date": datetime(2025, 6, day)} for day in days
        ]
        write_input_batch(tmp_path, "stored_complaints", rows)
        episodes_df = queries.stream_customer_episodes(
            spark, str(tmp_path), root=str(tmp_path / "job")
        )
        return [
            (start.day, end.day, count) for _, start, end, count in tuples(episodes_df)
        ]

    assert process_batch(1, 3) == [(1, 1, 1), (3, 3, 1)]
    assert process_batch(2) == [(1, 3, 3)]


def test_processes_file_with_old_modification_time(spark, tmp_path):
    for batch in range(2):
        write_input_batch(tmp_path, "raw_complaints", [raw_complaint(batch, "c", "k")])
        if batch:
            os.utime(tmp_path / "raw_complaints.parquet/1.parquet", (1e9, 1e9))
        counts_df = queries.stream_quality_monitor(
            spark, str(tmp_path), root=str(tmp_path / "job")
        )
    assert tuples(counts_df, "records") == [(2,)]


def test_summary_limits_state_partitions_and_preserves_session_config(
    spark, awkward_dir, tmp_path
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        queries.stream_daily_summary(spark, awkward_dir, root=str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "300"
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == SUMMARY_PARTITIONS


def test_processes_backlog_in_multiple_micro_batches(spark, awkward_dir, tmp_path):
    rows = read_table_rows(awkward_dir, "stored_resolutions")
    for start in range(4):
        write_input_batch(tmp_path, "stored_resolutions", rows[start::4])
    job = cases.current_status(
        stream_table(spark, str(tmp_path), "stored_resolutions", batch_bytes=1)
    )
    store = job.catch_up(str(tmp_path / "job"))
    assert store.version == 4
    status_df = store.read(cases.CURRENT_STATUS).drop("scored_resolution_id")
    assert_matches_sql(status_df, awkward_dir, STATEMENTS["stream_current_status"])


def test_late_records_do_not_update_closed_day(spark, tmp_path):
    def process_batch(*records: tuple[int, str, int]) -> Store:
        rows = [
            raw_complaint(
                record_no,
                "c",
                "k",
                complaint_date=complaint_date,
                extracted_at=datetime(2025, 6, day, 2),
            )
            for record_no, complaint_date, day in records
        ]
        write_input_batch(tmp_path, "raw_complaints", rows)
        queries.stream_close_days(spark, str(tmp_path), root=str(tmp_path / "job"))
        return Store(spark, str(tmp_path / "job"))

    store = process_batch((1, "2025-06-01", 2), (2, "2099-01-01", 2), (3, "junk", 2))
    assert store.read(monitors.CLOSED_DAYS).isEmpty()

    process_batch((4, "2025-06-01", 3), (5, "2025-06-01", 4))
    store = process_batch((6, "2025-06-01", 2))
    assert tuples(store.read(monitors.CLOSED_DAYS), "complaint_day", "complaints") == [
        (date(2025, 6, 1), 2)
    ]
    assert tuples(store.read(monitors.LATE_RECORDS), "record_no") == [(3,), (5,), (6,)]


@pytest.mark.parametrize("name", get_package_queries("streaming"))
def test_empty_source_directory_returns_no_rows(spark, empty_dir, tmp_path, name):
    for table in INPUT_TABLES:
        if table in STREAMING_QUERIES[name][0]:
            (tmp_path / f"{table}.parquet").mkdir()
        else:
            write_input_batch(tmp_path, table, read_table_rows(empty_dir, table))
    assert_matches_sql(
        get_package_queries("streaming")[name](spark, str(tmp_path)),
        empty_dir,
        STATEMENTS[name],
    )
