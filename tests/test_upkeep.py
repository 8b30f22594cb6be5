"""Test retries, key uniqueness validation, archiving and erasure on synthetic records with hand-computed results."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from casemill.plans import archive, batches, erasure, key_gate, queries
from casemill.quality.queries import (
    cloud_quality_report,
    complaints_ahead_of_customer,
    rejected_complaints,
)
from casemill.reports import cloud, local
from casemill.reports.statistics import store_statistics
from casemill.session import get_shared_dir
from casemill.sources.store import Store
from casemill.sources.tables import WAREHOUSE_TABLES, Feed, Warehouse, read_table
from casemill.transforms.queries import parse_complaint_dates
from casemill.vocabulary import AS_OF
from tests.support import (
    dicts,
    create_df,
    raw_complaint,
    raw_customer,
    tuples,
    write_tables,
)


def create_store(spark, data_dir: str, base_dir: Path) -> Store:
    return Warehouse.from_folder(spark, data_dir).copy(
        *WAREHOUSE_TABLES, root=str(base_dir / "store")
    )


def find_leftover_dirs(spark, action) -> list[Path]:
    """Run ``action`` and return the new directories it leaves in the shared directory."""
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.iterdir())
    action()
    return sorted(set(shared_dir.iterdir()) - existing_paths)


def test_retry_inserts_only_loadable_records_and_retains_pending(spark, tmp_path):
    june_2 = datetime(2025, 6, 2, 2)
    june_3 = datetime(2025, 6, 3, 2)
    complaints = [
        raw_complaint(1, "early", "bo"),
        raw_complaint(2, "early", "bo"),
        raw_complaint(3, "re-sent", "bo"),
        raw_complaint(4, "undated", "bo", complaint_date="junk"),
        raw_complaint(5, "later", "cy"),
        raw_complaint(6, "re-sent", "bo", extracted_at=june_2),
    ]
    customers = [
        raw_customer(1, "bo", extracted_at=june_2),
        raw_customer(2, "cy", extracted_at=june_3),
    ]
    data_dir = write_tables(
        tmp_path, raw_customers=customers, raw_complaints=complaints
    )
    assert tuples(
        complaints_ahead_of_customer(spark, data_dir), "record_no", "hours_ahead"
    ) == [(1, 24), (5, 48)]

    store = create_store(spark, data_dir, tmp_path)
    feed = Feed.from_folder(spark, data_dir)
    batches.catch_up(store, feed, AS_OF, until=june_2)
    max_id = store.highest_id("complaint_id")
    first_row, *other_rows = tuples(
        batches.retry_dropped(store, AS_OF), "record_no", "outcome", "complaint_id"
    )
    assert first_row[:2] == (1, "inserted") and first_row[2] > max_id
    assert other_rows == [
        (2, "skipped", None),
        (3, "skipped", None),
        (4, "invalid", None),
        (5, "waiting", None),
    ]
    counts = json.loads(max(Path(store.root).glob("loads/*/*.json")).read_text())[
        batches.RETRY_LOG
    ]
    assert counts == {
        "dropped": 5,
        "invalid": 1,
        "waiting": 1,
        "skipped": 2,
        "inserted": 1,
    }
    assert tuples(batches.retry_dropped(store, AS_OF), "record_no", "outcome") == [
        (5, "waiting")
    ]

    batches.catch_up(store, feed, AS_OF)
    assert tuples(
        batches.retry_dropped(Store(spark, store.root), AS_OF), "record_no", "outcome"
    ) == [(5, "inserted")]
    warehouse = Warehouse.from_folder(spark, store.root)
    rows = tuples(
        warehouse.complaints.join(warehouse.customers, "customer_id"),
        "complaint_uuid",
        "customer_uuid",
    )
    assert rows == [("early", "bo"), ("later", "cy"), ("re-sent", "bo")]


def test_accepts_only_csv_pairs_without_duplicate_keys(spark, tmp_path):
    ann = "ann,,,,"
    bo = "bo,,,,"
    case = "c1,ann,,,,"
    orphan = "c1,nobody,,,,"
    pairs = [
        ([ann, "short", ",,,,"], [case, orphan]),
        ([ann, ann, bo], [case]),
        ([ann], [case] * 3),
        ([ann], ['"open']),
    ]
    rows = [
        (upload_id, *("\n".join(["header", *lines]) for lines in pair))
        for upload_id, pair in enumerate(pairs)
    ]
    uploads_df = create_df(
        spark, "upload_id long, customers_csv string, complaints_csv string", rows
    )
    assert tuples(
        key_gate.load_pairs_with_unique_keys(Store(spark, str(tmp_path)), uploads_df)
    ) == [
        (0, "accepted", 3, 0, 0, 1, 1),
        (1, "refused", 0, 1, 0, 0, 0),
        (2, "refused", 0, 0, 2, 0, 0),
        (3, "unreadable", 0, 0, 0, 0, 0),
    ]
    store = Store(spark, str(tmp_path))
    assert tuples(store.read("accepted_complaints"), "upload_id", "customer_uuid") == [
        (0, "ann")
    ]
    assert tuples(store.read(key_gate.ERRORS), "upload_id", "uuid") == [
        (1, "ann"),
        (2, "c1"),
        (3, None),
    ]


def test_archive_recovers_from_crash_and_partitions_by_month(
    spark, tmp_path, monkeypatch
):
    july = datetime(2024, 7, 9)
    august = datetime(2024, 8, 9)
    cutoff = datetime(2025, 1, 1)
    cases = [
        (july, "CLOSED"),
        (august, "Open"),
        (july, "Closed"),
        (july, "Open"),
        (cutoff, "Closed"),
        (july, None),
    ]
    entries = [
        (1, "Open", None),
        (1, "resolved", august),
        (2, "Open", None),
        (3, "Closed", cutoff),
        (9, "Open", july),
    ]
    complaints = [
        {"complaint_id": i, "complaint_date": ts, "status": status}
        for i, (ts, status) in enumerate(cases)
    ]
    resolutions = [
        {
            "resolution_id": i,
            "complaint_id": complaint_id,
            "resolution_status": status,
            "created_at": created_at,
        }
        for i, (complaint_id, status, created_at) in enumerate(entries)
    ]
    data_dir = write_tables(
        tmp_path, stored_complaints=complaints, stored_resolutions=resolutions
    )
    root = create_store(spark, data_dir, tmp_path).root
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Store, "publish", None)
        archive.archive_finished(Store(spark, root), cutoff)

    counts = [
        list(archive.archive_finished(Store(spark, root), cutoff).values())
        for _ in range(2)
    ]
    assert [(table["moved"], table["kept"]) for run in counts for table in run] == [
        (2, 4),
        (2, 3),
        (0, 4),
        (0, 3),
    ]
    store = Store(spark, root)
    partitions = [date(2024, 8, 1)]
    assert tuples(store.read("complaints"), "complaint_id") == [(2,), (3,), (4,), (5,)]
    assert tuples(
        store.read("archived_complaints", partitions), "complaint_id", "status"
    ) == [(1, "Open")]
    assert tuples(store.read("archived_resolutions", partitions), "resolution_id") == [
        (0,),
        (1,),
    ]


def test_archived_complaint_is_not_reloaded(spark, tmp_path):
    old = {
        "complaint_id": 1,
        "complaint_uuid": "old",
        "complaint_date": datetime(2024, 7, 9),
        "status": "Closed",
    }
    feed = {
        "raw_customers": [raw_customer(1, "ann")],
        "raw_complaints": [raw_complaint(1, "old", "ann")],
    }
    data_dir = write_tables(tmp_path, stored_complaints=[old], **feed)
    store = create_store(spark, data_dir, tmp_path)
    archive.archive_finished(store, datetime(2025, 1, 1))
    loads_df = batches.catch_up(store, Feed.from_folder(spark, data_dir), AS_OF)
    assert tuples(loads_df, "complaints_inserted", "complaints_skipped") == [(0, 1)]


def test_erased_values_are_absent_from_all_output_files(spark, tmp_path):
    rows = [
        {"customer_id": i, "customer_uuid": key, "email": f"{key}-secret"}
        for i, key in enumerate(["ann", "bo"])
    ]
    data_dir = write_tables(
        tmp_path,
        stored_customers=rows,
        stored_complaints=[
            {"complaint_id": 5, "customer_id": 0, "complaint_text": "ann-secret"}
        ],
        stored_resolutions=[
            {"resolution_id": 9, "complaint_id": 5, "resolution_notes": "ann-secret"}
        ],
        raw_complaints=[raw_complaint(1, None, "Ann", complaint_text="ann-secret")],
        erasure_requests=[
            {"request_id": 1, "customer_uuid": "ANN"},
            {"request_id": 2, "customer_uuid": "bo "},
        ],
    )
    (output_dir,) = find_leftover_dirs(
        spark, lambda: queries.erase_customers(spark, data_dir)
    )
    content = [
        pq.read_table(file).to_pylist() for file in output_dir.rglob("*.parquet")
    ]
    content += [file.read_text() for file in output_dir.rglob("*.json")]
    assert "bo-secret" in str(content) and "ann-secret" not in str(content)
    store = Store(spark, str(output_dir))
    assert list(store.note["erased"].values()) == [1, 1, 1, 1]
    assert tuples(store.read(erasure.UNMATCHED_REQUESTS_TABLE), "request_id") == [(2,)]


def test_erasure_preserves_totals_and_is_idempotent(spark, awkward_dir, tmp_path):
    def collect_reports(store: Store) -> list:
        tables = Warehouse(store.read)
        views = (
            local.summary_view(local.analytics_view(tables)),
            cloud.summary_view(tables),
            store_statistics(tables),
        )
        return list(map(tuples, views))

    store = create_store(spark, awkward_dir, tmp_path)
    requests_df = read_table(spark, awkward_dir, "erasure_requests")
    erased_once = erasure.erase(store, requests_df, str(tmp_path / "once"))
    erased_twice = erasure.erase(erased_once, requests_df, str(tmp_path / "twice"))
    assert (
        collect_reports(erased_once) == collect_reports(store)
        and erased_once.note["erased"]["complaints"] > 0
    )
    assert all(
        tuples(erased_twice.read(table)) == tuples(erased_once.read(table))
        for table in erased_once
    )


def test_quality_jobs_write_quarantined_records_and_report(spark, tmp_path):
    bad_date_row = raw_complaint(
        1, "c1", "stranger", complaint_date="junk", created_at="2025-06-01"
    )
    data_dir = write_tables(tmp_path, raw_complaints=[bad_date_row])

    (quarantine_dir,) = find_leftover_dirs(
        spark, lambda: rejected_complaints(spark, data_dir)
    )
    assert dicts(spark.read.parquet(str(quarantine_dir))) == [
        bad_date_row | {"reason": "bad_date"}
    ]
    (parse_errors_dir,) = find_leftover_dirs(
        spark, lambda: parse_complaint_dates(spark, data_dir)
    )
    assert tuples(spark.read.parquet(str(parse_errors_dir))) == [(1, "junk")]

    output_dirs = find_leftover_dirs(
        spark, lambda: cloud_quality_report(spark, data_dir)
    )
    (report,) = [
        json.loads(file.read_text())
        for path in output_dirs
        for file in path.glob("quality_report.json")
    ]
    assert (
        report["orphaned_customer_uuids"] == ["stranger"]
        and report["data_types"]["complaints"]["priority"] == "int"
    )
    expected_metric = ("complaints", "missing_values", "complaint_date", 1)
    assert expected_metric in [tuple(metric.values()) for metric in report["metrics"]]
