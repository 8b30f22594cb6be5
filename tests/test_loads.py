"""Tests for loads, merges and refreshes: surrogate keys, idempotency and the resulting store state."""

import json
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from casemill.plans import batches, duckdb_sql, local_load, merges, queries, summary
from casemill.sources.store import Store
from casemill.sources.tables import WAREHOUSE_TABLES, Feed, Warehouse, read_table
from casemill.vocabulary import AS_OF
from tests.support import (
    assert_matches_sql,
    dicts,
    read_table_rows,
    tuples,
    write_tables,
)


@pytest.fixture
def store(spark, awkward_dir, tmp_path) -> Store:
    return Warehouse.from_folder(spark, awkward_dir).copy(
        *WAREHOUSE_TABLES, root=str(tmp_path / "store")
    )


def get_backing_store(spark, result_df) -> Store:
    return Store(
        spark, unquote(urlparse(result_df.inputFiles()[0]).path).rpartition("/data/")[0]
    )


def assert_append_only(store: Store, data_dir: str) -> None:
    """Assert that existing rows are unchanged and new rows have new keys, a load timestamp and a valid customer ID."""
    tables = {}
    for table, entity in (("customers", "customer"), ("complaints", "complaint")):
        before = {
            row[f"{entity}_id"]: row
            for row in read_table_rows(data_dir, f"stored_{table}")
        }
        rows = dicts(store.read(table))
        after = tables[table] = {row[f"{entity}_id"]: row for row in rows}
        assert (
            len(rows)
            == len(after)
            == len({row[f"{entity}_uuid"] for row in rows})
            > len(before)
        )
        assert {row_id: after[row_id] for row_id in before} == before
        for row_id in after.keys() - before.keys():
            assert row_id > max(before) and after[row_id]["created_at"] == AS_OF
            assert after[row_id]["customer_id"] in tables["customers"]


def test_failed_load_is_logged_and_resume_preserves_keys(spark, awkward_dir):
    store = get_backing_store(spark, queries.local_load_resume(spark, awkward_dir))
    assert_append_only(store, awkward_dir)
    failed, resumed, rerun = (
        json.loads(p.read_text())
        for p in sorted(Path(store.root).glob("loads/*/*.json"))
    )
    assert [failed["status"], resumed["status"], rerun["status"]] == [
        "FAILED",
        "SUCCESS",
        "SUCCESS",
    ]
    assert failed["customers"]["inserted"] > 0 == resumed["customers"]["inserted"]
    assert (
        rerun["complaints"]["skipped"]
        == resumed["complaints"]["skipped"] + resumed["complaints"]["inserted"]
    )
    assert rerun["statistics"] == resumed["statistics"]


def test_catch_up_in_two_runs_matches_single_run(spark, awkward_dir, store):
    feed = Feed.from_folder(spark, awkward_dir)
    assert (
        batches.catch_up(store, feed, AS_OF, until=datetime(2025, 6, 3, 2)).count() == 3
    )
    reopened_store = Store(spark, store.root)
    run_log_df = batches.catch_up(reopened_store, feed, AS_OF).drop(
        "customers_skipped", "customers_dropped"
    )
    assert_matches_sql(run_log_df, awkward_dir, duckdb_sql.SCHEDULED_RUN_OUTCOMES)
    assert_append_only(reopened_store, awkward_dir)


def test_failed_catch_up_preserves_committed_groups(
    spark, awkward_dir, store, monkeypatch
):
    feed = Feed.from_folder(spark, awkward_dir)
    publish = Store.publish
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Store,
            "publish",
            lambda self, **kwargs: (
                publish(self, **kwargs) if self.version < 2 else 1 / 0
            ),
        )
        batches.catch_up(store, feed, AS_OF, group_records=280)
    reopened_store = Store(spark, store.root)
    assert reopened_store.read(batches.SCHEDULE_LOG).count() == 3
    run_log_df = batches.catch_up(reopened_store, feed, AS_OF).drop(
        "customers_skipped", "customers_dropped"
    )
    assert_matches_sql(run_log_df, awkward_dir, duckdb_sql.SCHEDULED_RUN_OUTCOMES)


def test_late_arriving_extract_is_loaded(spark, awkward_dir, store):
    feed = Feed.from_folder(spark, awkward_dir)
    partial_feed = Feed(*(df.where("day(extracted_at) != 2") for df in feed))
    assert [
        batches.catch_up(store, source, AS_OF).count()
        for source in (partial_feed, feed, feed)
    ] == [5, 6, 6]


def test_skips_previously_loaded_uploads(spark, awkward_dir, store):
    uploads_df = read_table(spark, awkward_dir, "csv_uploads")
    batches.load_uploads(store, uploads_df.where("upload_id < 15"), AS_OF)
    reopened_store = Store(spark, store.root)
    assert_matches_sql(
        batches.load_uploads(reopened_store, uploads_df, AS_OF),
        awkward_dir,
        duckdb_sql.UPLOAD_OUTCOMES,
    )
    assert_append_only(reopened_store, awkward_dir)


def test_sampled_complaints_get_open_resolution_and_are_not_resampled(
    awkward_dir, store
):
    inserted = dicts(
        local_load.open_unhandled_complaints(
            store, store.read("complaints"), AS_OF
        ).rows
    )
    existing = read_table_rows(awkward_dir, "stored_resolutions")
    assert inserted and {row["resolution_status"] for row in inserted} == {"Open"}
    assert min(row["resolution_id"] for row in inserted) > max(
        row["resolution_id"] for row in existing
    )
    assert store.read("complaint_resolutions").count() == len(existing) + len(inserted)
    assert (
        local_load.open_unhandled_complaints(
            store, store.read("complaints"), AS_OF
        ).count
        == 0
    )


def test_merge_is_idempotent_and_preserves_keys_and_other_columns(
    spark, awkward_dir, store
):
    feed = Feed.from_folder(spark, awkward_dir)
    old_customers_df = store.read("customers").drop(*merges.DEMOGRAPHIC_COLUMNS)
    old_complaints_df = store.read("complaints").drop("status")
    assert all(merges.merge_feed(store, feed, AS_OF).values())
    assert merges.merge_feed(store, feed, AS_OF) == {"customers": 0, "complaints": 0}

    customers_df, complaints_df = map(Store(spark, store.root).read, Feed._fields)
    demographics_sql = f"SELECT * EXCLUDE (action) FROM ({duckdb_sql.MERGED_CUSTOMERS})"
    assert_matches_sql(
        customers_df.select("customer_uuid", *merges.DEMOGRAPHIC_COLUMNS),
        awkward_dir,
        demographics_sql,
    )
    statuses_sql = f"SELECT complaint_id, status FROM ({duckdb_sql.MERGED_STATUSES})"
    assert_matches_sql(
        complaints_df.select("complaint_id", "status"), awkward_dir, statuses_sql
    )

    assert set(tuples(old_customers_df)) < set(
        tuples(customers_df, *old_customers_df.columns)
    )
    assert tuples(old_complaints_df) == tuples(
        complaints_df, *old_complaints_df.columns
    )
    new_ids = tuples(
        store.read("customer_changes").where("action = 'inserted'"), "customer_id"
    )
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > max(
        tuples(old_complaints_df, "customer_id")
    )


def test_cloud_surrogate_keys_map_one_to_one_to_uuids(spark, awkward_dir):
    rows = dicts(queries.cloud_load_refresh(spark, awkward_dir))
    for entity in ("complaint", "customer"):
        pairs = {(row[f"{entity}_id"], row[f"{entity}_uuid"]) for row in rows}
        ids, uuids = map(set, zip(*pairs))
        assert len(pairs) == len(ids) == len(uuids) and None not in ids
    ids = [
        row_id
        for (row_id,) in tuples(
            queries.cloud_load_resolutions(spark, awkward_dir), "resolution_id"
        )
    ]
    assert len(set(ids)) == len(ids) and None not in ids


@pytest.mark.parametrize(
    "load", [queries.local_load_complaints, queries.cloud_load_refresh]
)
def test_loaded_complaints_are_sorted_by_date_within_files(
    spark, awkward_dir, tmp_path, load
):
    feed = {
        table: read_table_rows(awkward_dir, table)
        for table in ("raw_customers", "raw_complaints")
    }
    paths = (
        get_backing_store(spark, load(spark, write_tables(tmp_path, **feed)))
        .read("complaints")
        .inputFiles()
    )
    dates_per_file = [
        pq.read_table(urlparse(path).path)["complaint_date"].to_pylist()
        for path in paths
    ]
    assert dates_per_file and all(dates == sorted(dates) for dates in dates_per_file)


def test_refresh_is_idempotent_and_rewrites_only_affected_days(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse.from_folder(spark, awkward_dir)
    since = datetime(2025, 6, 24)
    store = Store(spark, str(tmp_path))
    summary.save(store, summary.before(warehouse, since))
    initial_files = set(store.read(summary.SUMMARY_TABLE).inputFiles())
    for _ in range(2):
        refreshed_days = summary.refresh(store, warehouse, since)

    summary_df = Store(spark, store.root).read(summary.SUMMARY_TABLE)
    assert_matches_sql(summary_df, awkward_dir, duckdb_sql.REFRESHED_SUMMARY)
    assert initial_files & set(summary_df.inputFiles())
    rewritten_df = spark.read.parquet(*set(summary_df.inputFiles()) ^ initial_files)
    assert {day for (day,) in tuples(rewritten_df, "complaint_day")} <= set(
        refreshed_days
    )
    assert summary.refresh(store, warehouse, datetime(2099, 1, 1)) == []
