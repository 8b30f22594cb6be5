"""Read and shuffle costs with auto-broadcast disabled: incremental jobs stay cheap and text is parsed only once."""

import random
from collections import Counter
from datetime import timedelta
from uuid import UUID

import pytest
from pyspark.sql.functions import udf

from casemill import schemas
from casemill.plans import cloud_run, local_run, queries, summary
from casemill.plans.runs import SUCCESS, RunOptions
from casemill.reports.local import daily_trend
from casemill.session import create_small_df
from casemill.sources import extracts, formats
from casemill.sources.store import Store
from casemill.sources.tables import Warehouse
from casemill.streaming import cases
from casemill.vocabulary import AS_OF
from tests.support import raw_complaint, raw_customer, measure_job_metrics, write_tables

HISTORY_ROWS = 4000


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    """Complaints across ten key ranges, each with its own customer and resolution. Only the last three are recent."""
    rows = []
    for i in range(HISTORY_ROWS):
        created_at = AS_OF - timedelta(days=1 if i >= HISTORY_ROWS - 3 else 100)
        keys = dict.fromkeys(
            schemas.SURROGATE_KEYS.values(), i * 10 * cases.RANGE_KEYS // HISTORY_ROWS
        )
        timestamps = dict.fromkeys(
            ("complaint_date", "resolution_date", "created_at"), created_at
        )
        rows.append(
            keys
            | timestamps
            | {"type_id": 1, "severity_id": 1, "resolution_status": "Closed"}
        )
    tables = dict.fromkeys(
        ("stored_customers", "stored_complaints", "stored_resolutions"), rows
    )
    return Warehouse.from_folder(
        spark, write_tables(tmp_path_factory.mktemp("history"), **tables)
    )


@pytest.mark.parametrize(
    "make_job",
    [
        lambda tables: cases.current_status(tables.resolutions),
        lambda tables: cases.customer_episodes(tables.complaints),
        lambda tables: cases.deadlines(tables.complaints, tables.resolutions, tables),
    ],
    ids=["status", "episodes", "deadlines"],
)
def test_small_batch_reads_one_partition_without_shuffling_history(
    spark, as_if_large, warehouse, tmp_path, make_job
):
    store = Store(spark, str(tmp_path))
    job = make_job(warehouse)
    job.apply(store, job.stream)
    (table,) = store
    count = store.read(table).count()
    other_files = set(store.read(table, range(1, 10)).inputFiles())
    batch_df = create_small_df(
        spark, [row.asDict() for row in job.stream.take(2)], job.stream.schema
    )
    metrics = measure_job_metrics(spark, lambda: job.apply(store, batch_df))
    assert metrics.rows_read < 0.6 * HISTORY_ROWS and metrics.rows_shuffled < 100
    assert (
        len(other_files) >= 9
        and other_files < set(store.read(table).inputFiles())
        and store.read(table).count() == count
    )


def test_recent_day_reports_do_not_shuffle_history(
    spark, as_if_large, warehouse, tmp_path
):
    store = Store(spark, str(tmp_path))
    since = AS_OF - timedelta(days=7)
    rebuild = measure_job_metrics(
        spark, lambda: summary.save(store, summary.before(warehouse, since))
    )
    refresh = measure_job_metrics(
        spark, lambda: summary.refresh(store, warehouse, since)
    )
    trend = measure_job_metrics(spark, lambda: daily_trend(warehouse, AS_OF).collect())
    assert (
        max(refresh.rows_shuffled, trend.rows_shuffled) < 200
        and rebuild.rows_shuffled > HISTORY_ROWS
    )


@pytest.mark.parametrize("run", [local_run.run, cloud_run.run])
def test_run_parses_each_complaint_file_once(
    spark, as_if_large, tmp_path, monkeypatch, run
):
    read_rows, counters = formats.read_rows, []

    def read_rows_with_counter(spark, path: str, file_format: str, schema):
        counter = spark.sparkContext.accumulator(0)
        counters.append((path.rpartition("/")[2], file_format, counter))
        count_udf = udf(lambda: counter.add(1) is None, "boolean").asNondeterministic()
        return read_rows(spark, path, file_format, schema).where(count_udf())

    for module in (formats, extracts):
        monkeypatch.setattr(module, "read_rows", read_rows_with_counter)
    complaints = [raw_complaint(i, f"c{i}", "ann") for i in range(50)]
    data_dir = write_tables(
        tmp_path, raw_customers=[raw_customer(1, "ann")], raw_complaints=complaints
    )
    options = RunOptions(
        str(tmp_path / "out"), str(tmp_path / "store"), data_dir=data_dir
    )
    assert run(spark, options)["status"] == SUCCESS
    parsed_counts = sum(
        (
            Counter({f"{entity} {fmt}": counter.value})
            for entity, fmt, counter in counters
        ),
        Counter(),
    )
    assert parsed_counts == {
        "customers json": 1,
        "complaints json": 50,
        "customers csv": 1,
        "complaints csv": 50,
    }


def test_refresh_extract_pair_and_store_stay_within_size_budget(
    spark, tmp_path, monkeypatch
):
    # The keys and complaints are synthetic.
    rng = random.Random(0)
    customer_key, *keys = (
        str(UUID(int=rng.getrandbits(128))) for _ in range(HISTORY_ROWS + 1)
    )
    complaints = [raw_complaint(i, key, customer_key) for i, key in enumerate(keys)]
    data_dir = write_tables(
        tmp_path / "in",
        raw_customers=[raw_customer(1, customer_key)],
        raw_complaints=complaints,
    )
    monkeypatch.setattr(queries, "new_folder", lambda *_: str(tmp_path / "shared"))
    loaded_rows = queries.cloud_load_refresh(spark, data_dir).collect()
    assert sorted(row["complaint_uuid"] for row in loaded_rows) == sorted(keys)
    assert (
        sum(path.stat().st_size for path in (tmp_path / "shared").rglob("part-*"))
        < 150 * HISTORY_ROWS
    )
