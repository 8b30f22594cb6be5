"""Test extracts, landed files, uploads, mock feeds, chat requests and the JDBC export."""

import csv
import io
import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id, stddev

from casemill import vocabulary as V
from casemill.chat import calls
from casemill.chat.queries import build_chat_requests
from casemill.quality.audits import audit_resolution_hours, integrity_violations
from casemill.sources import documents, mock, uploads
from casemill.sources.extracts import read_extract, write_extract
from casemill.sources.formats import read_rows, write_rows
from casemill.sources.jdbc import append_new_rows, export_warehouse
from casemill.sources.queries import generate_mock_complaints, generate_mock_resolutions
from casemill.sources.store import Store
from casemill.sources.tables import WAREHOUSE_TABLES, Feed, Warehouse, read_table
from tests.support import dicts, create_df, read_table_rows, tuples, write_tables


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_edge_case_values_round_trip_through_files(spark, tmp_path, file_format):
    values = [
        None,
        "",
        "NULL",
        "\\N",
        " a ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "a\r\nb",
        "\r",
        "\n",
        "#",
    ]
    values += ["\x00", "\ufeff"]
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 123456),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        None,
    ] * 4
    df = create_df(
        spark,
        "a string, n int, at timestamp_ntz, z string",
        zip(values, range(16), timestamps, values),
    )
    assert write_rows(df, str(tmp_path / "out"), file_format) == {"rows": 16}
    assert tuples(
        read_rows(spark, str(tmp_path / "out"), file_format, df.schema)
    ) == tuples(df)


def test_extract_round_trips_with_timestamp_and_row_counts(
    spark, awkward_dir, tmp_path
):
    feed = Feed.from_folder(spark, awkward_dir)
    run_time = datetime(2025, 7, 1, 2, 3, 4)
    first_path, second_path = (
        write_extract(feed, str(tmp_path), "JSON", run_time)["extract_path"]
        for _ in range(2)
    )
    assert (Path(first_path).name, Path(second_path).name) == (
        "20250701_020304",
        "20250701_020304_2",
    )

    extracted_feed, metadata = read_extract(spark, first_path)
    assert tuples(extracted_feed.customers) == tuples(feed.customers)
    assert metadata["generated_at"] == "2025-07-01T02:03:04"
    assert (metadata["total_customers"], metadata["total_complaints"]) == (150, 500)


def test_unknown_format_is_rejected_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="xml"):
        write_extract(
            Feed.from_folder(spark, awkward_dir), str(tmp_path), "xml", V.AS_OF
        )
    assert not list(tmp_path.iterdir())


def test_flattens_landed_documents_and_quarantines_malformed_files(spark, tmp_path):
    # Synthetic documents; the second is deliberately truncated.
    body = json.dumps(
        {"customers": [{"customer_uuid": "é"}, {"region": 5}], "complaints": []},
        ensure_ascii=False,
    )
    (tmp_path / "in/desk").mkdir(parents=True)
    (tmp_path / "in/desk/100% good.json").write_text(body, encoding="utf-8")
    (tmp_path / "in/cut.json").write_text(body[:-1], encoding="utf-8")
    (tmp_path / "in/no bytes.json").touch()
    store = Store(spark, str(tmp_path / "store"))
    documents.flatten_into(
        store, documents.read_landed_files(spark, str(tmp_path / "in")), "customers"
    )

    assert tuples(store.read("customers"), "position", "customer_uuid", "region") == [
        (0, "é", None),
        (1, None, "5"),
    ]
    quarantined = tuples(store.read(documents.UNREADABLE_FILES), "file_name", "body")
    assert [(Path(name).name, raw_body) for name, raw_body in quarantined] == [
        ("cut.json", body[:-1]),
        ("no bytes.json", ""),
    ]


def test_parse_documents_tolerates_unknown_fields_and_duplicate_keys(spark):
    # Synthetic documents, all valid JSON.
    leading_fields = [
        '"_end": "2025-06-01"',
        '"metadata": {"a": 1, "a": 2, "num_complaints": 2}',
        '"metadata": "{\\"a\\": 1}"',
    ]
    complaints = r'[{"priority": {"a": 1, "a": 2}}, {"priority": 3, "status": "\"priority\": \"x"}]'
    bodies = [
        f'{{{field}, "customers": [], "complaints": {complaints}}}'
        for field in leading_fields
    ]
    parsed_df = documents.parse_documents(
        create_df(spark, "file_name int, body string", enumerate(bodies))
    )
    assert tuples(parsed_df.where("readable"), "file_name", "declared_complaints") == [
        (0, None),
        (1, 2),
        (2, None),
    ]
    records = tuples(documents.records(parsed_df, "complaints"), "priority", "status")
    assert set(records) == {(None, None), (3, '"priority": "x')}


def test_parse_completions_tolerates_duplicate_keys(spark):
    # Synthetic chat response.
    choices = '[{"i": 0, "i": 0, "message": {"content": "Hi"}}]'
    response = (
        f'{{"choices": {choices}, "usage": {{"a": 1, "a": 1, "total_tokens": 5}}}}'
    )
    calls_df = create_df(
        spark,
        "call_id long, called_at timestamp_ntz, response string",
        [(1, V.AS_OF, response)],
    )
    assert tuples(
        calls.parse_completions(calls_df), "valid", "content", "total_tokens"
    ) == [(True, "Hi", 5)]


def test_large_document_records_are_split_across_partitions(spark, tmp_path):
    body = json.dumps(
        {"customers": [{"customer_uuid": "k" * 400}] * 6000, "complaints": []}
    )
    landed_df = create_df(
        spark,
        "file_name string, landed_at timestamp_ntz, body string",
        [("large.json", V.AS_OF, body)],
    )
    store = Store(spark, str(tmp_path))
    assert documents.flatten_into(store, landed_df, "customers")["customers"] == 6000
    repartitioned_df = documents.get_repartitioned_records(
        documents.parse_documents(landed_df), "customers"
    )
    assert (
        len(store.read("customers").inputFiles())
        == repartitioned_df.select(spark_partition_id()).distinct().count()
        == 4
    )


def test_read_landed_files_rejects_empty_path(spark):
    with pytest.raises(ValueError):
        documents.read_landed_files(spark, "")


@pytest.mark.parametrize("entity", uploads.SCHEMAS_BY_ENTITY)
def test_upload_parsing_matches_python_csv_module(spark, sample_dir, entity):
    columns = uploads.SCHEMAS_BY_ENTITY[entity].names
    expected = []
    for upload in read_table_rows(sample_dir, "csv_uploads"):
        records = list(
            filter(
                None, csv.reader(io.StringIO(upload[f"{entity}_csv"] or "", newline=""))
            )
        )[1:]
        for position, fields in enumerate(records):
            values = (
                [value or None for value in fields]
                if len(fields) == len(columns)
                else [None] * len(columns)
            )
            expected.append((upload["upload_id"], position, *values))
    actual_df = uploads.upload_records(
        read_table(spark, sample_dir, "csv_uploads"), entity
    )
    assert tuples(actual_df, "upload_id", "position", *columns) == sorted(expected)


def test_malformed_upload_records_preserve_raw_text(spark, tmp_path):
    uploads_df = create_df(
        spark,
        "upload_id long, customers_csv string, complaints_csv string",
        [(1, 'h\na,"b\nc"', None)],
    )
    store = Store(spark, str(tmp_path))
    assert uploads.unpack_into(store, uploads_df) == {
        uploads.RECORDS: 0,
        uploads.MALFORMED_RECORDS: 1,
    }
    assert tuples(store.read(uploads.MALFORMED_RECORDS), "record_text") == [
        ('a,"b\nc"',)
    ]


def keyword_severity(text: str) -> str | None:
    return next(
        (
            severity
            for severity, keywords in V.SEVERITY_KEYWORDS.items()
            if any(keyword in text.lower() for keyword in keywords)
        ),
        None,
    )


@pytest.mark.parametrize(
    ("rules", "customer_count", "days"), [("local", 1000, 90), ("cloud", 2100, 366)]
)
def test_mock_feed_is_consistent(spark, rules, customer_count, days):
    customers, complaints = map(dicts, mock.mock_feed(spark, 3000, rules, V.AS_OF))
    assert (
        len({row["customer_uuid"] for row in customers})
        == len(customers)
        == customer_count
    )
    assert len({row["complaint_uuid"] for row in complaints}) == len(complaints) == 3000
    assert {row["customer_uuid"] for row in complaints} <= {
        row["customer_uuid"] for row in customers
    }
    assert {row["region"] for row in customers} == set(V.REGIONS)
    assert {row["complaint_type"] for row in complaints} == set(V.TYPE_CATEGORIES)
    assert all(None not in row.values() for row in customers + complaints)
    for row in complaints:
        assert (
            timedelta(0)
            <= V.AS_OF - datetime.fromisoformat(row["complaint_date"])
            <= timedelta(days)
        )
        assert keyword_severity(row["complaint_text"]) in (row["severity"], None)

    no_keyword_counts = Counter(
        row["severity"]
        for row in complaints
        if not keyword_severity(row["complaint_text"])
    )
    expected = mock.SEVERITY_WEIGHTS if rules == "local" else {"Medium": 100}
    assert {
        severity: 100 * count / no_keyword_counts.total()
        for severity, count in no_keyword_counts.items()
    } == pytest.approx(expected, abs=5)


def test_mock_records_depend_on_seed_not_partitioning(spark):
    def generate_customers(num_partitions: int, seed: int):
        return tuples(
            mock.mock_customers(
                spark.range(0, 50, 1, num_partitions).toDF("record_no"), V.AS_OF, seed
            )
        )

    assert (
        generate_customers(1, seed=0)
        == generate_customers(7, seed=0)
        != generate_customers(1, seed=1)
    )
    assert mock.customer_count(1, "local") == mock.customer_count(1, "cloud") == 1


def test_every_stored_customer_gets_mock_complaints(spark, awkward_dir):
    rows = dicts(generate_mock_complaints(spark, awkward_dir))
    counts_by_customer = Counter(row["customer_uuid"] for row in rows)
    assert set(counts_by_customer) == {
        row["customer_uuid"] for row in read_table_rows(awkward_dir, "stored_customers")
    }
    assert set(counts_by_customer.values()) <= {1, 2, 3, 4, 5}
    assert (
        len({row["record_no"] for row in rows})
        == len({row["complaint_uuid"] for row in rows})
        == len(rows)
    )


def test_every_complaint_without_resolution_gets_valid_mock_resolution(
    spark, awkward_dir
):
    rows = dicts(generate_mock_resolutions(spark, awkward_dir))
    stored_ids, ids_with_resolution = (
        {row["complaint_id"] for row in read_table_rows(awkward_dir, table)}
        for table in ("stored_complaints", "stored_resolutions")
    )
    assert sorted(row["complaint_id"] for row in rows) == sorted(
        stored_ids - ids_with_resolution
    )
    assert {row["resolution_status"] for row in rows} == set(V.STATUSES)
    for row in rows:
        resolution_date = row["resolution_date"]
        hours = row["resolution_time_hours"]
        score = row["customer_satisfaction_score"]
        if row["resolution_status"] in ("Resolved", "Closed"):
            assert resolution_date <= V.AS_OF and 1 <= hours <= 168 and 3 <= score <= 5
        else:
            assert resolution_date is hours is score is None


def test_mock_resolutions_add_no_audit_findings(spark, sample_dir, tmp_path):
    store = Warehouse.from_folder(spark, sample_dir).copy(
        *WAREHOUSE_TABLES, root=str(tmp_path)
    )

    def run_audits() -> list:
        return [
            tuples(audit(Warehouse(store.read)))
            for audit in (audit_resolution_hours, integrity_violations)
        ]

    baseline_findings = run_audits()
    assert (
        store.append(
            "complaint_resolutions", generate_mock_resolutions(spark, sample_dir)
        ).count
        > 100
    )
    assert run_audits() == baseline_findings


def test_duplicate_lookup_keys_count_as_integrity_violations(spark, tmp_path):
    types = [{"type_id": 1, "type_name": "A"}, {"type_id": 1, "type_name": "B"}]
    severities = [
        {"severity_id": n, "severity_name": "Low", "severity_level": n}
        for n in range(3)
    ]
    warehouse = Warehouse.from_folder(
        spark, write_tables(tmp_path, complaint_types=types, severity_levels=severities)
    )
    assert tuples(
        integrity_violations(warehouse).where("NOT passed"), "column_name", "violations"
    ) == [
        ("severity_name", 2),
        ("type_id", 1),
    ]


@pytest.mark.parametrize(
    ("severity", "expected"),
    [("Critical", (2, 0.5)), ("Medium", (24, 6)), ("P1", (72, 12))],
)
def test_mock_hours_depend_on_severity(spark, severity, expected):
    complaints_df = spark.range(8000).selectExpr(
        "string(id) AS complaint_uuid",
        f"'{severity}' AS severity",
        "if(id < 5000, 'Closed', 'Open') AS status",
    )
    hours = mock.mock_resolution_hours()
    actual = complaints_df.agg(F.count(hours), avg(hours), stddev(hours)).first()
    assert tuple(actual) == pytest.approx((5000, *expected), rel=0.04)


def test_chat_requests_decode_to_their_prompts(spark, awkward_dir):
    prompts = {
        row["call_id"]: row["prompt"]
        for row in read_table_rows(awkward_dir, "chat_calls")
    }
    requests = dicts(build_chat_requests(spark, awkward_dir))
    assert sorted(row["call_id"] for row in requests) == sorted(prompts)
    for row in requests:
        content = prompts[row["call_id"]] or calls.DEFAULT_PROMPT
        assert (row["content"], row["used_default"]) == (
            content,
            not prompts[row["call_id"]],
        )
        message = {"role": "user", "content": content}
        assert json.loads(row["request"]) == {
            "model": "gpt-4o-mini",
            "messages": [message],
            "temperature": 0.7,
        }


def test_export_creates_all_tables_without_overwriting(spark, awkward_dir):
    with patch.object(DataFrameWriter, "jdbc") as mock_write:
        export_warehouse(
            Warehouse.from_folder(spark, awkward_dir),
            "jdbc:made-up:",
            {"user": "nobody"},
            "new_",
        )
    assert [call.args[1] for call in mock_write.call_args_list] == [
        f"new_{table}" for table in WAREHOUSE_TABLES
    ]
    expected_properties = {"batchsize": "1000", "numPartitions": "8", "user": "nobody"}
    assert mock_write.call_args.kwargs == {
        "mode": "errorifexists",
        "properties": expected_properties,
    }


def test_incremental_export_appends_only_missing_rows(spark, awkward_dir):
    warehouse = Warehouse.from_folder(spark, awkward_dir)
    writes_by_table = {}
    exported = warehouse.where(
        customers=col("customer_id") < 18, complaints=col("complaint_id") != 7
    )

    def fake_read(reader, url, table, *bounds, properties):
        return exported.read(table)

    def fake_write(writer, url, table, mode, properties):
        writes_by_table[table] = (mode, [row[0] for row in tuples(writer._df)])

    with patch.object(DataFrameReader, "jdbc", fake_read), patch.object(
        DataFrameWriter, "jdbc", fake_write
    ):
        assert list(append_new_rows(warehouse, "jdbc:made-up:", {}).values()) == [
            0,
            0,
            2,
            1,
            0,
        ]
    assert list(writes_by_table) == list(WAREHOUSE_TABLES)
    assert (writes_by_table["customers"], writes_by_table["complaints"]) == (
        ("append", [18, 19]),
        ("append", [7]),
    )
