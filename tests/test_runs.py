"""End-to-end pipeline tests covering output files, run records, modes, failures and the CLI."""

import json
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from casemill import cli
from casemill.catalog import get_all_queries, get_package_queries
from casemill.plans import cloud_run, landed, local_run
from casemill.plans.runs import FAILED, MODES, SUCCESS, RunOptions
from casemill.sources.store import Store
from casemill.sources.tables import WAREHOUSE_TABLES, read_table
from casemill.vocabulary import AS_OF
from tests.support import (
    assert_matches_sql,
    dicts,
    raw_complaint,
    raw_customer,
    tuples,
    write_tables,
)
from tests.test_against_sql import STATEMENTS, EXCLUDED_COLUMNS


@pytest.fixture
def options(tmp_path) -> RunOptions:
    customers = [
        raw_customer(1, "ann"),
        raw_customer(2, "ann", created_at="junk"),
        raw_customer(3, None),
    ]
    complaints = [
        raw_complaint(1, "c1", "ann", complaint_text=None),
        raw_complaint(2, "c2", "ann", status="CLOSED", severity="high"),
        raw_complaint(3, "c3", "ann"),
        raw_complaint(4, "c3", "ann"),
        raw_complaint(5, "c4", "stranger"),
    ]
    data_dir = write_tables(
        tmp_path / "in", raw_customers=customers, raw_complaints=complaints
    )
    return RunOptions(
        str(tmp_path / "out"), str(tmp_path / "store"), data_dir=data_dir, as_of=AS_OF
    )


@pytest.mark.parametrize(
    "given",
    [
        {"phases": MODES["transform"]},
        {"phases": MODES["load"], "customers_path": "a"},
        {"phases": MODES["load"], "complaints_path": "b"},
        {"phases": ("extract", "load")},
        {"store": None},
        {"data_dir": None},
        {"mock_records": 5},
        {"extract_format": "xml"},
    ],
)
def test_run_options_reject_missing_or_invalid_inputs(options, given):
    with pytest.raises(ValueError):
        replace(options, **given)


def test_local_phases_run_separately_and_return_output_paths(spark, options):
    def run_phase(phase: str, **paths) -> dict:
        record = local_run.run(
            spark, replace(options, phases=MODES[phase], extract_format="CSV", **paths)
        )
        assert record["status"] == SUCCESS and list(record["phases"]) == [phase]
        assert (
            json.loads(Path(record["record_path"]).read_text())["phases"][phase][
                "duration_seconds"
            ]
            > 0
        )
        return record["phases"][phase]

    transform_result = run_phase(
        "transform", extract_path=run_phase("extract")["extract_path"]
    )
    assert [
        transform_result["complaints"][metric]
        for metric in ("input", "output", "removed")
    ] == [5, 4, 1]
    assert transform_result["complaints"]["quality"]["duplicate_uuids"] == 1
    assert transform_result["complaints"]["quality"]["invalid_severities"] == 1
    assert (
        transform_result["complaints"]["quality"]["missing_values"]["severity_numeric"]
        == 1
    )
    assert transform_result["customers"]["removed"] == 1

    load_result = run_phase(
        "load",
        **{
            name: transform_result[name]
            for name in ("customers_path", "complaints_path")
        },
    )
    assert load_result["complaints"] == {
        "input": 4,
        "inserted": 2,
        "skipped": 1,
        "dropped": 1,
    }
    assert all(table in Store(spark, options.store) for table in WAREHOUSE_TABLES)
    analytics_df = spark.sql(
        "SELECT complaint_uuid, resolution_status FROM complaint_analytics"
    )
    assert tuples(analytics_df) == [("c1", "Open"), ("c3", "Open")]
    assert tuples(spark.sql("SELECT complaint_count FROM complaint_summary")) == [(2,)]


def test_loading_external_files_appends_to_or_overwrites_store(
    spark, options, tmp_path
):
    def load_complaint(uuid: str, keep_store: bool) -> list[tuple]:
        header = "complaint_uuid,customer_uuid,complaint_type,severity,complaint_text,complaint_date,severity_numeric"
        (tmp_path / "k.csv").write_text(
            "gender,customer_uuid,age_group,region,customer_type\nMale,bo,65+,East,Basic\n"
        )
        (tmp_path / "c.csv").write_text(
            f"{header}\r\n{uuid},bo,Service Issues,Low,,2025-06-01 10:00:00,4.0\r\n"
        )
        paths = {
            "customers_path": str(tmp_path / "k.csv"),
            "complaints_path": str(tmp_path / "c.csv"),
        }
        record = local_run.run(
            spark,
            replace(options, phases=MODES["load"], keep_store=keep_store, **paths),
        )
        assert record["status"] == SUCCESS
        return tuples(
            Store(spark, options.store).read("complaints"),
            "complaint_uuid",
            "complaint_text",
        )

    assert load_complaint("x", keep_store=True) == [("x", "")]
    assert load_complaint("y", keep_store=True) == [("x", ""), ("y", "")]
    assert load_complaint("z", keep_store=False) == [("z", "")]


def test_transforms_single_json_document(spark, options, tmp_path):
    content = {
        "customers": [raw_customer(1, "ann")],
        "complaints": [
            raw_complaint(1, "c", customer_uuid) for customer_uuid in ("ann", "bo")
        ],
    }
    (tmp_path / "desk.json").write_text(json.dumps(content, default=str, indent=2))
    record = local_run.run(
        spark,
        replace(
            options, phases=MODES["transform"], extract_path=str(tmp_path / "desk.json")
        ),
    )
    assert [
        record["phases"]["transform"]["complaints"][metric]
        for metric in ("input", "output")
    ] == [2, 1]


def test_local_run_stops_on_failure_and_returns_error(spark, options):
    record = local_run.run(
        spark,
        replace(options, phases=("transform", "load"), extract_path=options.output),
    )
    assert (record["status"], list(record["phases"])) == (FAILED, ["transform"])
    assert (
        "no complete extract" in record["error"]
        and record["started_at"] <= record["ended_at"]
    )
    assert Store(spark, options.store).version == 0


def test_strict_dates_fail_cloud_run_on_invalid_date_in_dropped_duplicate(
    spark, options
):
    with pytest.raises(cloud_run.RunFailed, match="junk") as exc_info:
        cloud_run.run(spark, replace(options, strict_dates=True))
    saved_record = json.loads(Path(exc_info.value.record["record_path"]).read_text())
    assert [
        (name, phase["status"]) for name, phase in saved_record["phases"].items()
    ] == [("extract", SUCCESS), ("transform", FAILED)]
    assert Store(spark, options.store).version == 0


def test_cloud_run_resumes_from_failed_phase(spark, options, monkeypatch):
    with monkeypatch.context() as patcher, pytest.raises(
        cloud_run.RunFailed
    ) as exc_info:
        patcher.setattr("casemill.plans.cloud_load.write_resolutions", None)
        cloud_run.run(spark, options)
    transform_result = exc_info.value.record["phases"]["transform"]
    assert transform_result["customers"]["unreadable_dates"] == 1
    assert transform_result["complaints"]["quality"]["orphaned_customer_uuids"] == [
        "stranger"
    ]
    assert transform_result["complaints"]["quality"]["removed_duplicates"] == 1
    assert transform_result["complaints"]["quality"]["duplicates"] == 0
    assert transform_result["complaints"]["quality"]["data_types"]["priority"] == "int"
    assert Store(spark, options.store).version == 0

    record = cloud_run.run(
        spark, RunOptions.to_resume(spark, exc_info.value.record["record_path"])
    )
    assert list(record["phases"]) == ["load"]
    expected_counts = {
        "customers": 1,
        "rejected_customers": 1,
        "complaints": 2,
        "rejected_complaints": 2,
        "resolutions": 1,
    }
    assert record["phases"]["load"]["counts"] == expected_counts
    rejected_df = Store(spark, options.store).read("rejected_complaints")
    assert tuples(rejected_df, "record_no", "missing_value") == [
        (1, "complaint_text"),
        (5, "customer_id"),
    ]
    assert tuples(
        spark.sql("SELECT total_complaints, high_complaints FROM complaint_summary")
    ) == [(2, 1)]
    assert tuples(
        spark.sql(
            "SELECT DISTINCT customer_satisfaction_score FROM complaint_analytics"
        )
    ) == [(None,)]


def test_cloud_load_preserves_resolution_hours_and_rejects_duplicate_keys(
    spark, options, tmp_path
):
    # Synthetic CSV files simulating output from an external tool.
    customers = [
        "customer_uuid,first_name,last_name,email",
        "bo,Bo,Lee,bo@mail.example",
    ]
    complaints = [
        "complaint_uuid,customer_uuid,complaint_type,severity,complaint_text,complaint_date,priority,status,"
        "resolution_time_hours",
        "c1,bo,Service Issues,Low,Late.,2025-06-01,3,Resolved,12.5",
    ]

    def run_load(**lines_by_entity: list[str]) -> None:
        for entity, lines in lines_by_entity.items():
            (tmp_path / f"{entity}.csv").write_text("\n".join(lines))
        paths = {
            f"{entity}_path": str(tmp_path / f"{entity}.csv")
            for entity in lines_by_entity
        }
        cloud_run.run(spark, replace(options, phases=MODES["load"], **paths))

    run_load(customers=customers, complaints=complaints)
    with pytest.raises(
        cloud_run.RunFailed, match="repeat a customer_uuid, such as 'bo'"
    ):
        run_load(customers=customers + customers[1:], complaints=complaints)
    with pytest.raises(
        cloud_run.RunFailed, match="repeat a complaint_uuid, such as 'c1'"
    ):
        run_load(customers=customers, complaints=complaints + complaints[1:])

    store = Store(spark, options.store)
    hours = [
        tuples(store.read(table), "resolution_time_hours")
        for table in ("complaints", "complaint_resolutions")
    ]
    assert store.version == 1 and hours == [[(12.5,)]] * 2
    assert tuples(spark.sql("SELECT avg_resolution_hours FROM complaint_summary")) == [
        (12.5,)
    ]


@pytest.mark.parametrize("transform", [landed.transform_local, landed.transform_cloud])
def test_failed_file_produces_error_record_and_no_rows(
    spark, awkward_dir, tmp_path, transform
):
    results = dicts(
        transform(read_table(spark, awkward_dir, "extract_files"), str(tmp_path), AS_OF)
    )
    failed_files = {row["file_name"] for row in results if row["status"] != "success"}
    (output_dir,) = (tmp_path / "transformed").iterdir()
    assert {
        row["file_name"] for row in dicts(spark.read.json(str(output_dir / "errors")))
    } == failed_files
    for entity in ("customers", "complaints"):
        output_df = spark.read.csv(
            str(output_dir / entity), header=True, multiLine=True, escape='"'
        )
        file_names = {name for (name,) in tuples(output_df, "file_name")}
        assert file_names and not file_names & failed_files


def test_reports_on_cloud_store_match_sql_on_plain_tables(spark, tmp_path):
    store_root = str(tmp_path / "store")
    cloud_run.run(
        spark, RunOptions(str(tmp_path), store_root, mock_records=400, as_of=AS_OF)
    )
    tables = {
        name: dicts(Store(spark, store_root).read(table))
        for table, name in WAREHOUSE_TABLES.items()
    }
    plain_tables_dir = write_tables(tmp_path / "plain", **tables)

    def assert_query_matches(name: str) -> None:
        assert_matches_sql(
            get_all_queries()[name](spark, store_root).drop(
                *EXCLUDED_COLUMNS.get(name, [])
            ),
            plain_tables_dir,
            STATEMENTS[name],
        )

    query_names = {
        *get_package_queries("reports"),
        "store_integrity_check",
        "resolution_hours_audit",
    } & STATEMENTS.keys()
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                assert_query_matches,
                [
                    name
                    for name in query_names
                    if "raw_complaints" not in STATEMENTS[name]
                ],
            )
        )


def test_cli_from_mock_records_to_reports(spark, tmp_path, capsys):
    def run_cli(*args) -> str:
        assert cli.main(list(map(str, args))) == 0
        return capsys.readouterr().out

    for rules in ("local", "cloud"):
        record = json.loads(
            run_cli(
                "run",
                rules,
                "--records",
                300,
                "--output",
                tmp_path,
                "--store",
                tmp_path / rules,
            )
        )
        statistics = record["phases"]["load"]["statistics"]
        assert (
            statistics["total_complaints"] == 300
            and 1 <= statistics["avg_resolution_hours"] <= 168
        )
        count_sql = "SELECT count(DISTINCT complaint_id) FROM complaint_analytics JOIN complaints USING (complaint_id)"
        assert "300|" in run_cli("sql", rules, "--store", tmp_path / rules, count_sql)
        assert "|" in run_cli(
            "query", "resolved_by_severity_region", "--data", tmp_path / rules
        )
    assert 3 <= statistics["avg_satisfaction"] <= 5
    save_args = (
        "--data",
        tmp_path / "cloud",
        "--save",
        tmp_path / "report",
        "--save-format",
        "csv",
    )
    assert "5 rows written" in run_cli("query", "satisfaction_by_region", *save_args)
    assert "daily_open_backlog" in run_cli("list-queries")


def test_cli_store_maintenance_commands(spark, options, tmp_path):
    for command in ("copy-store", "catch-up", "load-uploads", "merge"):
        assert (
            cli.main([command, "--data", options.data_dir, "--store", options.store])
            == 0
        )
    copy_root = str(tmp_path / "copy")
    successor_root = str(tmp_path / "successor")
    for command in (
        ["refresh-summary"],
        ["retry-dropped"],
        ["archive-finished", "--before", "2025-01-01"],
    ):
        assert cli.main([*command, "--store", options.store]) == 0
    assert cli.main(["copy-store", "--data", options.store, "--store", copy_root]) == 0
    assert (
        cli.main(
            [
                "erase",
                "--data",
                options.data_dir,
                "--store",
                copy_root,
                "--into",
                successor_root,
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["admit-uploads", "--data", options.data_dir, "--output", options.output]
        )
        == 0
    )

    store = Store(spark, successor_root)
    assert tuples(store.read("complaints"), "complaint_uuid", "status") == [
        ("c1", "Open"),
        ("c3", "Open"),
    ]
    assert tuples(store.read("daily_summary"), "complaint_count") == [(2,)]
    assert tuples(store.read("scheduled_loads"), "complaints_inserted") == [(2,)]


def test_every_named_query_is_documented():
    documented_queries = re.findall(
        r"^- \*\*`(\w+)`",
        (Path(__file__).parents[1] / "QUERIES.md").read_text(),
        re.MULTILINE,
    )
    assert documented_queries == list(get_all_queries())


def test_cli_exit_codes(spark, tmp_path):
    transform_args = ["run", "local", "--mode", "transform", "--output", str(tmp_path)]
    with pytest.raises(SystemExit, match="2"):
        cli.main(transform_args)
    assert cli.main([*transform_args, "--input-file", str(tmp_path / "nothing")]) == 1
