"""Test physical plan properties that determine query cost on a large cluster."""

import re

import pytest

from casemill.catalog import get_all_queries, get_package_queries
from casemill.session import session_settings
from casemill.sources.documents import parse_documents, records
from casemill.sources.tables import Feed, read_table
from casemill.transforms import local
from casemill.vocabulary import AS_OF
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: physical_plan(get_all_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", [*get_package_queries("reports"), *get_package_queries("chat")]
)
def test_no_python_udfs_or_keyless_joins(plan_of, name):
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name", ["clean_complaint_text", "parse_complaint_dates", "classify_severity"]
)
def test_row_level_transforms_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["resolved_by_severity_region", "complaint_cube", "urgent_work_queue"]
)
def test_reports_prune_unused_text_columns(plan_of, name):
    assert not re.search("complaint_text|resolution_notes|email", plan_of(name))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("resolved_by_severity_region", "EqualTo(resolution_status,Resolved)"),
        ("local_daily_trend", "GreaterThanOrEqual(complaint_date"),
        ("cloud_daily_trend", "GreaterThanOrEqual(complaint_date"),
    ],
)
def test_predicate_pushdown_through_salted_joins(
    spark, plan_of, as_if_large, name, pushed
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in plan_of(name)


def test_cube_does_not_shuffle_customer_rows_after_expansion(plan_of, as_if_large):
    assert not re.search(
        r"Exchange hashpartitioning\(customer_id#\d+L, level", plan_of("complaint_cube")
    )


def test_filters_do_not_duplicate_expensive_expressions(spark, sample_dir):
    feed = Feed.from_folder(spark, sample_dir)
    high_priority_df = local.transform_complaints(
        feed.complaints, feed.customers, AS_OF
    ).where("is_high_priority")
    assert (
        physical_plan(high_priority_df).count("outage")
        == physical_plan(high_priority_df).count("$3-$1-$2")
        == 1
    )
    readable_df = parse_documents(read_table(spark, sample_dir, "extract_files")).where(
        "readable"
    )
    assert physical_plan(records(readable_df, "complaints")).count("from_json") == 1
