"""Test that sorted reports return rows in their documented order."""

import pytest

from casemill.catalog import get_package_queries
from tests.support import dicts


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("local_summary_view", ["complaint_day"], True),
        ("local_daily_trend", ["complaint_day"], True),
        ("cloud_summary_view", ["complaint_day"], True),
        ("cloud_daily_trend", ["complaint_day"], True),
        ("resolved_by_severity_region", ["complaint_count"], True),
        ("resolved_types_by_volume", ["complaint_count"], True),
        ("severity_counts", ["complaint_count"], True),
        ("satisfaction_by_region", ["avg_satisfaction"], True),
        ("top_types_by_customer_type", ["place"], False),
        ("open_high_priority", ["complaint_date", "resolution_id"], False),
    ],
)
def test_report_sort_order(spark, sample_dir, name, columns, descending):
    sort_keys = [
        [row[column] for column in columns]
        for row in dicts(get_package_queries("reports")[name](spark, sample_dir))
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=descending)


def test_sql_views_are_registered_by_name(spark, sample_dir):
    for name in (
        "local_analytics_view",
        "local_summary_view",
        "cloud_analytics_view",
        "cloud_summary_view",
    ):
        assert (
            get_package_queries("reports")[name](spark, sample_dir).count()
            == spark.table(name).count()
        )
    assert spark.table("cloud_analytics_preview").count() == 10
