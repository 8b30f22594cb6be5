"""Check that each deterministic query matches its reference SQL statement run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casemill.catalog import get_all_queries, get_package_queries
from casemill.chat import duckdb_sql as chat
from casemill.plans import duckdb_sql as plans
from casemill.quality import duckdb_sql as quality
from casemill.reports import duckdb_sql as reports
from casemill.session import session_settings
from casemill.sources import duckdb_sql as sources
from casemill.streaming import duckdb_sql as streaming
from casemill.transforms import duckdb_sql as transforms
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql

STATEMENTS = {
    "extract_to_json": sources.JSON_EXTRACT_COMPLAINTS,
    "extract_to_csv": sources.CSV_EXTRACT_PAIR,
    "read_extract_customers": sources.DOCUMENT_CUSTOMERS,
    "read_extract_complaints": sources.DOCUMENT_COMPLAINTS,
    "read_csv_uploads": sources.UPLOAD_RECORDS,
    "clean_complaint_text": transforms.CLEAN_TEXTS,
    "parse_complaint_dates": transforms.PARSED_DATES,
    "classify_severity": transforms.ASSESSED_SEVERITIES,
    "score_sentiment": transforms.SENTIMENTS,
    "customer_history": transforms.CUSTOMER_HISTORY,
    "complaint_customer_as_of": transforms.CUSTOMERS_ON_ARRIVAL,
    "local_transform_customers": transforms.LOCAL_CUSTOMERS,
    "local_transform_complaints": transforms.LOCAL_COMPLAINTS,
    "cloud_transform_customers": transforms.CLOUD_CUSTOMERS,
    "cloud_transform_complaints": transforms.CLOUD_COMPLAINTS,
    "local_full_run": plans.LOCAL_RUN_COUNTS,
    "local_transform_files": plans.LOCAL_FILE_OUTCOMES,
    "local_load_customers": plans.CUSTOMERS_AFTER_LOAD,
    "local_load_complaints": plans.COMPLAINTS_AFTER_LOAD,
    "local_load_csv_uploads": plans.UPLOAD_OUTCOMES,
    "local_load_resume": plans.RESTART_COUNTS,
    "scheduled_daily_loads": plans.SCHEDULED_RUN_OUTCOMES,
    "sample_unresolved": plans.UNHANDLED_SAMPLE,
    "cloud_full_run": plans.CLOUD_RUN_COUNTS,
    "cloud_transform_files": plans.CLOUD_FILE_OUTCOMES,
    "cloud_load_refresh": plans.CLOUD_LOADED_COMPLAINTS,
    "cloud_load_resolutions": plans.RESOLUTIONS_ON_ARRIVAL,
    "upsert_customers": plans.MERGED_CUSTOMERS,
    "merge_complaint_status": plans.MERGED_STATUSES,
    "refresh_daily_summary": plans.REFRESHED_SUMMARY,
    "retry_dropped_complaints": plans.RETRY_OUTCOMES,
    "load_unique_key_gate": plans.GATED_UPLOADS,
    "cloud_load_from_store": plans.CLOUD_LOADED_FROM_STORE,
    "archive_finished_complaints": plans.ROWS_AFTER_ARCHIVING,
    "erase_customers": plans.DETAILS_AFTER_ERASURE,
    "parse_chat_completions": chat.COMPLETIONS,
    "chat_usage_by_model": chat.USAGE_BY_MODEL,
    "local_quality_report": quality.LOCAL_QUALITY,
    "cloud_quality_report": quality.CLOUD_QUALITY,
    "orphan_customer_uuids": quality.ORPHANED_CUSTOMERS,
    "rejected_complaints": quality.REJECTED_COMPLAINTS,
    "load_constraint_check": quality.CONSTRAINT_VIOLATIONS,
    "conflicting_duplicates": quality.CONFLICTING_DUPLICATES,
    "reconcile_feed_with_store": quality.RECONCILIATION,
    "extract_manifest_check": quality.MANIFEST_VERDICTS,
    "resolution_hours_audit": quality.HOURS_FINDINGS,
    "approx_frequent_complainants": quality.FREQUENT_COMPLAINANTS,
    "store_integrity_check": quality.STORE_VIOLATIONS,
    "complaints_ahead_of_customer": plans.EARLY_ARRIVING_COMPLAINTS,
    "extract_label_drift": quality.LABEL_DRIFT,
    "resolution_waiting_curve": reports.WAITING_CURVE,
    "local_analytics_view": reports.LOCAL_DETAIL,
    "local_summary_view": reports.LOCAL_SUMMARY,
    "resolved_by_severity_region": reports.RESOLVED_BY_SEVERITY_REGION,
    "top_types_by_customer_type": reports.TOP_TYPE_PAIRS,
    "local_daily_trend": reports.LOCAL_TREND,
    "open_high_priority": reports.OPEN_HIGH_PRIORITY,
    "cloud_analytics_view": reports.CLOUD_DETAIL,
    "cloud_summary_view": reports.CLOUD_SUMMARY,
    "cloud_daily_trend": reports.CLOUD_TREND,
    "resolved_types_by_volume": reports.RESOLVED_TYPES,
    "satisfaction_by_region": reports.SATISFACTION_BY_REGION,
    "severity_counts": reports.SEVERITY_COUNTS,
    "store_statistics": reports.STORE_STATISTICS,
    "store_freshness_volume": reports.FRESHNESS_AND_VOLUME,
    "severity_reclassification": reports.SEVERITY_RECLASSIFICATION,
    "segment_channel_sentiment": reports.SEGMENT_CHANNEL_SENTIMENT,
    "customer_complaint_profile": reports.CUSTOMER_PROFILES,
    "repeat_complaints": reports.REPEAT_COMPLAINTS,
    "demographic_complaint_rates": reports.DEMOGRAPHIC_RATES,
    "signup_cohort_complaints": reports.SIGNUP_COHORTS,
    "urgent_work_queue": reports.URGENT_QUEUE,
    "daily_open_backlog": reports.OPEN_BACKLOG,
    "status_transitions": reports.STATUS_TRANSITIONS,
    "resolver_scorecard": reports.RESOLVER_SCORECARD,
    "complaint_cube": reports.COMPLAINT_CUBE,
    "weekday_hour_load": reports.WEEKDAY_HOUR_LOAD,
    "daily_volume_spikes": reports.VOLUME_SPIKES,
    "satisfaction_survey_weights": reports.SATISFACTION_CELLS,
    "stream_extract_files": streaming.LANDINGS_PER_DAY,
    "stream_transform_complaints": streaming.TRANSFORMED_COMPLAINTS,
    "stream_load_complaints": streaming.NEW_COMPLAINTS,
    "stream_daily_summary": streaming.DAILY_SUMMARY,
    "stream_quality_monitor": streaming.EXTRACT_QUALITY,
    "stream_high_priority_windows": streaming.HIGH_PRIORITY_WINDOWS,
    "stream_close_days": streaming.DAILY_RECONCILIATION,
    "stream_customer_episodes": streaming.CUSTOMER_EPISODES,
    "stream_current_status": streaming.CURRENT_STATUSES,
    "stream_overdue_complaints": streaming.OVERDUE_COMPLAINTS,
}

# Columns the reference SQL cannot reproduce; other tests check their properties.
EXCLUDED_COLUMNS = {
    "local_full_run": ["duration_seconds"],
    "cloud_full_run": ["duration_seconds"],
    "local_load_customers": ["customer_id"],
    "local_load_complaints": ["complaint_id"],
    "retry_dropped_complaints": ["complaint_id"],
    "cloud_load_refresh": ["complaint_id", "customer_id"],
    "cloud_load_resolutions": ["resolution_id"],
    "upsert_customers": ["customer_id"],
    "satisfaction_survey_weights": ["weight"],
}

# Maps each dataset fixture to the Spark settings used to query it.
SETTINGS_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": LARGE_DATA_SETTINGS,
    "empty_dir": {},
}


def compare(spark, name: str, data_dir: str) -> None:
    result_df = get_all_queries()[name](spark, data_dir).drop(
        *EXCLUDED_COLUMNS.get(name, [])
    )
    assert_matches_sql(result_df, data_dir, STATEMENTS[name])


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def comparisons(request, spark):
    """Run the selected comparisons for one dataset concurrently, since no single query saturates the cores."""
    data_dir = request.getfixturevalue(request.param)
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"] for params in selected if params["comparisons"] == request.param
    ]
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    with session_settings(
        spark, SETTINGS_BY_DATASET[request.param]
    ), batch_pool, stream_pool:
        pools = dict.fromkeys(get_package_queries("streaming"), stream_pool)
        yield {
            name: pools.get(name, batch_pool).submit(compare, spark, name, data_dir)
            for name in query_names
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
