"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from casemill.functions import duckdb_sql as rule
from casemill.sources.duckdb_sql import PARSED_DOCUMENTS
from casemill.transforms.duckdb_sql import LOCAL_COMPLAINTS

LANDINGS_PER_DAY = f"""
SELECT landed_at::DATE AS landing_day, count(*) AS files, count(*) FILTER (NOT readable) AS unreadable,
       coalesce(sum(len(customers)), 0)::BIGINT AS customers, coalesce(sum(len(complaints)), 0)::BIGINT AS complaints
FROM ({PARSED_DOCUMENTS})
GROUP BY landing_day
"""

TRANSFORMED_COMPLAINTS = f"""
SELECT record_no, complaint_uuid, customer_uuid, complaint_type, severity, is_high_priority, complaint_text,
       complaint_date
FROM ({LOCAL_COMPLAINTS})
"""

NEW_COMPLAINTS = f"""
SELECT complaint_uuid, record_no, extracted_at, customer_uuid, complaint_type, severity, status, complaint_date
FROM {rule.first_record_per_key_sql("raw_complaints", "complaint_uuid")} ANTI JOIN stored_complaints USING (complaint_uuid)
WHERE complaint_uuid IS NOT NULL
"""

DAILY_SUMMARY = """
SELECT complaint_date::DATE AS complaint_day, severity_name, count(*) AS complaints,
       count(*) FILTER (lower(status) = 'resolved') AS resolved, avg(resolution_time_hours) AS avg_resolution_hours
FROM stored_complaints LEFT JOIN severity_levels USING (severity_id)
GROUP BY ALL
"""

EXTRACT_QUALITY = f"""
SELECT extracted_at, count(*) AS records,
       count(*) FILTER (complaint_uuid IS NULL OR customer_uuid IS NULL) AS missing_keys,
       count(*) - count(complaint_text) AS missing_text, count(*) - count(made) AS bad_dates,
       count(*) FILTER (made > extracted_at) AS future_dates,
       count(*) FILTER (made < extracted_at - INTERVAL 48 HOUR) AS late_records
FROM (SELECT *, {rule.parse_timestamp_sql("complaint_date")} AS made FROM raw_complaints)
GROUP BY extracted_at
"""

HIGH_PRIORITY_WINDOWS = """
WITH placed AS (
    SELECT lower(region) AS region, severity_name,
           time_bucket(INTERVAL 6 HOUR, complaint_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM stored_complaints JOIN stored_customers USING (customer_id) JOIN severity_levels USING (severity_id)
    WHERE severity_name IN ('Critical', 'High'))
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, region, count(*) AS high_priority,
       count(*) FILTER (severity_name = 'Critical') AS critical
FROM placed
GROUP BY window_start, region
"""

DAILY_RECONCILIATION = f"""
WITH dated AS (SELECT *, ({rule.parse_timestamp_sql("complaint_date")})::DATE AS complaint_day FROM raw_complaints),
timed AS (SELECT *, coalesce(extracted_at <= complaint_day + INTERVAL 72 HOUR, false) AS on_time FROM dated)
SELECT complaint_day,
       CASE WHEN complaint_day IS NULL THEN 'undated'
            WHEN complaint_day + INTERVAL 72 HOUR < (SELECT max(extracted_at) FROM raw_complaints) THEN 'closed'
            ELSE 'open' END AS state,
       count(*) FILTER (on_time) AS complaints,
       count(*) FILTER (on_time AND severity IN ('Critical', 'High')) AS high_priority,
       count(*) FILTER (on_time AND {rule.finished("status")}) AS finished,
       count(*) FILTER (NOT on_time) AS late_records
FROM timed
GROUP BY complaint_day
"""

CUSTOMER_EPISODES = """
WITH marked AS (
    SELECT customer_id, complaint_date,
           complaint_date > lag(complaint_date) OVER (PARTITION BY customer_id ORDER BY complaint_date)
                            + INTERVAL 24 HOUR AS is_new
    FROM stored_complaints),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY customer_id ORDER BY complaint_date) AS episode FROM marked)
SELECT customer_id, min(complaint_date) AS episode_start, max(complaint_date) AS episode_end, count(*) AS complaints
FROM numbered
GROUP BY customer_id, episode
"""

CURRENT_STATUSES = """
SELECT complaint_id, max(resolution_id) AS resolution_id,
       last(resolution_status ORDER BY resolution_id) AS resolution_status,
       last(resolver_name ORDER BY resolution_id) AS resolver_name, count(*) AS entries,
       last(customer_satisfaction_score ORDER BY resolution_id)
           FILTER (customer_satisfaction_score IS NOT NULL) AS last_score
FROM stored_resolutions
GROUP BY complaint_id
"""

OVERDUE_COMPLAINTS = f"""
SELECT complaint_id, deadline,
       min(resolution_date) FILTER ({rule.finished("resolution_status")}
                                    AND resolution_date BETWEEN complaint_date AND deadline) AS finished_at,
       finished_at IS NULL AS overdue
FROM (SELECT *, complaint_date + INTERVAL 24 HOUR AS deadline FROM stored_complaints)
JOIN severity_levels USING (severity_id)
LEFT JOIN stored_resolutions USING (complaint_id)
WHERE severity_name IN ('Critical', 'High') AND deadline <= {rule.AS_OF_SQL}
GROUP BY complaint_id, deadline
"""
