"""DuckDB SQL equivalents of the reports."""

from casemill.functions import duckdb_sql as rule
from casemill.transforms import duckdb_sql as transformed

_URGENCY = "(5 - severity_level::BIGINT) * (5 - priority::BIGINT)"
_IS_HIGH_SEVERITY = "severity_name IN ('Critical', 'High')"
_IS_FINISHED = rule.finished("resolution_status")

LOCAL_DETAIL = f"""
SELECT complaint_id, resolution_id, complaint_uuid, customer_uuid, age_group, region, customer_type, gender,
       type_name AS complaint_type, category AS complaint_category, severity_name, severity_level, complaint_date,
       resolution_status, resolution_date, r.resolution_time_hours,
       {rule.hours_between_sql("complaint_date", "resolution_date")} AS actual_resolution_hours
FROM stored_complaints
JOIN stored_customers USING (customer_id)
JOIN complaint_types USING (type_id)
JOIN severity_levels USING (severity_id)
LEFT JOIN stored_resolutions r USING (complaint_id)
"""

LOCAL_SUMMARY = f"""
SELECT complaint_date::DATE AS complaint_day, region, complaint_category, severity_name,
       count(*) AS complaint_count, avg(resolution_time_hours) AS avg_resolution_hours
FROM ({LOCAL_DETAIL})
GROUP BY ALL
ORDER BY complaint_day DESC
"""

RESOLVED_BY_SEVERITY_REGION = f"""
SELECT region, severity_name, count(*) AS complaint_count, avg(resolution_time_hours) AS avg_resolution_time
FROM ({LOCAL_DETAIL})
WHERE resolution_status = 'Resolved'
GROUP BY ALL
ORDER BY complaint_count DESC
"""

TOP_TYPE_PAIRS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, customer_type NULLS LAST, complaint_type NULLS LAST))::INT AS place,
       customer_type, complaint_type, count(*) AS complaint_count
FROM ({LOCAL_DETAIL})
GROUP BY customer_type, complaint_type
QUALIFY place <= 10
"""

LOCAL_TREND = f"""
WITH true_means AS (
    SELECT complaint_date::DATE AS complaint_day, avg(resolution_time_hours) AS hours
    FROM ({LOCAL_DETAIL}) GROUP BY ALL)
SELECT complaint_day, count(*) AS total_complaints, avg(avg_resolution_hours) AS avg_resolution_time,
       sum(complaint_count)::BIGINT AS weighted_complaints, any_value(hours) AS weighted_resolution_time
FROM ({LOCAL_SUMMARY}) JOIN true_means USING (complaint_day)
WHERE complaint_day >= {rule.AS_OF_SQL}::DATE - 30
GROUP BY complaint_day
ORDER BY complaint_day DESC
"""

OPEN_HIGH_PRIORITY = f"""
SELECT resolution_id, complaint_uuid, customer_type, region, complaint_type, severity_name, complaint_date,
       resolution_status
FROM ({LOCAL_DETAIL})
WHERE {_IS_HIGH_SEVERITY} AND resolution_status IN ('Open', 'In Progress')
ORDER BY complaint_date, resolution_id
"""

CLOUD_DETAIL = f"""
SELECT complaint_id, resolution_id, complaint_uuid, customer_uuid, first_name || ' ' || last_name AS full_name, email,
       customer_type, {rule.customer_segment_sql("customer_type", "registration_date")} AS customer_segment,
       region, age_group, gender, type_name AS complaint_type, complaint_text, severity_name AS severity,
       severity_level, priority, {_URGENCY} AS urgency_score, status, channel,
       {rule.sentiment_sql("complaint_text")} AS sentiment, c.complaint_date::DATE AS complaint_date,
       dayname(c.complaint_date) AS complaint_day_of_week, monthname(c.complaint_date) AS complaint_month,
       isodow(c.complaint_date) >= 6 AS is_weekend, c.resolution_time_hours, resolution_status, resolution_date,
       customer_satisfaction_score, ({rule.AS_OF_SQL}::DATE - c.complaint_date::DATE)::INT AS days_since_complaint
FROM stored_complaints c
JOIN stored_customers USING (customer_id)
LEFT JOIN complaint_types USING (type_id)
LEFT JOIN severity_levels USING (severity_id)
LEFT JOIN stored_resolutions USING (complaint_id)
"""

CLOUD_SUMMARY = f"""
SELECT complaint_date::DATE AS complaint_day, count(*) AS total_complaints,
       count(*) FILTER (lower(severity_name) = 'critical') AS critical_complaints,
       count(*) FILTER (lower(severity_name) = 'high') AS high_complaints,
       count(*) FILTER (lower(severity_name) = 'medium') AS medium_complaints,
       count(*) FILTER (lower(severity_name) = 'low') AS low_complaints,
       count(*) FILTER (lower(status) = 'resolved') AS resolved_complaints,
       avg(resolution_time_hours) AS avg_resolution_hours, avg({_URGENCY}) AS avg_urgency_score
FROM stored_complaints LEFT JOIN severity_levels USING (severity_id)
GROUP BY ALL
ORDER BY complaint_day DESC
"""

CLOUD_TREND = f"""
SELECT complaint_day, total_complaints, critical_complaints, high_complaints, resolved_complaints, avg_resolution_hours
FROM ({CLOUD_SUMMARY})
WHERE complaint_day::TIMESTAMP >= {rule.AS_OF_SQL} - INTERVAL 30 DAY
ORDER BY complaint_day DESC
"""

RESOLVED_TYPES = """
SELECT type_name AS complaint_type, count(*) AS complaint_count, avg(c.resolution_time_hours) AS avg_resolution_time
FROM stored_resolutions
JOIN stored_complaints c USING (complaint_id)
JOIN stored_customers USING (customer_id)
LEFT JOIN complaint_types USING (type_id)
WHERE lower(resolution_status) = 'resolved'
GROUP BY ALL
ORDER BY complaint_count DESC
"""

SATISFACTION_BY_REGION = """
SELECT lower(region) AS region, avg(customer_satisfaction_score) AS avg_satisfaction, count(*) AS total_complaints
FROM stored_resolutions JOIN stored_complaints USING (complaint_id) JOIN stored_customers USING (customer_id)
WHERE customer_satisfaction_score IS NOT NULL
GROUP BY ALL
ORDER BY avg_satisfaction DESC
"""

SEVERITY_COUNTS = """
SELECT severity_name AS severity, count(*) AS complaint_count
FROM stored_complaints LEFT JOIN severity_levels USING (severity_id)
GROUP BY ALL
ORDER BY complaint_count DESC
"""

STORE_STATISTICS = """
SELECT *
FROM (SELECT count(*) AS total_customers, count(DISTINCT region) AS unique_regions,
             count(DISTINCT customer_type) AS unique_customer_types
      FROM stored_customers)
POSITIONAL JOIN (
      SELECT count(*) AS total_complaints, count(DISTINCT type_id) AS unique_types,
             count(DISTINCT severity_id) AS unique_severities, min(complaint_date) AS earliest_date,
             max(complaint_date) AS latest_date, avg(resolution_time_hours) AS avg_complaint_hours
      FROM stored_complaints)
POSITIONAL JOIN (
      SELECT count(*) AS total_resolutions, count(*) FILTER (resolution_status = 'Resolved') AS resolved_count,
             avg(resolution_time_hours) AS avg_resolution_hours, avg(customer_satisfaction_score) AS avg_satisfaction
      FROM stored_resolutions)
"""

FRESHNESS_AND_VOLUME = """
SELECT 'customers' AS table_name, count(*) AS record_count, max(created_at) AS last_update FROM stored_customers
UNION ALL
SELECT 'complaints', count(*), max(created_at) FROM stored_complaints
"""

SEVERITY_RECLASSIFICATION = f"""
SELECT raw.severity AS reported_severity, assessed.severity AS assessed_severity, count(*) AS complaints,
       count(*) FILTER (by_keyword) AS by_keyword, count(*) / sum(count(*)) OVER (PARTITION BY raw.severity) AS share
FROM raw_complaints raw JOIN ({transformed.ASSESSED_SEVERITIES}) assessed USING (record_no)
GROUP BY raw.severity, assessed.severity
"""

SEGMENT_CHANNEL_SENTIMENT = f"""
SELECT customer_segment, lower(channel) AS channel, count(*) AS complaints, count(DISTINCT customer_uuid) AS customers,
       avg((sentiment = 'Negative')::INT) AS negative_share, avg((sentiment = 'Positive')::INT) AS positive_share,
       avg(urgency_score) AS avg_urgency_score
FROM ({transformed.CLOUD_COMPLAINTS}) JOIN ({transformed.CLOUD_CUSTOMERS}) USING (customer_uuid)
GROUP BY ALL
"""

CUSTOMER_PROFILES = f"""
WITH favourite AS (
    SELECT customer_id, type_id AS top_type_id FROM stored_complaints GROUP BY customer_id, type_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, type_id) = 1),
scores AS (
    SELECT customer_id, avg(customer_satisfaction_score) AS avg_satisfaction
    FROM stored_complaints JOIN stored_resolutions USING (complaint_id) GROUP BY ALL)
SELECT customer_id, count(complaint_id) AS complaints, count(*) FILTER ({_IS_HIGH_SEVERITY}) AS high_priority,
       count(complaint_id) FILTER (complaint_id NOT IN (SELECT complaint_id FROM stored_resolutions)) AS unhandled,
       min(complaint_date) AS first_complaint, max(complaint_date) AS last_complaint, top_type_id, avg_satisfaction
FROM stored_customers
LEFT JOIN stored_complaints USING (customer_id)
LEFT JOIN severity_levels USING (severity_id)
LEFT JOIN favourite USING (customer_id)
LEFT JOIN scores USING (customer_id)
GROUP BY customer_id, top_type_id, avg_satisfaction
"""

REPEAT_COMPLAINTS = f"""
WITH linked AS (
    SELECT complaint_id, lag(complaint_id) OVER in_order AS previous_complaint_id,
           {rule.hours_between_sql("lag(complaint_date) OVER in_order", "complaint_date")} AS hours_since_previous,
           count(*) OVER earlier_in_span + row_number() OVER same_time - 1 AS prior_30_days
    FROM stored_complaints
    WINDOW in_order AS (PARTITION BY customer_id, type_id ORDER BY complaint_date, complaint_id),
           earlier_in_span AS (PARTITION BY customer_id, type_id ORDER BY complaint_date
                               RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
           same_time AS (PARTITION BY customer_id, type_id, complaint_date ORDER BY complaint_id))
SELECT *, prior_30_days > 0 AS is_repeat FROM linked
"""

DEMOGRAPHIC_RATES = """
WITH accounts AS (
    SELECT customer_id, age_group, gender, customer_type, count(complaint_id) AS own
    FROM stored_customers LEFT JOIN stored_complaints USING (customer_id) GROUP BY ALL)
SELECT lower(age_group) AS age_group, lower(gender) AS gender, lower(customer_type) AS customer_type,
       count(*) AS customers, count(*) FILTER (own > 0) AS complainants, sum(own)::BIGINT AS complaints,
       1000 * sum(own) / count(*) AS complaints_per_1000, max(own) AS largest_account
FROM accounts
GROUP BY ALL
"""

SIGNUP_COHORTS = """
WITH members AS (
    SELECT customer_id, date_trunc('month', registration_date)::DATE AS cohort,
           count(*) OVER (PARTITION BY date_trunc('month', registration_date)) AS cohort_size
    FROM stored_customers WHERE registration_date IS NOT NULL)
SELECT cohort, date_diff('month', cohort, date_trunc('month', complaint_date)::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS complainants, count(*) AS complaints,
       count(DISTINCT customer_id) / cohort_size AS share
FROM members JOIN stored_complaints USING (customer_id)
GROUP BY cohort, months_since, cohort_size
"""

SATISFACTION_CELLS = f"""
SELECT lower(region) AS region, lower(age_group) AS age_group, lower(customer_type) AS customer_type,
       count(*) AS finished, count(customer_satisfaction_score) AS answers
FROM stored_resolutions JOIN stored_complaints USING (complaint_id) JOIN stored_customers USING (customer_id)
WHERE {_IS_FINISHED}
GROUP BY ALL
HAVING answers > 0
"""

URGENT_QUEUE = f"""
WITH latest AS (
    SELECT complaint_id, arg_max(resolution_status, resolution_id) AS latest_status
    FROM stored_resolutions GROUP BY ALL),
cases AS (
    SELECT lower(region) AS region, complaint_id, lower(coalesce(latest_status, status, 'open')) AS current_status,
           {_URGENCY} AS urgency_score, complaint_date
    FROM stored_complaints
    JOIN stored_customers USING (customer_id)
    JOIN severity_levels USING (severity_id)
    LEFT JOIN latest USING (complaint_id))
SELECT region, (row_number() OVER by_urgency)::INT AS place, complaint_id, current_status, urgency_score, complaint_date
FROM cases
WHERE current_status NOT IN ('resolved', 'closed')
WINDOW by_urgency AS (PARTITION BY region ORDER BY urgency_score DESC NULLS LAST, complaint_date, complaint_id)
QUALIFY place <= 20
"""

OPEN_BACKLOG = f"""
WITH spans AS (
    SELECT severity_id, complaint_date::DATE AS opens, min(resolution_date::DATE) FILTER ({_IS_FINISHED}) AS noted,
           CASE WHEN noted IS NOT NULL THEN greatest(noted, opens) END AS ends
    FROM stored_complaints LEFT JOIN stored_resolutions USING (complaint_id)
    GROUP BY complaint_id, severity_id, opens),
daily AS (SELECT *, {rule.AS_OF_SQL}::DATE - unnest(range(366))::INT AS day FROM spans)
SELECT day, severity_id, count(*) FILTER (opens = day) AS opened, count(*) FILTER (ends = day) AS finished,
       count(*) FILTER (opens <= day AND (ends IS NULL OR ends > day)) AS backlog
FROM daily
GROUP BY day, severity_id
"""

STATUS_TRANSITIONS = f"""
WITH steps AS (
    SELECT complaint_id, lag(lower(resolution_status)) OVER in_order AS from_status,
           lower(resolution_status) AS to_status,
           {rule.hours_between_sql("lag(created_at) OVER in_order", "created_at")} AS hours
    FROM stored_resolutions
    WINDOW in_order AS (PARTITION BY complaint_id ORDER BY resolution_id))
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT complaint_id) AS complaints,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(hours) AS avg_hours
FROM steps
GROUP BY from_status, to_status
"""

RESOLVER_SCORECARD = f"""
WITH entries AS (
    SELECT *, max(resolution_id) FILTER (NOT {_IS_FINISHED}) OVER (PARTITION BY complaint_id) AS last_open
    FROM stored_resolutions)
SELECT lower(resolver_name) AS resolver, count(*) AS finished_rows, count(DISTINCT complaint_id) AS complaints,
       count(*) FILTER (last_open > resolution_id) AS reopened, median(resolution_time_hours::DOUBLE) AS median_hours,
       avg(customer_satisfaction_score) AS avg_satisfaction
FROM entries
WHERE {_IS_FINISHED}
GROUP BY ALL
"""

SORTED_RESOLUTION_HOURS = f"""
SELECT type_id, severity_id, list_sort(list(r.resolution_time_hours::DOUBLE)) AS hours
FROM stored_resolutions r JOIN stored_complaints USING (complaint_id)
WHERE {_IS_FINISHED} AND r.resolution_time_hours IS NOT NULL
GROUP BY ALL
"""

COMPLAINT_CUBE = """
WITH facts AS (
    SELECT date_trunc('month', complaint_date)::DATE AS month, lower(region) AS region, category, severity_name,
           customer_id, resolution_time_hours
    FROM stored_complaints
    JOIN stored_customers USING (customer_id)
    JOIN complaint_types USING (type_id)
    JOIN severity_levels USING (severity_id))
SELECT grouping(month, region, category, severity_name)::INT AS level, month, region, category, severity_name,
       count(*) AS complaints, count(DISTINCT customer_id) AS customers,
       avg(resolution_time_hours) AS avg_resolution_hours
FROM facts
GROUP BY CUBE (month, region, category, severity_name)
HAVING count(*) > 0
"""

WEEKDAY_HOUR_LOAD = f"""
SELECT *, complaints / sum(complaints) OVER (PARTITION BY channel) AS share_of_channel
FROM (SELECT lower(channel) AS channel, dayname(complaint_date) AS day_of_week, hour(complaint_date)::INT AS hour,
             count(*) AS complaints, count(*) FILTER ({_IS_HIGH_SEVERITY}) AS high_priority
      FROM stored_complaints LEFT JOIN severity_levels USING (severity_id)
      GROUP BY ALL)
"""

VOLUME_SPIKES = """
WITH counts AS (
    SELECT type_id, complaint_date::DATE AS day, count(*) AS complaints FROM stored_complaints GROUP BY ALL),
looking_back AS (SELECT *, day - unnest(range(1, 29))::INT AS earlier FROM counts),
baselines AS (
    SELECT type_id, l.day, l.complaints, sum(n) AS total, 28 * sum(n * n) - sum(n) * sum(n) AS spread
    FROM (SELECT l.*, coalesce(c.complaints, 0) AS n
          FROM looking_back l LEFT JOIN counts c ON c.type_id = l.type_id AND c.day = l.earlier) l
    WHERE l.day >= (SELECT min(day) FROM counts) + 28
    GROUP BY ALL)
SELECT type_id, day, complaints, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_sd
FROM baselines
WHERE 28 * complaints - total > 3 * sqrt(spread)
"""

EXACT_ROLLING_COMPLAINANTS = """
SELECT DISTINCT type_id, complaint_date::DATE AS day, count(*) OVER trailing_days AS complaints,
       count(DISTINCT customer_id) OVER trailing_days AS approx_customers
FROM stored_complaints
WINDOW trailing_days AS (PARTITION BY type_id ORDER BY complaint_date::DATE RANGE INTERVAL 29 DAY PRECEDING)
"""

WAITING_CURVE = f"""
WITH spans AS (
    SELECT severity_id, complaint_date,
           min(resolution_date) FILTER ({_IS_FINISHED} AND resolution_date <= {rule.AS_OF_SQL}) AS ended
    FROM stored_complaints LEFT JOIN stored_resolutions USING (complaint_id)
    WHERE complaint_date <= {rule.AS_OF_SQL}
    GROUP BY complaint_id, severity_id, complaint_date),
daily AS (
    SELECT severity_id, greatest(floor(hours / 24), 0)::INT AS days_waited, count(ended) AS finished,
           count(*) - count(ended) AS censored
    FROM (SELECT *, {rule.hours_between_sql("complaint_date", f"coalesce(ended, {rule.AS_OF_SQL})")} AS hours FROM spans)
    GROUP BY ALL),
exposed AS (
    SELECT *, (SELECT sum(finished + censored) FROM daily later
               WHERE later.severity_id = d.severity_id AND later.days_waited >= d.days_waited)::BIGINT AS at_risk
    FROM daily d)
SELECT *, product(1 - finished / at_risk) OVER (PARTITION BY severity_id ORDER BY days_waited) AS still_waiting
FROM exposed
"""
