"""DuckDB SQL for the expected output of the transforms."""

from casemill import vocabulary as V
from casemill.functions import duckdb_sql as rule

CLEAN_TEXTS = f"""
SELECT record_no, text AS complaint_text, length(text)::INT AS complaint_text_length,
       {rule.word_count_sql("text")} AS complaint_word_count
FROM (SELECT record_no, {rule.clean_text_sql("complaint_text")} AS text FROM raw_complaints)
"""

PARSED_DATES = f"""
SELECT record_no, made AS complaint_date, year(made)::INT AS complaint_year, month(made)::INT AS complaint_month,
       dayname(made) AS complaint_day_of_week, hour(made)::INT AS complaint_hour,
       {rule.days_since_sql("made")} AS complaint_age_days
FROM (SELECT record_no, {rule.parse_timestamp_sql("complaint_date")} AS made FROM raw_complaints)
"""

ASSESSED_SEVERITIES = f"""
WITH texts AS (SELECT record_no, severity, {rule.clean_text_sql("complaint_text")} AS text FROM raw_complaints),
found AS (SELECT *, {rule.keyword_severity_sql("text")} AS keyword FROM texts),
decided AS (SELECT *, coalesce(keyword, nullif(severity, ''), 'Medium') AS assessed FROM found)
SELECT record_no, assessed AS severity, keyword IS NOT NULL AS by_keyword,
       list_position([{rule.listed(V.SEVERITIES)}], assessed)::INT AS severity_numeric,
       assessed IN ('Critical', 'High') AS is_high_priority
FROM decided
"""

SENTIMENTS = f"""
SELECT record_no, {rule.keyword_count_sql("complaint_text", V.NEGATIVE_WORDS)} AS negative_words,
       {rule.keyword_count_sql("complaint_text", V.POSITIVE_WORDS)} AS positive_words,
       {rule.sentiment_sql("complaint_text")} AS sentiment
FROM raw_complaints
"""

LOCAL_CUSTOMERS = f"""
SELECT record_no, customer_uuid,
       CASE WHEN lower(age_group) IN ('65 and above', 'senior') THEN '65+'
            WHEN lower(age_group) = 'young adult' THEN '18-25'
            WHEN lower(age_group) = 'middle aged' THEN '36-45'
            ELSE coalesce(age_group, 'Unknown') END AS age_group,
       CASE WHEN lower(region) IN ('northeast', 'northwest') THEN 'North'
            WHEN lower(region) IN ('southeast', 'southwest') THEN 'South'
            WHEN region IS NULL THEN 'Unknown'
            ELSE {rule.title_case_sql("region")} END AS region,
       CASE WHEN lower(customer_type) = 'vip' THEN 'Premium'
            WHEN lower(customer_type) = 'regular' OR customer_type IS NULL THEN 'Standard'
            WHEN lower(customer_type) = 'free' THEN 'Basic'
            ELSE {rule.title_case_sql("customer_type")} END AS customer_type,
       CASE WHEN lower(gender) = 'm' THEN 'Male'
            WHEN lower(gender) = 'f' THEN 'Female'
            WHEN lower(gender) = 'non-binary' THEN 'Other'
            WHEN lower(gender) IN ('unknown', 'prefer not to say') OR gender IS NULL THEN 'Prefer not to say'
            ELSE {rule.title_case_sql("gender")} END AS gender
FROM raw_customers
WHERE customer_uuid IS NOT NULL
"""

ENRICHED_COMPLAINTS = f"""
SELECT record_no, complaint_uuid, customer_uuid, complaint_type, s.severity, t.complaint_text, d.complaint_date,
       complaint_year, complaint_month, complaint_day_of_week, complaint_hour, complaint_age_days,
       complaint_text_length, complaint_word_count, severity_numeric, is_high_priority
FROM raw_complaints
JOIN ({CLEAN_TEXTS}) t USING (record_no)
JOIN ({PARSED_DATES}) d USING (record_no)
JOIN ({ASSESSED_SEVERITIES}) s USING (record_no)
"""

LOCAL_COMPLAINTS = f"""
SELECT * FROM ({ENRICHED_COMPLAINTS})
WHERE complaint_uuid IS NOT NULL AND complaint_date IS NOT NULL
  AND customer_uuid IN (SELECT customer_uuid FROM raw_customers)
"""

CLOUD_CUSTOMERS = rf"""
WITH tidy AS (
    SELECT * REPLACE (
        {rule.title_case_sql(rule.strip_sql("first_name"))} AS first_name,
        {rule.title_case_sql(rule.strip_sql("last_name"))} AS last_name,
        lower({rule.strip_sql("email")}) AS email,
        regexp_replace(phone, '[^\p{{Nd}}{rule.WHITESPACE}()+-]', '', 'g') AS phone,
        {rule.parse_timestamp_sql("registration_date")} AS registration_date,
        {rule.parse_timestamp_sql("created_at")} AS created_at)
    FROM {rule.first_record_per_key_sql("raw_customers", "customer_uuid")})
SELECT record_no, customer_uuid, first_name, last_name, first_name || ' ' || last_name AS full_name,
       email, string_split(email, '@')[2] AS email_domain, phone, age_group, gender, region, customer_type,
       registration_date, created_at, {rule.days_since_sql("registration_date")} AS tenure_days,
       {rule.customer_segment_sql("customer_type", "registration_date")} AS customer_segment
FROM tidy
"""

CLOUD_COMPLAINTS = f"""
WITH tidy AS (
    SELECT record_no, complaint_uuid, customer_uuid,
           {rule.trim_field_sql("complaint_type")} AS complaint_type, {rule.trim_field_sql("complaint_text")} AS complaint_text,
           {rule.trim_field_sql("severity")} AS severity, {rule.trim_field_sql("status")} AS status,
           {rule.trim_field_sql("channel")} AS channel, priority,
           {rule.parse_timestamp_sql("complaint_date")} AS complaint_date, {rule.parse_timestamp_sql("created_at")} AS created_at
    FROM {rule.first_record_per_key_sql("raw_complaints", "complaint_uuid")})
SELECT *, length(complaint_text)::INT AS complaint_length, {rule.word_count_sql("complaint_text")} AS word_count,
       dayname(complaint_date) AS complaint_day_of_week, monthname(complaint_date) AS complaint_month,
       hour(complaint_date)::INT AS complaint_hour, isodow(complaint_date) >= 6 AS is_weekend,
       list_position(['Low', 'Medium', 'High', 'Critical'], severity)::INT AS severity_score,
       severity_score * (5 - priority::BIGINT) AS urgency_score, {rule.sentiment_sql("complaint_text")} AS sentiment
FROM tidy
"""

DATED_LOCAL_CUSTOMERS = f"SELECT t.*, extracted_at FROM ({LOCAL_CUSTOMERS}) t JOIN raw_customers USING (record_no)"

CUSTOMER_HISTORY = f"""
WITH starts AS (
    FROM ({DATED_LOCAL_CUSTOMERS})
    QUALIFY [region, customer_type] IS DISTINCT FROM
            lag([region, customer_type]) OVER (PARTITION BY customer_uuid ORDER BY extracted_at, record_no))
SELECT customer_uuid, (row_number() OVER in_order)::INT AS version, region, customer_type, extracted_at AS valid_from,
       lead(extracted_at) OVER in_order AS valid_to, lead(extracted_at) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY customer_uuid ORDER BY extracted_at, record_no)
"""

CUSTOMERS_ON_ARRIVAL = f"""
SELECT c.record_no, k.record_no AS customer_record_no, region, customer_type
FROM raw_complaints c
LEFT JOIN ({DATED_LOCAL_CUSTOMERS}) k ON k.customer_uuid = c.customer_uuid AND k.extracted_at <= c.extracted_at
QUALIFY row_number() OVER (PARTITION BY c.record_no ORDER BY k.extracted_at DESC, k.record_no DESC) = 1
"""
