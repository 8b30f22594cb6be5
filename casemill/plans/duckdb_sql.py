"""DuckDB SQL equivalents of the write jobs' results, excluding generated surrogate keys and run times."""

from casemill.functions import duckdb_sql as rule
from casemill.quality.duckdb_sql import REJECTED_COMPLAINTS
from casemill.reports.duckdb_sql import LOCAL_SUMMARY
from casemill.sources import duckdb_sql as landed
from casemill.transforms import duckdb_sql as transformed

_KNOWN_NAMES = """complaint_type IN (SELECT type_name FROM complaint_types)
    AND severity IN (SELECT severity_name FROM severity_levels)"""

_LOCAL_CTES = f"""
customers AS ({transformed.LOCAL_CUSTOMERS}),
complaints AS ({transformed.LOCAL_COMPLAINTS}),
mapped AS (
    SELECT complaints.*, type_id, severity_id FROM complaints
    JOIN complaint_types ON type_name = complaint_type JOIN severity_levels ON severity_name = severity),
first_customers AS {rule.first_record_per_key_sql("customers", "customer_uuid")},
first_complaints AS {rule.first_record_per_key_sql("mapped", "complaint_uuid")}
"""

LOCAL_RUN_COUNTS = f"""
WITH {_LOCAL_CTES}
SELECT 'SUCCESS' AS status,
       (SELECT count(*) FROM raw_customers) AS input_customers,
       (SELECT count(*) FROM raw_complaints) AS input_complaints,
       (SELECT count(*) FROM customers) AS output_customers,
       (SELECT count(*) FROM complaints) AS output_complaints,
       (SELECT count(*) FROM first_customers) AS customers_inserted,
       count(*) AS complaints_inserted,
       (SELECT count(*) FROM mapped) - count(*) AS complaints_skipped,
       (SELECT count(*) FROM complaints) - (SELECT count(*) FROM mapped) AS complaints_dropped,
       (SELECT count(DISTINCT region) FROM first_customers) AS unique_regions,
       (SELECT count(DISTINCT customer_type) FROM first_customers) AS unique_customer_types,
       count(DISTINCT type_id) AS unique_types, count(DISTINCT severity_id) AS unique_severities,
       min(complaint_date) AS earliest_date, max(complaint_date) AS latest_date
FROM first_complaints
"""

CUSTOMERS_AFTER_LOAD = f"""
WITH {_LOCAL_CTES}
SELECT customer_uuid, age_group, region, customer_type, gender, false AS inserted FROM stored_customers
UNION ALL
SELECT customer_uuid, age_group, region, customer_type, gender, true
FROM first_customers ANTI JOIN stored_customers USING (customer_uuid)
"""

COMPLAINTS_AFTER_LOAD = f"""
WITH {_LOCAL_CTES}
SELECT complaint_uuid, customer_uuid, type_id, severity_id, complaint_text, complaint_date, false AS inserted
FROM stored_complaints LEFT JOIN stored_customers USING (customer_id)
UNION ALL
SELECT complaint_uuid, customer_uuid, type_id, severity_id, complaint_text, complaint_date, true
FROM first_complaints ANTI JOIN stored_complaints USING (complaint_uuid)
"""

RESTART_COUNTS = f"""
WITH loaded AS (
    SELECT 'customers' AS table_name, CASE WHEN inserted THEN 1 ELSE 0 END AS saved_in FROM ({CUSTOMERS_AFTER_LOAD})
    UNION ALL SELECT 'complaints', CASE WHEN inserted THEN 2 ELSE 0 END FROM ({COMPLAINTS_AFTER_LOAD})
    UNION ALL SELECT unnest(['customers', 'complaints']), NULL)
SELECT attempt, table_name, count(*) FILTER (saved_in = attempt) AS inserted,
       count(*) FILTER (saved_in <= attempt) AS total_rows, total_rows AS distinct_uuids, total_rows AS distinct_ids
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM loaded)
GROUP BY attempt, table_name
"""


def _batch_outcomes_sql(
    batch: str, batches: str, customers: str, complaints: str
) -> str:
    """Build SQL that counts inserted, skipped and dropped records per batch.

    Input records need the ``batch`` column, ``place`` (position in the batch) and ``sound`` (validity flag).
    """
    count_exprs = ", ".join(
        f"count(*) FILTER (outcome = '{table}_{outcome}') AS {table}_{outcome}"
        for table in ("customers", "complaints")
        for outcome in ("inserted", "skipped", "dropped")
    )
    return f"""
    WITH customers AS ({customers}),
    complaints AS (
        SELECT * REPLACE (sound AND (
            customer_uuid IN (SELECT customer_uuid FROM stored_customers)
            OR EXISTS (FROM customers k WHERE k.sound AND k.customer_uuid = c.customer_uuid AND k.{batch} <= c.{batch})
        ) AS sound)
        FROM ({complaints}) c),
    outcomes AS (
        SELECT {batch}, CASE
            WHEN sound IS NOT TRUE THEN 'customers_dropped'
            WHEN customer_uuid IN (SELECT customer_uuid FROM stored_customers) THEN 'customers_skipped'
            WHEN row_number() OVER (PARTITION BY customer_uuid, sound ORDER BY {batch}, place) > 1
            THEN 'customers_skipped' ELSE 'customers_inserted' END AS outcome
        FROM customers
        UNION ALL
        SELECT {batch}, CASE
            WHEN sound IS NOT TRUE THEN 'complaints_dropped'
            WHEN complaint_uuid IN (SELECT complaint_uuid FROM stored_complaints) THEN 'complaints_skipped'
            WHEN row_number() OVER (PARTITION BY complaint_uuid, sound ORDER BY {batch}, place) > 1
            THEN 'complaints_skipped' ELSE 'complaints_inserted' END
        FROM complaints)
    SELECT {batch}, {count_exprs} FROM ({batches}) LEFT JOIN outcomes USING ({batch}) GROUP BY {batch}
    """


UPLOAD_OUTCOMES = _batch_outcomes_sql(
    "upload_id",
    batches="SELECT upload_id FROM csv_uploads",
    customers=f"""
        SELECT *, position AS place,
               (customer_uuid || age_group || region || customer_type || gender) IS NOT NULL AS sound
        FROM ({landed.UPLOADED_CUSTOMERS})""",
    complaints=f"""
        SELECT *, position AS place,
               complaint_uuid IS NOT NULL AND {rule.parse_timestamp_sql("complaint_date")} IS NOT NULL AND {_KNOWN_NAMES} AS sound
        FROM ({landed.UPLOADED_COMPLAINTS})""",
)

GATED_UPLOADS = f"""
WITH uploads AS (
    SELECT upload_id, (customers_csv <> '' AND {landed.has_valid_quoting("customers_csv")}
                       AND complaints_csv <> '' AND {landed.has_valid_quoting("complaints_csv")}) IS TRUE AS readable
    FROM csv_uploads),
people AS ({landed.UPLOADED_CUSTOMERS}),
records AS (
    SELECT upload_id AS pair, customer_uuid AS customer, NULL AS complaint FROM people
    UNION ALL
    SELECT upload_id, NULL,
           if(customer_uuid IN (SELECT customer_uuid FROM people WHERE upload_id = c.upload_id), complaint_uuid, NULL)
    FROM ({landed.UPLOADED_COMPLAINTS}) c),
counts AS (
    SELECT upload_id, readable, count(customer) AS people, count(complaint) AS cases,
           count(pair) - people - cases AS set_aside,
           people - count(DISTINCT customer) AS repeated_customers,
           cases - count(DISTINCT complaint) AS repeated_complaints,
           repeated_customers + repeated_complaints > 0 AS refused
    FROM uploads LEFT JOIN records ON pair = upload_id AND readable
    GROUP BY upload_id, readable)
SELECT upload_id, CASE WHEN NOT readable THEN 'unreadable' WHEN refused THEN 'refused' ELSE 'accepted' END AS status,
       set_aside, repeated_customers, repeated_complaints,
       if(refused, 0, people) AS customers, if(refused, 0, cases) AS complaints
FROM counts
"""

_RUN_OUTCOMES = _batch_outcomes_sql(
    "extracted_at",
    batches="SELECT extracted_at FROM raw_customers UNION SELECT extracted_at FROM raw_complaints",
    customers="SELECT *, record_no AS place, customer_uuid IS NOT NULL AS sound FROM raw_customers",
    complaints=f"""
        SELECT *, record_no AS place,
               complaint_uuid IS NOT NULL AND complaint_date IS NOT NULL AND {_KNOWN_NAMES} AS sound
        FROM ({transformed.ENRICHED_COMPLAINTS})
        JOIN (SELECT record_no, extracted_at FROM raw_complaints) USING (record_no)""",
)
SCHEDULED_RUN_OUTCOMES = (
    f"SELECT * EXCLUDE (customers_skipped, customers_dropped) FROM ({_RUN_OUTCOMES})"
)

_RETRY_CTES = f"""
arrivals AS (
    SELECT customer_uuid, min(extracted_at) AS customer_arrived_at
    FROM (SELECT customer_uuid, extracted_at FROM raw_customers
          UNION ALL SELECT customer_uuid, TIMESTAMP '0001-01-01' FROM stored_customers)
    GROUP BY ALL),
records AS (
    SELECT c.*, extracted_at, customer_arrived_at, type_id, severity_id,
           (c.complaint_uuid || c.customer_uuid || c.complaint_date || type_id || severity_id) IS NOT NULL AS sound,
           sound AND coalesce(customer_arrived_at <= extracted_at, false) AS in_time
    FROM ({transformed.ENRICHED_COMPLAINTS}) c JOIN raw_complaints USING (record_no)
    LEFT JOIN arrivals ON arrivals.customer_uuid = c.customer_uuid
    LEFT JOIN complaint_types ON type_name = c.complaint_type LEFT JOIN severity_levels ON severity_name = c.severity),
loaded AS (SELECT complaint_uuid FROM stored_complaints UNION SELECT complaint_uuid FROM records WHERE in_time),
retries AS (
    SELECT *, CASE
        WHEN NOT sound THEN 'invalid'
        WHEN customer_arrived_at IS NULL THEN 'waiting'
        WHEN complaint_uuid IN (FROM loaded) OR row_number() OVER earlier > 1 THEN 'skipped'
        ELSE 'inserted' END AS outcome
    FROM records WHERE NOT in_time
    WINDOW earlier AS (
        PARTITION BY complaint_uuid, sound, customer_arrived_at IS NULL ORDER BY extracted_at, record_no))
"""

RETRY_OUTCOMES = f"""
WITH {_RETRY_CTES}
SELECT r.record_no, r.complaint_uuid, r.customer_uuid, r.outcome,
       i.type_id, i.severity_id, i.complaint_text, i.complaint_date
FROM retries r LEFT JOIN retries i ON i.record_no = r.record_no AND i.outcome = 'inserted'
"""

EARLY_ARRIVING_COMPLAINTS = f"""
WITH {_RETRY_CTES}
SELECT record_no, complaint_uuid, customer_uuid, extracted_at, customer_arrived_at,
       {rule.hours_between_sql("extracted_at", "customer_arrived_at")} AS hours_ahead
FROM retries WHERE outcome = 'inserted'
"""

LOCAL_FILE_OUTCOMES = f"""
WITH people AS ({landed.DOCUMENT_CUSTOMERS}),
kept AS (
    SELECT file_name, severity, {rule.clean_text_sql("complaint_text")} AS text
    FROM ({landed.DOCUMENT_COMPLAINTS}) SEMI JOIN people USING (file_name, customer_uuid)
    WHERE complaint_uuid IS NOT NULL AND {rule.parse_timestamp_sql("complaint_date")} IS NOT NULL),
pressing AS (FROM kept WHERE coalesce({rule.keyword_severity_sql("text")}, severity) IN ('Critical', 'High'))
SELECT file_name, CASE WHEN readable THEN 'success' ELSE 'failed' END AS status,
       len(customers) AS input_customers, len(complaints) AS input_complaints,
       if(readable, (SELECT count(customer_uuid) FROM people WHERE file_name = f.file_name), NULL) AS output_customers,
       if(readable, (SELECT count(*) FROM kept WHERE file_name = f.file_name), NULL) AS output_complaints,
       if(readable, (SELECT count(*) FROM pressing WHERE file_name = f.file_name), NULL) AS high_priority
FROM ({landed.PARSED_DOCUMENTS}) f
"""

CLOUD_FILE_OUTCOMES = f"""
WITH people AS ({landed.DOCUMENT_CUSTOMERS}), cases AS ({landed.DOCUMENT_COMPLAINTS}),
dates AS (
    SELECT file_name, unnest([registration_date, created_at]) AS text FROM people
    UNION ALL SELECT file_name, unnest([complaint_date, created_at]) FROM cases),
kept AS (FROM cases QUALIFY row_number() OVER (PARTITION BY file_name, complaint_uuid ORDER BY position) = 1),
listed AS (SELECT DISTINCT file_name, customer_uuid FROM people),
orphans AS (SELECT file_name, customer_uuid FROM kept EXCEPT FROM listed),
marked AS (
    SELECT file_name, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN file_name IN (SELECT file_name FROM dates WHERE text <> '' AND {rule.parse_timestamp_sql("text")} IS NULL)
        THEN 'bad_date' ELSE 'success' END AS status
    FROM ({landed.PARSED_DOCUMENTS}))
SELECT file_name, status,
       if(status = 'success', (SELECT count(*) FROM listed WHERE file_name = f.file_name), NULL) AS customers,
       if(status = 'success', (SELECT count(*) FROM kept WHERE file_name = f.file_name), NULL) AS complaints,
       if(status = 'success', (SELECT count(*) FROM orphans WHERE file_name = f.file_name), NULL) AS orphaned_customers
FROM marked f
"""

_CLOUD_CTES = f"""
customers AS ({transformed.CLOUD_CUSTOMERS}),
complaints AS ({transformed.CLOUD_COMPLAINTS}),
loaded_customers AS (FROM customers WHERE (customer_uuid || first_name || last_name || email) IS NOT NULL),
loaded AS (
    SELECT complaints.*, full_name, customer_segment FROM complaints JOIN loaded_customers USING (customer_uuid)
    WHERE (complaint_uuid || complaint_type || complaint_text || severity || status) IS NOT NULL
      AND priority IS NOT NULL AND complaint_date IS NOT NULL)
"""

CLOUD_RUN_COUNTS = f"""
WITH {_CLOUD_CTES}
SELECT 'SUCCESS' AS status,
       (SELECT count(*) FROM raw_customers) AS extracted_customers,
       (SELECT count(*) FROM raw_complaints) AS extracted_complaints,
       (SELECT count(*) FROM customers) AS transformed_customers,
       (SELECT count(*) FROM complaints) AS transformed_complaints,
       (SELECT count(*) FROM loaded_customers) AS loaded_customers,
       count(*) AS loaded_complaints, count(*) FILTER ({rule.finished("status")}) AS resolutions,
       (SELECT count(DISTINCT lower(region)) FROM loaded_customers) AS unique_regions,
       (SELECT count(DISTINCT lower(customer_type)) FROM loaded_customers) AS unique_customer_types,
       count(DISTINCT lower(complaint_type)) AS unique_types, count(DISTINCT lower(severity)) AS unique_severities
FROM loaded
"""

CLOUD_LOADED_COMPLAINTS = f"""
WITH {_CLOUD_CTES}
SELECT complaint_uuid, customer_uuid, full_name, customer_segment, complaint_type, severity,
       (SELECT min(severity_level) FROM severity_levels WHERE lower(severity_name) = lower(severity)) AS severity_level,
       status, channel, sentiment, urgency_score, complaint_date::DATE AS complaint_date,
       {rule.finished("status")} AS has_resolution
FROM loaded
"""

CLOUD_LOADED_FROM_STORE = f"""
SELECT complaint_uuid, customer_uuid, type_name AS complaint_type, severity_name AS severity, priority, status,
       complaint_text, complaint_date::DATE AS complaint_date, resolution_time_hours,
       if({rule.finished("status")}, status, NULL) AS resolution_status,
       if({rule.finished("status")}, resolution_time_hours, NULL) AS resolution_hours,
       avg(resolution_time_hours) OVER (PARTITION BY complaint_date::DATE) AS day_avg_hours
FROM stored_complaints JOIN stored_customers USING (customer_id)
JOIN complaint_types USING (type_id) JOIN severity_levels USING (severity_id)
WHERE (first_name || last_name || email || priority || status) IS NOT NULL
"""

RESOLUTIONS_ON_ARRIVAL = f"""
SELECT complaint_id, complaint_uuid, status AS resolution_status, {rule.AS_OF_SQL} AS resolution_date, resolution_time_hours,
       'Agent_' || ((complaint_id % 10 + 10) % 10 + 1) AS resolver_name
FROM stored_complaints
WHERE {rule.finished("status")}
"""

UNHANDLED_SAMPLE = """
SELECT complaint_id, complaint_uuid, (row_number() OVER (ORDER BY md5(complaint_uuid), complaint_id))::INT AS pick
FROM stored_complaints ANTI JOIN stored_resolutions USING (complaint_id)
QUALIFY pick <= 100
"""

MERGED_CUSTOMERS = f"""
WITH latest AS (
    FROM ({transformed.LOCAL_CUSTOMERS})
    QUALIFY row_number() OVER (PARTITION BY customer_uuid ORDER BY record_no DESC) = 1)
SELECT customer_uuid, n.age_group, n.region, n.customer_type, n.gender,
       CASE WHEN s.customer_id IS NULL THEN 'inserted'
            WHEN n.age_group = s.age_group AND n.region = s.region AND n.customer_type = s.customer_type
             AND n.gender = s.gender THEN 'unchanged'
            ELSE 'updated' END AS action
FROM latest n LEFT JOIN stored_customers s USING (customer_uuid)
UNION ALL
SELECT customer_uuid, age_group, region, customer_type, gender, 'unchanged'
FROM stored_customers ANTI JOIN latest USING (customer_uuid)
"""

MERGED_STATUSES = f"""
WITH latest AS (
    SELECT complaint_uuid, extracted_at, {rule.strip_sql("status")} AS sent FROM raw_complaints
    WHERE sent <> ''
    QUALIFY row_number() OVER (PARTITION BY complaint_uuid ORDER BY record_no DESC) = 1),
compared AS (
    SELECT *, sent IS NOT NULL AND (status IS NULL OR lower(status) <> lower(sent)) AS changed
    FROM stored_complaints LEFT JOIN latest USING (complaint_uuid))
SELECT complaint_id, complaint_uuid, status AS previous_status, if(changed, sent, status) AS status, changed,
       if(changed, extracted_at, NULL) AS updated_at
FROM compared
"""

REFRESHED_SUMMARY = f"""
WITH touched AS (
    SELECT complaint_date::DATE FROM stored_complaints c LEFT JOIN stored_resolutions r USING (complaint_id)
    WHERE greatest(c.created_at, r.created_at) >= {rule.AS_OF_SQL}::DATE - 7)
SELECT *, complaint_day IN (FROM touched) AS refreshed FROM ({LOCAL_SUMMARY})
"""

ROWS_AFTER_ARCHIVING = f"""
WITH due AS (
    SELECT complaint_id, date_trunc('month', complaint_date)::DATE AS archive_month
    FROM stored_complaints LEFT JOIN stored_resolutions r USING (complaint_id)
    GROUP BY complaint_id, complaint_date, status
    HAVING {rule.finished("coalesce(arg_max(resolution_status, resolution_id), status)")}
       AND max(greatest(complaint_date, resolution_date, r.created_at)) < TIMESTAMP '2025-01-01')
SELECT 'complaints' AS table_name, complaint_id AS row_id, complaint_id, status, archive_month
FROM stored_complaints LEFT JOIN due USING (complaint_id)
UNION ALL
SELECT 'resolutions', resolution_id, complaint_id, resolution_status, archive_month
FROM stored_resolutions LEFT JOIN due USING (complaint_id)
"""

DETAILS_AFTER_ERASURE = f"""
WITH owned AS (FROM stored_complaints LEFT JOIN stored_customers USING (customer_id)),
details AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, customer_uuid, first_name, last_name, email, phone
    FROM stored_customers
    UNION ALL BY NAME
    SELECT 'complaints' AS table_name, complaint_id AS row_id, customer_uuid, complaint_text AS free_text, '' AS blank
    FROM owned
    UNION ALL BY NAME
    SELECT 'resolutions' AS table_name, resolution_id AS row_id, customer_uuid, resolution_notes AS free_text
    FROM stored_resolutions LEFT JOIN owned USING (complaint_id)
    UNION ALL BY NAME
    SELECT 'quarantine' AS table_name, record_no AS row_id, customer_uuid, complaint_text AS free_text
    FROM raw_complaints SEMI JOIN ({REJECTED_COMPLAINTS}) USING (record_no)),
marked AS (
    SELECT *, EXISTS (
            FROM erasure_requests r WHERE lower(r.customer_uuid) = nullif(lower(d.customer_uuid), '')) AS erased
    FROM details d)
SELECT table_name, row_id, customer_uuid, erased,
       if(erased, NULL, first_name) AS first_name, if(erased, NULL, last_name) AS last_name,
       if(erased, NULL, email) AS email, if(erased, NULL, phone) AS phone, if(erased, blank, free_text) AS free_text
FROM marked
"""
