"""DuckDB SQL equivalents of the data quality queries."""

from casemill import schemas
from casemill import vocabulary as V
from casemill.functions import duckdb_sql as rule
from casemill.sources.duckdb_sql import PARSED_DOCUMENTS, json_integer
from casemill.transforms import duckdb_sql as transformed


def _metric_sql(table: str, metric: str, value_expr: str, column: str = "*") -> str:
    return (
        f"SELECT '{table}' AS table_name, '{metric}' AS metric, '{column}' AS column_name, "
        f"(SELECT {value_expr} FROM {table})::BIGINT AS value"
    )


def _count_where_sql(table: str, metric: str, condition: str, column: str = "*") -> str:
    return _metric_sql(table, metric, f"count(*) FILTER ({condition})", column)


def _basic_metrics_sql(table: str, columns: list[str]) -> str:
    null_counts = [
        _count_where_sql(table, "missing_values", f"{name} IS NULL", name)
        for name in columns
        if name != "record_no"
    ]
    return " UNION ALL ".join(
        [_metric_sql(table, "total_records", "count(*)"), *null_counts]
    )


def _not_in_sql(column: str, allowed: str) -> str:
    return f"({column} IN ({allowed})) IS NOT TRUE"


_TYPE_NAMES = "SELECT type_name FROM complaint_types"
_SEVERITY_NAMES = "SELECT severity_name FROM severity_levels"
_CUSTOMER_UUIDS = "SELECT customer_uuid FROM raw_customers"

LOCAL_QUALITY = f"""
WITH customers AS ({transformed.LOCAL_CUSTOMERS}), complaints AS ({transformed.LOCAL_COMPLAINTS})
{_basic_metrics_sql("customers", schemas.LOCAL_CUSTOMERS.names)}
UNION ALL {_basic_metrics_sql("complaints", schemas.LOCAL_COMPLAINTS.names)}
UNION ALL {_metric_sql("customers", "duplicate_uuids", "count(*) - count(DISTINCT customer_uuid)")}
UNION ALL {_metric_sql("complaints", "duplicate_uuids", "count(*) - count(DISTINCT complaint_uuid)")}
UNION ALL {_count_where_sql("customers", "invalid_age_groups", f"age_group NOT IN ({rule.listed(V.AGE_GROUPS)}, 'Unknown')")}
UNION ALL {_count_where_sql("customers", "invalid_regions", f"region NOT IN ({rule.listed(V.REGIONS)}, 'Unknown')")}
UNION ALL {_count_where_sql("complaints", "invalid_severities", _not_in_sql("severity", rule.listed(V.SEVERITIES)))}
UNION ALL {_count_where_sql("complaints", "invalid_types", _not_in_sql("complaint_type", _TYPE_NAMES))}
UNION ALL {_count_where_sql("complaints", "future_dates", f"complaint_date > {rule.AS_OF_SQL}")}
"""

ORPHANED_CUSTOMERS = f"""
SELECT customer_uuid, count(*) AS complaints, min(record_no) AS first_record_no, max(extracted_at) AS last_extracted_at
FROM {rule.first_record_per_key_sql("raw_complaints", "complaint_uuid")} c
WHERE NOT EXISTS (FROM raw_customers k WHERE k.customer_uuid IS NOT DISTINCT FROM c.customer_uuid)
GROUP BY customer_uuid
"""


def _duplicate_metrics_sql(table: str) -> str:
    distinct_count_sql = (
        f"(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (record_no) FROM {table}))"
    )
    removed_sql = _metric_sql(
        table, "removed_duplicates", f"(SELECT count(*) FROM raw_{table}) - count(*)"
    )
    return (
        _metric_sql(table, "duplicates", f"count(*) - {distinct_count_sql}")
        + " UNION ALL "
        + removed_sql
    )


CLOUD_QUALITY = f"""
WITH customers AS ({transformed.CLOUD_CUSTOMERS}), complaints AS ({transformed.CLOUD_COMPLAINTS})
{_basic_metrics_sql("customers", schemas.CLOUD_CUSTOMERS.names)}
UNION ALL {_basic_metrics_sql("complaints", schemas.CLOUD_COMPLAINTS.names)}
UNION ALL {_duplicate_metrics_sql("customers")}
UNION ALL {_duplicate_metrics_sql("complaints")}
UNION ALL SELECT 'complaints', 'orphaned_complaints', '*', count(*) FROM ({ORPHANED_CUSTOMERS})
"""

REJECTED_COMPLAINTS = f"""
WITH marked AS (
    SELECT *, CASE WHEN complaint_uuid IS NULL THEN 'missing_uuid'
                   WHEN customer_uuid IS NULL THEN 'missing_customer'
                   WHEN complaint_date IS NULL THEN 'bad_date'
                   WHEN {_not_in_sql("customer_uuid", _CUSTOMER_UUIDS)} THEN 'unknown_customer'
                   WHEN {_not_in_sql("severity", _SEVERITY_NAMES)} THEN 'unknown_severity'
                   WHEN {_not_in_sql("complaint_type", _TYPE_NAMES)} THEN 'unknown_type' END AS fault
    FROM ({transformed.ENRICHED_COMPLAINTS}))
SELECT record_no, complaint_uuid, customer_uuid, coalesce(fault, 'duplicate') AS reason
FROM marked
QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY complaint_uuid, fault ORDER BY record_no) > 1
"""


def _constraint_checks_sql(
    table: str, key: str, required_cols: list[str], **max_lengths: int
) -> str:
    return " UNION ALL ".join(
        [
            _count_where_sql(table, "not_null", f"{name} IS NULL", name)
            for name in required_cols
        ]
        + [_metric_sql(table, "unique", f"count({key}) - count(DISTINCT {key})", key)]
        + [
            _count_where_sql(table, "max_length", f"length({name}) > {limit}", name)
            for name, limit in max_lengths.items()
        ]
    )


_CUSTOMER_CONSTRAINTS = _constraint_checks_sql(
    "customers",
    "customer_uuid",
    ["customer_uuid", "age_group", "region", "customer_type", "gender"],
    customer_uuid=36,
    age_group=10,
    region=20,
    customer_type=20,
    gender=30,
)
_COMPLAINT_CONSTRAINTS = _constraint_checks_sql(
    "complaints",
    "complaint_uuid",
    ["complaint_uuid", "customer_uuid", "complaint_text", "complaint_date"],
    complaint_uuid=36,
    customer_uuid=36,
)

CONSTRAINT_VIOLATIONS = f"""
WITH customers AS (FROM raw_customers), complaints AS (FROM raw_complaints)
SELECT table_name, metric AS rule, column_name, value AS violations, value = 0 AS passed
FROM ({_CUSTOMER_CONSTRAINTS} UNION ALL {_COMPLAINT_CONSTRAINTS}
      UNION ALL {_count_where_sql("complaints", "reference", _not_in_sql("customer_uuid", _CUSTOMER_UUIDS), "customer_uuid")}
      UNION ALL {_count_where_sql("complaints", "reference", _not_in_sql("complaint_type", _TYPE_NAMES), "complaint_type")}
      UNION ALL {_count_where_sql("complaints", "reference", _not_in_sql("severity", _SEVERITY_NAMES), "severity")})
"""

_COMPARED_FIELDS = "customer_uuid complaint_type complaint_text severity complaint_date status priority channel".split()
_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _COMPARED_FIELDS
)

CONFLICTING_DUPLICATES = f"""
SELECT complaint_uuid, count(*) AS copies, count(DISTINCT ({", ".join(_COMPARED_FIELDS)})) AS versions,
       concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields,
       min(record_no) AS first_record_no, max(record_no) AS last_record_no
FROM raw_complaints
WHERE complaint_uuid IS NOT NULL
GROUP BY complaint_uuid
HAVING count(*) > 1
"""

RECONCILIATION = f"""
WITH sent AS (FROM {rule.first_record_per_key_sql("raw_complaints", "complaint_uuid")} WHERE complaint_uuid IS NOT NULL),
kept AS (
    SELECT complaint_uuid, complaint_id, customer_uuid, type_name, severity_name
    FROM stored_complaints
    LEFT JOIN stored_customers USING (customer_id)
    LEFT JOIN complaint_types USING (type_id)
    LEFT JOIN severity_levels USING (severity_id))
SELECT complaint_uuid,
       CASE WHEN complaint_id IS NULL THEN 'feed_only'
            WHEN record_no IS NULL THEN 'store_only'
            WHEN sent.customer_uuid IS NOT DISTINCT FROM kept.customer_uuid
             AND lower({rule.strip_sql("complaint_type")}) IS NOT DISTINCT FROM lower({rule.strip_sql("type_name")})
             AND lower({rule.strip_sql("severity")}) IS NOT DISTINCT FROM lower({rule.strip_sql("severity_name")})
            THEN 'same' ELSE 'different' END AS state,
       record_no, complaint_id
FROM sent FULL JOIN kept USING (complaint_uuid)
"""


def _declared_count_sql(entity: str) -> str:
    return f"coalesce({json_integer('metadata', '$.total_' + entity)}, {json_integer('metadata', '$.num_' + entity)})"


MANIFEST_VERDICTS = f"""
WITH counted AS (
    SELECT file_name, readable, len(customers) AS customers, len(complaints) AS complaints,
           {_declared_count_sql("customers")} AS declared_customers, {_declared_count_sql("complaints")} AS declared_complaints,
           first(file_name) OVER (PARTITION BY body ORDER BY landed_at, file_name) AS original
    FROM ({PARSED_DOCUMENTS}))
SELECT file_name,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN declared_customers IS NULL OR declared_complaints IS NULL THEN 'undeclared'
            WHEN declared_customers <> customers OR declared_complaints <> complaints THEN 'mismatch'
            ELSE 'ok' END AS verdict,
       customers, complaints, declared_customers, declared_complaints,
       CASE WHEN readable THEN nullif(original, file_name) END AS copy_of
FROM counted
"""

HOURS_FINDINGS = f"""
WITH checked AS (
    SELECT resolution_id, complaint_id, r.resolution_time_hours AS noted_hours,
           epoch_us(resolution_date) - epoch_us(complaint_date) AS micros
    FROM stored_resolutions r JOIN stored_complaints USING (complaint_id)
    WHERE {rule.finished("resolution_status")})
SELECT resolution_id, complaint_id,
       CASE WHEN micros IS NULL THEN 'no_date'
            WHEN micros < 0 THEN 'before_complaint'
            WHEN noted_hours IS NULL THEN 'no_hours'
            WHEN abs((noted_hours * 100)::BIGINT * 36000000 - micros) > 3600000000 THEN 'hours_differ' END AS finding,
       noted_hours, micros / 3600e6 AS actual_hours
FROM checked
WHERE finding IS NOT NULL
"""

EXACT_FEED_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS total_rows,
           count(*) - count({field.name}) AS null_values, count(*) FILTER ({field.name} = '') AS empty_values,
           max(length({field.name}))::INT AS max_length, count(DISTINCT {field.name}) AS approx_distinct
    FROM {table}
    """
    for table in ("raw_customers", "raw_complaints")
    for field in schemas.INPUT_TABLES[table]
    if field.dataType == schemas.STRING
)

FREQUENT_COMPLAINANTS = """
SELECT customer_uuid, count(*) AS approx_records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM raw_complaints
WHERE customer_uuid IS NOT NULL
GROUP BY customer_uuid
QUALIFY 200 * approx_records >= total_records
"""


def _unique_check_sql(table: str, column: str) -> str:
    return _metric_sql(
        table, "unique", f"count(*) - count(DISTINCT [{column}])", column
    )


def _foreign_key_check_sql(table: str, column: str, target: str) -> str:
    return _count_where_sql(
        table,
        "foreign_key",
        _not_in_sql(column, f"SELECT {column} FROM {target}"),
        column,
    )


STORE_VIOLATIONS = f"""
WITH customers AS (FROM stored_customers), complaints AS (FROM stored_complaints),
     complaint_resolutions AS (FROM stored_resolutions)
SELECT table_name, metric AS rule, column_name, value AS violations, value = 0 AS passed
FROM ({_unique_check_sql("customers", "customer_id")} UNION ALL {_unique_check_sql("customers", "customer_uuid")}
      UNION ALL {_unique_check_sql("complaints", "complaint_id")} UNION ALL {_unique_check_sql("complaints", "complaint_uuid")}
      UNION ALL {_unique_check_sql("complaint_resolutions", "resolution_id")}
      UNION ALL {_unique_check_sql("severity_levels", "severity_id")} UNION ALL {_unique_check_sql("severity_levels", "severity_name")}
      UNION ALL {_unique_check_sql("severity_levels", "severity_level")}
      UNION ALL {_unique_check_sql("complaint_types", "type_id")} UNION ALL {_unique_check_sql("complaint_types", "type_name")}
      UNION ALL {_foreign_key_check_sql("complaints", "customer_id", "customers")}
      UNION ALL {_foreign_key_check_sql("complaints", "type_id", "complaint_types")}
      UNION ALL {_foreign_key_check_sql("complaints", "severity_id", "severity_levels")}
      UNION ALL {_foreign_key_check_sql("complaint_resolutions", "complaint_id", "complaints")})
"""

LABEL_DRIFT = """
WITH labels AS (
    SELECT extracted_at::DATE AS day, unnest(['complaint_type', 'severity', 'status', 'channel']) AS field,
           unnest([complaint_type, severity, status, channel]) AS label
    FROM raw_complaints),
counts AS (
    SELECT day + age AS extract_day, field, label, count(*) FILTER (age = 0) AS own, count(*) FILTER (age > 0) AS usual
    FROM (SELECT *, unnest(range(29))::INT AS age FROM labels)
    GROUP BY ALL),
totalled AS (
    SELECT *, (sum(own) OVER mix)::BIGINT AS records, (sum(usual) OVER mix)::BIGINT AS baseline_records
    FROM counts
    WINDOW mix AS (PARTITION BY extract_day, field))
SELECT extract_day, field, records, baseline_records, count(*) FILTER (usual = 0) AS new_labels,
       sum(abs(own / records - usual / nullif(baseline_records, 0))) / 2 AS drift
FROM totalled
WHERE records > 0
GROUP BY ALL
"""
