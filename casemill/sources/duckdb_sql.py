"""DuckDB SQL equivalents of the source readers."""

from casemill import schemas

JSON_EXTRACT_COMPLAINTS = "SELECT * FROM raw_complaints"

CSV_EXTRACT_PAIR = """
SELECT 'customers' AS entity, record_no, customer_uuid, age_group, region, customer_type, gender FROM raw_customers
UNION ALL BY NAME
SELECT 'complaints' AS entity, record_no, complaint_uuid, customer_uuid, complaint_type, severity, complaint_text,
       complaint_date
FROM raw_complaints
"""

PARSED_DOCUMENTS = """
WITH valid AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS content FROM extract_files),
marked AS (
    SELECT *, coalesce(
        json_type(content, '$.customers') = 'ARRAY' AND json_type(content, '$.complaints') = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(content, '$.customers[*]') || json_type(content, '$.complaints[*]')),
        false) AS readable
    FROM valid)
SELECT file_name, landed_at, body, readable,
       CASE WHEN readable THEN json_extract(content, '$.customers[*]') END AS customers,
       CASE WHEN readable THEN json_extract(content, '$.complaints[*]') END AS complaints,
       CASE WHEN readable THEN json_extract(content, '$.metadata') END AS metadata
FROM marked
"""


def json_integer(json_expr: str, path: str, sql_type: str = "BIGINT") -> str:
    """Build a SQL expression that extracts the JSON integer at ``path``, or null if there is none."""
    cast_expr = f"TRY_CAST(json_extract_string({json_expr}, '{path}') AS {sql_type})"
    return f"CASE WHEN json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT') THEN {cast_expr} END"


def _document_records_sql(entity: str, column_names: list[str]) -> str:
    def build_field_expr(name: str) -> str:
        string_expr = f"json_extract_string(item, '$.{name}')"
        return f"{json_integer('item', '$.priority', 'INT') if name == 'priority' else string_expr} AS {name}"

    return f"""
    SELECT file_name, (place - 1)::INT AS position, {", ".join(map(build_field_expr, column_names))}
    FROM (SELECT file_name, unnest({entity}) AS item, generate_subscripts({entity}, 1) AS place
          FROM ({PARSED_DOCUMENTS}))
    """


DOCUMENT_CUSTOMERS = _document_records_sql("customers", schemas.CUSTOMER.names)
DOCUMENT_COMPLAINTS = _document_records_sql("complaints", schemas.COMPLAINT.names)


_QUOTED = '"(?:[^"]|"")*"'


def has_valid_quoting(csv_expr: str) -> str:
    """Build a SQL predicate that checks whether a CSV file's quoting is valid."""
    return rf"""regexp_full_match({csv_expr} || ',', '(?:(?:{_QUOTED}|[^",\n]*)(?:,|\r?\n))*')"""


def _upload_records_sql(entity: str, column_names: list[str]) -> str:
    columns = [
        f"CASE WHEN NOT malformed THEN nullif(fields[{i}], '') END AS {name}"
        for i, name in enumerate(column_names, 1)
    ]
    return rf"""
    WITH split AS (
        SELECT upload_id, regexp_extract_all({entity}_csv, '(?:{_QUOTED}|[^"\r\n])+')[2:] AS lines
        FROM csv_uploads
        WHERE {has_valid_quoting(f"{entity}_csv")}),
    fielded AS (
        SELECT upload_id, place,
               list_transform(regexp_extract_all(line || ',', '({_QUOTED}|[^",]*),', 1),
                              lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM (SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split))
    SELECT upload_id, '{entity}' AS entity, (place - 1)::INT AS position, len(fields) <> {len(column_names)} AS malformed,
           {", ".join(columns)}
    FROM fielded
    """


UPLOADED_CUSTOMERS = _upload_records_sql("customers", schemas.SHORT_CUSTOMER.names)
UPLOADED_COMPLAINTS = _upload_records_sql("complaints", schemas.SHORT_COMPLAINT.names)
UPLOAD_RECORDS = f"SELECT * FROM ({UPLOADED_CUSTOMERS}) UNION ALL BY NAME SELECT * FROM ({UPLOADED_COMPLAINTS})"
