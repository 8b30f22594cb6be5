"""Explicit schemas for every table read from files. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
HOURS = DecimalType(10, 2)


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``fields``, all nullable."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def texts(*names: str) -> StructType:
    """Build a schema of string fields."""
    return record(**dict.fromkeys(names, STRING))


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing ones with null, then append the ``keep`` columns."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField):
        if source_types.get(field.name) == field.dataType:
            return field.name
        value = col(field.name) if field.name in source_types else lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select(
        *map(conform_column, schema),
        *[name for name in keep if name not in schema.names]
    )


# Raw source records, in the full and short layouts.
_PERSON_FIELDS = texts(
    "customer_uuid",
    "first_name",
    "last_name",
    "email",
    "phone",
    "age_group",
    "gender",
    "region",
    "customer_type",
)
CUSTOMER = record(_PERSON_FIELDS, registration_date=STRING, created_at=STRING)
COMPLAINT = record(
    texts(
        "complaint_uuid",
        "customer_uuid",
        "complaint_type",
        "complaint_text",
        "severity",
        "complaint_date",
    ),
    status=STRING,
    priority=INT,
    channel=STRING,
    created_at=STRING,
)
SHORT_CUSTOMER = texts(
    "customer_uuid", "age_group", "region", "customer_type", "gender"
)
SHORT_COMPLAINT = texts(
    "complaint_uuid",
    "customer_uuid",
    "complaint_type",
    "severity",
    "complaint_text",
    "complaint_date",
)

NATURAL_KEYS = {"customers": "customer_uuid", "complaints": "complaint_uuid"}
SURROGATE_KEYS = {
    "customers": "customer_id",
    "complaints": "complaint_id",
    "complaint_resolutions": "resolution_id",
}

RECORD_NO_FIELDS = record(record_no=LONG)
_DELIVERY_FIELDS = record(RECORD_NO_FIELDS, extracted_at=TIMESTAMP)
RAW_CUSTOMERS = record(_DELIVERY_FIELDS, CUSTOMER)
RAW_COMPLAINTS = record(_DELIVERY_FIELDS, COMPLAINT)
EXTRACT_FILES = record(file_name=STRING, landed_at=TIMESTAMP, body=STRING)
CSV_UPLOADS = record(
    upload_id=LONG, uploaded_at=TIMESTAMP, customers_csv=STRING, complaints_csv=STRING
)
CHAT_CALLS = record(call_id=LONG, called_at=TIMESTAMP, prompt=STRING, response=STRING)
ERASURE_REQUESTS = record(request_id=LONG, customer_uuid=STRING, requested_at=TIMESTAMP)

# Transform outputs, consumed by the load steps.
LOCAL_CUSTOMERS = record(RECORD_NO_FIELDS, SHORT_CUSTOMER)
LOCAL_COMPLAINTS = record(
    RECORD_NO_FIELDS,
    texts(
        "complaint_uuid",
        "customer_uuid",
        "complaint_type",
        "severity",
        "complaint_text",
    ),
    complaint_date=TIMESTAMP,
    complaint_year=INT,
    complaint_month=INT,
    complaint_day_of_week=STRING,
    complaint_hour=INT,
    complaint_age_days=INT,
    complaint_text_length=INT,
    complaint_word_count=INT,
    severity_numeric=INT,
    is_high_priority=BOOLEAN,
)
CLOUD_CUSTOMERS = record(
    RECORD_NO_FIELDS,
    texts(
        "customer_uuid",
        "first_name",
        "last_name",
        "full_name",
        "email",
        "email_domain",
        "phone",
    ),
    texts("age_group", "gender", "region", "customer_type"),
    registration_date=TIMESTAMP,
    created_at=TIMESTAMP,
    tenure_days=INT,
    customer_segment=STRING,
)
CLOUD_COMPLAINTS = record(
    RECORD_NO_FIELDS,
    texts(
        "complaint_uuid",
        "customer_uuid",
        "complaint_type",
        "complaint_text",
        "severity",
        "status",
        "channel",
    ),
    priority=INT,
    complaint_date=TIMESTAMP,
    created_at=TIMESTAMP,
    complaint_length=INT,
    word_count=INT,
    complaint_day_of_week=STRING,
    complaint_month=STRING,
    complaint_hour=INT,
    is_weekend=BOOLEAN,
    severity_score=INT,
    urgency_score=LONG,
    sentiment=STRING,
)
# The feed has no resolution hours, but customer and complaint data from other sources may.
CLOUD_TIMED_COMPLAINTS = record(CLOUD_COMPLAINTS, resolution_time_hours=HOURS)

# Warehouse tables.
SEVERITY_LEVELS = record(
    severity_id=LONG, severity_name=STRING, severity_level=INT, description=STRING
)
COMPLAINT_TYPES = record(
    type_id=LONG, type_name=STRING, category=STRING, description=STRING
)
STORED_CUSTOMERS = record(
    record(customer_id=LONG),
    _PERSON_FIELDS,
    registration_date=DATE,
    created_at=TIMESTAMP,
)
STORED_COMPLAINTS = record(
    complaint_id=LONG,
    complaint_uuid=STRING,
    customer_id=LONG,
    type_id=LONG,
    severity_id=LONG,
    complaint_text=STRING,
    complaint_date=TIMESTAMP,
    status=STRING,
    priority=INT,
    channel=STRING,
    resolution_time_hours=HOURS,
    created_at=TIMESTAMP,
)
STORED_RESOLUTIONS = record(
    resolution_id=LONG,
    complaint_id=LONG,
    resolution_status=STRING,
    resolution_date=TIMESTAMP,
    resolution_time_hours=HOURS,
    resolver_name=STRING,
    resolution_notes=STRING,
    customer_satisfaction_score=INT,
    created_at=TIMESTAMP,
)

# The cloud schemas only add columns, so every report runs on either warehouse.
CLOUD_STORED_CUSTOMERS = record(
    STORED_CUSTOMERS,
    full_name=STRING,
    email_domain=STRING,
    tenure_days=INT,
    customer_segment=STRING,
)
CLOUD_STORED_COMPLAINTS = record(
    STORED_COMPLAINTS,
    customer_uuid=STRING,
    complaint_type=STRING,
    severity=STRING,
    severity_level=INT,
    severity_score=INT,
    urgency_score=LONG,
    sentiment=STRING,
    complaint_length=INT,
    word_count=INT,
    complaint_day_of_week=STRING,
    complaint_month=STRING,
    complaint_hour=INT,
    is_weekend=BOOLEAN,
)
CLOUD_STORED_RESOLUTIONS = record(STORED_RESOLUTIONS, complaint_uuid=STRING)

INPUT_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_complaints": RAW_COMPLAINTS,
    "extract_files": EXTRACT_FILES,
    "csv_uploads": CSV_UPLOADS,
    "chat_calls": CHAT_CALLS,
    "erasure_requests": ERASURE_REQUESTS,
    "severity_levels": SEVERITY_LEVELS,
    "complaint_types": COMPLAINT_TYPES,
    "stored_customers": STORED_CUSTOMERS,
    "stored_complaints": STORED_COMPLAINTS,
    "stored_resolutions": STORED_RESOLUTIONS,
}
