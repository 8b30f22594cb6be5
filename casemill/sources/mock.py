"""Mock feeds of any size, for demos and load tests.

Every value is derived deterministically from the seed and the row number. A complaint's customer key
can therefore be computed directly, so generating a feed needs no join or shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_sub,
    explode,
    format_string,
    lit,
    lower,
    make_dt_interval,
    replace,
    sequence,
    translate,
    when,
)

from casemill import schemas
from casemill import vocabulary as V
from casemill.functions.complaints import is_finished, keyword_severity
from casemill.functions.dates import timestamp_ntz_lit
from casemill.functions.draws import KeyedRandom
from casemill.functions.text import map_label
from casemill.operators.rows import generate_surrogate_keys
from casemill.sources.tables import Feed

# Typical severity distribution, in percent.
SEVERITY_WEIGHTS = {"Critical": 5, "High": 15, "Medium": 40, "Low": 40}

# Mean and standard deviation of the resolution time, in hours.
RESOLUTION_HOURS = {
    "Critical": [2.0, 0.5],
    "High": [8.0, 2.0],
    "Medium": [24.0, 6.0],
    "Low": [72.0, 12.0],
}

_FIRST_NAMES = (
    "Arlen",
    "Bexa",
    "Corvin",
    "Dessa",
    "Emrik",
    "Fenna",
    "Galen",
    "Hesper",
    "Ilo",
    "Junia",
)
_LAST_NAMES = (
    "Ashgrove",
    "Brindle",
    "Calloway",
    "Dunmore",
    "Ellery",
    "Fairlie",
    "Garrow",
    "Holloway",
)
_PRODUCTS = (
    "kettle",
    "desk lamp",
    "router",
    "headset",
    "bicycle pump",
    "printer",
    "rain jacket",
    "doorbell",
)
_COMPLAINT_TEMPLATES = {
    "Product Quality": [
        "My %s cracked in its first week.",
        "The %s rattles.",
        "Paint peels off the new %s.",
    ],
    "Service Issues": [
        "Nobody rang back about my %s.",
        "Your clerk laughed at my %s.",
        "I queued an hour with a %s.",
    ],
    "Billing Problems": [
        "I paid twice for one %s.",
        "The %s cost more than its tag.",
        "A fee hides in my %s invoice.",
    ],
    "Delivery Issues": [
        "The %s went to a neighbour.",
        "My %s is ten days overdue.",
        "The %s box came soaked.",
    ],
    "Technical Support": [
        "The %s app freezes.",
        "My %s will not pair.",
        "An outage has cut off my %s.",
    ],
    "Account Management": [
        "My %s order left my profile.",
        "I cannot register the %s.",
        "The %s login locks me out.",
    ],
    "Refund Requests": [
        "I sent the %s back in May.",
        "Please repay the %s.",
        "Only half of the %s was credited.",
    ],
}
_SEVERITY_PHRASES = {
    "Critical": [
        "It is a safety risk.",
        "Treat this as urgent.",
        "We cannot trade until it is fixed.",
    ],
    "High": [
        "The disruption is costly.",
        "It is important to us.",
        "I want an answer today.",
    ],
    "Medium": [
        "It is a minor nuisance.",
        "There is room for improvement.",
        "Next week would be good.",
    ],
    "Low": [
        "It is only a question.",
        "The harm is cosmetic.",
        "No hurry, I am happy otherwise.",
    ],
}
_SENTIMENT_PHRASES = (
    "I am angry about it.",
    "What an awful week.",
    "The rest was great.",
    "Please write back.",
    "It is serious.",
)


def customer_count(num_complaints: int, rules: str) -> int:
    """Return a mock feed's customer count: a third of its complaint count, or 70% under the cloud rules."""
    return max(1, num_complaints // 3 if rules == "local" else num_complaints * 7 // 10)


def _customer_uuid(customer_no: Column, seed: int) -> Column:
    return KeyedRandom(customer_no, seed).uuid("customer")


def _days_ago(as_of: datetime, days: Column) -> Column:
    return date_sub(lit(as_of.date()), days.cast("int")).cast("string")


def _audit_columns(as_of: datetime) -> dict[str, Column]:
    return {
        "extracted_at": timestamp_ntz_lit(as_of),
        "created_at": lit(as_of.isoformat()),
    }


def mock_customers(
    record_numbers: DataFrame, as_of: datetime, seed: int = 0
) -> DataFrame:
    """Generate a raw customer record for each ``record_no`` in ``record_numbers``."""
    rng = KeyedRandom(col("record_no"), seed)
    first_name = rng.choice("first name", _FIRST_NAMES)
    last_name = rng.choice("last name", _LAST_NAMES)
    columns = {
        "customer_uuid": _customer_uuid(col("record_no"), seed),
        "first_name": first_name,
        "last_name": last_name,
        "email": lower(
            format_string("%s.%s%d@mail.example", first_name, last_name, "record_no")
        ),
        "phone": format_string("+999 %09d", rng.integer("phone", 0, 999_999_999)),
        "age_group": rng.choice("age group", V.AGE_GROUPS),
        "gender": rng.choice("gender", V.GENDERS),
        "region": rng.choice("region", V.REGIONS),
        "customer_type": rng.choice("customer type", V.CUSTOMER_TYPES),
        "registration_date": _days_ago(as_of, rng.integer("registration", 0, 730)),
    }
    return schemas.conform_to_schema(
        record_numbers.withColumns(columns | _audit_columns(as_of)),
        schemas.RAW_CUSTOMERS,
    )


def mock_complaints(
    keys: DataFrame, rules: str, as_of: datetime, seed: int = 0
) -> DataFrame:
    """Generate a raw complaint record for each ``record_no`` and ``customer_uuid`` in ``keys``.

    Keywords in the text set the severity. If none match, the local rules sample from ``SEVERITY_WEIGHTS``
    and the cloud rules default to Medium. Local complaints get a timestamp in the last 90 days, cloud
    complaints a date in the last year.
    """
    rng = KeyedRandom(col("record_no"), seed)
    if rules == "local":
        remark = rng.choice(
            "remark",
            map_label(rng.weighted("tone", SEVERITY_WEIGHTS), _SEVERITY_PHRASES),
        )
        default_severity = rng.weighted("severity", SEVERITY_WEIGHTS)
        submitted_at = timestamp_ntz_lit(as_of) - make_dt_interval(
            secs=rng.integer("age", 0, 90 * 86_400)
        )
        complaint_date = translate(submitted_at.cast("string"), " ", "T")
    else:
        remark = rng.choice("remark", _SENTIMENT_PHRASES)
        default_severity = lit("Medium")
        complaint_date = _days_ago(as_of, rng.integer("age", 0, 365))

    complaint_type = rng.choice("type", V.TYPE_CATEGORIES)
    template = rng.choice("grievance", map_label(complaint_type, _COMPLAINT_TEMPLATES))
    columns = {
        "complaint_uuid": rng.uuid("complaint"),
        "complaint_type": complaint_type,
        "complaint_text": concat_ws(
            " ", replace(template, lit("%s"), rng.choice("goods", _PRODUCTS)), remark
        ),
        "complaint_date": complaint_date,
        "status": rng.choice("status", V.STATUSES),
        "priority": rng.integer("priority", 1, 4),
        "channel": rng.choice("channel", V.CHANNELS),
    }
    generated = keys.withColumns(columns | _audit_columns(as_of)).withColumn(
        "_lower", lower("complaint_text")
    )
    classified = generated.withColumn(
        "severity", coalesce(keyword_severity(col("_lower")), default_severity)
    )
    return schemas.conform_to_schema(classified, schemas.RAW_COMPLAINTS)


def mock_feed(
    spark: SparkSession, num_complaints: int, rules: str, as_of: datetime, seed: int = 0
) -> Feed:
    """Generate a feed of ``num_complaints`` mock complaints and their customers."""
    num_customers = customer_count(num_complaints, rules)
    customer_no = KeyedRandom(col("record_no"), seed).integer(
        "sender", 0, num_customers - 1
    )
    keys = (
        spark.range(num_complaints)
        .toDF("record_no")
        .withColumn("customer_uuid", _customer_uuid(customer_no, seed))
    )
    return Feed(
        mock_customers(spark.range(num_customers).toDF("record_no"), as_of, seed),
        mock_complaints(keys, rules, as_of, seed),
    )


def mock_complaints_for_customers(
    customers: DataFrame, as_of: datetime, seed: int = 0
) -> DataFrame:
    """Generate one to five mock complaints per stored customer, so that a test load matches existing keys."""
    num_complaints = KeyedRandom(col("customer_id"), seed).integer("complaints", 1, 5)
    exploded = customers.withColumn("turn", explode(sequence(lit(1), num_complaints)))
    keys = exploded.select(
        (col("customer_id") * 10 + col("turn")).alias("record_no"), "customer_uuid"
    )
    return mock_complaints(keys, "local", as_of, seed)


def mock_resolution_columns(as_of: datetime) -> dict[str, Column]:
    """Build mock resolution columns per ``complaint_uuid``: a status and, if finished, a recent date and duration."""
    rng = KeyedRandom(col("complaint_uuid"))
    status = rng.choice("status", V.STATUSES)
    finished_at = timestamp_ntz_lit(as_of) - make_dt_interval(
        rng.integer("days", 1, 30).cast("int")
    )
    return {
        "resolution_status": status,
        "resolution_date": when(is_finished(status), finished_at),
        "resolution_time_hours": when(
            is_finished(status), rng.integer("hours", 1, 168).cast(schemas.HOURS)
        ),
        "resolution_notes": lit("Invented for a demonstration."),
    }


def mock_missing_resolutions(
    complaints: DataFrame, resolutions: DataFrame, as_of: datetime
) -> DataFrame:
    """Generate a mock resolution, with a new surrogate key, for every stored complaint that has none.

    A finished resolution is dated at the complaint date plus its resolution time and has a satisfaction
    score. One that would finish after ``as_of`` is marked In Progress.
    """
    ids_with_resolution = resolutions.select("complaint_id").distinct()
    unmatched = complaints.join(ids_with_resolution, "complaint_id", "left_anti")
    generated = unmatched.withColumns(mock_resolution_columns(as_of))
    finished_at = col("complaint_date") + make_dt_interval(
        hours=col("resolution_time_hours").cast("int")
    )
    has_ended = finished_at <= timestamp_ntz_lit(as_of)
    max_id = resolutions.agg(F.max("resolution_id")).first()[0] or 0
    columns = {
        "resolution_id": generate_surrogate_keys(above=max_id),
        "resolution_status": when(~has_ended, "In Progress").otherwise(
            col("resolution_status")
        ),
        "resolution_date": when(has_ended, finished_at),
        "resolution_time_hours": when(has_ended, col("resolution_time_hours")),
        "customer_satisfaction_score": when(has_ended, mock_satisfaction()),
        "created_at": timestamp_ntz_lit(as_of),
    }
    return schemas.conform_to_schema(
        generated.withColumns(columns), schemas.STORED_RESOLUTIONS
    )


def mock_resolution_hours() -> Column:
    """Sample resolution hours from a normal distribution per severity; null for unfinished complaints."""
    params = coalesce(
        map_label(col("severity"), RESOLUTION_HOURS), lit(RESOLUTION_HOURS["Low"])
    )
    return when(
        is_finished("status"),
        params[0] + params[1] * KeyedRandom(col("complaint_uuid")).normal("hours"),
    )


def mock_satisfaction() -> Column:
    """Generate a satisfaction score from 3 to 5, deterministic per ``complaint_uuid``."""
    return KeyedRandom(col("complaint_uuid")).integer("satisfaction", 3, 5).cast("int")
