"""Parse the customer and complaint CSV pairs that desks upload for loading without a transform."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, octet_length, posexplode, size, when

from casemill import schemas
from casemill.functions.csv_text import (
    split_data_records,
    field_value,
    split_raw_fields,
)
from casemill.operators.rows import evaluate_once, union_all
from casemill.operators.skew import unpack_and_rebalance
from casemill.sources.store import Store

SCHEMAS_BY_ENTITY = {
    "customers": schemas.SHORT_CUSTOMER,
    "complaints": schemas.SHORT_COMPLAINT,
}
RECORDS = "upload_records"
MALFORMED_RECORDS = "malformed_records"

_LARGE_FILE_BYTES = 2**20


def upload_records(uploads: DataFrame, entity: str) -> DataFrame:
    """Parse the uploaded customer or complaint files into one row per record, with a zero-based ``position``.

    A record with the wrong number of fields is flagged ``malformed``: its fields are null and its
    raw text is kept in ``record_text``. A file with invalid quoting yields no records.
    """
    columns = SCHEMAS_BY_ENTITY[entity].names
    file_text = col(f"{entity}_csv")
    explode_expr = posexplode(split_data_records(file_text)).alias("position", "text")
    is_large = octet_length(file_text) > _LARGE_FILE_BYTES
    records = unpack_and_rebalance(
        uploads,
        is_large,
        lambda df: df.select("upload_id", explode_expr),
        spread_by=["upload_id", "position"],
    )

    is_malformed = size("fields") != len(columns)
    values = [
        when(~is_malformed, field_value(get("fields", i))).alias(name)
        for i, name in enumerate(columns)
    ]
    return evaluate_once(records, "fields", split_raw_fields(col("text"))).select(
        "upload_id",
        lit(entity).alias("entity"),
        "position",
        is_malformed.alias("malformed"),
        *values,
        when(is_malformed, col("text")).alias("record_text"),
    )


def unpack_into(store: Store, uploads: DataFrame) -> dict[str, int]:
    """Append the records of both files to ``store``, routing malformed ones to a quarantine table."""
    records = union_all(upload_records(uploads, entity) for entity in SCHEMAS_BY_ENTITY)
    tables = {
        RECORDS: records.drop("record_text").schema,
        MALFORMED_RECORDS: records.select(
            "upload_id", "entity", "position", "malformed", "record_text"
        ).schema,
    }
    counts = store.append_split(
        records, when(col("malformed"), MALFORMED_RECORDS).otherwise(RECORDS), tables
    )
    store.publish(action="unpack uploads", **counts)
    return counts
