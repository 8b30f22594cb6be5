"""Extracts: raw file snapshots of a feed, so that later stages never re-read the source."""

from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import size

from casemill import __version__, files, schemas
from casemill.session import materialize, run_concurrently
from casemill.sources import documents
from casemill.sources.formats import read_rows, write_keys_beside, write_rows
from casemill.sources.tables import Feed

# Customer and complaint schemas per format: JSON has every column, CSV uses the short schemas.
SCHEMAS_BY_FORMAT = {
    "json": (schemas.RAW_CUSTOMERS, schemas.RAW_COMPLAINTS),
    "csv": (
        schemas.record(schemas.RECORD_NO_FIELDS, schemas.SHORT_CUSTOMER),
        schemas.record(schemas.RECORD_NO_FIELDS, schemas.SHORT_COMPLAINT),
    ),
}


def validate_format(file_format: str) -> str:
    """Return the extract format in lower case. Raise ``ValueError`` unless it is json or csv."""
    if file_format.lower() not in SCHEMAS_BY_FORMAT:
        raise ValueError(f"unsupported extract format {file_format!r}: use json or csv")
    return file_format.lower()


def write_extract(
    feed: Feed, parent_dir: str, file_format: str, run_time: datetime
) -> dict:
    """Write ``feed`` to a directory under ``parent_dir`` named after the run time, and return its metadata.

    The metadata file is written last and serves as the completion marker.
    """
    file_format = validate_format(file_format)
    spark = feed.customers.sparkSession
    path = files.make_timestamped_path(spark, parent_dir, run_time)
    write_tasks = [
        partial(
            write_rows,
            schemas.conform_to_schema(df, schema),
            f"{path}/{entity}",
            file_format,
        )
        for entity, df, schema in zip(
            Feed._fields, feed, SCHEMAS_BY_FORMAT[file_format]
        )
    ]
    write_keys_task = partial(write_keys_beside, feed.complaints, f"{path}/complaints")
    customer_metrics, complaint_metrics, _ = run_concurrently(
        spark, *write_tasks, write_keys_task
    )
    metadata = {
        "extract_path": path,
        "format": file_format,
        "generated_at": run_time,
        "total_customers": customer_metrics["rows"],
        "total_complaints": complaint_metrics["rows"],
        "version": __version__,
    }
    files.write_json(spark, f"{path}/metadata.json", metadata)
    return metadata


def read_extract(spark: SparkSession, path: str) -> tuple[Feed, dict]:
    """Read the extract at ``path`` and return its feed and metadata.

    ``path`` is a directory written by :func:`write_extract`, or a single ``.json`` document from another desk.
    """
    if path.lower().endswith(".json"):
        return _read_document(spark, path)
    if not files.exists(spark, f"{path}/metadata.json"):
        raise FileNotFoundError(f"no complete extract at {path}")
    metadata = files.read_json(spark, f"{path}/metadata.json")
    entity_schemas = zip(Feed._fields, SCHEMAS_BY_FORMAT[metadata["format"]])
    feed = Feed(
        *(
            read_rows(spark, f"{path}/{entity}", metadata["format"], schema)
            for entity, schema in entity_schemas
        )
    )
    return feed, metadata


def _read_document(spark: SparkSession, path: str) -> tuple[Feed, dict]:
    parsed = materialize(
        documents.parse_documents(documents.read_landed_files(spark, path)).drop(
            "body"
        ),
        "document",
    )
    counts = (
        parsed.where("readable")
        .select(*[size(name).alias(f"total_{name}") for name in Feed._fields])
        .take(2)
    )
    if len(counts) != 1:
        raise ValueError(
            f"{path} is not one JSON object with lists of customers and complaints"
        )
    records = (
        documents.get_numbered_records(parsed, entity).drop("file_name")
        for entity in Feed._fields
    )
    return Feed(*records), counts[0].asDict()
