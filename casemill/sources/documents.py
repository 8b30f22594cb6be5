"""Read and parse JSON extract documents delivered to a landing directory by upstream sources.

A document is ``{"customers": [...], "complaints": [...], "metadata": {...}}``. One schema covers the
short and full layouts. Parsing is all-or-nothing per file: a truncated file yields no records.
"""

from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    convert_timezone,
    forall,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from casemill import schemas
from casemill.functions.json_text import (
    extract_json_fields,
    parse_json_integer,
    parse_object,
)
from casemill.operators.rows import evaluate_once, union_all
from casemill.operators.skew import unpack_and_rebalance
from casemill.sources.store import Store

ENTITIES = {"customers": schemas.CUSTOMER, "complaints": schemas.COMPLAINT}
UNREADABLE_FILES = "unreadable_files"
UNREADABLE_MESSAGE = (
    "not one JSON object whose customers and complaints are lists of objects"
)

_RECORD_LOCATION = schemas.record(file_name=schemas.STRING, position=schemas.INT)

LARGE_FILE_RECORDS, LARGE_FILE_BYTES = 5000, 2**21

# Fields that sources send with the wrong type are read as strings, so a bad value doesn't affect other fields.
_UNTYPED_COMPLAINT = schemas.texts(*schemas.COMPLAINT.names)
_DOCUMENT = schemas.record(
    customers=ArrayType(schemas.CUSTOMER),
    complaints=ArrayType(_UNTYPED_COMPLAINT),
    metadata=schemas.STRING,
)
_COUNT_FIELDS = [
    f"{prefix}_{entity}" for prefix in ("total", "num") for entity in ENTITIES
]


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_name``, ``landed_at`` and ``body`` of the documents at ``path``.

    ``path`` is a Parquet table of documents, a JSON file or a directory tree of JSON files. A
    zero-byte file has an empty ``body`` and a null ``landed_at``.
    """
    if not path:
        raise ValueError("the path of the landed files is required")
    if path.endswith(".parquet"):
        return spark.read.schema(schemas.EXTRACT_FILES).parquet(path)
    files = spark.read.load(
        path,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[jJ][sS][oO][nN]",
    )
    landed_at = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    non_empty_files = files.select(
        col("path").alias("file_name"),
        landed_at.alias("landed_at"),
        col("content").cast("string").alias("body"),
    )
    # Spark lists zero-byte files as inputs but produces no rows for them.
    paths = pa.array(
        [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()],
        pa.string(),
    )
    empty_files = spark.createDataFrame(pa.table({"file_name": paths})).join(
        non_empty_files, "file_name", "left_anti"
    )
    return union_all([non_empty_files, empty_files.withColumn("body", lit(""))])


def parse_documents(landed_files: DataFrame) -> DataFrame:
    """Add a ``readable`` flag, plus the record arrays and declared counts, which are null for unreadable files."""
    document = col("_document")

    def is_object_array(entity: str) -> Column:
        return forall(document[entity], lambda item: item.isNotNull())

    def get_declared_count(entity: str) -> Column:
        counts = extract_json_fields(document["metadata"], _COUNT_FIELDS)
        return coalesce(
            *[
                parse_json_integer(counts[name])
                for name in _COUNT_FIELDS
                if name.endswith(entity)
            ]
        )

    def parse_priority(complaint: Column) -> Column:
        return complaint.withField(
            "priority", parse_json_integer(complaint["priority"], kind="int")
        )

    parsed_cols = {
        "customers": document["customers"],
        "complaints": transform(document["complaints"], parse_priority),
        "declared_customers": get_declared_count("customers"),
        "declared_complaints": get_declared_count("complaints"),
    }
    return (
        evaluate_once(
            landed_files,
            "_document",
            parse_object("body", _DOCUMENT, ["priority", "metadata", *_COUNT_FIELDS]),
        )
        .withColumn(
            "readable",
            coalesce(
                is_object_array("customers") & is_object_array("complaints"), lit(False)
            ),
        )
        .withColumns(
            {name: when(col("readable"), value) for name, value in parsed_cols.items()}
        )
        .drop("_document")
    )


def records(parsed: DataFrame, entity: str) -> DataFrame:
    """Explode documents into one row per customer or complaint, with ``file_name`` and zero-based ``position``."""
    exploded = parsed.select("file_name", posexplode(entity).alias("position", "item"))
    return exploded.select("file_name", "position", "item.*")


def get_repartitioned_records(parsed: DataFrame, entity: str) -> DataFrame:
    """Return the :func:`records` of materialized documents, repartitioning those from large files to avoid skew."""
    is_large = array_size(entity) > LARGE_FILE_RECORDS
    return unpack_and_rebalance(
        parsed, is_large, partial(records, entity=entity), _RECORD_LOCATION.names
    )


def get_numbered_records(parsed: DataFrame, entity: str) -> DataFrame:
    """Return :func:`get_repartitioned_records` in the feed layout, with the position in the file as ``record_no``."""
    return (
        get_repartitioned_records(parsed, entity)
        .withColumn("record_no", col("position").cast("long"))
        .drop("position")
    )


def flatten_into(store: Store, landed_files: DataFrame, entity: str) -> dict[str, int]:
    """Append the files' customers or complaints to the matching table in ``store`` and quarantine unreadable files."""
    quarantine_cols = [
        when(~col("readable"), col(name)).alias(name) for name in ("landed_at", "body")
    ]

    def flatten_documents(df: DataFrame) -> DataFrame:
        return (
            parse_documents(df)
            .select("file_name", "readable", *quarantine_cols, entity)
            .select("*", posexplode_outer(entity).alias("position", "item"))
            .where(~col("readable") | col("position").isNotNull())
            .select("file_name", "readable", "landed_at", "body", "position", "item.*")
        )

    flattened = unpack_and_rebalance(
        landed_files,
        octet_length("body") > LARGE_FILE_BYTES,
        flatten_documents,
        _RECORD_LOCATION.names,
    )
    table_schemas = {
        entity: schemas.record(_RECORD_LOCATION, ENTITIES[entity]),
        UNREADABLE_FILES: schemas.EXTRACT_FILES,
    }
    counts = store.append_split(
        flattened,
        when(col("readable"), entity).otherwise(UNREADABLE_FILES),
        table_schemas,
    )
    store.publish(action="flatten documents", **counts)
    return counts
