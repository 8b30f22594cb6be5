"""Readers and writers for lossless round trips through CSV and JSON Lines."""

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructType

from casemill import files, schemas
from casemill.functions.dates import parse_timestamp
from casemill.session import get_shuffle_partitions

# Spark's default pattern truncates to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
_CSV_RECORDS_PER_FILE = 1_000_000

_KEYS_SCHEMA = schemas.texts(*schemas.NATURAL_KEYS.values())

_WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_CSV_OPTIONS,
        **_TIMESTAMP_OPTIONS,
        "lineSep": "\n",
        "maxRecordsPerFile": _CSV_RECORDS_PER_FILE,
    },
}


def write_rows(
    rows: DataFrame,
    path: str,
    file_format: str,
    *,
    partition_by: str | None = None,
    compression: str | None = None,
    **measures: Column,
) -> dict:
    """Write ``rows`` to a new directory and return the row count (key ``"rows"``) and the given ``measures``.

    Metrics are observed during the write, so they need no second pass and retried tasks are
    counted once. Columns whose names start with an underscore are available to metrics but not written.
    """
    observation = Observation()
    observed = rows.observe(
        observation,
        count("*").alias("rows"),
        *[v.alias(name) for name, v in measures.items()],
    )
    output = observed.drop(*[name for name in rows.columns if name.startswith("_")])
    options = _WRITE_OPTIONS[file_format] | (
        {"compression": compression} if compression else {}
    )
    output.write.save(path, file_format, partitionBy=partition_by, **options)
    return observation.get


def read_rows(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the output of :func:`write_rows`. A malformed record or a mismatched header fails the job."""
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if file_format == "csv":
        # An unquoted empty field is null and "" is an empty string. Spark also reads any string equal to
        # nullValue as null, so use a random sentinel that no file contains.
        reader = reader.options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            nullValue=uuid.uuid4().hex,
        )
    return reader.load(path, file_format)


def write_keys_beside(complaints: DataFrame, path: str) -> None:
    """Write the complaints' natural keys to a Parquet sidecar of ``path``, so jobs can skip parsing full records."""
    complaints.select(_KEYS_SCHEMA.names).write.parquet(f"{path}_keys")


def read_sidecar_keys(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the sidecar that :func:`write_keys_beside` wrote for ``path``, or return None if there is none."""
    sidecar_path = f"{path.rstrip('/')}_keys"
    return (
        spark.read.schema(_KEYS_SCHEMA).parquet(sidecar_path)
        if files.exists(spark, sidecar_path)
        else None
    )


def read_transformed_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read transformed records from a transform's output directory or a single external ``.csv`` file.

    For an external file, columns are matched by name, records are numbered in file order, and values
    that cannot be cast to their declared type become null.
    """
    if not path.lower().endswith(".csv"):
        return read_rows(spark, path, "csv", schema)

    def cast_column(name: str) -> Column:
        data_type = schema[name].dataType
        if data_type == schemas.TIMESTAMP:
            return parse_timestamp(name)
        # Cast integers via double: tools without nullable integers write 3 as 3.0.
        return (
            col(name)
            .try_cast(
                "double" if data_type in (schemas.INT, schemas.LONG) else data_type
            )
            .try_cast(data_type)
        )

    raw = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)
    casts = {name: cast_column(name) for name in raw.columns if name in schema.names}
    # A single task has to read the file, so repartition to process its records in parallel.
    numbered = raw.withColumn("record_no", monotonically_increasing_id())
    return schemas.conform_to_schema(
        numbered.repartition(get_shuffle_partitions(spark), "record_no").withColumns(
            casts
        ),
        schema,
    )
