"""Named queries that write extracts, read source files and generate mock data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casemill.files import utc_now
from casemill.operators.rows import union_all
from casemill.operators.skew import spread
from casemill.session import new_folder
from casemill.sources import documents, mock, uploads
from casemill.sources.extracts import read_extract, write_extract
from casemill.sources.store import Store
from casemill.sources.tables import Feed, Warehouse, read_repartitioned
from casemill.vocabulary import AS_OF


def _round_trip_extract(spark: SparkSession, data_dir: str, file_format: str) -> Feed:
    feed = Feed.from_folder(spark, data_dir).spread()
    metadata = write_extract(
        feed, new_folder(spark, "extracts"), file_format, utc_now()
    )
    return read_extract(spark, metadata["extract_path"])[0]


def _flatten_documents(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    store = Store(spark, new_folder(spark, "documents"))
    documents.flatten_into(
        store, read_repartitioned(spark, data_dir, "extract_files"), entity
    )
    return store.read(entity)


def extract_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as a JSON extract, read it back and return its complaints."""
    return _round_trip_extract(spark, data_dir, "json").complaints


def extract_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as a CSV extract, read it back and return the union of its customers and complaints."""
    dfs_by_entity = _round_trip_extract(spark, data_dir, "csv")._asdict()
    return union_all(
        df.select(lit(entity).alias("entity"), "*")
        for entity, df in dfs_by_entity.items()
    )


def read_extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers from all readable landed documents, quarantining unreadable files."""
    return _flatten_documents(spark, data_dir, "customers")


def read_extract_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints from all readable landed documents, quarantining unreadable files."""
    return _flatten_documents(spark, data_dir, "complaints")


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the uploaded CSV files. Malformed records are flagged and quarantined."""
    store = Store(spark, new_folder(spark, "uploads"))
    uploads.unpack_into(store, read_repartitioned(spark, data_dir, "csv_uploads"))
    return union_all(
        [store.read(uploads.RECORDS), store.read(uploads.MALFORMED_RECORDS)]
    ).drop("record_text")


def generate_mock_complaints(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate mock complaints for the stored customers, to test a load at production scale."""
    return mock.mock_complaints_for_customers(
        spread(Warehouse.from_folder(spark, data_dir).customers), as_of
    )


def generate_mock_resolutions(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Generate a mock resolution for every stored complaint that has none, to populate a demo warehouse."""
    warehouse = Warehouse.from_folder(spark, data_dir)
    return mock.mock_missing_resolutions(
        warehouse.complaints, warehouse.resolutions, as_of
    )
