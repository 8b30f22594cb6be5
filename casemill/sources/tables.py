"""Input table readers, and containers for the groups of tables passed between jobs."""

from collections.abc import Callable
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill import schemas
from casemill import vocabulary as V
from casemill.files import exists
from casemill.operators.skew import broadcast_lookup, restricted_to, spread
from casemill.session import new_folder, create_small_df, run_concurrently
from casemill.sources.store import Store

# Maps each warehouse table's name in a store to its name in an input directory.
WAREHOUSE_TABLES = {
    "severity_levels": "severity_levels",
    "complaint_types": "complaint_types",
    "customers": "stored_customers",
    "complaints": "stored_complaints",
    "complaint_resolutions": "stored_resolutions",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read and repartition an input table, so per-row parsing or cleaning uses all cores even on one small file."""
    return spread(read_table(spark, data_dir, name))


class Feed(NamedTuple):
    """Customer and complaint records to be loaded into the warehouse."""

    customers: DataFrame
    complaints: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Feed":
        """Read the raw customer and complaint tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "raw_customers"),
            read_table(spark, data_dir, "raw_complaints"),
        )

    def spread(self) -> "Feed":
        """Return the feed with its complaints repartitioned as in :func:`read_repartitioned`."""
        return self._replace(complaints=spread(self.complaints))


class Lookups(NamedTuple):
    """The warehouse's severity and complaint type lookup tables."""

    severity_levels: DataFrame
    complaint_types: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Lookups":
        """Read the lookup tables from ``data_dir``."""
        return cls(*(read_table(spark, data_dir, name) for name in cls._fields))

    @classmethod
    def standard(cls, spark: SparkSession) -> "Lookups":
        """Build the default lookups that seed a new warehouse: four severities and seven complaint types."""
        severities = [
            {
                "severity_id": level,
                "severity_name": name,
                "severity_level": level,
                "description": V.DESCRIPTIONS[name],
            }
            for level, name in enumerate(V.SEVERITIES, 1)
        ]
        types = [
            {
                "type_id": type_id,
                "type_name": name,
                "category": category,
                "description": V.DESCRIPTIONS[name],
            }
            for type_id, (name, category) in enumerate(V.TYPE_CATEGORIES.items(), 1)
        ]
        return cls(
            create_small_df(spark, severities, schemas.SEVERITY_LEVELS),
            create_small_df(spark, types, schemas.COMPLAINT_TYPES),
        )

    @classmethod
    def given_or_standard(cls, spark: SparkSession, data_dir: str | None) -> "Lookups":
        """Read the lookups from ``data_dir`` if present, otherwise return the defaults."""
        has_lookups = data_dir and exists(spark, f"{data_dir}/complaint_types.parquet")
        return cls.from_folder(spark, data_dir) if has_lookups else cls.standard(spark)

    def with_ids(self, complaints: DataFrame) -> DataFrame:
        """Add ``type_id`` and ``severity_id`` by exact name match; unmatched names get a null ID."""
        types = broadcast_lookup(
            self.complaint_types, col("type_name").alias("complaint_type"), "type_id"
        )
        severities = broadcast_lookup(
            self.severity_levels, col("severity_name").alias("severity"), "severity_id"
        )
        return complaints.join(types, "complaint_type", "left").join(
            severities, "severity", "left"
        )


class Warehouse:
    """The five tables that reports query. ``read`` loads each one by its store name on first access."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Open the warehouse in ``data_dir``, either a store written by a load or a directory of input tables."""
        store = Store(spark, data_dir)
        return cls(
            store.read
            if store.version
            else lambda name: read_table(spark, data_dir, WAREHOUSE_TABLES[name])
        )

    def where(self, **conditions: Column) -> "Warehouse":
        """Return a view of this warehouse with each named table filtered by its condition."""
        return Warehouse(
            lambda name: self.read(name).where(conditions.get(name, "true"))
        )

    def only_complaints(self, condition: Column) -> "Warehouse":
        """Filter to a small set of complaints and prefilter related tables, so report joins shuffle fewer rows."""
        filtered = self.complaints.where(condition)
        join_keys = {
            "customers": "customer_id",
            "complaint_resolutions": "complaint_id",
        }
        filter_tasks = [
            partial(restricted_to, self.read(table), filtered, key)
            for table, key in join_keys.items()
        ]
        tables = dict(
            zip(join_keys, run_concurrently(filtered.sparkSession, *filter_tasks)),
            complaints=filtered,
        )
        return Warehouse(
            lambda name: tables[name] if name in tables else self.read(name)
        )

    def publish_tables(self) -> None:
        """Register the five tables as temporary views for Spark SQL."""
        for name in WAREHOUSE_TABLES:
            self.read(name).createOrReplaceTempView(name)

    def copy(self, *tables: str, root: str | None = None) -> Store:
        """Copy ``tables`` to a new store at ``root``, by default under the shared directory."""
        dfs_by_table = {name: self.read(name) for name in tables}
        spark = dfs_by_table[tables[0]].sparkSession
        return Store.create(spark, root or new_folder(spark, "store"), **dfs_by_table)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def complaints(self) -> DataFrame:
        return self.read("complaints")

    @cached_property
    def resolutions(self) -> DataFrame:
        return self.read("complaint_resolutions")

    @cached_property
    def severities(self) -> DataFrame:
        return self.read("severity_levels")

    @cached_property
    def types(self) -> DataFrame:
        return self.read("complaint_types")
