"""A versioned store of Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory under ``data/``. A manifest under ``versions/``, written
last, lists the directories that make up each table. Nothing is overwritten or deleted, so a failed job
leaves the last version intact and readers never see a partial load. Only one writer at a time is supported.

A table may be declared with a partition expression. Spark then writes one directory per value, and jobs
read and replace only the partitions they specify.
"""

import logging
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit
from pyspark.sql.types import StructType

from casemill import files
from casemill.schemas import conform_to_schema
from casemill.session import create_small_df, run_concurrently
from casemill.sources.formats import write_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """The rows of a single write, read back from storage, and their count."""

    rows: DataFrame
    count: int


class Store:
    """The latest version of the store at ``root``, plus this instance's unpublished changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._latest_version()
        manifest = (
            files.read_json(spark, self._version_path(self.version))
            if self.version
            else {}
        )
        self.note: dict = manifest.get("note", {})
        self.progress: dict = manifest.get("progress", {})
        self._parts: dict[str, list[str]] = manifest.get("parts", {})
        self._partitioning: dict[str, str] = manifest.get("partitioning", {})
        self._highest_ids: dict[str, int] = manifest.get("highest_ids", {})
        self._ids_lock = threading.Lock()
        self._schemas = {
            table: StructType.fromJson(spec)
            for table, spec in manifest.get("schemas", {}).items()
        }

    @classmethod
    def new(cls, spark: SparkSession, root: str) -> "Store":
        """Return an empty, unpublished store. Raise ``FileExistsError`` if ``root`` already has one."""
        store = cls(spark, root)
        if store.version:
            raise FileExistsError(f"there is a store at {root} already")
        return store

    @classmethod
    def create(cls, spark: SparkSession, root: str, **tables: DataFrame) -> "Store":
        """Create a store, write ``tables`` to it and publish the first version."""
        store = cls.new(spark, root)
        run_concurrently(
            spark, *[partial(store.replace, name, df) for name, df in tables.items()]
        )
        store.publish(action="create")
        return store

    def successor(self, root: str) -> "Store":
        """Return a new, empty store that inherits this store's table definitions and ID high-water marks."""
        store = Store.new(self.spark, root)
        for table, schema in self._schemas.items():
            store.declare(table, schema, self._partitioning.get(table))
        store._highest_ids |= self._highest_ids
        return store

    def __contains__(self, table: str) -> bool:
        return table in self._schemas

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def read(self, table: str, partitions: Collection | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions. Later changes don't affect the result."""
        if table not in self:
            raise LookupError(f"the store at {self.root} has no table {table!r}")
        return self._scan(self._parts_in(table, partitions), self._schemas[table])

    def partitions_of(self, table: str, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows`` under the partition expression of ``table``."""
        return [
            value
            for (value,) in rows.select(self._partition(table)).distinct().collect()
        ]

    def highest_id(self, column: str) -> int:
        """Return the high-water mark of an ``_id`` column across all tables since the store was empty; at least 0.

        Keys above it never collide with previously used keys or orphaned foreign keys.
        """
        return self._highest_ids.get(column, 0)

    def declare(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist.

        ``partition_by`` is a SQL expression that should yield at most a few thousand distinct numbers or dates.
        """
        if table not in self:
            self._schemas[table], self._parts[table] = schema.toNullable(), []
            if partition_by:
                self._partitioning[table] = partition_by

    def clear(self) -> None:
        """Start the next version without any tables."""
        (
            self._schemas,
            self._parts,
            self._partitioning,
            self._highest_ids,
            self.progress,
        ) = ({}, {}, {}, {}, {})

    def append(
        self, table: str, rows: DataFrame, extra_columns: tuple[str, ...] = ()
    ) -> WriteResult:
        """Append ``rows``, filling missing columns with nulls. A new table takes its schema from ``rows``.

        ``extra_columns`` are excluded from the table schema but included in the returned rows.
        """
        schema = (
            self._schemas[table] if table in self else rows.drop(*extra_columns).schema
        )
        return self._set_table(
            table, schema, self._parts_in(table), rows, extra_columns
        )

    def append_split(
        self,
        rows: DataFrame,
        target_table: Column,
        tables: Mapping[str, StructType],
        sort_by: Sequence[str] = (),
    ) -> dict[str, int]:
        """Append each row to its ``target_table``, one of ``tables``, in a single pass; return counts per table."""
        part = f"split-{uuid.uuid4().hex}"
        count_exprs = {table: count_if(col("table") == table) for table in tables}
        routed = rows.withColumn("table", target_table).sortWithinPartitions(
            "table", *sort_by
        )
        counts = self._write(routed, part, partition_by="table", **count_exprs)
        for table, schema in tables.items():
            self.declare(table, schema)
            if counts[table]:
                self._parts[table].append(f"{part}/table={table}")
        return {table: counts[table] for table in tables}

    def replace(
        self, table: str, rows: DataFrame, partitions: Collection | None = None
    ) -> WriteResult:
        """Overwrite the table or the given ``partitions``. If no existing data remains, use the schema of ``rows``."""
        replaced = set(self._parts_in(table, partitions))
        retained_parts = [
            part for part in self._parts_in(table) if part not in replaced
        ]
        return self._set_table(
            table,
            self._schemas[table] if retained_parts else rows.schema,
            retained_parts,
            rows,
        )

    def publish(self, **note) -> None:
        """Commit pending changes and ``progress`` as the next version. Fail if another writer committed first."""
        schemas = {table: schema.jsonValue() for table, schema in self._schemas.items()}
        manifest = {
            "note": note,
            "progress": self.progress,
            "highest_ids": self._highest_ids,
        }
        manifest |= {
            "parts": self._parts,
            "partitioning": self._partitioning,
            "schemas": schemas,
        }
        files.write_json(self.spark, self._version_path(self.version + 1), manifest)
        self.version, self.note = self.version + 1, note
        logger.info("published version %d of %s: %s", self.version, self.root, note)

    def _parts_in(self, table: str, partitions: Collection | None = None) -> list[str]:
        if partitions is None:
            return self._parts.get(table, [])
        if table not in self._partitioning:
            raise ValueError(f"the table {table!r} has no partitions")
        partition_values = set(map(str, partitions))
        return [
            part
            for part in self._parts[table]
            if part.rpartition("=")[2] in partition_values
        ]

    def _partition(self, table: str) -> Column:
        return coalesce(expr(self._partitioning[table]).cast("string"), lit("None"))

    def _set_table(
        self,
        table: str,
        schema: StructType,
        retained_parts: list[str],
        rows: DataFrame,
        extra_columns: tuple = (),
    ) -> WriteResult:
        """Set the table's contents to ``retained_parts`` plus ``rows``. A failed write leaves it unchanged."""
        rows = conform_to_schema(rows, schema, extra_columns)
        output_dir = f"{table}-{uuid.uuid4().hex}"
        if table in self._partitioning:
            with_partition = rows.withColumn("partition", self._partition(table))
            count = self._write(with_partition, output_dir, partition_by="partition")[
                "rows"
            ]
            new_parts = [
                f"{output_dir}/{name}"
                for name in files.list_names(self.spark, self._data_path(output_dir))
            ]
        else:
            count = self._write(rows, output_dir)["rows"]
            new_parts = [output_dir] if count else []
        self._schemas[table], self._parts[table] = schema.toNullable(), [
            *retained_parts,
            *new_parts,
        ]
        return WriteResult(self._scan(new_parts, rows.schema), count)

    def _write(self, rows: DataFrame, part: str, **options) -> dict:
        max_id_exprs = {
            name: F.max(name)
            for name, dtype in rows.dtypes
            if name.endswith("_id") and dtype == "bigint"
        }
        metrics = write_rows(
            rows, self._data_path(part), "parquet", **options, **max_id_exprs
        )
        with self._ids_lock:
            self._highest_ids |= {
                name: max(self.highest_id(name), metrics[name] or 0)
                for name in max_id_exprs
            }
        return metrics

    def _scan(self, parts: Collection[str], schema: StructType) -> DataFrame:
        if not parts:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self._data_path, parts))

    def _data_path(self, part: str) -> str:
        return f"{self.root}/data/{part}"

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing a long history."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._version_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
