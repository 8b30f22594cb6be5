"""Export the warehouse to a relational database, for tools that cannot read Parquet.

Executors read and insert in batches over at most ``connections`` connections. The database's JDBC jar
must be on Spark's classpath.
"""

from collections.abc import Mapping

from pyspark.sql import functions as F

from casemill.schemas import SURROGATE_KEYS
from casemill.session import scratch_tables
from casemill.sources.tables import WAREHOUSE_TABLES, Warehouse

BATCH_ROWS = 1000

_PRIMARY_KEYS = {
    "severity_levels": "severity_id",
    "complaint_types": "type_id",
} | SURROGATE_KEYS


def _build_jdbc_options(
    properties: Mapping[str, str], connections: int
) -> dict[str, str]:
    return {
        "batchsize": str(BATCH_ROWS),
        "numPartitions": str(connections),
        **properties,
    }


def export_warehouse(
    warehouse: Warehouse,
    url: str,
    properties: Mapping[str, str],
    prefix: str = "",
    connections: int = 8,
) -> None:
    """Export the five tables, prefixed with ``prefix``, to the JDBC ``url``. Fail if a table already exists."""
    options = _build_jdbc_options(properties, connections)
    for table in WAREHOUSE_TABLES:
        warehouse.read(table).write.jdbc(
            url, prefix + table, mode="errorifexists", properties=options
        )


def append_new_rows(
    warehouse: Warehouse,
    url: str,
    properties: Mapping[str, str],
    prefix: str = "",
    connections: int = 8,
) -> dict[str, int]:
    """Insert rows whose primary key is missing from an earlier export of this warehouse; return counts per table.

    Only keys are read from the database, partitioned by range. Tables are loaded in foreign key order,
    and an interrupted append can be resumed by rerunning it.
    """
    spark = warehouse.types.sparkSession
    options = _build_jdbc_options(properties, connections)
    insert_counts = {}
    for table in WAREHOUSE_TABLES:
        df, key = warehouse.read(table), _PRIMARY_KEYS[table]
        lower_bound, upper_bound = (
            bound or 0 for bound in df.agg(F.min(key), F.max(key)).first()
        )
        read_options = {"fetchsize": str(BATCH_ROWS)} | options
        exported = spark.read.jdbc(
            url,
            prefix + table,
            key,
            lower_bound,
            upper_bound,
            connections,
            properties=read_options,
        )
        # Materialize the anti join so the existing keys are fully read before any insert changes them.
        with scratch_tables(spark) as materialize:
            new_rows = materialize(df.join(exported.select(key), key, "left_anti"))
            new_rows.write.jdbc(url, prefix + table, mode="append", properties=options)
            insert_counts[table] = new_rows.count()
    return insert_counts
