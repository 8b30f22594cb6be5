"""Archive old, finished complaints from the live tables to keep operational reports fast.

The archive consists of two additional tables in the store, partitioned by complaint month. Read one month
with ``store.read("archived_complaints", partitions=[date(2024, 7, 1)])``.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, max_by, trunc

from casemill.functions.complaints import is_finished
from casemill.functions.dates import day_of, timestamp_ntz_lit
from casemill.operators.skew import join_many_to_one
from casemill.schemas import SURROGATE_KEYS
from casemill.session import Saver, scratch_tables, run_concurrently
from casemill.sources.store import Store

ARCHIVE_TABLES = {
    "complaints": "archived_complaints",
    "complaint_resolutions": "archived_resolutions",
}


def _find_archivable_complaints(store: Store, cutoff: datetime) -> DataFrame:
    """Return ``complaint_id`` and ``archive_month`` for finished complaints last active before ``cutoff``."""
    resolutions_by_complaint = store.read("complaint_resolutions").groupBy(
        "complaint_id"
    )
    latest_activity = resolutions_by_complaint.agg(
        max_by("resolution_status", "resolution_id").alias("latest_status"),
        F.max(greatest("resolution_date", "created_at")).alias("last_heard"),
    )
    old_complaints = store.read("complaints").where(
        col("complaint_date") < timestamp_ntz_lit(cutoff)
    )
    is_inactive = isnull("last_heard") | (col("last_heard") < timestamp_ntz_lit(cutoff))
    status = coalesce("latest_status", "status")
    archivable = old_complaints.join(latest_activity, "complaint_id", "left").where(
        is_finished(status) & is_inactive
    )
    return archivable.select(
        "complaint_id", trunc(day_of("complaint_date"), "month").alias("archive_month")
    )


def _move_to_archive(
    store: Store, table: str, due: DataFrame, saved: Saver
) -> dict[str, int]:
    live = store.read(table)
    joined = join_many_to_one(
        live, due, "complaint_id", "left", spread_by=[SURROGATE_KEYS[table]]
    )
    joined = saved(joined.select(*live.columns, "archive_month"))
    store.declare(ARCHIVE_TABLES[table], joined.schema, partition_by="archive_month")
    archived = store.append(
        ARCHIVE_TABLES[table],
        joined.dropna(subset="archive_month").hint("rebalance", "archive_month"),
    )
    retained = store.replace(
        table, joined.where(isnull("archive_month")).drop("archive_month")
    )
    return {"moved": archived.count, "kept": retained.count}


def archive_finished(store: Store, cutoff: datetime) -> dict[str, dict[str, int]]:
    """Archive complaints finished before ``cutoff`` and their resolutions; return moved and kept row counts.

    A complaint's status comes from its latest resolution, falling back to its own. The live and archive
    tables are published atomically, so an interrupted job moves nothing and reruns are idempotent.
    """
    with scratch_tables(store.spark) as save:
        archivable = save(_find_archivable_complaints(store, cutoff))
        if archivable.isEmpty():
            return {
                table: {"moved": 0, "kept": store.read(table).count()}
                for table in ARCHIVE_TABLES
            }
        counts = dict(
            zip(
                ARCHIVE_TABLES,
                run_concurrently(
                    store.spark,
                    *[
                        partial(_move_to_archive, store, t, archivable, save)
                        for t in ARCHIVE_TABLES
                    ]
                ),
            )
        )
    store.publish(action="archive", cutoff=cutoff, **counts)
    return counts


def get_archive_status(store: Store) -> DataFrame:
    """Return all live and archived complaints and resolutions with their status and ``archive_month`` (null if live)."""

    def get_table_status(table: str, display_name: str, status_col: str) -> DataFrame:
        live = store.read(table).withColumn("archive_month", lit(None).cast("date"))
        combined = (
            live.unionByName(store.read(ARCHIVE_TABLES[table]))
            if ARCHIVE_TABLES[table] in store
            else live
        )
        id_columns = [
            lit(display_name).alias("table_name"),
            col(SURROGATE_KEYS[table]).alias("row_id"),
        ]
        return combined.select(
            *id_columns,
            "complaint_id",
            col(status_col).alias("status"),
            "archive_month"
        )

    complaints = get_table_status("complaints", "complaints", "status")
    return complaints.union(
        get_table_status("complaint_resolutions", "resolutions", "resolution_status")
    )
