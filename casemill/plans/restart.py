"""Restart recovery check: show that an interrupted load can resume without losing or duplicating rows."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_distinct, lag, lit

from casemill.operators.rows import union_all
from casemill.plans.local_load import build_insert_steps, run_steps
from casemill.schemas import NATURAL_KEYS, SURROGATE_KEYS
from casemill.sources.store import Store
from casemill.sources.tables import Feed


class SimulatedLoadError(RuntimeError):
    """Raised to simulate a failure partway through a load."""


def _simulate_failure() -> dict:
    raise SimulatedLoadError("stopped after the customers were saved")


def _count_table_rows(store: Store, attempt: int) -> DataFrame:
    return union_all(
        store.read(table).agg(
            lit(attempt).alias("attempt"),
            lit(table).alias("table_name"),
            count("*").alias("total_rows"),
            count_distinct(NATURAL_KEYS[table]).alias("distinct_uuids"),
            count_distinct(SURROGATE_KEYS[table]).alias("distinct_ids"),
        )
        for table in Feed._fields
    )


def run_restart_drill(
    spark: SparkSession, root: str, feed: Feed, as_of: datetime
) -> DataFrame:
    """Load a transformed feed three times and return the committed row counts after each attempt.

    The first attempt fails between customers and complaints, the second completes and the third
    reruns the completed load. Each attempt reopens the store, so it sees only committed state.
    """
    counts = [
        _count_table_rows(Store(spark, root), 0).drop("distinct_uuids", "distinct_ids")
    ]
    for attempt in (1, 2, 3):
        store = Store(spark, root)
        with suppress(SimulatedLoadError):
            run_steps(
                store,
                build_insert_steps(store, feed, as_of)
                | ({"complaints": _simulate_failure} if attempt == 1 else {}),
            )
        counts.append(_count_table_rows(Store(spark, root), attempt))

    inserted_count = col("total_rows") - lag("total_rows").over(
        Window.partitionBy("table_name").orderBy("attempt")
    )
    attempt_stats = union_all(counts).select(
        "attempt",
        "table_name",
        inserted_count.alias("inserted"),
        "total_rows",
        "distinct_uuids",
        "distinct_ids",
    )
    return attempt_stats.where(col("attempt") > 0)
