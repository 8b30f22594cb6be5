"""Streaming jobs that track per-complaint and per-customer state.

Any complaint can be updated at any time, so nothing could ever be evicted from a state store.
The output table holds the state instead: each micro-batch is pre-aggregated by key and merged into it.
The table is partitioned by key range, and a batch reads and replaces only the affected partitions.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from casemill.functions.complaints import is_finished, is_high_priority
from casemill.functions.dates import day_of, hours, timestamp_ntz_lit
from casemill.operators.rows import union_all
from casemill.operators.skew import join_many_to_one, broadcast_lookup
from casemill.reports.star import with_severity
from casemill.session import scratch_tables
from casemill.sources.store import Store
from casemill.sources.tables import Warehouse
from casemill.streaming.job import StreamJob

CURRENT_STATUS = "current_status"
EPISODES = "episodes"
DEADLINES = "deadlines"

EPISODE_GAP_HOURS = 24
DEADLINE_HOURS = 24

# Keys increase over time, so a batch touches few ranges. Ranges map to partitions round-robin, which
# bounds the partition count however sparse the keys are.
RANGE_KEYS = 2**22
PARTITIONS = 1024


def _merge_into(
    store: Store,
    table: str,
    changes: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``changes``, combining existing and new rows with ``merge_fn``. Only changed keys' rows are shuffled."""
    store.declare(
        table,
        changes.schema,
        partition_by=f"pmod({key} div {RANGE_KEYS}, {PARTITIONS})",
    )
    with scratch_tables(store.spark) as materialize:
        changes = materialize(changes)
        partitions = store.partitions_of(table, changes)
        changed_keys = broadcast_lookup(changes, key)
        existing = store.read(table, partitions)
        merged = merge_fn(
            existing.join(changed_keys, key, "left_semi").unionByName(changes)
        )
        store.replace(
            table,
            existing.join(changed_keys, key, "left_anti").unionByName(merged),
            partitions,
        )


def _merge_statuses(statuses: DataFrame) -> DataFrame:
    """Merge partial status aggregates into one row per complaint. The result is independent of merge order."""
    return statuses.groupBy("complaint_id").agg(
        F.max("resolution_id").alias("resolution_id"),
        max_by("resolution_status", "resolution_id").alias("resolution_status"),
        max_by("resolver_name", "resolution_id").alias("resolver_name"),
        F.sum("entries").alias("entries"),
        max_by("last_score", "scored_resolution_id").alias("last_score"),
        F.max("scored_resolution_id").alias("scored_resolution_id"),
    )


def current_status(resolutions: DataFrame) -> StreamJob:
    """Maintain each complaint's latest resolution entry, entry count and latest satisfaction score."""
    score = col("customer_satisfaction_score")
    entries = resolutions.select(
        "complaint_id",
        "resolution_id",
        "resolution_status",
        "resolver_name",
        lit(1).alias("entries"),
        score.alias("last_score"),
        when(score.isNotNull(), col("resolution_id")).alias("scored_resolution_id"),
    )

    def process_batch(store: Store, batch: DataFrame) -> None:
        _merge_into(
            store,
            CURRENT_STATUS,
            _merge_statuses(batch),
            "complaint_id",
            _merge_statuses,
        )

    return StreamJob(entries, process_batch)


def _merge_intervals(stretches: DataFrame) -> DataFrame:
    """Merge each customer's intervals that overlap or are at most ``EPISODE_GAP_HOURS`` apart."""
    window = Window.partitionBy("customer_id").orderBy("episode_start")
    prev_max_end = F.max("episode_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = stretches.withColumn(
        "is_new", col("episode_start") > prev_max_end + hours(EPISODE_GAP_HOURS)
    )
    return (
        flagged.withColumn("episode", count_if("is_new").over(window))
        .groupBy("customer_id", "episode")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("complaints").alias("complaints"),
        )
        .drop("episode")
    )


def customer_episodes(complaints: DataFrame) -> StreamJob:
    """Sessionize each customer's complaints into episodes with a 24-hour gap. Late data can merge two episodes.

    Complaints on the same calendar day always share an episode, so they are pre-aggregated by day. The
    window functions then process at most one row per customer per day, even for a hot key like a shared account.
    """

    def process_batch(store: Store, batch: DataFrame) -> None:
        daily_intervals = batch.groupBy(
            "customer_id", day_of("complaint_date").alias("day")
        ).agg(
            F.min("complaint_date").alias("episode_start"),
            F.max("complaint_date").alias("episode_end"),
            count("*").alias("complaints"),
        )
        _merge_into(
            store,
            EPISODES,
            _merge_intervals(daily_intervals),
            "customer_id",
            _merge_intervals,
        )

    return StreamJob(complaints.select("customer_id", "complaint_date"), process_batch)


def _match_resolutions_to_deadlines(rows: DataFrame) -> DataFrame:
    """Reduce each complaint to one row with its earliest on-time resolution; without a deadline, keep all times."""
    tracked = (
        rows.where(isnotnull("deadline"))
        .select("complaint_id", "complaint_date", "deadline")
        .distinct()
    )
    resolution_times = rows.select("complaint_id", "finished_at")
    joined = join_many_to_one(
        resolution_times, tracked, "complaint_id", "left", spread_by=["finished_at"]
    )
    unmatched_resolution = when(isnull("deadline"), col("finished_at")).alias("waiting")
    on_time_resolution = when(
        expr("finished_at BETWEEN complaint_date AND deadline"), col("finished_at")
    )
    aggregated = joined.groupBy(*tracked.columns, unmatched_resolution).agg(
        F.min(on_time_resolution).alias("in_time")
    )
    return aggregated.select(
        *tracked.columns, coalesce("in_time", "waiting").alias("finished_at")
    )


def deadlines(
    complaints: DataFrame, resolutions: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Join two streams to track each Critical or High complaint's earliest resolution within its deadline.

    Either side may arrive first, so the resolution times of all other complaints are buffered in the same table.
    """
    high_priority = with_severity(complaints, warehouse).where(
        is_high_priority(col("severity_name"))
    )
    deadline = (col("complaint_date") + hours(DEADLINE_HOURS)).alias("deadline")
    tracked = high_priority.select("complaint_id", "complaint_date", deadline)
    finished = resolutions.where(
        is_finished("resolution_status") & isnotnull("resolution_date")
    )
    resolution_times = finished.select(
        "complaint_id", col("resolution_date").alias("finished_at")
    )

    def process_batch(store: Store, batch: DataFrame) -> None:
        _merge_into(
            store,
            DEADLINES,
            batch.distinct(),
            "complaint_id",
            _match_resolutions_to_deadlines,
        )

    return StreamJob(union_all([tracked, resolution_times]), process_batch)


def overdue(store: Store, as_of: datetime) -> DataFrame:
    """Return complaints tracked by :func:`deadlines` and due by ``as_of``, flagging those that missed the deadline."""
    due = store.read(DEADLINES).where(col("deadline") <= timestamp_ntz_lit(as_of))
    return due.select(
        "complaint_id",
        "deadline",
        "finished_at",
        isnull("finished_at").alias("overdue"),
    )
