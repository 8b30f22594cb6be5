"""Skew-aware window operations: lag and lead, SCD Type 2 history, lookback counts and as-of joins.

A window sorts all rows of a key in one task, which is fine for non-skewed keys. Hot keys are instead
range-partitioned into consecutive slices. Each slice is windowed independently, and values that cross
slice boundaries are carried over from a summary table with one row per slice. Both paths give the same
exact result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from casemill.functions.dates import MICROS_PER_HOUR, micros_between, timestamp_ntz_lit
from casemill.operators.rows import join_null_safe, union_all
from casemill.operators.skew import find_hot_keys
from casemill.session import materialize, get_shuffle_partitions

# Slices are hash-partitioned across tasks; with several per task, a collision doesn't double a task's load.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class _ScanSpec:
    """Window columns to add, as ``{output column: source column}`` mappings; ``order`` must have no ties.

    ``previous`` is the last non-null value before the row, ``following`` is the next row's value of a
    column without nulls, and ``sum_before`` is the running sum over all preceding rows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)
    sum_before: Mapping[str, str] = field(default_factory=dict)


_Scanner = Callable[[DataFrame, _ScanSpec], DataFrame]


def _scan_unsliced(rows: DataFrame, scan: _ScanSpec) -> DataFrame:
    window = Window.partitionBy(*scan.keys).orderBy(*scan.order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns(
        {
            name: last(source, ignorenulls=True).over(preceding)
            for name, source in scan.previous.items()
        }
        | {name: lead(source).over(window) for name, source in scan.following.items()}
        | {
            name: coalesce(F.sum(source).over(preceding), lit(0))
            for name, source in scan.sum_before.items()
        }
    )


def _compute_slice_carryover(sliced: DataFrame, scan: _ScanSpec) -> DataFrame:
    """Compute the values each slice carries over from its key's other slices, as ``_carried_<name>`` columns."""
    sort_key = struct(*scan.order)
    summaries = sliced.groupBy(*scan.keys, "_slice").agg(
        *[
            max_by(src, when(col(src).isNotNull(), sort_key)).alias(name)
            for name, src in scan.previous.items()
        ],
        *[min_by(src, sort_key).alias(name) for name, src in scan.following.items()],
        *[F.sum(src).alias(name) for name, src in scan.sum_before.items()],
    )
    mappings = (scan.previous, scan.following, scan.sum_before)
    carryover_scan = _ScanSpec(
        scan.keys,
        ["_slice"],
        *[{f"_carried_{name}": name for name in mapping} for mapping in mappings],
    )
    return _scan_unsliced(summaries, carryover_scan).drop(
        *scan.previous, *scan.following, *scan.sum_before
    )


def _scan_sliced(rows: DataFrame, scan: _ScanSpec) -> DataFrame:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    range_partitioned = rows.repartitionByRange(
        _SLICES_PER_TASK * num_partitions, *scan.keys, *scan.order
    )
    # Range boundaries are sampled, so materialize the slices to keep both downstream plans consistent.
    sliced = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    slice_keys = [*scan.keys, "_slice"]
    # An explicit partition count stops AQE from coalescing highly compressed slices back into one task.
    windowed = _scan_unsliced(
        sliced.repartition(num_partitions, *slice_keys), replace(scan, keys=slice_keys)
    )
    # Safe to broadcast: one row per hot key plus one per range boundary, a small multiple of the partition count.
    carryover = broadcast(_compute_slice_carryover(sliced, scan))

    output_columns = {
        name: coalesce(name, f"_carried_{name}")
        for name in (*scan.previous, *scan.following)
    }
    output_columns |= {
        name: col(name) + col(f"_carried_{name}") for name in scan.sum_before
    }
    joined = join_null_safe(windowed, carryover, slice_keys, "inner")
    return joined.withColumns(output_columns).drop(
        "_slice", *[f"_carried_{name}" for name in output_columns]
    )


def _apply_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return transform_regular(rows)
    regular_rows = join_null_safe(rows, hot_keys, keys, "left_anti")
    hot_rows = join_null_safe(rows, hot_keys, keys, "left_semi")
    return transform_regular(regular_rows).unionByName(transform_hot(hot_rows))


def _run_skew_aware_scan(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, _Scanner], DataFrame],
) -> DataFrame:
    return _apply_with_skew_split(
        rows,
        keys,
        lambda df: transform(df, _scan_unsliced),
        lambda df: transform(df, _scan_sliced),
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row; null for each key's first row."""
    scan = _ScanSpec(keys, order_by, previous={"previous": "_own"})
    packed = rows.withColumn("_own", struct(*columns))
    return _run_skew_aware_scan(
        packed, keys, lambda df, scanner: scanner(df, scan)
    ).drop("_own")


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Add ``state`` to each event: the key's latest row in ``states`` at or before the event time.

    Both sides must have ``key``, ``time_col`` and a unique ``tiebreak_col``; among states with the same
    timestamp, the highest tiebreaker is used. The sides are unioned and sorted to avoid join fan-out.
    Null keys never match.
    """
    state_struct = struct(*states.columns).alias("_state")
    changes = states.where(col(key).isNotNull()).select(
        key, time_col, tiebreak_col, state_struct
    )
    merged = union_all([events, changes]).withColumn(
        "_is_event", col("_state").isNull()
    )
    scan = _ScanSpec(
        [key], [time_col, "_is_event", tiebreak_col], previous={"state": "_state"}
    )
    scanned = _run_skew_aware_scan(merged, [key], lambda df, scanner: scanner(df, scan))
    return scanned.where("_is_event").select(*events.columns, "state")


def versions(
    rows: DataFrame,
    key: str,
    time_col: str,
    tiebreak_col: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history, starting a new version whenever a key's ``tracked_columns`` change.

    Returns the key, a 1-based ``version``, the tracked columns, ``valid_from`` and ``valid_to``.
    """
    order_by = [time_col, tiebreak_col]

    def build_history(df: DataFrame, scanner: _Scanner) -> DataFrame:
        lagged = scanner(
            df, _ScanSpec([key], order_by, previous={"_before": "_values"})
        )
        changes = lagged.where(~col("_values").eqNullSafe(col("_before"))).withColumn(
            "_one", lit(1)
        )
        return scanner(
            changes,
            _ScanSpec(
                [key],
                order_by,
                following={"valid_to": time_col},
                sum_before={"_earlier": "_one"},
            ),
        )

    packed = rows.select(key, *order_by, struct(*tracked_columns).alias("_values"))
    version = (col("_earlier") + 1).cast("int").alias("version")
    return _run_skew_aware_scan(packed, [key], build_history).select(
        key, version, "_values.*", col(time_col).alias("valid_from"), "valid_to"
    )


def compute_lookback_stats(
    rows: DataFrame, keys: Sequence[str], time_col: str, id_col: str, span_hours: int
) -> DataFrame:
    """Compute ``previous_id``, ``hours_since_previous`` and ``recent`` for each row within its key.

    Rows are ordered by ``time_col``, then ``id_col``. ``recent`` counts the preceding rows at most
    ``span_hours`` back. It is the difference of two running counts, all preceding rows minus those
    before the lookback window, because a sliding frame would be recomputed for every row.
    """
    span_micros = span_hours * MICROS_PER_HOUR
    epoch_micros = col("_at")
    lag_columns = {"previous_id": "_id", "_previous_at": "_time"}
    gap_hours = ((epoch_micros - col("_previous_at")) / MICROS_PER_HOUR).alias(
        "hours_since_previous"
    )

    def compute_unsliced(df: DataFrame) -> DataFrame:
        scanned = _scan_unsliced(
            df,
            _ScanSpec(
                keys, ["_at", id_col], lag_columns, sum_before={"_earlier": "_one"}
            ),
        )
        before_lookback = (
            Window.partitionBy(*keys)
            .orderBy(epoch_micros)
            .rangeBetween(Window.unboundedPreceding, -span_micros - 1)
        )
        recent_count = col("_earlier") - count("*").over(before_lookback)
        return scanned.select(
            id_col, "previous_id", gap_hours, recent_count.alias("recent")
        )

    def compute_sliced(df: DataFrame) -> DataFrame:
        # Add a zero-weight marker at the start of each row's lookback window to count the rows before it.
        markers = df.select(
            *keys,
            id_col,
            (epoch_micros - span_micros).alias("_at"),
            lit(0).alias("_one"),
        )
        scan = _ScanSpec(
            keys, ["_at", "_one", id_col], lag_columns, sum_before={"_earlier": "_one"}
        )
        scanned = _scan_sliced(union_all([df, markers]), scan).select("*", gap_hours)
        return scanned.groupBy(id_col).agg(
            max_by("previous_id", "_one").alias("previous_id"),
            max_by("hours_since_previous", "_one").alias("hours_since_previous"),
            (max_by("_earlier", "_one") - min_by("_earlier", "_one")).alias("recent"),
        )

    timestamped = rows.select(
        *keys,
        id_col,
        micros_between(timestamp_ntz_lit(datetime(1970, 1, 1)), col(time_col)).alias(
            "_at"
        ),
    )
    prepared = timestamped.withColumns(
        {"_id": col(id_col), "_time": epoch_micros, "_one": lit(1)}
    )
    return _apply_with_skew_split(prepared, keys, compute_unsliced, compute_sliced)
