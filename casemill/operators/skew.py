"""Hot key detection and salted joins for skewed data.

A shared walk-in account or a repeatedly resubmitted complaint can make up a third of a table. Adaptive
query execution (AQE) splits a skewed key only in some plans: not next to an aggregate on the same key
and not on the nullable side of an outer join. These joins handle skew in all of those cases.
"""

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from casemill.operators.rows import join_null_safe
from casemill.schemas import INT, record
from casemill.session import get_shuffle_partitions, create_small_df

# Session config: minimum row count for a hot key. Smaller keys are not worth splitting.
HOT_KEY_ROWS_CONF = "spark.casemill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Always broadcast lookup tables up to this size; they have so few keys that a shuffle would be heavily skewed.
MAX_LOOKUP_BYTES = 8 * 2**20

# This many integer keys use a few tens of megabytes of executor memory.
MAX_BROADCAST_KEYS = 2_000_000

_MIN_REPARTITION_BYTES = 2**19
_ROW_GROUP_BYTES = 128 * 2**20
_TYPICAL_ROW_BYTES = 100

# Expected number of sampled rows for the smallest hot key.
_SAMPLES_PER_HOT_KEY = 200


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``. Unknown sizes are reported as very large."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return estimate_size_bytes(df) <= int(amount) * 1024 ** ["", *"kmgtp"].index(unit)


def broadcast_lookup(table: DataFrame, *columns) -> DataFrame:
    """Select ``columns`` from a lookup table, adding a broadcast hint if the table is small enough."""
    projected = table.select(*columns)
    return (
        broadcast(projected)
        if estimate_size_bytes(table) <= MAX_LOOKUP_BYTES
        else projected
    )


def spread(table: DataFrame) -> DataFrame:
    """Repartition a table across all cores before expensive per-row work, if it may be a single row group.

    Spark reads each row group in one task. Larger tables and tables with many files are returned unchanged.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    if (
        _MIN_REPARTITION_BYTES < estimate_size_bytes(table) < _ROW_GROUP_BYTES
        and len(table.inputFiles()) < num_cores
    ):
        return table.repartition(num_cores)
    return table


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the join keys in ``batch`` if those keys can be broadcast but ``table`` cannot.

    Spark cannot broadcast the preserved side of an outer, semi or anti join, so joining a small batch
    would otherwise shuffle the entire large table.
    """
    batch_keys = batch.select(key)
    if _fits_broadcast(table) or not _fits_broadcast(batch_keys):
        return table
    return table.join(broadcast(batch_keys), key, "left_semi")


def restricted_to(table: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` for a join with the filtered DataFrame ``chosen`` on an integer ``key``.

    The optimizer does not know the filter's selectivity, so the keys are counted. Their range is pushed
    down to the scan of ``table``, followed by a semi join if there are few enough keys to broadcast.
    """
    if _fits_broadcast(table):
        return table
    key_count, min_key, max_key = chosen.agg(count(key), F.min(key), F.max(key)).first()
    in_range = table.where(col(key).between(lit(min_key), lit(max_key)))
    if key_count > MAX_BROADCAST_KEYS:
        return in_range
    return in_range.join(broadcast(chosen.select(key)), key, "left_semi")


def unpack_and_rebalance(
    files: DataFrame,
    is_large: Column,
    unpack: Callable[[DataFrame], DataFrame],
    spread_by: Sequence[str],
) -> DataFrame:
    """Apply ``unpack`` to ``files`` and repartition the records of large files to avoid skewed tasks.

    Records from other files are not shuffled.
    """
    large_file_records = unpack(files.where(is_large)).repartition(
        get_shuffle_partitions(files.sparkSession), *spread_by
    )
    return unpack(files.where(~is_large.eqNullSafe(True))).unionByName(
        large_file_records
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Find keys with more than half an average partition's rows, and their salt bucket counts (``_pieces``).

    Returns None if there are no hot keys. There are at most twice as many as shuffle partitions, so the
    result has a broadcast hint. Counts are estimated from a sample; they affect only partitioning, never
    query results.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    if estimate_size_bytes(df) < min_rows * _TYPICAL_ROW_BYTES:
        return None

    max_keys = 2 * get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    counts = (
        df.select(struct(*keys).alias("key"))
        .sample(fraction, seed=1)
        .rollup("key")
        .count()
    )
    top_counts = (
        counts.where(col("count") >= min_rows * fraction)
        .orderBy(desc("count"), "key")
        .take(max_keys + 1)
    )
    if not top_counts:
        return None

    grand_total, *candidates = top_counts
    loads = [
        (row["key"], row["count"] * max_keys / grand_total["count"])
        for row in candidates
    ]
    hot_keys = [
        {**key.asDict(), "_pieces": math.ceil(4 * load)}
        for key, load in loads
        if load > 1
    ]
    return (
        broadcast(
            create_small_df(
                spark, hot_keys, record(df.select(*keys).schema, _pieces=INT)
            )
        )
        if hot_keys
        else None
    )


def join_many_to_one(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    profile: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-one ``left.join(right, key, how)`` where ``left`` may be heavily skewed.

    ``right`` is broadcast if it is within the session's broadcast threshold. Otherwise rows with a hot
    key are salted with a hash of the ``spread_by`` columns, which should distinguish them, and the matching
    row of ``right`` is replicated for each salt. ``how`` is inner, left, left_semi, left_anti or right. If
    ``left`` is expensive to compute, pass a ``profile`` to read its keys from; it must contain all of them.
    """
    if how == "right" and profile is not None:
        raise ValueError(
            "a right join must find its hot keys in the joined rows themselves"
        )
    if how != "right" and _fits_broadcast(right):
        return left.join(broadcast(right), key, how)
    key_source = left if profile is None else profile
    if how.startswith("left"):
        right = prefilter_by_batch_keys(right, key_source, key)
    hot_keys = find_hot_keys(key_source, [key])
    if hot_keys is None:
        return left.join(right, key, how)

    num_salts = coalesce("_pieces", lit(1))
    salt = pmod(xxhash64(*spread_by), num_salts).cast("int")
    salted = join_null_safe(left, hot_keys, [key], "left").withColumns(
        {"_salt": salt, "_matched": lit(True)}
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = right.join(hot_keys, key, "left").withColumn("_salt", all_salts)
    joined = salted.drop("_pieces").join(replicated, [key, "_salt"], how)
    if how == "right":
        # A hot key always has matches on the left, so its unmatched replicas are salting artifacts.
        joined = joined.where(col("_matched") | col("_pieces").isNull())
    return joined.drop("_salt", "_pieces", "_matched")
