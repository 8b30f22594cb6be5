"""Exact top-k search by inner product over sharded ball trees.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. The unit of work
is a tile: one shard searched for one block. Each block first searches a single shard. Each query's k-th
score is then used as a lower bound in all other shards, which prune balls that cannot reach it and
return only matches that do.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from casemill.llm.ball_tree import NO_SCORE, BallTree
from casemill.llm.tasks import map_groups
from casemill.operators.rows import top, union_all
from casemill.session import materialize, get_shuffle_partitions

SHARD_ROWS = 2**13
DEFAULT_BLOCK_ROWS = 2**13


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def _search_tile(tile: pa.Table, k: int, exclude_own: bool) -> dict:
    list_array = tile["vector"].combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    vectors = np.zeros((len(list_array), lengths.max()), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )

    ids = tile["id"].to_numpy()
    is_query = tile["floor"].is_valid().to_numpy()
    tree = BallTree(ids[~is_query], vectors[~is_query])
    lower_bounds = tile["floor"].drop_null().to_numpy()
    match_ids, scores = tree.search(
        vectors[is_query], k, lower_bounds, ids[is_query] if exclude_own else None
    )
    rows, columns = np.nonzero(scores > NO_SCORE)
    return {
        "query_id": ids[is_query][rows],
        "vec_id": match_ids[rows, columns],
        "score": scores[rows, columns],
    }


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    vectors = rows.select(
        col(id_column).cast("long").alias("id"), col("vector").cast("array<long>")
    )
    return vectors.where(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _limit_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row. Further copies cannot appear in a result and would skew its shard."""
    counts = candidates.groupBy("id", "vector").agg(
        least(count("*"), lit(k)).cast("int").alias("repeats")
    )
    return counts.select(
        "id", explode(array_repeat("vector", col("repeats"))).alias("vector")
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own: bool = False,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    ``queries`` needs ``query_id`` and ``vectors`` needs ``vec_id``; both need an integer ``vector``, and
    other columns are ignored. Ties are broken by the smaller ``vec_id``. With ``exclude_own``, a query
    never matches a vector with the same id. Rows with a null id, vector or component are dropped; short
    or empty vectors are zero-padded. Duplicate vector rows are separate candidates, while queries are
    deduplicated by ``query_id``, keeping the smallest vector. A query with no candidates returns no rows.
    """
    unique_queries = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = _limit_duplicates(_filter_valid_vectors(vectors, "vec_id"), k)
    num_shards = math.ceil(vectors.count() / shard_rows) or 1
    num_blocks = math.ceil(queries.count() / block_rows) or 1
    unique_queries = unique_queries.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks))
    )
    candidates = candidates.withColumn(
        "shard", pmod(xxhash64("id", "vector"), lit(num_shards))
    )
    candidates = candidates.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    first_shard = col("block") % num_shards

    def search(query_rows: DataFrame, candidate_rows: DataFrame) -> DataFrame:
        # Tiles are small but expensive to search, so use one task per tile, up to the shuffle partition count.
        num_tasks = min(
            num_shards * num_blocks, get_shuffle_partitions(vectors.sparkSession)
        )
        tiles = union_all([query_rows, candidate_rows]).withColumn(
            "task", (col("block") * num_shards + col("shard")) % num_tasks
        )
        partitioned = tiles.withColumn("task", col("task").cast("int")).repartitionById(
            num_tasks, "task"
        )
        compute = partial(_search_tile, k=k, exclude_own=exclude_own)
        return map_groups(
            partitioned,
            ["task", "shard", "block"],
            compute,
            "query_id long, vec_id long, score long",
        )

    unbounded_queries = unique_queries.withColumns(
        {"shard": first_shard, "floor": lit(NO_SCORE)}
    )
    matches = search(unbounded_queries, candidates.where(col("shard") == first_shard))
    if num_shards > 1:
        matches = materialize(matches, "first-matches")
        kth_score = when(count("*") == k, F.min("score"))
        lower_bounds = matches.groupBy(col("query_id").alias("id")).agg(
            kth_score.alias("floor")
        )
        bounded_queries = unique_queries.join(lower_bounds, "id", "left").withColumn(
            "floor", coalesce("floor", lit(NO_SCORE))
        )
        bounded_queries = bounded_queries.withColumn(
            "shard", explode(sequence(lit(0), lit(num_shards - 1)))
        )
        is_other_shard = col("shard") != first_shard
        matches = matches.union(
            search(
                bounded_queries.where(is_other_shard), candidates.where(is_other_shard)
            )
        )
    ranked = top(matches, k, [desc("score"), "vec_id"], "rank", per=["query_id"])
    return ranked.select("query_id", "rank", "vec_id", "score")
