"""Tests that ball-tree top-k search matches brute-force search exactly."""

import math

import numpy as np
import pytest

from casemill.llm import duckdb_sql, top_k_search
from casemill.llm.ball_tree import NO_SCORE, BallTree, exact_inner_products
from casemill.llm.queries import highest_inner_products
from casemill.llm.top_k_search import quantize_vector, top_k_inner_products
from tests.llm.corpus import track_max_group_sizes, with_clashing_columns
from tests.support import assert_matches_sql, evaluate, create_df, tuples


def brute_force_top_k(queries: dict, vectors: list[tuple], k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


def search(spark, queries, vectors, k: int, **options) -> list[tuple]:
    queries_df = with_clashing_columns(
        create_df(spark, "query_id long, vector array<long>", queries)
    )
    vectors_df = with_clashing_columns(
        create_df(spark, "vec_id long, vector array<long>", vectors)
    )
    return tuples(top_k_inner_products(queries_df, vectors_df, k, **options))


@pytest.mark.parametrize("spread", [1, 1000])
def test_ball_tree_matches_brute_force_including_ties(spread):
    rng = np.random.default_rng(spread)
    ids = rng.permutation(500) - 250
    vectors = rng.integers(-spread, spread + 1, (500, 3))
    top_ids, scores = BallTree(ids, vectors, leaf_rows=4).search(
        vectors[:40], 7, np.full(40, NO_SCORE), ids[:40]
    )
    rows = sorted(
        (ids[q], rank + 1, top_ids[q, rank], scores[q, rank])
        for q in range(40)
        for rank in range(7)
    )
    pairs = list(zip(ids.tolist(), vectors.tolist()))
    assert rows == brute_force_top_k(dict(pairs[:40]), pairs, 7)


def test_bounds_prune_clustered_vectors_and_score_threshold_prunes_more():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1000, 1000, (64, 16)).repeat(64, axis=0) + rng.integers(
        -20, 20, (4096, 16)
    )
    baseline_tree, thresholded_tree = (
        BallTree(np.arange(4096), vectors, leaf_rows=16) for _ in range(2)
    )
    top_ids, scores = baseline_tree.search(vectors[::100], 5, np.full(41, NO_SCORE))
    assert np.array_equal(
        thresholded_tree.search(vectors[::100], 5, scores[:, -1])[0], top_ids
    )
    assert (
        thresholded_tree.products_computed
        < baseline_tree.products_computed
        < 0.5 * 41 * 4096
    )


def test_inner_products_are_exact_beyond_float_precision_and_saturate_on_overflow():
    products = exact_inner_products(
        np.array([[2**31 + 1, 1]]),
        np.array([[2**31 + 1, 1], [2**40, 0], [-(2**40), 0]]),
    )
    assert products.tolist() == [[(2**31 + 1) ** 2 + 1, 2**63 - 1, 1 - 2**63]]


def test_skewed_search_across_shards_and_blocks_matches_brute_force(spark):
    random_vectors = np.random.default_rng(0).integers(-4, 5, (400, 5)).tolist()
    vectors = [
        (i * 2**33 - 7, vector)
        for i, vector in enumerate([*random_vectors, *[[4, 4, 4, 4, 4]] * 200])
    ]
    actual = search(
        spark,
        vectors[::15],
        vectors,
        10,
        exclude_own=True,
        shard_rows=12,
        block_rows=15,
    )
    assert actual == brute_force_top_k(dict(vectors[::15]), vectors, 10)


def test_duplicate_rows_and_ids_do_not_skew_tile_sizes(spark, monkeypatch):
    max_group_sizes = track_max_group_sizes(monkeypatch, top_k_search)
    random_vectors = np.random.default_rng(1).integers(-9, 10, (600, 4)).tolist()
    vectors = [
        *enumerate(random_vectors[:300]),
        *[(-1, vector) for vector in random_vectors[300:]],
        *[(-2, [9, 9, 9, 9])] * 300,
    ]
    actual = search(spark, vectors[:20], vectors, 5, exclude_own=True, shard_rows=60)
    assert (
        actual == brute_force_top_k(dict(vectors[:20]), vectors, 5)
        and max(max_group_sizes) < 100
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    vectors = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9, 9]),
        (6, [-1, -1, 9]),
    ]
    queries = [(1, [1, 1]), (1, [1, 1]), (2, None), (None, [1, 1])]
    assert [row[2:] for row in search(spark, queries, vectors, 10)] == [
        (1, 3),
        (2, 3),
        (2, 3),
        (3, 0),
        (6, -2),
    ]
    assert search(spark, queries, [], 10) == search(spark, [], vectors, 10) == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf]]
    assert evaluate(spark, quantize_vector("v", 1024), vectors, "array<float>") == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_sample_embedding_search_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        highest_inner_products(spark, sample_dir),
        sample_dir,
        duckdb_sql.HIGHEST_INNER_PRODUCTS,
    )
