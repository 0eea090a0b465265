import math

import numpy as np
from fieldbench.llm.search import BallTreeSearch, inner_products, top_inner_products
from tests.support import NAN, assert_rows_equal


def brute_force_search(
    query_ids, vectors: dict, k: int, exclude_self=True
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = [
            vec_id for vec_id in vectors if vec_id != query_id or not exclude_self
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


def test_matches_brute_force_with_multiple_shards_blocks_and_ties(spark, at_scale):
    points = np.random.default_rng(1).integers(-3, 4, (600, 4))
    points[::3] = 3
    vectors = dict(zip(range(-300, 300), points.tolist()))
    vectors_df = spark.createDataFrame(
        vectors.items(), "vec_id bigint, embedding array<int>"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 25 = 0"), vectors_df, 7, shard_rows=50, block_rows=5
    )
    assert_rows_equal(result_df, brute_force_search(range(-300, 300, 25), vectors, 7))


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [0.5], 3: [], 4: [-1.0, 0.0, 9.0]}
    edge_cases = [
        (None, [1.0]),
        (5, None),
        (6, [None]),
        (7, [NAN]),
        (8, [-math.inf]),
        (1, [1.0, 2.0]),
        (2, [0.1]),
    ]
    rows = [(*row, "x") for row in [*valid_vectors.items(), *edge_cases]]
    vectors_df = spark.createDataFrame(
        rows, "vec_id int, embedding array<double>, score string"
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 9, exclude_own=False),
        brute_force_search(valid_vectors, valid_vectors, 9, False),
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).count() == 0
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).count() == 0


def test_ball_tree_and_score_threshold_prune_clustered_points():
    rng = np.random.default_rng(2)
    points = (
        np.repeat(rng.normal(size=(32, 8)), 256, axis=0)
        + rng.normal(size=(8192, 8)) / 100
    )
    queries = rng.normal(size=(50, 8))
    ids = np.arange(8192)
    search = BallTreeSearch(
        queries, None, np.full(50, -np.inf), np.zeros(50, int), 5
    ).run(points, ids)
    assert (search.ids == np.argsort(-queries @ points.T)[:, :5]).all()
    assert search.n_products < 0.4 * 50 * 8192
    high_threshold_search = BallTreeSearch(
        queries, None, search.scores[:, 0] + 5, np.zeros(50, int), 5
    ).run(points, ids)
    assert (
        not high_threshold_search.is_found.any()
        and high_threshold_search.n_products < search.n_products
    )


def test_large_integer_products_are_exact_and_saturate_on_overflow():
    products = inner_products(
        np.array([[2**30 + 1, 1], [2**62, 0]]), np.array([[2**30 + 1, 2]])
    )
    assert products.tolist() == [[(2**30 + 1) ** 2 + 2], [2**63 - 1]]
