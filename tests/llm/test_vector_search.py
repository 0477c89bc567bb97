"""Test top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from matchlytics.llm import queries
from matchlytics.llm.vector_search import (
    ApproximationFile,
    fixed_point_vectors,
    find_candidate_blocks,
    top_k,
)
from tests.llm.corpora import run_reference_sql
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[dict]:
    rows = []
    for query_id, query in vectors.items():
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            rows.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
            )
    return rows


@pytest.mark.parametrize("k, block_rows", [(10, 64), (1, 1000), (500, 100)])
def test_duplicates_zero_vectors_outliers_and_mixed_dimensions(spark, k, block_rows):
    random_vectors = np.random.default_rng(0).normal(0, 0.2, (130, 12)).tolist()
    edge_cases = [[0.0] * 12, [], [0.5], [900.0] * 12, [-0.0001] * 14]
    embeddings = dict(
        enumerate([*random_vectors, *[random_vectors[0]] * 70, *edge_cases], -20)
    )
    vectors_df = fixed_point_vectors(
        spark.createDataFrame(list(embeddings.items()), EMBEDDINGS_SCHEMA)
    )
    expected = {
        vec_id: [math.floor(1024 * x) for x in embedding]
        for vec_id, embedding in embeddings.items()
    }
    assert_same_rows(
        top_k(vectors_df, vectors_df, k, block_rows), brute_force_top_k(expected, k)
    )


def test_invalid_rows_duplicates_and_column_name_collisions(spark):
    invalid_rows = [
        (None, [9.0]),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
        (6, [1.0, -math.inf]),
        (7, [1e300]),
    ]
    embeddings_df = spark.createDataFrame(
        [(1, [1.0]), (1, [1.0]), (2, [0.5]), (2, [2.0]), *invalid_rows],
        EMBEDDINGS_SCHEMA,
    )
    vectors_df = fixed_point_vectors(
        embeddings_df.selectExpr(
            "*", "0 AS vector", "0 AS score", "0 AS rank", "0 AS row"
        )
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df), brute_force_top_k({1: [1024], 2: [2048]}, 10)
    )
    assert top_k(vectors_df, vectors_df.limit(0)).isEmpty()
    assert top_k(vectors_df.limit(0), vectors_df).isEmpty()
    assert top_k(
        vectors_df.filter("vec_id = 1"), vectors_df.filter("vec_id = 1")
    ).isEmpty()


def test_score_bounds_hold_and_prune_most_exact_reads():
    vectors = np.random.default_rng(1).integers(-500, 500, (5000, 64))
    index = ApproximationFile(np.arange(5000), vectors)
    scores = vectors[:20] @ vectors.T
    lower_bounds, upper_bounds = index.bounds(vectors[:20])
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
    index.search(np.arange(20), vectors[:20], 10)
    assert index.exact_reads < 0.02 * scores.size


def make_vectors_df(spark, matrix: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(matrix)), "vector": matrix.tolist()})
    )


def test_prunes_most_blocks_without_losing_top_k_results(spark):
    matrix = np.random.default_rng(2).integers(-500, 500, (6000, 16))
    num_blocks = 300
    vectors_df = make_vectors_df(spark, matrix).selectExpr(
        "*", f"int(vec_id % {num_blocks}) AS block"
    )
    queries_df = vectors_df.filter("vec_id < 40").selectExpr(
        "vec_id AS query_id", "vector AS query"
    )
    candidates = find_candidate_blocks(
        queries_df, vectors_df, 3, block_rows=16
    ).collect()
    scores = (matrix[:40] @ matrix.T).astype(float)
    np.fill_diagonal(scores, -np.inf)
    top_ids = np.argsort(-scores, axis=1)[:, :3]
    required_pairs = {
        (query_id, vec_id % num_blocks)
        for query_id in range(40)
        for vec_id in top_ids[query_id]
    }
    assert required_pairs <= {(row.query_id, row.block) for row in candidates}
    assert all(
        row.assured <= scores[row.query_id, top_ids[row.query_id, -1]]
        for row in candidates
    )
    assert len(candidates) < 0.05 * 40 * num_blocks


@pytest.mark.parametrize("giants", [0, 1])
def test_cross_block_ties_and_hot_block(spark, giants):
    matrix = np.random.default_rng(3).integers(0, 3, (240, 5))
    matrix[:giants] = 10**6
    vectors_df = make_vectors_df(spark, matrix)
    expected = brute_force_top_k(dict(enumerate(matrix.tolist())), 2)
    assert_same_rows(top_k(vectors_df, vectors_df, 2, block_rows=24), expected)


def test_single_row_blocks_with_empty_tiles(spark):
    matrix = np.random.default_rng(4).integers(-9, 9, (9, 3))
    vectors_df = make_vectors_df(spark, matrix)
    assert_same_rows(
        top_k(vectors_df, vectors_df, 4, block_rows=1),
        brute_force_top_k(dict(enumerate(matrix.tolist())), 4),
    )


def test_raises_on_potential_score_overflow():
    vectors = np.full((2, 4), 2**31)
    with pytest.raises(OverflowError):
        ApproximationFile(np.arange(2), vectors).search(np.arange(2), vectors, 1)


def test_nearest_embeddings_match_reference_sql(spark, season_dir):
    assert_same_rows(
        queries.nearest_embeddings(spark, season_dir),
        run_reference_sql("nearest_embeddings", season_dir),
    )
