"""Tests for nearest-neighbour search with a random projection forest against brute force."""

import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import create_documents_df
from wardledger.llm.forest import RandomProjectionForest, ForestSettings
from wardledger.llm.neighbours import (
    SHARD_ROWS,
    measure_recall,
    find_nearest_neighbours,
)
from wardledger.llm.queries import embedding_neighbours, read_corpus_table

VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def brute_force_neighbours(rows, query_ids, k=5) -> list[tuple]:
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector) for vec_id, vector in rows
    }
    neighbours = []
    for query_id in query_ids:
        scores = sorted(
            (-math.fsum(unit_vectors[vec_id] * unit_vectors[query_id]), vec_id)
            for vec_id in unit_vectors.keys() - {query_id}
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return neighbours


def test_sample_search_meets_recall_target_with_exact_scores(spark, data_dirs):
    vectors = read_corpus_table(spark, data_dirs["sample"], "embeddings")
    rows = collect_rows(vectors, "vec_id", "embedding")
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    )
    exact_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    neighbours = embedding_neighbours(spark, data_dirs["sample"])
    hits = [
        (score, exact_scores[query_id, vec_id])
        for query_id, _, vec_id, score in collect_rows(neighbours)
        if (query_id, vec_id) in exact_scores
    ]
    assert len(hits) >= 0.9 * len(exact_scores) and all(
        math.isclose(*scores, abs_tol=1e-14) for scores in hits
    )
    assert measure_recall(
        neighbours, vectors, vectors.filter("vec_id % 50 = 0")
    ) == pytest.approx(len(hits) / len(exact_scores))


def test_full_shard_of_random_vectors_meets_recall_target_without_full_scan():
    unit_vectors = np.random.default_rng(1).standard_normal((SHARD_ROWS, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    forest = RandomProjectionForest(unit_vectors, ForestSettings())
    hits = []
    candidate_counts = []
    for query in unit_vectors[:200]:
        candidates = forest.candidates(query, 6)
        hits += np.isin(np.argsort(-unit_vectors @ query)[1:6], candidates).tolist()
        candidate_counts.append(len(candidates))
    assert np.mean(hits) >= 0.9 and np.mean(candidate_counts) < SHARD_ROWS / 2


def test_sharded_search_matches_brute_force_with_heavily_duplicated_vector(spark):
    matrix = np.random.default_rng(2).standard_normal((600, 6))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors = create_documents_df(spark, rows, VECTOR_SCHEMA)
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 2 = 0"), shard_rows=100
    )
    assert_rows_equal(neighbours, brute_force_neighbours(rows, range(0, 600, 2)))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2e300, 0.0]),
        (3, [0.0, 1e-300]),
        (4, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [-math.inf, 1.0]),
    ]
    vectors = create_documents_df(
        spark,
        [
            *valid_rows,
            *invalid_rows,
            valid_rows[0],
            (None, [1.0, 0.0]),
            (11, [1.0, 0.0, 0.0]),
        ],
        VECTOR_SCHEMA,
    )
    assert_rows_equal(
        find_nearest_neighbours(vectors, vectors),
        brute_force_neighbours(valid_rows, [1, 2, 3, 4]),
    )


def test_empty_input_returns_no_neighbours(spark):
    vectors = create_documents_df(spark, [], VECTOR_SCHEMA)
    neighbours = find_nearest_neighbours(vectors, vectors)
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours.count() == 0
