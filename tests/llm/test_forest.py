"""Tests for the hash-prefix forest against exact inner-product search."""

import math

import numpy as np
import pytest

from tests.support import assert_rows, records
from zonescout.llm.forest import Forest, ForestSearch

SCHEMA = "vec_id long, embedding array<double>, score string"


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)


def exact_neighbours(vectors: np.ndarray, query: int, k: int) -> set[int]:
    scores = vectors @ vectors[query]
    scores[query] = -math.inf
    return set(np.argsort(-scores)[:k].tolist())


@pytest.mark.parametrize("shard_bytes", [10**8, 300_000])
def test_recall_on_random_vectors_with_varying_norms(spark, shard_bytes):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(1_500, 32)) * rng.lognormal(0, 0.5, (1_500, 1))
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    neighbours = records(
        ForestSearch(shard_bytes=shard_bytes).nearest(
            vectors_df.filter("vec_id < 60"), vectors_df, 10
        )
    )

    assert sorted((row["query_id"], row["rank"]) for row in neighbours) == [
        (query, rank) for query in range(60) for rank in range(1, 11)
    ]
    for row in neighbours:
        assert row["score"] == pytest.approx(
            vectors[row["query_id"]] @ vectors[row["vec_id"]], 1e-12
        )
    hits = [
        row["vec_id"] in exact_neighbours(vectors, row["query_id"], 10)
        for row in neighbours
    ]
    assert np.mean(hits) >= 0.95


def test_clustered_vectors_reach_recall_with_few_candidates():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 48)).repeat(25, axis=0) + rng.normal(
        0, 0.3, (10_000, 48)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest(np.arange(10_000), vectors, trees=64, seed=0)
    queries = range(0, 10_000, 100)
    hits = total_candidates = 0
    for query, path in zip(queries, forest.descend(vectors[queries]), strict=True):
        ids, _, num_candidates = forest.ascend(
            vectors[query], path, query, count=10, recall=0.95
        )
        hits += len(exact_neighbours(vectors, query, 10) & set(ids.tolist()))
        total_candidates += num_candidates
    assert hits >= 0.95 * 10 * len(queries)
    assert total_candidates < 0.02 * 10_000 * len(queries)


@pytest.mark.parametrize("shard_bytes", [10**8, 2_000])
def test_handles_ties_duplicates_and_invalid_vectors(spark, shard_bytes):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, -1.0]),
    ]
    rows += [
        *enumerate(invalid_vectors, start=10),
        (None, [9.0, 9.0]),
        (20, [1.0]),
        (21, [-3.0]),
    ]
    vectors = table(spark, rows)
    actual = ForestSearch(shard_bytes=shard_bytes).nearest(
        vectors.filter("vec_id != 4"), vectors, 3
    )
    expected = {
        1: [(3, 2.0), (5, 2.0), (4, -1.0)],
        3: [(5, 5.0), (1, 2.0), (4, -3.0)],
        5: [(3, 5.0), (1, 2.0), (4, -3.0)],
        20: [(21, -3.0)],
        21: [(20, -3.0)],
    }
    expected_rows = [
        (q, rank, *hit)
        for q, hits in expected.items()
        for rank, hit in enumerate(hits, 1)
    ]
    assert_rows(actual, expected_rows)


def test_ties_between_identical_vectors_break_by_smallest_id(spark):
    vectors = table(spark, [(n, [1.0, 2.0, 2.0]) for n in range(600)])
    actual = ForestSearch(shard_bytes=100_000).nearest(
        vectors.filter("vec_id = 1"), vectors, 2
    )
    assert_rows(actual, [(1, 1, 0, 9.0), (1, 2, 2, 9.0)])


def test_returns_no_rows_without_queries_or_neighbours(spark):
    single_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    for queries, vectors in [
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert not ForestSearch().nearest(queries, vectors, 5).collect()
