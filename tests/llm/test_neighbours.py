"""Tests for nearest-neighbour search against a full cosine similarity matrix."""

from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from flapboard.llm import neighbours
from flapboard.llm.neighbours import (
    exact_neighbours,
    compute_recall,
    nearest_neighbours,
)
from flapboard.llm.projections import StableHashes, fit_hashes
from flapboard.llm.queries import embedding_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def true_neighbours(vectors, query_ids):
    """Return each query's cosine similarity to its five nearest neighbours; ids are row indices."""
    similarities = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    np.fill_diagonal(similarities, -2)
    nearest = np.argsort(-similarities.round(12), axis=1, kind="stable")[:, :5].tolist()
    return {
        (query, row): similarities[query, row]
        for query in query_ids
        for row in nearest[query]
    }


def test_buckets_are_probed_in_order_of_boundary_distance():
    hashes = StableHashes.draw(8, 1, 4, width=1.0)
    vector = normalize_vectors(np.arange(1.0, 9)[None])
    projection = vector[0] @ hashes.directions[:, 0] + hashes.shifts[0]
    perturbations = np.array(list(product([0, -1, 1], repeat=4)))
    offsets = projection % 1
    costs = (
        (perturbations == -1) * offsets**2 + (perturbations == 1) * (1 - offsets) ** 2
    ).sum(axis=1)
    expected = (
        hashes.buckets(vector)[0] + perturbations[np.argsort(costs)] @ hashes.strides[0]
    )[:20]
    assert (replace(hashes, probes=20).probe_sequences(vector)[0, 0] == expected).all()


def test_clustered_vectors_yield_few_candidates_per_query():
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((2000, 32))
    queries, vectors = (
        normalize_vectors(centres + 0.2 * rng.standard_normal(centres.shape))
        for _ in "qr"
    )
    hashes = fit_hashes(queries[:500], vectors[:500], rows=10**7, tables=6, recall=0.97)
    probes = hashes.probe_sequences(queries[500:700])
    vector_buckets = hashes.buckets(vectors)
    is_candidate = np.array(
        [np.isin(vector_buckets, buckets).any(axis=1) for buckets in probes]
    )
    assert is_candidate[:, 500:].diagonal().mean() >= 0.9 and is_candidate.mean() < 0.01


def test_large_buckets_and_duplicate_vectors_are_fully_searched(table, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_SIDE", 16)
    vectors = np.random.default_rng(0).standard_normal((300, 16))
    vectors[::3] = vectors[0]
    vectors_df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id % 5 = 0")
    exact_df = exact_neighbours(vectors_df, queries_df)
    expected = true_neighbours(vectors, range(0, 300, 5))
    assert [(row.query_id, row.vec_id) for row in sorted(exact_df.collect())] == list(
        expected
    )
    assert (
        compute_recall(
            nearest_neighbours(vectors_df, queries_df, fit_queries=30), exact_df
        )
        >= 0.9
    )


def test_batching_hash_tables_does_not_change_results(table):
    vectors_df = table(
        enumerate(np.random.default_rng(0).standard_normal((600, 16)).tolist()),
        VECTORS_SCHEMA,
    )
    batched, single_pass = (
        nearest_neighbours(
            vectors_df,
            vectors_df,
            tables=3,
            tables_at_once=batch_size,
            recall=0.6,
            fit_queries=20,
        )
        for batch_size in (2, 3)
    )
    assert sorted(batched.collect()) == sorted(single_pass.collect())


def test_query_with_empty_buckets_falls_back_to_exact_search(table, monkeypatch):
    monkeypatch.setattr(
        neighbours, "fit_hashes", lambda *_: StableHashes.draw(16, 1, 30, 0.01)
    )
    vectors = np.random.default_rng(0).standard_normal((40, 16))
    vectors_df = table(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result = nearest_neighbours(vectors_df, vectors_df.where("vec_id < 3")).collect()
    assert {(row.query_id, row.vec_id) for row in result} == set(
        true_neighbours(vectors, range(3))
    )


def test_handles_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors = [[3, 4], [2.0**900, 0], [2.0**-900], [-3, -4], *invalid_vectors]
    vectors_df = table(
        [*enumerate(vectors), (3, [-3, -4]), (None, [3, 4])], VECTORS_SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS id", "1 AS vector", "1 AS score", "1 AS tile"
    )
    result = nearest_neighbours(vectors_df, vectors_df.where("vec_id NOT IN (1, 2, 3)"))
    assert sorted(
        result.selectExpr("query_id", "rank", "vec_id", "round(score, 12)").collect()
    ) == [
        (0, 1, 1, 0.6),
        (0, 2, 2, 0.6),
        (0, 3, 3, -1),
    ]
    assert nearest_neighbours(table([], VECTORS_SCHEMA), vectors_df).collect() == []


def test_sample_search_has_high_recall_and_exact_scores(spark, larger_sample):
    embeddings = pq.read_table(larger_sample / "embeddings.parquet").sort_by("vec_id")
    expected = true_neighbours(
        np.array(embeddings["embedding"].to_pylist()), range(0, len(embeddings), 50)
    )
    result = embedding_neighbours(spark, larger_sample).collect()
    actual = {(row.query_id, row.vec_id): row.score for row in result}
    hits = actual.keys() & expected.keys()
    assert len(result) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )
