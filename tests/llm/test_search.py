"""Tests for exact and approximate vector search against a brute-force baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import frame
from whalewake.llm import vector_tiles
from whalewake.llm.approximate_search import (
    ProjectionSearch,
    chi_square_quantile,
    nearest_neighbours,
    recall,
    search_exhaustively,
)
from whalewake.llm.exact_search import search_ball_tree, top_inner_products
from whalewake.llm.vector_tiles import TopKHits, Tiling
from whalewake.runtime import CountedFrame

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [None, 1.0]),
    (-3, [math.nan, 1.0]),
    (-4, [-math.inf, 1.0]),
]


class CountingHits(TopKHits):
    """Top-k collector that counts the candidates scored and leaves visited by a search."""

    offered = 0

    def __init__(self, n_queries, k, kind, thresholds=None):
        nulls = pa.nulls(n_queries, pa.int64())
        thresholds = pa.array(
            [None] * n_queries if thresholds is None else thresholds, kind
        )
        columns = {"query_id": range(n_queries), "skipped_id": nulls, "bar_id": nulls}
        super().__init__(pa.table({**columns, "bar_score": thresholds}), k)
        self.leaves = 0

    def offer(self, rows, ids, scores):
        self.offered += len(rows)
        self.leaves += 1
        super().offer(rows, ids, scores)


def clustered_vectors(count, dim, spread, seed=0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(40, dim))
    return centers[rng.integers(40, size=count)] + spread * rng.normal(
        size=(count, dim)
    )


def brute_force_top_k(scores: np.ndarray, k: int) -> list[tuple]:
    """Return the top-k hits for every tenth row of a square score matrix, without self-matches."""
    hits = []
    for query_id in range(0, len(scores), 10):
        ranked = [
            i for i in np.argsort(-scores[query_id], kind="stable") if i != query_id
        ]
        hits += [
            (query_id, rank, i, scores[query_id, i])
            for rank, i in enumerate(ranked[:k], 1)
        ]
    return hits


def search(spark, operator, points, **settings):
    vectors = frame(
        spark, VECTORS_SCHEMA, [*enumerate(points.tolist()), *INVALID_VECTORS]
    )
    return operator(
        vectors.where("vec_id % 10 = 0 or vec_id < 0"), vectors, 5, **settings
    )


def test_exact_search_over_many_tiles_matches_brute_force(spark):
    points = clustered_vectors(3_000, 2, 0.01)
    points[::3] = points[0]
    quantized = np.floor(256 * points).astype(int)
    result = search(spark, top_inner_products, points, tiling=Tiling(300, 100))
    assert sorted(result.collect()) == brute_force_top_k(quantized @ quantized.T, 5)


def test_tiles_of_high_dimensional_vectors_respect_byte_limit(spark):
    points = clustered_vectors(400, 512, 1.0)
    max_bytes = 100_000

    def bounded_search(shard, ids, block, hits):
        if max(shard.nbytes, block.nbytes) > 2 * max_bytes:
            raise MemoryError("the tile is too large")
        search_exhaustively(shard, ids, block, hits)

    settings = {"search": bounded_search, "tiling": Tiling(max_bytes=max_bytes)}
    result = search(spark, nearest_neighbours, points, **settings).collect()
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = brute_force_top_k(normalized @ normalized.T, 5)
    assert sorted(row[:3] for row in result) == [row[:3] for row in expected]


def test_tile_count_scales_with_data_size_and_parallelism():
    vectors, queries = (
        CountedFrame(None, size, 512 * size) for size in (2_500_000, 50_000)
    )
    assert Tiling().n_shards(vectors, tasks=8) == 43
    assert Tiling().n_shards(vectors, tasks=100) == 100
    assert Tiling().n_blocks(queries, tasks=8, n_shards=35) == 1
    assert Tiling().n_blocks(queries, tasks=8, n_shards=1) == 8


@pytest.mark.parametrize(
    ("tile_search", "kind"),
    [(search_ball_tree, pa.int64()), (ProjectionSearch(), pa.float64())],
)
def test_hits_are_independent_of_query_batch_size(monkeypatch, tile_search, kind):
    points = np.floor(256 * clustered_vectors(1_000, 16, 0.5)).astype(
        kind.to_pandas_dtype()
    )
    unbatched = CountingHits(50, 5, kind)
    batched = CountingHits(50, 5, kind)
    tile_search(points, np.arange(len(points)), points[:50], unbatched)
    monkeypatch.setattr(vector_tiles, "_QUERIES_AT_ONCE", 7)
    tile_search(points, np.arange(len(points)), points[:50], batched)
    assert batched.found() == unbatched.found() and unbatched.found().num_rows == 250


def test_ball_tree_prunes_and_shared_threshold_improves_pruning():
    points = np.floor(256 * clustered_vectors(8_000, 16, 0.05)).astype(int)
    ids, query = np.arange(len(points)), points[:1]
    baseline = CountingHits(1, 5, pa.int64())
    search_ball_tree(points, ids, query, baseline, leaf_size=32)
    assert baseline.kth_scores[0] == np.sort(points @ query[0])[-5]
    assert baseline.leaves < 256 / 4

    with_threshold = CountingHits(1, 5, pa.int64(), baseline.kth_scores * 5 // 4)
    search_ball_tree(points, ids, query, with_threshold, leaf_size=32)
    assert (
        with_threshold.leaves < baseline.leaves and not with_threshold.found().num_rows
    )


def test_exact_search_handles_edge_cases(spark):
    big = 2.0**22 + 2.0**-8
    rows = [
        (0, [big, 0.0]),
        (1, [big, -0.001]),
        (2, [0.0, 0.0]),
        (2, [0.0, 0.0]),
        (3, [1e30, 0.0]),
    ]
    extra_rows = [(None, [1.0, 1.0]), (4, [1.0]), (5, []), (6, [])]
    vectors = frame(
        spark, VECTORS_SCHEMA, rows + extra_rows + INVALID_VECTORS
    ).selectExpr("*", "0 id", "0 vector")
    result = top_inner_products(vectors.where("vec_id in (0, 4, 5)"), vectors, 5)
    assert sorted(result.collect()) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, (2**30 + 1) ** 2),
        (0, 3, 2, 0),
        (5, 1, 6, 0),
    ]


def test_approximate_search_meets_recall_target_with_exact_scores(spark):
    points = clustered_vectors(2_000, 48, 3.0) * np.arange(1, 2_001)[:, None]
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    approximate = search(
        spark, nearest_neighbours, points, tiling=Tiling(700, 100)
    ).checkpoint()
    exact = search(
        spark, nearest_neighbours, points, search=search_exhaustively
    ).checkpoint()
    expected = brute_force_top_k(cosines, 5)
    assert sorted(row[:3] for row in exact.collect()) == [row[:3] for row in expected]

    scores = {(row.query_id, row.vec_id): row.score for row in approximate.collect()}
    assert len(scores) == len(expected)
    assert all(
        math.isclose(score, cosines[pair], abs_tol=1e-12)
        for pair, score in scores.items()
    )
    expected_recall = np.mean(
        [(query_id, vec_id) in scores for query_id, _, vec_id, _ in expected]
    )
    assert (
        recall(approximate, exact) == pytest.approx(expected_recall)
        and expected_recall >= 0.95
    )


def test_early_termination_skips_most_candidates_on_clustered_data():
    points = clustered_vectors(8_000, 32, 0.1)
    hits = CountingHits(20, 5, pa.float64())
    ProjectionSearch()(points, np.arange(len(points)), points[:20], hits)
    assert hits.found().num_rows == 100
    assert hits.offered < 0.05 * 20 * len(points)


def test_approximate_search_handles_ties_and_edge_cases(spark):
    ties = [(vec_id, [3e-200, 4e-200]) for vec_id in range(10, 400)]
    rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [-1e200, 0.0, 0.0]),
        (2, [0.0, 0.0, 0.0]),
        (3, []),
        *ties,
    ]
    vectors = frame(spark, VECTORS_SCHEMA, rows + rows[:2] + INVALID_VECTORS)
    result = nearest_neighbours(
        vectors.where("vec_id in (-3, 0, 2, 3, 11)"), vectors, 3
    ).collect()
    assert sorted((*row[:3], round(row.score, 12)) for row in result) == [
        (0, 1, 1, -1),
        (11, 1, 10, 1),
        (11, 2, 12, 1),
        (11, 3, 13, 1),
    ]


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.99, 10, 23.209), (0.05, 7, 2.167)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)
