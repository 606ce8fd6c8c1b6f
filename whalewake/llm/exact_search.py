"""Exact top-k inner product search, using branch and bound on one ball tree per shard.

No vector in a ball with centre ``c`` and radius ``r`` scores above ``dot(q, c) + r|q|`` (Ram and
Gray, "Maximum inner-product search using cone trees", KDD 2012). Pruning depends on the data: most
leaves are skipped for clustered embeddings, but few for uniform, high-dimensional ones.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewake.llm.vector_tiles import (
    TopKHits,
    Tiling,
    finite_vectors,
    query_groups,
    search_tiles,
)

SCALE = 256
LEAF_SIZE = 128

_INT64_INFO = np.iinfo(np.int64)
# Bounds are computed in floating point, so pad them by far more than the rounding error.
_TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    scale: float = SCALE,
    skip_own_id: bool = True,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, or all if there are fewer.

    Each component ``x`` in both DataFrames is quantized to ``floor(scale * x)``, so scores are
    exact and independent of summation order. Components and scores saturate at the range of a
    long. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the
    smaller id. With ``skip_own_id``, the vector with the same id as the query is excluded.

    Rows with a null id or vector, or a null or non-finite component, are ignored. Rows are
    deduplicated by id, keeping the vector that sorts first. Vectors of different dimensions are
    never compared.
    """

    def quantize(df: DataFrame) -> DataFrame:
        quantized = F.transform("vector", lambda component: F.floor(component * scale))
        return finite_vectors(df, vec_id, vector).withColumn("vector", quantized)

    queries = quantize(queries)
    vectors = quantize(vectors)
    return search_tiles(queries, vectors, search_ball_tree, k, skip_own_id, tiling)


@dataclass(frozen=True)
class Ball:
    """A ball tree node: the bounding sphere of ``members``, which are row indices in the shard."""

    center: np.ndarray
    radius: float
    members: np.ndarray
    halves: tuple["Ball", ...]

    @classmethod
    def around(cls, points: np.ndarray, members: np.ndarray, leaf_size: int) -> Self:
        """Build the tree by recursive median splits along the line between two distant members."""
        node_points = points[members]
        center = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - center, axis=1)
        radius = distances.max() + _TOLERANCE * (
            distances.max() + np.linalg.norm(center)
        )
        if len(members) <= leaf_size:
            return cls(center, radius, members, ())
        left_pivot = node_points[distances.argmax()]
        right_pivot = node_points[
            np.linalg.norm(node_points - left_pivot, axis=1).argmax()
        ]
        halves = np.array_split(
            members[np.argsort(node_points @ (right_pivot - left_pivot))], 2
        )
        return cls(
            center,
            radius,
            members,
            tuple(cls.around(points, h, leaf_size) for h in halves),
        )


def search_ball_tree(
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    hits: TopKHits,
    leaf_size: int = LEAF_SIZE,
) -> None:
    """Search one shard of integer vectors, batching queries that follow the same branch."""
    float_points = points.astype(float)
    float_queries = queries.astype(float)
    query_norms = np.linalg.norm(float_queries, axis=1)
    doubles_are_exact = (
        query_norms.max() * np.linalg.norm(float_points, axis=1).max() < 2**52
    )

    def compute_upper_bounds(ball: Ball, rows: np.ndarray) -> np.ndarray:
        return (
            float_queries[rows] @ ball.center + ball.radius * query_norms[rows]
        ).clip(min=_INT64_INFO.min)

    def compute_scores(rows: np.ndarray, members: np.ndarray) -> np.ndarray:
        if doubles_are_exact:
            return (float_queries[rows] @ float_points[members].T).astype(np.int64)
        exact_scores = queries[rows].astype(object) @ points[members].T.astype(object)
        return exact_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)

    def visit(ball: Ball, rows: np.ndarray, bounds: np.ndarray) -> None:
        rows = rows[bounds >= hits.kth_scores[rows]]
        if not len(rows):
            return
        if not ball.halves:
            scores = compute_scores(rows, ball.members)
            row_idx, member_idx = np.nonzero(scores >= hits.kth_scores[rows, None])
            hits.offer(
                rows[row_idx],
                ids[ball.members[member_idx]],
                scores[row_idx, member_idx],
            )
            return
        left, right = ball.halves
        left_bounds = compute_upper_bounds(left, rows)
        right_bounds = compute_upper_bounds(right, rows)
        # Each query visits the child with the higher upper bound first.
        left_first = left_bounds >= right_bounds
        visit(left, rows[left_first], left_bounds[left_first])
        visit(right, rows, right_bounds)
        visit(left, rows[~left_first], left_bounds[~left_first])

    root = Ball.around(float_points, np.arange(len(points)), leaf_size)
    for group in query_groups(len(queries)):
        visit(root, group, compute_upper_bounds(root, group))
