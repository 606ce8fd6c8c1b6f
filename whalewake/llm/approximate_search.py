"""Approximate nearest neighbour search by cosine similarity, using a random-projection kd-tree.

Unit vectors are projected onto ``m`` Gaussian directions. Because that distribution is 2-stable, a
squared projected distance is the true squared distance times a chi-square variable with ``m``
degrees of freedom. Each query expands its search radius in the projected space and scores the
candidates on the original vectors. It stops when the chi-square distribution makes it unlikely that
a vector closer than its k-th hit was projected beyond that radius (Sun et al., "SRS", VLDB 2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewake.llm.vector_tiles import (
    TopKHits,
    TileSearch,
    Tiling,
    finite_vectors,
    query_groups,
    search_tiles,
)

# The initial search radius roughly covers projections of vectors with cosine similarity 0.99.
_INITIAL_SHELL = 0.02
_SHELL_GROWTH = 2.0
_COMPONENTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class ProjectionSearch:
    """Searches one shard, finding each true neighbour with probability ``confidence``."""

    projections: int = 10
    confidence: float = 0.99
    leaf_size: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if self.projections < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "need at least one projection, and a confidence between 0 and 1"
            )

    def __call__(
        self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, hits: TopKHits
    ) -> None:
        shard = _ScaledVectors.of(points)
        query_block = _ScaledVectors.of(queries)
        axes = np.random.default_rng(self.seed).standard_normal(
            (points.shape[1], self.projections)
        )
        tree = KdTree.over(shard.project(axes), np.arange(len(points)), self.leaf_size)
        query_points = query_block.project(axes)
        critical_value = chi_square_quantile(self.confidence, self.projections)
        _, max_sq_dist = tree.distance_range(query_points)

        for active in query_groups(len(queries)):
            # Squared radii: points within `inner` are already scored; the next pass ends at `outer`.
            inner = np.full(len(queries), -np.inf)
            outer = np.full(len(queries), _INITIAL_SHELL * self.projections)
            while len(active):
                for rows, candidates in tree.shell(query_points, active, inner, outer):
                    hits.offer(
                        rows,
                        ids[candidates],
                        query_block.cosines(rows, shard, candidates),
                    )
                stop_sq_radius = critical_value * (2 - 2 * hits.kth_scores)
                active = active[
                    outer[active] < np.minimum(stop_sq_radius, 2 * max_sq_dist)[active]
                ]
                inner = outer
                outer = np.minimum(_SHELL_GROWTH * outer, stop_sq_radius)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    search: TileSearch = ProjectionSearch(),
    skip_own_id: bool = True,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return up to ``k`` vectors with the highest cosine similarity found for each query.

    Every vector is indexed. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the
    double-precision cosine similarity of the original vectors. Ties are broken by ascending id.
    With ``skip_own_id``, a vector with the same id as the query is excluded.

    Rows are dropped if the id or vector is null, the vector is zero, or a component is null or
    non-finite. Duplicate ids are resolved by keeping the vector that sorts first. Vectors of
    different dimensions are never compared.
    """

    def filter_valid(df: DataFrame) -> DataFrame:
        finite_df = finite_vectors(df, vec_id, vector)
        return finite_df.filter(F.exists("vector", lambda component: component != 0))

    return search_tiles(
        filter_valid(queries), filter_valid(vectors), search, k, skip_own_id, tiling
    )


def search_exhaustively(
    points: np.ndarray, ids: np.ndarray, queries: np.ndarray, hits: TopKHits
) -> None:
    """Score every vector. Pass as ``search`` to get a brute-force baseline for :func:`recall`."""
    shard = _ScaledVectors.of(points)
    query_block = _ScaledVectors.of(queries)
    candidates = np.arange(len(points))
    for row in range(len(queries)):
        rows = np.full(len(points), row)
        hits.offer(rows, ids, query_block.cosines(rows, shard, candidates))


def recall(approx: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours found in ``approx``; 1 if ``exact`` is empty."""
    keys = ["query_id", "vec_id"]
    joined = exact.select(keys).join(
        approx.select(*keys, F.lit(1).alias("hit")), keys, "left"
    )
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(x: float) -> float:
        shape, half_x = degrees_of_freedom / 2, x / 2
        powers = (shape + term for term in range(int(2 * half_x) + 60))
        return sum(
            math.exp(p * math.log(half_x) - half_x - math.lgamma(p + 1)) for p in powers
        )

    low, high = 0.0, 100.0 + 10 * degrees_of_freedom
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


@dataclass(frozen=True)
class KdTree:
    """A kd-tree node: a bounding box of projected points, split at its widest axis's median."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    members: np.ndarray
    halves: tuple["KdTree", ...]

    @classmethod
    def over(cls, points: np.ndarray, indices: np.ndarray, leaf_size: int) -> Self:
        low, high = points.min(axis=0), points.max(axis=0)
        if len(indices) <= leaf_size:
            return cls(low, high, points, indices, ())
        splits = np.array_split(np.argsort(points[:, (high - low).argmax()]), 2)
        children = tuple(
            cls.over(points[split], indices[split], leaf_size) for split in splits
        )
        return cls(low, high, points, indices, children)

    def distance_range(self, query_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max squared distances from each query point to the bounding box."""
        below = self.low - query_points
        above = query_points - self.high
        nearest = np.maximum(below, above).clip(min=0)
        farthest = np.minimum(below, above)
        return np.square(nearest).sum(axis=1), np.square(farthest).sum(axis=1)

    def shell(
        self,
        query_points: np.ndarray,
        rows: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's (query, point) index pairs with squared distance in (inner, outer]."""
        min_sq_dist, max_sq_dist = self.distance_range(query_points[rows])
        rows = rows[(min_sq_dist <= outer[rows]) & (max_sq_dist >= inner[rows])]
        if not len(rows):
            return
        for child in self.halves:
            yield from child.shell(query_points, rows, inner, outer)
        if not self.halves:
            queries = query_points[rows]
            sq_dists = np.square(queries).sum(axis=1)[:, None] + np.square(
                self.points
            ).sum(axis=1)
            sq_dists -= 2 * queries @ self.points.T
            in_range = (sq_dists > inner[rows, None]) & (sq_dists <= outer[rows, None])
            query_idx, point_idx = np.nonzero(in_range)
            yield rows[query_idx], self.members[point_idx]


@dataclass(frozen=True)
class _ScaledVectors:
    """Vectors and their norms, scaled by powers of two to avoid under- or overflow when squared."""

    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        scaled = np.ldexp(vectors, -exponents)
        return cls(scaled, np.linalg.norm(scaled, axis=1))

    def project(self, axes: np.ndarray) -> np.ndarray:
        return self.vectors @ axes / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: Self, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute cosine similarity per pair, not by matmul, so equal vectors get equal scores."""
        dots = np.empty(len(rows))
        batch_size = max(_COMPONENTS_PER_BATCH // self.vectors.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            left = self.vectors.take(rows[batch], axis=0)
            dots[batch] = np.einsum(
                "ij,ij->i", left, other.vectors.take(other_rows[batch], axis=0)
            )
        return dots / (self.norms[rows] * other.norms[other_rows])
