"""Top-k vector search, partitioned into tiles of bounded size.

Vectors are hash-partitioned into shards and queries into blocks. A task searches one shard for one
block, so its memory is bounded and nothing is broadcast. Shards are searched in batches that grow
eightfold. Each query uses its k-th best hit so far as the threshold for the next batch, so later
shards can prune from their first node and return only the few hits that beat it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewake.runtime import CountedFrame, materialize, parallelism

_WAVE_GROWTH = 8
_NO_ID = np.iinfo(np.int64).max
# Per-row overhead beyond the vector components: its id, tree position and hits.
_ROW_BYTES = 64
_QUERIES_AT_ONCE = 4_096


@dataclass(frozen=True)
class Tiling:
    """Target number of vectors and queries that one task holds in memory.

    Every shard is shuffled once per block, and every block once per shard. So once there is a tile
    for every core, both grow beyond these sizes, up to ``max_bytes`` each. That limit also applies
    to high-dimensional vectors, so a tile holds fewer of them.
    """

    shard_size: int = 16_384
    block_size: int = 4_096
    max_bytes: int = 32 << 20

    def n_shards(self, vectors: CountedFrame, tasks: int) -> int:
        return self._n_parts(vectors, self.shard_size, tasks)

    def n_blocks(self, queries: CountedFrame, tasks: int, n_shards: int) -> int:
        return self._n_parts(queries, self.block_size, math.ceil(tasks / n_shards))

    def _n_parts(self, rows: CountedFrame, size: int, target_partitions: int) -> int:
        min_partitions = math.ceil(
            (rows.payload_bytes + _ROW_BYTES * rows.size) / self.max_bytes
        )
        return max(
            min_partitions, min(math.ceil(rows.size / size), target_partitions), 1
        )


class TopKHits:
    """Tracks the ``k`` highest scores for each query in a block, breaking ties by smaller id.

    All slots are initialised with the k-th hit from earlier shards, the threshold for new hits.
    """

    def __init__(self, queries: pa.Table, k: int) -> None:
        is_integer = pa.types.is_integer(queries["bar_score"].type)
        min_score = np.iinfo(np.int64).min if is_integer else -np.inf
        self._query_ids = queries["query_id"].to_numpy()
        self._skipped_ids = queries["skipped_id"].fill_null(_NO_ID).to_numpy()
        self._bar_ids = queries["bar_id"].fill_null(_NO_ID).to_numpy()[:, None]
        self._ids = self._bar_ids.repeat(k, axis=1)
        self._scores = (
            queries["bar_score"]
            .fill_null(min_score)
            .to_numpy()[:, None]
            .repeat(k, axis=1)
        )

    @property
    def kth_scores(self) -> np.ndarray:
        return self._scores[:, -1]

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k, each a query's row index, a vector id and a score."""
        kth_scores = self._scores[rows, -1]
        kth_ids = self._ids[rows, -1]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        is_better &= ids != self._skipped_ids[rows]
        if not is_better.any():
            return
        k = self._ids.shape[1]
        changed_rows = np.unique(rows[is_better])
        rows = np.concatenate([changed_rows.repeat(k), rows[is_better]])
        ids = np.concatenate([self._ids[changed_rows].ravel(), ids[is_better]])
        scores = np.concatenate([self._scores[changed_rows].ravel(), scores[is_better]])
        ascending_order = np.lexsort((~ids, scores, rows))
        ends = np.searchsorted(rows[ascending_order], changed_rows, side="right")
        top_k = ascending_order[ends[:, None] - 1 - np.arange(k)]
        self._ids[changed_rows], self._scores[changed_rows] = ids[top_k], scores[top_k]

    def found(self) -> pa.Table:
        """Return the hits that beat the threshold from earlier shards."""
        rows, slots = np.nonzero(self._ids != self._bar_ids)
        columns = [
            self._query_ids[rows],
            self._ids[rows, slots],
            self._scores[rows, slots],
        ]
        return pa.table(columns, names=["query_id", "vec_id", "score"])


# Searches one tile, given the shard's vectors and ids, the block's vectors, and a hit collector.
TileSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, TopKHits], None]


def query_groups(n_queries: int) -> list[np.ndarray]:
    """Split a block's row indices into groups small enough for batched tree traversal."""
    return np.array_split(
        np.arange(n_queries), max(math.ceil(n_queries / _QUERIES_AT_ONCE), 1)
    )


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` (as doubles), dropping rows with null or non-finite values."""

    def is_finite(component: Column) -> Column:
        return F.abs(component) < float("inf")

    vectors = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    return vectors.filter(F.isnotnull("id") & F.forall("vector", is_finite))


def search_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    search: TileSearch,
    k: int,
    exclude_self: bool,
    tiling: Tiling,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``id`` and ``vector``, and scores have the vector's element type. Rows are
    deduplicated by id, keeping the minimum vector. Only vectors of equal dimension are compared.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = (
        CountedFrame.of(
            df.groupBy("id").agg(F.min("vector").alias("vector")),
            payload_bytes=8 * F.size("vector"),
        )
        for df in (queries, vectors)
    )
    tasks = parallelism(vectors.frame.sparkSession)
    n_shards = tiling.n_shards(vectors, tasks)
    score_type = vectors.frame.schema["vector"].dataType.elementType.simpleString()
    tile_keys = ("shard", "block", "width")
    sharded_vectors = vectors.frame.selectExpr(
        "id as vec_id",
        "vector as point",
        f"int(pmod(xxhash64(id), {n_shards})) as shard",
        "size(vector) as width",
    )
    query_vectors = queries.frame.selectExpr(
        "id as query_id",
        "vector",
        f"if({exclude_self}, id, null) as skipped_id",
        "size(vector) as width",
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = TopKHits(block, k)
        if shard.num_rows and block.num_rows:
            points = _to_matrix(shard["point"])
            ids = shard["vec_id"].to_numpy()
            search(points, ids, _to_matrix(block["vector"]), hits)
        return hits.found()

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_hits = query_vectors.limit(0).selectExpr(
        "query_id", "0 as rank", "0L as vec_id", f"cast(0 as {score_type}) as score"
    )
    for shard_batch in _shard_batches(n_shards):
        if shard_batch.start:
            top_hits = materialize(top_hits)
        thresholds = top_hits.filter(F.col("rank") == k).selectExpr(
            "query_id", "vec_id as bar_id", "score as bar_score"
        )
        n_blocks = tiling.n_blocks(queries, tasks, len(shard_batch))
        replicated_queries = query_vectors.join(
            thresholds, "query_id", "left"
        ).selectExpr(
            "*",
            f"int(pmod(xxhash64(query_id), {n_blocks})) as block",
            f"explode(sequence({shard_batch[0]}, {shard_batch[-1]})) as shard",
        )
        top_hits = (
            sharded_vectors.filter(
                F.col("shard").between(shard_batch[0], shard_batch[-1])
            )
            .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) as block")
            .groupBy(*tile_keys)
            .cogroup(replicated_queries.groupBy(*tile_keys))
            .applyInArrow(
                search_tile, f"query_id long, vec_id long, score {score_type}"
            )
            .unionByName(top_hits.drop("rank"))
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )
    return top_hits


def _shard_batches(n_shards: int) -> Iterator[range]:
    start = 0
    while start < n_shards:
        end = min(max(start * _WAVE_GROWTH, 1), n_shards)
        yield range(start, end)
        start = end


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy()
    return components.reshape(len(vectors), len(components) // len(vectors))
