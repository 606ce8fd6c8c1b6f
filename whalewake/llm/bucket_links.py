"""Link similar texts within hash buckets of any size.

Every pair in a bucket is either verified, pruned by an exact bound, or already in the same
connected component. Candidate pairs are never materialized as rows: texts are compared in tiles of
bounded size, where a union-find skips pairs that are already connected.

1. Texts with overlapping buckets (a family) are assigned to the same block, and each block is
   processed independently. A family too large for one block is randomly partitioned twice so that
   its blocks overlap. Its hubs, the texts with the most collisions, are replicated to every block,
   since many near-duplicates are similar only to their original.
2. A bucket that still spans several components and blocks is resolved in tiles of two blocks. Its
   largest component is not compared with itself again, so a huge duplicate cluster adds no cost.
3. Large buckets, with many blocks of texts outside that component, are processed last. Their texts
   usually have only a passage in common, so those that share too few shingles with any other
   component are filtered out first.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whalewake.graph.components import connected_components
from whalewake.llm.order_minhash import OrderMinHash, label_occurrences
from whalewake.llm.texts import list_array
from whalewake.operators.joins import join_lookup
from whalewake.runtime import (
    CountedFrame,
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    parallelism,
)

# A bucket is large once the texts outside its largest component exceed this many blocks.
_LARGE_BUCKET_BLOCKS = 2
_N_HUBS = 4
_INITIAL_ATTEMPTS = 4


class SimilarityLinker:
    """Finds the connected components of the text similarity graph; see the module docstring."""

    def __init__(self, method: OrderMinHash, block_bytes: int) -> None:
        self.method = method
        self.block_bytes = block_bytes

    def link(self, texts: DataFrame, docs: DataFrame) -> CountedFrame:
        """Return the ``key`` and component ``label`` of each text that is similar to another.

        ``texts`` has each distinct text's ``key``, ``weight`` in bytes, ``buckets`` and ``copies``.
        ``docs`` has the ``key`` and ``text`` of every copy, and is scanned once.
        """
        members = texts.select("key", "weight", F.explode("buckets").alias("bucket"))
        shared_buckets = CountedFrame.of(
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), F.min(F.xxhash64("key")).alias("family"))
            .filter("size > 1")
        )
        candidates = self._dealt(
            join_lookup(
                members,
                shared_buckets,
                "bucket",
                "inner",
                shared_buckets.frame.select("bucket", "size"),
            )
            .groupBy("key", "weight")
            .agg(
                F.min("family").alias("family"),
                F.collect_list("bucket").alias("buckets"),
                F.sum("size").alias("collisions"),
            )
        )
        candidate_keys, key_counts = candidates.select("key"), texts.select(
            "key", "copies"
        )
        candidate_docs = materialize(
            join_lookup(
                docs, candidate_keys, "key", "left_semi", key_counts
            ).dropDuplicates(["key"])
        )

        edges = self._verified(_build_block_tiles(candidates.frame), candidate_docs)
        labels = _component_labels(edges)

        def resolve_buckets(members: DataFrame, buckets: CountedFrame) -> None:
            nonlocal edges, labels
            if buckets.size:
                edges = edges.union(
                    self._verified(
                        self._across_blocks(members, buckets), candidate_docs
                    )
                )
                labels = _component_labels(edges)

        members = _bucket_members(candidates.frame, labels)
        is_large = F.col("outside_weight") > _LARGE_BUCKET_BLOCKS * self.block_bytes
        unresolved, n_small, n_large = materialize_with_metrics(
            _unresolved_buckets(members), F.count_if(~is_large), F.count_if(is_large)
        )
        resolve_buckets(members, CountedFrame(unresolved.filter(~is_large), n_small))
        if n_large:
            large_buckets = CountedFrame(
                unresolved.filter(is_large).select("bucket"), n_large
            )
            large_members = join_lookup(
                _bucket_members(candidates.frame, labels),
                large_buckets,
                "bucket",
                "left_semi",
            )
            large_members = self._without_loners(
                materialize(large_members), candidate_docs
            )
            resolve_buckets(
                large_members, CountedFrame.of(_unresolved_buckets(large_members))
            )
        return labels

    def _dealt(self, texts: DataFrame) -> CountedFrame:
        """Assign ``blocks``: one per ``family``, or two random ones per text if it needs several.

        Small families are pooled, so that each block is large enough to justify a task.
        """
        texts, n_texts, total_bytes = materialize_with_metrics(
            texts, F.count("*"), F.sum("weight")
        )
        n_quarter_blocks = math.ceil(4 * (total_bytes or 0) / self.block_bytes)
        n_pools = max(n_quarter_blocks, parallelism(texts.sparkSession))
        pooled = texts.withColumn("pool", F.pmod(F.xxhash64("family"), F.lit(n_pools)))
        n_blocks = F.ceil(F.sum("weight") / self.block_bytes).alias("n_blocks")
        pools = CountedFrame(pooled.groupBy("pool").agg(n_blocks), n_pools)
        salts = [F.pmod(F.xxhash64("key", F.lit(seed)), "n_blocks") for seed in (1, 2)]
        blocks = F.array_distinct(F.array([F.xxhash64("pool", salt) for salt in salts]))
        assigned = join_lookup(pooled, pools, "pool").withColumn("blocks", blocks)
        return CountedFrame(materialize(assigned), n_texts)

    def _without_loners(self, members: DataFrame, docs: DataFrame) -> DataFrame:
        """Filter out texts that cannot be similar to any member of another component.

        A match must share at least the threshold fraction of its shingles with a single member, so
        it must share at least as many with all other components combined.
        """
        method = self.method

        @F.arrow_udf("array<long>")
        def label_shingles(batch: pa.Array) -> pa.Array:
            return list_array(
                list(map(label_occurrences, method.shingles(batch))), np.int64
            )

        shingles = (
            members.select("key", F.xxhash64("label").alias("owner"))
            .distinct()
            .join(docs, "key")
            .select("key", "owner", label_shingles("text").alias("all"))
            .selectExpr("key", "owner", "size(all) as total", "all")
            .selectExpr("key", "owner", "total", "explode(all) as shingle")
        )
        shared_shingles = CountedFrame.of(
            shingles.groupBy("shingle")
            .agg(
                F.count("*").alias("size"),
                (F.min("owner") < F.max("owner")).alias("is_shared"),
            )
            .filter("is_shared")
            .drop("is_shared")
        )
        candidate_keys = CountedFrame.of(
            join_lookup(
                shingles,
                shared_shingles.select("shingle"),
                "shingle",
                "left_semi",
                shared_shingles.frame,
            )
            .groupBy("key", "total")
            .count()
            .filter(F.col("count") >= F.floor(method.threshold * F.col("total")))
            .select("key")
        )
        return join_lookup(members, candidate_keys, "key", "left_semi")

    def _across_blocks(self, members: DataFrame, unresolved: CountedFrame) -> DataFrame:
        """Build the cross-block tiles that cover the remaining pairs of the unresolved buckets."""
        # Texts outside the largest component of some bucket are assigned to separate blocks.
        bucket_sizes = unresolved.frame.select("bucket", "size")
        assigned = self._dealt(
            join_lookup(
                members.drop("family"), unresolved, "bucket", "inner", bucket_sizes
            )
            .withColumn("outside", F.col("label") != F.col("majority"))
            .groupBy("key", "weight", "label", "home")
            .agg(
                F.xxhash64(F.min("family"), F.max("outside")).alias("family"),
                F.collect_list(F.struct("bucket", "outside")).alias("seats"),
            )
        ).frame.withColumn("block", F.get("blocks", 0))

        # Replicate outside texts to all their bucket's blocks, the rest to blocks with such a text.
        memberships = assigned.select("key", "block", F.inline("seats"))
        bucket_blocks = CountedFrame.of(
            memberships.groupBy("bucket").agg(
                F.collect_set("block").alias("all_hosts"),
                F.collect_set(F.when(F.col("outside"), F.col("block"))).alias(
                    "outside_hosts"
                ),
            ),
            payload_bytes=16 * F.size("all_hosts"),
        )
        target_blocks = (
            join_lookup(memberships, bucket_blocks, "bucket", "inner", bucket_sizes)
            .groupBy("key")
            .agg(
                F.collect_list(F.expr("if(outside, all_hosts, outside_hosts)")).alias(
                    "hosts"
                )
            )
            .select(
                "key", F.explode(F.array_distinct(F.flatten("hosts"))).alias("host")
            )
        )
        tile_side = F.when(
            F.col("host") == F.col("block"), F.xxhash64("key")
        ).otherwise(F.col("block"))
        return assigned.join(target_blocks, "key").select(
            "key",
            F.col("seats.bucket").alias("buckets"),
            "label",
            F.xxhash64(F.least("block", "host"), F.greatest("block", "host")).alias(
                "tile"
            ),
            F.array("home", tile_side).alias("settled"),
        )

    def _verified(self, tiles: DataFrame, docs: DataFrame) -> DataFrame:
        """Return edges between the labels of similar texts, as one spanning forest per tile."""
        method = self.method

        def verify_tile(tile: pa.Table) -> pa.Table:
            # Put texts with the most buckets first, so most others match on the first comparison.
            tile = tile.take(
                np.argsort(-pc.list_value_length(tile["buckets"]).to_numpy())
            )
            endpoints = (
                np.array(list(similar_pairs(tile, method)), int).reshape(-1, 2).T
            )
            return pa.table(
                [tile["label"].take(rows) for rows in endpoints],
                names=["source", "target"],
            )

        by_tile = tiles.join(docs, "key").groupBy("tile")
        return materialize(
            by_tile.applyInArrow(verify_tile, "source binary, target binary")
        )


def _build_block_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block, from its own texts and its pool's most often colliding texts."""
    collision_window = Window.partitionBy("pool").orderBy(F.desc("collisions"), "key")
    all_blocks = F.expr(
        "transform(sequence(0L, n_blocks - 1), draw -> xxhash64(pool, draw))"
    )
    hubs = (
        candidates.filter("n_blocks > 1")
        .withColumn("rank", F.row_number().over(collision_window))
        .filter(F.col("rank") <= _N_HUBS)
        .withColumn("blocks", F.array_except(all_blocks, "blocks"))
    )
    return candidates.union(hubs.drop("rank")).select(
        "key",
        "buckets",
        F.col("key").alias("label"),
        F.explode("blocks").alias("tile"),
        F.array().cast("array<long>").alias("settled"),
    )


def _bucket_members(candidates: DataFrame, labels: CountedFrame) -> DataFrame:
    """Return one row per text and shared bucket, with its current component and initial block."""
    return join_lookup(candidates, labels, "key").select(
        "key",
        "weight",
        "family",
        F.coalesce("label", "key").alias("label"),
        F.get("blocks", 0).alias("home"),
        F.explode("buckets").alias("bucket"),
    )


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that span several components and blocks, each with its largest component."""
    aggregations = [
        F.sum("size").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("family").alias("family"),
        F.min("first_home").alias("first_home"),
        F.max("last_home").alias("last_home"),
    ]
    return (
        members.selectExpr("*", "1 as size", "home as first_home", "home as last_home")
        .groupBy("bucket", "label")
        .agg(*aggregations)
        .groupBy("bucket")
        .agg(*aggregations, F.max(F.struct("weight", "label")).alias("top"))
        .selectExpr(
            "*", "top.label as majority", "weight - top.weight as outside_weight"
        )
        .filter("outside_weight > 0 and first_home < last_home")
        .select("bucket", "size", "family", "majority", "outside_weight")
    )


def _component_labels(edges: DataFrame) -> CountedFrame:
    components = connected_components(edges).toDF("key", "label")
    labels = materialize_as_table(components.hint("rebalance"))
    return CountedFrame(labels, labels.count())


def similar_pairs(tile: pa.Table, method: OrderMinHash) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar rows in a tile, as a spanning forest rather than all pairs.

    Two rows are compared if they share one of their ``buckets``, are not connected by their
    ``label`` or an earlier pair, and differ at every position of ``settled``. The shared shingle
    count gives an upper bound on similarity, so only pairs that pass this filter are aligned.
    """
    shingles = method.shingles(tile["text"].combine_chunks())
    lengths = np.array(list(map(len, shingles)))
    encoded = pa.array(
        np.concatenate(list(map(label_occurrences, shingles)))
    ).dictionary_encode()
    all_codes = encoded.indices.to_numpy()
    is_shared = np.bincount(all_codes) > 1
    shared_codes = [
        codes[is_shared[codes]] for codes in np.split(all_codes, lengths.cumsum()[:-1])
    ]
    n_shared = np.array(list(map(len, shared_codes)))
    in_current_row = np.zeros(len(encoded.dictionary), bool)
    labels = (
        tile["label"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    exclusion_keys = np.stack(tile["settled"].to_numpy())

    for row, candidates in enumerate(_earlier_candidates(tile["buckets"].to_pylist())):
        min_matches = method.needed_matches(lengths[row] + lengths)
        can_match = (
            np.minimum(n_shared[row], n_shared[candidates]) >= min_matches[candidates]
        )
        candidates = candidates[
            can_match & (exclusion_keys[candidates] != exclusion_keys[row]).all(axis=1)
        ]
        in_current_row[shared_codes[row]], batch_size = True, _INITIAL_ATTEMPTS
        while len(candidates := candidates[labels[candidates] != labels[row]]):
            batch, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                4 * batch_size,
            )
            batch_codes = np.concatenate(
                [shared_codes[other] for other in batch.tolist()]
            )
            starts = n_shared[batch].cumsum() - n_shared[batch]
            overlap_counts = np.add.reduceat(
                in_current_row[batch_codes], starts, dtype=int
            )
            for other in batch[overlap_counts >= min_matches[batch]]:
                is_disconnected = labels[other] != labels[row]
                if is_disconnected and method.are_similar(
                    shingles[row], shingles[other]
                ):
                    labels[labels == labels[row]] = labels[other]
                    yield row, other
        in_current_row[shared_codes[row]] = False


def _earlier_candidates(buckets: list[list[int]]) -> Iterator[np.ndarray]:
    """For each row, yield the earlier rows in its buckets, by descending shared bucket count."""
    rows_by_bucket = defaultdict(list)
    for row, row_buckets in enumerate(buckets):
        for bucket in row_buckets:
            rows_by_bucket[bucket].append(row)
    members = {bucket: np.array(rows) for bucket, rows in rows_by_bucket.items()}
    for row, row_buckets in enumerate(buckets):
        collisions = np.bincount(
            np.concatenate([members[bucket] for bucket in row_buckets])
        )[:row]
        candidates = np.flatnonzero(collisions)
        yield candidates[np.argsort(-collisions[candidates], kind="stable")]
