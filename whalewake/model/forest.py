"""Distributed isolation forest sampling, training and scoring, which MLlib does not provide."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewake.model.trees import PackedForest, grow_tree
from whalewake.runtime import CountedFrame
from whalewake.schemas import FOREST
from whalewake.settings import ModelSettings


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted forest, one row per tree. Its size is bounded by the settings, not data volume."""

    trees: pa.Table
    sample_size: int

    def score(self, scaled_features: Sequence[Column]) -> Column:
        """Return the anomaly score (lower is more anomalous), or null if any feature is null.

        The forest is broadcast and rows are scored in Arrow batches without a shuffle.
        """
        broadcast_arrays = self._arrays

        @F.arrow_udf("double")
        def isolation_score(*values: pa.Array) -> pa.Array:
            points = np.column_stack(
                [value.to_numpy(zero_copy_only=False) for value in values]
            )
            is_valid = ~np.isnan(points).any(axis=1)
            scores = np.zeros(len(points))
            scores[is_valid] = PackedForest(**broadcast_arrays.value).score(
                points[is_valid]
            )
            return pa.array(scores, mask=~is_valid)

        return isolation_score(*scaled_features)

    @cached_property
    def _arrays(self) -> Broadcast:
        packed = PackedForest.from_trees(
            self.trees.sort_by("tree_id")["nodes"], self.sample_size
        )
        return SparkSession.active().sparkContext.broadcast(vars(packed))


def grow_trees(points: CountedFrame, settings: ModelSettings) -> DataFrame:
    """Fit each tree on an independent uniform sample of wallets and return one row per tree.

    ``points`` holds ``wallet_address`` and the scaled features. Bernoulli sampling selects a few
    hundred candidates per tree, and each tree keeps those with the lowest ``draw``. All draws are
    hashes of the seed, address and tree ID, so the forest is independent of row order and
    partitioning. The shuffle size does not grow with the number of wallets.
    """
    sample_size = min(settings.sample_size, points.size)
    seed = settings.seed
    features = [name for name in points.frame.columns if name != "wallet_address"]
    # By the Chernoff bound, the probability that a tree has too few candidates is below 1e-20.
    sample_fraction = (sample_size + 10 * math.sqrt(sample_size) + 100) / max(
        points.size, 1
    )

    def fit_tree(candidates: pa.Table) -> pa.Table:
        tree_id = candidates["tree_id"][0].as_py()
        sample = candidates.sort_by(
            [(name, "ascending") for name in ("draw", *features)]
        )[:sample_size]
        matrix = np.column_stack([sample[name].to_numpy() for name in features])
        nodes = grow_tree(matrix, np.random.default_rng([seed, tree_id]))
        return pa.table(
            {
                "tree_id": [tree_id],
                "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
            }
        )

    num_partitions = min(
        settings.trees, points.frame.sparkSession.sparkContext.defaultParallelism
    )
    wallets = points.frame.withColumn(
        "wallet", F.xxhash64(F.lit(seed), "wallet_address")
    )
    return (
        sample_candidate_trees(wallets, settings.trees, sample_fraction)
        .select("tree_id", F.xxhash64("wallet", "tree_id").alias("draw"), *features)
        .repartition(num_partitions, "tree_id")
        .groupBy("tree_id")
        .applyInArrow(fit_tree, FOREST)
    )


def sample_candidate_trees(wallets: DataFrame, trees: int, chance: float) -> DataFrame:
    """Pair each hashed ``wallet`` with each ``tree_id`` independently, with probability ``chance``.

    A wallet's first tree ID follows a geometric distribution and is sampled directly. On a large
    table this filters out nearly all wallets with a single hash; only the remaining wallets need
    a draw per tree.
    """

    def hash_to_uniform(*inputs: Column | str) -> Column:
        return (F.shiftrightunsigned(F.xxhash64("wallet", *inputs), 11) + 1) / 2.0**53

    log_skip_prob = math.log1p(-chance) if chance < 1 else -math.inf
    first_tree = F.col("first_tree")
    last_tree = F.lit(trees - 1)
    return (
        wallets.withColumn(
            "first_tree",
            F.floor(F.log(hash_to_uniform(F.lit("first"))) / log_skip_prob),
        )
        .filter(first_tree <= last_tree)
        .withColumn(
            "tree_id", F.explode(F.sequence(F.least(first_tree, last_tree), last_tree))
        )
        .filter(
            (F.col("tree_id") == first_tree)
            | (hash_to_uniform("tree_id", F.lit("later")) <= chance)
        )
        .drop("first_tree")
    )


def forest_nodes(trees: DataFrame) -> DataFrame:
    """Explode the trees into one row per node."""
    return trees.select("*", F.inline("nodes")).drop("nodes")
