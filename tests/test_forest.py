"""Tests for isolation forest training and scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same, physical_plan
from whalewake.model.fitting import isolation_forest_nodes
from whalewake.model.forest import sample_candidate_trees, forest_nodes, grow_trees
from whalewake.model.trees import PackedForest, expected_path_length, grow_tree
from whalewake.operators.features import wallet_features
from whalewake.plans.training import isolation_forest_fit
from whalewake.runtime import CountedFrame
from whalewake.settings import ModelSettings
from whalewake.sources.tables import read_table


def node(node_id, n_samples, feature=None, split=None):
    return {
        "node_id": node_id,
        "feature": feature,
        "split_value": split,
        "n_samples": n_samples,
    }


def test_expected_path_lengths():
    lengths = expected_path_length(np.array([1, 2, 3, 256]))
    assert lengths == pytest.approx([0, 1, 1.207392, 10.244771], abs=1e-6)


def test_small_forest_scores_match_hand_computed_values():
    unbalanced = [
        node(1, 4, 0, 5.0),
        node(2, 3, 1, 0.0),
        node(3, 1),
        node(4, 2),
        node(5, 1),
    ]
    leaf = [node(1, 4)]
    forest = PackedForest.from_trees(
        pa.chunked_array([[unbalanced[::-1], leaf]]), sample_size=4
    )
    avg_length = 2 * (math.log(3) + 0.5772156649) - 1.5
    points = np.array([[5.0, 0.0], [5.0, 0.1], [5.1, 0.0]])
    expected = [
        -(2 ** (-(length + avg_length) / 2 / avg_length)) for length in (2 + 1, 2, 1)
    ]
    assert forest.score(points) == pytest.approx(expected, rel=1e-12)
    assert forest.score(points[:0]).size == 0


COORDINATES = st.sampled_from(
    [0.0, 1.0, math.nextafter(1.0, 2.0), -3.5, 1e300]
) | st.floats(-9, 9)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(COORDINATES, COORDINATES), min_size=2, max_size=40),
    st.integers(0, 99),
)
def test_tree_partitions_points_up_to_max_depth(rows, seed):
    nodes = grow_tree(np.array(rows), np.random.default_rng(seed)).to_pylist()
    unvisited = {entry["node_id"]: entry for entry in nodes}

    def visit(node_id, points):
        entry = unvisited.pop(node_id)
        assert entry["n_samples"] == len(points) > 0
        at_max_depth = node_id.bit_length() - 1 == math.ceil(math.log2(len(rows)))
        is_leaf = at_max_depth or len(set(points)) == 1
        assert (entry["feature"] is None) == (entry["split_value"] is None) == is_leaf
        if not is_leaf:
            feature = entry["feature"]
            split = entry["split_value"]
            visit(2 * node_id, [point for point in points if point[feature] <= split])
            visit(
                2 * node_id + 1, [point for point in points if point[feature] > split]
            )

    visit(1, rows)
    assert not unvisited


def test_each_tree_uses_independent_uniform_sample(spark):
    wallets = spark.range(20_000).selectExpr(
        "string(id) wallet_address", "double(id < 5000) early"
    )
    nodes = forest_nodes(
        grow_trees(CountedFrame(wallets, 20_000), ModelSettings())
    ).toPandas()
    assert list(nodes.n_samples[nodes.node_id == 1]) == [256] * 200
    early_per_tree = nodes.n_samples[nodes.node_id == 3]
    assert early_per_tree.mean() == pytest.approx(256 / 4, abs=2)
    assert early_per_tree.std() == pytest.approx(math.sqrt(256 * 3 / 16), rel=0.2)


def test_candidates_are_prefiltered_before_per_tree_sampling(spark):
    wallets = spark.range(2_000_000).selectExpr("xxhash64(id) as wallet")
    candidates = sample_candidate_trees(wallets, trees=200, chance=1e-4)
    plan = physical_plan(candidates)
    assert "Filter" in plan[plan.index("Generate") :]
    counts_per_tree = np.bincount(candidates.toArrow()["tree_id"])
    assert (len(counts_per_tree), counts_per_tree.mean()) == (
        200,
        pytest.approx(200, abs=4),
    )
    assert counts_per_tree.std() == pytest.approx(math.sqrt(200), rel=0.2)


def test_forest_depends_on_seed_but_not_row_order(spark, medium_dir):
    forest = isolation_forest_fit(spark, medium_dir).toArrow()
    reordered = read_table(spark, medium_dir, "transfers").orderBy("transaction_hash")
    wallets = CountedFrame.of(wallet_features(reordered).repartition(5))
    assert set(forest["tree_id"].to_pylist()) == set(range(200))
    assert_same(isolation_forest_nodes(wallets), forest)
    reseeded = isolation_forest_nodes(wallets, ModelSettings(seed=43)).toArrow()
    assert set(reseeded["split_value"].to_pylist()) != set(
        forest["split_value"].to_pylist()
    )
