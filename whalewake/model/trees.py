"""NumPy routines for the isolation forest: single-tree construction and batch scoring.

Follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). A tree's root is node 1, and node i
has left child 2i (values at or below its split) and right child 2i + 1.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_EULER_GAMMA = 0.5772156649


def depth_limit(sample_size: int) -> int:
    """Return the maximum tree depth: ceil(log2(sample_size))."""
    return (sample_size - 1).bit_length()


def expected_path_length(sizes: np.ndarray) -> np.ndarray:
    """Return the mean number of random splits needed to isolate a point, for each sample size."""
    n_minus_one = np.maximum(sizes - 1.0, 1.0)
    estimate = 2 * (np.log(n_minus_one) + _EULER_GAMMA) - 2 * n_minus_one / (
        n_minus_one + 1
    )
    return np.where(sizes <= 2, sizes - 1.0, estimate)


def grow_tree(points: np.ndarray, rng: np.random.Generator) -> pa.StructArray:
    """Build a tree level by level using random splits, and return its nodes in ID order."""
    max_depth = depth_limit(len(points))
    point_nodes = np.ones(len(points), np.int32)
    levels = []
    while len(points):
        sort_order = np.argsort(point_nodes, kind="stable")
        points = points[sort_order]
        point_nodes = point_nodes[sort_order]
        nodes, starts, node_index, sizes = np.unique(
            point_nodes, return_index=True, return_inverse=True, return_counts=True
        )
        mins, maxs = np.minimum.reduceat(points, starts), np.maximum.reduceat(
            points, starts
        )
        can_split = (mins < maxs) & (len(levels) < max_depth)
        is_leaf = ~can_split.any(axis=1)
        feature = np.where(can_split, rng.random(can_split.shape), -1).argmax(axis=1)
        low, high = (bound[np.arange(len(nodes)), feature] for bound in (mins, maxs))
        # Clamp the split below the maximum so that rounding cannot leave one child empty.
        split = np.minimum(rng.uniform(low, high), np.nextafter(high, low))
        levels.append((nodes, feature, split, sizes, is_leaf))

        goes_right = (
            points[np.arange(len(points)), feature[node_index]] > split[node_index]
        )
        is_active = ~is_leaf[node_index]
        points = points[is_active]
        point_nodes = (2 * point_nodes + goes_right)[is_active]

    nodes, feature, split, sizes, is_leaf = map(
        np.concatenate, zip(*levels, strict=True)
    )
    fields = {
        "node_id": pa.array(nodes, pa.int32()),
        "feature": pa.array(feature, pa.int32(), mask=is_leaf),
        "split_value": pa.array(split, pa.float64(), mask=is_leaf),
        "n_samples": pa.array(sizes, pa.int32()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class PackedForest:
    """A forest stored as dense arrays, one row per tree, with all paths padded to the same depth.

    Splits at and below a leaf are infinite, so traversal follows left children to the last level,
    where the leaf's path length is stored.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    typical_length: float

    @classmethod
    def from_trees(cls, trees: pa.ChunkedArray, sample_size: int) -> Self:
        """Build a packed forest from an Arrow column with one list of nodes per tree."""
        nodes = pc.list_flatten(trees).combine_chunks()
        tree_index = pc.list_parent_indices(trees).to_numpy()
        node_id, feature, split, n_samples = (
            nodes.field(name).to_numpy(zero_copy_only=False)
            for name in ("node_id", "feature", "split_value", "n_samples")
        )
        depth = np.log2(node_id).astype(int)
        max_depth, is_leaf = depth.max(), np.isnan(split)
        shape = (len(trees), 1 << max_depth)
        features = np.zeros(shape, np.int8)
        splits = np.full(shape, np.inf)
        features[tree_index[~is_leaf], node_id[~is_leaf]] = feature[~is_leaf]
        splits[tree_index[~is_leaf], node_id[~is_leaf]] = split[~is_leaf]
        path_lengths = np.zeros(shape)
        slot = (node_id << (max_depth - depth)) - (1 << max_depth)
        path_lengths[tree_index[is_leaf], slot[is_leaf]] = (
            depth + expected_path_length(n_samples)
        )[is_leaf]
        expected_length = float(expected_path_length(np.array(sample_size)))
        return cls(features, splits, path_lengths, expected_length)

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from -1 to 0. Each is independent of the rest of the batch."""
        tree_count, width = self.splits.shape
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total_path_length = np.zeros(len(points))
        for tree_index in range(tree_count):
            features = self.features[tree_index].astype(np.intp)
            splits = self.splits[tree_index]
            node = np.ones(len(points), np.intp)
            for _ in range(width.bit_length() - 1):
                node += node + (
                    values.take(row_offsets + features.take(node)) > splits.take(node)
                )
            total_path_length += self.path_lengths[tree_index].take(node - width)
        return -np.exp2(-total_path_length / tree_count / self.typical_length)
