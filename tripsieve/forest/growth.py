"""Grow a few isolation trees from their samples. This runs inside a task."""

import math

import numpy as np
import pyarrow as pa

_FLOAT64_MAX = np.finfo(np.float64).max


def build_trees(
    samples: np.ndarray, first_tree_no: int, rng: np.random.Generator
) -> pa.Table:
    """The nodes of one tree per sample, given an array of shape (trees, rows, features).

    All trees grow together, one level at a time, with the rows of each node kept side by side.
    A node splits a random one of its varying features at a random point of that feature's range.
    """
    trees, size, width = samples.shape
    points = samples.reshape(-1, width).clip(-_FLOAT64_MAX, _FLOAT64_MAX)
    tree_no = np.arange(trees) + first_tree_no
    node_no = np.ones(trees, np.int64)
    node_size = np.full(trees, size)
    depth_limit = math.ceil(math.log2(size))
    levels = []
    while len(node_no):
        depth = len(levels)
        nodes = np.arange(len(node_no))
        starts = node_size.cumsum() - node_size
        low = np.minimum.reduceat(points, starts)
        high = np.maximum.reduceat(points, starts)
        feature_no = np.where(low < high, rng.random(low.shape), -1).argmax(axis=1)
        low = low[nodes, feature_no]
        high = high[nodes, feature_no]
        is_leaf = (low == high) | (depth == depth_limit)
        # Halving keeps the widest range finite, and staying below the greatest value leaves a row on each side.
        split = np.clip(
            2 * rng.uniform(low / 2, high / 2), low, np.nextafter(high, low)
        )
        levels.append(
            pa.table(
                {
                    "tree_no": tree_no,
                    "node_no": node_no,
                    "node_depth": np.full(len(nodes), depth, np.int32),
                    "node_size": node_size.astype(np.int32),
                    "feature_no": pa.array(feature_no.astype(np.int32), mask=is_leaf),
                    "split_value": pa.array(split, mask=is_leaf),
                }
            )
        )
        parents = nodes[~is_leaf]
        points = points[np.repeat(~is_leaf, node_size)]
        parent = np.repeat(np.arange(len(parents)), node_size[parents])
        goes_right = (
            points[np.arange(len(points)), feature_no[parents][parent]]
            > split[parents][parent]
        )
        child = 2 * parent + goes_right
        points = points[child.argsort(kind="stable")]
        node_size = np.bincount(child)
        tree_no = np.repeat(tree_no[parents], 2)
        node_no = (2 * node_no[parents, None] + [0, 1]).ravel()
    return pa.concat_tables(levels).combine_chunks()
