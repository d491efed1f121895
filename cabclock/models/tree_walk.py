"""Vectorized tree traversal for scoring one Arrow batch at a time.

This module is pickled by value and sent to the executors, so it imports nothing from the package.
``points`` is a matrix with one row per input row and one column per feature. Every scoring kernel
returns sums over the trees, so that results from separate batches of trees can be added up.
"""

import numpy as np
import pyarrow as pa

HOURS = 24


def _traverse_levels(tree, points):
    """Yield every row's node index, level by level. A leaf is its own first child."""
    values = points.ravel()
    offsets = np.arange(0, values.size, points.shape[1])
    node = np.zeros(len(points), np.intp)
    yield node
    for _ in range(tree.depth):
        value = values.take(offsets + tree.feature.take(node))
        node = tree.first_child.take(node) + (value > tree.threshold.take(node))
        yield node


def leaf_sums(trees, points):
    """Sum each row's leaf values over the trees. Rows with a non-finite feature get NaN."""
    is_valid = np.isfinite(points).all(axis=1)
    points, total = points[is_valid], 0.0
    for tree in trees:
        *_, leaf = _traverse_levels(tree, points)
        total = total + tree.value.take(leaf)
    sums = np.full(len(is_valid), np.nan)
    sums[is_valid] = total
    return sums


def variant_sums(trees, points, variants):
    """Compute ``leaf_sums`` per variant, a list of the ``points`` columns to use as features."""
    return np.column_stack(
        [leaf_sums(trees, points[:, columns]) for columns in variants]
    )


def pruned_sums(trees, points, settings):
    """Compute ``leaf_sums`` per (n, depth) setting, using the first n trees cut to that depth."""
    sums = np.zeros((len(settings), len(points)))
    for tree in trees:
        path = list(_traverse_levels(tree, points))
        for total, (num_trees, max_depth) in zip(sums, settings):
            if tree.number < num_trees:
                total += tree.value.take(path[min(max_depth, tree.depth)])
    return sums.T


def credit_sums(trees, points):
    """Sum each feature's contributions: the changes in node value at splits on that feature."""
    sums = np.zeros(points.size)
    offsets = np.arange(0, points.size, points.shape[1])
    for tree in trees:
        path = list(_traverse_levels(tree, points))
        for parent, child in zip(path, path[1:]):
            delta = tree.value.take(child) - tree.value.take(parent)
            sums[offsets + tree.feature.take(parent)] += delta
    return sums.reshape(points.shape)


def hourly_sums(trees, points, hour_feature):
    """Compute ``leaf_sums`` for all hours in one traversal, taking both branches at hour splits."""
    values = points.ravel()
    sums = np.zeros(len(points) * HOURS)
    for tree in trees:
        is_hour_split = (tree.feature == hour_feature) & np.isfinite(tree.threshold)
        threshold = np.where(is_hour_split, np.inf, tree.threshold)
        offsets = np.arange(0, values.size, points.shape[1])
        node = np.zeros(len(points), np.intp)
        for _ in range(tree.depth):
            value = values.take(offsets + tree.feature.take(node))
            child = tree.first_child.take(node) + (value > threshold.take(node))
            path_idx = np.arange(len(node)).repeat(1 + is_hour_split.take(node))
            offsets = offsets.take(path_idx)
            node = child.take(path_idx)
            node[1:] += path_idx[1:] == path_idx[:-1]
        sums += tree.value.take(node).repeat(
            _count_hours_per_node(tree, is_hour_split).take(node)
        )
    return sums.reshape(-1, HOURS)


def _count_hours_per_node(tree, is_hour_split):
    """Count, for each node, the hours of the day that satisfy its ancestors' hour splits."""
    start = np.zeros(len(is_hour_split))
    end = np.full(len(is_hour_split), float(HOURS))
    parent = np.flatnonzero(np.isfinite(tree.threshold))
    left = tree.first_child[parent]
    splits_on_hour = is_hour_split[parent]
    for _ in range(tree.depth):
        low, high = start[parent], end[parent]
        boundary = np.clip(np.floor(tree.threshold[parent]) + 1, low, high)
        start[left], end[left] = low, np.where(splits_on_hour, boundary, high)
        start[left + 1], end[left + 1] = np.where(splits_on_hour, boundary, low), high
    return (end - start).astype(np.intp)


def to_feature_matrix(columns):
    """Convert numeric Arrow columns to a matrix of doubles, mapping null to NaN."""
    doubles = (column.cast(pa.float64(), safe=False) for column in columns)
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in doubles]
    )


def to_arrow_array(sums):
    """Convert a vector to Arrow doubles or a matrix to lists of doubles, mapping NaN to null."""
    values = pa.array(sums.ravel(), mask=np.isnan(sums).ravel())
    if sums.ndim == 1:
        return values
    return pa.ListArray.from_arrays(
        np.arange(0, sums.size + 1, sums.shape[1], np.int32), values
    )
