"""Executor-side training functions that ``growing`` uses to fit a forest.

This module is pickled by value and sent to the executors, so it imports nothing from the package.
A block is a tuple of a block ID, a matrix of bin indices (rows by features) and the rows' labels.
``crowns`` is a broadcast mapping from each tree's number to the nodes in its top levels, stored
as a ``NODE_DTYPE`` array sorted by node number.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 32_768

NODE_DTYPE = np.dtype(
    {
        "names": "no rows value gain feature bin".split(),
        "formats": "i8 i8 f8 f8 i4 i4".split(),
    }
)
# Sentinel ``feature`` values for unsplit nodes: leaf, pending histograms, or pending row shuffle.
LEAF, TO_COUNT, TO_GATHER = -1, -2, -3

# Poisson(1) CDF scaled to 2**16, used to map 16-bit random integers to bootstrap weights.
_POISSON_CDF = (
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(9)])
    .round()
    .astype(int)
)


class TreeParams(NamedTuple):
    """Training parameters. ``thresholds`` has one row of bin upper bounds per feature."""

    thresholds: np.ndarray
    max_depth: int
    features_per_split: int
    min_leaf_rows: int
    bootstrap: bool
    seed: int


def pack_blocks(recipe, batches):
    """Bin the features and pack the rows into blocks, independently of the Arrow batch size."""

    def pack_block(rows):
        points = (
            rows["point"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        bins = np.column_stack(list(map(np.searchsorted, recipe.thresholds, points.T)))
        arrays = bins.astype(_get_bin_dtype(recipe)), rows["label"].to_numpy()
        columns = [rows["row_no"][0].as_py()], *([array.tobytes()] for array in arrays)
        return pa.record_batch(dict(zip(("number", "bins", "labels"), columns)))

    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        while len(rows) >= BLOCK_ROWS:
            yield pack_block(rows[:BLOCK_ROWS])
            rows = rows[BLOCK_ROWS:]
        buffered = rows.to_batches() if len(rows) else []
    if buffered:
        yield pack_block(pa.Table.from_batches(buffered))


def unpack_block(recipe, row):
    labels = np.frombuffer(row.labels)
    return (
        row.number,
        np.frombuffer(row.bins, _get_bin_dtype(recipe)).reshape(len(labels), -1),
        labels,
    )


def count_nodes(recipe, crowns, blocks):
    """Yield this partition's histograms for the ``TO_COUNT`` nodes of each tree."""
    blocks = list(blocks)
    for tree, nodes in crowns.value.items():
        features = _sample_features(
            recipe, tree, nodes["no"][nodes["feature"] == TO_COUNT]
        )
        hist = _empty_histograms(recipe, features)
        for bins, labels, row_idx, weights, slot in _iter_node_samples(
            recipe, tree, nodes, TO_COUNT, blocks
        ):
            weights = weights.astype(float)
            weighted_y = weights * labels.take(row_idx)
            _update_histograms(
                hist, features, bins, row_idx * bins.shape[1], slot, weights, weighted_y
            )
        yield tree, hist


def split_counted(recipe, crowns, counted):
    tree, hist = counted
    nodes = crowns.value[tree]
    node_ids = nodes["no"][nodes["feature"] == TO_COUNT]
    return tree, *_split(
        recipe, node_ids, _sample_features(recipe, tree, node_ids), hist
    )


def deal_rows(recipe, crowns, blocks):
    """Yield this partition's rows for each ``TO_GATHER`` node, keyed by tree and node number."""
    blocks = list(blocks)
    for tree, nodes in crowns.value.items():
        node_ids = nodes["no"][nodes["feature"] == TO_GATHER]
        if not blocks or not len(node_ids):
            continue
        samples = _iter_node_samples(recipe, tree, nodes, TO_GATHER, blocks)
        chunks = (
            (b.take(row_idx, 0), y.take(row_idx), *rest)
            for b, y, row_idx, *rest in samples
        )
        *columns, slot = map(np.concatenate, zip(*chunks))
        order = slot.astype(np.min_scalar_type(len(node_ids))).argsort(kind="stable")
        for node_id, rows in zip(
            node_ids.tolist(), np.split(order, np.bincount(slot).cumsum())
        ):
            if len(rows):
                yield (tree, node_id), [column.take(rows, 0) for column in columns]


def grow_branch(recipe, gathered):
    """Grow the subtree rooted at a node from the rows that reach it."""
    (tree, root_id), chunks = gathered
    bins, labels, weights = map(np.concatenate, zip(*chunks))
    # Sum in a fixed order so that floating-point rounding breaks ties deterministically.
    order = (weighted_y := weights * labels).argsort()
    bins, weights, weighted_y = (
        bins.take(order, 0),
        weights[order].astype(float),
        weighted_y[order],
    )
    offsets, slot = np.arange(0, bins.size, bins.shape[1]), np.zeros(len(bins), np.intp)
    node_ids, subtree = np.array([root_id]), []
    while len(node_ids):
        features = _sample_features(recipe, tree, node_ids)
        hist = _empty_histograms(recipe, features)
        _update_histograms(hist, features, bins, offsets, slot, weights, weighted_y)
        parents, children = _split(recipe, node_ids, features, hist)
        is_active = children["feature"] != LEAF
        subtree += [parents, children[~is_active]]
        node_ids = children["no"][is_active]
        slots = np.full(2 * len(parents), -1)
        slots[(parents["feature"] >= 0).repeat(2)] = np.where(
            is_active, is_active.cumsum() - 1, -1
        )
        slot = slots.take(2 * slot + _goes_right(parents, bins, offsets, slot))
        active_idx = np.flatnonzero(slot >= 0)
        offsets, slot, weights, weighted_y = (
            a.take(active_idx) for a in (offsets, slot, weights, weighted_y)
        )
    return tree, np.concatenate(subtree).tobytes()


def unpack_nodes(recipe, batches):
    """Deserialize ``NODE_DTYPE`` arrays into node table rows."""
    for batch in batches:
        chunks = [
            np.frombuffer(chunk, NODE_DTYPE) for chunk in batch["nodes"].to_pylist()
        ]
        nodes = np.concatenate(chunks)
        is_leaf = nodes["feature"] < 0
        thresholds = recipe.thresholds[nodes["feature"].clip(0), nodes["bin"]]
        columns = {
            "tree_no": batch["tree_no"].to_numpy().repeat(list(map(len, chunks))),
            "node_no": nodes["no"],
            "feature_idx": pa.array(nodes["feature"], mask=is_leaf),
            "threshold": pa.array(thresholds, mask=is_leaf),
            "node_value": nodes["value"],
            "row_count": nodes["rows"],
            "gain": pa.array(nodes["gain"], mask=is_leaf),
        }
        yield pa.record_batch(columns)


def _get_bin_dtype(recipe):
    return np.min_scalar_type(recipe.thresholds.shape[1] - 1)


def _iter_node_samples(recipe, tree, nodes, state, blocks):
    """Yield, per block, the tree's sampled rows that reach a node in ``state``.

    A row's ``slot`` is the index of its node among the nodes in that state.
    """
    in_state = nodes["feature"] == state
    slots = np.where(in_state, in_state.cumsum() - 1, -1)
    left_idx = nodes["no"].searchsorted(2 * nodes["no"])
    first_child = np.where(nodes["feature"] >= 0, left_idx, np.arange(len(nodes)))
    weight_lookup = np.arange(len(_POISSON_CDF), dtype=np.uint8).repeat(
        np.diff(_POISSON_CDF, prepend=0)
    )
    for block_id, bins, labels in blocks:
        weights = np.ones(len(labels), np.uint8)
        if recipe.bootstrap:
            rng = np.random.default_rng([recipe.seed, tree, block_id + 1])
            weights = weight_lookup.take(
                rng.integers(2**16, size=len(labels), dtype=np.uint16)
            )
        row_idx = np.flatnonzero(weights > 0)
        offsets = row_idx * bins.shape[1]
        node = np.zeros(len(row_idx), np.intp)
        for _ in range(int(nodes["no"][in_state][-1]).bit_length() - 1):
            node = first_child.take(node) + _goes_right(nodes, bins, offsets, node)
        slot = slots.take(node)
        if not (has_slot := slot >= 0).all():
            row_idx = row_idx.compress(has_slot)
            slot = slot.compress(has_slot)
        yield bins, labels, row_idx, weights.take(row_idx), slot


def _goes_right(nodes, bins, offsets, at):
    feature = nodes["feature"].astype(np.intp)
    split_bin = np.where(feature >= 0, nodes["bin"], -1).astype(bins.dtype)
    return bins.take(offsets + np.maximum(feature, 0).take(at)) > split_bin.take(at)


def _sample_features(recipe, tree, node_ids):
    """Sample each node's features by hashing its number, so every task gets the same subset."""
    rng = np.random.default_rng([recipe.seed, tree])
    salts = rng.integers(2**64, size=len(recipe.thresholds), dtype=np.uint64)
    hashes = node_ids.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + salts
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return hashes.argsort(axis=1)[:, : recipe.features_per_split]


def _empty_histograms(recipe, features):
    """Allocate histograms of row counts and label sums by node, candidate feature and bin."""
    return np.zeros((2, *features.shape, recipe.thresholds.shape[1]))


def _update_histograms(hist, features, bins, offsets, slot, weights, weighted_y):
    (counts, label_sums), first_cell = hist.reshape(2, -1), slot * hist[0, 0].size
    for candidate, feature in enumerate(features.T):
        cell = first_cell + bins.take(offsets + feature.take(slot))
        np.add.at(counts[candidate * hist.shape[-1] :], cell, weights)
        np.add.at(label_sums[candidate * hist.shape[-1] :], cell, weighted_y)


def _split(recipe, node_ids, features, hist):
    """Split each node for the largest variance reduction, if any. Return (parents, children)."""
    left_rows, left_sum = hist.cumsum(axis=-1, out=hist)
    rows = left_rows[..., -1:]
    label_sum = left_sum[..., -1:]
    right_rows = rows - left_rows
    gain = (left_sum - left_rows * (label_sum / rows)) ** 2 / np.maximum(
        left_rows * right_rows, 1
    )
    gain *= np.minimum(left_rows, right_rows) >= recipe.min_leaf_rows
    candidate, split_bin = np.divmod(
        gain.reshape(len(node_ids), -1).argmax(axis=1), hist.shape[-1]
    )

    parents = np.zeros(len(node_ids), NODE_DTYPE)
    parents["no"], parents["rows"], parents["feature"] = node_ids, rows[:, 0, 0], LEAF
    parents["value"] = label_sum[:, 0, 0] / rows[:, 0, 0]
    parents["gain"], parents["bin"] = (
        gain[np.arange(len(node_ids)), candidate, split_bin],
        split_bin,
    )
    # Use a tolerance: identical labels can still produce a tiny gain from rounding error.
    split_idx = np.flatnonzero(parents["gain"] > (1e-10 * parents["value"]) ** 2)
    best = split_idx, candidate[split_idx], split_bin[split_idx]
    parents["feature"][split_idx] = features[best[:2]]

    children = np.zeros((len(split_idx), 2), NODE_DTYPE)
    children["no"] = 2 * node_ids[split_idx, None] + [0, 1]
    children["rows"] = np.column_stack([left_rows[best], right_rows[best]])
    child_sums = np.column_stack(
        [left_sum[best], label_sum[split_idx, candidate[split_idx], 0] - left_sum[best]]
    )
    children["value"] = child_sums / children["rows"]
    has_enough_rows = children["rows"] >= 2 * recipe.min_leaf_rows
    is_active = has_enough_rows & (children["no"] < 2**recipe.max_depth)
    children["feature"] = np.where(is_active, TO_COUNT, LEAF)
    return parents, children.ravel()
