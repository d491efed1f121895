"""Distributed training of a deep random forest, written directly to a node table.

The algorithm follows Spark ML: binned features, a Poisson bootstrap per tree, a random feature
subset per node, and splits that maximize variance reduction. But Spark ML shuffles a histogram per
node and partition and holds every node in one process, which does not scale to millions of nodes.
Here only the large nodes in a tree's top levels are split using histograms aggregated across
tasks. The rows of each smaller node are shuffled to one task, which grows and writes its subtree.

The steps use RDDs so that shuffle files can be released as soon as a batch of trees is written.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from cabclock.functions.draws import SEED
from cabclock.models import tree_growth
from cabclock.models.tree_growth import (
    BLOCK_ROWS,
    NODE_DTYPE,
    TO_COUNT,
    TO_GATHER,
    TreeParams,
)
from cabclock.session import run_concurrently

cloudpickle.register_pickle_by_value(tree_growth)

# Maximum number of rows in a subtree grown by a single task.
BRANCH_LIMIT = 50_000

_TREES_PER_BATCH = 25
_ROWS_PER_TASK = 1_500_000
_THRESHOLD_SAMPLE_ROWS = 10_000

_NODE_SCHEMA = (
    "tree_no int, node_no bigint, feature_idx int, threshold double, node_value double,"
    " row_count bigint, gain double"
)

_TopNodesByTree = dict[int, np.ndarray]


def fit_forest_nodes(
    train_df: DataFrame,
    path: str,
    num_trees: int,
    max_depth: int,
    features_per_split: int,
    min_leaf_rows: int = 1,
    max_bins: int = 32,
    bootstrap: bool = True,
    seed: int = SEED,
    branch_limit: int = BRANCH_LIMIT,
) -> DataFrame:
    """Fit a forest on all of ``train_df`` and write its nodes to the new directory ``path``.

    ``train_df`` has an array column ``point`` and a double column ``label``. The result depends on
    its partitioning and row order and on the seed, but not on the cluster or on ``branch_limit``.
    ``max_depth`` must be at least 1.
    """
    spark = train_df.sparkSession
    num_rows = train_df.count()
    sc = spark.sparkContext
    cores = spark.sparkContext.defaultParallelism
    thresholds = _compute_bin_thresholds(train_df, num_rows, max_bins, seed)
    params = TreeParams(
        thresholds,
        max_depth,
        features_per_split,
        min_leaf_rows,
        bootstrap,
        seed % 2**64,
    )

    def write_tree_batch(top_nodes: _TopNodesByTree) -> None:
        broadcast_nodes = sc.broadcast(top_nodes)
        num_shuffle_rows = sum(
            int(top["rows"][top["feature"] == TO_GATHER].sum())
            for top in top_nodes.values()
        )
        keyed_rows = blocks.mapPartitions(
            partial(tree_growth.deal_rows, params, broadcast_nodes)
        )
        rows_by_node = keyed_rows.groupByKey(
            _compute_num_tasks(num_shuffle_rows, cores)
        )
        subtrees = rows_by_node.map(partial(tree_growth.grow_branch, params))
        top_levels = [
            (tree, top[top["feature"] != TO_GATHER].tobytes())
            for tree, top in top_nodes.items()
        ]
        packed_rdd = subtrees.union(sc.parallelize(top_levels, 1))
        packed_df = spark.createDataFrame(packed_rdd, "tree_no int, nodes binary")
        nodes = packed_df.mapInArrow(
            partial(tree_growth.unpack_nodes, params), _NODE_SCHEMA
        )
        nodes.write.parquet(path, mode="append")
        subtrees.cleanShuffleDependencies(blocking=True)
        broadcast_nodes.destroy()

    blocks = _build_blocks(
        train_df,
        params,
        min(_compute_num_tasks(num_rows, cores), math.ceil(num_rows / BLOCK_ROWS)),
    )
    try:
        blocks.count()
        tree_batches = batched(range(num_trees), _TREES_PER_BATCH)
        grow = partial(_grow_top_levels, blocks, params, num_rows, branch_limit)
        for top_nodes in run_concurrently(
            spark, (partial(grow, trees) for trees in tree_batches)
        ):
            write_tree_batch(top_nodes)
    finally:
        blocks.unpersist().cleanShuffleDependencies()
    return spark.read.schema(_NODE_SCHEMA).parquet(path)


def _compute_num_tasks(rows: int, cores: int) -> int:
    return cores * max(math.ceil(rows / _ROWS_PER_TASK / cores), 1)


def _compute_bin_thresholds(
    train_df: DataFrame, rows: int, max_bins: int, seed: int
) -> np.ndarray:
    """Compute approximate equal-frequency bin thresholds with Spark ML's rule and sample size."""
    fraction = min(max(max_bins**2, _THRESHOLD_SAMPLE_ROWS) / rows, 1.0)
    sample = (
        train_df.sample(fraction, seed)
        .select("point")
        .toArrow()["point"]
        .combine_chunks()
    )
    points = sample.flatten().to_numpy().reshape(len(sample), -1)
    thresholds = np.full((points.shape[1], max_bins), np.inf)
    for bounds, column in zip(thresholds, points.T):
        values, counts = np.unique(column, return_counts=True)
        midranks = counts.cumsum() - counts / 2
        splits = []
        for lower, upper, midrank in zip(values, values[1:], midranks[1:]):
            if (
                len(values) <= max_bins
                or midrank > (len(splits) + 1) * len(column) / max_bins
            ):
                splits.append((lower + upper) / 2)
        bounds[: len(splits)] = splits
    return thresholds


def _build_blocks(train_df: DataFrame, recipe: TreeParams, num_tasks: int) -> RDD:
    indexed_df = train_df.withColumn("row_no", monotonically_increasing_id())
    packed_df = indexed_df.mapInArrow(
        partial(tree_growth.pack_blocks, recipe),
        "number bigint, bins binary, labels binary",
    )
    blocks = packed_df.repartition(num_tasks).rdd.map(
        partial(tree_growth.unpack_block, recipe)
    )
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _grow_top_levels(
    blocks: RDD, recipe: TreeParams, rows: int, branch_limit: int, trees: Sequence[int]
) -> _TopNodesByTree:
    """Split the large nodes, one level per pass, and mark the others ``TO_GATHER``."""
    top_nodes = {
        tree: np.array([(1, rows, 0, 0, TO_COUNT, 0)], NODE_DTYPE) for tree in trees
    }
    num_tasks = blocks.getNumPartitions()
    histogram_cells = num_tasks * recipe.features_per_split * recipe.thresholds.shape[1]
    for remaining_depth in range(recipe.max_depth, 0, -1):
        # Near the leaves, shuffling a subtree's histograms is cheaper than shuffling its rows.
        row_limit = min(branch_limit, histogram_cells * 2**remaining_depth)
        for top in top_nodes.values():
            top["feature"][
                (top["feature"] == TO_COUNT) & (top["rows"] <= row_limit)
            ] = TO_GATHER
        active_trees = {
            tree: top for tree, top in top_nodes.items() if TO_COUNT in top["feature"]
        }
        if not active_trees:
            break
        broadcast_nodes = blocks.context.broadcast(active_trees)
        histograms = blocks.mapPartitions(
            partial(tree_growth.count_nodes, recipe, broadcast_nodes)
        )
        merged_histograms = histograms.reduceByKey(
            np.add, min(num_tasks, len(active_trees))
        )
        splits = merged_histograms.map(
            partial(tree_growth.split_counted, recipe, broadcast_nodes)
        )
        for tree, parents, children in splits.collect():
            top_nodes[tree][top_nodes[tree]["feature"] == TO_COUNT] = parents
            top_nodes[tree] = np.concatenate([top_nodes[tree], children])
        splits.cleanShuffleDependencies()
        broadcast_nodes.destroy()
    return top_nodes
