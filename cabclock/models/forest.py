"""Scoring DataFrames with a forest that is stored as a table of tree nodes."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, zip_with

from cabclock.models import tree_walk
from cabclock.schemas import FEATURES
from cabclock.sources.scratch import materialize

cloudpickle.register_pickle_by_value(tree_walk)

# Maximum number of nodes per broadcast: 128 MB, at 32 bytes each.
NODE_LIMIT = 4_000_000


class Forest:
    """A regression forest. Scoring appends a column without shuffling the input.

    Node 1 is a tree's root. A row goes from node n to 2n if its feature is at most the threshold,
    else to 2n + 1, and stops where the feature, the threshold or that child is missing. The
    prediction is the final ``node_value``, averaged over all trees.

    A forest within ``node_limit`` is broadcast once. A larger one is applied in batches of trees.

    Flatten the array columns with ``posexplode_outer``. For a plain explode Spark adds a filter for
    empty arrays, and runs the scoring UDF a second time to evaluate it.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Sequence[str] = FEATURES,
        node_limit: int = NODE_LIMIT,
    ):
        self.nodes = nodes
        self.features = tuple(features)
        self.node_limit = node_limit

    @classmethod
    def named(cls, saved_nodes: DataFrame, model_name: str) -> "Forest":
        """Select a model by name from a node table that holds several."""
        return cls(
            saved_nodes.filter(col("model_name") == model_name).drop("model_name")
        )

    def load(self) -> "Forest":
        """Load the trees eagerly instead of on the first scoring call."""
        _ = self._whole
        return self

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null unless all features are finite."""
        return self._average(
            df, output_col, tree_walk.leaf_sums, self._inputs(), "double"
        )

    def predict_variants(
        self, df: DataFrame, variants: Sequence[Mapping[str, Column]], output_col: str
    ) -> DataFrame:
        """Add an array with one prediction per variant, each of which overrides some features."""
        inputs = self._inputs()
        layouts = []
        for variant in variants:
            layout = list(range(len(self.features)))
            for position, feature in enumerate(self.features):
                if feature in variant:
                    layout[position] = len(inputs)
                    inputs.append(variant[feature])
            layouts.append(layout)
        return self._average(
            df, output_col, partial(tree_walk.variant_sums, variants=layouts), inputs
        )

    def predict_every_hour(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of predictions for hours 0 to 23. The other features must be finite."""
        kernel = partial(
            tree_walk.hourly_sums, hour_feature=self.features.index("hour_of_day")
        )
        return self._average(df, output_col, kernel, self._inputs(hour_of_day=lit(0)))

    def predict_pruned(
        self, df: DataFrame, settings: Sequence[tuple[int, int]], output_col: str
    ) -> DataFrame:
        """Add one prediction per (num_trees, max_depth), using the forest pruned to that size.

        The trees must be numbered from 0, and the features must be finite.
        """
        kernel = partial(
            tree_walk.pruned_sums, settings=[tuple(pair) for pair in settings]
        )
        trees_used = np.array([num_trees for num_trees, _ in settings])
        return self._average(
            df, output_col, kernel, self._inputs(), trees_used=trees_used
        )

    def contributions(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each feature's contribution to the prediction, relative to the mean root value."""
        return self._average(df, output_col, tree_walk.credit_sums, self._inputs())

    def _inputs(self, **overrides: Column) -> list[Column | str]:
        return [overrides.get(name, name) for name in self.features]

    def _average(
        self,
        df: DataFrame,
        output_col: str,
        kernel: Callable,
        inputs: list[Column | str],
        return_type: str = "array<double>",
        trees_used: np.ndarray | None = None,
    ) -> DataFrame:
        """Add a column of the kernel's sums, divided by the tree count or by ``trees_used``."""

        def build_mean_column(broadcast_trees: Broadcast, total_trees: int) -> Column:
            divisor = total_trees if trees_used is None else trees_used
            return _build_forest_udf(kernel, broadcast_trees, divisor, return_type)(
                *inputs
            )

        if self._whole:
            return df.withColumn(output_col, build_mean_column(*self._whole))
        nodes_per_tree = dict(self.nodes.groupBy("tree_no").count().collect())
        for batch_idx, tree_batch in enumerate(self._parts(nodes_per_tree)):
            broadcast_trees = df.sparkSession.sparkContext.broadcast(tree_batch)
            mean = build_mean_column(broadcast_trees, len(nodes_per_tree))
            if batch_idx and return_type == "double":
                mean = col(output_col) + mean
            elif batch_idx:
                mean = zip_with(output_col, mean, lambda acc, x: acc + x)
            df = materialize(df.withColumn(output_col, mean))
            broadcast_trees.destroy()
        return df

    @cached_property
    def _whole(self) -> tuple[Broadcast, int] | None:
        """The broadcast trees and their count, or None if the forest exceeds ``node_limit``."""
        if self.nodes.count() > self.node_limit:
            return None
        table = _select_traversal_columns(self.nodes).toArrow()
        if not table.num_rows:
            raise ValueError("The model has no trees; check its name and path")
        trees = _build_trees(table)
        return self.nodes.sparkSession.sparkContext.broadcast(trees), len(trees)

    def _parts(
        self, nodes_per_tree: Mapping[int, int]
    ) -> Iterator[list[SimpleNamespace]]:
        trees_per_batch = self.node_limit // max(nodes_per_tree.values())
        if not trees_per_batch:
            raise ValueError(f"A single tree has more than {self.node_limit} nodes")
        for tree_ids in batched(sorted(nodes_per_tree), trees_per_batch):
            batch_nodes = self.nodes.filter(col("tree_no").isin(*tree_ids))
            yield _build_trees(_select_traversal_columns(batch_nodes).toArrow())


def _build_forest_udf(
    kernel: Callable, trees: Broadcast, divisor: int | np.ndarray, return_type: str
) -> Callable[..., Column]:
    def forest_mean(*columns: pa.Array) -> pa.Array:
        return tree_walk.to_arrow_array(
            kernel(trees.value, tree_walk.to_feature_matrix(columns)) / divisor
        )

    return arrow_udf(forest_mean, return_type)


def _select_traversal_columns(nodes: DataFrame) -> DataFrame:
    return nodes.filter(col("node_no") >= 1).select(
        "tree_no", "node_no", "feature_idx", "threshold", "node_value"
    )


def _build_trees(nodes: pa.Table) -> list[SimpleNamespace]:
    tree_no, *columns = (
        column.to_numpy() for column in nodes.sort_by("tree_no").columns
    )
    tree_ids, offsets = np.unique(tree_no, return_index=True)
    return list(
        map(
            _build_tree,
            tree_ids,
            *(np.split(column, offsets[1:]) for column in columns),
        )
    )


def _build_tree(number, node_no, feature, threshold, value) -> SimpleNamespace:
    """Build one tree as arrays sorted by node number, so that siblings are adjacent.

    A missing child becomes a leaf with its parent's value, so every traversal ends at a leaf.
    """
    is_split = ~np.isnan(feature) & ~np.isnan(threshold) & (node_no < 2**62)
    left_ids = 2 * node_no[is_split]
    all_ids = np.unique(np.concatenate([node_no, left_ids, left_ids + 1]))
    node_idx = all_ids.searchsorted(node_no)
    left_idx = all_ids.searchsorted(left_ids)
    tree = SimpleNamespace(
        number=int(number),
        depth=int(all_ids[-1]).bit_length() - 1,
        feature=np.zeros(len(all_ids), np.intp),
        threshold=np.full(len(all_ids), np.inf),
        first_child=np.arange(len(all_ids)),
        value=np.zeros(len(all_ids)),
    )
    tree.feature[node_idx[is_split]] = feature[is_split]
    tree.threshold[node_idx[is_split]] = threshold[is_split]
    tree.first_child[node_idx[is_split]] = left_idx
    tree.value[left_idx] = tree.value[left_idx + 1] = value[is_split]
    tree.value[node_idx] = value
    return tree
