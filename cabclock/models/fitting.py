"""Fit regression models to the log duration of labelled trips."""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, row_number

from cabclock.functions.draws import SEED
from cabclock.functions.numeric import as_column, root_mean_square
from cabclock.models.forest import Forest
from cabclock.models.growing import fit_forest_nodes
from cabclock.operators.outliers import Fence, trim_outliers
from cabclock.operators.sizing import stored
from cabclock.schemas import FEATURES, LABEL
from cabclock.session import run_concurrently
from cabclock.sources.inputs import create_report_df
from cabclock.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Spark ML's per-node work is single-threaded, and a deep tree has tens of thousands of nodes.
# Trees are independent, so a large forest is trained in concurrent batches (subforests).
_TREES_PER_BATCH = 25
_MAX_CONCURRENT_BATCHES = 8
_SEED_STRIDE = 1_000_003

_MAX_SINGLE_PARTITION_ROWS = 50_000

# Deep forests are trained with ``fit_forest_nodes`` when rows * trees * depth exceeds this.
_MAX_SPARK_ML_NODE_VISITS = 30_000_000
_SHALLOW_DEPTH = 5

_MAX_NODES_PER_SCORING_BATCH = 1_000_000

_VECTOR_COLUMN = "_features"


class TrainingSet(NamedTuple):
    """Labelled trips with duration outliers removed, ready for training."""

    rows: DataFrame
    fence: Fence
    size: int
    mean_label: float | None

    @classmethod
    def of(cls, labelled: DataFrame) -> "TrainingSet":
        return cls.measured(*trim_outliers(labelled, "min_duration"))

    @classmethod
    def measured(cls, rows: DataFrame, fence: Fence) -> "TrainingSet":
        """Build a training set from ``rows`` already filtered by the outlier ``fence``."""
        return cls(rows, fence, *rows.agg(count("*"), avg(LABEL)).first())

    def baseline_rmse(self) -> Column:
        """Return an aggregate expression for the RMSE of always predicting the training mean."""
        return rmse(lit(self.mean_label).cast("double")).alias("baseline_rmse")


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error in log minutes."""
    return root_mean_square(col(LABEL) - as_column(prediction))


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=_VECTOR_COLUMN)


@contextmanager
def laid_out(
    training: DataFrame,
    features: Sequence[str] = FEATURES,
    partitions: int | None = None,
) -> Iterator[DataFrame]:
    """Yield cached feature vectors and labels for reuse across fits, evaluating ``training`` once.

    Spark ML's sampling depends on partitioning and row order. Repartitioning by ``trip_id`` and
    sorting makes a seeded fit depend only on the trips and ``partitions``, not on file layout, core
    count or configuration. Each partition adds work for every tree node, so the default partition
    count grows with the square root of the row count: 5 for a million, 4,500 for a trillion.
    """
    with scratch_scope(training.sparkSession):
        examples = stored(training.select("trip_id", *features, LABEL))
        partitions = (
            partitions or math.isqrt(examples.count() // _MAX_SINGLE_PARTITION_ROWS) + 1
        )
        ordered = examples.repartition(partitions, "trip_id").sortWithinPartitions(
            examples.columns
        )
        vectors = (
            _build_assembler(features)
            .transform(ordered)
            .select(_VECTOR_COLUMN, LABEL)
            .persist()
        )
        try:
            yield vectors
        finally:
            vectors.unpersist()


def fit_regressor(vectors: DataFrame, learner: Estimator) -> Model:
    """Fit any Spark ML regressor on the output of ``laid_out``."""
    return learner.setFeaturesCol(_VECTOR_COLUMN).setLabelCol(LABEL).fit(vectors)


def with_model_predictions(
    models: dict[str, Model], rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add one prediction column per model, named by its key. Features must not be missing."""
    rows = _build_assembler(features).transform(rows)
    for name, model in models.items():
        rows = model.transform(rows, {model.predictionCol: name})
    return rows.drop(_VECTOR_COLUMN)


@dataclass(frozen=True)
class SparkMLForest:
    """A random forest made up of one or more Spark ML subforests (``groves``)."""

    spark: SparkSession
    groves: Sequence[RandomForestRegressionModel]
    features: Sequence[str]

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the prediction column. Features must not be missing."""
        subforests = self._by_column()
        predictions = with_model_predictions(subforests, rows, self.features)
        return predictions.withColumn(name, expr(self._mean_sql())).drop(*subforests)

    def pipeline(self) -> PipelineModel:
        """Export the forest as a standard Spark ML pipeline that adds ``prediction``."""
        subforests = (
            subforest.copy().setFeaturesCol(_VECTOR_COLUMN).setPredictionCol(column)
            for column, subforest in self._by_column().items()
        )
        mean = SQLTransformer(
            statement=f"SELECT *, {self._mean_sql()} AS prediction FROM __THIS__"
        )
        return PipelineModel([_build_assembler(self.features), *subforests, mean])

    def nodes(self) -> DataFrame:
        """Return the forest as a node table, with trees numbered from 0."""
        folder = create_scratch_folder(self.spark)

        def export_nodes(
            subforest: RandomForestRegressionModel, tree_offset: int
        ) -> DataFrame:
            subforest.save(f"{folder}/{tree_offset}")
            trees = self.spark.read.parquet(f"{folder}/{tree_offset}/data")
            return trees.selectExpr(f"treeID + {tree_offset} AS tree_no", "nodeData.*")

        tree_offsets = accumulate(
            (subforest.getNumTrees for subforest in self.groves), initial=0
        )
        tasks = (
            partial(export_nodes, *args) for args in zip(self.groves, tree_offsets)
        )
        return _to_node_table(
            reduce(DataFrame.union, run_concurrently(self.spark, tasks))
        )

    @cached_property
    def scorer(self) -> Forest:
        """The forest as a materialized node table, ready for scoring."""
        return Forest(materialize(self.nodes()), self.features)

    def _by_column(self) -> dict[str, RandomForestRegressionModel]:
        return {f"_grove_{i}": subforest for i, subforest in enumerate(self.groves)}

    def _mean_sql(self) -> str:
        sizes = {
            column: subforest.getNumTrees
            for column, subforest in self._by_column().items()
        }
        return " + ".join(
            f"{column} * {n / sum(sizes.values())}D" for column, n in sizes.items()
        )


@dataclass(frozen=True)
class NodeTableForest:
    """A random forest from ``fit_forest_nodes``, with the same interface as ``SparkMLForest``."""

    table: DataFrame
    features: Sequence[str]

    def predict(self, rows: DataFrame, name: str = "prediction") -> DataFrame:
        return self.scorer.predict(rows, name)

    def pipeline(self) -> PipelineModel:
        model = _to_spark_ml_model(self.table, len(self.features))
        return SparkMLForest(self.table.sparkSession, [model], self.features).pipeline()

    def nodes(self) -> DataFrame:
        return self.table

    @cached_property
    def scorer(self) -> Forest:
        max_tree_nodes = (
            self.table.groupBy("tree_no").count().agg(F.max("count")).first()[0]
        )
        return Forest(
            self.table, self.features, max(max_tree_nodes, _MAX_NODES_PER_SCORING_BATCH)
        )


def fit_forest(
    training: DataFrame,
    num_trees: int = 20,
    max_depth: int = 5,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    partitions: int | None = None,
) -> SparkMLForest | NodeTableForest:
    """Fit a random forest. Deterministic given the same trips, ``seed`` and ``partitions``."""
    # Create the folder first so that the node table outlives the scratch scope of ``laid_out``.
    folder = (
        create_scratch_folder(training.sparkSession)
        if max_depth > _SHALLOW_DEPTH
        else None
    )
    with laid_out(training, features, partitions) as vectors:
        return train_random_forest(
            vectors, num_trees, max_depth, features, seed, folder
        )


def train_random_forest(
    vectors: DataFrame,
    num_trees: int,
    max_depth: int,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    folder: str | None = None,
    **settings,
) -> SparkMLForest | NodeTableForest:
    """Fit on the output of ``laid_out``. ``settings`` are ``RandomForestRegressor`` parameters.

    Deep forests on large datasets are trained directly into a node table under ``folder`` (a
    scratch folder by default). The algorithm is the same, but the random draws differ from
    Spark ML's.
    """
    spark = vectors.sparkSession
    # Set Spark ML's forest default explicitly, or a single-tree batch would use all features.
    settings.setdefault("featureSubsetStrategy", "onethird")
    params = (
        _translate_spark_ml_params(settings, len(features))
        if max_depth > _SHALLOW_DEPTH
        else None
    )
    if params and vectors.count() * num_trees * max_depth > _MAX_SPARK_ML_NODE_VISITS:
        feature_array = vector_to_array(col(_VECTOR_COLUMN))
        label = col(LABEL).cast("double")
        examples = vectors.select(feature_array.alias("point"), label.alias("label"))
        path = f"{folder or create_scratch_folder(spark)}/nodes"
        nodes = fit_forest_nodes(
            examples, path, num_trees, max_depth, seed=seed, **params
        )
        return NodeTableForest(nodes, features)
    estimators = [
        RandomForestRegressor(
            numTrees=min(_TREES_PER_BATCH, num_trees - tree_offset),
            maxDepth=max_depth,
            seed=seed + tree_offset * _SEED_STRIDE,
            # Avoid sending deep trees to every task on every pass.
            cacheNodeIds=max_depth > _SHALLOW_DEPTH,
            **settings,
        )
        for tree_offset in range(0, num_trees, _TREES_PER_BATCH)
    ]
    tasks = (partial(fit_regressor, vectors, estimator) for estimator in estimators)
    return SparkMLForest(
        spark, run_concurrently(spark, tasks, _MAX_CONCURRENT_BATCHES), features
    )


def _translate_spark_ml_params(settings: dict, num_features: int) -> dict | None:
    """Map Spark ML parameters to ``fit_forest_nodes`` arguments, or None if any is unsupported."""
    name_map = {"minInstancesPerNode": "min_leaf_rows", "maxBins": "max_bins"}
    subset = settings["featureSubsetStrategy"].replace(
        "onethird", str(math.ceil(num_features / 3))
    )
    if not subset.isdigit() or settings.keys() - {"featureSubsetStrategy", *name_map}:
        return None
    params = {
        name_map[name]: settings[name] for name in name_map.keys() & settings.keys()
    }
    return {"features_per_split": int(subset), **params}


def _to_spark_ml_model(
    nodes: DataFrame, num_features: int
) -> RandomForestRegressionModel:
    """Convert a node table to a Spark ML model (the inverse of ``_to_node_table``).

    Impurities are set to 0 because node tables don't store them.
    """
    spark = nodes.sparkSession
    num_trees = nodes.agg(F.max("tree_no")).first()[0] + 1

    def build_metadata(name: str, **params) -> str:
        meta = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": name,
            "timestamp": 0,
        }
        meta |= {
            "sparkVersion": spark.version,
            "numFeatures": num_features,
            "numTrees": num_trees,
        }
        params |= {"impurity": "variance", "featuresCol": _VECTOR_COLUMN}
        return json.dumps(meta | {"paramMap": params, "defaultParamMap": {}})

    # Sorted by node number, the children of a tree's nth split are at indices 2n - 1 and 2n.
    tree_window = Window.partitionBy("tree_no").orderBy("node_no")
    indices = {
        "id": row_number().over(tree_window) - 1,
        "n": count("gain").over(tree_window),
    }
    node_data = nodes.withColumns(indices).selectExpr(
        "tree_no AS treeID",
        """struct(
            id, node_value AS prediction, 0D AS impurity,
            transform(array(0, 1, 2), k -> row_count * pow(node_value, k)) AS impurityStats,
            row_count AS rawCount, nvl(gain, -1D) AS gain,
            int(nvl2(gain, 2 * n - 1, -1)) AS leftChild, int(nvl2(gain, 2 * n, -1)) AS rightChild,
            struct(
                nvl(feature_idx, -1) AS featureIndex,
                array_compact(array(threshold)) AS leftCategoriesOrThreshold, -1 AS numCategories
            ) AS split
        ) AS nodeData""",
    )
    forest_meta = [(build_metadata("RandomForestRegressionModel", numTrees=num_trees),)]
    tree_meta = [
        (n, build_metadata("DecisionTreeRegressionModel"), 1.0)
        for n in range(num_trees)
    ]
    with scratch_scope(spark):
        folder = create_scratch_folder(spark)
        node_data.write.parquet(f"{folder}/data")
        create_report_df(spark, forest_meta, "value string").coalesce(1).write.text(
            f"{folder}/metadata"
        )
        trees_df = create_report_df(
            spark, tree_meta, "treeID int, metadata string, weights double"
        )
        trees_df.write.parquet(f"{folder}/treesMetadata")
        return RandomForestRegressionModel.load(folder)


def _to_node_table(node_data: DataFrame) -> DataFrame:
    """Convert Spark ML's id-linked nodes to a node table, where node n has children 2n and 2n+1."""
    nodes = node_data.selectExpr(
        "tree_no",
        "bigint(id) AS node_no",
        "if(leftChild >= 0, split.featureIndex, NULL) AS feature_idx",
        "if(leftChild >= 0, split.leftCategoriesOrThreshold[0], NULL) AS threshold",
        "prediction AS node_value",
        "rawCount AS row_count",
        "if(leftChild >= 0, gain, NULL) AS gain",
        "leftChild",
        "rightChild",
    )

    def renumber_nodes(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("node_no")
        left = tree["leftChild"].to_numpy()
        right = tree["rightChild"].to_numpy()
        heap_idx = np.ones(len(tree), np.int64)
        frontier = np.zeros(1, np.intp)
        while len(parents := frontier[left[frontier] >= 0]):
            heap_idx[left[parents]] = 2 * heap_idx[parents]
            heap_idx[right[parents]] = 2 * heap_idx[parents] + 1
            frontier = np.concatenate([left[parents], right[parents]])
        return tree.drop_columns(["leftChild", "rightChild"]).set_column(
            1, "node_no", [heap_idx]
        )

    # Each group holds one tree, so its size is bounded by the tree depth.
    schema = nodes.drop("leftChild", "rightChild").schema
    return nodes.groupBy("tree_no").applyInArrow(renumber_nodes, schema)
