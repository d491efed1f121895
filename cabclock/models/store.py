"""Model persistence and promotion to serving."""

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from cabclock.models.fitting import SparkMLForest
from cabclock.models.forest import Forest
from cabclock.schemas import FEATURES, FOREST_NODES_SCHEMA
from cabclock.sources.filesystem import read_text, write_text
from cabclock.sources.versions import VersionedFolder

_NODE_SCHEMA = FOREST_NODES_SCHEMA[1:]


def save_model(
    nodes: DataFrame,
    path: str,
    features: Sequence[str] = FEATURES,
    metrics: Mapping | None = None,
) -> None:
    """Save a node table, its feature order and optional metrics, replacing any model at ``path``."""

    def write_version(folder: str) -> None:
        nodes.select(_NODE_SCHEMA.fieldNames()).write.parquet(f"{folder}/nodes")
        metadata = json.dumps(
            {"features": list(features), "metrics": dict(metrics or {})}
        )
        write_text(nodes.sparkSession, f"{folder}/model.json", metadata)

    VersionedFolder(nodes.sparkSession, path).replace(write_version)


def load_model(spark: SparkSession, path: str) -> Forest:
    folder = _newest(VersionedFolder(spark, path))
    features = json.loads(read_text(spark, f"{folder}/model.json"))["features"]
    return Forest(spark.read.schema(_NODE_SCHEMA).parquet(f"{folder}/nodes"), features)


def load_metrics(spark: SparkSession, path: str) -> dict:
    folder = _newest(VersionedFolder(spark, path))
    return json.loads(read_text(spark, f"{folder}/model.json"))["metrics"]


def load_ml_pipeline(spark: SparkSession, path: str) -> Forest:
    """Load a Spark ML pipeline of a ``VectorAssembler`` and a random forest as a ``Forest``."""
    assembler, *later_stages = PipelineModel.load(path).stages
    rf_models = [
        stage
        for stage in later_stages
        if isinstance(stage, RandomForestRegressionModel)
    ]
    if not rf_models or not isinstance(assembler, VectorAssembler):
        raise ValueError(f"{path} is not a VectorAssembler followed by a random forest")
    if any(
        rf_model.getFeaturesCol() != assembler.getOutputCol() for rf_model in rf_models
    ):
        raise ValueError(f"{path} changes the features between assembler and forest")
    features = assembler.getInputCols()
    return Forest(SparkMLForest(spark, rf_models, features).nodes(), features)


def _newest(folder: VersionedFolder) -> str:
    paths = folder.current()
    if not paths:
        raise FileNotFoundError(f"No model has been saved at {folder.path}")
    return paths[-1]


class ModelStore:
    """Stores named models under ``models/`` and a pointer to the serving model under ``serving/``.

    Saving and promoting are separate atomic steps, so a run interrupted at any point leaves
    serving with a complete model.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._pointer = VersionedFolder(spark, f"{self.path}/serving")

    def model_path(self, name: str) -> str:
        return f"{self.path}/models/{name}"

    def save(self, name: str, model: Forest, metrics: Mapping | None = None) -> None:
        save_model(model.nodes, self.model_path(name), model.features, metrics)

    def load(self, name: str) -> Forest:
        return load_model(self.spark, self.model_path(name))

    def promote(self, name: str) -> None:
        """Promote a saved model to serving. To roll back, promote an earlier model."""
        _newest(VersionedFolder(self.spark, self.model_path(name)))
        self._pointer.replace(
            lambda folder: write_text(self.spark, f"{folder}/name.txt", name)
        )

    def serving_name(self) -> str:
        return read_text(self.spark, f"{_newest(self._pointer)}/name.txt")
