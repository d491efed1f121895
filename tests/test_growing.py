"""Tests for training deep forests at scale with Spark ML's algorithm but not its per-node overhead."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import array, col, expr, lit

from cabclock.jobs import search, train
from cabclock.models import experiments, fitting, tree_growth
from cabclock.models.fitting import (
    NodeTableForest,
    fit_forest,
    train_random_forest,
    laid_out,
    rmse,
)
from cabclock.models.forest import Forest
from cabclock.models.growing import fit_forest_nodes
from cabclock.models.store import ModelStore, load_metrics, load_model
from cabclock.operators.features import get_labelled_trips
from cabclock.schemas import FEATURES, LABEL
from cabclock.sources.scratch import materialize
from tests.helpers import assert_rows_equal, create_df


def _generate_trips(spark, count: int, first_id: int = 0):
    """Generate synthetic trips whose duration depends on distance, hour and random noise."""
    rng = np.random.default_rng(first_id)
    miles = rng.uniform(0.5, 12, count)
    hour = rng.integers(24, size=count, dtype=np.int32)
    label = np.log(3 * miles) + 0.3 * np.sin(hour / 4) + rng.normal(0, 0.2, count)
    columns = {
        "trip_id": first_id + np.arange(count),
        **{
            f"{prefix}_longitude": rng.normal(-74, 0.1, count)
            for prefix in ("pickup", "dropoff")
        },
        **{
            f"{prefix}_latitude": rng.normal(40.7, 0.1, count)
            for prefix in ("pickup", "dropoff")
        },
        "day_of_week": rng.integers(7, size=count, dtype=np.int32),
        "hour_of_day": hour,
        "trip_distance": miles,
        "min_duration": np.exp(label),
        LABEL: label,
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


@pytest.fixture(scope="module")
def labelled(spark):
    return get_labelled_trips(_generate_trips(spark, 3_000))


@pytest.fixture
def without_spark_ml(monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("Spark ML is too slow for a forest of this size")

    monkeypatch.setattr(fitting, "fit_regressor", fail_if_called)


def _to_training_examples(labelled_df):
    return labelled_df.select(
        array(*FEATURES).alias("point"), col(LABEL).alias("label")
    )


@pytest.mark.parametrize("branch_limit", [0, 500, 5_000])
def test_tree_matches_spark_ml_without_random_sampling(labelled, output, branch_limit):
    params = {
        "featureSubsetStrategy": "all",
        "minInstancesPerNode": 40,
        "bootstrap": False,
    }
    with laid_out(labelled) as vectors:
        expected = train_random_forest(vectors, 1, 6, **params)
    nodes_df = fit_forest_nodes(
        _to_training_examples(labelled),
        output,
        1,
        6,
        10,
        40,
        bootstrap=False,
        branch_limit=branch_limit,
    )
    assert_rows_equal(nodes_df, expected.nodes())


def test_forest_is_independent_of_branch_limit(spark, output):
    examples_df = _to_training_examples(
        get_labelled_trips(_generate_trips(spark, 70_000))
    )
    high_limit_df, low_limit_df = (
        fit_forest_nodes(examples_df, f"{output}/{limit}", 3, 10, 4, branch_limit=limit)
        for limit in (100_000, 9_000)
    )
    assert_rows_equal(high_limit_df, low_limit_df)
    sample_sizes = {
        root.row_count for root in low_limit_df.where("node_no = 1").collect()
    }
    assert list(sample_sizes) == pytest.approx([70_000] * 3, rel=0.02)


def test_pack_blocks_preserves_rows_regardless_of_batch_size():
    count = 2 * tree_growth.BLOCK_ROWS + 5
    points = [[n % 300.0] for n in range(count)]
    labels = np.arange(count, dtype=float)
    table = pa.table({"point": points, "label": labels, "row_no": np.arange(count)})
    params = tree_growth.TreeParams(np.arange(300.0)[None], 1, 1, 1, True, 0)
    small_batch_blocks, large_batch_blocks = (
        pa.Table.from_batches(
            tree_growth.pack_blocks(params, table.to_batches(batch_size))
        )
        for batch_size in (999, count)
    )
    assert small_batch_blocks == large_batch_blocks
    _, bins, unpacked_labels = zip(
        *(
            tree_growth.unpack_block(params, b)
            for b in small_batch_blocks.to_pandas().iloc
        )
    )
    assert (
        np.concatenate(bins).tolist() == points
        and (np.concatenate(unpacked_labels) == labels).all()
    )


def test_constant_labels_produce_no_splits(labelled, output):
    nodes = fit_forest_nodes(
        _to_training_examples(labelled.withColumn(LABEL, lit(0.1))), output, 2, 8, 4
    ).collect()
    assert [(node.node_no, node.node_value) for node in nodes] == [
        (1, pytest.approx(0.1))
    ] * 2


def test_node_table_forest_matches_spark_ml_accuracy_and_exports_to_pipeline(
    spark, labelled, output
):
    test_df = get_labelled_trips(_generate_trips(spark, 3_000, first_id=3_000))
    forest = NodeTableForest(
        fit_forest_nodes(_to_training_examples(labelled), f"{output}/nodes", 60, 9, 4),
        FEATURES,
    )
    forest.pipeline().save(f"{output}/spark_ml")
    scored_df = forest.predict(
        fit_forest(labelled, 60, 9).predict(test_df, "fitted"), "grown"
    )
    scored_df = PipelineModel.load(f"{output}/spark_ml").transform(scored_df)
    errors_df = scored_df.agg(
        rmse("grown"), rmse("fitted"), expr("max(abs(grown - prediction))")
    )
    actual_rmse, expected_rmse, max_prediction_diff = errors_df.first()
    assert (
        actual_rmse == pytest.approx(expected_rmse, rel=0.05)
        and max_prediction_diff < 1e-12
    )


def test_param_grid_on_large_dataset_uses_subtree_training(spark, without_spark_ml):
    report = experiments.evaluate_param_grid(
        get_labelled_trips(_generate_trips(spark, 26_000))
    ).collect()
    assert len({row.validation_rmse for row in report}) == 9
    assert all(row.validation_rmse < row.baseline_rmse / 2 for row in report)
    assert report[0].fit_rows + report[0].validation_rows == 26_000


def test_search_on_large_dataset_uses_subtree_training_for_grid_and_trials(
    spark, output, without_spark_ml
):
    search_space = {
        "candidates": [search.Hyperparameters(22, 20, 6, 128)],
        "rungs": [50],
        "grid": [(75, 15)],
    }
    grid_row, trial_row = sorted(
        search.search_settings(
            _generate_trips(spark, 36_000), output, 60, **search_space
        ).collect(),
        reverse=True,
    )
    assert (grid_row[:5], trial_row[:5]) == ((75, 15, 1, 4, 32), (50, 22, 20, 6, 128))
    assert 0.19 < trial_row.validation_rmse < grid_row.validation_rmse < 0.25


def test_tuning_and_refit_on_large_dataset_use_subtree_training(
    spark, output, without_spark_ml
):
    report = train.train_tuned_model(_generate_trips(spark, 70_000), output).collect()
    top_row = min(report, key=lambda row: row.importance_rank)
    assert top_row.feature == "trip_distance" and top_row.test_rmse < 0.25
    assert sum(row.importance for row in report) == pytest.approx(1)
    assert len(load_metrics(spark, output)["grid"]) == 9
    roots = load_model(spark, output).nodes.where("node_no = 1").collect()
    assert sorted(root.tree_no for root in roots) == list(range(top_row.num_trees))
    assert all(
        root.row_count == pytest.approx(top_row.train_rows, rel=0.02) for root in roots
    )


def test_challenger_uses_subtree_training_and_scans_input_once(
    spark, output, without_spark_ml
):
    store = ModelStore(spark, output)
    rows_scanned = spark.sparkContext.accumulator(0)
    root = {"tree_no": 0, "node_no": 1, "node_value": 0.0, "row_count": 1}
    store.save("naive", Forest(create_df(spark, "forest_nodes", [root])))
    store.promote("naive")

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    train_df = _generate_trips(spark, 160_000)
    test_df = _generate_trips(spark, 2_000, first_id=160_000)
    result = train.train_and_evaluate_challenger(
        store, "new", train_df.mapInArrow(count_rows, train_df.schema), test_df
    )
    assert result.train_rows == rows_scanned.value == 160_000
    assert result.new_rmse < 0.25 and store.serving_name() == "new"
    scored_df = store.load("new").predict(get_labelled_trips(test_df))
    assert scored_df.agg(rmse()).first()[0] == pytest.approx(result.new_rmse)
