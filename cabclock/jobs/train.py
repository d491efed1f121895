"""Train the trip duration model and decide whether to promote a retrained model to serving."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, exp, lit

from cabclock.functions.draws import SEED, uniform
from cabclock.models.fitting import (
    SparkMLForest,
    NodeTableForest,
    TrainingSet,
    fit_forest,
    rmse,
)
from cabclock.models.forest import Forest
from cabclock.models.insight import feature_importances
from cabclock.models.store import ModelStore, load_model, save_model
from cabclock.models.tuning import PARAM_GRID, VALIDATION_FRACTION, validate_grid
from cabclock.operators.csv_lines import parse_trip_lines
from cabclock.operators.features import (
    filter_complete_trips,
    get_labelled_trips,
    with_distances,
)
from cabclock.operators.meters import get_new_trips
from cabclock.operators.outliers import trim_outliers
from cabclock.operators.sizing import stored
from cabclock.operators.splits import TEST_FRACTION, with_content_ids
from cabclock.schemas import FEATURES, LABEL, MEASURE_COLUMNS
from cabclock.sources.scratch import materialize, scratch_scope
from cabclock.sources.trip_files import read_trip_lines

_log = logging.getLogger(__name__)


def train_from_files(
    spark: SparkSession,
    pattern: str,
    model_path: str,
    in_parts: bool = False,
    grid: Sequence[tuple[int, int]] = PARAM_GRID,
    seed: int = SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``train_tuned_model`` on the valid lines of the trip CSV files matching ``pattern``.

    The number of malformed lines is logged and saved with the model as ``rejected_lines``.
    """
    with scratch_scope(spark):
        lines = parse_trip_lines(read_trip_lines(spark, pattern, in_parts))
        parsed_df = materialize(lines.select(*MEASURE_COLUMNS, "reason"))
        rejected_count = parsed_df.filter("reason IS NOT NULL").count()
        if rejected_count:
            _log.warning(
                "%d lines can't be read; ingest-files lists them", rejected_count
            )
        trips = parsed_df.filter("reason IS NULL")
        metadata = {"rejected_lines": rejected_count}
        return train_tuned_model(trips, model_path, grid, seed, partitions, metadata)


def train_tuned_model(
    trips: DataFrame,
    model_path: str,
    grid: Sequence[tuple[int, int]] = PARAM_GRID,
    seed: int = SEED,
    partitions: int | None = None,
    metadata: Mapping | None = None,
) -> DataFrame:
    """Clean and split the trips, trim outliers, tune a forest and save the best to ``model_path``.

    Only the nine measure columns are required. The result depends on their values, the seed and
    ``partitions`` (see ``laid_out``), but not on row order or file layout. ``metadata`` is saved
    with the model's metrics.

    Returns one row per feature with its importance, the selected hyperparameters and the error
    metrics on the held-out test set.
    """
    spark = trips.sparkSession
    with scratch_scope(spark):
        # IDs may be missing or duplicated, so derive them from the row content.
        trips_with_ids = with_content_ids(
            filter_complete_trips(trips).select(*MEASURE_COLUMNS)
        )
        examples = materialize(with_distances(trips_with_ids))
        split_value = uniform("trip_id", seed)
        is_test = split_value < TEST_FRACTION
        is_holdout = (
            split_value < TEST_FRACTION + (1 - TEST_FRACTION) * VALIDATION_FRACTION
        )
        training = TrainingSet.of(examples.filter(~is_test))
        test_df = examples.filter(is_test & training.fence.keeps())

        train_df = training.rows.filter(~is_holdout)
        validation_df = training.rows.filter(is_holdout)
        grid_results = validate_grid(train_df, validation_df, grid, seed, partitions)
        best = min(grid_results)
        _log.info("Refitting %s on %d trips", best, training.size)
        best_forest = fit_forest(
            training.rows,
            best.num_trees,
            best.max_depth,
            seed=seed,
            partitions=partitions,
        )
        model = best_forest.scorer

        test_metrics_df = model.predict(test_df).agg(
            count("*").alias("test_rows"),
            rmse().alias("test_rmse"),
            training.baseline_rmse(),
            exp(rmse()).alias("error_factor"),
        )
        metrics = {
            "num_trees": best.num_trees,
            "max_depth": best.max_depth,
            "clean_rows": examples.count(),
            "train_rows": training.size,
            **test_metrics_df.first().asDict(),
        }
        run_info = {
            "fence": asdict(training.fence),
            "grid": [result._asdict() for result in grid_results],
        }
        save_model(
            model.nodes,
            model_path,
            model.features,
            {**metrics, **run_info, **(metadata or {})},
        )

    dtypes = {"num_trees": "int", "max_depth": "int", **dict(test_metrics_df.dtypes)}
    return feature_importances(load_model(spark, model_path).nodes).withColumns(
        {
            name: lit(value).cast(dtypes.get(name, "bigint"))
            for name, value in metrics.items()
        }
    )


def fit_and_save(
    trips: DataFrame, model_path: str, num_trees: int = 20, max_depth: int = 5
) -> SparkMLForest | NodeTableForest:
    """Fit one forest on all usable trips, without tuning, and save it for serving."""
    with scratch_scope(trips.sparkSession):
        train_df, _ = trim_outliers(get_labelled_trips(trips), "min_duration")
        model = fit_forest(train_df, num_trees, max_depth)
        save_model(model.nodes(), model_path, model.features)
    return model


class ChallengerResult(NamedTuple):
    """Metrics comparing a challenger with the serving model on trips neither was trained on."""

    train_rows: int
    fresh_rows: int
    new_rmse: float | None
    live_rmse: float | None
    baseline_rmse: float | None
    promoted: bool


CHALLENGER_RESULT_SCHEMA = (
    "train_rows bigint, fresh_rows bigint, new_rmse double, live_rmse double,"
    " baseline_rmse double, promoted boolean"
)


def train_and_evaluate_challenger(
    store: ModelStore,
    model_name: str,
    trips: DataFrame,
    holdout_trips: DataFrame,
    num_trees: int = 20,
    max_depth: int = 10,
) -> ChallengerResult:
    """Train and save a challenger, and promote it if it beats the serving model's holdout RMSE."""
    if model_name == store.serving_name():
        raise ValueError(
            f"The model {model_name} is in service; give the new one another name"
        )
    with scratch_scope(store.spark):
        # The outlier bounds, label mean and fit each scan the trips, which may be built by joins.
        examples = get_labelled_trips(trips).select(
            "trip_id", *FEATURES, "min_duration", LABEL
        )
        training = TrainingSet.of(stored(examples))
        challenger = fit_forest(training.rows, num_trees, max_depth)
        champion = store.load(store.serving_name())
        predictions = champion.predict(
            challenger.predict(get_labelled_trips(holdout_trips), "new"), "live"
        )
        num_rows, new_rmse, live_rmse, baseline_rmse = predictions.agg(
            count("*"), rmse("new"), rmse("live"), training.baseline_rmse()
        ).first()
        result = ChallengerResult(
            training.size,
            num_rows,
            new_rmse,
            live_rmse,
            baseline_rmse,
            promoted=num_rows > 0 and new_rmse < live_rmse,
        )
        store.save(
            model_name,
            Forest(challenger.nodes(), challenger.features),
            result._asdict(),
        )
    _log.info("Model %s: %s", model_name, result)
    if result.promoted:
        store.promote(model_name)
    return result


def retrain_and_promote(
    history: DataFrame, meter_records: DataFrame, store: ModelStore, model_name: str
) -> ChallengerResult:
    """Retrain on historical trips and promote the model if it does better on new metered trips."""
    with scratch_scope(store.spark):
        return train_and_evaluate_challenger(
            store, model_name, history, get_new_trips(meter_records, history)
        )
