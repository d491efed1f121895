"""Queries for evaluating saved models on historical trips."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.jobs import serve
from cabclock.models import evaluation, insight
from cabclock.operators.features import get_labelled_trips, get_scorable_trips
from cabclock.operators.meters import get_new_trips
from cabclock.plans import inputs
from cabclock.sources.inputs import read_table
from cabclock.sources.scratch import create_scratch_folder


def _get_scored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = inputs.load_labelled_trips(spark, data_dir)
    return evaluation.with_errors(trips, inputs.load_saved_model(spark, data_dir))


def score_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical trips with the live model, returning the prediction, ETA and residual."""
    trips = inputs.trips(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    return serve.publish_scored_trips(trips, model, create_scratch_folder(spark))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for every saved model and flag the best one."""
    nodes = read_table(spark, data_dir, "forest_nodes")
    return evaluation.compare_saved_models(
        inputs.load_labelled_trips(spark, data_dir), nodes
    )


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors for three baselines that any forest model must outperform."""
    return evaluation.baseline_errors(inputs.load_labelled_trips(spark, data_dir))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's error and bias by weekday, hour, pickup zone and ETA."""
    return evaluation.errors_by_segment(_get_scored_trips(spark, data_dir))


def daily_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's daily error, which indicates when it needs retraining."""
    return evaluation.daily_errors(_get_scored_trips(spark, data_dir))


def arrival_bound_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often new trips arrive within bounds derived from historical residuals."""
    model = inputs.load_saved_model(spark, data_dir)
    historical_trips = inputs.trips(spark, data_dir)
    margins = evaluation.residual_quantiles(
        evaluation.with_errors(get_labelled_trips(historical_trips), model)
    )
    new_trips = get_labelled_trips(
        get_new_trips(read_table(spark, data_dir, "meter_records"), historical_trips)
    )
    return evaluation.bound_coverage(evaluation.with_errors(new_trips, model), margins)


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten trips per pickup zone where the live model's absolute error is largest."""
    return evaluation.top_errors_per_zone(_get_scored_trips(spark, data_dir))


def saved_model_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten features by importance for each saved model."""
    nodes = read_table(spark, data_dir, "forest_nodes")
    return insight.feature_importances(nodes, per=["model_name"])


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the live model's error when each feature is permuted."""
    trips = inputs.load_labelled_trips(spark, data_dir)
    return insight.permutation_importance(
        trips, inputs.load_saved_model(spark, data_dir)
    )


def hourly_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's partial dependence on hour of day."""
    trips = get_scorable_trips(inputs.trips(spark, data_dir))
    return insight.hourly_dependence(trips, inputs.load_saved_model(spark, data_dir))
