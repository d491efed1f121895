"""Model training, hyperparameter tuning and model comparison."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cabclock.jobs import search, train
from cabclock.models import experiments
from cabclock.models.store import ModelStore, load_ml_pipeline, load_model
from cabclock.operators.advice import with_eta
from cabclock.plans import inputs
from cabclock.sources.inputs import read_table, create_report_df
from cabclock.sources.scratch import create_scratch_folder


def train_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save a forest from the trip files; return its test error and feature importances."""
    trips_folder = inputs.stage_trip_files(spark, data_dir)
    return train.train_from_files(
        spark, trips_folder, create_scratch_folder(spark), in_parts=True
    )


def train_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a forest; return its ETAs alongside the pre-save predictions."""
    model_path = create_scratch_folder(spark)
    model = train.fit_and_save(inputs.trips(spark, data_dir), model_path)
    requests_df = model.predict(
        inputs.load_answerable_requests(spark, data_dir), "prediction_before_save"
    )
    return with_eta(requests_df, load_model(spark, model_path)).select(
        "request_id",
        "driving_miles",
        "prediction",
        "prediction_before_save",
        "eta_minutes",
    )


def serve_spark_ml_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ETAs from a forest saved in Spark ML format, alongside Spark ML's predictions."""
    model_path = f"{create_scratch_folder(spark)}/model"
    experiments.fit_without_outliers(
        inputs.load_labelled_trips(spark, data_dir)
    ).pipeline().save(model_path)
    scored_df = PipelineModel.load(model_path).transform(
        inputs.load_answerable_requests(spark, data_dir)
    )
    requests_df = scored_df.withColumnRenamed("prediction", "spark_ml_prediction")
    return with_eta(requests_df, load_ml_pipeline(spark, model_path)).select(
        "request_id", "prediction", "spark_ml_prediction", "eta_minutes"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a forest retrained on historical trips beats the live model on new rides."""
    store = ModelStore(spark, create_scratch_folder(spark))
    store.save(inputs.LIVE_MODEL, inputs.load_saved_model(spark, data_dir))
    store.promote(inputs.LIVE_MODEL)
    history_df = inputs.trips(spark, data_dir)
    meter_df = read_table(spark, data_dir, "meter_records")
    challenger_result = train.retrain_and_promote(
        history_df, meter_df, store, "retrained"
    )
    return create_report_df(spark, [challenger_result], train.CHALLENGER_RESULT_SCHEMA)


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip with a single forest trained with default hyperparameters."""
    return experiments.holdout_predictions(inputs.load_labelled_trips(spark, data_dir))


def grid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error for each of the nine hyperparameter combinations."""
    return experiments.evaluate_param_grid(inputs.load_labelled_trips(spark, data_dir))


def minute_feature_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether a minute-of-hour feature improves the model."""
    return experiments.evaluate_minute_feature(
        inputs.load_labelled_trips(spark, data_dir)
    )


def kfold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold prediction for every trip."""
    return experiments.out_of_fold_predictions(
        inputs.load_labelled_trips(spark, data_dir)
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forest as used in production: train on past data and test on the next month."""
    return experiments.monthly_backtest(inputs.load_labelled_trips(spark, data_dir))


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest with a single decision tree and gradient-boosted trees."""
    return experiments.compare_regressors(inputs.load_labelled_trips(spark, data_dir))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test error for increasing training set sizes."""
    return experiments.learning_curve(inputs.load_labelled_trips(spark, data_dir))


def budgeted_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trials from the grid and an extended search with a two-minute cluster time budget."""
    trips_df = inputs.trips(spark, data_dir)
    return search.search_settings(
        trips_df, create_scratch_folder(spark), budget_seconds=120
    )
