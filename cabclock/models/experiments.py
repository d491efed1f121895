"""Experiments on labelled trips. Duration outlier bounds come from each fit's own training data."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, minute

from cabclock.functions.clock import month_start
from cabclock.functions.draws import SEED, uniform
from cabclock.functions.numeric import eta_minutes
from cabclock.models.fitting import (
    SparkMLForest,
    TrainingSet,
    fit_forest,
    fit_regressor,
    train_random_forest,
    laid_out,
    with_model_predictions,
    rmse,
)
from cabclock.models.insight import feature_importances
from cabclock.models.tuning import PARAM_GRID, VALIDATION_FRACTION, validate_grid
from cabclock.operators.outliers import Fence, compute_expanding_fences, trim_outliers
from cabclock.operators.splits import hash_split, filter_split, random_split
from cabclock.schemas import FEATURES, LABEL
from cabclock.session import run_concurrently
from cabclock.sources.inputs import create_report_df
from cabclock.sources.scratch import materialize, scratch_scope


def fit_without_outliers(labelled: DataFrame) -> SparkMLForest:
    """Remove duration outliers, then fit a forest with the default hyperparameters."""
    training, _ = trim_outliers(labelled, "min_duration")
    return fit_forest(training)


def holdout_predictions(labelled: DataFrame) -> DataFrame:
    """Fit a forest on a random 90% of the trips and score both the train and test splits."""
    split = random_split(labelled)
    predictions = fit_without_outliers(filter_split(split, "train")).predict(split)
    eta = eta_minutes("prediction").alias("eta_minutes")
    return predictions.select("trip_id", "side", LABEL, "prediction", eta)


def out_of_fold_predictions(labelled: DataFrame, num_folds: int = 5) -> DataFrame:
    """Score each trip with a forest fitted on the other folds."""
    trips = labelled.withColumn("fold", (uniform("trip_id") * num_folds).cast("int"))
    tasks = (
        partial(fit_without_outliers, trips.filter(col("fold") != n))
        for n in range(num_folds)
    )
    forests = enumerate(run_concurrently(trips.sparkSession, tasks))
    predictions = (
        forest.predict(trips.filter(col("fold") == n)) for n, forest in forests
    )
    return reduce(DataFrame.union, predictions).select(
        "trip_id", "fold", LABEL, "prediction"
    )


def evaluate_param_grid(
    labelled: DataFrame, grid: Sequence[tuple[int, int]] = PARAM_GRID
) -> DataFrame:
    """Compute RMSE for each parameter combination on a 20% validation split and flag the best."""
    spark = labelled.sparkSession
    split = random_split(labelled, VALIDATION_FRACTION)
    training = TrainingSet.of(filter_split(split, "train"))
    validation = filter_split(split, "test")
    with scratch_scope(spark):
        results = validate_grid(training.rows, validation, grid)
    fit_rows = filter_split(split, "train").count()
    val_rows, baseline = validation.agg(count("*"), training.baseline_rmse()).first()
    best = min(results)
    return create_report_df(
        spark,
        [
            (
                r.num_trees,
                r.max_depth,
                fit_rows,
                val_rows,
                r.validation_rmse,
                baseline,
                r == best,
            )
            for r in results
        ],
        "num_trees int, max_depth int, fit_rows bigint, validation_rows bigint,"
        " validation_rmse double, baseline_rmse double, is_best boolean",
    )


def evaluate_minute_feature(labelled: DataFrame) -> DataFrame:
    """Report feature importances and compare test RMSE with and without ``minute_of_hour``."""
    trips = labelled.filter(col("pickup_datetime").isNotNull())
    split = random_split(trips.withColumn("minute_of_hour", minute("pickup_datetime")))
    training = TrainingSet.of(filter_split(split, "train"))
    all_features = (*FEATURES, "minute_of_hour")
    tasks = (
        partial(fit_forest, training.rows, features=cols)
        for cols in (FEATURES, all_features)
    )
    base_model, minute_model = run_concurrently(trips.sparkSession, tasks)
    test = minute_model.predict(
        base_model.predict(filter_split(split, "test"), "without"), "with"
    )
    metrics = test.agg(
        rmse("without").alias("rmse_without"),
        rmse("with").alias("rmse_with"),
        training.baseline_rmse(),
    ).first()
    return feature_importances(minute_model.nodes(), all_features).select(
        "feature",
        "importance",
        "importance_rank",
        trips.agg(count("*")).scalar().alias("trips"),
        *(
            lit(value).cast("double").alias(name)
            for name, value in metrics.asDict().items()
        ),
    )


def monthly_backtest(labelled: DataFrame, min_training_trips: int = 100) -> DataFrame:
    """Run an expanding-window backtest: score each month with a forest fitted on earlier trips.

    The history is scanned once and materialized, partitioned by month. Each fit reads the earlier
    partitions once, and each evaluation reads only the test month's partition.
    """
    spark = labelled.sparkSession
    trip_month = col("month")
    with_month = labelled.filter("pickup_datetime IS NOT NULL").select(
        "trip_id",
        *FEATURES,
        "min_duration",
        LABEL,
        month_start("pickup_datetime").alias("month"),
    )

    def fit_and_test(trips: DataFrame, month: date, fence: Fence) -> tuple | None:
        with laid_out(trips.filter((trip_month < month) & fence.keeps())) as vectors:
            training = TrainingSet.measured(vectors, fence)
            if training.size < min_training_trips:
                return None
            forest = train_random_forest(vectors, num_trees=20, max_depth=5)
        predictions = forest.predict(trips.filter(trip_month == month))
        metrics = predictions.agg(count("*"), training.baseline_rmse(), rmse()).first()
        return (month, training.size, *metrics)

    with scratch_scope(spark):
        trips = materialize(
            with_month.hint("rebalance", "month"), partition_by=["month"]
        )
        fences = compute_expanding_fences(trips, "month", "min_duration").items()
        results = run_concurrently(
            spark, (partial(fit_and_test, trips, *item) for item in fences)
        )
    return create_report_df(
        spark,
        [result for result in results if result],
        "test_month date, train_rows bigint, test_rows bigint, baseline_rmse double,"
        " forest_rmse double",
    )


def compare_regressors(labelled: DataFrame) -> DataFrame:
    """Compare train and test RMSE for a decision tree, random forest and gradient-boosted trees."""
    spark = labelled.sparkSession
    split = hash_split(labelled)
    training = TrainingSet.of(filter_split(split, "train"))
    estimators = {
        "boosted_trees": GBTRegressor(maxIter=20, maxDepth=5, seed=SEED),
        "random_forest": RandomForestRegressor(numTrees=20, maxDepth=5, seed=SEED),
        "single_tree": DecisionTreeRegressor(maxDepth=5, seed=SEED),
    }
    with laid_out(training.rows) as vectors:
        tasks = (
            partial(fit_regressor, vectors, estimator)
            for estimator in estimators.values()
        )
        models = dict(zip(estimators, run_concurrently(spark, tasks)))
    metrics = [count("*").alias("rows"), *(rmse(name).alias(name) for name in models)]
    train, test = run_concurrently(
        spark,
        (
            with_model_predictions(models, df)
            .agg(*metrics, training.baseline_rmse())
            .first
            for df in (training.rows, filter_split(split, "test"))
        ),
    )
    _, best = min((test[name], name) for name in models)
    return create_report_df(
        spark,
        [
            (
                name,
                train.rows,
                test.rows,
                train[name],
                test[name],
                test.baseline_rmse,
                name == best,
            )
            for name in models
        ],
        "learner string, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double,"
        " baseline_rmse double, is_best boolean",
    )


def learning_curve(
    labelled: DataFrame, percents: Sequence[int] = (10, 25, 50, 100)
) -> DataFrame:
    """Compute test RMSE for forests fitted on nested random samples of the training trips."""
    spark = labelled.sparkSession
    split = hash_split(labelled)
    training = TrainingSet.of(filter_split(split, "train"))

    def fit_and_test(percent: int) -> tuple:
        sample = training.rows.filter(uniform("trip_id") < percent / 100)
        predictions = fit_forest(sample, max_depth=10).predict(
            filter_split(split, "test")
        )
        metrics = predictions.agg(count("*"), rmse(), training.baseline_rmse()).first()
        return (percent, sample.count(), *metrics)

    return create_report_df(
        spark,
        run_concurrently(
            spark, (partial(fit_and_test, percent) for percent in percents)
        ),
        "train_percent int, train_rows bigint, test_rows bigint, test_rmse double,"
        " baseline_rmse double",
    )
