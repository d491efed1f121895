"""Queries for validating, cleaning, splitting and trimming outliers from historical trips."""

from pyspark.sql import DataFrame, SparkSession

from cabclock.jobs import datasets
from cabclock.operators import features, meters, outliers, quality, splits
from cabclock.plans import inputs
from cabclock.schemas import DISTANCE_FEATURES
from cabclock.sources.inputs import read_table, create_report_df
from cabclock.sources.scratch import create_scratch_folder


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine trip measures: missing values, range, mean and standard deviation."""
    return quality.profile_numeric_columns(inputs.trips(spark, data_dir))


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip and violated data quality rule."""
    return datasets.publish_violations(
        inputs.trips(spark, data_dir), create_scratch_folder(spark)
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive duration, along with their three great-circle distances."""
    cleaned = datasets.publish_clean_trips(
        inputs.trips(spark, data_dir), create_scratch_folder(spark)
    )
    return cleaned.select("trip_id", "min_duration", *DISTANCE_FEATURES)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's label and its ten features in model input order."""
    return features.build_feature_vectors(inputs.trips(spark, data_dir))


def build_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips 90/10 at random and flag those within the training set's outlier bounds."""
    trips = inputs.trips(spark, data_dir)
    split_trips, fence = datasets.publish_training_sets(
        trips, create_scratch_folder(spark)
    )
    mean, std = fence.literals()
    return split_trips.select("trip_id", "min_duration", "side").withColumns(
        {"kept": fence.keeps(), "train_mean": mean, "train_std": std}
    )


def hash_split_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips 90/10 by ID hash and trim outliers from both sets using training statistics."""
    split_trips = splits.hash_split(
        features.filter_valid_durations(inputs.trips(spark, data_dir))
    )
    inliers = split_trips.filter(splits.fit_training_fence(split_trips).keeps())
    return inliers.select("trip_id", "bucket", "side", "min_duration")


def trim_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips excluded by ``hash_split_trim``, with the rejection reason."""
    return datasets.publish_rejects(
        inputs.trips(spark, data_dir), create_scratch_folder(spark)
    )


def trim_outliers_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim metered distance outliers and return the remaining trips with the fitted statistics."""
    inliers, fence = outliers.trim_outliers(
        inputs.trips(spark, data_dir), "trip_distance"
    )
    mean, std = fence.literals()
    return inliers.select(
        "trip_id", "trip_distance", mean.alias("fit_mean"), std.alias("fit_std")
    )


def trim_outliers_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check newly metered rides for outliers using historical duration statistics."""
    fence = outliers.Fence.fit(
        features.filter_valid_durations(inputs.trips(spark, data_dir)), "min_duration"
    )
    records = read_table(spark, data_dir, "meter_records").select(
        "trip_id", "revision", "pickup_datetime", "dropoff_datetime"
    )
    rides = features.filter_valid_durations(
        meters.with_duration(meters.get_latest_revisions(records))
    )
    return rides.select("trip_id", "min_duration").withColumns(
        {"deviations": fence.deviations(), "kept": fence.keeps()}
    )


def zone_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim duration outliers within each pickup zone and return the remaining trips."""
    columns = ["trip_id", "pickup_zone_id", "min_duration"]
    trips = features.filter_valid_durations(inputs.trips(spark, data_dir)).select(
        columns
    )
    inliers = outliers.trim_within_groups(
        trips, "pickup_zone_id", "min_duration", "trip_id"
    )
    return inliers.selectExpr(*columns, "mean AS zone_mean", "std AS zone_std")


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim duration outliers until convergence and report statistics for each iteration."""
    trips = features.filter_valid_durations(inputs.trips(spark, data_dir))
    iterations = enumerate(outliers.trim_until_stable(trips, "min_duration"), start=1)
    return create_report_df(
        spark,
        [
            (n, rows_in, fence.mean, fence.std, rows_removed)
            for n, (rows_in, fence, rows_removed) in iterations
        ],
        "round_no int, rows_in bigint, mean_minutes double, std_minutes double,"
        " rows_removed bigint",
    )
